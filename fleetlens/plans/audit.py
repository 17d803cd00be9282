"""Audits of the stored feeds: delivery volumes and lateness, version conflicts, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import DEPLOYMENTS, FEEDS, PICKUPS, FeedSpec
from fleetlens.functions.timeparts import delivery_day, utc_date
from fleetlens.operators.dedup import tied_latest_versions
from fleetlens.plans.curated import CURATED_FEEDS_SQL, curated_feed, curated_rides
from fleetlens.sources.tables import read_feed

# Share of all curated rides from which a vehicle counts as outsized.
RIDE_SHARE_THRESHOLD = 0.01


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conflicting_versions(feeds: dict[str, DataFrame]) -> DataFrame:
    """Keys whose greatest version is held by two or more distinct rows, per feed."""
    return _union_all([
        tied_latest_versions(feeds[spec.name], spec).select(
            F.lit(spec.name).alias("feed"), "record_key", "version", F.col("variants").cast("long")
        )
        for spec in FEEDS
    ])


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed by days late: delivery day minus the version's UTC day minus one, from one day late."""
    parts = []
    for spec in FEEDS:
        df = feeds[spec.name]
        late = F.datediff(delivery_day("source_file"), utc_date(spec.version)) - 1
        parts.append(
            df.where(F.col(spec.version).isNotNull())
            .select(F.lit(spec.name).alias("feed"), late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= 1)
        )
    return _union_all(parts).groupBy("feed", "days_late").agg(F.count(F.lit(1)).alias("rows"))


def daily_volumes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and delivery day: rows, distinct keys, and keys delivered for the first time."""
    parts = []
    for spec in FEEDS:
        df = feeds[spec.name].select(
            F.col(spec.key).alias("record_key"), delivery_day("source_file").alias("delivery_day")
        )
        per_day = df.groupBy("delivery_day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("record_key").alias("distinct_keys")
        )
        first = df.where(F.col("record_key").isNotNull()).groupBy("record_key").agg(
            F.min("delivery_day").alias("delivery_day")
        )
        new = first.groupBy("delivery_day").agg(F.count(F.lit(1)).alias("new_keys"))
        parts.append(
            per_day.join(new, "delivery_day", "left").select(
                F.lit(spec.name).alias("feed"), "delivery_day", "rows", "distinct_keys",
                F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
            )
        )
    return _union_all(parts)


def _lat_ok(c: str):
    return (F.col(c) >= -90.0) & (F.col(c) <= 90.0)


def _lng_ok(c: str):
    return (F.col(c) >= -180.0) & (F.col(c) <= 180.0)


def ride_flags(rides: DataFrame) -> DataFrame:
    """Curated rides with at least one untrustworthy value, one boolean per check."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    bad_coords = F.lit(False)
    for c in coords:
        bad_coords = bad_coords | F.col(c).isNull()
    bad_coords = bad_coords | F.coalesce(
        ~(_lat_ok("start_lat") & _lat_ok("end_lat") & _lng_ok("start_lng") & _lng_ok("end_lng")),
        F.lit(True),
    )
    flags = rides.select(
        "ride_id",
        F.col("vehicle_id").isNull().alias("missing_vehicle"),
        (F.col("time_ride_start").isNull() | F.col("time_ride_end").isNull()).alias("missing_time"),
        F.coalesce(F.col("time_ride_end") < F.col("time_ride_start"), F.lit(False)).alias("ends_before_start"),
        bad_coords.alias("bad_coordinates"),
        F.col("gross_amount").isNull().alias("missing_amount"),
        F.coalesce(F.col("gross_amount") <= 0, F.lit(False)).alias("nonpositive_amount"),
    )
    any_flag = F.lit(False)
    for c in flags.columns[1:]:
        any_flag = any_flag | F.col(c)
    return flags.where(any_flag)


# Exactly six characters, each a capital A-Z or a digit.
QR_CODE_PATTERN = r"\A[A-Z0-9]{6}\z"


def task_flags(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Curated tasks with a missing vehicle or time, resolution before creation, or a malformed code."""
    def flags(df: DataFrame, feed: str, code_check) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            "task_id",
            F.col("vehicle_id").isNull().alias("missing_vehicle"),
            (F.col("time_task_created").isNull() | F.col("time_task_resolved").isNull()).alias("missing_time"),
            F.coalesce(F.col("time_task_resolved") < F.col("time_task_created"), F.lit(False)).alias(
                "resolved_before_created"
            ),
            code_check.alias("bad_qr_code"),
        )

    d = flags(deployments, "deployments", F.lit(False))
    p = flags(
        pickups, "pickups",
        F.col("qr_code").isNull() | ~F.coalesce(F.col("qr_code").rlike(QR_CODE_PATTERN), F.lit(False)),
    )
    both = d.unionByName(p)
    return both.where(
        F.col("missing_vehicle") | F.col("missing_time") | F.col("resolved_before_created") | F.col("bad_qr_code")
    )


def ride_shares(rides: DataFrame, threshold: float = RIDE_SHARE_THRESHOLD) -> DataFrame:
    """Vehicles holding at least ``threshold`` of all curated rides (NULL-vehicle rides count in the total).

    Per-vehicle counts are a partially aggregated ``groupBy``; the total is a
    count taken first, a single number.
    """
    per_vehicle = rides.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rides")
    )
    total = rides.count()
    return per_vehicle.select(
        "vehicle_id", "rides", (F.col("rides") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= threshold)


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _feeds(spark: SparkSession, data_dir: str, with_source: bool = False) -> dict[str, DataFrame]:
    return {spec.name: read_feed(spark, data_dir, spec, with_source=with_source) for spec in FEEDS}


def conflicting_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys whose dedup winner rests on a tie-break rather than on time."""
    return conflicting_versions(_feeds(spark, data_dir))


def late_arrivals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed rows arrive how many days late, to size the correction window."""
    return late_arrivals(_feeds(spark, data_dir, with_source=True))


def daily_feed_volumes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and first-seen keys per feed and delivery day."""
    return daily_volumes(_feeds(spark, data_dir, with_source=True))


def ride_quality_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rides whose values cannot be trusted, with the failed checks."""
    return ride_flags(curated_rides(spark, data_dir))


def task_quality_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated deployments and pickups whose values cannot be trusted."""
    return task_flags(curated_feed(spark, data_dir, DEPLOYMENTS), curated_feed(spark, data_dir, PICKUPS))


def vehicle_ride_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles carrying at least one per cent of curated rides."""
    return ride_shares(curated_rides(spark, data_dir))


# Reference SQL (DuckDB) for the audits.
def _conflict_sql(spec: FeedSpec) -> str:
    cols = ", ".join(spec.column_names)
    return f"""SELECT '{spec.name}' AS feed, {spec.key} AS record_key, top AS version, count(*) AS variants
FROM (SELECT DISTINCT {cols} FROM {spec.name}) r
JOIN (SELECT {spec.key} AS k, max({spec.version}) AS top FROM {spec.name} GROUP BY {spec.key}) t
  ON r.{spec.key} = t.k AND r.{spec.version} IS NOT DISTINCT FROM t.top
GROUP BY {spec.key}, top HAVING count(*) >= 2"""


CONFLICTING_VERSIONS_SQL = " UNION ALL ".join(_conflict_sql(s) for s in FEEDS)


def _late_sql(spec: FeedSpec) -> str:
    return f"""SELECT '{spec.name}' AS feed,
  CAST(date_diff('day', CAST(timezone('UTC', {spec.version}) AS DATE),
       strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE) - 1 AS INTEGER) AS days_late
FROM {spec.name} WHERE {spec.version} IS NOT NULL"""


LATE_ARRIVALS_SQL = (
    "SELECT feed, days_late, count(*) AS rows FROM ("
    + " UNION ALL ".join(_late_sql(s) for s in FEEDS)
    + ") WHERE days_late >= 1 GROUP BY feed, days_late"
)


def _volume_sql(spec: FeedSpec) -> str:
    return f"""SELECT '{spec.name}' AS feed, d.delivery_day, d.rows, d.distinct_keys,
  (SELECT count(*) FROM (SELECT {spec.key}, min(dd) AS first_day FROM
      (SELECT {spec.key}, strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS dd
       FROM {spec.name}) WHERE {spec.key} IS NOT NULL GROUP BY {spec.key}) f
   WHERE f.first_day = d.delivery_day) AS new_keys
FROM (SELECT strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS delivery_day,
        count(*) AS rows, count(DISTINCT {spec.key}) AS distinct_keys
      FROM {spec.name} GROUP BY 1) d"""


DAILY_FEED_VOLUMES_SQL = " UNION ALL ".join(_volume_sql(s) for s in FEEDS)

RIDE_QUALITY_FLAGS_SQL = f"""WITH {CURATED_FEEDS_SQL},
f AS (SELECT ride_id,
  vehicle_id IS NULL AS missing_vehicle,
  time_ride_start IS NULL OR time_ride_end IS NULL AS missing_time,
  coalesce(time_ride_end < time_ride_start, false) AS ends_before_start,
  start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
    OR NOT (start_lat BETWEEN -90 AND 90 AND end_lat BETWEEN -90 AND 90
            AND start_lng BETWEEN -180 AND 180 AND end_lng BETWEEN -180 AND 180) AS bad_coordinates,
  gross_amount IS NULL AS missing_amount,
  coalesce(gross_amount <= 0, false) AS nonpositive_amount
  FROM cur_rides)
SELECT * FROM f WHERE missing_vehicle OR missing_time OR ends_before_start OR bad_coordinates
  OR missing_amount OR nonpositive_amount"""

TASK_QUALITY_FLAGS_SQL = f"""WITH {CURATED_FEEDS_SQL},
f AS (
  SELECT 'deployments' AS feed, task_id, vehicle_id IS NULL AS missing_vehicle,
    time_task_created IS NULL OR time_task_resolved IS NULL AS missing_time,
    coalesce(time_task_resolved < time_task_created, false) AS resolved_before_created,
    false AS bad_qr_code
  FROM cur_deployments
  UNION ALL
  SELECT 'pickups', task_id, vehicle_id IS NULL,
    time_task_created IS NULL OR time_task_resolved IS NULL,
    coalesce(time_task_resolved < time_task_created, false),
    qr_code IS NULL OR NOT regexp_full_match(qr_code, '[A-Z0-9]{{6}}')
  FROM cur_pickups)
SELECT * FROM f WHERE missing_vehicle OR missing_time OR resolved_before_created OR bad_qr_code"""

VEHICLE_RIDE_SHARE_SQL = f"""WITH {CURATED_FEEDS_SQL},
t AS (SELECT count(*) AS total FROM cur_rides)
SELECT vehicle_id, count(*) AS rides, count(*) / any_value(t.total) AS share
FROM cur_rides, t WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
HAVING count(*) / any_value(t.total) >= 0.01"""
