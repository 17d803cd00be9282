"""Lookups: each key's report of top last-cycle rides, topped up with recent deployments.

A lookup key of six characters is a QR code, any other a vehicle id.  A key's
report holds up to five items: its highest-grossing rides of the matching last
cycles first, then its most recently resolved deployments from the whole
history for the slots left.  Keys are answered as a table, all in one job.

Plan: top-k lists are computed per *reach key* (the code or vehicle id by which
a row can be found) before any join with the requested keys.  ``row_number() <=
k`` keeps at most k rows per reach key in every map partition, so a vehicle
with a huge share of rides ships only k rows per partition, and the join with
the keys sees at most k rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.keys import key_mode, reach_keys
from fleetlens.functions.text import (
    LINE_SEPARATOR,
    NO_RECORD_SENTENCE,
    deployment_line,
    ride_line,
)
from fleetlens.operators.skew import salted_join
from fleetlens.operators.topk import backfill, top_k_per_group
from fleetlens.plans.curated import CURATED_FEEDS_SQL
from fleetlens.plans.cycles import _LAST_CYCLE_CTES, serving_frames
from fleetlens.sources.tables import read_table

DEFAULT_K = 5

def require_string_keys(keys: DataFrame) -> None:
    """Keys are text; a numeric key column is a caller error, not a key that finds nothing."""
    dtype = keys.schema["lookup_key"].dataType
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"lookup_key must be a string column, not {dtype.simpleString()}")


def keys_frame(spark: SparkSession, *keys: str) -> DataFrame:
    """A keys table from Python strings; any other type raises ``TypeError``."""
    for k in keys:
        if not isinstance(k, str):
            raise TypeError(f"lookup key must be a str, not {type(k).__name__}")
    return spark.createDataFrame([(k,) for k in keys], "lookup_key string")


def lookup_keys(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL lookup keys of a request log."""
    return requests.where(F.col("lookup_key").isNotNull()).select("lookup_key").distinct()


def classify_keys(keys: DataFrame) -> DataFrame:
    return keys.select("lookup_key", key_mode("lookup_key").alias("mode"))


def _by_reach_key(df: DataFrame) -> DataFrame:
    return df.withColumn("lookup_key", F.explode(reach_keys("vehicle_id", "qr_code")))


def ride_order():
    return [
        F.col("gross_amount").desc_nulls_last(),
        F.col("ride_id").asc_nulls_last(),
        F.col("qr_code").asc_nulls_last(),
        F.col("pickup_task_id").asc_nulls_last(),
    ]


def deployment_order():
    return [
        F.col("time_task_resolved").desc_nulls_last(),
        F.col("task_id").asc_nulls_last(),
        F.col("qr_code").asc_nulls_last(),
    ]


def matching_rides(keys: DataFrame, rides_in_cycles: DataFrame) -> DataFrame:
    """Every last-cycle ride whose routed column equals a key exactly; a hot key is split over tasks."""
    return salted_join(_by_reach_key(rides_in_cycles), keys.select("lookup_key"), "lookup_key")


def top_rides(keys: DataFrame, rides_in_cycles: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per key, its k highest-grossing last-cycle rides, ranked 1..k."""
    ranked = top_k_per_group(_by_reach_key(rides_in_cycles), ["lookup_key"], ride_order(), k)
    return ranked.join(keys.select("lookup_key"), "lookup_key")


def recent_deployments(keys: DataFrame, keymapped: DataFrame, n: int = DEFAULT_K) -> DataFrame:
    """Per key, its n most recently resolved code-mapped deployments, ranked 1..n."""
    ranked = top_k_per_group(_by_reach_key(keymapped), ["lookup_key"], deployment_order(), n)
    return ranked.join(keys.select("lookup_key"), "lookup_key")


def vehicle_reports(
    keys: DataFrame, rides_in_cycles: DataFrame, keymapped: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Report items per key in slots 1..k: rides first, then deployments for the slots left."""
    require_string_keys(keys)
    rides = top_rides(keys, rides_in_cycles, k).select(
        "lookup_key", "rank", F.lit("ride").alias("kind"), F.col("ride_id").alias("item_id"),
        "vehicle_id", "qr_code", "gross_amount", "ride_distance",
        "start_lat", "start_lng", "end_lat", "end_lng",
    )
    deps = recent_deployments(keys, keymapped, k).select(
        "lookup_key", "rank", F.lit("deployment").alias("kind"), F.col("task_id").alias("item_id"),
        "vehicle_id", "qr_code", "time_task_created", "time_task_resolved",
    )
    filled = backfill(rides, deps, ["lookup_key"], "rank", k)
    return filled.select(
        "lookup_key", F.col("slot").cast("int").alias("slot"), "kind", "item_id", "vehicle_id",
        "qr_code",
        F.col("gross_amount").cast("double").alias("gross_amount"),
        F.col("ride_distance").cast("double").alias("ride_distance"),
        F.col("start_lat").cast("double").alias("start_lat"),
        F.col("start_lng").cast("double").alias("start_lng"),
        F.col("end_lat").cast("double").alias("end_lat"),
        F.col("end_lng").cast("double").alias("end_lng"),
        F.col("time_task_created").cast("timestamp").alias("time_task_created"),
        F.col("time_task_resolved").cast("timestamp").alias("time_task_resolved"),
    )


def report_lines(report_rows: DataFrame) -> DataFrame:
    """The text line of each report item."""
    as_deployment = report_rows.withColumnRenamed("item_id", "task_id")
    line = F.when(F.col("kind") == "ride", ride_line()).otherwise(deployment_line())
    return as_deployment.select("lookup_key", "slot", line.alias("line"))


def report_texts(keys: DataFrame, report_rows: DataFrame) -> DataFrame:
    """One report per key: its lines in slot order joined by '<br>', or the no-record sentence.

    A key has at most k lines, so gathering them is bounded per key.
    """
    lines = report_lines(report_rows)
    joined = lines.groupBy("lookup_key").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("slot", "line"))), lambda x: x["line"]
            ),
            LINE_SEPARATOR,
        ).alias("report")
    )
    return keys.select("lookup_key").join(joined, "lookup_key", "left").select(
        "lookup_key", F.coalesce(F.col("report"), F.lit(NO_RECORD_SENTENCE)).alias("report")
    )


def reports_for_keys(keys: DataFrame, frames: dict[str, DataFrame], k: int = DEFAULT_K) -> DataFrame:
    rows = vehicle_reports(keys, frames["cycle_rides"], frames["keymapped"], k)
    return report_texts(keys, rows)


def report_for_key(frames: dict[str, DataFrame], key: str) -> str:
    """The report text of one key, for callers that serve a single request."""
    spark = frames["cycle_rides"].sparkSession
    keys = keys_frame(spark, key)
    return reports_for_keys(keys, frames).collect()[0]["report"]


def known_keys(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Every key a user could ask for: known vehicle ids and every code seen on a pickup."""
    k = (
        deployments.select(F.col("vehicle_id").alias("lookup_key"))
        .union(pickups.select(F.col("vehicle_id").alias("lookup_key")))
        .union(pickups.select(F.col("qr_code").alias("lookup_key")))
    )
    return k.where(F.col("lookup_key").isNotNull()).distinct()


def unmatched_hints(keys: DataFrame, report_rows: DataFrame, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Why a key finds nothing: 'known' under another route, 'space_or_case' near-miss, or 'unknown'."""
    found = report_rows.select("lookup_key").distinct()
    missing = keys.select("lookup_key").join(found, "lookup_key", "left_anti")
    vehicles = (
        deployments.select("vehicle_id").union(pickups.select("vehicle_id"))
        .where(F.col("vehicle_id").isNotNull()).distinct()
    )
    codes = pickups.where(F.col("qr_code").isNotNull()).select("qr_code").distinct()
    known = vehicles.select(F.col("vehicle_id").alias("_s")).union(codes.select(F.col("qr_code").alias("_s"))).distinct()
    trimmed = F.regexp_replace("lookup_key", r"^\s+|\s+$", "")
    squeezed = F.translate(
        F.regexp_replace("lookup_key", r"\s", ""),
        "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    )
    cand = missing.select("lookup_key", trimmed.alias("_trim"), squeezed.alias("_squeeze"))
    exact = known.select(F.col("_s").alias("lookup_key"), F.lit(True).alias("_known"))
    by_vehicle = vehicles.select(F.col("vehicle_id").alias("_trim"), F.lit(True).alias("_near_v"))
    by_code = codes.select(F.col("qr_code").alias("_squeeze"), F.lit(True).alias("_near_c"))
    hinted = (
        cand.join(exact, "lookup_key", "left")
        .join(by_vehicle, "_trim", "left")
        .join(by_code, "_squeeze", "left")
    )
    hint = (
        F.when(F.col("_known").isNotNull(), "known")
        .when(F.col("_near_v").isNotNull() | F.col("_near_c").isNotNull(), "space_or_case")
        .otherwise("unknown")
    )
    return hinted.select("lookup_key", hint.alias("hint"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_keys(read_table(spark, data_dir, "lookup_requests").select("lookup_key"))


def key_classify_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each requested key: six characters is a QR code, anything else a vehicle id."""
    return classify_keys(_request_keys(spark, data_dir))


def key_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every last-cycle ride that each requested key finds by its route."""
    f = serving_frames(spark, data_dir)
    return matching_rides(_request_keys(spark, data_dir), f["cycle_rides"]).select(
        "lookup_key", "pickup_task_id", "ride_id", "vehicle_id", "qr_code", "gross_amount", "ride_distance"
    )


def top_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested key, its five highest-grossing last-cycle rides."""
    f = serving_frames(spark, data_dir)
    return top_rides(_request_keys(spark, data_dir), f["cycle_rides"]).select(
        "lookup_key", F.col("rank").cast("int").alias("rank"), "ride_id", "vehicle_id", "qr_code",
        "gross_amount", "ride_distance", "start_lat", "start_lng", "end_lat", "end_lng",
    )


def recent_deployments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested key, its five most recently resolved deployments."""
    f = serving_frames(spark, data_dir)
    return recent_deployments(_request_keys(spark, data_dir), f["keymapped"]).select(
        "lookup_key", F.col("rank").cast("int").alias("rank"), "task_id", "vehicle_id", "qr_code",
        "time_task_created", "time_task_resolved",
    )


def vehicle_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship lookup: report items of every requested key."""
    f = serving_frames(spark, data_dir)
    return vehicle_reports(_request_keys(spark, data_dir), f["cycle_rides"], f["keymapped"])


def vehicle_report_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report text the lookup service returns for every requested key."""
    return reports_for_keys(_request_keys(spark, data_dir), serving_frames(spark, data_dir))


def ride_line_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each last-cycle ride rendered as its report line."""
    return serving_frames(spark, data_dir)["cycle_rides"].select(
        "pickup_task_id", "ride_id", ride_line().alias("line")
    )


def deployment_line_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code-mapped deployment rendered as its report line."""
    return serving_frames(spark, data_dir)["keymapped"].select(
        "task_id", "qr_code", deployment_line().alias("line")
    )


def full_key_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of every key a user could ask for, precomputed."""
    f = serving_frames(spark, data_dir)
    return reports_for_keys(known_keys(f["deployments"], f["pickups"]), f)


def answer_requests(requests: DataFrame, rides_in_cycles: DataFrame, keymapped: DataFrame) -> DataFrame:
    """Every request with a key answered with its report text, from given serving tables.

    Reports are computed once per distinct key and joined back to the requests,
    so a key asked for very often costs one report, and its requests are split
    over several tasks for the join.
    """
    asked = requests.where(F.col("lookup_key").isNotNull())
    keys = lookup_keys(asked)
    texts = report_texts(keys, vehicle_reports(keys, rides_in_cycles, keymapped))
    return salted_join(asked, texts, "lookup_key").select("request_id", "lookup_key", "requested_at", "report")


def request_log_answers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered with its key's current report text."""
    f = serving_frames(spark, data_dir)
    return answer_requests(read_table(spark, data_dir, "lookup_requests"), f["cycle_rides"], f["keymapped"])


def unmatched_key_hints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested keys that find nothing, with a hint why."""
    f = serving_frames(spark, data_dir)
    keys = _request_keys(spark, data_dir)
    rows = vehicle_reports(keys, f["cycle_rides"], f["keymapped"])
    return unmatched_hints(keys, rows, f["deployments"], f["pickups"])


# Reference SQL (DuckDB) for the lookup relations.  It joins keys with a CASE
# expression, the plainest statement of the routing rule.
def _report_ctes(keys_sql: str) -> str:
    return _LAST_CYCLE_CTES + """,
keymap AS (SELECT DISTINCT vehicle_id, qr_code FROM cur_pickups),
mapped AS (SELECT d.task_id, d.vehicle_id, k.qr_code, d.time_task_created, d.time_task_resolved
           FROM cur_deployments d LEFT JOIN keymap k ON d.vehicle_id = k.vehicle_id),
keys AS (""" + keys_sql + """),
best AS (
  SELECT k.lookup_key, c.*, row_number() OVER (PARTITION BY k.lookup_key
    ORDER BY c.gross_amount DESC NULLS LAST, c.ride_id, c.qr_code NULLS LAST, c.pickup_task_id) AS rank
  FROM keys k JOIN cycle_rides c
    ON k.lookup_key = CASE WHEN length(k.lookup_key) = 6 THEN c.qr_code ELSE c.vehicle_id END),
recent AS (
  SELECT k.lookup_key, m.*, row_number() OVER (PARTITION BY k.lookup_key
    ORDER BY m.time_task_resolved DESC NULLS LAST, m.task_id, m.qr_code NULLS LAST) AS rank
  FROM keys k JOIN mapped m
    ON k.lookup_key = CASE WHEN length(k.lookup_key) = 6 THEN m.qr_code ELSE m.vehicle_id END),
nrides AS (SELECT lookup_key, count(*) AS r FROM best WHERE rank <= 5 GROUP BY lookup_key),
report AS (
  SELECT lookup_key, CAST(rank AS INTEGER) AS slot, 'ride' AS kind, ride_id AS item_id, vehicle_id, qr_code,
    gross_amount, ride_distance, start_lat, start_lng, end_lat, end_lng,
    CAST(NULL AS TIMESTAMPTZ) AS time_task_created, CAST(NULL AS TIMESTAMPTZ) AS time_task_resolved
  FROM best WHERE rank <= 5
  UNION ALL
  SELECT d.lookup_key, CAST(d.rank + coalesce(n.r, 0) AS INTEGER), 'deployment', d.task_id, d.vehicle_id,
    d.qr_code, NULL, NULL, NULL, NULL, NULL, NULL, d.time_task_created, d.time_task_resolved
  FROM recent d LEFT JOIN nrides n ON n.lookup_key = d.lookup_key
  WHERE d.rank + coalesce(n.r, 0) <= 5)"""



_REQUEST_KEYS_SQL = "SELECT DISTINCT lookup_key FROM lookup_requests WHERE lookup_key IS NOT NULL"
_KNOWN_KEYS_SQL = """SELECT vehicle_id AS lookup_key FROM cur_deployments WHERE vehicle_id IS NOT NULL
  UNION SELECT vehicle_id FROM cur_pickups WHERE vehicle_id IS NOT NULL
  UNION SELECT qr_code FROM cur_pickups WHERE qr_code IS NOT NULL"""
_REPORT_CTES = _report_ctes(_REQUEST_KEYS_SQL)

_RIDE_LINE_SQL = """'Gross amount: ' || coalesce(printf('%.2f', gross_amount), 'None')
  || ', Ride distance: ' || coalesce(printf('%.2f', ride_distance), 'None')
  || ', Start: (' || coalesce(printf('%.6f', start_lng), 'None') || ', ' || coalesce(printf('%.6f', start_lat), 'None')
  || '), End: (' || coalesce(printf('%.6f', end_lng), 'None') || ', ' || coalesce(printf('%.6f', end_lat), 'None') || ').'"""

_DEPLOYMENT_LINE_SQL = """'Task ID: ' || coalesce({task}, 'None') || ', Vehicle ID: ' || coalesce(vehicle_id, 'None')
  || ', QR Code: ' || coalesce(qr_code, 'None') || ', Task timeline: '
  || coalesce(strftime(timezone('UTC', time_task_created), '%Y-%m-%d %H:%M:%S'), 'None') || ' -> '
  || coalesce(strftime(timezone('UTC', time_task_resolved), '%Y-%m-%d %H:%M:%S'), 'None')"""

_TEXT_TAIL = """,
lines AS (
  SELECT lookup_key, slot, CASE WHEN kind = 'ride' THEN """ + _RIDE_LINE_SQL + """
    ELSE """ + _DEPLOYMENT_LINE_SQL.format(task="item_id") + """ END AS line FROM report),
texts AS (
  SELECT k.lookup_key, coalesce((SELECT string_agg(line, '<br>' ORDER BY slot) FROM lines l
                                 WHERE l.lookup_key = k.lookup_key), 'This query didn''t hit any record.') AS report
  FROM keys k)"""

KEY_CLASSIFY_SQL = """SELECT DISTINCT lookup_key,
  CASE WHEN length(lookup_key) = 6 THEN 'qr_code' ELSE 'vehicle_id' END AS mode
FROM lookup_requests WHERE lookup_key IS NOT NULL"""

KEY_LOOKUP_SQL = _REPORT_CTES + """
SELECT k.lookup_key, c.pickup_task_id, c.ride_id, c.vehicle_id, c.qr_code, c.gross_amount, c.ride_distance
FROM keys k JOIN cycle_rides c
  ON k.lookup_key = CASE WHEN length(k.lookup_key) = 6 THEN c.qr_code ELSE c.vehicle_id END"""

TOP_RIDES_SQL = _REPORT_CTES + """
SELECT lookup_key, CAST(rank AS INTEGER) AS rank, ride_id, vehicle_id, qr_code, gross_amount, ride_distance,
  start_lat, start_lng, end_lat, end_lng FROM best WHERE rank <= 5"""

RECENT_DEPLOYMENTS_SQL = _REPORT_CTES + """
SELECT lookup_key, CAST(rank AS INTEGER) AS rank, task_id, vehicle_id, qr_code, time_task_created,
  time_task_resolved FROM recent WHERE rank <= 5"""

VEHICLE_REPORT_SQL = _REPORT_CTES + " SELECT * FROM report"

RIDE_LINE_SQL = _LAST_CYCLE_CTES + " SELECT pickup_task_id, ride_id, " + _RIDE_LINE_SQL + " AS line FROM cycle_rides"

DEPLOYMENT_LINE_SQL = f"""WITH {CURATED_FEEDS_SQL},
keymap AS (SELECT DISTINCT vehicle_id, qr_code FROM cur_pickups),
mapped AS (SELECT d.task_id, d.vehicle_id, k.qr_code, d.time_task_created, d.time_task_resolved
           FROM cur_deployments d LEFT JOIN keymap k ON d.vehicle_id = k.vehicle_id)
SELECT task_id, qr_code, """ + _DEPLOYMENT_LINE_SQL.format(task="task_id") + " AS line FROM mapped"

VEHICLE_REPORT_TEXT_SQL = _REPORT_CTES + _TEXT_TAIL + " SELECT lookup_key, report FROM texts"

FULL_KEY_REPORTS_SQL = _report_ctes(_KNOWN_KEYS_SQL) + _TEXT_TAIL + " SELECT lookup_key, report FROM texts"

REQUEST_LOG_ANSWERS_SQL = _REPORT_CTES + _TEXT_TAIL + """
SELECT r.request_id, r.lookup_key, r.requested_at, t.report
FROM lookup_requests r JOIN texts t ON t.lookup_key = r.lookup_key"""

UNMATCHED_KEY_HINTS_SQL = _REPORT_CTES + """,
known AS (""" + _KNOWN_KEYS_SQL + """),
vehicles AS (SELECT vehicle_id FROM cur_deployments UNION SELECT vehicle_id FROM cur_pickups),
codes AS (SELECT qr_code FROM cur_pickups)
SELECT k.lookup_key,
  CASE WHEN k.lookup_key IN (SELECT lookup_key FROM known) THEN 'known'
       WHEN regexp_replace(k.lookup_key, '^\\s+|\\s+$', '', 'g') IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
         OR translate(regexp_replace(k.lookup_key, '\\s', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (SELECT qr_code FROM codes WHERE qr_code IS NOT NULL) THEN 'space_or_case'
       ELSE 'unknown' END AS hint
FROM keys k WHERE k.lookup_key NOT IN (SELECT lookup_key FROM report)"""
