"""Keeping curated and serving tables current without rebuilding everything.

* CSV export of the curated feeds and the typed load of those files;
* merging a later delivery into a curated table (inserted, updated, unchanged);
* recomputing the last-cycle rides only for vehicles a delivery touches;
* refreshing stored reports that are over an hour old.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.feeds import DEPLOYMENTS, FEEDS, PICKUPS, RIDES, FeedSpec
from fleetlens.functions.timeparts import delivery_day
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.operators.skew import salted_join
from fleetlens.plans.cycles import CYCLE_RIDE_COLUMNS, _LAST_CYCLE_CTES, serving_frames, serving_frames_from
from fleetlens.plans.curated import CURATED_FEEDS_SQL, curated_feed
from fleetlens.plans.reports import lookup_keys, reports_for_keys
from fleetlens.sources.buckets import BUCKETS, create_bucketed, replace_buckets, touched_buckets
from fleetlens.sources.csvfiles import curated_lines, read_curated_csv
from fleetlens.sources.store import TableStore, output_root, pinned, publish_table
from fleetlens.sources.tables import read_feed, read_table

# Deliveries on or after this day form the later batch in the upsert and
# targeted refresh jobs.
DEFAULT_CUTOFF = dt.date(2024, 4, 15)
# Reports are reused while younger than this many seconds.
REPORT_TTL_SECONDS = 3600
# The moment report upkeep runs at, in UTC.
DEFAULT_AS_OF = dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# CSV export and load.

def export_curated_csv(store: TableStore, curated: dict[str, DataFrame]) -> DataFrame:
    """Write each curated feed as a headerless CSV folder; returns the written lines."""
    out = None
    for spec in FEEDS:
        lines = curated_lines(curated[spec.name], spec)
        store.write_text(f"curated_csv_{spec.name}", lines.select("line"))
        out = lines if out is None else out.unionByName(lines)
    return out


def load_curated_csv(spark: SparkSession, store: TableStore, spec: FeedSpec, table: str) -> DataFrame:
    """Load a feed's latest curated CSV folder into a typed table registered as ``table``."""
    csv_path = store.latest_path(f"curated_csv_{spec.name}")
    if csv_path is None:
        raise FileNotFoundError(f"no curated CSV written for {spec.name}")
    path = store.write(table, read_curated_csv(spark, csv_path, spec))
    publish_table(spark, table, path)
    return spark.table(table)


def curated_csv_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated feeds written as headerless CSV folders; returns each record's line as written."""
    curated = {spec.name: curated_feed(spark, data_dir, spec) for spec in FEEDS}
    return export_curated_csv(TableStore(spark), curated)


def curated_table_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated feeds as CSV, load them into typed tables by name; returns the rides table."""
    store = TableStore(spark)
    curated = {spec.name: curated_feed(spark, data_dir, spec) for spec in FEEDS}
    export_curated_csv(store, curated)
    load_curated_csv(spark, store, DEPLOYMENTS, "fleet_deployments")
    load_curated_csv(spark, store, PICKUPS, "fleet_pickups")
    return load_curated_csv(spark, store, RIDES, "fleet_rides")


# ---------------------------------------------------------------------------
# Upsert of a later delivery.

def _delivered_from(cutoff: dt.date):
    return F.coalesce(delivery_day("source_file") >= F.lit(cutoff), F.lit(False))


def upsert_curated(stored: DataFrame, batch: DataFrame, spec: FeedSpec) -> DataFrame:
    """Merge ``batch`` rows into the curated ``stored`` table by the feed's winner rule.

    Returns every key of either side with its merged row and ``action``:
    'inserted' (key not stored), 'updated' (winner differs from the stored row)
    or 'unchanged'.  Only keys present in the batch are re-ranked; the rest of
    the stored table passes through an anti-join.
    """
    cols = spec.column_names
    batch = batch.select(*cols)
    keys = batch.select(spec.key).distinct()
    touched_stored = stored.join(keys, spec.key, "left_semi")
    merged = latest_feed_rows(touched_stored.unionByName(batch), spec)
    before = touched_stored.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    compared = merged.join(before, merged[spec.key] == before[f"_old_{spec.key}"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    action = (
        F.when(F.col(f"_old_{spec.key}").isNull(), "inserted")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    changed = compared.select(*cols, action.alias("action"))
    untouched = stored.join(keys, spec.key, "left_anti").select(*cols, F.lit("unchanged").alias("action"))
    return untouched.unionByName(changed)


def merge_delivery(
    spark: SparkSession, table: str, batch: DataFrame, spec: FeedSpec, folder: str, buckets: int = BUCKETS
) -> tuple[DataFrame, list[int]]:
    """Merge ``batch`` into the bucketed curated ``table``; only partitions with keys of the batch are read and written.

    ``folder`` is a new folder for their contents. Returns the merged rows of these partitions with ``action`` as in
    :func:`upsert_curated`, and the partitions. Merging the same batch again changes no row.
    """
    touched = touched_buckets(batch, spec.key, buckets)
    stored = spark.table(table).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = upsert_curated(stored, batch, spec)
    if not touched:
        return merged, touched
    replace_buckets(spark, table, merged, spec.key, touched, folder, buckets)
    return spark.read.schema(merged.schema).parquet(folder), touched


def curated_upsert_query(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Merge rides delivered from ``cutoff`` on into the curated rides delivered before it.

    The curated rides are a table of this run alone: its files stay, its name leaves the catalog at the end.
    """
    rides = read_feed(spark, data_dir, RIDES, with_source=True)
    later = _delivered_from(cutoff)
    table = f"curated_rides_{uuid.uuid4().hex}"
    folder = posixpath.join(output_root(spark), table)
    before = posixpath.join(folder, "before")
    create_bucketed(table, latest_feed_rows(rides.where(~later), RIDES), RIDES.key, before)
    merged, touched = merge_delivery(spark, table, rides.where(later), RIDES, posixpath.join(folder, "merged"))
    spark.sql(f"DROP TABLE {table}")
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in RIDES.schema]
    others = spark.read.schema(", ".join([*columns, "bucket int"])).parquet(before).where(~F.col("bucket").isin(touched))
    return merged.select(*RIDES.column_names, "action").unionByName(others.select(*RIDES.column_names, F.lit("unchanged").alias("action")))


# ---------------------------------------------------------------------------
# Targeted refresh of the cycle rides.

def affected_vehicles(feeds: dict[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """Vehicles on any row of any record key that has a row delivered on or after ``cutoff``.

    A window over the key carries the late delivery to the record's other rows, so each feed is read and shuffled once.
    """
    parts = []
    for spec in FEEDS:
        rows = feeds[spec.name].where(F.col(spec.key).isNotNull()).select(spec.key, "vehicle_id", _delivered_from(cutoff).alias("_late"))
        touched = F.max("_late").over(Window.partitionBy(spec.key))
        parts.append(rows.withColumn("_touched", touched).where("_touched").select("vehicle_id"))
    return parts[0].union(parts[1]).union(parts[2]).where(F.col("vehicle_id").isNotNull()).distinct()


def curated_for_vehicles(df: DataFrame, spec: FeedSpec, vehicles: DataFrame) -> DataFrame:
    """Curated rows whose winning version belongs to one of ``vehicles``; rows without a record key are left out.

    The rows are kept in the shared folder, as the modelling reads them several times.
    """
    winners = latest_feed_rows(df.where(F.col(spec.key).isNotNull()), spec)
    return salted_join(winners, vehicles, "vehicle_id", "left_semi", counted=df).transform(pinned)


def refresh_affected_cycle_rides(
    store: TableStore, feeds: dict[str, DataFrame], cutoff: dt.date
) -> DataFrame:
    """Recompute cycle rides for affected vehicles and splice them into the stored table."""
    vehicles = store.spark.read.parquet(store.write("affected_vehicles", affected_vehicles(feeds, cutoff)))
    cur = {spec.name: curated_for_vehicles(feeds[spec.name].select(*spec.column_names), spec, vehicles) for spec in FEEDS}
    fresh = serving_frames_from(cur["deployments"], cur["pickups"], cur["rides"])["cycle_rides"]
    fresh_path = store.write("affected_cycle_rides", fresh)
    fresh = store.spark.read.parquet(fresh_path)
    stored = store.read("cycle_rides_incremental")
    kept = stored.join(vehicles, "vehicle_id", "left_anti").select(*CYCLE_RIDE_COLUMNS)
    store.write("cycle_rides_incremental", kept.unionByName(fresh.select(*CYCLE_RIDE_COLUMNS)))
    return fresh


def affected_vehicle_refresh_query(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Cycle rides recomputed only for vehicles that deliveries from ``cutoff`` on touch."""
    feeds = {spec.name: read_feed(spark, data_dir, spec, with_source=True) for spec in FEEDS}
    before = {
        spec.name: latest_feed_rows(feeds[spec.name].where(~_delivered_from(cutoff)), spec) for spec in FEEDS
    }
    store = TableStore(spark)
    base = serving_frames_from(before["deployments"], before["pickups"], before["rides"])["cycle_rides"]
    store.write("cycle_rides_incremental", base)
    return refresh_affected_cycle_rides(store, feeds, cutoff).select(*CYCLE_RIDE_COLUMNS)


# ---------------------------------------------------------------------------
# Report upkeep.

def refresh_reports(
    keys: DataFrame,
    cache: DataFrame,
    frames: dict[str, DataFrame],
    as_of: dt.datetime = DEFAULT_AS_OF,
    ttl_seconds: int = REPORT_TTL_SECONDS,
) -> DataFrame:
    """Per key: the stored report if under ``ttl_seconds`` old at ``as_of``, else a recomputed one.

    A key's entry is its newest stored report computed at or before ``as_of``
    (ties to the greatest report text), found with a partially aggregated
    ``max`` so that often-cached keys cost no more than others.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    entries = (
        cache.where(F.col("computed_at") <= as_of_col)
        .groupBy(F.col("cache_key").alias("lookup_key"))
        .agg(F.max(F.struct("computed_at", "report")).alias("_e"))
    )
    fresh_cond = as_of_col < F.col("_e.computed_at") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    judged = keys.select("lookup_key").join(entries, "lookup_key", "left").withColumn(
        "_fresh", F.coalesce(fresh_cond, F.lit(False))
    )
    reused = judged.where("_fresh").select(
        "lookup_key", F.col("_e.report").alias("report"), F.col("_e.computed_at").alias("computed_at"),
        F.lit(True).alias("reused"),
    )
    stale = judged.where(~F.col("_fresh")).select("lookup_key")
    recomputed = reports_for_keys(stale, frames).select(
        "lookup_key", "report", as_of_col.alias("computed_at"), F.lit(False).alias("reused")
    )
    return reused.unionByName(recomputed)


def report_refresh_query(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, ttl_seconds: int = REPORT_TTL_SECONDS
) -> DataFrame:
    """Reuse fresh stored reports, recompute the rest, and store the recomputed ones as a new version."""
    keys = lookup_keys(read_table(spark, data_dir, "lookup_requests").select("lookup_key"))
    cache = read_table(spark, data_dir, "report_cache").select("cache_key", "report", "computed_at")
    store = TableStore(spark)
    result_path = store.write("report_refresh", refresh_reports(keys, cache, serving_frames(spark, data_dir), as_of, ttl_seconds))
    result = spark.read.parquet(result_path)
    added = result.where(~F.col("reused")).select(
        F.col("lookup_key").alias("cache_key"), "report", "computed_at"
    )
    store.write("report_cache", cache.unionByName(added))
    return result


# Reference SQL (DuckDB).
CURATED_UPSERT_SQL = f"""WITH {CURATED_FEEDS_SQL},
src AS (SELECT *, strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS dday FROM rides),
old AS (SELECT ride_id, vehicle_id, time_ride_start, time_ride_end, start_lat, start_lng, end_lat, end_lng,
               gross_amount FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY time_ride_end DESC NULLS LAST,
  vehicle_id NULLS LAST, time_ride_start NULLS LAST, start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST,
  end_lng NULLS LAST, gross_amount NULLS LAST) AS rn FROM src WHERE NOT coalesce(dday >= DATE '2024-04-15', false))
  WHERE rn = 1)
SELECT c.*, CASE WHEN o.ride_id IS NULL THEN 'inserted'
  WHEN c.vehicle_id IS NOT DISTINCT FROM o.vehicle_id AND c.time_ride_start IS NOT DISTINCT FROM o.time_ride_start
   AND c.time_ride_end IS NOT DISTINCT FROM o.time_ride_end AND c.start_lat IS NOT DISTINCT FROM o.start_lat
   AND c.start_lng IS NOT DISTINCT FROM o.start_lng AND c.end_lat IS NOT DISTINCT FROM o.end_lat
   AND c.end_lng IS NOT DISTINCT FROM o.end_lng AND c.gross_amount IS NOT DISTINCT FROM o.gross_amount
  THEN 'unchanged' ELSE 'updated' END AS action
FROM cur_rides c LEFT JOIN old o ON c.ride_id = o.ride_id"""

AFFECTED_VEHICLE_REFRESH_SQL = _LAST_CYCLE_CTES + """,
touched AS (
  SELECT DISTINCT vehicle_id FROM deployments WHERE task_id IN (SELECT task_id FROM deployments
    WHERE strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d')::DATE >= DATE '2024-04-15')
  UNION SELECT DISTINCT vehicle_id FROM pickups WHERE task_id IN (SELECT task_id FROM pickups
    WHERE strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d')::DATE >= DATE '2024-04-15')
  UNION SELECT DISTINCT vehicle_id FROM rides WHERE ride_id IN (SELECT ride_id FROM rides
    WHERE strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d')::DATE >= DATE '2024-04-15'))
SELECT * FROM cycle_rides WHERE vehicle_id IN (SELECT vehicle_id FROM touched WHERE vehicle_id IS NOT NULL)"""
