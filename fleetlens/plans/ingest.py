"""Daily ingest and the full daily run.

Ingest reads the raw lines of every delivery file that matches a feed pattern,
parses and validates them, keeps the latest version of each record, and writes:

* ``curated_<feed>``: one row per record key, the feed columns in file order;
* ``quarantine``: every rejected line with the first reason it fails;
* ``ingest_audit``: labelled counts ``(feed, stage, n)``;
* ``ingest_summary``: the one-line sentence of loaded and discarded records.

Modelling then rebuilds the serving tables (code-mapped deployments and the
rides of each vehicle's last cycle) from the curated feeds.  All tables of a run
are committed together, so a failed run leaves the last good tables in place and
a rerun gives the same tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import DEPLOYMENTS, FEEDS, PICKUPS, RIDES, FeedSpec
from fleetlens.functions.text import dedup_message
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.plans.cycles import CYCLE_RIDE_COLUMNS, serving_frames_from
from fleetlens.sources import lines as L
from fleetlens.sources.store import TableStore, pinned
from fleetlens.sources.tables import read_feed, read_table

_IGNORED = ("blank", "header")
#: Columns of a record of any feed, after the feed's name.
RECORD_COLUMNS = {
    "record_key": "string", "vehicle_id": "string", "qr_code": "string", "opened_at": "timestamp", "version": "timestamp",
    "start_lat": "double", "start_lng": "double", "end_lat": "double", "end_lng": "double", "gross_amount": "double",
}


def classified_lines(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Scanned, classified and typed lines, written once so that every output reuses one parse.

    Valid lines are stored as typed values and only rejects keep their text, so
    the written table is smaller than the raw lines.  The check that every feed
    matched a file runs on the written table, so the raw lines are read once;
    lines read from files were checked when they were read.
    """
    parsed = L.parsed_lines(L.classify(L.glob_scan(lines, require_all=False)))
    # Partitioned by feed, so each feed's read skips the other feeds' folders.
    path = store.write("ingest_lines", parsed, partition_by=["feed"])
    written = spark.read.schema(parsed.schema).parquet(path)
    if "feed" not in lines.columns:
        L.require_every_feed(written)
    return written


def ingest_counts(classified: DataFrame, curated: dict[str, DataFrame]) -> DataFrame:
    """Per feed: read, rejected, valid, loaded (rows of its curated table, one per key) and discarded."""
    counted = classified.where(~F.col("category").isin(*_IGNORED))
    per_feed = counted.groupBy("feed").agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("category") != "valid", 1)).alias("rejected"),
    )
    names = classified.sparkSession.createDataFrame([(f.name, curated[f.name].count()) for f in FEEDS], "feed string, loaded long")
    return names.join(per_feed, "feed", "left").select(
        "feed",
        F.coalesce("read", F.lit(0)).cast("long").alias("read"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        (F.coalesce("read", F.lit(0)) - F.coalesce("rejected", F.lit(0))).cast("long").alias("valid"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        (F.coalesce("read", F.lit(0)) - F.coalesce("rejected", F.lit(0)) - F.coalesce("loaded", F.lit(0)))
        .cast("long").alias("discarded"),
    )


def audit_rows(counts: DataFrame) -> DataFrame:
    """Counts as labelled audit rows ``(feed, stage, n)``."""
    return counts.select(
        "feed",
        F.explode(
            F.array(
                F.struct(F.lit("read").alias("stage"), F.col("read").alias("n")),
                F.struct(F.lit("rejected").alias("stage"), F.col("rejected").alias("n")),
                F.struct(F.lit("before_dedup").alias("stage"), F.col("valid").alias("n")),
                F.struct(F.lit("after_dedup").alias("stage"), F.col("loaded").alias("n")),
            )
        ).alias("a"),
    ).select("feed", "a.stage", "a.n")


def summary_from_audit(audit: DataFrame) -> DataFrame:
    """Loaded = sum after dedup; discarded = sum before minus sum after; and the sentence."""
    totals = audit.agg(
        F.sum(F.when(F.col("stage") == "after_dedup", F.col("n"))).alias("loaded"),
        F.sum(F.when(F.col("stage") == "before_dedup", F.col("n"))).alias("before"),
    ).select(
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        (F.coalesce("before", F.lit(0)) - F.coalesce("loaded", F.lit(0))).cast("long").alias("discarded"),
    )
    return totals.withColumn("message", dedup_message("loaded", "discarded"))


def run_ingest(spark: SparkSession, lines: DataFrame, store: TableStore) -> tuple[DataFrame, dict[str, str]]:
    """Ingest raw lines into curated, quarantine, audit and summary tables.

    Returns the per-feed counts and the folders of the versions this run wrote,
    so later steps read exactly those versions even if another run commits in
    between.
    """
    with store.together():
        classified = classified_lines(spark, lines, store)
        written: dict[str, str] = {}
        for spec in FEEDS:
            rows = L.feed_rows(classified, spec).drop("line_id")
            written[spec.name] = store.write(f"curated_{spec.name}", latest_feed_rows(rows, spec))
        written["quarantine"] = store.write("quarantine", L.rejects(classified))
        loaded = {spec.name: spark.read.parquet(written[spec.name]) for spec in FEEDS}
        written["audit"] = store.write("ingest_audit", audit_rows(ingest_counts(classified, loaded)))
        audit = spark.read.parquet(written["audit"])
        written["summary"] = store.write("ingest_summary", summary_from_audit(audit))
    return counts_from_audit(audit), written


def curated_records(curated: dict[str, DataFrame]) -> DataFrame:
    """The curated records of all feeds in one table; columns that a feed lacks are NULL.

    ``opened_at`` is when a task was created or a ride started, ``version`` when it was resolved or ended.
    """
    tables = []
    for spec in FEEDS:
        opened, version = spec.time_columns
        named = {"record_key": spec.key, "opened_at": opened, "version": version}
        values = [F.lit(spec.name).alias("feed")]
        for name, kind in RECORD_COLUMNS.items():
            own = named.get(name, name)
            values.append((F.col(own) if own in spec.column_names else F.lit(None)).cast(kind).alias(name))
        tables.append(curated[spec.name].select(*values))
    return functools.reduce(DataFrame.union, tables)


def ingest_csv_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Daily ingest from the CSV files of a folder, as by :func:`run_ingest`; returns the curated records of all feeds."""
    _, written = run_ingest(spark, L.read_line_files(spark, folder), store)
    return curated_records({spec.name: spark.read.parquet(written[spec.name]) for spec in FEEDS})


def counts_from_audit(audit: DataFrame) -> DataFrame:
    """Per-feed ingest counts (read, rejected, valid, loaded, discarded) from audit rows."""
    wide = audit.groupBy("feed").pivot("stage", ["read", "rejected", "before_dedup", "after_dedup"]).agg(F.first("n"))
    return wide.select(
        "feed",
        F.col("read").cast("long").alias("read"),
        F.col("rejected").cast("long").alias("rejected"),
        F.col("before_dedup").cast("long").alias("valid"),
        F.col("after_dedup").cast("long").alias("loaded"),
        (F.col("before_dedup") - F.col("after_dedup")).cast("long").alias("discarded"),
    )


def refresh_serving_tables(
    store: TableStore, deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Rebuild ``keymapped_deployments`` and ``cycle_rides`` from stored curated feeds; returns the new cycle rides."""
    f = serving_frames_from(deployments, pickups, rides, deployments)
    with store.together():
        # Sorted by vehicle inside each file, so Parquet statistics let a key filter skip row groups.
        store.write("keymapped_deployments", f["keymapped"].sortWithinPartitions("vehicle_id", "qr_code"))
        path = store.write("cycle_rides", f["cycle_rides"].sortWithinPartitions("vehicle_id", "qr_code"))
    return store.spark.read.parquet(path).select(*CYCLE_RIDE_COLUMNS)


def run_daily(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Both stages in order: ingest the raw lines, then model the curated feeds it wrote.

    All tables of the run become current together at its end, or none if anything fails.
    """
    with store.together():
        _, written = run_ingest(spark, lines, store)
        curated = {spec.name: spark.read.parquet(written[spec.name]) for spec in FEEDS}
        return refresh_serving_tables(store, curated["deployments"], curated["pickups"], curated["rides"])


def feed_count_rows(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """Two rows per feed: rows before dedup and distinct record keys after; zero for empty feeds."""
    parts = []
    for spec in FEEDS:
        df = feeds[spec.name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("before_dedup"), F.count_distinct(spec.key).alias("after_dedup")
            ).select(F.lit(spec.name).alias("feed"), "before_dedup", "after_dedup")
        )
    wide = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return wide.select(
        "feed",
        F.explode(
            F.array(
                F.struct(F.lit("before_dedup").alias("stage"), F.col("before_dedup").cast("long").alias("n")),
                F.struct(F.lit("after_dedup").alias("stage"), F.col("after_dedup").cast("long").alias("n")),
            )
        ).alias("a"),
    ).select("feed", "a.stage", "a.n")


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines").select(*L.LINE_COLUMNS)


def feed_glob_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of every file matching a feed pattern, unchanged."""
    return L.glob_scan(_lines(spark, data_dir))


def _parse_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    return L.typed_rows(L.classify(L.glob_scan(_lines(spark, data_dir))), spec)


def parse_deployment_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deployments lines as typed rows."""
    return _parse_query(spark, data_dir, DEPLOYMENTS)


def parse_pickup_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups lines as typed rows."""
    return _parse_query(spark, data_dir, PICKUPS)


def parse_ride_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rides lines as typed rows."""
    return _parse_query(spark, data_dir, RIDES)


def feed_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that cannot be parsed, with the first reason."""
    return L.rejects(L.classify(L.glob_scan(_lines(spark, data_dir))))


def feed_validation_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per feed and category: blank, header, valid or a reject reason."""
    return L.validation_report(L.classify(L.glob_scan(_lines(spark, data_dir))))


def quarantine_by_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per delivery file and reason, to tell a broken export from scattered bad rows."""
    lines = read_table(spark, data_dir, "feed_lines")
    matched = lines.withColumn("feed", L.feed_of_file(F.col("file_name"))).where(F.col("feed").isNotNull())
    return L.rejects_by_file(L.classify(matched))


def ingest_feeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest over the raw feed lines; returns the per-feed counts."""
    counts, _ = run_ingest(spark, _lines(spark, data_dir), TableStore(spark))
    return counts


def full_daily_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines, then rebuild the serving tables; returns the new cycle rides."""
    return run_daily(spark, _lines(spark, data_dir), TableStore(spark))


def _stored_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_feed(spark, data_dir, spec) for spec in FEEDS}


def serving_tables_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored feeds and rebuild both serving tables; returns the cycle rides."""
    feeds = _stored_feeds(spark, data_dir)
    curated = {spec.name: latest_feed_rows(feeds[spec.name], spec).transform(pinned) for spec in FEEDS}
    return refresh_serving_tables(
        TableStore(spark), curated["deployments"], curated["pickups"], curated["rides"]
    )


def feed_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts of the stored feeds before and after dedup, written and read back."""
    path = TableStore(spark).write("feed_counts", feed_count_rows(spark, _stored_feeds(spark, data_dir)))
    return spark.read.parquet(path)


def dedup_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the three feeds: rows read, records loaded and duplicates discarded."""
    audit = feed_count_rows(spark, _stored_feeds(spark, data_dir))
    totals = audit.agg(
        F.sum(F.when(F.col("stage") == "before_dedup", F.col("n"))).alias("read"),
        F.sum(F.when(F.col("stage") == "after_dedup", F.col("n"))).alias("loaded"),
    )
    return totals.select(
        F.col("read").cast("long").alias("read"),
        F.col("loaded").cast("long").alias("loaded"),
        (F.col("read") - F.col("loaded")).cast("long").alias("discarded"),
    )


def dedup_message_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's one-line summary sentence."""
    return summary_from_audit(feed_count_rows(spark, _stored_feeds(spark, data_dir))).select("message")


# Reference SQL (DuckDB) over the stored feeds.
FEED_COUNTS_SQL = """
SELECT 'deployments' AS feed, 'before_dedup' AS stage, count(*) AS n FROM deployments
UNION ALL SELECT 'deployments', 'after_dedup', count(DISTINCT task_id) FROM deployments
UNION ALL SELECT 'pickups', 'before_dedup', count(*) FROM pickups
UNION ALL SELECT 'pickups', 'after_dedup', count(DISTINCT task_id) FROM pickups
UNION ALL SELECT 'rides', 'before_dedup', count(*) FROM rides
UNION ALL SELECT 'rides', 'after_dedup', count(DISTINCT ride_id) FROM rides"""

DEDUP_SUMMARY_SQL = f"""WITH c AS ({FEED_COUNTS_SQL})
SELECT sum(n) FILTER (WHERE stage = 'before_dedup') AS read,
       sum(n) FILTER (WHERE stage = 'after_dedup') AS loaded,
       sum(n) FILTER (WHERE stage = 'before_dedup') - sum(n) FILTER (WHERE stage = 'after_dedup') AS discarded
FROM c"""

DEDUP_MESSAGE_SQL = f"""WITH s AS ({DEDUP_SUMMARY_SQL})
SELECT CAST(loaded AS VARCHAR) || ' records loaded, ' || CAST(discarded AS VARCHAR)
       || ' duplicated records discarded.' AS message FROM s"""


FEED_GLOB_SCAN_SQL = """SELECT line_id,
  CASE WHEN starts_with(file_name, 'deployments') AND ends_with(file_name, '.csv') THEN 'deployments'
       WHEN starts_with(file_name, 'pickups') AND ends_with(file_name, '.csv') THEN 'pickups'
       WHEN starts_with(file_name, 'rides') AND ends_with(file_name, '.csv') THEN 'rides' END AS feed,
  file_name, line_no, line
FROM feed_lines
WHERE (starts_with(file_name, 'deployments') OR starts_with(file_name, 'pickups') OR starts_with(file_name, 'rides'))
  AND ends_with(file_name, '.csv')"""
