"""Incremental ingest: feed files processed as they arrive, with restartable progress.

Each micro-batch is merged into the stored tables by ``foreachBatch``:

* audit counts: rows per feed, and record keys that the state store has not seen;
* raw feed lines: rejects go to the quarantine, valid rows are merged with the
  current winners of their keys and the changed winners are appended to the
  curated change log.

Every write is keyed by the batch id and only reads what earlier batches
committed, so a batch retried after a failure writes the same rows again and
changes no result.  The stream checkpoint records which files were read, so a
restart reads no file twice and misses none.  There is no watermark: a late file
with a newer version still replaces the stored row.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.feeds import FEEDS, FeedSpec
from fleetlens.operators.dedup import version_order
from fleetlens.sources import lines as L
from fleetlens.sources.store import TableStore
from fleetlens.streaming.dedup import (
    _source_schema,
    compact_changelog,
    current_from_changelog,
    stream_namespace,
    stream_source,
)

COUNT_STAGES = ("before_dedup", "after_dedup")


def _run_batches(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _committed_before(store: TableStore, table: str, batch_id: int) -> DataFrame | None:
    if not store.exists(table):
        return None
    return store.read(table).where(F.col("batch_id") < batch_id)


# ---------------------------------------------------------------------------
# Running audit counts.

def feed_key_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """One row per arriving feed row: ``feed`` and its ``record_key``."""
    parts = [
        stream_source(spark, data_dir, spec.name, _source_schema(spec), max_files).select(
            F.lit(spec.name).alias("feed"), F.col(spec.key).alias("record_key")
        )
        for spec in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def count_batch(store: TableStore, ns: str, stage: str):
    """Handler that stores a batch's rows per feed for one stage; a batch that is retried counts once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(f"{ns}_{stage}", batch.groupBy("feed").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return handle


def current_counts(spark: SparkSession, store: TableStore, ns: str) -> DataFrame:
    """The six audit rows from what the batches counted."""
    grid = spark.createDataFrame([(f.name, s) for f in FEEDS for s in COUNT_STAGES], "feed string, stage string")
    counted = spark.createDataFrame([], "feed string, stage string, n long")
    for stage in COUNT_STAGES:
        if store.exists(f"{ns}_{stage}"):
            counted = counted.union(store.read(f"{ns}_{stage}").select("feed", F.lit(stage).alias("stage"), "n"))
    totals = counted.groupBy("feed", "stage").agg(F.sum("n").alias("n"))
    return grid.join(totals, ["feed", "stage"], "left").select("feed", "stage", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def streaming_feed_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None, max_files: int | None = None) -> DataFrame:
    """Count the rows and the distinct record keys of all feeds that have arrived.

    The keys seen so far are kept in Spark's state store, so a batch reads only its own rows, however many came before.
    """
    store = store or TableStore(spark)
    ns = stream_namespace("stream_feed_counts", data_dir)
    rows = feed_key_stream(spark, data_dir, max_files)
    new_keys = rows.where(F.col("record_key").isNotNull()).dropDuplicates(["feed", "record_key"])
    for stage, stream in zip(COUNT_STAGES, (rows, new_keys), strict=True):
        _run_batches(stream, count_batch(store, ns, stage), posixpath.join(store.root, "checkpoints", f"{ns}-{stage}"))
    return current_counts(spark, store, ns)


def streaming_feed_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts per feed before and after dedup, kept current as feed rows stream in."""
    return streaming_feed_counts(spark, data_dir)


# ---------------------------------------------------------------------------
# Incremental ingest of raw feed lines.

CURATED_KEYS = ["feed", "record_key"]


def _generic_rows(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of one feed in a shape shared by all feeds: key, vehicle, version and the whole row."""
    return typed.select(
        F.lit(spec.name).alias("feed"),
        F.col(spec.key).alias("record_key"),
        "vehicle_id",
        F.col(spec.version).alias("version"),
        F.struct(*spec.column_names).alias(f"row_{spec.name}"),
    )


def _winners(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    flat = rows.select(F.col(f"row_{spec.name}.*"))
    w = Window.partitionBy(spec.key).orderBy(*version_order(spec.version, spec.tie_break))
    best = flat.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    return _generic_rows(best, spec)


def ingest_batch(store: TableStore, ns: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = L.classify(L.glob_scan(batch.select(*L.LINE_COLUMNS), require_all=False))
        # Kept for the outputs of this batch only; a lost partition is parsed again from the source files.
        classified = classified.persist()
        bid = F.lit(batch_id).cast("long")
        store.append(f"{ns}_quarantine", L.rejects(classified).withColumn("batch_id", bid), batch_id)
        counts = classified.groupBy("feed", "category").agg(F.count(F.lit(1)).alias("lines"))
        store.append(f"{ns}_line_counts", counts.withColumn("batch_id", bid), batch_id)
        earlier = _committed_before(store, f"{ns}_curated", batch_id)
        for spec in FEEDS:
            new_rows = _generic_rows(L.typed_rows(classified, spec).drop("line_id"), spec)
            keys = new_rows.select(*CURATED_KEYS).distinct()
            if earlier is not None:
                old = current_from_changelog(
                    earlier.where(F.col("feed") == spec.name).join(keys, CURATED_KEYS, "left_semi"), CURATED_KEYS
                ).select(*new_rows.columns)
                candidates = new_rows.unionByName(old)
            else:
                candidates = new_rows
            changed = _winners(candidates, spec)
            store.append(f"{ns}_curated", _pad_rows(changed, spec).withColumn("batch_id", bid))
        classified.unpersist()

    return handle


def line_totals(store: TableStore, ns: str) -> DataFrame:
    """Lines ingested so far per feed and category; a retried batch counts once."""
    return store.read(f"{ns}_line_counts").groupBy("feed", "category").agg(F.sum("lines").alias("lines"))


def _pad_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Give every feed's change rows the same columns, with NULL row structs of the other feeds."""
    cols = [F.col("feed"), F.col("record_key"), F.col("vehicle_id"), F.col("version")]
    for other in FEEDS:
        name = f"row_{other.name}"
        if other.name == spec.name:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(T.StructType(other.schema.fields)).alias(name))
    return df.select(*cols)


def incremental_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None, max_files: int | None = None) -> DataFrame:
    """Run incremental ingest over all available line files; returns the current curated keys."""
    store = store or TableStore(spark)
    ns = stream_namespace("stream_ingest", source_dir)
    schema = T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ])
    src = stream_source(spark, source_dir, "feed_lines", schema, max_files)
    _run_batches(src, ingest_batch(store, ns), posixpath.join(store.root, "checkpoints", ns))
    if not store.exists(f"{ns}_curated"):
        return spark.createDataFrame([], "feed string, record_key string, vehicle_id string, version timestamp")
    compact_changelog(store, f"{ns}_curated", CURATED_KEYS)
    current = current_from_changelog(store.read(f"{ns}_curated"), CURATED_KEYS)
    return current.select("feed", "record_key", "vehicle_id", "version")


def incremental_feed_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated keys after ingesting the raw line files as a stream."""
    return incremental_ingest(spark, data_dir)

