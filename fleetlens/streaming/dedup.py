"""Latest version per key while feed rows arrive as a stream.

The winner rule is the batch rule: greatest version (NULL below every time),
then the tie-break columns ascending with NULLs last.  Arrival order never
decides.  The rule is expressed as an ordering struct, smaller is better, and
the stream keeps ``min_by(row, order)`` per key in Spark's state store
(update mode), so a late older version never replaces a newer one and a late
newer version always does.  No watermark is set: corrections of any age count.

Each micro-batch's changed keys are appended, with the batch id, to a change
log in the table store; the current table is the newest change per key, and
the log is compacted to that table when a run stops.  A
retried batch appends the same rows again under the same id, which changes
nothing, and the stream's checkpoint makes a restart resume after the last
committed batch.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.feeds import DEPLOYMENTS, PICKUPS, RIDES, FeedSpec
from fleetlens.sources.store import TableStore


def winner_order(version: str, tie_break: Sequence[str], types: dict[str, T.DataType]) -> Column:
    """Ordering struct of the winner rule: the smallest struct is the latest version."""
    parts = [F.col(version).isNull(), -F.unix_micros(F.col(version))]
    for c in tie_break:
        value = F.col(c)
        if isinstance(types[c], T.TimestampType):
            value = F.unix_micros(value)
        parts += [F.col(c).isNull(), value]
    return F.struct(*parts)


def stream_source(spark: SparkSession, data_dir: str, table: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over one table in ``data_dir``: ``<table>.parquet`` and later ``<table>-*.parquet``, each a file or a folder.

    Files of any age are read; Spark's default would skip those over a week older than the newest.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(posixpath.join(data_dir, f"{{{table}.parquet,{table}-*.parquet}}"))


def latest_stream(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Column) -> DataFrame:
    """Streaming aggregation keeping the winning row per key."""
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), order).alias("_w")).select("_w.*")


def current_from_changelog(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest change per key of a change log with a ``batch_id`` column."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")


def compact_changelog(store: TableStore, table: str, keys: Sequence[str]) -> None:
    """Replace a change log by its current rows, keeping the newest batch id.

    Reads stay proportional to the number of keys rather than the number of
    batches.  Run it only while no stream writes to the table: a change
    appended between the read and the commit would be dropped.
    """
    if not store.exists(table):
        return
    log = store.read(table)
    newest = log.agg(F.max("batch_id")).collect()[0][0]
    current = current_from_changelog(log, keys).withColumn("batch_id", F.lit(newest).cast("long"))
    store.write(table, current)


def run_to_changelog(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Run a streaming aggregation over all available input, appending each batch's changes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(table, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_namespace(name: str, source: str) -> str:
    """Folder name for a stream's state and change log, distinct per input location."""
    return f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def _types(spec: FeedSpec) -> dict[str, T.DataType]:
    return dict(spec.columns)


def dedup_rides_stream(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Streaming latest-version rides."""
    order = winner_order(RIDES.version, RIDES.tie_break, _types(RIDES))
    return latest_stream(source, [RIDES.key], RIDES.column_names, order)


TASK_COLUMNS = ["feed", "task_id", "vehicle_id", "qr_code", "time_task_created", "time_task_resolved"]


def dedup_tasks_stream(spark: SparkSession, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Streaming latest-version deployments and pickups, keyed by (feed, task_id).

    Deployments carry a NULL code, so the pickup tie-break order (vehicle, code,
    creation time) ranks deployments exactly by their own rule.
    """
    d = deployments.select(
        F.lit("deployments").alias("feed"), "task_id", "vehicle_id", F.lit(None).cast("string").alias("qr_code"),
        "time_task_created", "time_task_resolved",
    )
    p = pickups.select(F.lit("pickups").alias("feed"), *PICKUPS.column_names)
    order = winner_order(PICKUPS.version, PICKUPS.tie_break, _types(PICKUPS))
    return latest_stream(d.unionByName(p), ["feed", "task_id"], TASK_COLUMNS, order)


def streaming_dedup_rides(spark: SparkSession, data_dir: str, store: TableStore | None = None, max_files: int | None = None) -> DataFrame:
    """Run the ride dedup stream over all available files; returns the current curated rides."""
    store = store or TableStore(spark)
    ns = stream_namespace("stream_dedup_rides", data_dir)
    src = stream_source(spark, data_dir, RIDES.name, _source_schema(RIDES), max_files)
    run_to_changelog(dedup_rides_stream(spark, src), store, ns, posixpath.join(store.root, "checkpoints", ns))
    compact_changelog(store, ns, [RIDES.key])
    return current_from_changelog(store.read(ns), [RIDES.key]).select(*RIDES.column_names)


def streaming_dedup_tasks(spark: SparkSession, data_dir: str, store: TableStore | None = None, max_files: int | None = None) -> DataFrame:
    """Run the task dedup stream over both feeds; returns current deployments and pickups."""
    store = store or TableStore(spark)
    ns = stream_namespace("stream_dedup_tasks", data_dir)
    d = stream_source(spark, data_dir, DEPLOYMENTS.name, _source_schema(DEPLOYMENTS), max_files)
    p = stream_source(spark, data_dir, PICKUPS.name, _source_schema(PICKUPS), max_files)
    run_to_changelog(dedup_tasks_stream(spark, d, p), store, ns, posixpath.join(store.root, "checkpoints", ns))
    compact_changelog(store, ns, ["feed", "task_id"])
    return current_from_changelog(store.read(ns), ["feed", "task_id"]).select(*TASK_COLUMNS)


def _source_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField("source_file", T.StringType(), True)])


def streaming_dedup_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per ride, kept up to date as ride files stream in."""
    return streaming_dedup_rides(spark, data_dir)


def streaming_dedup_tasks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per deployment and pickup task, kept up to date as both feeds stream in."""
    return streaming_dedup_tasks(spark, data_dir)
