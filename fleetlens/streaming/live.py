"""Answering lookup requests as a live stream while the serving tables are rebuilt.

Requests arrive as files.  Each micro-batch answers its distinct keys against
the serving tables as committed at that moment (the newest versions of
``keymapped_deployments`` and ``cycle_rides`` in the table store), so a rebuild
that commits between two batches is picked up by the next batch without
stopping the stream, and no batch ever sees a half-written table.  Answers are
appended with the batch id and the serving version they were computed from.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.plans.reports import answer_requests
from fleetlens.sources.store import TableStore
from fleetlens.streaming.dedup import current_from_changelog, stream_namespace, stream_source

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lookup_key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


def answer_batch(store: TableStore, ns: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = store.run_paths(["cycle_rides", "keymapped_deployments"])
        if paths is None:
            raise FileNotFoundError(f"no serving tables under {store.root}")
        version = paths["cycle_rides"]
        rides, keymapped = (store.spark.read.parquet(path) for path in paths.values())
        answers = answer_requests(batch, rides, keymapped).select(
            "request_id", "lookup_key", "requested_at", "report",
            F.lit(version).alias("serving_version"), F.lit(batch_id).cast("long").alias("batch_id"),
        )
        store.append(f"{ns}_answers", answers, batch_id)

    return handle


def live_answers(spark: SparkSession, requests_dir: str, store: TableStore, max_files: int | None = None) -> DataFrame:
    """Answer every available request file; returns one answer per request."""
    ns = stream_namespace("live_answers", requests_dir)
    src = stream_source(spark, requests_dir, "lookup_requests", REQUEST_SCHEMA, max_files)
    q = (
        src.writeStream.foreachBatch(answer_batch(store, ns))
        .option("checkpointLocation", posixpath.join(store.root, "checkpoints", ns))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not store.exists(f"{ns}_answers"):
        return spark.createDataFrame([], "request_id long, lookup_key string, requested_at timestamp, report string, serving_version string")
    answered = store.read(f"{ns}_answers")
    return current_from_changelog(answered, ["request_id"])


def live_request_answers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving tables from the stored feeds, then answer the request log as a stream."""
    from fleetlens.plans.ingest import serving_tables_refresh_query

    store = TableStore(spark)
    serving_tables_refresh_query(spark, data_dir)
    return live_answers(spark, data_dir, store)
