"""Answers from serving tables that an earlier run stored, and what changes between two runs."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS
from fleetlens.functions.text import NO_RECORD_SENTENCE
from fleetlens.functions.timeparts import delivery_day
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.plans.cycles import serving_frames_from
from fleetlens.plans.ingest import refresh_serving_tables
from fleetlens.plans.reports import keys_frame, known_keys, lookup_keys, reports_for_keys
from fleetlens.sources.store import TableStore, output_root
from fleetlens.sources.tables import read_feed, read_table

#: Deliveries from this day on are unknown to the earlier run.
DEFAULT_CUTOFF = dt.date(2024, 4, 28)


def curated_before(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None) -> dict[str, DataFrame]:
    """Curated feeds from the rows delivered before ``cutoff``, or from all rows."""
    out = {}
    for spec in FEEDS:
        rows = read_feed(spark, data_dir, spec, with_source=True)
        rows = rows if cutoff is None else rows.where(delivery_day("source_file") < F.lit(cutoff))
        out[spec.name] = latest_feed_rows(rows.select(*spec.column_names), spec)
    return out


def stored_frames(store: TableStore, *keys: str) -> dict[str, DataFrame]:
    """The serving tables of the newest run, limited to rows that one of ``keys`` finds, if any are given.

    The tables are sorted by vehicle, so the filter lets the scan skip most of them.
    """
    paths = store.run_paths(["cycle_rides", "keymapped_deployments"])
    if paths is None:
        raise FileNotFoundError(f"no serving tables under {store.root}; run the daily modelling first")
    frames = {"cycle_rides": store.spark.read.parquet(paths["cycle_rides"]), "keymapped": store.spark.read.parquet(paths["keymapped_deployments"])}
    found = F.col("vehicle_id").isin(*keys) | F.col("qr_code").isin(*keys)
    return {name: rows.where(found) for name, rows in frames.items()} if keys else frames


def stored_reports(store: TableStore, *keys: str) -> DataFrame:
    """Report texts of the given keys from the stored serving tables."""
    return reports_for_keys(keys_frame(store.spark, *keys), stored_frames(store, *keys))


def stored_table_lookup_query(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Store the serving tables as of ``cutoff``, then answer every requested key from them."""
    store = TableStore(spark, posixpath.join(output_root(spark), f"as-of-{cutoff}"))
    curated = curated_before(spark, data_dir, cutoff)
    refresh_serving_tables(store, curated["deployments"], curated["pickups"], curated["rides"])
    return reports_for_keys(lookup_keys(read_table(spark, data_dir, "lookup_requests")), stored_frames(store))


def changed_reports(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Keys whose report text differs between two sets of curated feeds, with both texts."""
    texts = []
    for curated, name in ((earlier, "old_report"), (later, "new_report")):
        frames = serving_frames_from(curated["deployments"], curated["pickups"], curated["rides"])
        keys = known_keys(curated["deployments"], curated["pickups"])
        texts.append(reports_for_keys(keys, frames).withColumnRenamed("report", name))
    both = texts[0].join(texts[1], "lookup_key", "full").fillna(NO_RECORD_SENTENCE, ["old_report", "new_report"])
    return both.where("old_report != new_report").select("lookup_key", "old_report", "new_report")


def key_report_changes_query(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Keys whose report changed since the run before ``cutoff``, to drop their cached reports early."""
    return changed_reports(curated_before(spark, data_dir, cutoff), curated_before(spark, data_dir))
