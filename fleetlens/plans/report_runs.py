"""Repeated upkeep of stored reports: each run reuses what earlier runs stored and adds what it computes itself.

The reports lie in one Parquet folder with a partition per run. A run reads all partitions and writes only its own, so it
can go on in another process, and a failed one leaves the stored reports as they were.
"""

from __future__ import annotations

import datetime as dt
import functools
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.cycles import serving_frames_from
from fleetlens.plans.maintenance import DEFAULT_AS_OF, REPORT_TTL_SECONDS, refresh_reports
from fleetlens.plans.reports import lookup_keys
from fleetlens.plans.stored import DEFAULT_CUTOFF, curated_before
from fleetlens.sources.store import output_root, pinned
from fleetlens.sources.tables import read_table

#: When the reports are refreshed; the delivery of DEFAULT_CUTOFF arrives after the first run.
RUN_TIMES = tuple(DEFAULT_AS_OF + dt.timedelta(minutes=minutes) for minutes in (0, 30, 60))

_REPORTS = "cache_key string, report string, computed_at timestamp, run string"


def store_reports(reports: DataFrame, folder: str, run: str) -> None:
    """Store reports (cache_key, report, computed_at) as those of one run; other runs' reports are not touched."""
    rows = reports.select("cache_key", "report", "computed_at", F.lit(run).alias("run"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(folder)


def refresh_stored_reports(
    keys: DataFrame, folder: str, frames: dict[str, DataFrame], run_at: dt.datetime, ttl_seconds: int = REPORT_TTL_SECONDS
) -> DataFrame:
    """Answer all keys at ``run_at`` from the reports stored in ``folder``, or anew where they are too old.

    Returns lookup_key, report, computed_at and reused. Only new reports are stored; a reused one keeps its time. If the
    run is repeated, it finds its own reports and stores nothing.
    """
    stored = keys.sparkSession.read.schema(_REPORTS).parquet(folder)
    answers = refresh_reports(keys, stored, frames, run_at, ttl_seconds).transform(pinned)
    new = answers.where(~F.col("reused")).withColumnRenamed("lookup_key", "cache_key")
    if not new.isEmpty():
        store_reports(new, folder, run_at.strftime("%Y%m%dT%H%M%S"))
    return answers


def report_refresh_runs_query(
    spark: SparkSession, data_dir: str, run_times: Sequence[dt.datetime] = RUN_TIMES, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh the reports of all requested keys several times, while a delivery changes the data after the first run."""
    folder = posixpath.join(output_root(spark), f"reports-{uuid.uuid4().hex}")
    known = read_table(spark, data_dir, "report_cache").where(F.col("computed_at") <= F.lit(run_times[0]))
    store_reports(known, folder, "earlier")
    keys = lookup_keys(read_table(spark, data_dir, "lookup_requests")).transform(pinned)
    answers = []
    for i, run_at in enumerate(run_times):
        if i < 2:  # later runs see the same feeds as the second
            curated = curated_before(spark, data_dir, None if i else cutoff)
            # both serving tables need them, one of them several times
            deployments, pickups = (curated[name].transform(pinned) for name in ("deployments", "pickups"))
            built = serving_frames_from(deployments, pickups, curated["rides"], deployments)
            frames = {name: built[name].transform(pinned) for name in ("cycle_rides", "keymapped")}
        answers.append(refresh_stored_reports(keys, folder, frames, run_at).select(F.lit(run_at).alias("run_at"), "*"))
    return functools.reduce(DataFrame.union, answers)
