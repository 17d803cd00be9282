"""Daily runs of all tables, of which only the latest stay stored for a rollback."""

from __future__ import annotations

import datetime as dt
import functools
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS
from fleetlens.plans.ingest import refresh_serving_tables
from fleetlens.plans.stored import curated_before
from fleetlens.sources.store import TableStore, output_root

#: Days on which the tables are built, and how many runs stay.
DEFAULT_DAYS = (dt.date(2024, 4, 3), dt.date(2024, 4, 10), dt.date(2024, 4, 17), dt.date(2024, 4, 24), dt.date(2024, 5, 31))
DEFAULT_KEEP = 3
TABLES = (*(spec.name for spec in FEEDS), "keymapped_deployments", "cycle_rides")


def build_runs(store: TableStore, curated_on: Callable[[dt.date], dict[str, DataFrame]], days: Sequence[dt.date], keep: int) -> dict[dt.date, str]:
    """Build the tables of each day from the curated feeds as known on it, and remove runs beyond the latest ``keep`` days.

    All tables of a run are published together. A day that is built again replaces its own run and pushes out no other.
    Returns the run that stays for each day.
    """
    stored: dict[dt.date, str] = {}
    for day in days:
        curated = curated_on(day)
        with store.together() as run:
            written = {name: store.spark.read.parquet(store.write(name, rows)) for name, rows in curated.items()}
            refresh_serving_tables(store, written["deployments"], written["pickups"], written["rides"])
        replaced = stored.get(day)
        stored[day] = run
        old = sorted(stored)[:-keep]
        store.remove_runs([*([replaced] if replaced else []), *(stored.pop(other) for other in old)])
    return stored


def stored_row_counts(store: TableStore, runs: dict[dt.date, str]) -> DataFrame:
    """Rows of every table of each stored run, and whether the run is the latest."""
    counts = [
        store.spark.read.parquet(store.run_path(run, name)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(day).alias("run_day"), F.lit(name).alias("table_name"), "rows", F.lit(day == max(runs)).alias("is_current"))
        for day, run in runs.items() for name in TABLES
    ]
    return functools.reduce(DataFrame.union, counts)


def run_retention_query(spark: SparkSession, data_dir: str, days: Sequence[dt.date] = DEFAULT_DAYS, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Build the tables as of several days, keep the latest runs, and count what is stored of them."""
    store = TableStore(spark, posixpath.join(output_root(spark), f"runs-{uuid.uuid4().hex}"))
    return stored_row_counts(store, build_runs(store, lambda day: curated_before(spark, data_dir, day + dt.timedelta(days=1)), days, keep))
