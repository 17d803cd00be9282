"""Curated feeds: the stored feeds reduced to the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.feeds import DEPLOYMENTS, PICKUPS, RIDES, FeedSpec
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.sources.tables import read_feed


def curated_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """One whole row per record key of a stored feed, by the feed's winner rule."""
    return latest_feed_rows(read_feed(spark, data_dir, spec), spec)


def curated_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_feed(spark, data_dir, DEPLOYMENTS)


def curated_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_feed(spark, data_dir, PICKUPS)


def curated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_feed(spark, data_dir, RIDES)


def dedup_deployments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each deployment: one whole row per ``task_id``."""
    return curated_deployments(spark, data_dir)


def dedup_pickups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each pickup: one whole row per ``task_id``."""
    return curated_pickups(spark, data_dir)


def dedup_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each ride: one whole row per ``ride_id``."""
    return curated_rides(spark, data_dir)


def winner_sql(spec: FeedSpec, rows: str = "") -> str:
    """Reference SQL for the latest version of each record of a feed, or of ``rows``, a subquery with its columns."""
    order = ", ".join(
        [f"{spec.version} DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in spec.tie_break]
    )
    cols = ", ".join(spec.column_names)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER "
        f"(PARTITION BY {spec.key} ORDER BY {order}) AS rn FROM {rows or spec.name}) WHERE rn = 1"
    )


# Reference SQL for the three curated feeds, usable as CTEs named
# cur_deployments, cur_pickups and cur_rides over the stored feed tables.
CURATED_FEEDS_SQL = (
    "cur_deployments AS (" + winner_sql(DEPLOYMENTS) + "), "
    "cur_pickups AS (" + winner_sql(PICKUPS) + "), "
    "cur_rides AS (" + winner_sql(RIDES) + ")"
)

DEDUP_DEPLOYMENTS_SQL = winner_sql(DEPLOYMENTS)
DEDUP_PICKUPS_SQL = winner_sql(PICKUPS)
DEDUP_RIDES_SQL = winner_sql(RIDES)

# Reference SQL for the curated tasks of both feeds in one table.
STREAMING_DEDUP_TASKS_SQL = (
    "SELECT 'deployments' AS feed, task_id, vehicle_id, CAST(NULL AS VARCHAR) AS qr_code, "
    "time_task_created, time_task_resolved FROM (" + winner_sql(DEPLOYMENTS) + ") "
    "UNION ALL SELECT 'pickups', task_id, vehicle_id, qr_code, time_task_created, time_task_resolved FROM ("
    + winner_sql(PICKUPS) + ")"
)
