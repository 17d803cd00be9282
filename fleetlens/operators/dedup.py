"""Latest version per record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.feeds import FeedSpec


def version_order(version: str, tie_break: Sequence[str]) -> list[Column]:
    """Newest version first (NULL versions last), then the tie-break columns ascending, NULLs last."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def latest_per_key(
    df: DataFrame, key: str, version: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """One whole row per ``key``: the row with the greatest ``version``.

    A NULL version ranks below every value, so a key whose rows all lack a
    version still yields a row.  Rows tied on the version are decided by
    ``tie_break`` ascending, NULLs last; rows equal in all of those are equal
    rows, so the choice never depends on arrival order or partitioning.

    Plan: ``row_number() == 1`` over a window partitioned by the key.  Spark
    trims each map partition to one row per key (a partial ``WindowGroupLimit``)
    before the shuffle, so repeated versions cost no shuffle volume.
    """
    w = Window.partitionBy(key).orderBy(*version_order(version, tie_break))
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def latest_feed_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Deduplicate one feed by its own key, version and tie-break, keeping its feed columns."""
    return latest_per_key(df.select(*spec.column_names), spec.key, spec.version, spec.tie_break)


def tied_latest_versions(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keys whose greatest version is held by two or more distinct rows.

    Returns ``record_key``, ``version`` (NULL when all versions are NULL) and
    ``variants``, the number of distinct rows at that version.  Exact copies are
    one row.  One shuffle by key: the greatest version comes from a window over
    the key, and the distinct rows at it are counted on the same partitioning.
    """
    cols = spec.column_names
    top = F.max(spec.version).over(Window.partitionBy(spec.key))
    at_top = df.select(*cols).withColumn("_top", top).where(F.col(spec.version).eqNullSafe(F.col("_top")))
    return (
        at_top.groupBy(spec.key)
        .agg(
            F.max("_top").alias("version"),
            F.count_distinct(F.struct(*[c for c in cols if c != spec.key])).alias("variants"),
        )
        .where(F.col("variants") >= 2)
        .withColumnRenamed(spec.key, "record_key")
    )
