"""Top-k per group, backfill of a short list, and per-group numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.store import pinned


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark keep only k rows per group in each map
    partition before the shuffle, so a hot group ships at most k rows per
    partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def backfill(
    primary: DataFrame,
    secondary: DataFrame,
    group: Sequence[str],
    rank_col: str,
    k: int,
    slot_col: str = "slot",
    tier_col: str = "tier",
) -> DataFrame:
    """Fill up to ``k`` slots per group: all ranked ``primary`` rows first, then
    ``secondary`` rows in rank order for the slots left.

    Both inputs carry a rank per group (1, 2, ...).  The result numbers slots
    1..k with the primary rows first.  Columns present on one side only are NULL
    on the other.  Each input should already be trimmed to at most ``k`` rows per
    group, so a group here is at most 2k rows.
    """
    p = primary.withColumn(tier_col, F.lit(0))
    s = secondary.withColumn(tier_col, F.lit(1))
    both = p.unionByName(s, allowMissingColumns=True)
    w = Window.partitionBy(*group).orderBy(F.col(tier_col), F.col(rank_col))
    return both.withColumn(slot_col, F.row_number().over(w)).where(F.col(slot_col) <= k)


def number_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row of each group 1, 2, ... in ``order``; NULL group values form one group.

    Plan: a window over the whole group would put a hot group in one task.
    Rows are range-partitioned on (group, order), which splits a large group
    over several partitions; each partition numbers its own rows and adds the
    count of the group's rows in earlier partitions.  The partition numbers are
    pinned with a reliable ``checkpoint`` so that they cannot change if a stage
    is recomputed.
    """
    part = "_num_part"
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Without an explicit count, adaptive execution sizes the range partitions;
    # coalescing merges neighbouring ranges only, so each stays contiguous.
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = df.repartitionByRange(*sort_cols)
    ranged = ranged.withColumn(part, F.spark_partition_id())
    ranged = ranged.transform(pinned)

    counts = ranged.groupBy(part, *group).agg(F.count(F.lit(1)).alias("_num_count"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_num_offset", F.coalesce(F.sum("_num_count").over(earlier), F.lit(0))
    ).drop("_num_count")
    local = Window.partitionBy(part, *group).orderBy(*order)
    numbered = ranged.withColumn("_num_local", F.row_number().over(local))
    cond = [numbered[part] == offsets[part]] + [numbered[g].eqNullSafe(offsets[g]) for g in group]
    return numbered.join(offsets, cond).select(
        *[numbered[c] for c in df.columns],
        (offsets["_num_offset"] + numbered["_num_local"]).cast("int").alias(position_col),
    )
