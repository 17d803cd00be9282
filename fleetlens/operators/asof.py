"""Backward as-of join that stays balanced when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeparts import MICROS_PER_DAY


def time_bucket(ts: str, bucket_micros: int):
    """Number of the fixed-width time bucket holding an instant."""
    us = F.unix_micros(F.col(ts))
    return ((us - F.pmod(us, F.lit(bucket_micros))) / F.lit(bucket_micros)).cast("long")


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_value: Sequence[str],
    match_col: str = "match",
    strict: bool = True,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Attach to each left row the latest right row of the same ``by`` key before it.

    With ``strict`` the right row must be strictly earlier than ``left_time``,
    otherwise at or before it.  The match is returned in ``match_col`` as a
    struct of ``right_time`` followed by ``right_value``, NULL when nothing
    matches.  Among right rows at the same time the smallest ``right_value``
    wins.  Right rows with a NULL key or time never match; left rows with a NULL
    key or time get NULL.  No tolerance limits how far back a match may reach.
    Every left row is returned once, with its own columns.

    Plan: rather than one window over each key's whole history (a single task
    for a hot key), time is cut into buckets.  A running ``max`` over the union
    of both sides, partitioned by (key, bucket), finds matches inside a left
    row's own bucket; a small per-(key, bucket) table carries the latest right
    row of all earlier buckets and is joined on (key, bucket).
    """
    value_cols = [right_time, *right_value]
    left_cols = left.columns
    lt, bk, side, val = "_asof_t", "_asof_bucket", "_asof_side", "_asof_v"

    r = (
        right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
        .groupBy(by, right_time)
        .agg(F.min(F.struct(*[F.col(c) for c in value_cols])).alias(val))
        .select(
            F.col(by),
            F.col(right_time).alias(lt),
            time_bucket(right_time, bucket_micros).alias(bk),
            # On equal times a strict match must not see the right row yet.
            F.lit(1 if strict else 0).alias(side),
            F.col(val),
        )
    )
    l = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_time).alias(lt),
        time_bucket(left_time, bucket_micros).alias(bk),
        F.lit(0 if strict else 1).alias(side),
        F.lit(None).cast(r.schema[val].dataType).alias(val),
        F.lit(True).alias("_asof_left"),
    )
    events = l.unionByName(r, allowMissingColumns=True)
    running = Window.partitionBy(by, bk).orderBy(lt, side).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The largest running max of a bucket is the bucket's max.  Aggregating it
    # from the windowed rows, already hash-partitioned by (key, bucket), lets
    # both branches share one shuffle of the union.
    windowed = events.withColumn("_asof_in", F.max(val).over(running))
    in_bucket = windowed.where(F.col("_asof_left"))

    per_bucket = windowed.groupBy(by, bk).agg(F.max("_asof_in").alias("_asof_bmax"))
    earlier = Window.partitionBy(by).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_asof_carry", F.max("_asof_bmax").over(earlier)).select(
        by, bk, "_asof_carry"
    )
    return in_bucket.join(carry, [by, bk], "left").select(
        *[F.col(c) for c in left_cols],
        F.greatest("_asof_in", "_asof_carry").alias(match_col),
    )
