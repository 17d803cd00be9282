"""Interval containment join: rows that lie strictly inside an interval of their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeparts import MICROS_PER_DAY
from fleetlens.operators.asof import time_bucket


def within_intervals(
    rows: DataFrame,
    intervals: DataFrame,
    by: str,
    row_start: str,
    row_end: str,
    lower: str,
    upper: str,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Pairs of a row and an interval of the same ``by`` key with
    ``lower < row_start`` and ``row_end < upper`` (both strict).

    Rows or intervals with a NULL bound never pair.  Each pair appears once.

    Plan: an equi-join on the key alone sends every row of a hot key to one
    task.  Instead each interval is expanded into the time buckets it spans and
    each row is placed in the bucket of its start, so the join runs on
    (key, bucket) and the strict bounds are checked as a residual filter.  An
    interval is copied once per bucket between its key's first and last row;
    intervals are few (about one per vehicle) while rows are many.

    A row that ends before it starts may lie partly outside its interval and
    still qualify.  It is placed in every bucket from its end to its start that
    its key's intervals reach, and pairs in the first bucket that it shares with
    the interval.  So a date that is wrong by a century makes few copies.
    """
    bucket = lambda name: time_bucket(name, bucket_micros)

    def spread(df: DataFrame, first: Column, last: Column, reached: DataFrame, low: str) -> DataFrame:
        """Copies of ``df`` for the buckets from ``first`` to ``last``, as far as the other side reaches; ``low`` is the first."""
        clipped = df.join(reached, by).withColumn(low, F.greatest(first, "_from")).withColumn("_to", F.least(last, "_to"))
        return clipped.where(F.col(low) <= F.col("_to")).withColumn("_iv_bucket", F.explode(F.sequence(low, "_to"))).drop("_from", "_to")

    iv = intervals.where(F.col(by).isNotNull() & (F.col(lower) < F.col(upper)))
    rw = rows.where(F.col(by).isNotNull() & F.col(row_start).isNotNull() & F.col(row_end).isNotNull())
    start, end = bucket(row_start), bucket(row_end)
    row_range = rw.groupBy(by).agg(F.min(F.least(start, end)).alias("_from"), F.max(start).alias("_to"))
    interval_range = iv.groupBy(by).agg(F.min(bucket(lower)).alias("_from"), F.max(bucket(upper)).alias("_to"))
    reversed_ = F.col(row_end) < F.col(row_start)
    placed = rw.where(~reversed_).withColumn("_row_low", start).withColumn("_iv_bucket", start)
    placed = placed.unionByName(spread(rw.where(reversed_), end, start, interval_range, "_row_low"))
    joined = placed.join(spread(iv, bucket(lower), bucket(upper), row_range, "_interval_low"), [by, "_iv_bucket"]).where(
        (F.col(lower) < F.col(row_start)) & (F.col(row_end) < F.col(upper))
        & (F.col("_iv_bucket") == F.greatest("_row_low", "_interval_low"))
    )
    return joined.drop("_iv_bucket", "_row_low", "_interval_low")
