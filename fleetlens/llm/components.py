"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.sources.store import pinned


#: A task takes about so many links at least.
TASK_LINKS = 250_000


def _to_least(links: DataFrame, keep_own: bool) -> DataFrame:
    """Link the neighbours of every node to the least one among them and the node itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_own:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def _digest(links: DataFrame) -> Row:
    """Equal for equal sets of links."""
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    Takes links as columns ``a`` and ``b`` (bigint; direction, repeats and loops don't matter, NULL ends are left out)
    and returns ``node`` and ``component``, one row per node that has a link to another. Each round links the larger neighbours of
    every node, then the smaller ones, to the least; links shrink to stars in about log(n) rounds. Rounds end in a
    reliable checkpoint, so lost executors don't repeat earlier ones. Nothing but a count and a sum reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().transform(pinned)
    state = _digest(links)
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # a round never makes more links than twice those before it, so few links take few tasks
        links = _to_least(larger, keep_own=True).coalesce(1 + state[0] // TASK_LINKS).transform(pinned)
        before, state = state, _digest(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
