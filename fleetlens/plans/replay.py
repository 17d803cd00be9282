"""Replaying the lookup log through the one-hour report cache.

The cache starts empty.  A request is a hit when its key has a live entry: one
stored by an earlier miss at time ``m`` with ``requested_at < m + ttl``.
Otherwise it is a miss and stores a new entry at its own time.  Hits never
extend an entry.  Requests are taken in order of time, then request id.

The rule is sequential per key, but it needs no per-key loop:

* ``next(t)``: the first request time of the key at or after ``t + ttl``.  With
  ``t`` in the ttl-wide bucket ``b``, that is the first request in bucket
  ``b + 1`` at or after ``t + ttl``, else the first request of the next
  non-empty bucket after ``b + 1``.  Both are found with windows partitioned by
  (key, bucket) and by key over per-bucket summaries, so a hot key is spread
  over its buckets.
* The misses of a key are its first request time and its repeated ``next``.
  They are found by pointer doubling: each round follows ``next`` twice as far
  as the last, using joins on (key, time).  A key has at most one miss per
  bucket, so about log2(buckets) rounds suffice.
* Each request is then matched to the latest miss at or before it (as-of join);
  only the first request (by id) at a miss time is the miss itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeparts import MICROS_PER_SECOND
from fleetlens.operators.asof import asof_backward
from fleetlens.sources.store import pinned
from fleetlens.sources.tables import read_table

CACHE_TTL_SECONDS = 3600


def next_miss_links(nodes: DataFrame, ttl_micros: int) -> DataFrame:
    """For each distinct (key, t): ``nxt``, the first request time at or after ``t + ttl``."""
    bucket = (F.col("t") - F.pmod(F.col("t"), F.lit(ttl_micros))) / F.lit(ttl_micros)
    nb = nodes.withColumn("b", bucket.cast("long"))
    items = nb.select("key", "b", F.col("t").alias("time"), F.lit(0).alias("kind"), F.col("t").alias("node_t"), F.lit(None).cast("long").alias("src"))
    probes = nb.select(
        "key", (F.col("b") + 1).alias("b"), (F.col("t") + F.lit(ttl_micros)).alias("time"),
        F.lit(1).alias("kind"), F.lit(None).cast("long").alias("node_t"), F.col("t").alias("src"),
    )
    later_first = Window.partitionBy("key", "b").orderBy(F.col("time").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_next = (
        items.unionByName(probes)
        .withColumn("_found", F.min("node_t").over(later_first))
        .where(F.col("kind") == 1)
        .select("key", F.col("src").alias("t"), F.col("_found").alias("in_next"))
    )
    firsts = nb.groupBy("key", "b").agg(F.min("t").alias("first"))
    by_key = Window.partitionBy("key").orderBy("b")
    ahead = firsts.select(
        "key", "b",
        F.lead("b", 1).over(by_key).alias("b1"), F.lead("first", 1).over(by_key).alias("f1"),
        F.lead("first", 2).over(by_key).alias("f2"),
    )
    beyond = F.when(F.col("b1") >= F.col("b") + 2, F.col("f1")).otherwise(F.col("f2"))
    fallback = nb.join(ahead, ["key", "b"]).select("key", "t", beyond.alias("beyond"))
    return fallback.join(in_next, ["key", "t"], "left").select(
        "key", "t", F.coalesce("in_next", "beyond").alias("nxt")
    )


def miss_times(nodes: DataFrame, links: DataFrame, rounds: int) -> DataFrame:
    """The request times of each key that are misses, by pointer doubling over ``links``."""
    reached = nodes.groupBy("key").agg(F.min("t").alias("t")).transform(pinned)
    jump = links.transform(pinned)
    size = reached.count()
    for _ in range(rounds):
        step = reached.join(jump, ["key", "t"]).where(F.col("nxt").isNotNull()).select(
            "key", F.col("nxt").alias("t")
        )
        reached = reached.unionByName(step).distinct().transform(pinned)
        grown = reached.count()
        if grown == size:
            break
        size = grown
        a, b = jump.alias("a"), jump.alias("b")
        jump = (
            a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.nxt") == F.col("b.t")), "left")
            .select(F.col("a.key").alias("key"), F.col("a.t").alias("t"), F.col("b.nxt").alias("nxt"))
            .transform(pinned)
        )
    return reached


def replay_cache(requests: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Hit or miss for every request with a key, and the time of the miss that stored its entry."""
    ttl = int(ttl_seconds) * MICROS_PER_SECOND
    r = requests.where(F.col("lookup_key").isNotNull()).select(
        "request_id", "lookup_key", "requested_at", F.unix_micros("requested_at").alias("_t")
    )
    nodes = r.select(F.col("lookup_key").alias("key"), F.col("_t").alias("t")).distinct()
    # Longest possible chain of misses: one per non-empty bucket of a key.
    longest = (
        nodes.select("key", ((F.col("t") - F.pmod(F.col("t"), F.lit(ttl))) / F.lit(ttl)).cast("long").alias("b"))
        .distinct().groupBy("key").count().agg(F.max("count")).collect()[0][0]
    ) or 1
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    misses = miss_times(nodes, next_miss_links(nodes, ttl), rounds)

    first_ids = r.groupBy(F.col("lookup_key").alias("key"), F.col("_t").alias("t")).agg(
        F.min("request_id").alias("_first_id")
    )
    miss_rows = misses.join(first_ids, ["key", "t"]).select(
        F.col("key").alias("lookup_key"), F.timestamp_micros("t").alias("miss_at"), "_first_id"
    )
    matched = asof_backward(
        r, miss_rows, by="lookup_key", left_time="requested_at", right_time="miss_at",
        right_value=["_first_id"], match_col="_m", strict=False,
    )
    is_miss = (F.col("requested_at") == F.col("_m.miss_at")) & (F.col("request_id") == F.col("_m._first_id"))
    return matched.select(
        "request_id", "lookup_key", "requested_at",
        (~F.coalesce(is_miss, F.lit(False))).alias("hit"),
        F.col("_m.miss_at").alias("entry_at"),
    )


def cache_hit_replay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged requests the one-hour cache would have served, and from which miss."""
    return replay_cache(read_table(spark, data_dir, "lookup_requests"))


# Reference SQL (DuckDB): misses found by a recursive walk per key.
CACHE_HIT_REPLAY_SQL = """WITH RECURSIVE r AS (
  SELECT request_id, lookup_key, requested_at FROM lookup_requests WHERE lookup_key IS NOT NULL),
misses(lookup_key, m) AS (
  SELECT lookup_key, min(requested_at) FROM r GROUP BY lookup_key
  UNION ALL
  SELECT x.lookup_key, x.nxt FROM (
    SELECT ms.lookup_key, (SELECT min(q.requested_at) FROM r q WHERE q.lookup_key = ms.lookup_key
                           AND q.requested_at >= ms.m + INTERVAL 3600 SECOND) AS nxt
    FROM misses ms) x WHERE x.nxt IS NOT NULL),
firsts AS (SELECT lookup_key, requested_at, min(request_id) AS first_id FROM r GROUP BY 1, 2),
matched AS (
  SELECT r.*, (SELECT max(m) FROM misses ms WHERE ms.lookup_key = r.lookup_key AND ms.m <= r.requested_at) AS entry_at
  FROM r)
SELECT request_id, matched.lookup_key, matched.requested_at,
  NOT (matched.requested_at = entry_at AND request_id = f.first_id) AS hit, entry_at
FROM matched JOIN firsts f ON f.lookup_key = matched.lookup_key AND f.requested_at = matched.requested_at"""
