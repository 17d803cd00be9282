"""Equi-joins that split hot keys across tasks.

With P tasks, a key that holds more than 1/P of the large side's rows is *hot*.
Rows are counted per key with partial aggregation; fewer than P keys can be
hot, so their list is small whatever the data.  A hot key gets salts in
proportion to its rows, at most about 2P for all keys together: its rows on the
large side take one each, and the small side's rows of that key are copied once
per salt.  Other keys keep salt 0 and are never copied.  The join runs on
(key, salt), so every pair still meets exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.store import pinned


def hot_keys(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys with more than ``1/parts`` of the rows, and over how many ``_salts`` to spread each."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).transform(pinned)  # both the total and the hot keys come from it
    share = max((counts.agg(F.sum("_n")).first()[0] or 0) / parts, 1)
    found = counts.where(F.col(key).isNotNull() & (F.col("_n") > share)).select(key, F.ceil(F.col("_n") / share).cast("int").alias("_salts"))
    return rows.sparkSession.createDataFrame(found.collect(), found.schema)


def salted_join(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", parts: int | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` spread over several tasks.

    ``how`` is one of inner, left, left_semi or left_anti; the result has the
    same rows as the plain join.  Rows with a NULL key, which match nothing, are
    spread as well.  The keys are counted in ``counted``, a stored table that
    ``big`` is derived from; without one, ``big`` is stored first, so that it is
    computed once.
    """
    big = big.transform(pinned) if counted is None else big
    p = parts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys((big if counted is None else counted).select(key), key, p))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salts = F.when(F.col(key).isNull(), p).otherwise(F.coalesce("_salts", F.lit(1)))
    b = big.join(hot, key, "left").withColumn("_salt", F.pmod(row_hash, salts).cast("int")).drop("_salts")
    copies = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    s = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return b.join(s, [key, "_salt"], how).drop("_salt")
