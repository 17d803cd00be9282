"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a fixed split of documents that doesn't follow their order."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label, with columns doc_id, text, label and weight.

    ``labels`` has doc_id and label (0 or 1; others are left out). Which documents are taken depends only on a hash of
    their ids. ``weight`` makes the classes count as they do among all labelled rows.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = dict(known.groupBy("label").count().collect())
    total = sum(sizes.values())
    chosen = None
    for label, n in sizes.items():
        taken = min(n, per_class)
        part = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken)
        part = part.withColumn("weight", F.lit(n / total * (len(sizes) * per_class) / taken))
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        chosen = known.limit(0).withColumn("weight", F.lit(0.0))
    # the sample is bounded by its parameter, so it may be sent to every task
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
