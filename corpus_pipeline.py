"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before kept, and returns a DataFrame; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.line_dedup import remove_repeated_lines
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.pieces import read_vocabulary
from fleetlens.llm.quality import KEEP_SCORE, fit_quality, quality_score
from fleetlens.llm.repeated_passages import remove_repeated_passages
from fleetlens.sources.store import shared_dir
from fleetlens.sources.tables import read_table


#: Documents that share so many hundredths of their shingles are too alike to train on both.
NEAR_PERCENT = 80


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents with n_chars, if they have it, brought in line with their changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, accepts."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.filter(quality_score(F.col("text"), fit_quality(docs, labels)) >= KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return _recounted(remove_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs, NEAR_PERCENT).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in several places."""
    return _recounted(remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed pieces with their token ids."""
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet under spark.checkpoint.dir and read again.

    """
    folder = posixpath.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
