"""Reading the input tables.

Inputs are Parquet tables named ``<name>.parquet`` inside one data folder.  The
three feed tables carry the feed columns plus ``source_file``, the delivery file
a row came in.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens.feeds import FeedSpec, feed


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet input table by name; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec | str, with_source: bool = False) -> DataFrame:
    """A stored feed with its feed columns in file order (and ``source_file`` if asked)."""
    spec = feed(spec) if isinstance(spec, str) else spec
    cols = spec.column_names + (["source_file"] if with_source else [])
    return read_table(spark, data_dir, spec.name).select(*cols)
