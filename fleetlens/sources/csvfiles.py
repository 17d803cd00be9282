"""Curated feeds as headerless CSV files, and loading them back as typed tables.

Each curated record becomes one line: the feed columns in file order, comma
separated, NULL as an empty field, fields holding a comma, quote or line break
quoted with inner quotes doubled.  Times are written in UTC with all six
fraction digits, and numbers as Spark's shortest decimal text, which reads back
to the identical double.  The lines are rendered by Spark expressions, so the
written file and the rendered line are the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.feeds import FeedSpec
from fleetlens.functions.text import csv_field
from fleetlens.functions.timeparts import utc_text

# Format the load step reads times in; times are written in UTC.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _field_text(name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(utc_text(name, fraction=True), F.lit(""))
    if isinstance(dtype, T.DoubleType):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))
    return csv_field(name)


def csv_line(spec: FeedSpec) -> Column:
    """The CSV line of one record of ``spec``."""
    return F.concat_ws(",", *[_field_text(n, t) for n, t in spec.columns])


def curated_lines(curated: DataFrame, spec: FeedSpec) -> DataFrame:
    """``feed``, ``record_key`` and the CSV ``line`` of each curated record."""
    return curated.select(
        F.lit(spec.name).alias("feed"), F.col(spec.key).alias("record_key"), csv_line(spec).alias("line")
    )


def read_curated_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read every part file of a curated CSV folder with the feed's fixed schema.

    No header and no type guessing; times are UTC. An unquoted empty field is
    NULL, a quoted one an empty string, and quoted fields may hold line breaks,
    so a file is read by one task; the export bounds the size of its files.
    """
    return (
        spark.read.schema(spec.schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("nullValue", "\u0000")  # no field is written so; empty unquoted fields are NULL all the same
        .csv(path)
    )
