"""Tables in partitions by key hash, so that a merge reads and writes only the partitions its keys fall into.

They are ordinary Parquet tables of the session's catalog, partitioned by ``bucket``. New contents of a partition go to a
fresh folder, and the catalog is then pointed at it: a reader finds a partition as it was or as it is now, and a job that
stops halfway leaves every partition whole. Running the same merge again finishes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partitions of a table. A merge of k keys touches k of them at most, so large tables with small deliveries want more.
BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    """The partition that a key belongs to; NULL keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _write(rows: DataFrame, key: str, buckets: int, path: str) -> None:
    # rebalance gives few files to small partitions and splits large ones
    rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def create_bucketed(table: str, rows: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Write ``rows`` to the new folder ``path`` and make them the catalog table ``table``, which must not exist yet."""
    spark = rows.sparkSession
    _write(rows, key, buckets, path)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {table}")


def touched_buckets(batch: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """Partitions that the keys of ``batch`` fall into, ``buckets`` at most."""
    return sorted(row.bucket for row in batch.select(bucket_of(key, buckets)).distinct().collect())


def replace_buckets(spark: SparkSession, table: str, rows: DataFrame, key: str, touched: list[int], path: str, buckets: int = BUCKETS) -> None:
    """Make ``rows``, written to the new folder ``path``, the contents of the ``touched`` partitions.

    Each of these partitions must have a row. Columns that the table lacks are written but not part of it.
    """
    _write(rows, key, buckets, path)
    for bucket in touched:
        place = f"{path}/bucket={bucket}"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (bucket={bucket}) LOCATION '{place}'")
        spark.sql(f"ALTER TABLE {table} PARTITION (bucket={bucket}) SET LOCATION '{place}'")
    spark.catalog.refreshTable(table)
