"""Taking a broken delivery back out of the curated and serving tables."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS, FeedSpec
from fleetlens.functions.timeparts import delivery_day
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.plans.curated import winner_sql
from fleetlens.plans.ingest import refresh_serving_tables
from fleetlens.sources.store import TableStore, output_root
from fleetlens.sources.tables import read_feed

#: The delivery that is withdrawn.
DEFAULT_DAY = dt.date(2024, 4, 10)


def changed_records(rows: DataFrame, spec: FeedSpec, day: dt.date) -> DataFrame:
    """Records of a feed that change without the rows delivered on ``day``: removed, or restored to what other rows say.

    Only keys that the delivery brought can change, so only their rows are ranked.
    """
    withdrawn = delivery_day("source_file").eqNullSafe(F.lit(day))
    touched = rows.join(rows.where(withdrawn).select(spec.key).distinct(), spec.key, "left_semi")
    before, after = (latest_feed_rows(part, spec).select(F.col(spec.key).alias("record_key"), F.struct(*spec.column_names).alias(name)) for part, name in ((touched, "old"), (touched.where(~withdrawn), "new")))
    return before.join(after, "record_key", "left").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(spec.name).alias("feed"), "record_key", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action"),
        "new.vehicle_id", F.col(f"new.{spec.version}").alias("version"),
    )


def withdraw_delivery(store: TableStore, feeds: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """Rebuild the curated and serving tables without the rows delivered on ``day``; returns the records that changed.

    All tables become current together. Withdrawing the same day again gives the same tables.
    """
    withdrawn = delivery_day("source_file").eqNullSafe(F.lit(day))
    read = store.spark.read.parquet
    with store.together():
        changes = [changed_records(feeds[spec.name], spec, day) for spec in FEEDS]
        path = store.write("withdrawn_records", changes[0].union(changes[1]).union(changes[2]))
        curated = {spec.name: read(store.write(f"curated_{spec.name}", latest_feed_rows(feeds[spec.name].where(~withdrawn), spec))) for spec in FEEDS}
        refresh_serving_tables(store, curated["deployments"], curated["pickups"], curated["rides"])
    return read(path)


def withdraw_delivery_query(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Drop every row that one delivery day brought, and tell which records that removes or restores."""
    feeds = {spec.name: read_feed(spark, data_dir, spec, with_source=True) for spec in FEEDS}
    return withdraw_delivery(TableStore(spark, posixpath.join(output_root(spark), f"without-{day}")), feeds, day)


def _changes_sql(spec: FeedSpec) -> str:
    rest = f"(SELECT * FROM {spec.name} WHERE regexp_extract(source_file, '[0-9]{{8}}') != '20240410')"
    differs = " OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in spec.column_names)
    return f"""SELECT '{spec.name}' AS feed, o.{spec.key} AS record_key, CASE WHEN n.{spec.key} IS NULL THEN 'removed' ELSE 'restored' END AS action,
  n.vehicle_id, n.{spec.version} AS version
FROM ({winner_sql(spec)}) o LEFT JOIN ({winner_sql(spec, rest)}) n ON o.{spec.key} = n.{spec.key} WHERE {differs}"""


# Reference SQL (DuckDB) over the stored feeds, for DEFAULT_DAY.
WITHDRAW_DELIVERY_SQL = " UNION ALL ".join(_changes_sql(spec) for spec in FEEDS)
