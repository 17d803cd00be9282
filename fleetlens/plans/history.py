"""What the curated feeds said after each delivery, and the revenue entries that follow from it."""

from __future__ import annotations

import functools
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS, RIDES, FeedSpec
from fleetlens.functions.timeparts import delivery_day, utc_date
from fleetlens.sources.store import output_root
from fleetlens.sources.tables import read_feed
from fleetlens.streaming.dedup import winner_order

_LEDGER = "booked_on date, ride_day date, added_rides bigint, removed_rides bigint, added_amount double, removed_amount double"
_LEDGER_COLUMNS = [column.split()[0] for column in _LEDGER.split(", ")]

#: Columns of the history after the record key and its period.
_HISTORY_COLUMNS = {
    "vehicle_id": "string", "qr_code": "string", "opened_at": "timestamp", "version": "timestamp",
    "start_lat": "double", "start_lng": "double", "end_lat": "double", "end_lng": "double", "gross_amount": "double",
}


def record_periods(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every record of a feed that was ever the latest of its key at the end of a delivery day, with the days it stood.

    ``rows`` are the delivered rows with ``source_file``; files without a date belong to no delivery. Returns the feed's
    columns, ``valid_from`` and ``valid_to``, the day of the delivery that replaced the record (NULL while it stands).

    The rows of a key are first reduced to the best of each day, so a key that comes again and again stays small. Later
    deliveries can only replace a record by a better one; so the best so far never returns to a former record.
    """
    delivered = rows.select(delivery_day("source_file").alias("valid_from"), *spec.column_names).where("valid_from IS NOT NULL")
    ranked = F.struct(winner_order(spec.version, spec.tie_break, dict(spec.columns)).alias("rank"), F.struct(*spec.column_names).alias("record"))
    by_day = Window.partitionBy(spec.key).orderBy("valid_from")
    best = delivered.groupBy(spec.key, "valid_from").agg(F.min(ranked).alias("best")).withColumn("best", F.min("best").over(by_day))
    changes = best.withColumn("former", F.lag("best").over(by_day)).where(~F.col("best").eqNullSafe(F.col("former")))
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_day)).select("best.record.*", "valid_from", "valid_to")


def _history_sources(spec: FeedSpec) -> dict[str, str]:
    """Which column of the feed holds each column of the history."""
    opened_at = next(name for name in spec.time_columns if name != spec.version)
    return {name: name for name in spec.column_names} | {"opened_at": opened_at, "version": spec.version}


def record_history(feeds: dict[str, DataFrame]) -> DataFrame:
    """The periods of all three feeds in one table; columns that a feed lacks are NULL."""
    parts = []
    for spec in FEEDS:
        source = _history_sources(spec)
        values = [(F.col(source[name]) if name in source else F.lit(None).cast(kind)).alias(name) for name, kind in _HISTORY_COLUMNS.items()]
        periods = record_periods(feeds[spec.name], spec)
        parts.append(periods.select(F.lit(spec.name).alias("feed"), F.col(spec.key).alias("record_key"), "valid_from", "valid_to", *values))
    return functools.reduce(DataFrame.union, parts)


def revenue_entries(periods: DataFrame) -> DataFrame:
    """What each delivery adds to and removes from the rides and revenue of each UTC day, from the periods of rides.

    A ride without a start time counts for no day.
    """
    added = F.struct(F.col("valid_from").alias("booked_on"), F.lit(True).alias("added"))
    removed = F.struct(F.col("valid_to").alias("booked_on"), F.lit(False).alias("added"))
    moves = periods.select(utc_date("time_ride_start").alias("ride_day"), "gross_amount", F.inline(F.array(added, removed)))
    added_amount, removed_amount = (
        F.coalesce(F.sum(F.when(side, F.col("gross_amount"))), F.lit(0.0)) for side in (F.col("added"), ~F.col("added"))
    )
    return moves.where("ride_day IS NOT NULL AND booked_on IS NOT NULL").groupBy("booked_on", "ride_day").agg(
        F.count_if("added").alias("added_rides"), F.count_if(~F.col("added")).alias("removed_rides"),
        added_amount.alias("added_amount"), removed_amount.alias("removed_amount"),
    )


def book_deliveries(rides: DataFrame, folder: str) -> DataFrame:
    """Append the entries of every delivery day that the ledger in ``folder`` lacks; returns the whole ledger.

    Entries already booked are never changed, so a repeated run adds nothing. Only rides that an unbooked delivery brought
    can have new entries, so only their rows are compared. A day is written as one file: after a failed run it is booked
    in full or not at all.
    """
    spark = rides.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").partitionBy("booked_on").parquet(folder)
    booked = spark.read.schema(_LEDGER).parquet(folder).select("booked_on").distinct()
    unbooked = rides.select(RIDES.key, delivery_day("source_file").alias("booked_on")).join(booked, "booked_on", "left_anti")
    touched = rides.join(unbooked.select(RIDES.key).distinct(), RIDES.key, "left_semi")
    new = revenue_entries(record_periods(touched, RIDES)).join(booked, "booked_on", "left_anti")
    new.repartition("booked_on").write.mode("append").partitionBy("booked_on").parquet(folder)
    return spark.read.schema(_LEDGER).parquet(folder).select(*_LEDGER_COLUMNS)


def curated_record_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the curated feeds said about each record after every delivery, to explain or rebuild a past report."""
    return record_history({spec.name: read_feed(spark, data_dir, spec, with_source=True) for spec in FEEDS})


def revenue_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's effect on daily revenue as entries of its own, so that corrections never change reported figures."""
    return book_deliveries(read_feed(spark, data_dir, RIDES, with_source=True), posixpath.join(output_root(spark), f"ledger-{uuid.uuid4().hex}"))


def _periods_sql(spec: FeedSpec) -> str:
    """Reference SQL: the latest record of every key chosen anew for each delivery day, then the days of equal records."""
    columns = ", ".join(spec.column_names)
    order = ", ".join([f"{spec.version} DESC NULLS LAST"] + [f"{name} NULLS LAST" for name in spec.tie_break])
    return f"""SELECT {columns}, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY {spec.key} ORDER BY min(day)) AS valid_to FROM (
  SELECT d.day, {columns} FROM (SELECT DISTINCT day FROM sent_{spec.name}) d JOIN sent_{spec.name} r ON r.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, {spec.key} ORDER BY {order}) = 1) GROUP BY {columns}"""


def _history_sql(spec: FeedSpec) -> str:
    source = _history_sources(spec)
    values = ", ".join(f"{source.get(name, 'NULL')} AS {name}" for name in _HISTORY_COLUMNS)
    return f"SELECT '{spec.name}' AS feed, {spec.key} AS record_key, valid_from, valid_to, {values} FROM ({_periods_sql(spec)})"


_SENT_SQL = "WITH " + ", ".join(
    f"sent_{spec.name} AS (SELECT *, CAST(try_strptime(regexp_extract(source_file, '[0-9]{{8}}'), '%Y%m%d') AS DATE) AS day FROM {spec.name})" for spec in FEEDS
)

CURATED_RECORD_HISTORY_SQL = f"{_SENT_SQL} " + " UNION ALL ".join(_history_sql(spec) for spec in FEEDS)

REVENUE_LEDGER_SQL = f"""{_SENT_SQL}, periods AS ({_periods_sql(RIDES)}),
moves AS (SELECT *, valid_from AS booked_on, 1 AS added FROM periods UNION ALL SELECT *, valid_to, 0 FROM periods WHERE valid_to IS NOT NULL)
SELECT booked_on, DATE '1970-01-01' + CAST(floor(epoch_us(time_ride_start) / 86400000000) AS INTEGER) AS ride_day,
  count(*) FILTER (WHERE added = 1) AS added_rides, count(*) FILTER (WHERE added = 0) AS removed_rides,
  coalesce(sum(gross_amount) FILTER (WHERE added = 1), 0) AS added_amount, coalesce(sum(gross_amount) FILTER (WHERE added = 0), 0) AS removed_amount
FROM moves WHERE time_ride_start IS NOT NULL GROUP BY ALL"""
