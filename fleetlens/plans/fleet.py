"""What the fleet does: time on the street and in use per day, and vehicles that stand unused."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day_number
from fleetlens.operators.asof import asof_backward
from fleetlens.operators.interval import within_intervals
from fleetlens.operators.skew import salted_join
from fleetlens.plans.cycles import (
    LIVE_PICKUP_CYCLES_SQL,
    VEHICLE_CYCLE_STATUS_SQL,
    closed_cycles,
    pickup_asof_deployments,
    serving_frames,
)
from fleetlens.plans.curated import CURATED_FEEDS_SQL
from fleetlens.sources.tables import read_feed

#: The moment up to which vehicles still on the street are counted.
DEFAULT_AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def vehicles_on_street(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Vehicles deployed after their latest pickup was created, or never picked up, with ``deployed_at``."""
    deployed = deployments.where("vehicle_id IS NOT NULL").groupBy("vehicle_id").agg(F.max("time_task_resolved").alias("deployed_at"))
    picked = pickups.groupBy("vehicle_id").agg(F.max("time_task_created").alias("picked_at"))
    out = deployed.where("deployed_at IS NOT NULL").join(picked, "vehicle_id", "left")
    return out.where("picked_at IS NULL OR deployed_at > picked_at").select("vehicle_id", "deployed_at")


def street_periods(deployments: DataFrame, pickups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """When each vehicle stood on the street: its closed cycles, and the time since a deployment that is still open.

    Returns vehicle_id, period_start and period_end; periods of one vehicle never overlap.
    """
    closed = closed_cycles(pickup_asof_deployments(deployments, pickups)).select("vehicle_id", "cycle_start", "cycle_end").distinct()
    still_out = vehicles_on_street(deployments, pickups).where(F.col("deployed_at") < F.lit(as_of))
    return closed.union(still_out.withColumn("as_of", F.lit(as_of))).toDF("vehicle_id", "period_start", "period_end")


def split_by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Each row once per UTC day that it touches, with the ``day`` number and its ``micros`` in that day."""
    days = rows.withColumn("day", F.explode(F.sequence(utc_day_number(start), utc_day_number(end))))
    midnight = F.col("day").cast("bigint") * MICROS_PER_DAY
    low, high = F.greatest(F.unix_micros(start), midnight), F.least(F.unix_micros(end), midnight + MICROS_PER_DAY)
    return days.withColumn("micros", high - low)


def _hours(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_HOUR))


def daily_utilisation(periods: DataFrame, rides: DataFrame) -> DataFrame:
    """Per UTC day with street time: vehicles, hours on the street and ridden, rides started and what they earned.

    Only rides that lie strictly inside a street period of their vehicle count; rides that end before they start don't.
    """
    per_vehicle = split_by_day(periods, "period_start", "period_end").where("micros > 0").groupBy("day", "vehicle_id").agg(F.sum("micros").alias("micros"))
    street = per_vehicle.groupBy("day").agg(F.count(F.lit(1)).alias("vehicles"), _hours(F.sum("micros")).alias("street_hours"))
    inside = within_intervals(
        rides.where("time_ride_start <= time_ride_end").select("vehicle_id", "time_ride_start", "time_ride_end", "gross_amount"),
        periods, by="vehicle_id", row_start="time_ride_start", row_end="time_ride_end", lower="period_start", upper="period_end",
    )
    starts = F.col("day") == utc_day_number("time_ride_start")
    ridden = split_by_day(inside, "time_ride_start", "time_ride_end").groupBy("day").agg(
        _hours(F.sum("micros")).alias("ride_hours"), F.count(F.when(starts, 1)).alias("rides"), F.sum(F.when(starts, F.col("gross_amount"))).alias("gross_amount")
    )
    return street.join(ridden, "day", "left").select(
        F.date_from_unix_date("day").alias("day"), "vehicles", "street_hours",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("ride_hours", "rides", "gross_amount")),
    )


def idle_vehicles(on_street: DataFrame, rides: DataFrame, as_of: dt.datetime, stored_rides: DataFrame | None = None) -> DataFrame:
    """Per vehicle on the street: rides and earnings since its deployment, where the last ride ended, and hours unused since.

    Of rides that end at the same time the one with the smallest id is the last. Vehicles that carry a large share of the
    rides are spread over tasks; they are looked for in ``stored_rides``, the table the rides come from, if given.
    """
    ended = rides.where("time_ride_end IS NOT NULL").select("vehicle_id", "ride_id", "time_ride_start", "time_ride_end", "end_lat", "end_lng", "gross_amount")
    since = salted_join(ended, on_street, "vehicle_id", counted=stored_rides).where("time_ride_start > deployed_at")
    latest_first = F.struct((-F.unix_micros("time_ride_end")).alias("order"), "ride_id", "time_ride_end", "end_lat", "end_lng")
    use = since.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rides"), F.sum("gross_amount").alias("gross_amount"), F.min(latest_first).alias("last"))
    unused = F.unix_micros(F.lit(as_of)) - F.unix_micros(F.coalesce("last.time_ride_end", "deployed_at"))
    return on_street.join(use, "vehicle_id", "left").select(
        "vehicle_id", "deployed_at",
        F.coalesce("rides", F.lit(0)).alias("rides"), F.coalesce("gross_amount", F.lit(0)).alias("gross_amount"),
        F.col("last.time_ride_end").alias("last_ride_end"), F.col("last.end_lat").alias("last_lat"), F.col("last.end_lng").alias("last_lng"),
        _hours(F.greatest(unused, F.lit(0))).alias("idle_hours"),
    )


def _mirrored(ts: str) -> Column:
    """The instant as far before 1970 as ``ts`` is after it, so that the latest one before is the earliest one after."""
    return F.timestamp_micros(-F.unix_micros(ts))


def turnover_by_area(deployments: DataFrame, pickups: DataFrame, rides: DataFrame) -> DataFrame:
    """Per square of 0.01 degrees: rides that left a vehicle there, what moved it next, and the mean wait for a next ride.

    A vehicle waits from the end of a ride to its first strictly later ride, pickup or deployment; of a ride and a task at
    the same instant the ride counts. Rides that end before they start or outside the globe leave no vehicle anywhere.
    """
    started, tasks = F.lit(0).alias("task"), F.lit(1).alias("task")
    events = rides.select("vehicle_id", _mirrored("time_ride_start").alias("at"), started)
    events = events.union(pickups.select("vehicle_id", _mirrored("time_task_created"), tasks)).union(deployments.select("vehicle_id", _mirrored("time_task_resolved"), tasks))
    stops = rides.where("vehicle_id IS NOT NULL AND time_ride_start <= time_ride_end AND end_lat BETWEEN -90 AND 90 AND end_lng BETWEEN -180 AND 180").select(
        "vehicle_id", _mirrored("time_ride_end").alias("left_at"), *(F.floor(100 * F.col(f"end_{axis}")).alias(f"{axis}_cell") for axis in ("lat", "lng"))
    )
    ended = asof_backward(stops, events, by="vehicle_id", left_time="left_at", right_time="at", right_value=["task"], match_col="next")
    ridden = F.col("next.task") == 0
    waited = F.sum(F.when(ridden, F.unix_micros("left_at") - F.unix_micros("next.at")))
    return ended.groupBy("lat_cell", "lng_cell").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if(ridden).alias("ridden"), F.count_if(F.col("next.task") == 1).alias("moved"),
        (_hours(waited) / F.nullif(F.count_if(ridden), F.lit(0))).alias("mean_wait_hours"),
    )


def area_turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rides leave a vehicle in each area and how long it waits there, to decide where to deploy and collect."""
    f = serving_frames(spark, data_dir)
    return turnover_by_area(f["deployments"], f["pickups"], f["rides"])


def daily_fleet_utilisation_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many vehicles stood on the street each day, how much of that time they were ridden, and what they earned."""
    f = serving_frames(spark, data_dir)
    return daily_utilisation(street_periods(f["deployments"], f["pickups"], as_of), f["rides"])


def street_vehicle_idle_time_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each vehicle on the street has stood unused and where, to decide which to collect."""
    f = serving_frames(spark, data_dir)
    return idle_vehicles(vehicles_on_street(f["deployments"], f["pickups"]), f["rides"], as_of, read_feed(spark, data_dir, "rides"))


# Reference SQL (DuckDB) over the stored feeds, as of DEFAULT_AS_OF.
_STREET_SQL = f"""WITH {CURATED_FEEDS_SQL},
street AS (SELECT vehicle_id, last_deployed_at AS deployed_at FROM ({VEHICLE_CYCLE_STATUS_SQL}) WHERE status IN ('on_street', 'never_picked_up'))"""

DAILY_FLEET_UTILISATION_SQL = f"""{_STREET_SQL},
periods AS (
  SELECT vehicle_id, epoch_us(cycle_start) AS s, epoch_us(max(cycle_end)) AS e FROM ({LIVE_PICKUP_CYCLES_SQL})
  WHERE cycle_start IS NOT NULL GROUP BY vehicle_id, cycle_start
  UNION ALL SELECT vehicle_id, epoch_us(deployed_at), 1714521600000000 FROM street WHERE epoch_us(deployed_at) < 1714521600000000),
used AS (
  SELECT epoch_us(time_ride_start) AS s, epoch_us(time_ride_end) AS e, gross_amount FROM cur_rides r
  WHERE time_ride_start <= time_ride_end AND EXISTS (
    SELECT 1 FROM periods p WHERE p.vehicle_id = r.vehicle_id AND p.s < epoch_us(time_ride_start) AND epoch_us(time_ride_end) < p.e)),
days AS (SELECT unnest(range((SELECT min(s) // 86400000000 FROM periods), (SELECT max(e) // 86400000000 + 1 FROM periods))) AS n),
out AS (
  SELECT n, count(DISTINCT vehicle_id) AS vehicles, sum(least(e, (n + 1) * 86400000000) - greatest(s, n * 86400000000)) / 3.6e9 AS street_hours
  FROM days JOIN periods ON s < (n + 1) * 86400000000 AND e > n * 86400000000 GROUP BY n),
ridden AS (
  SELECT n, sum(least(e, (n + 1) * 86400000000) - greatest(s, n * 86400000000)) / 3.6e9 AS ride_hours,
    count(*) FILTER (WHERE s >= n * 86400000000) AS rides, sum(gross_amount) FILTER (WHERE s >= n * 86400000000) AS gross_amount
  FROM days JOIN used ON s < (n + 1) * 86400000000 AND e >= n * 86400000000 GROUP BY n)
SELECT DATE '1970-01-01' + CAST(n AS INTEGER) AS day, vehicles, CAST(street_hours AS DOUBLE) AS street_hours,
  CAST(coalesce(ride_hours, 0) AS DOUBLE) AS ride_hours, coalesce(rides, 0) AS rides, coalesce(gross_amount, 0) AS gross_amount
FROM out LEFT JOIN ridden USING (n)"""

STREET_VEHICLE_IDLE_TIME_SQL = f"""{_STREET_SQL},
since AS (SELECT s.deployed_at, r.* FROM street s JOIN cur_rides r ON r.vehicle_id = s.vehicle_id
  WHERE r.time_ride_start > s.deployed_at AND r.time_ride_end IS NOT NULL),
newest AS (SELECT * FROM since QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_ride_end DESC, ride_id) = 1)
SELECT s.vehicle_id, s.deployed_at, (SELECT count(*) FROM since x WHERE x.vehicle_id = s.vehicle_id) AS rides,
  coalesce((SELECT sum(gross_amount) FROM since x WHERE x.vehicle_id = s.vehicle_id), 0) AS gross_amount,
  n.time_ride_end AS last_ride_end, n.end_lat AS last_lat, n.end_lng AS last_lng,
  greatest(0, 1714521600000000 - epoch_us(coalesce(n.time_ride_end, s.deployed_at))) / 3.6e9 AS idle_hours
FROM street s LEFT JOIN newest n ON n.vehicle_id = s.vehicle_id"""

AREA_TURNOVER_SQL = f"""WITH {CURATED_FEEDS_SQL},
events AS (
  SELECT vehicle_id, epoch_us(time_ride_start) AS t, 0 AS task FROM cur_rides UNION ALL SELECT vehicle_id, epoch_us(time_task_created), 1 FROM cur_pickups
  UNION ALL SELECT vehicle_id, epoch_us(time_task_resolved), 1 FROM cur_deployments),
stops AS (
  SELECT ride_id, end_lat, end_lng, epoch_us(time_ride_end) AS since, min(2 * t + task) AS next
  FROM cur_rides r LEFT JOIN events e ON e.vehicle_id = r.vehicle_id AND e.t > epoch_us(time_ride_end)
  WHERE r.vehicle_id IS NOT NULL AND time_ride_start <= time_ride_end AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 GROUP BY ALL)
SELECT CAST(floor(100 * end_lat) AS BIGINT) AS lat_cell, CAST(floor(100 * end_lng) AS BIGINT) AS lng_cell, count(*) AS stops,
  count(*) FILTER (WHERE next % 2 = 0) AS ridden, count(*) FILTER (WHERE next % 2 = 1) AS moved,
  avg(next // 2 - since) FILTER (WHERE next % 2 = 0) / 3.6e9 AS mean_wait_hours
FROM stops GROUP BY ALL"""
