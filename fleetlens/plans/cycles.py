"""Modelling: QR codes for deployments, each vehicle's last cycle, and the rides inside it.

A cycle opens when a deployment is resolved and closes when a pickup is created.
Only the very last cycle of each vehicle matters: it is closed by the vehicle's
latest-created pickup and opened by the latest deployment resolved strictly
before that pickup.  Rides strictly inside it are what lookups are served from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import ride_distance
from fleetlens.operators.asof import asof_backward
from fleetlens.operators.interval import within_intervals
from fleetlens.operators.skew import salted_join
from fleetlens.operators.topk import number_within_groups
from fleetlens.plans.curated import (
    CURATED_FEEDS_SQL,
    curated_deployments,
    curated_pickups,
    curated_rides,
)
from fleetlens.sources.tables import read_feed

CYCLE_RIDE_COLUMNS = [
    "pickup_task_id", "vehicle_id", "qr_code", "ride_id", "gross_amount", "ride_distance",
    "start_lat", "start_lng", "end_lat", "end_lng",
]


def vehicle_code_map(pickups: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, qr_code) pairs of curated pickups; NULL is a value like any other."""
    return pickups.select("vehicle_id", "qr_code").distinct()


def keymapped_deployments(deployments: DataFrame, code_map: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each curated deployment once per code its vehicle has had, or once with a NULL code.

    A left join on ``vehicle_id`` in which a vehicle holding a large share of
    deployments is spread over several tasks (``salted_join``).  Such vehicles
    are looked for in ``stored``, the table the deployments come from, if given.
    """
    pairs = code_map.where(F.col("vehicle_id").isNotNull())
    return salted_join(deployments, pairs, "vehicle_id", "left", counted=stored).select(
        "task_id", "vehicle_id", "qr_code", "time_task_created", "time_task_resolved"
    )


def last_pickups(pickups: DataFrame) -> DataFrame:
    """Each vehicle's latest-created pickup; pickups tied at that instant all survive.

    The latest time per vehicle comes from a partially aggregated ``max`` and is
    joined back on (vehicle, time), so a vehicle with very many pickups is never
    ranked inside one task.
    """
    live = pickups.where(F.col("vehicle_id").isNotNull() & F.col("time_task_created").isNotNull())
    latest = live.groupBy("vehicle_id").agg(F.max("time_task_created").alias("time_task_created"))
    return live.join(latest, ["vehicle_id", "time_task_created"]).select(
        "task_id", "vehicle_id", "qr_code", "time_task_created", "time_task_resolved"
    )


def last_deployment_before_pickup(deployments: DataFrame, last_pickup_rows: DataFrame) -> DataFrame:
    """Per vehicle, the latest deployment resolution strictly before its last pickup was created."""
    anchors = last_pickup_rows.select("vehicle_id", "time_task_created").distinct()
    matched = asof_backward(
        anchors, deployments.select("vehicle_id", "time_task_resolved"),
        by="vehicle_id", left_time="time_task_created", right_time="time_task_resolved",
        right_value=[], match_col="_dep",
    )
    return matched.where(F.col("_dep").isNotNull()).select(
        "vehicle_id", F.col("_dep.time_task_resolved").alias("time_last_dep_resolved")
    )


def last_cycles(last_pickup_rows: DataFrame, last_deps: DataFrame) -> DataFrame:
    """One row per last pickup whose vehicle has an earlier deployment; tied pickups give one row each."""
    return last_pickup_rows.join(last_deps, "vehicle_id").select(
        F.col("task_id").alias("pickup_task_id"),
        "vehicle_id",
        "qr_code",
        F.col("time_last_dep_resolved").alias("cycle_start"),
        F.col("time_task_created").alias("cycle_end"),
    )


def cycle_rides(cycles: DataFrame, rides: DataFrame) -> DataFrame:
    """Rides strictly inside their vehicle's last cycle, with the cycle's code and the ride's distance.

    A ride appears once per tied last pickup.  Amounts and coordinates are kept
    as they are; the distance is computed after the join, on matched rides only.
    """
    r = rides.select(
        "ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
        "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount",
    )
    joined = within_intervals(
        r, cycles, by="vehicle_id", row_start="time_ride_start", row_end="time_ride_end",
        lower="cycle_start", upper="cycle_end",
    )
    return joined.withColumn("ride_distance", ride_distance()).select(*CYCLE_RIDE_COLUMNS)


def pickup_asof_deployments(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Every pickup with the latest deployment of its vehicle resolved strictly before it was created.

    Ties on the resolution time go to the smallest ``task_id``.  Pickups with a
    NULL vehicle or creation time are left out; pickups without an earlier
    deployment keep NULL deployment columns.
    """
    left = pickups.where(
        F.col("vehicle_id").isNotNull() & F.col("time_task_created").isNotNull()
    ).select(
        F.col("task_id").alias("pickup_task_id"), "vehicle_id", "qr_code",
        F.col("time_task_created").alias("cycle_end"),
    )
    right = deployments.select("vehicle_id", "time_task_resolved", "task_id")
    matched = asof_backward(
        left, right, by="vehicle_id", left_time="cycle_end", right_time="time_task_resolved",
        right_value=["task_id"], match_col="_dep",
    )
    return matched.select(
        "pickup_task_id", "vehicle_id", "qr_code", "cycle_end",
        F.col("_dep.task_id").alias("deployment_task_id"),
        F.col("_dep.time_task_resolved").alias("cycle_start"),
    )


def closed_cycles(matched_pickups: DataFrame) -> DataFrame:
    """Every closed cycle, from the result of ``pickup_asof_deployments``.

    Of several pickups after one deployment the last closes the cycle; tied ones all stay.
    """
    opened = matched_pickups.where(F.col("cycle_start").isNotNull())
    ends = opened.groupBy("vehicle_id", "cycle_start").agg(F.max("cycle_end").alias("cycle_end"))
    return opened.join(ends, ["vehicle_id", "cycle_start", "cycle_end"]).select(
        "pickup_task_id", "vehicle_id", "qr_code", "cycle_start", "cycle_end"
    )


def cycle_history(cycles: DataFrame, rides: DataFrame) -> DataFrame:
    """Rides strictly inside every closed cycle, the last and all earlier ones."""
    inside = within_intervals(
        rides, cycles, by="vehicle_id", row_start="time_ride_start", row_end="time_ride_end",
        lower="cycle_start", upper="cycle_end",
    )
    return inside.withColumn("ride_distance", ride_distance()).select(
        "pickup_task_id", "vehicle_id", "qr_code", "cycle_start", "cycle_end",
        "ride_id", "time_ride_start", "time_ride_end", "gross_amount", "ride_distance",
    )


def last_cycle_summaries(cycles: DataFrame, rides_in_cycles: DataFrame) -> DataFrame:
    """Per last cycle: bounds, code, number of rides inside and the top gross amount."""
    stats = rides_in_cycles.groupBy("pickup_task_id").agg(
        F.count(F.lit(1)).alias("rides"), F.max("gross_amount").alias("top_gross_amount")
    )
    return cycles.join(stats, "pickup_task_id", "left").select(
        "pickup_task_id", "vehicle_id", "qr_code", "cycle_start", "cycle_end",
        F.coalesce(F.col("rides"), F.lit(0)).cast("long").alias("rides"),
        "top_gross_amount",
    )


def vehicle_statuses(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Where each known vehicle stands, by the first rule that holds:
    never_deployed, never_picked_up, on_street, closed_cycle, no_cycle."""
    vid = "vehicle_id"
    vehicles = (
        deployments.select(vid).union(pickups.select(vid)).union(rides.select(vid))
        .where(F.col(vid).isNotNull()).distinct()
    )
    deployed = deployments.groupBy(vid).agg(F.max("time_task_resolved").alias("last_deployed_at"))
    picked = pickups.groupBy(vid).agg(F.max("time_task_created").alias("last_picked_at"))
    with_cycle = cycles.select(vid).distinct().withColumn("_has_cycle", F.lit(True))
    v = vehicles.join(deployed, vid, "left").join(picked, vid, "left").join(with_cycle, vid, "left")
    status = (
        F.when(F.col("last_deployed_at").isNull(), "never_deployed")
        .when(F.col("last_picked_at").isNull(), "never_picked_up")
        .when(F.col("last_deployed_at") > F.col("last_picked_at"), "on_street")
        .when(F.col("_has_cycle").isNotNull(), "closed_cycle")
        .otherwise("no_cycle")
    )
    return v.select(vid, status.alias("status"), "last_deployed_at", "last_picked_at")


def shared_code_list(pickups: DataFrame) -> DataFrame:
    """QR codes attached to two or more vehicles, with the sorted list of those vehicles."""
    pairs = pickups.where(F.col("vehicle_id").isNotNull() & F.col("qr_code").isNotNull()).select(
        "qr_code", "vehicle_id"
    ).distinct()
    return (
        pairs.groupBy("qr_code")
        .agg(F.count(F.lit(1)).alias("vehicle_count"), F.array_sort(F.collect_list("vehicle_id")).alias("vehicle_ids"))
        .where(F.col("vehicle_count") >= 2)
    )


def vehicle_code_histories(pickups: DataFrame, last_pickup_rows: DataFrame) -> DataFrame:
    """Per (vehicle, code) pair on pickups: count, first and last sighting, and whether it is current."""
    keys = ["vehicle_id", "qr_code"]
    seen = pickups.where(F.col("vehicle_id").isNotNull() & F.col("qr_code").isNotNull())
    hist = seen.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pickups"),
        F.min("time_task_created").alias("first_seen"),
        F.max("time_task_created").alias("last_seen"),
    )
    current = last_pickup_rows.where(F.col("qr_code").isNotNull()).select(*keys).distinct().withColumn(
        "is_current", F.lit(True)
    )
    return hist.join(current, keys, "left").select(
        *keys, "pickups", "first_seen", "last_seen",
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
    )


# ---------------------------------------------------------------------------
# Whole modelling chains over a data folder of stored feeds.

def serving_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lazily defined curated feeds and every modelling relation built on them."""
    deps = curated_deployments(spark, data_dir)
    picks = curated_pickups(spark, data_dir)
    rides = curated_rides(spark, data_dir)
    return serving_frames_from(deps, picks, rides, read_feed(spark, data_dir, "deployments"))


class _LazyFrames(dict):
    """Relations defined on first use, so a job builds only the plans it reads."""

    def __init__(self, factories):
        super().__init__()
        self._factories = factories

    def __missing__(self, name):
        value = self._factories[name](self)
        self[name] = value
        return value


def serving_frames_from(
    deps: DataFrame, picks: DataFrame, rides: DataFrame, stored_deps: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The modelling relations over curated feeds, each defined when first read."""
    return _LazyFrames({
        "deployments": lambda f: deps,
        "pickups": lambda f: picks,
        "rides": lambda f: rides,
        "code_map": lambda f: vehicle_code_map(picks),
        "keymapped": lambda f: keymapped_deployments(deps, f["code_map"], stored_deps),
        "last_pickup": lambda f: last_pickups(picks),
        "last_dep": lambda f: last_deployment_before_pickup(deps, f["last_pickup"]),
        "cycles": lambda f: last_cycles(f["last_pickup"], f["last_dep"]),
        "cycle_rides": lambda f: cycle_rides(f["cycles"], rides),
    })


def cycle_history_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of every closed cycle of each vehicle, to follow revenue per cycle over time."""
    f = serving_frames(spark, data_dir)
    return cycle_history(closed_cycles(pickup_asof_deployments(f["deployments"], f["pickups"])), f["rides"])


def vehicle_code_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle and QR code pairs seen on curated pickups."""
    return vehicle_code_map(curated_pickups(spark, data_dir))


def keymapped_deployments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated deployments with every code their vehicle has had, for lookups by code."""
    return serving_frames(spark, data_dir)["keymapped"]


def last_pickup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest-created curated pickup, ties kept."""
    return last_pickups(curated_pickups(spark, data_dir))


def last_deployment_before_pickup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict backward as-of match of each vehicle's last pickup to its deployments."""
    return serving_frames(spark, data_dir)["last_dep"]


def last_cycle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's last deployment-to-pickup cycle."""
    return serving_frames(spark, data_dir)["cycles"]


def cycle_rides_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides strictly inside each vehicle's last cycle, with code and distance."""
    return serving_frames(spark, data_dir)["cycle_rides"]


def pickup_asof_deployment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle history: every pickup paired with the deployment that opened its cycle."""
    return pickup_asof_deployments(curated_deployments(spark, data_dir), curated_pickups(spark, data_dir))


def last_cycle_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per last cycle: bounds, code, ride count and top gross amount."""
    f = serving_frames(spark, data_dir)
    return last_cycle_summaries(f["cycles"], f["cycle_rides"])


def vehicle_cycle_status_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known vehicle classified by where it stands in its cycle."""
    f = serving_frames(spark, data_dir)
    return vehicle_statuses(f["deployments"], f["pickups"], f["rides"], f["cycles"])


def shared_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """QR codes that curated pickups attach to more than one vehicle."""
    return shared_code_list(curated_pickups(spark, data_dir))


def vehicle_code_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of each vehicle and code pair, and whether it is current."""
    picks = curated_pickups(spark, data_dir)
    return vehicle_code_histories(picks, last_pickups(picks))


def ride_distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance in metres between each curated ride's ends."""
    return curated_rides(spark, data_dir).select("ride_id", ride_distance().alias("ride_distance"))


def ride_distance_reference_axes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride distance with ``*_lat`` read as longitude and ``*_lng`` as latitude."""
    return curated_rides(spark, data_dir).select(
        "ride_id", ride_distance(swap_axes=True).alias("ride_distance")
    )


# Reference SQL (DuckDB) for the modelling relations, over the stored feeds.
_HAVERSINE_SQL = """CASE WHEN {a1} BETWEEN -90 AND 90 AND {a2} BETWEEN -90 AND 90
  AND {o1} BETWEEN -180 AND 180 AND {o2} BETWEEN -180 AND 180
  THEN 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
    pow(sin(radians({a2} - {a1}) / 2), 2)
    + cos(radians({a1})) * cos(radians({a2})) * pow(sin(radians({o2} - {o1}) / 2), 2))))) END"""

RIDE_DISTANCE_SQL = (
    f"WITH {CURATED_FEEDS_SQL} SELECT ride_id, "
    + _HAVERSINE_SQL.format(a1="start_lat", o1="start_lng", a2="end_lat", o2="end_lng")
    + " AS ride_distance FROM cur_rides"
)

RIDE_DISTANCE_REFERENCE_AXES_SQL = (
    f"WITH {CURATED_FEEDS_SQL} SELECT ride_id, "
    + _HAVERSINE_SQL.format(a1="start_lng", o1="start_lat", a2="end_lng", o2="end_lat")
    + " AS ride_distance FROM cur_rides"
)

VEHICLE_CODE_MAP_SQL = f"WITH {CURATED_FEEDS_SQL} SELECT DISTINCT vehicle_id, qr_code FROM cur_pickups"

KEYMAPPED_DEPLOYMENTS_SQL = f"""WITH {CURATED_FEEDS_SQL},
keymap AS (SELECT DISTINCT vehicle_id, qr_code FROM cur_pickups)
SELECT d.task_id, d.vehicle_id, k.qr_code, d.time_task_created, d.time_task_resolved
FROM cur_deployments d LEFT JOIN keymap k ON d.vehicle_id = k.vehicle_id"""

LAST_PICKUP_SQL = f"""WITH {CURATED_FEEDS_SQL},
live AS (SELECT * FROM cur_pickups WHERE vehicle_id IS NOT NULL AND time_task_created IS NOT NULL)
SELECT * FROM live p WHERE NOT EXISTS (
  SELECT 1 FROM live q WHERE q.vehicle_id = p.vehicle_id AND q.time_task_created > p.time_task_created)"""

_LAST_CYCLE_CTES = f"""WITH {CURATED_FEEDS_SQL},
live AS (SELECT * FROM cur_pickups WHERE vehicle_id IS NOT NULL AND time_task_created IS NOT NULL),
newest AS (SELECT * FROM live p WHERE NOT EXISTS (
  SELECT 1 FROM live q WHERE q.vehicle_id = p.vehicle_id AND q.time_task_created > p.time_task_created)),
last_dep AS (
  SELECT n.vehicle_id, max(d.time_task_resolved) AS time_last_dep_resolved
  FROM (SELECT DISTINCT vehicle_id, time_task_created FROM newest) n
  JOIN cur_deployments d ON d.vehicle_id = n.vehicle_id AND d.time_task_resolved < n.time_task_created
  GROUP BY n.vehicle_id),
cycles AS (
  SELECT n.task_id AS pickup_task_id, n.vehicle_id, n.qr_code,
         l.time_last_dep_resolved AS cycle_start, n.time_task_created AS cycle_end
  FROM newest n JOIN last_dep l ON n.vehicle_id = l.vehicle_id),
cycle_rides AS (
  SELECT c.pickup_task_id, c.vehicle_id, c.qr_code, r.ride_id, r.gross_amount,
    {_HAVERSINE_SQL.format(a1="r.start_lat", o1="r.start_lng", a2="r.end_lat", o2="r.end_lng")} AS ride_distance,
    r.start_lat, r.start_lng, r.end_lat, r.end_lng
  FROM cycles c JOIN cur_rides r ON r.vehicle_id = c.vehicle_id
  WHERE c.cycle_start < r.time_ride_start AND r.time_ride_end < c.cycle_end)"""

LAST_DEPLOYMENT_BEFORE_PICKUP_SQL = _LAST_CYCLE_CTES + " SELECT * FROM last_dep"
LAST_CYCLE_SQL = _LAST_CYCLE_CTES + " SELECT * FROM cycles"
CYCLE_RIDES_SQL = _LAST_CYCLE_CTES + " SELECT * FROM cycle_rides"
LAST_CYCLE_SUMMARY_SQL = _LAST_CYCLE_CTES + """
SELECT c.pickup_task_id, c.vehicle_id, c.qr_code, c.cycle_start, c.cycle_end,
  (SELECT count(*) FROM cycle_rides r WHERE r.pickup_task_id = c.pickup_task_id) AS rides,
  (SELECT max(gross_amount) FROM cycle_rides r WHERE r.pickup_task_id = c.pickup_task_id) AS top_gross_amount
FROM cycles c"""

PICKUP_ASOF_DEPLOYMENT_SQL = f"""WITH {CURATED_FEEDS_SQL},
p AS (SELECT * FROM cur_pickups WHERE vehicle_id IS NOT NULL AND time_task_created IS NOT NULL),
m AS (SELECT p.task_id AS pickup_task_id,
  (SELECT max(d.time_task_resolved) FROM cur_deployments d
   WHERE d.vehicle_id = p.vehicle_id AND d.time_task_resolved < p.time_task_created) AS cycle_start
  FROM p)
SELECT p.task_id AS pickup_task_id, p.vehicle_id, p.qr_code, p.time_task_created AS cycle_end,
  (SELECT min(d.task_id) FROM cur_deployments d WHERE d.vehicle_id = p.vehicle_id
     AND d.time_task_resolved = m.cycle_start) AS deployment_task_id,
  m.cycle_start
FROM p JOIN m ON m.pickup_task_id = p.task_id"""

# Each pickup's vehicle and creation time, with the latest deployment resolved before it.
LIVE_PICKUP_CYCLES_SQL = "SELECT vehicle_id, cycle_start, cycle_end FROM (" + PICKUP_ASOF_DEPLOYMENT_SQL + ")"

VEHICLE_CYCLE_STATUS_SQL = _LAST_CYCLE_CTES + """,
v AS (SELECT vehicle_id FROM cur_deployments UNION SELECT vehicle_id FROM cur_pickups
      UNION SELECT vehicle_id FROM cur_rides),
s AS (SELECT v.vehicle_id,
  (SELECT max(time_task_resolved) FROM cur_deployments d WHERE d.vehicle_id = v.vehicle_id) AS last_deployed_at,
  (SELECT max(time_task_created) FROM cur_pickups p WHERE p.vehicle_id = v.vehicle_id) AS last_picked_at,
  EXISTS (SELECT 1 FROM cycles c WHERE c.vehicle_id = v.vehicle_id) AS has_cycle
  FROM v WHERE v.vehicle_id IS NOT NULL)
SELECT vehicle_id,
  CASE WHEN last_deployed_at IS NULL THEN 'never_deployed'
       WHEN last_picked_at IS NULL THEN 'never_picked_up'
       WHEN last_deployed_at > last_picked_at THEN 'on_street'
       WHEN has_cycle THEN 'closed_cycle' ELSE 'no_cycle' END AS status,
  last_deployed_at, last_picked_at
FROM s"""

SHARED_CODES_SQL = f"""WITH {CURATED_FEEDS_SQL},
pairs AS (SELECT DISTINCT qr_code, vehicle_id FROM cur_pickups
          WHERE vehicle_id IS NOT NULL AND qr_code IS NOT NULL)
SELECT qr_code, count(*) AS vehicle_count, list_sort(list(vehicle_id)) AS vehicle_ids
FROM pairs GROUP BY qr_code HAVING count(*) >= 2"""

VEHICLE_CODE_HISTORY_SQL = _LAST_CYCLE_CTES + """
SELECT vehicle_id, qr_code, count(*) AS pickups, min(time_task_created) AS first_seen,
  max(time_task_created) AS last_seen,
  EXISTS (SELECT 1 FROM newest n WHERE n.vehicle_id = p.vehicle_id AND n.qr_code = p.qr_code) AS is_current
FROM cur_pickups p WHERE vehicle_id IS NOT NULL AND qr_code IS NOT NULL
GROUP BY vehicle_id, qr_code"""


# ---------------------------------------------------------------------------
# Serving-table layouts: rows numbered per vehicle.

def deployments_numbered(keymapped: DataFrame) -> DataFrame:
    """Code-mapped deployments numbered per vehicle from the most recently resolved.

    NULL vehicle ids form one group.  Numbering is split across tasks for a
    vehicle with very many rows (see ``number_within_groups``).
    """
    order = [
        F.col("time_task_resolved").desc_nulls_last(),
        F.col("task_id").asc_nulls_last(),
        F.col("qr_code").asc_nulls_last(),
    ]
    numbered = number_within_groups(keymapped, ["vehicle_id"], order)
    return numbered.select(
        "vehicle_id", "position", "task_id", "qr_code", "time_task_created", "time_task_resolved"
    )


def rides_numbered(rides_in_cycles: DataFrame) -> DataFrame:
    """Last-cycle rides numbered per vehicle from the highest gross amount, over all of each vehicle's rides."""
    order = [
        F.col("gross_amount").desc_nulls_last(),
        F.col("ride_id").asc_nulls_last(),
        F.col("qr_code").asc_nulls_last(),
        F.col("pickup_task_id").asc_nulls_last(),
    ]
    numbered = number_within_groups(rides_in_cycles, ["vehicle_id"], order)
    return numbered.select(
        "vehicle_id", "position", "ride_id", "pickup_task_id", "qr_code", "gross_amount", "ride_distance"
    )


def deployments_by_recency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-mapped deployments numbered per vehicle, newest first, as the serving table is laid out."""
    return deployments_numbered(serving_frames(spark, data_dir)["keymapped"])


def rides_by_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-cycle rides numbered per vehicle, highest gross amount first."""
    return rides_numbered(serving_frames(spark, data_dir)["cycle_rides"])


DEPLOYMENTS_BY_RECENCY_SQL = f"""WITH {CURATED_FEEDS_SQL},
keymap AS (SELECT DISTINCT vehicle_id, qr_code FROM cur_pickups),
mapped AS (SELECT d.task_id, d.vehicle_id, k.qr_code, d.time_task_created, d.time_task_resolved
           FROM cur_deployments d LEFT JOIN keymap k ON d.vehicle_id = k.vehicle_id)
SELECT vehicle_id, CAST(row_number() OVER (PARTITION BY vehicle_id
  ORDER BY time_task_resolved DESC NULLS LAST, task_id, qr_code NULLS LAST) AS INTEGER) AS position,
  task_id, qr_code, time_task_created, time_task_resolved
FROM mapped"""

RIDES_BY_REVENUE_SQL = _LAST_CYCLE_CTES + """
SELECT vehicle_id, CAST(row_number() OVER (PARTITION BY vehicle_id
  ORDER BY gross_amount DESC NULLS LAST, ride_id, qr_code NULLS LAST, pickup_task_id) AS INTEGER) AS position,
  ride_id, pickup_task_id, qr_code, gross_amount, ride_distance
FROM cycle_rides"""
