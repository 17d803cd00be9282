"""Street time, unused vehicles and withdrawn deliveries on small cases. All rows are made up for the tests."""

import datetime as dt

from fleetlens.feeds import DEPLOYMENTS
from fleetlens.plans import fleet, withdrawal


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def feeds(spark):
    tasks = "task_id string, vehicle_id string, time_task_created timestamp, time_task_resolved timestamp"
    deployments = spark.createDataFrame([("d1", "v", at(1), at(1, 12)), ("d2", "v", at(3), at(3, 6)), ("d3", None, at(3), at(3))], tasks)
    pickups = spark.createDataFrame([("p1", "v", "A", at(2, 6), at(2, 7)), ("p2", "v", "B", at(2, 6), at(2, 8))], tasks.replace("time_task_created", "qr_code string, time_task_created", 1))
    rides = [
        ("over midnight", "v", at(1, 23), at(2, 1), 4.0), ("no amount", "v", at(2, 2), at(2, 3), None), ("from the deployment on", "v", at(1, 12), at(1, 13), 50.0),
        ("b", "v", at(3, 7), at(3, 9), 1.5), ("a", "v", at(3, 8), at(3, 9), 2.0), ("reversed", "v", at(3, 9), at(3, 8), 8.0), ("no end", "v", at(3, 9), None, 8.0),
    ]
    rides = spark.createDataFrame([(*ride, float(i), None) for i, ride in enumerate(rides)], "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, gross_amount double, end_lat double, end_lng double")
    return deployments, pickups, rides


def test_periods_and_rides_are_split_at_midnight(spark):
    deployments, pickups, rides = feeds(spark)
    rows = fleet.daily_utilisation(fleet.street_periods(deployments, pickups, at(4)), rides).orderBy("day").collect()
    assert [tuple(row) for row in rows] == [
        (dt.date(2024, 3, 1), 1, 12.0, 1.0, 1, 4.0),
        (dt.date(2024, 3, 2), 1, 6.0, 2.0, 1, 0.0),
        (dt.date(2024, 3, 3), 1, 18.0, 3.0, 2, 3.5),
    ]


def test_idle_time_counts_from_the_last_ride(spark):
    deployments, pickups, rides = feeds(spark)
    street = fleet.vehicles_on_street(deployments, pickups)
    row = fleet.idle_vehicles(street, rides, at(4)).collect()
    assert [(r.vehicle_id, r.rides, r.gross_amount, r.last_lat, r.idle_hours) for r in row] == [("v", 3, 11.5, 4.0, 15.0)]
    assert [(r.rides, r.last_lat, r.idle_hours) for r in fleet.idle_vehicles(street, rides.limit(0), at(4)).collect()] == [(0, None, 18.0)]
    assert fleet.idle_vehicles(street, rides, at(1)).first().idle_hours == 0


def test_a_stop_lasts_until_the_next_later_event(spark):
    deployments, pickups, _ = feeds(spark)
    rows = [
        ("picked up next", "v", at(2, 4), at(2, 5), 1.005, -0.001), ("ridden when deployed", "v", at(3, 6), at(3, 7), 1.009, -0.009),
        ("before both", "v", at(3), at(3, 2), 1.0, -0.01), ("off the globe", "v", at(3), at(3, 1), 91.0, 0.0), ("no vehicle", None, at(1), at(1), 1.0, 1.0),
    ]
    rides = spark.createDataFrame(rows, "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, end_lat double, end_lng double")
    # the deployment and the ride of the third day at 6 o'clock tie, so the ride ends the wait of four hours
    assert [tuple(row) for row in fleet.turnover_by_area(deployments, pickups, rides).collect()] == [(100, -1, 3, 1, 1, 4.0)]


def test_records_that_a_withdrawal_changes(spark):
    bad, good = "deployments_20240310.csv", "deployments_20240309.csv"
    rows = [("only there", "v", None, at(5), bad), ("copied", "v", None, at(5), bad), ("copied", "v", None, at(5), good), ("newer", "w", None, at(6), bad), ("newer", "v", None, at(5), good), ("older", "w", None, at(4), bad), ("older", "v", None, at(5), good)]
    table = spark.createDataFrame(rows, DEPLOYMENTS.schema.add("source_file", "string"))
    changed = withdrawal.changed_records(table, DEPLOYMENTS, dt.date(2024, 3, 10)).collect()
    assert sorted((r.record_key, r.action, r.vehicle_id) for r in changed) == [("newer", "restored", "v"), ("only there", "removed", None)]
