"""Record periods and the revenue ledger on small cases. All rows are made up for the tests."""

import datetime as dt
import os

from fleetlens.feeds import RIDES
from fleetlens.plans import history


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def ride(key, start, end, amount, day):
    return (key, "v", start, end, None, None, None, None, amount, f"rides_202403{day:02d}.csv")


def delivered(spark):
    rows = [
        ride("corrected", at(1), at(1, 2), 5.0, 2), ride("corrected", at(1), at(1, 3), 7.0, 4), ride("corrected", at(1), at(1, 2), 5.0, 5),
        ride("replaced at once", at(1), at(1, 2), 1.0, 2), ride("replaced at once", at(2), at(2, 2), 2.0, 2),
        ride("no version", at(1), None, None, 2), ride("no version", at(1), None, None, 3),
        ride("no start", None, at(1), 9.0, 3),
    ]
    return spark.createDataFrame([*rows, (*ride("no date", at(1), at(2), 1.0, 1)[:-1], "rides.csv")], RIDES.schema.add("source_file", "string"))


def test_a_record_stands_until_a_delivery_replaces_it(spark):
    rows = history.record_periods(delivered(spark), RIDES).collect()
    assert sorted((r.ride_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.gross_amount) for r in rows) == [
        ("corrected", 2, 4, 5.0), ("corrected", 4, None, 7.0), ("no start", 3, None, 9.0), ("no version", 2, None, None), ("replaced at once", 2, None, 2.0),
    ]


def test_booking_day_by_day_equals_booking_at_once(spark, out_dir):
    rides = delivered(spark)
    expected = [(2, 1, 2, 0, 5.0, 0.0), (2, 2, 1, 0, 2.0, 0.0), (4, 1, 1, 1, 7.0, 5.0)]
    folder = os.path.join(out_dir, "ledger")
    for last, entries in ((1, 0), (2, 2), (2, 2), (3, 2), (5, 3), (5, 3)):
        ledger = history.book_deliveries(rides.where(f"source_file <= 'rides_2024030{last}.csv'"), folder)
        rows = sorted((r.booked_on.day, r.ride_day.day, *r[2:]) for r in ledger.collect())
        assert rows == expected[:entries]
    assert sorted((r.booked_on.day, r.ride_day.day, *r[2:]) for r in history.book_deliveries(rides, os.path.join(out_dir, "at once")).collect()) == expected
