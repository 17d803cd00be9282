"""Hand-made cycles, lookups and distances with ties, NULLs, exact bounds and changed codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m
from fleetlens.functions.text import NO_RECORD_SENTENCE
from fleetlens.plans.cycles import serving_frames_from
from fleetlens.plans.reports import report_texts, vehicle_reports


def _t(hhmm):
    if hhmm == "":
        return None
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


# A small fleet made up for this test: each vehicle exercises one rule of cycles and lookups.
DEPLOYMENTS = """d01,veh-full,01:00,02:00
d02,veh-full,07:00,08:00
d03,veh-edge,07:00,08:00
d04,veh-open,07:00,08:00
d05,veh-open,20:00,21:00
d06,veh-twice,07:00,08:00
d07,veh-tie,07:00,08:00
d08,veh-nopick,07:00,08:00
d09,veh-nocycle,17:00,18:00
d10,SIXCHR,07:00,08:00"""

PICKUPS = """p01,veh-full,FULL01,05:00,06:00
p02,veh-full,FULL01,18:00,19:00
p03,veh-edge,EDGE01,18:00,19:00
p04,veh-edge,EDGE01,,19:30
p05,veh-open,OPEN01,18:00,19:00
p06,veh-twice,OLD001,12:00,13:00
p07,veh-twice,NEW001,18:00,19:00
p08,veh-tie,TIE001,18:00,19:00
p09,veh-tie,TIE001,18:00,19:30
p10,veh-nocycle,012345,18:00,19:00"""

RIDES = """r01,veh-full,03:00,03:10,99.0
r02,veh-full,09:00,09:10,6.0
r03,veh-full,10:00,10:10,5.0
r04,veh-full,11:00,11:10,4.0
r05,veh-full,12:00,12:10,3.0
r06,veh-full,13:00,13:10,2.0
r07,veh-full,14:00,14:10,2.0
r08,veh-full,15:00,15:10,
r09,veh-edge,08:00,08:10,9.0
r10,veh-edge,09:00,09:10,1.0
r11,veh-edge,17:50,18:00,9.0
r12,veh-open,09:00,09:10,1.0
r13,veh-open,22:00,22:10,9.0
r14,veh-twice,09:00,09:10,1.0
r15,veh-twice,14:00,14:10,2.0
r16,veh-tie,09:00,09:10,1.0
r17,veh-nocycle,09:00,09:10,1.0"""

EXPECTED = {
    "veh-full": "r02 r03 r04 r05 r06",
    "FULL01": "r02 r03 r04 r05 r06",
    "veh-edge": "r10 d03",
    "EDGE01": "r10 d03",
    "veh-open": "r12 d05 d04",
    "OPEN01": "r12 d05 d04",
    "veh-twice": "r15 r14 d06 d06",
    "NEW001": "r15 r14 d06",
    "OLD001": "d06",
    "veh-tie": "r16 r16 d07",
    "TIE001": "r16 r16 d07",
    "veh-nopick": "d08",
    "veh-nocycle": "d09",
    "012345": "d09",
    "SIXCHR": "",
    "no-such-key": "",
}


@pytest.fixture(scope="module")
def frames(spark):
    deps = spark.createDataFrame(
        [(a, b, _t(c), _t(d)) for a, b, c, d in (l.split(",") for l in DEPLOYMENTS.splitlines())],
        "task_id string, vehicle_id string, time_task_created timestamp, time_task_resolved timestamp",
    )
    picks = spark.createDataFrame(
        [(a, b, c, _t(d), _t(e)) for a, b, c, d, e in (l.split(",") for l in PICKUPS.splitlines())],
        "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp",
    )
    rides = spark.createDataFrame(
        [
            (a, b, _t(c), _t(d), 52.37, 4.89, 52.37, 4.90, float(e) if e else None)
            for a, b, c, d, e in (l.split(",") for l in RIDES.splitlines())
        ],
        "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
        "start_lat double, start_lng double, end_lat double, end_lng double, gross_amount double",
    )
    return serving_frames_from(deps, picks, rides)


def test_report_items_in_order(spark, frames):
    keys = spark.createDataFrame([(k,) for k in EXPECTED], "lookup_key string")
    rows = vehicle_reports(keys, frames["cycle_rides"], frames["keymapped"]).collect()
    got = {k: [] for k in EXPECTED}
    for r in sorted(rows, key=lambda r: (r.lookup_key, r.slot)):
        got[r.lookup_key].append(r.item_id)
    assert {k: " ".join(v) for k, v in got.items()} == EXPECTED


def test_report_text_lines(spark, frames):
    keys = spark.createDataFrame([("OLD001",), ("no-such-key",), ("veh-edge",)], "lookup_key string")
    rows = vehicle_reports(keys, frames["cycle_rides"], frames["keymapped"])
    texts = {r.lookup_key: r.report for r in report_texts(keys, rows).collect()}
    assert texts["no-such-key"] == NO_RECORD_SENTENCE
    assert texts["OLD001"] == (
        "Task ID: d06, Vehicle ID: veh-twice, QR Code: OLD001, "
        "Task timeline: 2024-01-01 07:00:00 -> 2024-01-01 08:00:00"
    )
    first, second = texts["veh-edge"].split("<br>")
    assert first == (
        "Gross amount: 1.00, Ride distance: 678.91, Start: (4.890000, 52.370000), End: (4.900000, 52.370000)."
    )
    assert second.startswith("Task ID: d03, Vehicle ID: veh-edge, QR Code: EDGE01, ")


def test_cycles(frames):
    cycles = {r.pickup_task_id: r for r in frames["cycles"].collect()}
    assert set(cycles) == {"p02", "p03", "p05", "p07", "p08", "p09"}
    assert cycles["p02"].cycle_start.replace(tzinfo=dt.timezone.utc) == _t("08:00")
    assert cycles["p07"].qr_code == "NEW001"


DISTANCES = [
    ((52.37, 4.89, 52.37, 4.90), 678.91, 1111.95),
    ((52.37, 4.89, 52.38, 4.89), 1111.95, 1107.90),
    ((0.0, 0.0, 0.0, 1.0), 111195.08, 111195.08),
    ((0.0, 179.5, 0.0, -179.5), 111195.08, None),
    ((0.0, 0.0, 0.0, 180.0), 20015114.44, None),
    ((None, 4.89, 52.37, 4.90), None, None),
    ((float("nan"), 4.89, 52.37, 4.90), None, None),
    ((91.0, 4.89, 52.37, 4.90), None, ...),
]


def test_distances(spark):
    df = spark.createDataFrame(
        [p for p, _, _ in DISTANCES], "start_lat double, start_lng double, end_lat double, end_lng double"
    )
    got = df.select(
        haversine_m("start_lat", "start_lng", "end_lat", "end_lng").alias("d"),
        haversine_m("start_lng", "start_lat", "end_lng", "end_lat").alias("s"),
    ).collect()
    for (p, correct, swapped), row in zip(DISTANCES, got):
        for want, have in ((correct, row.d), (swapped, row.s)):
            if want is ...:
                assert have is not None, p
            elif want is None:
                assert have is None, p
            else:
                assert round(have, 2) == pytest.approx(want, abs=0.011), p


def test_distance_laws(spark):
    df = spark.range(200).select(
        ((F.col("id") * 37 % 180) - 90.0).alias("a"), ((F.col("id") * 53 % 360) - 180.0).alias("o"),
        ((F.col("id") * 41 % 180) - 90.0).alias("b"), ((F.col("id") * 59 % 360) - 180.0).alias("p"),
    )
    r = df.select(
        haversine_m("a", "o", "b", "p").alias("ab"), haversine_m("b", "p", "a", "o").alias("ba"),
        haversine_m("a", "o", "a", "o").alias("aa"),
    ).collect()
    for row in r:
        assert row.ab == pytest.approx(row.ba, abs=1e-6)
        assert row.aa == 0.0
        assert row.ab <= 20_015_115


def test_single_key_and_type_errors(spark, frames):
    from fleetlens.plans.reports import keys_frame, report_for_key

    assert report_for_key(frames, "OLD001").startswith("Task ID: d06, ")
    assert report_for_key(frames, "no-such-key") == NO_RECORD_SENTENCE
    with pytest.raises(TypeError):
        keys_frame(spark, 0)
    numeric = spark.createDataFrame([(0,)], "lookup_key int")
    with pytest.raises(TypeError):
        vehicle_reports(numeric, frames["cycle_rides"], frames["keymapped"])


def test_command_line_report(spark, sf001, capsys):
    from fleetlens.cli import main

    assert main(["report", sf001, "no-such-key"]) == 0
    assert capsys.readouterr().out.strip() == f"no-such-key\t{NO_RECORD_SENTENCE}"
