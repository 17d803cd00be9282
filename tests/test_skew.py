"""A vehicle holding a third of all rows: results stay exact and its work is split by time bucket."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.plans import cycles, reports
from tests.oracle import assert_same_rows, duck

HOT = "HOTvehicle0000000001"


@pytest.fixture(scope="module")
def skewed_dir():
    """Feeds made up for this test: 40 ordinary vehicles and one hot vehicle over 30 days."""
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    vehicles = [f"V{i:019d}" for i in range(40)]
    deps, picks, rides = [], [], []

    def at(hours):
        return base + dt.timedelta(hours=hours)

    n = 0
    for v in vehicles + [HOT]:
        tasks = 40 if v == HOT else 4
        for j in range(tasks):
            start = rnd.uniform(0, 700)
            deps.append((f"d{n:08d}", v, at(start - 1), at(start), "deployments_20240301.csv"))
            picks.append((f"p{n:08d}", v, f"Q{n % 7:05d}", at(start + rnd.uniform(5, 30)), at(start + 31), "pickups_20240301.csv"))
            n += 1
    for i in range(3000):
        v = HOT if i % 3 == 0 else rnd.choice(vehicles)
        s = rnd.uniform(0, 720)
        rides.append((f"r{i:08d}", v, at(s), at(s + 0.3), 52.3 + rnd.random() / 10, 4.8 + rnd.random() / 10,
                       52.3 + rnd.random() / 10, 4.8 + rnd.random() / 10, round(rnd.uniform(0, 20), 2), "rides_20240301.csv"))
    folder = tempfile.mkdtemp(prefix="fleetlens-skew-")
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "task_id": [r[0] for r in deps], "vehicle_id": [r[1] for r in deps],
        "time_task_created": pa.array([r[2] for r in deps], ts), "time_task_resolved": pa.array([r[3] for r in deps], ts),
        "source_file": [r[4] for r in deps]}), os.path.join(folder, "deployments.parquet"))
    pq.write_table(pa.table({
        "task_id": [r[0] for r in picks], "vehicle_id": [r[1] for r in picks], "qr_code": [r[2] for r in picks],
        "time_task_created": pa.array([r[3] for r in picks], ts), "time_task_resolved": pa.array([r[4] for r in picks], ts),
        "source_file": [r[5] for r in picks]}), os.path.join(folder, "pickups.parquet"))
    cols = ["ride_id", "vehicle_id", "time_ride_start", "time_ride_end", "start_lat", "start_lng", "end_lat",
            "end_lng", "gross_amount", "source_file"]
    data = {c: [r[i] for r in rides] for i, c in enumerate(cols)}
    data["time_ride_start"] = pa.array(data["time_ride_start"], ts)
    data["time_ride_end"] = pa.array(data["time_ride_end"], ts)
    pq.write_table(pa.table(data), os.path.join(folder, "rides.parquet"))
    keys = [HOT, "Q00001", vehicles[0], "nothing"]
    pq.write_table(pa.table({"request_id": list(range(len(keys))), "lookup_key": keys,
                             "requested_at": pa.array([base] * len(keys), ts)}), os.path.join(folder, "lookup_requests.parquet"))
    return folder


@pytest.mark.parametrize("query, sql", [
    (cycles.cycle_rides_query, cycles.CYCLE_RIDES_SQL),
    (cycles.pickup_asof_deployment_query, cycles.PICKUP_ASOF_DEPLOYMENT_SQL),
    (cycles.rides_by_revenue_query, cycles.RIDES_BY_REVENUE_SQL),
    (reports.vehicle_report_query, reports.VEHICLE_REPORT_SQL),
])
def test_hot_vehicle_results_are_exact(spark, skewed_dir, query, sql):
    _, expected = duck(skewed_dir, sql)
    assert_same_rows(query(spark, skewed_dir), expected)


def test_hot_vehicle_work_is_keyed_by_time_bucket(spark, skewed_dir):
    """Rows reach a shuffle keyed by vehicle alone only after a partial aggregate has
    reduced them to one row per vehicle (or vehicle and bucket) and map partition."""
    p = cycles.cycle_rides_query(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    assert "_iv_bucket" in p and "_asof_bucket" in p
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(vehicle_id" in line and "_bucket" not in line.split("hashpartitioning")[1].split(")")[0]:
            keys = line.split("hashpartitioning(")[1].split(", ")
            if len(keys) == 2:
                assert "partial_" in lines[i + 1], "\n".join(lines[i - 2:i + 3])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    from pyspark.sql import functions as F

    from fleetlens.operators.skew import hot_keys, salted_join

    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), (None, 5), ("zz", 6)], "k string, v int"
    )
    assert "hot" in [r.k for r in hot_keys(big, "k", 8).collect()]
    got = salted_join(big, small, "k", how, parts=8)
    want = big.join(small, ["k"], how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
