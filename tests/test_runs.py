"""Runs that publish their tables together, answers from stored tables, and cases that depend on odd values.

All rows, lines and codes here are made up for the tests.
"""

import datetime as dt
import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.feeds import FEEDS, PICKUPS, RIDES
from fleetlens.operators.interval import within_intervals
from fleetlens.operators.skew import hot_keys
from fleetlens.plans import cycles, ingest, maintenance, repair, report_runs, reports, retention, stored
from fleetlens.sources import lines as L
from fleetlens.sources.buckets import create_bucketed, touched_buckets
from fleetlens.sources.csvfiles import curated_lines, read_curated_csv
from fleetlens.sources.store import TableStore
from fleetlens.sources.tables import read_feed
from fleetlens.streaming.dedup import stream_source, streaming_dedup_rides
from fleetlens.streaming.ingest import ingest_batch, line_totals


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_rides_that_end_before_they_start(spark):
    rides = [
        ("inside", at(2, 1), at(2, 2)), ("starts after the last day", at(6, 0, 10), at(4, 23, 40)), ("around the cycle", at(9), at(1)),
        ("ends too late", at(6), at(5)), ("starts too early", at(1), at(1)), ("reversed inside", at(3), at(2)),
    ]
    rows = spark.createDataFrame([("v", *ride) for ride in rides], "v string, name string, s timestamp, e timestamp")
    cycle = spark.createDataFrame([("v", at(1, 12), at(4, 23, 50))], "v string, low timestamp, high timestamp")
    names = [r.name for r in within_intervals(rows, cycle, "v", "s", "e", "low", "high").select("name").collect()]
    assert sorted(names) == ["around the cycle", "inside", "reversed inside", "starts after the last day"]


@pytest.mark.parametrize("tail", ["\r", "\n", "\x85", " "])
def test_line_ends_are_no_part_of_a_value(spark, tail):
    ride = lambda amount, time: f"r,v,{time},2024-03-01 10:00:00,1.5,1.5,1.5,1.5,{amount}"
    text = [ride("1.5" + tail, "2024-03-01 09:00:00"), ride("1.5", "2024-03-01 09:00:00" + tail), ride("1.5", "2024-03-01 09:00:00"), ride("1.5", "2024-03-01 09:00:00") + "\r"]
    lines = spark.createDataFrame([(i, "rides_20240301.csv", i, line + "\r" * (i == 0)) for i, line in enumerate(text)], "line_id long, file_name string, line_no long, line string")
    got = [r.category for r in L.classify(L.glob_scan(lines, require_all=False)).orderBy("line_id").select("category").collect()]
    assert got == ["bad_number", "bad_timestamp", "valid", "valid"]


def test_csv_keeps_line_breaks_and_empty_strings(spark, out_dir):
    for spec in FEEDS:
        values = ["a\nb", "c\r\nd", "", None, 'say "x", y', " e "]
        rows = [tuple(f"k{i}" if c == spec.key else (v if t.simpleString() == "string" else None) for c, t in spec.columns) for i, v in enumerate(values)]
        table = spark.createDataFrame(rows, spec.schema)
        TableStore(spark, out_dir).write_text(spec.name, curated_lines(table, spec).select("line"))
        back = read_curated_csv(spark, TableStore(spark, out_dir).latest_path(spec.name), spec)
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_only_hot_keys_are_copied(spark):
    even = spark.range(5000).select((F.col("id") % 1000).cast("string").alias("k"))
    assert hot_keys(even, "k", 200).count() == 0
    mixed = even.union(spark.range(5000).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("k")))
    found = {r.k: r._salts for r in hot_keys(mixed, "k", 100).collect()}
    assert found == {"a": 25, "b": 25}


@pytest.fixture
def feed_lines(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_lines.parquet"))


def test_a_failed_run_changes_no_table(spark, out_dir, feed_lines, monkeypatch):
    store = TableStore(spark, out_dir)
    ingest.run_daily(spark, feed_lines, store)
    tables = [*(f"curated_{spec.name}" for spec in FEEDS), "quarantine", "ingest_audit", "ingest_summary", "keymapped_deployments", "cycle_rides"]
    before = {name: store.latest_path(name) for name in tables}
    write = TableStore.write
    for broken in tables[1::3]:
        def fail(self, name, *args, broken=broken, **more):
            if name == broken:
                raise OSError("disk full")
            return write(self, name, *args, **more)

        monkeypatch.setattr(TableStore, "write", fail)
        with pytest.raises(OSError, match="disk full"):
            ingest.run_daily(spark, feed_lines, store)
        assert {name: store.latest_path(name) for name in tables} == before


def test_old_runs_are_removed_and_others_stay(spark, out_dir):
    store, other = TableStore(spark, out_dir), TableStore(spark, out_dir)
    for s, n in ((other, 1), (store, 2), (store, 3), (store, 4)):
        with s.together():
            s.write("t", spark.range(n))
    runs = store.runs()
    store.keep_runs(2)
    assert store.runs() == [runs[0], *runs[2:]]
    assert store.read("t").count() == 4
    assert len([name for name in os.listdir(os.path.join(out_dir, "t")) if name.startswith("data-")]) == 3


def test_a_batch_counts_once(spark, out_dir, feed_lines):
    store = TableStore(spark, out_dir)
    handle = ingest_batch(store, "x")
    handle(feed_lines, 0)
    once = store.read("x_quarantine").count(), sorted(map(tuple, line_totals(store, "x").collect()))
    handle(feed_lines, 0)
    assert (store.read("x_quarantine").count(), sorted(map(tuple, line_totals(store, "x").collect()))) == once


def test_stream_reads_folders_and_old_files(spark, out_dir, data_root, tmp_path):
    rides = spark.read.parquet(os.path.join(data_root, "sf0.001", "rides.parquet"))
    first, second = rides.randomSplit([0.5, 0.5], 1)
    first.repartition(2).write.parquet(str(tmp_path / "rides.parquet"))
    first.limit(1).write.parquet(str(tmp_path / "rides_old.parquet"))
    store = TableStore(spark, out_dir)
    assert streaming_dedup_rides(spark, str(tmp_path), store).count() == first.select("ride_id").distinct().count()
    second.coalesce(1).write.parquet(str(tmp_path / "rides-late.parquet"))
    for name in os.listdir(tmp_path / "rides-late.parquet"):
        os.utime(tmp_path / "rides-late.parquet" / name, (0, 1_600_000_000))
    assert streaming_dedup_rides(spark, str(tmp_path), store).count() == rides.select("ride_id").distinct().count()
    assert stream_source(spark, str(tmp_path), "rides", RIDES.schema).isStreaming


def test_csv_files_give_the_counts_of_the_lines_table(spark, out_dir, feed_lines, tmp_path):
    for row in feed_lines.groupBy("file_name").agg(F.collect_list("line").alias("lines")).collect():
        (tmp_path / row.file_name).write_text("".join(line + "\n" for line in row.lines), encoding="utf-8", newline="")
    counts = lambda lines, name: sorted(map(tuple, ingest.run_ingest(spark, lines, TableStore(spark, f"{out_dir}/{name}"))[0].collect()))
    assert counts(L.read_line_files(spark, str(tmp_path)), "files") == counts(feed_lines, "table")


def test_reports_are_reused_by_later_runs(spark, out_dir, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {(r.run_at, r.lookup_key): r for r in report_runs.report_refresh_runs_query(spark, folder).collect()}
    first, second, third = sorted({run_at for run_at, _ in rows})
    keys = {key for _, key in rows}
    assert len(rows) == 3 * len(keys)
    for key in keys:
        one, two, three = (rows[run_at, key] for run_at in (first, second, third))
        if not one.reused:
            assert (two.reused, two.report, two.computed_at) == (True, one.report, first)
            assert (three.reused, three.computed_at) == (False, third)
    want = {r.lookup_key: r.report for r in reports.vehicle_report_text_query(spark, folder).collect()}
    assert {key: rows[third, key].report for key in keys if not rows[third, key].reused}.items() <= want.items()


def test_report_runs_curate_tasks_once_per_state_of_the_feeds(spark, odd, monkeypatch):
    """On tables with missing and repeated values, both serving tables are built from tasks that are already curated."""
    given = []
    monkeypatch.setattr(report_runs, "serving_frames_from", lambda *feeds: given.append(feeds) or cycles.serving_frames_from(*feeds))
    rows = report_runs.report_refresh_runs_query(spark, odd).collect()
    assert len(given) == 2
    for deployments, pickups, *_ in given:
        for feed in (deployments, pickups):
            assert "FileScan" not in feed._jdf.queryExecution().executedPlan().toString()
    want = {r.lookup_key: r.report for r in reports.vehicle_report_text_query(spark, odd).collect()}
    last = [r for r in rows if r.run_at == max(row.run_at for row in rows)]
    assert {r.lookup_key for r in last} == set(want)
    anew = {r.lookup_key: r.report for r in last if not r.reused}
    assert anew and anew.items() <= want.items()


def test_csv_folders_and_empty_files(spark, out_dir, tmp_path):
    """Made-up lines in files and in a folder of part files; one feed's only file is empty."""
    ride = lambda key: f"{key},v,2024-03-01 09:00:00,2024-03-01 10:00:00,1.5,1.5,1.5,1.5,2.5\n"
    (tmp_path / "rides_a.csv").write_text(ride("r1") + ride("r2"))
    (tmp_path / "rides_b.csv").mkdir()
    (tmp_path / "rides_b.csv" / "part-00000.txt").write_text(ride("r2") + ride("r3"))
    (tmp_path / "rides_b.csv" / "deployments.csv").write_text(ride("r4") + "broken\n")
    (tmp_path / "deployments.csv").write_text("t1,v,2024-03-01 09:00:00,2024-03-01 10:00:00\n")
    (tmp_path / "old_rides.csv").write_text(ride("r9"))
    with pytest.raises(AnalysisException, match="pickups"):
        L.read_line_files(spark, str(tmp_path))
    (tmp_path / "pickups.csv").write_text("")
    store = TableStore(spark, out_dir)
    rows = ingest.ingest_csv_folder(spark, str(tmp_path), store).collect()
    assert sorted((r.feed, r.record_key) for r in rows) == [("deployments", "t1"), *(("rides", f"r{i}") for i in range(1, 5))]
    assert [(r.file_name, r.reason) for r in store.read("quarantine").collect()] == [("rides_b.csv", "field_count")]
    lines = L.read_line_files(spark, str(tmp_path))
    assert lines.select("line_id").distinct().count() == lines.count() == 7
    assert {(r.feed, r.stage): r.n for r in store.read("ingest_audit").collect()}["pickups", "after_dedup"] == 0


def test_wrong_centuries_make_few_copies(spark):
    """Rides and cycles with made-up dates of 1900 pair as by their plain bounds, from few copies."""
    old = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    rides = [("a", "ends in 1900", at(3), old), ("a", "inside", at(2, 1), at(2, 2)), ("b", "inside", at(2, 1), at(2, 2)), ("b", "late", at(9), at(10)), ("c", "both", at(3), old)]
    cycles_ = [("a", at(1), at(4)), ("b", old, at(4)), ("d", old, at(5))]
    rows = spark.createDataFrame(rides, "v string, name string, s timestamp, e timestamp")
    cycle = spark.createDataFrame(cycles_, "v string, low timestamp, high timestamp")
    pairs = within_intervals(rows, cycle, "v", "s", "e", "low", "high")
    want = [(v, name) for v, name, s, e in rides for own, low, high in cycles_ if v == own and low < s and e < high]
    assert sorted(map(tuple, pairs.select("v", "name").collect())) == sorted(want)
    days = r"explode\(sequence\((.*?), None\)\)"
    assert all("_to" in found for found in re.findall(days, pairs._jdf.queryExecution().analyzed().toString()))


def test_stored_tables_answer_as_built_ones(spark, out_dir, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark)
    ingest.serving_tables_refresh_query(spark, folder)
    want = {r.lookup_key: r.report for r in reports.vehicle_report_text_query(spark, folder).collect()}
    keys = sorted(want)[::20]
    assert {r.lookup_key: r.report for r in stored.stored_reports(store, *keys).collect()} == {key: want[key] for key in keys}
    plan = stored.stored_frames(store, "Z7KQ42")["cycle_rides"]._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(" in plan
    late = {r.lookup_key: r.report for r in stored.stored_table_lookup_query(spark, folder, dt.date(2030, 1, 1)).collect()}
    assert late == want


def test_report_changes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert stored.changed_reports(*[stored.curated_before(spark, folder)] * 2).count() == 0
    changed = stored.key_report_changes_query(spark, folder).collect()
    assert changed
    assert all(r.old_report != r.new_report for r in changed)


def test_cycle_history_ends_in_the_last_cycles(spark, sf001):
    history = cycles.cycle_history_rides_query(spark, sf001)
    last = cycles.last_pickup_query(spark, sf001).select(F.col("task_id").alias("pickup_task_id"))
    pairs = lambda rows: sorted(map(tuple, rows.select("pickup_task_id", "ride_id").collect()))
    assert pairs(history.join(last, "pickup_task_id")) == pairs(cycles.cycle_rides_query(spark, sf001))
    assert history.count() > len(pairs(cycles.cycle_rides_query(spark, sf001)))


def test_rejects_by_file_add_up(spark, sf001):
    files = ingest.quarantine_by_file_query(spark, sf001)
    report = {(r.feed, r.category): r.lines for r in ingest.feed_validation_report_query(spark, sf001).collect() if r.category in L.REASONS}
    assert {(r.feed, r.reason): r.n for r in files.groupBy("feed", "reason").agg(F.sum("rejected").alias("n")).collect()} == report
    assert files.groupBy("file_name", "arrived_at").agg(F.sum("rejected_share").alias("s")).where("s > 1.000001").count() == 0


def test_only_the_latest_days_stay_stored(spark, out_dir, data_root):
    folder = os.path.join(data_root, "sf0.001")
    days = [dt.date(2024, 4, 3), dt.date(2024, 4, 10), dt.date(2024, 5, 31)]
    store = TableStore(spark, out_dir)
    known = lambda day: stored.curated_before(spark, folder, day + dt.timedelta(days=1))
    runs = retention.build_runs(store, known, [*days, days[1]], keep=2)
    assert sorted(runs) == days[1:]
    assert set(store.runs()) == set(runs.values())
    assert {len([name for name in os.listdir(os.path.join(out_dir, table)) if name.startswith("data-")]) for table in retention.TABLES} == {2}
    rows = {(r.run_day, r.table_name): (r.rows, r.is_current) for r in retention.stored_row_counts(store, runs).collect()}
    assert len(rows) == 10
    frames = cycles.serving_frames(spark, folder)
    for table, frame in (("rides", "rides"), ("keymapped_deployments", "keymapped"), ("cycle_rides", "cycle_rides")):
        assert rows[days[2], table] == (frames[frame].count(), True)
    assert rows[days[1], "rides"] == (known(days[1])["rides"].count(), False)


def test_a_merge_rewrites_only_the_partitions_of_its_keys(spark, out_dir):
    ride = lambda key, day, amount: (key, "v", at(day), at(day, 1), None, None, None, None, amount)
    table, spec = "rides_by_bucket", RIDES
    create_bucketed(table, spark.createDataFrame([ride(f"r{i}", 2, 1.0) for i in range(100)], spec.schema), spec.key, f"{out_dir}/0", 16)
    batch = spark.createDataFrame([ride("r1", 3, 2.0), ride("r2", 1, 3.0), ride("new", 1, 4.0), ride("r1", 3, 2.0)], spec.schema)
    files = lambda: {row.bucket: row.path for row in spark.table(table).select("bucket", F.element_at(F.split(F.input_file_name(), "/"), -3).alias("path")).distinct().collect()}
    try:
        old = files()
        first, touched = maintenance.merge_delivery(spark, table, batch, spec, f"{out_dir}/1", 16)
        assert {r.ride_id: r.action for r in first.collect() if r.ride_id in ("r1", "r2", "new")} == {"r1": "updated", "r2": "unchanged", "new": "inserted"}
        assert touched == touched_buckets(batch, spec.key, 16) and 0 < len(touched) <= 3
        assert files() == old | dict.fromkeys(touched, "1")
        merged = sorted(map(str, spark.table(table).collect()))
        assert len(merged) == 101
        again, _ = maintenance.merge_delivery(spark, table, batch, spec, f"{out_dir}/2", 16)
        assert {r.action for r in again.collect()} == {"unchanged"}
        assert sorted(map(str, spark.table(table).collect())) == merged
        assert maintenance.merge_delivery(spark, table, batch.limit(0), spec, f"{out_dir}/3", 16)[0].count() == 0
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_a_delivery_is_traced_to_its_vehicles_in_one_pass(spark, out_dir, sf001):
    """Made-up rows: corrected records, repeated rows, and missing keys, vehicles and file dates."""
    feeds = {spec.name: read_feed(spark, sf001, spec, with_source=True) for spec in FEEDS}
    plan = maintenance.affected_vehicles(feeds, dt.date(2024, 4, 15))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(FEEDS)
    old, new = "rides_20240401.csv", "rides_20240420.csv"
    rides = [
        ("moved", "a", 1, old), ("moved", "b", 2, new), ("moved", None, 3, old), ("untouched", "c", 1, old), ("late", "d", 1, new), ("late", "d", 1, new),
        (None, "e", 1, new), (None, "e", 2, old), ("no date", "f", 1, "rides.csv"), ("back", "b", 1, new), ("back", "g", 4, old), ("other", "a", 5, old), ("other", "a", 5, old),
    ]
    rows = spark.createDataFrame([(key, vehicle, None, at(day), *[None] * 5, name) for key, vehicle, day, name in rides], T.StructType([*RIDES.schema, T.StructField("source_file", T.StringType())]))
    vehicles = maintenance.affected_vehicles({spec.name: rows if spec is RIDES else feeds[spec.name].limit(0) for spec in FEEDS}, dt.date(2024, 4, 15))
    assert sorted(r.vehicle_id for r in vehicles.collect()) == ["a", "b", "d", "g"]
    curated = maintenance.curated_for_vehicles(rows.drop("source_file"), RIDES, vehicles)
    assert sorted((r.ride_id, r.vehicle_id) for r in curated.collect()) == [("back", "g"), ("late", "d"), ("other", "a")]


def test_codes_are_repaired_from_the_same_vehicle(spark):
    pickups = [
        ("first", " v\t", "000000", at(1)), ("good", "v", " ab12cd\n", at(2)), ("later", "v", None, at(3)), ("tie", "v", "AA12CD", at(5)),
        ("tied", "v", "ZZ12CD", at(5)), ("at the tie", "v", "short", at(5)), ("no time", "v", "?", None), ("no vehicle", " ", "", at(2)), ("other", "w", "ÄB12CD", at(2)),
    ]
    rows = spark.createDataFrame([(key, vehicle, code, time, None) for key, vehicle, code, time in pickups], "task_id string, vehicle_id string, qr_code string, time_task_created timestamp, time_task_resolved timestamp")
    fixed = repair.repaired_codes(repair.repaired_vehicles(rows)).select(*PICKUPS.column_names)
    want = {"first": "AB12CD", "good": "AB12CD", "later": "AB12CD", "tie": "AA12CD", "tied": "ZZ12CD", "at the tie": "AA12CD", "no time": None, "no vehicle": None, "other": None}
    assert {r.task_id: r.qr_code for r in fixed.collect()} == want
    again = repair.repaired_codes(repair.repaired_vehicles(fixed)).select(*PICKUPS.column_names)
    assert sorted(map(str, again.collect())) == sorted(map(str, fixed.collect()))
