"""Laws of the jobs: order and partitioning independence, idempotence, accounting, round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS, RIDES
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.plans import ingest, maintenance, replay, reports, stats
from fleetlens.plans.cycles import serving_frames
from fleetlens.sources import lines as L
from fleetlens.sources.store import TableStore
from fleetlens.sources.tables import read_feed, read_table
from tests.oracle import assert_same_rows, duck


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dedup_ignores_order_partitioning_and_copies(spark, odd):
    raw = read_feed(spark, odd, RIDES)
    once = latest_feed_rows(raw, RIDES)
    expected = rows(once)
    shuffled = raw.unionByName(raw).repartition(5, "vehicle_id").orderBy(F.rand(7))
    assert_same_rows(latest_feed_rows(shuffled, RIDES), expected)
    assert_same_rows(latest_feed_rows(once, RIDES), expected)
    assert once.count() == raw.select("ride_id").distinct().count()


def test_ingest_accounting(spark, odd, out_dir):
    lines = read_table(spark, odd, "feed_lines")
    store = TableStore(spark, out_dir)
    counts = {r.feed: r for r in ingest.run_ingest(spark, lines, store)[0].collect()}
    for spec in FEEDS:
        c = counts[spec.name]
        assert c.read == c.rejected + c.loaded + c.discarded
        assert store.read(f"curated_{spec.name}").count() == c.loaded
    rejected = store.read("quarantine").groupBy("feed").count().collect()
    assert {r.feed: r[1] for r in rejected} == {f: c.rejected for f, c in counts.items() if c.rejected}
    report = L.validation_report(L.classify(L.glob_scan(lines)))
    per_feed = {r.feed: r[1] for r in report.groupBy("feed").agg(F.sum("lines")).collect()}
    scanned = {r.feed: r[1] for r in L.glob_scan(lines).groupBy("feed").count().collect()}
    assert per_feed == scanned
    summary = store.read("ingest_summary").collect()[0]
    assert summary.message == (
        f"{sum(c.loaded for c in counts.values())} records loaded, "
        f"{sum(c.discarded for c in counts.values())} duplicated records discarded."
    )
    again = TableStore(spark, out_dir + "-again")
    ingest.run_ingest(spark, lines.orderBy(F.rand(3)), again)
    for spec in FEEDS:
        assert_same_rows(again.read(f"curated_{spec.name}"), rows(store.read(f"curated_{spec.name}")))


def test_full_daily_run_equals_ingest_then_model(spark, odd, out_dir):
    lines = read_table(spark, odd, "feed_lines")
    store = TableStore(spark, out_dir)
    result = ingest.run_daily(spark, lines, store)
    classified = L.classify(L.glob_scan(lines))
    cur = {s.name: latest_feed_rows(L.typed_rows(classified, s).drop("line_id"), s) for s in FEEDS}
    from fleetlens.plans.cycles import serving_frames_from

    expected = serving_frames_from(cur["deployments"], cur["pickups"], cur["rides"])["cycle_rides"]
    assert_same_rows(result, rows(expected))


def test_reports_bounded_rides_first_and_alone_equals_batch(spark, sf001):
    frames = serving_frames(spark, sf001)
    keys = reports.lookup_keys(read_table(spark, sf001, "lookup_requests"))
    batch = reports.vehicle_reports(keys, frames["cycle_rides"], frames["keymapped"])
    by_key = {}
    for r in batch.collect():
        by_key.setdefault(r.lookup_key, []).append((r.slot, r.kind, r.item_id))
    for items in by_key.values():
        items.sort()
        assert len(items) <= 5 and [s for s, _, _ in items] == list(range(1, len(items) + 1))
        kinds = [k for _, k, _ in items]
        assert kinds == sorted(kinds, key=lambda k: k != "ride")
    random.seed(1)
    for key in random.sample(sorted(by_key), 3):
        alone = spark.createDataFrame([(key,)], "lookup_key string")
        single = reports.vehicle_reports(alone, frames["cycle_rides"], frames["keymapped"])
        assert sorted((r.slot, r.kind, r.item_id) for r in single.collect()) == by_key[key]


def test_upsert_rerun_changes_nothing(spark, odd):
    rides = read_feed(spark, odd, RIDES, with_source=True)
    later = F.coalesce(F.regexp_extract("source_file", "([0-9]{8})", 1) >= "20240415", F.lit(False))
    stored = latest_feed_rows(rides.where(~later), RIDES)
    merged = maintenance.upsert_curated(stored, rides.where(later), RIDES)
    assert_same_rows(merged.drop("action"), rows(latest_feed_rows(rides, RIDES)))
    again = maintenance.upsert_curated(merged.drop("action"), rides.where(later), RIDES)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}


def test_targeted_refresh_equals_full_rebuild(spark, odd):
    maintenance.affected_vehicle_refresh_query(spark, odd)
    full = serving_frames(spark, odd)["cycle_rides"]
    assert_same_rows(TableStore(spark).read("cycle_rides_incremental"), rows(full))


def test_report_refresh_reuses_only_fresh_entries(spark, sf001):
    result = {r.lookup_key: r for r in maintenance.report_refresh_query(spark, sf001).collect()}
    texts = {r.lookup_key: r.report for r in reports.vehicle_report_text_query(spark, sf001).collect()}
    _, cache = duck(sf001, "SELECT cache_key, report, computed_at FROM report_cache")
    as_of = maintenance.DEFAULT_AS_OF
    for key, r in result.items():
        entries = [(c, rep) for k, rep, c in cache if k == key and c <= as_of]
        if entries and as_of.timestamp() < max(entries)[0].timestamp() + 3600:
            assert r.reused and r.report == max(entries)[1]
        else:
            assert not r.reused and r.report == texts[key]
    stored = TableStore(spark).read("report_cache")
    assert stored.count() == len(cache) + sum(1 for r in result.values() if not r.reused)


def test_cache_replay_matches_sequential_replay(spark, odd):
    got = {r.request_id: (r.hit, r.entry_at) for r in replay.cache_hit_replay_query(spark, odd).collect()}
    _, reqs = duck(odd, "SELECT request_id, lookup_key, requested_at FROM lookup_requests WHERE lookup_key IS NOT NULL")
    live = {}
    expected = {}
    for rid, key, at in sorted(reqs, key=lambda r: (r[2], r[0])):
        m = live.get(key)
        if m is not None and at.timestamp() < m.timestamp() + 3600:
            expected[rid] = (True, m)
        else:
            live[key] = at
            expected[rid] = (False, at)
    assert set(got) == set(expected)
    for rid, (hit, entry) in expected.items():
        assert got[rid][0] == hit
        assert got[rid][1].replace(tzinfo=entry.tzinfo) == entry


def test_approximate_statistics_within_bounds(spark, sf001):
    _, exact_hours = duck(sf001, stats.EXACT_DISTINCT_KEYS_PER_HOUR_SQL)
    got = {r.hour.replace(tzinfo=None): r for r in stats.approx_distinct_keys_per_hour_query(spark, sf001).collect()}
    assert len(got) == len(exact_hours)
    for hour, n, distinct in exact_hours:
        g = got[hour.replace(tzinfo=None)]
        assert g.requests == n and abs(g.distinct_keys - distinct) <= 0.05 * distinct and 1 <= g.distinct_keys <= n
    _, exact_days = duck(sf001, stats.EXACT_DISTINCT_VEHICLES_PER_DAY_SQL)
    days = {r.day: r for r in stats.approx_distinct_vehicles_per_day_query(spark, sf001).collect()}
    for day, n, vehicles in exact_days:
        assert days[day].rides == n and abs(days[day].vehicles - vehicles) <= 0.05 * vehicles
    q = {(r.measure, r.quantile): r.value for r in stats.approx_ride_quantiles_query(spark, sf001).collect()}
    _, amounts = duck(sf001, "WITH " + __import__("fleetlens.plans.curated", fromlist=["x"]).CURATED_FEEDS_SQL
                      + " SELECT gross_amount FROM cur_rides WHERE gross_amount IS NOT NULL ORDER BY 1")
    values = [a for (a,) in amounts]
    for p in (0.5, 0.9, 0.99):
        v = q[("gross_amount", p)]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - p * len(values)) <= 0.01 * len(values) for r in ranks)


def test_exported_lines_parse_back_to_curated_rows(spark, odd):
    from fleetlens.sources.csvfiles import curated_lines

    for spec in FEEDS:
        cur = latest_feed_rows(read_feed(spark, odd, spec), spec)
        lines = curated_lines(cur, spec).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.lit(f"{spec.name}_export.csv").alias("file_name"),
            F.lit(1).cast("long").alias("line_no"),
            "line",
        )
        classified = L.classify(L.glob_scan(lines, require_all=False))
        assert classified.where(F.col("category") != "valid").count() == 0
        parsed = L.typed_rows(classified, spec).drop("line_id")
        assert_same_rows(parsed, rows(cur), rel=0, abs_=0)
