"""Streaming jobs: out-of-order files, small batches and a restart give the batch result."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.plans.ingest import feed_count_rows
from fleetlens.sources import lines as L
from fleetlens.sources.store import TableStore
from fleetlens.sources.tables import read_feed
from fleetlens.streaming.dedup import streaming_dedup_rides, streaming_dedup_tasks
from fleetlens.streaming.ingest import incremental_ingest, streaming_feed_counts
from tests.oracle import assert_same_rows


def split_by_delivery(src_dir, dst_dir, table, column, newest_first=True):
    """Write one Parquet file per delivery value, named so later deliveries list first."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    values = sorted(set(t.column(column).to_pylist()), reverse=newest_first)
    names = []
    for i, v in enumerate(values):
        part = t.filter(pc.equal(t.column(column), v))
        name = os.path.join(dst_dir, f"{table}-{i:04d}.parquet")
        pq.write_table(part, name)
        names.append(name)
    return names


@pytest.fixture()
def stream_dirs(data_root):
    src = os.path.join(data_root, "odd")
    staged = tempfile.mkdtemp(prefix="fleetlens-staged-")
    live = tempfile.mkdtemp(prefix="fleetlens-live-")
    return src, staged, live


def _release(files, live, start, stop):
    for f in files[start:stop]:
        os.link(f, os.path.join(live, os.path.basename(f)))


def test_ride_dedup_stream_with_restart(spark, stream_dirs, out_dir):
    src, staged, live = stream_dirs
    files = split_by_delivery(src, staged, "rides", "source_file")
    store = TableStore(spark, out_dir)
    half = len(files) // 2
    _release(files, live, 0, half)
    streaming_dedup_rides(spark, live, store, max_files=15)
    _release(files, live, half, len(files))
    result = streaming_dedup_rides(spark, live, store, max_files=20)
    expected = latest_feed_rows(read_feed(spark, src, "rides"), FEEDS[2])
    assert_same_rows(result, [tuple(r) for r in expected.collect()])


def test_task_dedup_and_counts_streams(spark, stream_dirs, out_dir):
    src, staged, live = stream_dirs
    files = []
    for table in ("deployments", "pickups", "rides"):
        files += split_by_delivery(src, staged, table, "source_file")
    store = TableStore(spark, out_dir)
    _release(files, live, 0, len(files) // 3)
    streaming_dedup_tasks(spark, live, store, max_files=20)
    streaming_feed_counts(spark, live, store, max_files=20)
    _release(files, live, len(files) // 3, len(files))
    tasks = streaming_dedup_tasks(spark, live, store, max_files=40)
    counts = streaming_feed_counts(spark, live, store, max_files=40)
    deps = latest_feed_rows(read_feed(spark, src, "deployments"), FEEDS[0])
    picks = latest_feed_rows(read_feed(spark, src, "pickups"), FEEDS[1])
    expected = [("deployments", r[0], r[1], None, r[2], r[3]) for r in deps.collect()]
    expected += [("pickups", *r) for r in picks.collect()]
    assert_same_rows(tasks, expected)
    feeds = {spec.name: read_feed(spark, src, spec) for spec in FEEDS}
    assert_same_rows(counts, [tuple(r) for r in feed_count_rows(spark, feeds).collect()])


def test_incremental_ingest_equals_batch(spark, stream_dirs, out_dir):
    src, staged, live = stream_dirs
    files = split_by_delivery(src, staged, "feed_lines", "arrived_at", newest_first=False)
    store = TableStore(spark, out_dir)
    _release(files, live, 0, 10)
    incremental_ingest(spark, live, store, max_files=5)
    _release(files, live, 10, len(files))
    result = incremental_ingest(spark, live, store, max_files=100)
    classified = L.classify(L.glob_scan(spark.read.parquet(os.path.join(src, "feed_lines.parquet"))))
    expected = []
    for spec in FEEDS:
        cur = latest_feed_rows(L.typed_rows(classified, spec).drop("line_id"), spec)
        expected += [(spec.name, r[spec.key], r["vehicle_id"], r[spec.version]) for r in cur.collect()]
    assert_same_rows(result, expected)


def test_live_answers_follow_rebuilt_serving_tables(spark, stream_dirs, out_dir):
    from fleetlens.plans.cycles import serving_frames_from
    from fleetlens.plans.ingest import refresh_serving_tables
    from fleetlens.plans.reports import lookup_keys, reports_for_keys
    from fleetlens.streaming.live import live_answers

    src, staged, live = stream_dirs
    files = split_by_delivery(src, staged, "lookup_requests", "requested_at", newest_first=False)
    store = TableStore(spark, out_dir)
    feeds = {spec.name: read_feed(spark, src, spec, with_source=True) for spec in FEEDS}
    early = F.regexp_extract("source_file", "([0-9]{8})", 1) < "20240401"
    cur_early = {n: latest_feed_rows(df.where(early), s) for (n, df), s in zip(feeds.items(), FEEDS)}
    cur_all = {n: latest_feed_rows(df, s) for (n, df), s in zip(feeds.items(), FEEDS)}

    refresh_serving_tables(store, cur_early["deployments"], cur_early["pickups"], cur_early["rides"])
    first_version = store.latest_path("cycle_rides")
    half = len(files) // 2
    _release(files, live, 0, half)
    live_answers(spark, live, store, max_files=100)
    refresh_serving_tables(store, cur_all["deployments"], cur_all["pickups"], cur_all["rides"])
    _release(files, live, half, len(files))
    answers = live_answers(spark, live, store, max_files=100).collect()

    requests = spark.read.parquet(os.path.join(src, "lookup_requests.parquet"))
    keys = lookup_keys(requests)
    texts = {}
    for name, cur in (("early", cur_early), ("all", cur_all)):
        frames = serving_frames_from(cur["deployments"], cur["pickups"], cur["rides"])
        texts[name] = {r.lookup_key: r.report for r in reports_for_keys(keys, frames).collect()}
    assert len(answers) == requests.where("lookup_key IS NOT NULL").count()
    for a in answers:
        which = "early" if a.serving_version == first_version else "all"
        assert a.report == texts[which][a.lookup_key]
    assert {a.serving_version for a in answers} == {first_version, store.latest_path("cycle_rides")}
