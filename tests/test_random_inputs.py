"""Randomized inputs: the line classifier and the dedup winner rule against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.feeds import PICKUPS
from fleetlens.operators.dedup import latest_feed_rows
from fleetlens.sources import lines as L
from tests.test_lines import classify

# Field texts made up for this test, mixing valid values with broken quoting and bad values.
FIELD = st.sampled_from([
    "", "abc", "A1B2C3", " x ", "1.5", "-2", "1e3", "n/a", "NaN", "2024-03-01 10:00:00",
    "2024-03-01 10:00:00.123", "2024-02-30 01:00:00", "03/01/2024", '"q,uoted"', '"a""b"',
    '"open', 'mid"quote', "é", "\r",
])
LINE = st.lists(FIELD, min_size=0, max_size=10).map(",".join)
FILE = st.sampled_from(["deployments_20240301.csv", "pickups_20240301.csv", "rides_20240301.csv"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FILE, LINE, st.booleans()), min_size=1, max_size=60))
def test_classifier_matches_python(spark, lines):
    rows = [(i, f, i, ("﻿" if bom else "") + l) for i, (f, l, bom) in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {r.line_id: r.category for r in L.classify(L.glob_scan(df, require_all=False)).collect()}
    for i, f, _, line in rows:
        assert got[i] == classify(f.split("_")[0], line)[0], line


TS = [None, dt.datetime(2024, 3, 1, 10, 0), dt.datetime(2024, 3, 1, 11, 0)]
ROW = st.tuples(
    st.sampled_from(["t1", "t2", "t3"]),
    st.sampled_from([None, "v1", "v2", "V1"]),
    st.sampled_from([None, "Q1", "q1"]),
    st.sampled_from(TS),
    st.sampled_from(TS),
)


def python_winner(rows):
    def key(r):
        _, vid, qr, created, resolved = r
        return (
            resolved is None, -(resolved.timestamp() if resolved else 0),
            vid is None, vid or "", qr is None, qr or "", created is None,
            created.timestamp() if created else 0,
        )
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_dedup_winner_matches_python(spark, rows):
    df = spark.createDataFrame(rows, PICKUPS.schema).repartition(3)
    got = {r.task_id: tuple(r) for r in latest_feed_rows(df, PICKUPS).collect()}
    want = python_winner(rows)
    assert got == want
