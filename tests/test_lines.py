"""Raw feed lines: the parser against a plain Python reading of the same rules."""

import datetime as dt
import os
import re

import duckdb
import pytest

from fleetlens.feeds import FEEDS
from fleetlens.sources import lines as L

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def split_csv(text):
    """Fields of one CSV record, or None when the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def parse_time(s):
    if not TS.match(s):
        return None
    base, _, frac = s.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def classify(feed, line):
    spec = {f.name: f for f in FEEDS}[feed]
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == "":
        return "blank", None
    if text == spec.header:
        return "header", None
    fields = split_csv(text)
    if fields is None or len(fields) != len(spec.columns):
        return "field_count", None
    if fields[0] == "":
        return "missing_key", None
    names = spec.column_names
    for c in spec.time_columns:
        v = fields[names.index(c)]
        if v != "" and parse_time(v) is None:
            return "bad_timestamp", None
    for c in spec.number_columns:
        v = fields[names.index(c)]
        if v != "" and not NUM.match(v):
            return "bad_number", None
    row = []
    for (name, _), v in zip(spec.columns, fields):
        if v == "":
            row.append(None)
        elif name in spec.time_columns:
            row.append(parse_time(v))
        elif name in spec.number_columns:
            row.append(float(v))
        else:
            row.append(v)
    return "valid", tuple(row)


def feed_of(name):
    for f in FEEDS:
        if name.startswith(f.name) and name.endswith(".csv"):
            return f.name
    return None


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python_reading(spark, data_root, folder):
    path = os.path.join(data_root, folder, "feed_lines.parquet")
    raw = duckdb.sql(f"SELECT line_id, file_name, line FROM read_parquet('{path}')").fetchall()
    expected, rows_expected = {}, {}
    for line_id, file_name, line in raw:
        feed = feed_of(file_name)
        if feed is None:
            continue
        cat, row = classify(feed, line)
        expected[line_id] = (feed, cat)
        if row is not None:
            rows_expected[line_id] = row
    classified = L.classify(L.glob_scan(spark.read.parquet(path)))
    got = {r.line_id: (r.feed, r.category) for r in classified.select("line_id", "feed", "category").collect()}
    assert got == expected
    for spec in FEEDS:
        for r in L.typed_rows(classified, spec).collect():
            assert tuple(_utc(v) for v in r[1:]) == rows_expected[r.line_id]


ODD_LINES = [
    # Lines made up for this test: byte-order marks, carriage returns, quoting and bad values.
    ("rides_20240301.csv", "﻿ride_id,vehicle_id,time_ride_start,time_ride_end,start_lat,start_lng,end_lat,end_lng,gross_amount", "header"),
    ("rides_20240301.csv", "\r", "blank"),
    ("rides_20240301.csv", "", "blank"),
    ("rides_20240301.csv", 'a1,"v,1",2024-03-01 10:00:00,2024-03-01 10:10:00.5,1,2,3,4,5\r', "valid"),
    ("rides_20240301.csv", 'a2,"v""q",2024-03-01 10:00:00,,1,2,3,4,n/a', "bad_number"),
    ("rides_20240301.csv", "a3,v,2024-02-30 10:00:00,,1,2,3,4,5", "bad_timestamp"),
    ("rides_20240301.csv", "a4,v,03/01/2024 10:00,,1,2,3,4,5", "bad_timestamp"),
    ("rides_20240301.csv", ",v,,,1,2,3,4,5", "missing_key"),
    ("rides_20240301.csv", 'a5,"v,,,1,2,3,4,5', "field_count"),
    ("rides_20240301.csv", "a6,v,,,1,2,3,4", "field_count"),
    ("rides_20240301.csv", "a7,v,,,1,2,3,4,5,6", "field_count"),
    ("rides_20240301.csv", "a8,v,,,1e3,-2.5,+3,4E-2,NaN", "bad_number"),
    ("pickups_20240301.csv", "p1, v ,007007,2024-03-01 10:00:00.123456,", "valid"),
    ("deployments_20240301.csv", "d1,v,2024-03-01 10:00:00.1234567,", "bad_timestamp"),
]


def test_odd_lines(spark):
    df = spark.createDataFrame(
        [(i, f, i, l) for i, (f, l, _) in enumerate(ODD_LINES)], "line_id long, file_name string, line_no long, line string"
    )
    more = spark.createDataFrame(
        [(100, "pickups_x.csv", 1, "h"), (101, "deployments_x.csv", 1, "h")],
        "line_id long, file_name string, line_no long, line string",
    )
    classified = L.classify(L.glob_scan(df.unionByName(more)))
    got = {r.line_id: r.category for r in classified.collect()}
    for i, (f, line, cat) in enumerate(ODD_LINES):
        assert got[i] == cat, (line, got[i])
        assert classify(feed_of(f), line)[0] == cat
    pick = {r.task_id: r for r in L.typed_rows(classified, FEEDS[1]).collect()}
    assert pick["p1"].vehicle_id == " v " and pick["p1"].qr_code == "007007"
    assert pick["p1"].time_task_resolved is None


def test_scan_fails_when_a_feed_has_no_file(spark):
    df = spark.createDataFrame(
        [(1, "rides_1.csv", 1, "x"), (2, "final_pickups.csv", 1, "y"), (3, "Deployments_1.csv", 1, "z")],
        "line_id long, file_name string, line_no long, line string",
    )
    with pytest.raises(FileNotFoundError):
        L.glob_scan(df)
    assert L.glob_scan(df, require_all=False).count() == 1
