"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import defaultdict

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _split(row):
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            floats.append(v)
            exact.append("<f>")
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def assert_same_rows(actual_df, expected_rows, rel=1e-9, abs_=1e-6, columns=None):
    """Multiset equality of rows; float columns within a tolerance."""
    actual = [tuple(r) for r in actual_df.collect()]
    if columns is not None:
        assert actual_df.columns == columns, (actual_df.columns, columns)
    assert len(actual) == len(expected_rows), f"{len(actual)} rows, expected {len(expected_rows)}"
    groups_a, groups_e = defaultdict(list), defaultdict(list)
    for r in actual:
        e, f = _split(r)
        groups_a[e].append(f)
    for r in expected_rows:
        e, f = _split(r)
        groups_e[e].append(f)
    assert set(groups_a) == set(groups_e), _diff(groups_a, groups_e)
    for k in groups_a:
        fa = sorted(groups_a[k], key=lambda x: [(-1e308 if v is None else v) for v in x])
        fe = sorted(groups_e[k], key=lambda x: [(-1e308 if v is None else v) for v in x])
        assert len(fa) == len(fe), (k, len(fa), len(fe))
        for xa, xe in zip(fa, fe):
            assert all(_close(a, b, rel, abs_) for a, b in zip(xa, xe)), (k, xa, xe)


def _diff(a, b):
    only_a = [k for k in a if k not in b][:5]
    only_b = [k for k in b if k not in a][:5]
    return f"only in spark: {only_a}\nonly in oracle: {only_b}"
