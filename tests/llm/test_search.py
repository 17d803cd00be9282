"""Ranked search, nearest vectors and conversation repair against plain readings of small made-up tables."""

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import conversations, nearest_vectors, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(texts: dict, items: dict, top: int) -> list[tuple]:
    """Scores of every document for every item, one by one."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = {k: Counter(TERM.findall((text or "").translate(lower))) for k, text in texts.items()}
    lengths = {k: sum(c.values()) for k, c in counts.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    df = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in items.items():
        scores = {}
        for k, c in counts.items():
            m = 100 - 50 + 50 * lengths[k] * n // total
            found = {*TERM.findall((text or "").translate(lower))} & {*c}
            scores[k] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in found)
        best = sorted((-score, k) for k, score in scores.items() if score > 0)[:top]
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    return sorted(out)


def test_ranked_search(spark, documents, rows, monkeypatch):
    texts = {row[0]: row[1] for row in rows}
    items = {i: text and text[5:400] for i, text in enumerate(list(texts.values())[:14])} | {99: None, 100: "unknownterm", 101: "X" * 70_000}
    asked = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    for leaf, top in ((2, 3), (32, 50)):  # deep trees and one leaf; few and all documents rank
        monkeypatch.setattr(ranked_search, "LEAF", leaf)
        monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", leaf * 2)
        assert sorted(map(tuple, ranked_search.ranked_documents(documents, asked, top).collect())) == plain_ranking(texts, items, top)


def test_tree_bounds_hold():
    """No row scores more than the bound of any part it is in, and distant groups let whole parts be skipped."""
    pick = np.random.default_rng(4)
    rows = np.zeros((600, 60), np.int32)
    for i in range(600):  # six groups, each with columns of its own
        own = pick.choice(10, 4, replace=False) + 10 * (i % 6)
        rows[i, own] = pick.integers(1, 1_000_000, 4)
    weights = pick.integers(0, 9000, 60)
    items = [np.sort(pick.choice(60, 7, replace=False)) for _ in range(20)] + [np.arange(10)]
    tree = ranked_search.BallTree(rows, weights)
    scores = np.stack([tree.rows[:, own].astype(np.int64) @ weights[own] for own in items], axis=1)
    most = np.maximum.reduceat(scores, tree.edges[:-1])
    for bounds in reversed(tree.bounds(items)):
        assert (bounds >= most).all()
        most = np.maximum(most[::2], most[1::2]) if len(most) > 1 else most
    rankings = [ranked_search.Ranking(5) for _ in items]
    assert ranked_search.search(rows, np.arange(600), items, weights, rankings) < 0.7 * len(items) * (len(tree.edges) - 1)
    assert [r.scores.tolist() for r in rankings] == [sorted(s[s > 0].tolist(), reverse=True)[:5] for s in scores.T]


def test_ranked_search_of_odd_tables(spark, odd_documents, nothing):
    items = spark.createDataFrame([(None, "one text"), (None, "two words"), (1, "one"), (1, "one")], "item_id bigint, text string")
    found = ranked_search.ranked_documents(odd_documents, items).collect()
    assert {r.item_id for r in found} == {None, 1}
    assert len({(r.item_id, r["rank"]) for r in found}) == len(found)
    assert ranked_search.ranked_documents(nothing, items).count() == 0
    assert ranked_search.ranked_documents(odd_documents, items.limit(0)).count() == 0


def near_rows(vectors: dict, queries: list, n: int) -> dict:
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for q in queries:
        away = np.sqrt(((matrix - np.array(vectors[q])) ** 2).sum(axis=1))
        away[ids == q] = np.inf
        out[q] = [(int(ids[i]), away[i]) for i in np.lexsort((ids, away))[:n] if away[i] < np.inf]
    return out


def test_nearest_vectors(spark, monkeypatch):
    """Made-up vectors: groups around centres, a third of all rows equal, and lists small enough to be many."""
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 32)
    monkeypatch.setattr(nearest_vectors, "PART", 40)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    vectors = {i: (centres[i % 12] + 0.3 * pick.normal(size=8)).tolist() for i in range(1200)}
    vectors |= {i: [1.0] * 8 for i in range(5000, 5600)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>").repartition(5)
    queries = [i for i in vectors if i % 25 == 0]
    want, found = near_rows(vectors, queries, 10), {}
    for r in nearest_vectors.nearest_vectors(table, table.filter("vec_id % 25 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert {k: len(v) for k, v in found.items()} == dict.fromkeys(queries, 10)
    assert np.mean([len({*dict(found[q])} & {*dict(want[q])}) for q in queries]) > 9
    assert found[5000] == [(i, 0.0) for i in range(5001, 5011)]  # equal ones by id
    true = {q: dict(near_rows(vectors, [q], len(vectors))[q]) for q in queries[:5]}
    assert all(np.isclose(true[q][i], score, rtol=1e-14) for q in true for i, score in found[q])


def test_nearest_of_few_and_odd_vectors(spark):
    rows = [(100, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (200, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    asked = table.filter("vec_id % 100 = 0")
    assert [(*r[:3], round(r[3], 6)) for r in nearest_vectors.nearest_vectors(table, asked).collect()] == [(100, 1, 2, 1.414214), (100, 2, 3, 1.414214)]
    assert nearest_vectors.nearest_vectors(table.limit(0), asked).count() == 0
    assert nearest_vectors.nearest_vectors(table.filter("vec_id = 100"), asked).count() == 0


def test_centroid_graph():
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(6000, 12)).astype(np.float32)
    graph = nearest_vectors.CentroidGraph(nearest_vectors.balanced_centroids(vectors, 300))
    found, away = graph.nearest(vectors[:200], 10)
    true = np.argsort(graph.distances(vectors[:200]), axis=1)[:, :10]
    assert np.mean([len({*a} & {*b}) for a, b in zip(found.tolist(), true.tolist(), strict=True)]) > 9.5
    assert (np.diff(away, axis=1) >= 0).all()


def plain_repair(turns: list[tuple]) -> tuple:
    """Cost, audit and text of the cheapest repair, from trying edits in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        again = not blank and (role, text) in seen
        seen.add((role, text))
        faults.append("gone" if blank or again else "cut" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
    following, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(open_)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        new = following[last]
        heapq.heappush(open_, (cost + 3, audit + "I", i, new, (*out, (names[new], ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(open_, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] != "gone":
                more = 3 * (faults[i] == "cut")
                if role[:1] == new or (last, role[:1]) == ("", "s"):
                    heapq.heappush(open_, (cost + more, audit + "K", i + 1, role[0], (*out, (role, text))))
                heapq.heappush(open_, (cost + more + 3, audit + "R", i + 1, new, (*out, (names[new], text))))


@pytest.mark.parametrize("at_once", [7, 1 << 16])
def test_conversation_repair(spark, monkeypatch, at_once):
    """Made-up conversations with faults of all kinds, some long; one has no turns, and one no id."""
    monkeypatch.setattr(conversations, "TURNS_AT_ONCE", at_once)
    pick = random.Random(at_once)
    texts = ["Yes.", "No?", "cut off", "", " \n", "Why!", "So. \t", "é."]
    held = {}
    for conv in [*range(150), None]:
        size = 300 if conv == 7 else pick.randint(1, 9)
        held[conv] = [(pick.choice([None, *range(12)]), pick.choice(["user", "assistant", "system", "tool", "", "user"]), pick.choice(texts)) for _ in range(size)]
    rows = [(conv, turn, role, text, "x") for conv, turns in held.items() for turn, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    got = {r.conv_id: r for r in conversations.repair_report(turns, spark.createDataFrame([(conv,) for conv in [*held, 999]], "conv_id bigint")).collect()}
    assert len(got) == len(held) + 1
    assert tuple(got[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv, own in held.items():
        own = sorted(own, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        cost, audit, text = plain_repair(own)
        assert (got[conv].cost, got[conv].audit, got[conv].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        numbers = [turn for turn, *_ in own if turn is not None]
        assert got[conv].gaps == (max(numbers) - min(numbers) + 1 - len({*numbers}) if numbers else 0)
        assert got[conv].illegal == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert got[conv].blank == sum(not text.strip() for *_, text in own)


def test_missing_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (2, 0, "user", None)], "conv_id bigint, turn bigint, role string, text string")
    assert [(r.blank, r.audit, r.cost) for r in conversations.audit_conversations(turns).orderBy("conv_id").collect()] == [(2, "DD", 8), (1, "D", 4)]
    assert conversations.repair_report(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0
