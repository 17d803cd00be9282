"""Operators that compare texts with each other, against brute force; classifiers against held-out rows; odd tables."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import components, licences, line_dedup, near_duplicates, packing, pieces, quality, repeated_passages, repetition, suffix_array, syncmers, toxicity
from fleetlens.llm.components import connected_components
from fleetlens.sources.store import pinned
from tests.llm.conftest import invented


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_order(letters):
    pick = np.random.default_rng(letters)
    for n in (0, 1, 2, 9, 60, 200):
        text = np.tile(pick.integers(253, 253 + min(letters, 3), n).astype(np.uint8), 2)
        data = text.tobytes()
        assert suffix_array.suffix_order(text, len(data) + 8).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        starts = np.arange(max(0, len(data) - 11))
        counts = Counter(data[i : i + 12] for i in starts)
        assert suffix_array.repeated_strings(text, starts, 12).tolist() == [counts[data[i : i + 12]] > 1 for i in starts]


@pytest.mark.parametrize("array_bytes", [repeated_passages.ARRAY_BYTES, 1000, 0])  # 0: no anchor is compared by suffix arrays
def test_repeated_passages(documents, rows, array_bytes):
    size = repeated_passages.LENGTH
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    counts = Counter(text[i : i + size] for text in data.values() for i in range(len(text) - size + 1))
    for row in repeated_passages.removal_digests(documents, array_bytes).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                gone[i] += 1
                gone[i + size] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(text), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_frequent_passage_takes_few_rows(spark):
    """One passage in many made-up texts: its repeats are found in blocks, not one by one."""
    size = repeated_passages.LENGTH
    passage, texts = invented(3, 90), []
    for seed in range(40):
        texts.append(f"{invented(100 + seed, 30)} {passage} {invented(200 + seed, 30)}".encode())
    data, hashes = np.frombuffer(b"".join(texts), np.uint8), repeated_passages.SpanHash(seed=2)
    found = repeated_passages.anchored_runs(data, np.cumsum([0, *map(len, texts)]), hashes)
    runs = {}
    for text, start, n, anchor, content in zip(*found.values(), strict=True):
        runs.setdefault((int(anchor.view(np.int64)), int(content.view(np.int64))), []).append(texts[text][start : start + n - 1 + size])
    rows = [(*key, len(same), same[0]) for key, same in runs.items()]
    counts = Counter((row[0], row[3][i : i + size]) for row in rows for i in range(len(row[3]) - size + 1))
    repeats = {(*row[:2], i) for row in rows if row[2] == 1 for i in range(len(row[3]) - size + 1) if counts[row[0], row[3][i : i + size]] > 1}
    parts = repeated_passages.repeated_parts(spark.createDataFrame(rows, "anchor bigint, content bigint, copies bigint, bytes binary")).collect()
    places = [(part.anchor, part.content, part.low + i) for part in parts for i in range(part.n)]
    assert len(places) == len(set(places)) and set(places) == repeats
    assert 0 < 3 * len(parts) < len(repeats)


def test_repeated_lines(documents, rows):
    seen: set = set()
    lines: set = set()
    want = {}
    for doc_id, text, *_ in rows:
        left = []
        for line in (text or "").split("\n"):
            if line.strip() and line in lines:
                continue
            lines.add(line)
            words = tuple(line.replace("\t", " ").split(" "))
            if line_dedup.MIN_WORDS <= len(words) < 1000:  # the one longer line has no like
                around = {(i, words[:i], words[i + k :]) for k in (0, 1) for i in range(len(words) + 1 - k)}
                if around & seen:
                    continue
                seen |= around
            left.append(line)
        want[doc_id] = None if text is None else "\n".join(left)
    got = line_dedup.remove_repeated_lines(documents)
    assert got.columns == documents.columns
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_repeated_short_and_unspaced_lines(spark):
    """Made-up texts: exact copies of any length go, and long lines without spaces also with one edit."""
    chinese, table = "今天天气很好我们去公园散步", "\t".join("abcdefghij")
    first = f"Licensed under the Licence\n\n}}\n{chinese}\n{table}\n短句"
    second = f"Licensed under a Licence\n\n}}\n{chinese.replace('公', '花')}\n{table.replace('e', 'new')}\n短文\n短句"
    rows = [(1, first), (2, first), (3, second)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: first, 2: "", 3: "Licensed under a Licence\n\n短文"}


def plain_lines(texts: dict, min_words: int) -> dict:
    """Texts without lines that equal an earlier one, or are one word edit away from an earlier one that stays."""
    lines, seen, out = set(), set(), {}
    for doc_id, text in texts.items():
        left = []
        for line in text.split("\n"):
            words = tuple(line.split(" "))
            around = {(i, words[:i], words[i + k :]) for k in (0, 1) for i in range(len(words) + 1 - k)} if len(words) >= min_words else set()
            if line not in lines and not around & seen:
                seen |= around
                left.append(line)
            lines.add(line)
        out[doc_id] = "\n".join(left)
    return out


@pytest.mark.parametrize("min_words", [3, 8])
def test_lines_that_resemble_removed_ones_stay(spark, min_words):
    """Made-up lines in chains of edits: the last one shares no word with the first, so it can't go for that one."""
    pick = random.Random(min_words)
    texts = {}
    for chain in range(30):
        words = [f"w{chain}x{i}" for i in range(pick.randint(3, 11))]
        lines = []
        for step in range(14):
            lines.append(" ".join(words))
            words[step % len(words)] = f"n{chain}x{step}"
            if step % 5 == 4:
                words.insert(pick.randrange(len(words)), f"m{chain}x{step}")
        pick.shuffle(lines) if chain % 2 else None
        for i, line in enumerate(lines):
            texts.setdefault(i % 4, []).append(line)
    texts = {doc_id: "\n".join(lines) for doc_id, lines in sorted(texts.items())}
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), min_words)
    assert {r.doc_id: r.text for r in got.collect()} == plain_lines(texts, min_words)


def shingles_of(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_chains_of_versions_lose_no_link(spark):
    """Made-up texts that were edited 39 times: each version is like the next ones only, and no two are in different groups."""
    pick, texts = random.Random(7), {}
    for chain in range(80):
        words = [f"w{pick.randrange(10**9)}" for _ in range(300)]
        for version in range(40):
            texts[version * 80 + chain] = " ".join(words)
            for _ in range(pick.choice([3, 4])):
                words[pick.randrange(300)] = f"w{pick.randrange(10**9)}"
    sets = {k: shingles_of(text) for k, text in texts.items()}
    pairs = [(a, b) for a in texts for b in range(a + 80, min(a + 400, 3200), 80) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert len(pairs) > 2000
    assert [(a, b) for a, b in pairs if group[a] != group[b]] == []
    assert all(group[k] % 80 == k % 80 for k in texts)


def test_only_uncompared_documents_are_searched_again(spark, monkeypatch):
    """Made-up texts in chains of versions: once most are in one group with their neighbours, later rounds leave them out."""
    pick, texts, searched = random.Random(3), {}, []
    for chain in range(20):
        words = [f"w{pick.randrange(10**9)}" for _ in range(300)]
        for version in range(40):
            texts[version * 20 + chain] = " ".join(words)
            for _ in range(3):
                words[pick.randrange(300)] = f"w{pick.randrange(10**9)}"
    links = near_duplicates._links

    def counted(members, *args):
        searched.append(members.select("doc_id").distinct().count())
        return links(members, *args)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert all(r.component_id % 20 == r.doc_id % 20 for r in rows)
    first, *later = searched[1:]
    assert first > 0 and later and max(later) < first / 2, searched


def test_later_rounds_read_only_sets_that_may_be_alike(spark, monkeypatch):
    """Made-up texts that share three quarters of their words: many buckets hold several, but hardly a pair's whole sets are read."""
    pick, rounds = random.Random(9), []
    base = [f"w{pick.randrange(10**9)}" for _ in range(400)]
    texts = [(i, " ".join(base[: pick.randrange(290, 310)] + [f"own{i}x{k}" for k in range(100)])) for i in range(150)]
    links = near_duplicates._links

    def counted(members, centres, sets, least_percent):
        mixed = members.groupBy("bucket").agg(F.countDistinct("group").alias("groups")).agg(F.min("groups")).first()[0]
        rounds.append((mixed, "bits" in members.columns and members.join(centres, "bucket").filter(near_duplicates._may_be_alike(least_percent)).filter("group != centre.group").count()))
        return links(members, centres, sets, least_percent)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert all(r.kept for r in rows)
    assert len(rounds) > 1 and all(mixed > 1 and pairs is not False and pairs < 100 for mixed, pairs in rounds[1:]), rounds


def test_bitmaps_never_rule_out_sets_that_are_alike(spark):
    pick, rows = np.random.default_rng(4), []
    for size in (1, 7, 60, 500, 4000):
        for shared in (0.5, 0.8, 0.91, 0.93, 1.0):
            both = pick.integers(0, 2**64, 2 * size, dtype=np.uint64)
            one, other = both[:size], both[size - round(shared * size) :][:size]
            alike = 100 * len(np.intersect1d(one, other)) >= 85 * len(np.union1d(one, other))
            rows.append((size, near_duplicates.bitmap(one).tolist(), (size, near_duplicates.bitmap(other).tolist()), alike, shared))
    pairs = spark.createDataFrame(rows, "n_shingles bigint, bits array<bigint>, centre struct<n_shingles: bigint, bits: array<bigint>>, alike boolean, shared double")
    found = pairs.withColumn("open", near_duplicates._may_be_alike(85))
    assert found.filter("alike").count() > 8 and found.filter("alike AND NOT open").count() == 0
    assert found.filter("shared = 0.5 AND n_shingles <= 500 AND open").count() == 0


def test_near_duplicates_through_a_hub(spark):
    """Copies that are alike only to the text they were made from are one group; an unlike text stays alone."""
    base = invented(5, 400).split()
    pick = random.Random(6)
    texts = {1000: " ".join(base), 2000: invented(77, 400)}
    for i in range(40):
        words = list(base)
        for at in pick.sample(range(5, 395), 6):
            words[at] = f"new{i}x{at}"
        texts[i] = " ".join(words)
    shingles = {k: shingles_of(text) for k, text in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in shingles.items()}
    assert [r.doc_id for r in rows if r.kept] == sorted({*group.values()}, key=[r.doc_id for r in rows].index)


def test_corpus_keeps_one_of_texts_four_fifths_alike(spark):
    """Of two made-up texts that share 82 % of their shingles, the corpus keeps one; the default links them not."""
    words = [f"word{i}" for i in range(504)]
    other = [f"new{i}" if i % 50 == 25 else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(docs).filter("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_components(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(pick.randint(200, 400), pick.randint(200, 400)) for _ in range(150)] + [(5, 5), (None, 1)]
    group = {k: k for pair in links if None not in pair and pair[0] != pair[1] for k in pair}
    for _ in group:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == group
    assert len(rows) == len(group)


def test_few_links_take_few_tasks(spark, monkeypatch):
    """Links that are stars already take one round, and its result lies in one partition."""
    sizes = []

    def counted(df):
        out = pinned(df)
        sizes.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(components, "pinned", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = components.connected_components(spark.createDataFrame([(i, i % 3) for i in range(3, 60)], "a bigint, b bigint")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.node: r.component for r in rows} == {i: i % 3 for i in range(60)}
    assert sizes == [8, 1]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones repeat symbols, toxic ones hold two made-up insults."""
    pick = random.Random(9)
    rows = []
    for i in range(400):
        words = invented(1000 + i, 120).split(" ")
        bad, toxic = pick.random() < 0.3, pick.random() < 0.3
        if toxic:
            words[pick.randrange(100)] = "grobnik"
            words[pick.randrange(100)] = "Zwurfel!"
        rows.append((i, " ".join(word + "$$" * bad for word in words), int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


def test_classifiers_on_held_out_rows(labelled):
    learn, rest = labelled.filter("doc_id % 3 != 0"), labelled.filter("doc_id % 3 = 0")
    model = quality.fit_quality(labelled, learn.select("doc_id", F.col("quality").alias("label")))
    rows = rest.select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.97
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rest, *toxicity.fit_toxicity(labelled, learn.select("doc_id", F.col("toxic").alias("label")))).collect()}
    assert np.mean([(scores[r.doc_id] >= 0.5) == r.toxic for r in rest.collect()]) > 0.97


def test_machine_equals_all_pairs():
    pick = np.random.default_rng(2)
    model = quality.FactorisationMachine(0.3, pick.normal(size=20), pick.normal(size=(20, 4)))
    ids, values = pick.permutation(20)[:7], pick.normal(size=7)
    pairs = sum(model.factors[ids[i]] @ model.factors[ids[j]] * values[i] * values[j] for i in range(7) for j in range(i))
    assert np.isclose(model.logits(ids, values, np.array([0, 7]))[0][0], 0.3 + model.linear[ids] @ values + pairs)


def _all(docs):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    return {
        "repetition": repetition.repetition_rules(docs),
        "pieces": pieces.encode_texts(docs, pieces.read_vocabulary("piece_bpe_32k.model")),
        "licences": licences.scan_licences(docs),
        "fingerprints": docs.select("doc_id", syncmers.fingerprint_of(F.col("text"))),
        "near": near_duplicates.near_duplicates(docs),
        "lines": line_dedup.remove_repeated_lines(docs),
        "passages": repeated_passages.remove_repeated_passages(docs),
        "digests": repeated_passages.removal_digests(docs),
        "quality": docs.select("doc_id", quality.quality_score(F.col("text"), quality.fit_quality(docs, labels))),
        "toxicity": toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, labels)),
        "packing": packing.pack_documents(docs, packing.read_vocabulary("byte_bpe_50k.json")).filter("start = 0"),
    }


def test_missing_and_repeated_ids_keep_every_row(odd_documents):
    found = {name: rows.count() for name, rows in _all(odd_documents).items()}
    assert found == dict.fromkeys(found, odd_documents.count())


def test_empty_table(nothing):
    assert {rows.count() for rows in _all(nothing).values()} == {0}


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, folder)
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.agg(F.max("length")).first()[0] <= packing.WINDOW
