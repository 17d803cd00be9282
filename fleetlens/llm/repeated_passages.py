"""Removal of passages that occur more than once anywhere in a corpus, found with suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.suffix_array import repeated_strings
from fleetlens.llm.text_blocks import SpanHash, TextBlock, map_blocks
from fleetlens.sources.store import pinned
from fleetlens.sources.tables import read_table

#: A passage of so many bytes that also starts elsewhere is removed.
LENGTH = 200
#: The string of ANCHOR bytes with the least hash in a passage decides where the passage is compared.
ANCHOR = 48
#: Bytes around one anchor that go into one suffix array; an array holds at most twice as many. The passages of a more
#: frequent anchor are counted by their hashes instead, which tasks share.
ARRAY_BYTES = 1 << 20
#: Neighbouring passages of such a frequent anchor that are first compared as one.
BLOCK = 13

#: Stands for a missing doc_id.
NO_ID = -(2**63)

_PLACE_BITS = 24
_SLICE = 1 << 22


def anchored_runs(data: np.ndarray, offsets: np.ndarray, hashes: SpanHash) -> dict[str, np.ndarray]:
    """Cut the passages of some texts into runs of neighbours that share their anchor.

    Every start of a passage lies in exactly one run. Equal passages have equal anchors at the same distance, so no two
    passages of one run are equal, and any two equal ones lie in runs with the same anchor hash.
    """
    parts = []
    for low in range(0, max(len(data) - LENGTH + 1, 0), _SLICE):
        piece = data[low : low + _SLICE + LENGTH - 1]
        sums = hashes.sums(piece)
        anchors = hashes.windows(sums, ANCHOR)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64)  # the leftmost of equal ones
        width, span = LENGTH - ANCHOR + 1, 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        text_of = np.searchsorted(offsets, low + np.arange(0, len(least), 1), "right") - 1 if len(offsets) > 2 else np.zeros(len(least), np.int64)
        starts = np.flatnonzero(low + np.arange(len(least)) + LENGTH <= offsets[text_of + 1])
        at = (least[starts] & place).astype(np.int64)
        if not len(starts):
            continue
        opens = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        n = np.diff(np.append(opens, len(starts)))
        first = starts[opens]
        parts.append((text_of[first], low + first - offsets[text_of[first]], n, anchors[at[opens]], hashes.spans(sums, first, first + n - 1 + LENGTH)))
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    return dict(zip(("text", "start", "n", "anchor", "content"), columns, strict=True))


def _runs(texts: DataFrame) -> DataFrame:
    hashes = SpanHash(seed=2)

    def compute(block: TextBlock) -> dict:
        runs = anchored_runs(block.data, block.offsets, hashes)
        owner = pa.array(runs["text"])
        return {name: block.rows.column(name).take(owner) for name in ("place", "mark")} | {
            "start": runs["start"].astype(np.int32),
            "n": runs["n"].astype(np.int32),
            "anchor": runs["anchor"].view(np.int64),
            "content": runs["content"].view(np.int64),
        }

    return map_blocks(texts, compute, "place bigint, mark int, start int, n int, anchor bigint, content bigint")


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK neighbouring passages of the given runs: where each starts, its passages, and a hash of its bytes.

    Blocks are cut at fixed distances from the anchor, so that runs with equal bytes around it have equal blocks there.
    """
    anchors, hashes = SpanHash(seed=2), SpanHash(seed=3)
    for batch in batches:
        runs = batch.column("bytes").to_pylist()
        if not runs:
            continue
        lengths = np.array([len(run) for run in runs])
        first, sizes = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
        data = np.frombuffer(b"".join(runs), np.uint8)
        windows = anchors.windows(anchors.sums(data), ANCHOR)
        places = np.flatnonzero(windows == np.repeat(batch.column("anchor").to_numpy().view(np.uint64), lengths)[: len(windows)])
        at = places[np.searchsorted(places, first + sizes - 1)] - first  # the anchor is the leftmost in the last passage, too
        owner = np.repeat(np.arange(len(runs)), sizes)
        low = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        block = (at[owner] - low) // BLOCK
        opens = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (block[1:] != block[:-1]))))
        n = np.diff(np.append(opens, len(owner)))
        starts = first[owner[opens]] + low[opens]
        keys = hashes.spans(hashes.sums(data), starts, starts + n - 1 + LENGTH)
        rows = [batch.column(name).take(pa.array(owner[opens])) for name in ("anchor", "content", "copies")]
        columns = [*rows, pa.array(low[opens].astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(keys.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "low", "n", "key"])


def _passage_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per passage of the given blocks: where it starts in its run, and a hash of its bytes."""
    hashes = SpanHash(seed=3)
    for batch in batches:
        if not batch.num_rows:
            continue
        runs, blocks = batch.column("bytes").to_pylist(), batch.column("blocks")
        ends = np.cumsum([len(run) for run in runs])
        run = np.repeat(np.arange(len(runs)), np.diff(blocks.offsets.to_numpy()))
        start, n, single = (part.to_numpy(zero_copy_only=False) for part in blocks.flatten().flatten())
        owner = np.repeat(np.arange(len(run)), n)
        low = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        keys = hashes.windows(hashes.sums(np.frombuffer(b"".join(runs), np.uint8)), LENGTH)[np.append(0, ends[:-1])[run[owner]] + low]
        rows = [batch.column(name).take(pa.array(run[owner])) for name in ("anchor", "content")]
        yield pa.RecordBatch.from_arrays([*rows, pa.array(single[owner]), pa.array(low.astype(np.int32)), pa.array(keys.view(np.int64))], ["anchor", "content", "single", "low", "key"])


def repeated_parts(runs: DataFrame) -> DataFrame:
    """Neighbouring passages (``n`` from ``low`` on) of the given runs that also occur in another run; each passage once.

    Blocks of equal bytes repeat each other as a whole. Only one of them is compared with other blocks, passage by passage,
    so a text that holds a frequent passage takes a row per block, and one per passage only where the frequent one ends.
    """
    blocks = runs.mapInArrow(_block_keys, "anchor bigint, content bigint, copies bigint, low int, n int, key bigint").transform(pinned)
    # pinned for the same reason as in repeated_passages: a passage may stand in a third of all texts
    seen = blocks.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("runs"), F.min(F.struct("content", "copies", "low", "n")).alias("first")).transform(pinned)
    whole = blocks.filter("copies = 1").join(seen.filter("runs > 1").select("anchor", "key"), ["anchor", "key"]).select("anchor", "content", "low", "n")
    block = F.struct("first.low", "first.n", F.expr("runs = 1 AND first.copies = 1").alias("single"))
    firsts = seen.groupBy("anchor", "first.content").agg(F.collect_list(block).alias("blocks"))
    passages = runs.select("anchor", "content", "bytes").join(firsts, ["anchor", "content"]).mapInArrow(_passage_keys, "anchor bigint, content bigint, single boolean, low int, key bigint").transform(pinned)
    twice = passages.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor", "key").transform(pinned)
    return whole.union(passages.filter("single").join(twice, ["anchor", "key"]).select("anchor", "content", "low", F.lit(1).alias("n")))


def _repeats_by_key(runs: DataFrame) -> DataFrame:
    """What :func:`_repeats_in_runs` finds, for anchors with any number of runs: no task holds all runs of one."""
    lows = F.flatten(F.collect_list(F.sequence("low", F.col("low") + F.col("n") - 1))).alias("lows")
    found = repeated_parts(runs).groupBy("anchor", "content").agg(lows)
    edge = lambda step: F.array_sort(F.filter("lows", lambda low: ~F.array_contains("lows", low + step)))
    spans = found.select("anchor", "content", F.explode(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))).alias("span"))
    return spans.select("anchor", "content", F.col("span.first").alias("low"), (F.col("span.last") + LENGTH).alias("high"))


def _repeats_in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which passages of the given runs also occur in another one; rows come sorted by anchor.

    Runs with copies are compared but not reported, as all of their passages repeat.
    """

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        lengths = np.array([len(row[3]) + 1 for row in rows])
        text = np.frombuffer(b"\0".join(row[3] for row in rows) + b"\0", np.uint8)
        sizes = lengths - LENGTH
        first = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(rows)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        single = np.array([row[2] == 1 for row in rows])
        found = repeated_strings(text, first[owner] + offset, LENGTH) & single[owner]
        edges = np.flatnonzero(found & np.concatenate(([True], ~found[:-1] | (offset[1:] == 0)))) if len(found) else np.zeros(0, np.int64)
        ends = np.flatnonzero(found & np.concatenate((~found[1:] | (offset[1:] == 0), [True]))) if len(found) else edges
        own = owner[edges]
        pick = lambda k: pa.array([rows[i][k] for i in own.tolist()], pa.int64())
        return pa.RecordBatch.from_arrays([pick(0), pick(1), pa.array(offset[edges].astype(np.int32)), pa.array((offset[ends] + LENGTH).astype(np.int32))], ["anchor", "content", "low", "high"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "content", "copies", "bytes")), strict=True):
            if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield solve(held)


def repeated_passages(documents: DataFrame, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Byte spans of every text that are covered by passages found more than once in the corpus.

    Takes place, mark and text, and returns place, mark and spans, an array of (low, high) that may overlap. Texts without such a span are left out.
    Anchors with more than ``array_bytes`` around them are compared without suffix arrays, with the same result.
    """
    runs = _runs(documents)
    size = F.sum(F.col("n") + LENGTH - 1).alias("size")
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), size, F.min("content").alias("least"), F.max("content").alias("most")).filter("runs > 1")
    # pinned, so that the join reads both sides from shuffles of their own and can split a frequent anchor
    shared = shared.select("anchor", (F.col("least") == F.col("most")).alias("alike"), (F.col("size") > array_bytes).alias("large")).transform(pinned)
    found = runs.join(shared, "anchor").transform(pinned)

    # runs of equal content repeat each other as a whole; one of them is compared with other content around the anchor
    contents = found.groupBy("anchor", "content", "alike", "large").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("place", "mark", "start", "n")).alias("at")).transform(pinned)
    asked = contents.filter("NOT alike").groupBy("at.place", "at.mark").agg(F.collect_list(F.struct("anchor", "content", "copies", "large", "at.start", "at.n")).alias("asked"))
    cut = F.substring(F.col("text").cast("binary"), F.col("run.start") + 1, F.col("run.n") + LENGTH - 1)
    pieces = documents.join(asked, ["place", "mark"]).select("text", F.explode("asked").alias("run")).select("run.anchor", "run.content", "run.copies", "run.large", cut.alias("bytes")).transform(pinned)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = pieces.filter("NOT large").drop("large").repartition(parts, "anchor").sortWithinPartitions("anchor", "content").mapInArrow(_repeats_in_runs, "anchor bigint, content bigint, low int, high int")
    equal = contents.filter("copies > 1").select("anchor", "content", F.lit(0).alias("low"), (F.col("at.n") + LENGTH - 1).alias("high"))
    repeats = found.join(compared.union(_repeats_by_key(pieces.filter("large"))).union(equal), ["anchor", "content"])
    spans = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return repeats.groupBy("place", "mark").agg(F.collect_list(spans).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans; touching ones are one run."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((span["low"], span["high"]) for span in spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], high)
        else:
            out.append((low, high))
    return out


def _identified() -> list:
    """What tells a row: its id, and a hash of its text for rows that lack or share an id."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), F.hash("text").alias("mark")]


def removal_digests(documents: DataFrame, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """What removing repeated passages does to each text, as bytes: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    A byte goes if some string of LENGTH bytes around it also starts anywhere else in the corpus, the same text
    included; all copies go. NULL counts as an empty text, and texts shorter than LENGTH lose nothing.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "spans")), strict=True):
                gone, kept, end = merged(spans or []), hashlib.sha256(), 0
                for low, high in gone:
                    kept.update(text[end:low])
                    end = high
                kept.update(text[end:])
                rows.append((doc_id, len(text), sum(high - low for low, high in gone), len(gone), kept.hexdigest()))
            types = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # the same columns as the search reads, so that both use one shuffle of the texts
    texts = documents.select(*_identified(), "text")
    rows = texts.join(repeated_passages(texts, array_bytes), ["place", "mark"], "left").select(
        F.nullif("place", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), "spans"
    )
    return rows.mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Take every passage that also occurs elsewhere out of the texts.

    Returns the rows and columns of ``documents``. What goes is as in :func:`removal_digests`, but a character is never
    cut: one that is only partly covered stays.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for own, found in zip(text, spans, strict=True):
            data, kept, end = own.encode(), [], 0
            for low, high in merged(found):
                while low < high and data[low] & 0xC0 == 0x80:
                    low += 1
                while high > low and high < len(data) and data[high] & 0xC0 == 0x80:
                    high -= 1
                kept.append(data[end:low])
                end = high
            out.append(b"".join([*kept, data[end:]]).decode())
        return pd.Series(out)

    found = repeated_passages(documents.select(*_identified(), "text"))
    rows = documents.select(*_identified(), F.struct("*").alias("row")).join(found, ["place", "mark"], "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(rest(F.coalesce("row.text", F.lit("")), F.coalesce("spans", F.array().cast("array<struct<low:int,high:int>>"))))
    changed = rows.withColumn("row", F.col("row").withField("text", text))
    return changed.select(*(F.col("row").getField(name).alias(name) for name in documents.columns))


def removal_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of every document: how much goes, and a check sum of what stays."""
    return removal_digests(read_table(spark, data_dir, "documents"))
