"""Exact ranked search: a sparse ball tree skips documents that can't rank, whole-number scores decide about the others."""

from __future__ import annotations

import functools
import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.text_blocks import LOWER, SpanHash, byte_class, text_blocks
from fleetlens.sources.store import pinned
from fleetlens.sources.tables import read_table

#: Documents that are returned for each item.
TOP = 50
#: Items that are searched for at once; more are searched in several passes.
ITEMS_AT_ONCE = 1024
#: Documents in a leaf of a tree, and cells (documents times terms of the items) in a whole tree.
LEAF, CELLS = 32, 1 << 23

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = byte_class(bytes(c for c in range(128) if not chr(c).isalnum()))
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: str | None) -> set[bytes]:
    """Distinct terms of a text as UTF-8, with A-Z lower-cased."""
    return set(_TERM.findall((text or "").encode().lower()))


def term_weights(df: np.ndarray, texts: int) -> np.ndarray:
    """Weight of terms that stand in ``df`` of so many texts: the rarer, the greater."""
    return np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


def term_shares(counts: np.ndarray, lengths: np.ndarray, texts: int, terms: int) -> np.ndarray:
    """What a term adds to a score for each unit of weight, by its count in a text of so many terms (BM25's saturation)."""
    m = 50 + (50 * lengths * texts) // max(terms, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 20 * m)


class BallTree:
    """Rows of whole numbers, halved between two distant ones again and again until about LEAF are left in each part.

    Each part has a centre, the radius of the ball around it that holds all rows, and its reach along each column. Columns
    are stretched by the square roots of their weights: bounds are sharpest where rows and weights have a like share in that.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray) -> None:
        self.stretch = np.sqrt(weights)
        n, columns = rows.shape
        row, column = np.nonzero(rows)
        value = rows[row, column] * self.stretch[column]
        squares = np.bincount(row, value * value, minlength=n)
        along = lambda directions, part: np.bincount(row, value * directions[part[row], column], minlength=n)
        self.order = np.arange(n)
        edges = np.array([0, n])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # centres and radii of the parts
        while True:
            part = np.empty(n, np.int64)
            part[self.order] = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            centres = np.bincount(part[row] * columns + column, value, minlength=(len(edges) - 1) * columns).reshape(-1, columns) / np.diff(edges)[:, None]
            sizes = squares + (centres * centres).sum(axis=1)[part]
            away = np.maximum(sizes - 2 * along(centres, part), 0) + 1e-9 * sizes  # rounded up
            self.levels.append((centres, np.sqrt(np.maximum.reduceat(away[self.order], edges[:-1]))))
            if n <= LEAF * (len(edges) - 1):
                break
            parts = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
            one = np.array([self.order[low + away[self.order[low:high]].argmax()] for low, high in parts])
            away = squares - 2 * along(rows[one] * self.stretch, part)
            other = np.array([self.order[low + away[self.order[low:high]].argmax()] for low, high in parts])
            self.order = np.lexsort((along((rows[one] - rows[other]) * self.stretch, part), part))
            edges = np.unique(np.concatenate((edges, (edges[:-1] + edges[1:] + 1) // 2)))
        self.edges, self.rows = edges, rows[self.order]
        most = np.maximum.reduceat(self.rows, edges[:-1]) * self.stretch
        self.reaches = []
        for centres, _ in reversed(self.levels):
            self.reaches.insert(0, np.maximum(most - centres, centres) ** 2)
            most = np.maximum(most[::2], most[1::2]) if len(most) > 1 else most

    def bounds(self, items: list[np.ndarray]) -> list[np.ndarray]:
        """For each level: the most that a row of each part can score for each item, never too little.

        A row's score is at most that of the centre plus the length of the item's weights times the radius. Only the item's
        own columns count, so the radius is no longer than the reach along those.
        """
        has = np.zeros((len(self.stretch), len(items)))
        for i, columns in enumerate(items):
            has[columns, i] = 1
        weights = has * self.stretch[:, None]
        length = np.sqrt((weights * weights).sum(axis=0))
        out = []
        for (centres, radii), reaches in zip(self.levels, self.reaches, strict=True):
            radius = np.minimum(radii[:, None], np.sqrt(reaches @ has))
            out.append((centres @ weights + length * radius) * (1 + 1e-9) + 1)
        return out


class Ranking:
    """The best documents for one item so far."""

    def __init__(self, size: int) -> None:
        self.size, self.least = size, 1  # the least score that can still rank
        self.scores, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, doc_ids = np.append(self.scores, scores[good]), np.append(self.doc_ids, doc_ids[good])
            best = np.lexsort((doc_ids, -scores))[: self.size]
            self.scores, self.doc_ids = scores[best], doc_ids[best]
            if len(best) == self.size:
                self.least = int(self.scores[-1])


def search(rows: np.ndarray, doc_ids: np.ndarray, items: list[np.ndarray], weights: np.ndarray, rankings: list[Ranking]) -> int:
    """Rank some documents for all items, best parts first; returns how many leaves had to be scored.

    :param rows: share of each term (column) in each document.
    :param items: columns of each item's terms.
    """
    tree = BallTree(rows, weights)
    doc_ids = doc_ids[tree.order]
    bounds = [np.ascontiguousarray(level.T).tolist() for level in tree.bounds(items)]
    edges, last, scored = tree.edges.tolist(), len(bounds) - 1, 0
    for i, (columns, ranking) in enumerate(zip(items, rankings, strict=True)):
        own = weights[columns]
        parts = [(-bounds[0][i][0], 0, 0)]
        while parts and -parts[0][0] >= ranking.least:
            _, level, part = heapq.heappop(parts)
            if level == last:
                low, high = edges[part], edges[part + 1]
                ranking.add(tree.rows[low:high, columns] @ own, doc_ids[low:high])
                scored += 1
            else:
                for child in (2 * part, 2 * part + 1):
                    if (most := bounds[level + 1][i][child]) >= ranking.least:
                        heapq.heappush(parts, (-most, level + 1, child))
    return scored


def _counted(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Number of terms of every document, and which of the vocabulary's it has how often."""
    hashes = SpanHash(seed=11)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            ends = np.cumsum([len(term) for term in vocabulary])
            known = hashes.spans(hashes.sums(np.frombuffer(b"".join(vocabulary), np.uint8)), np.append(0, ends[:-1]), ends)
            order = np.argsort(known)
            known = known[order]
            for block in text_blocks(batches):
                starts, ends, first = block.words(SEPARATORS)
                found = hashes.spans(hashes.sums(LOWER[block.data]), starts, ends)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                own = np.flatnonzero(known[place] == found)
                text = np.searchsorted(first, own, "right") - 1
                pairs, counts = np.unique(text * len(known) + order[place[own]], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % len(known), counts)]
                yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(task, "doc_id bigint, n bigint, terms array<int>, counts array<int>").transform(pinned)


def _ranked(documents: DataFrame, asked: dict[int | None, set[bytes]], top: int) -> DataFrame:
    """The ``top`` best documents for each item of a block."""
    vocabulary = sorted(set().union(*asked.values()))
    column = {term: i for i, term in enumerate(vocabulary)}
    item_ids = list(asked)
    items = [np.array(sorted(column[term] for term in terms), np.int64) for terms in asked.values()]
    counted = _counted(documents, vocabulary)
    texts, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        df[term] = n
    weights = term_weights(df, texts)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(top) for _ in items]
        size = max(LEAF, CELLS // len(weights))
        held: list[pa.RecordBatch] = []

        def look(batch: pa.Table) -> None:
            own, counts = batch.column("terms").combine_chunks(), batch.column("counts").combine_chunks()
            row = own.value_parent_indices().to_numpy()
            shares = term_shares(counts.flatten().to_numpy().astype(np.int64), batch.column("n").to_numpy()[row], texts, terms)
            rows = np.zeros((len(batch), len(weights)), np.int32)
            rows[row, own.flatten().to_numpy()] = shares
            search(rows, batch.column("doc_id").to_numpy(), items, weights, rankings)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                table = pa.Table.from_batches(held)
                whole = len(table) // size * size
                for low in range(0, whole, size):
                    look(table.slice(low, size))
                held = table.slice(whole).to_batches()
        if sum(map(len, held)):
            look(pa.Table.from_batches(held))
        owner = np.repeat(np.arange(len(items)), [len(ranking.scores) for ranking in rankings])
        columns = [np.concatenate([getattr(ranking, name) for ranking in rankings]) for name in ("doc_ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array([item_ids[i] for i in owner], pa.int64()), *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    found = counted.filter("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(task, "item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of a corpus with the highest scores for each item: item_id, rank (from 1), doc_id and score.

    ``documents`` has doc_id and text, ``items`` item_id and text. A score is a whole number and grows with the item's
    terms that a document has, their rarity in the corpus and their frequency in the document, as in BM25. Only scores
    above 0 rank; equal ones go by doc_id. The result is exact: what the tree skips can't rank.

    Missing and empty texts have no terms, so they neither find nor are found; documents without a doc_id count in the
    statistics only. Repeated documents rank one by one. Items of the same id are one item with the terms of all of them.
    The items are searched for in blocks of ITEMS_AT_ONCE, each in one pass over the documents.
    """
    blocks: list[dict[int | None, set[bytes]]] = []
    for item_id, text in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if found := terms_of(text):
            if not blocks or len(blocks[-1]) == ITEMS_AT_ONCE and item_id not in blocks[-1]:
                blocks.append({})
            blocks[-1].setdefault(item_id, set()).update(found)
    if not blocks:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return functools.reduce(DataFrame.union, [_ranked(documents, block, top) for block in blocks])


def benchmark_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find leaked test passages in training data."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
