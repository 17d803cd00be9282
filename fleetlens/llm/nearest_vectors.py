"""Approximate nearest neighbours: balanced posting lists whose centroids are searched through a graph in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.store import pinned
from fleetlens.sources.tables import read_table

#: Neighbours that are returned for each query.
NEAREST = 10
#: About so many vectors lay out the lists; all vectors are put into them.
SAMPLE = 1 << 15
#: Vectors in a list on average, unless that leaves fewer than LEAST_SAMPLED sampled ones for each list.
LIST_SIZE, LEAST_SAMPLED = 256, 8
#: A vector goes to its nearest list and to others whose centroid is at most STRETCH times as far, COPIES lists at most.
STRETCH, COPIES = 1.1, 4
#: How far queries look is set so that TRIALS sampled ones find this share of their true nearest neighbours.
RECALL, TRIALS = 0.97, 128
#: Vectors that one group compares with its queries; a longer list is cut into parts, and queries go to each.
PART = 1 << 14
#: Centroids that each centroid is joined to, that are followed in one step of a search, and vectors looked up at once.
DEGREE, FOLLOWED, AT_ONCE = 16, 8, 1024


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of ``lists`` parts of about equal size, from cutting the vectors again and again in their main direction.

    Dense regions get as many more centroids as they hold more vectors. Neighbouring parts follow each other.
    """
    parts, out = [(vectors, lists)], []
    while parts:
        own, n = parts.pop()
        if n <= 1:
            out.append(own.mean(axis=0))
            continue
        centred = own - own.mean(axis=0)
        direction = centred[np.argmax((centred * centred).sum(axis=1))]
        for _ in range(4):  # power iteration towards the direction of greatest spread
            direction = centred.T @ (centred @ direction)
            direction /= max(np.linalg.norm(direction), 1e-30)
        cut = len(own) * (n // 2) // n
        order = np.argpartition(centred @ direction, cut)
        parts += [(own[order[cut:]], n - n // 2), (own[order[:cut]], n // 2)]
    return np.array(out, np.float32)


def refined(centroids: np.ndarray, vectors: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Each centroid moved to the mean of the vectors it is nearest to; few rounds keep the lists balanced."""
    for _ in range(rounds):
        squares = (centroids * centroids).sum(axis=1)
        own = np.concatenate([(squares - 2 * vectors[low : low + AT_ONCE] @ centroids.T).argmin(axis=1) for low in range(0, len(vectors), AT_ONCE)])
        order = np.argsort(own, kind="stable")
        lists, starts = np.unique(own[order], return_index=True)
        centroids = centroids.copy()
        centroids[lists] = np.add.reduceat(vectors[order], starts) / np.diff(np.append(starts, len(own)))[:, None]
    return centroids


class CentroidGraph:
    """Centroids, each joined to its nearest ones, and a best-first search along these links."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.squares = (centroids * centroids).sum(axis=1)
        degree = min(DEGREE, len(centroids) - 1)
        near = [self.distances(centroids[low : low + AT_ONCE]) for low in range(0, len(centroids), AT_ONCE)]
        self.links = np.concatenate([np.argpartition(rows, degree, axis=1)[:, : degree + 1] for rows in near])
        self.entries = np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5) // 2))

    def distances(self, vectors: np.ndarray, to: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Squared distances from each vector to the given centroids."""
        return np.maximum((vectors * vectors).sum(axis=1)[:, None] + self.squares[to] - 2 * vectors @ self.centroids[to].T, 0)

    def nearest(self, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``n`` nearest centroids of each vector, nearest first, and their distances; infinite where fewer are found."""
        n = min(n, len(self.centroids))
        width = max(n, 2 * FOLLOWED)  # centroids that are kept while searching
        rows = np.arange(len(vectors))[:, None]
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        away = self.distances(vectors, self.entries)
        met = np.full((len(vectors), len(self.centroids)), -1, np.int32)
        met[:, self.entries] = 0
        followed = np.zeros(found.shape, bool)
        squares = (vectors * vectors).sum(axis=1)[:, None, None]
        while True:
            if found.shape[1] > width:
                kept = np.argpartition(away, width - 1, axis=1)[:, :width]
                found, away, followed = found[rows, kept], away[rows, kept], followed[rows, kept]
            open_ = np.where(followed, np.inf, away)
            if not np.isfinite(open_).any():
                break
            best = np.argpartition(open_, FOLLOWED - 1, axis=1)[:, :FOLLOWED] if open_.shape[1] > FOLLOWED else np.tile(np.arange(open_.shape[1]), (len(vectors), 1))
            followed[rows, best] = True
            ahead = self.links[found[rows, best]]
            new = (squares + self.squares[ahead] - 2 * np.einsum("ijkl,il->ijk", self.centroids[ahead], vectors)).reshape(len(vectors), -1)
            ahead = ahead.reshape(len(vectors), -1)
            seen = met[rows, ahead] >= 0
            numbers = np.arange(ahead.shape[1], dtype=np.int32)
            met[rows, ahead] = numbers
            new = np.where(seen | (met[rows, ahead] != numbers), np.inf, np.maximum(new, 0))  # the same one may be met twice in a step
            found, away, followed = np.concatenate((found, ahead), axis=1), np.concatenate((away, new), axis=1), np.concatenate((followed, np.isinf(new)), axis=1)
        order = np.argsort(away, axis=1, kind="stable")[:, :n]
        return found[rows, order], np.sqrt(away[rows, order])

    def lists_of(self, vectors: np.ndarray, ratio: float, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The lists of each vector, as pairs of vector and list: those at most ``ratio`` times as far as the nearest.

        Each vector gets at least ``least`` and at most ``most`` lists.
        """
        own, lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low in range(0, len(vectors), AT_ONCE):
            found, away = self.nearest(vectors[low : low + AT_ONCE], most)
            near = (away <= away[:, :1] * ratio + 1e-6) | (np.arange(found.shape[1]) < least)
            row, column = np.nonzero(near & np.isfinite(away))
            own.append(low + row)
            lists.append(found[row, column])
        return np.concatenate(own), np.concatenate(lists)


def closest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` vectors nearest to each query without its own: places of queries and vectors, and exact distances.

    Equal distances go by id. A fast estimate finds all vectors that may belong to them; their distances are then computed
    from the differences.
    """
    away = (queries * queries).sum(axis=1)[:, None] + (vectors * vectors).sum(axis=1) - 2 * queries @ vectors.T
    scale = (queries * queries).sum(axis=1)[:, None] + (vectors * vectors).sum(axis=1).max(initial=0)
    away[query_ids[:, None] == ids] = np.inf
    limit = np.partition(away, n - 1, axis=1)[:, n - 1 : n] if len(vectors) > n else np.full((len(queries), 1), np.inf)
    query, vector = np.nonzero((away <= limit + 1e-9 * scale) & np.isfinite(away))
    exact = np.sqrt(((queries[query] - vectors[vector]) ** 2).sum(axis=1))
    order = np.lexsort((ids[vector], exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < n
    return query[kept], vector[kept], exact[kept]


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The vectors of a batch as rows of doubles."""
    column = batch.column("embedding")
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), len(flat) // max(1, len(batch)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose id and vector are complete: no missing or infinite component, and not all zero."""
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # not a number is greater than infinity
    whole = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & whole)


def _best(found: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= n)


def true_neighbours(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, n: int) -> DataFrame:
    """The nearest vectors of a few queries, from comparing them with all: query_id, vec_id, score, embedding and rank."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                query, vector, away = closest(_matrix(batch), batch.column("vec_id").to_numpy(), queries, query_ids, n)
                columns = [pa.array(query_ids[query]), batch.column("vec_id").take(pa.array(vector)), pa.array(away), batch.column("embedding").take(pa.array(vector))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return _best(vectors.mapInArrow(task, f"query_id bigint, vec_id bigint, score double, embedding {kind}"), n)


def reach_of(graph: CentroidGraph, queries: np.ndarray, neighbours: np.ndarray, recall: float = RECALL) -> tuple[float, int]:
    """How far queries must look to find that share of their neighbours: times the distance of the nearest list, and lists.

    Row i of ``neighbours`` belongs to row i of ``queries``.
    """
    if not len(queries):
        return 1.0, 1
    away = np.sqrt(graph.distances(queries))
    ranks = np.argsort(np.argsort(away, axis=1), axis=1)
    own, lists = graph.lists_of(neighbours, STRETCH, COPIES)
    starts = np.searchsorted(own, np.arange(len(queries)))
    rank = np.minimum.reduceat(ranks[own, lists], starts)
    ratio = np.minimum.reduceat(away[own, lists] / np.maximum(away.min(axis=1)[own], 1e-12), starts)
    # each limit may lose half of what may be lost
    return float(np.quantile(ratio, (1 + recall) / 2)), int(np.quantile(rank, (1 + recall) / 2)) + 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, n: int = NEAREST) -> DataFrame:
    """About the ``n`` nearest vectors of each query by Euclidean distance: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding; a vector isn't its own neighbour (by id). Scores are exact distances of the
    original vectors, and equal ones go by vec_id. Missing and zero vectors, those with missing or infinite components, and
    those of another length than most take no part. A query gets all other vectors if there are no more than ``n``.

    The centroids of the lists are fitted on about SAMPLE vectors; every vector is in at least one list. How many lists
    queries read follows from TRIALS sampled ones, whose true neighbours are known. Of equal vectors, only the n + 1 with
    the least ids are compared, as no more can be in a result.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if size is None:
        return empty
    same = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    distinct = usable.filter(F.size("embedding") == size[0]).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= n + 1).drop("copy").transform(pinned)
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, SAMPLE / total) * (1 << 30))
    sample = distinct.filter(chosen).orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").toArrow()  # about SAMPLE rows
    if not len(sample):
        sample = distinct.limit(1).toArrow()
    rows, ids = _matrix(sample), sample.column("vec_id").to_numpy()
    laid = rows.astype(np.float32)
    graph = CentroidGraph(refined(balanced_centroids(laid, max(1, min(total // LIST_SIZE, len(laid) // LEAST_SAMPLED))), laid))

    known = true_neighbours(distinct, ids[:TRIALS], rows[:TRIALS], n).toArrow()
    row_of = {own: i for i, own in enumerate(ids[:TRIALS].tolist())}
    ratio, most = reach_of(graph, laid[[row_of[i] for i in known.column("query_id").to_pylist()]], _matrix(known).astype(np.float32))
    sizes = np.bincount(graph.lists_of(laid, STRETCH, COPIES)[1], minlength=len(graph.centroids)) * total / len(laid)
    parts = np.maximum(1, np.ceil(sizes / PART)).astype(np.int64)
    least = 1 + int(np.searchsorted(np.cumsum(np.sort(sizes)) / COPIES, 2 * (n + 1)))  # so many lists hold enough vectors
    most = max(most, least)

    def spread(asks: bool):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, len(batch), AT_ONCE):
                    rows = batch.slice(low, AT_ONCE)
                    own, lists = graph.lists_of(_matrix(rows).astype(np.float32), *((ratio, most, least) if asks else (STRETCH, COPIES)))
                    if asks:  # to every part of a list
                        copies = parts[lists]
                        part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                        own, lists = np.repeat(own, copies), np.repeat(lists, copies)
                    else:
                        part = rows.column("vec_id").to_numpy()[own] % parts[lists]
                    taken = rows.take(pa.array(own))
                    columns = [pa.array(lists * (1 << 32) + part), pa.array(np.full(len(own), asks)), taken.column("vec_id"), taken.column("embedding")]
                    yield pa.RecordBatch.from_arrays(columns, ["place", "asks", "vec_id", "embedding"])

        return task

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by place, the vectors of a list before the queries, which pass by in batches."""
        place, held, against = None, [], None
        for batch in batches:
            places, asks = batch.column("place").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((places[1:] != places[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(batch)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                rows = batch.slice(low, high - low)
                if places[low] != place:
                    place, held, against = places[low], [], None
                if not asks[low]:
                    held.append(rows.select(["vec_id", "embedding"]))
                elif held:
                    if against is None:
                        table = pa.Table.from_batches(held)
                        against = _matrix(table), table.column("vec_id").to_numpy()
                    for start in range(0, len(rows), 256):
                        some = rows.slice(start, 256)
                        query_ids = some.column("vec_id").to_numpy()
                        query, vector, away = closest(*against, _matrix(some), query_ids, n)
                        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(against[1][vector]), pa.array(away)], ["query_id", "vec_id", "score"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"place bigint, asks boolean, vec_id bigint, embedding {kind}"
    asked = usable_vectors(queries).filter(F.size("embedding") == size[0]).withColumn("embedding", F.col("embedding").cast(kind))
    dealt = distinct.mapInArrow(spread(False), schema).union(asked.mapInArrow(spread(True), schema))
    found = dealt.repartition("place").sortWithinPartitions("place", "asks").mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
    return _best(found, n).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every hundredth embedding, to audit how well close items match."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
