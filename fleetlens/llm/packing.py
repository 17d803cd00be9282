"""Packing of documents into token windows next to lexically similar ones, which are brought together from the whole corpus."""

from __future__ import annotations

import functools
import itertools
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.chunk_table import ChunkTable, cut_texts
from fleetlens.llm.components import connected_components
from fleetlens.llm.pieces import read_vocabulary
from fleetlens.llm.text_blocks import TextBlock, byte_class, text_blocks
from fleetlens.sources.store import shared_dir
from fleetlens.sources.tables import read_table

WINDOW = 2048
#: Closes every document.
END_ID = 1
#: Bytes of text that are encoded at once. A worker keeps much of the memory that this takes.
BLOCK_BYTES = 1 << 19
#: Tokens that one index covers on average; a task builds one index after another.
SHARD_TOKENS = 1 << 22
#: Documents with a common rare term that are compared at once; more are first sorted by their other rare terms.
COMPARED = 256
#: Rarest terms of a document that its neighbours are looked up by, and the usual BM25 parameters.
QUERY_TERMS, K1, B = 12, 1.2, 0.75

_WHITE = byte_class(bytes([*range(9, 14), *range(28, 33)]))
_ALNUM = byte_class(bytes(c for c in range(128) if chr(c).isalnum()))
_PUNCTUATION = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def _token_cuts(data: np.ndarray) -> np.ndarray:
    """Places that no token reaches across: a space after a visible character, and ASCII punctuation after a letter or digit."""
    cuts = np.zeros(len(data), bool)
    if len(data) > 1:
        before = data[:-1]
        cuts[1:] = (data[1:] == 32) & ~_WHITE[before] | _PUNCTUATION[data[1:]] & _ALNUM[before]
        # white space outside ASCII takes two bytes after 0xC2 or three after 0xE1 to 0xE3
        cuts[2:] &= ~((data[1:-1] >= 0x80) & (data[:-2] == 0xC2))
        cuts[3:] &= ~((data[2:-1] >= 0x80) & (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    return cuts


class TextEncoder:
    """Token ids of texts, each distinct chunk between cuts encoded once per worker.

    Special tokens that a text spells out are read as such only with ``special_tokens``.
    """

    def __init__(self, vocabulary: bytes, special_tokens: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self._plain = Tokenizer.from_str(vocabulary.decode())
        self._whole = Tokenizer.from_str(vocabulary.decode()) if special_tokens else self._plain
        self._plain.encode_special_tokens = True
        self._special = [token.content.encode() for token in self._plain.get_added_tokens_decoder().values()] if special_tokens else []
        known = self._plain.get_vocab()
        self._bytes = np.zeros(max(known.values()) + 1, np.int64)
        self._bytes[list(known.values())] = [len(token) for token in known]  # a character stands for each byte
        self._table = ChunkTable(self._encode, (np.uint32,))

    def _encode(self, chunks: list[tuple[bytes, bool]]) -> tuple[list[np.ndarray]]:
        """Ids of each chunk. Chunks that may follow each other are encoded as one string and taken apart by their bytes."""
        data = b"".join(chunk for chunk, _ in chunks)
        ends = np.cumsum([len(chunk) for chunk, _ in chunks])
        starts = np.append(0, ends[:-1])
        heads = np.append(starts[~_token_cuts(np.frombuffer(data, np.uint8))[starts]], len(data)).tolist()
        strings = [data[a:b].decode() for a, b in zip(heads[:-1], heads[1:], strict=True)]
        ids = np.concatenate([np.array(row.ids, np.uint32) for row in self._plain.encode_batch_fast(strings, add_special_tokens=False)])
        to = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
        return ([ids[a:b] for a, b in zip([0, *to[:-1].tolist()], to.tolist(), strict=True)],)

    def texts(self, block: TextBlock) -> list[np.ndarray]:
        """The ids of each text of a block."""
        starts, ends, opens, first = cut_texts(_token_cuts(block.data), block.offsets)
        rows = self._table.rows_of(block.data, starts, ends, np.zeros(len(opens), bool))  # first, as it may empty the table
        ids, places = self._table.columns[0].take(rows)
        at = places[first].tolist()
        out = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        data = block.data.tobytes() if self._special else b""
        if any(token in data for token in self._special):
            for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)):
                if any(token in data[a:b] for token in self._special):
                    out[i] = np.array(self._whole.encode(data[a:b].decode(), add_special_tokens=False).ids, np.uint32)
        return out


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, special_tokens: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer."""
    return TextEncoder(vocabulary, special_tokens)


def rarity_of(df: np.ndarray, texts: int) -> np.ndarray:
    """Inverse document frequency of terms that stand in ``df`` of so many texts; 0 for those of a single text."""
    return np.where(df < 2, 0, np.log(1 + (texts - df + 0.5) / (df + 0.5)))


def _sum_of(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4"))


def _squeezed(ids: np.ndarray) -> bytes:
    """Token ids as compressed bytes, the lowest byte of every id first; Spark's shuffles hardly shrink plain ids."""
    return pa.compress(np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), ids.itemsize).T), codec="zstd", asbytes=True)


def _unsqueezed(data: bytes, n: int, dtype: type) -> np.ndarray:
    """The ``n`` token ids that :func:`_squeezed` packed."""
    size = np.dtype(dtype).itemsize
    plain = np.frombuffer(pa.decompress(data, decompressed_size=n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(plain.reshape(size, n).T).view(dtype).ravel()


class Neighbours:
    """BM25 index over the token ids of some texts.

    ``rarity`` holds the inverse document frequency of every token id in the corpus; without it, the texts are the corpus.
    """

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray | None = None) -> None:
        found = [np.unique(ids, return_counts=True) for ids in texts]
        self.terms = [terms for terms, _ in found]
        lengths = np.array([len(ids) for ids in texts], np.float64)
        owner = np.repeat(np.arange(len(texts)), [len(terms) for terms in self.terms])
        term, count = (np.concatenate([row[k] for row in found]).astype(np.int64) for k in (0, 1))
        df = np.bincount(term)
        self.rarity = rarity_of(df, len(texts)) if rarity is None else rarity
        order = np.argsort(term, kind="stable")
        self.first = np.concatenate(([0], np.cumsum(df)))
        self.owner = owner[order]
        weight = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
        self.weight = (self.rarity[term] * weight)[order]

    def like(self, text: int) -> np.ndarray:
        """Other texts that share rare terms with this one, best first."""
        terms = self.terms[text]
        rarity = self.rarity[terms]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-rarity, QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms.tolist()]
        scores = np.bincount(np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]))
        scores[text] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack(texts: list[np.ndarray], window: int = WINDOW, rarity: np.ndarray | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (text, start, length) that together hold every token once.

    Long texts first fill windows of their own. Each remaining text in turn, the longest first, opens a window, which
    its unused neighbours fill; the last one is cut, and its rest stays available. What is left at the end makes
    sequences whose lengths are powers of two.
    """
    start = [len(ids) // window * window for ids in texts]
    for text, whole in enumerate(start):
        for low in range(0, whole, window):
            yield [(text, low, window)]
    left = np.array([len(ids) - low for ids, low in zip(texts, start, strict=True)], np.int64)
    some = np.flatnonzero(left)
    if not len(some):
        return
    index = Neighbours([texts[i][start[i] :] for i in some.tolist()], rarity)
    left = left[some]
    seeds = np.argsort(-left, kind="stable").tolist()
    place = 0
    pieces: list[tuple[int, int, int]] = []
    room = window

    def take(text: int) -> None:
        nonlocal room
        size = min(room, int(left[text]))
        own = int(some[text])
        pieces.append((own, len(texts[own]) - int(left[text]), size))
        left[text] -= size
        room -= size

    while place < len(seeds):
        seed = seeds[place]
        if not left[seed]:
            place += 1
            continue
        take(seed)
        if room:
            near = index.like(seed)
            for text in near[left[near] > 0].tolist():
                take(text)
                if not room:
                    break
        if not room:
            yield pieces
            pieces, room = [], window
    # the last window isn't full: cut it where its length has a binary digit
    size = window - room
    while size:
        whole = 1 << (size.bit_length() - 1)
        part, need = [], whole
        while need:
            text, low, length = pieces.pop(0)
            part.append((text, low, min(length, need)))
            if length > need:
                pieces.insert(0, (text, low + need, length - need))
            need -= part[-1][2]
        yield part
        size -= whole


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and read back from a compressed table in the shared folder."""
    path = posixpath.join(shared_dir(rows.sparkSession), f"packing-{uuid.uuid4().hex}")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _encoded(documents: DataFrame, vocabulary: bytes, dtype: type, window: int, digests: bool, special_tokens: bool) -> DataFrame:
    """Token ids of every document: its whole windows, the rest behind them, and the distinct ids of the rest.

    With ``digests`` only a check sum is kept of each whole window, else its ids. Ids are compressed but for the distinct
    ones. ``node`` is a hash of the id and the text, so it doesn't depend on how the rows are stored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, special_tokens)
        with np.errstate(over="ignore"):
            for block in text_blocks(batches, limit=BLOCK_BYTES):
                texts = [np.append(ids, END_ID).astype(dtype) for ids in encoder.texts(block)]
                cuts = [len(text) // window * window for text in texts]
                whole = [[_sum_of(text[low : low + window]) if digests else _squeezed(text[low : low + window]) for low in range(0, cut, window)] for text, cut in zip(texts, cuts, strict=True)]
                rest = [text[cut:] for text, cut in zip(texts, cuts, strict=True)]
                columns = [
                    pa.array([len(text) for text in texts], pa.int64()), pa.array(whole, pa.list_(pa.int64() if digests else pa.binary())),
                    pa.array([_squeezed(text) for text in rest], pa.binary()), pa.array([np.unique(text).tobytes() for text in rest], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("node"), *columns], ["doc_id", "node", "n_tokens", "whole", "ids", "terms"])

    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    return rows.mapInArrow(task, f"doc_id bigint, node bigint, n_tokens bigint, whole array<{'bigint' if digests else 'binary'}>, ids binary, terms binary").transform(_written)


def _corpus_rarity(encoded: DataFrame, dtype: type, size: int) -> np.ndarray:
    """Inverse document frequency of each of ``size`` token ids over all documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), dtype), minlength=size)
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], ["term", "df"])

    # at most one row for each token of the vocabulary
    counts = encoded.select("terms").mapInArrow(task, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).collect()
    df = np.zeros(size, np.int64)
    df[[row.term for row in counts]] = [row.df for row in counts]
    return rarity_of(df, encoded.filter("length(terms) > 0").count())


def _likest(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of rare terms the other row that shares most of their weight, and that weight in thousandths."""
    terms, column = np.unique(rows, return_inverse=True)
    has = np.zeros((len(rows), len(terms)), np.float32)
    has[np.arange(len(rows))[:, None], column.reshape(rows.shape)] = 1
    has = has[:, has.sum(axis=0) > 1] * np.sqrt(weights[terms[has.sum(axis=0) > 1]]).astype(np.float32)
    shared = has @ has.T
    np.fill_diagonal(shared, -1)
    best = shared.argmax(axis=1)
    return best, np.rint(1000 * shared[np.arange(len(rows)), best]).astype(np.int64)


def _links(encoded: DataFrame, rarity: np.ndarray, dtype: type) -> DataFrame:
    """Link every document to the one in the whole corpus that is most like it by its rarest shared terms.

    A document is compared under each of its QUERY_TERMS rarest terms with others that have the term among theirs. Where
    those are many, they are sorted by all their rare terms and compared in runs, so that no term makes a large task.
    """
    order = np.argsort(-rarity, kind="stable")
    n = int((rarity > 0).sum())
    rank = np.full(len(rarity), n, np.int64)  # terms by falling rarity; n stands for none
    rank[order[:n]] = np.arange(n)
    weights = np.append(rarity[order[:n]], 0)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, out = [], []
            for node, terms in zip(batch.column("node").to_pylist(), batch.column("terms").to_pylist(), strict=True):
                own = rank[np.frombuffer(terms, dtype)]
                own = np.sort(np.partition(own, QUERY_TERMS)[:QUERY_TERMS] if len(own) > QUERY_TERMS else own)
                row = np.full(QUERY_TERMS, n, ">u4")
                row[: len(own)] = own
                data = row.tobytes()
                used = int((own < n).sum())
                nodes += [node] * used
                out += [data[4 * i : 4 * i + 4] + data for i in range(used)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(out, pa.binary())], ["node", "terms"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            rows = np.frombuffer(b"".join(batch.column("terms").to_pylist()), ">u4").reshape(len(nodes), QUERY_TERMS + 1).astype(np.int64)
            edges = [0, *(np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1).tolist(), len(rows)]
            found = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                for start in range(low, high, COMPARED):
                    own = slice(start, min(start + COMPARED, high))
                    if own.stop - start > 1:
                        best, shared = _likest(rows[own, 1:], weights)
                        found.append((nodes[own], nodes[own][best], shared))
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "shared"])

    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = encoded.select("node", "terms").mapInArrow(keys, "node bigint, terms binary").transform(_written)
    near = rows.repartitionByRange(parts, "terms", "node").sortWithinPartitions("terms", "node").mapInArrow(compare, "a bigint, b bigint, shared bigint")
    return near.filter("a != b").groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b")


def _shards(encoded: DataFrame, links: DataFrame, window: int) -> DataFrame:
    """The shard of every node: linked documents go to the same one, unless they would fill much of it."""
    groups = connected_components(links)
    sizes = encoded.filter(F.col("n_tokens") % window > 0).groupBy("node").agg(F.sum(F.col("n_tokens") % window).alias("n_tokens")).join(groups, "node", "left")
    placed = sizes.select("node", "n_tokens", F.coalesce("component", "node").alias("component")).transform(_written)
    shards = -(-(placed.agg(F.sum("n_tokens")).first()[0] or 1) // SHARD_TOKENS)
    most = SHARD_TOKENS // 8
    large = placed.groupBy("component").agg(F.ceil(F.sum("n_tokens") / most).alias("parts")).filter("parts > 1").transform(_written)
    part = F.coalesce(F.pmod("node", "parts"), F.lit(0))
    return placed.join(large, "component", "left").select("node", F.pmod(F.xxhash64("component", part), F.lit(shards)).alias("shard")).transform(_written)


def pack_documents(documents: DataFrame, vocabulary: bytes, digests: bool = False, window: int = WINDOW, special_tokens: bool = False) -> DataFrame:
    """Pack all documents, each closed by END_ID, into sequences of at most ``window`` tokens beside similar ones.

    One row per piece: doc_id, start (its document's tokens before it), length, ids (array of int; with ``digests``
    ids_crc32, their CRC-32 as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the
    sequence. Every token is in exactly one piece. Only the last few sequences of an index are shorter than ``window``;
    their lengths are powers of two. A NULL or empty text is its closing token. Repeated rows are packed one by one.

    Whole windows of a long document are sequences of their own. What is left of each document is linked to the most similar
    one of the whole corpus. Linked documents are brought into one shard of about SHARD_TOKENS tokens, where a BM25 index
    with the document frequencies of the corpus fills the windows.

    :param vocabulary: content of a byte-level tokenizer's JSON file, whose size doesn't depend on the data.
    :param special_tokens: whether a text that spells out a special token gets its id; else it is text like any other.
    """
    size = max(Tokenizer.from_str(vocabulary.decode()).get_vocab_size(), END_ID + 1)
    dtype = np.uint16 if size <= 1 << 16 else np.uint32
    encoded = _encoded(documents, vocabulary, dtype, window, digests, special_tokens)
    rarity = _corpus_rarity(encoded, dtype, size)
    shards = _shards(encoded, _links(encoded, rarity, dtype), window)
    names = ["doc_id", "start", "length", "ids_crc32" if digests else "ids", "doc_tokens", "sequence_id", "offset"]
    kind = pa.int64() if digests else pa.list_(pa.int32())

    def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [kind] + [pa.int64()] * 3
        while part := list(itertools.islice(rows, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part, strict=True), types, strict=True)], names)

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            sequences = itertools.count(-1 - (TaskContext.get().partitionId() << 36), -1)  # shards count upwards
            for batch in batches:
                for doc_id, n, whole in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "n_tokens", "whole")), strict=True):
                    for i, ids in enumerate(whole):
                        yield doc_id, i * window, window, ids if digests else _unsqueezed(ids, window, dtype).astype(np.int32), n, next(sequences), 0

        yield from batches_of(rows())

    def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(shard: int, held: list[tuple]) -> Iterator[tuple]:
            texts = [ids for *_, ids in held]
            for sequence, pieces in enumerate(pack(texts, window, rarity), shard << 36):
                offset = 0
                for text, start, length in pieces:
                    doc_id, n, _ = held[text]
                    ids = texts[text][start : start + length]
                    yield doc_id, n // window * window + start, length, _sum_of(ids) if digests else ids.astype(np.int32), n, sequence, offset
                    offset += length

        def rows() -> Iterator[tuple]:
            shard, held = -1, []
            for batch in batches:
                for own, doc_id, n, ids in zip(*(batch.column(name).to_pylist() for name in ("shard", "doc_id", "n_tokens", "ids")), strict=True):
                    if own != shard and held:
                        yield from packed(shard, held)
                        held = []
                    shard = own
                    held.append((doc_id, n, _unsqueezed(ids, n % window, dtype)))
            if held:
                yield from packed(shard, held)

        yield from batches_of(rows())

    schema = f"doc_id bigint, start bigint, length bigint, {'ids_crc32 bigint' if digests else 'ids array<int>'}, doc_tokens bigint, sequence_id bigint, offset bigint"
    long = encoded.filter(F.col("n_tokens") >= window).select("doc_id", "n_tokens", "whole")
    dealt = encoded.select("doc_id", "node", "n_tokens", "ids").join(shards, "node").repartition("shard").sortWithinPartitions("shard", "doc_id", "node")
    return long.mapInArrow(whole_windows, schema).union(dealt.select("shard", "doc_id", "n_tokens", "ids").mapInArrow(shared_windows, schema))


def packed_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document in packed training sequences, with check sums of their tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"), digests=True, special_tokens=True)
