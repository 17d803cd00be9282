"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates, links confirmed on full sets."""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.text_blocks import LOWER, SpanHash, TextBlock, map_blocks, mix
from fleetlens.sources.store import pinned
from fleetlens.sources.tables import read_table

SHINGLE_WORDS = 5
#: Unless told otherwise, two documents are linked if their shingle sets share at least so many hundredths of their union.
LEAST_PERCENT = 85
#: The hash range is cut into BINS bins; BANDS bands of ROWS bins each make the bucket keys.
BIN_BITS, BANDS, ROWS = 7, 25, 5
BINS = 1 << BIN_BITS
#: To how many documents of its bucket a document is compared when groups are searched for further links.
CENTRES = 4
#: How many 64-bit words the bitmap of a shingle set has.
BITMAP_WORDS = 16

#: For each bin, the order in which an empty one looks for a filled bin to borrow from.
_BORROW = np.random.default_rng(8).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
#: Which bins make a band.
_BAND_BINS = np.random.default_rng(88).permutation(BINS)[: BANDS * ROWS].reshape(BANDS, ROWS)


def shingle_sets(block: TextBlock, hashes: SpanHash) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has all of them as its one shingle."""
    starts, ends, first = block.words()
    sums = hashes.sums(hashes.spans(hashes.sums(LOWER[block.data]), starts, ends))
    windows = hashes.windows(sums, SHINGLE_WORDS)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            own = np.sort(windows[low : high - SHINGLE_WORDS + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            out.append(hashes.spans(sums, np.array([low]), np.array([high])) if high > low else np.zeros(0, np.uint64))
    return out


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the least hash of every bin; an empty bin borrows that of a filled one chosen by hashing."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
    at = np.searchsorted(shingles, edges)
    filled = np.append(at[1:], len(shingles)) > at
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    source[empty] = _BORROW[empty, filled[_BORROW[empty]].argmax(axis=1)]
    least = shingles[at[source]] ^ mix(source.astype(np.uint64))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys ^ least[_BAND_BINS[:, row]]) + np.uint64(row)
    return keys.view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set as a small bitmap: each shingle sets the bit that its hash falls on."""
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[shingles % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _may_be_alike(least_percent: int) -> Column:
    """False only where the bitmaps of a document and its centre prove that their sets are too different.

    A bit that only one of them has stands for at least one shingle that the other lacks.
    """

    def shared_at_most(size: str, own: str, other: str) -> Column:
        lacking = (F.bit_count(F.col(own)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(BITMAP_WORDS))
        return F.col(size) - functools.reduce(Column.__add__, lacking)

    shared = F.least(shared_at_most("n_shingles", "bits", "centre.bits"), shared_at_most("centre.n_shingles", "centre.bits", "bits"))
    return shared * 100 >= (F.col("n_shingles") + F.col("centre.n_shingles") - shared) * least_percent


def _alike(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = []
        for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = np.concatenate((a, b))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            ends.append(100 * shared >= least_percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("group_a"), batch.column("group_b")], ["a", "b"]).filter(pa.array(ends, pa.bool_()))


def _links(members: DataFrame, centres: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Links between the groups of each bucket's members and the group of its centre, where both whole sets are similar enough.

    ``members`` and the field ``centre`` have doc_id, n_shingles and group. If they have ``bits``, the sets' bitmaps, whole sets
    are read only for pairs that these leave open.
    """
    sizes = _may_be_alike(least_percent) if "bits" in members.columns else F.least("n_shingles", "centre.n_shingles") * 100 >= F.greatest("n_shingles", "centre.n_shingles") * least_percent
    pairs = members.join(centres, "bucket").filter(sizes).filter("group != centre.group")  # sets of such different sizes can't be similar enough
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"), F.col("group").alias("group_a"), F.col("centre.group").alias("group_b")).distinct().transform(pinned)
    one, other = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    return pairs.join(one, "a").join(other, "b").select("group_a", "group_b", "one", "other").mapInArrow(lambda batches: _alike(batches, least_percent), "a bigint, b bigint")


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [bitmap(np.frombuffer(shingles.as_buffer(), np.uint64)) for shingles in batch.column("shingles")]
        sizes = pa.array([len(shingles.as_buffer()) // 8 for shingles in batch.column("shingles")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "bits"])


def _fresh_keys(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Bucket keys of whole shingle sets under another hash: one for each band, and one for each two neighbouring bands."""
    with np.errstate(over="ignore"):
        for batch in batches:
            out, sizes = [], []
            for shingles in batch.column("shingles"):
                sizes.append(len(shingles.as_buffer()) // 8)
                keys = bucket_keys(np.sort(mix(np.frombuffer(shingles.as_buffer(), np.uint64) ^ mix(np.full(1, seed, np.uint64)))))
                out.append(np.concatenate((keys, mix(keys.view(np.uint64) + mix(np.roll(keys, 1).view(np.uint64))).view(np.int64))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), batch.column("group"), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "group", "buckets"])


def _moved(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    """``rows`` with each group replaced by the component that it belongs to, if any."""
    if components is None:
        return rows
    found = components.select(F.col("node").alias("group"), "component")
    return rows.join(found, "group", "left").withColumn("group", F.coalesce("component", "group")).select(rows.columns)


def _uncompared(keys: DataFrame, centres: int) -> DataFrame:
    """Documents that share a bucket with one of another group to which they may not have been compared.

    Each bucket's members have been compared to so many of them, so a bucket with one member more holds no such pair.
    """
    mixed = keys.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count(F.lit(1)).alias("members"))
    found = keys.join(mixed.filter(f"least != most AND members > {centres + 1}").select("bucket"), "bucket", "left_semi")
    return found.groupBy("doc_id").agg(F.min("n_shingles").alias("n_shingles"), F.min("group").alias("group"))


def _joined_groups(shared: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame | None:
    """Which groups of documents belong together after all, as ``node`` and ``component``; None if no groups do.

    A centre may be unlike two members that are like each other. So wherever a bucket leaves documents of several groups
    uncompared, they are searched again with several other centres, under fresh keys of one band and longer ones of two. The keys of
    each round come from another hash of the sets, so what one round misses the next one finds as if it were new. A round
    takes only the documents that the one before left uncompared. The search ends once a round links nothing more.
    """
    rest = _uncompared(shared.select("doc_id", "n_shingles", "group", F.explode("buckets").alias("bucket")), 1)
    open_ = rest.join(sets.select("doc_id", "shingles"), "doc_id").transform(pinned)
    bitmaps = open_.mapInArrow(_bitmaps, "doc_id bigint, n_shingles bigint, bits array<bigint>").distinct().transform(pinned)
    links = joined = None
    for round_ in itertools.count(1):
        fresh = open_.mapInArrow(functools.partial(_fresh_keys, seed=round_), "doc_id bigint, n_shingles bigint, group bigint, buckets array<bigint>")
        keys = _moved(fresh, joined).transform(pinned).select("doc_id", "n_shingles", "group", F.posexplode("buckets").alias("band", "bucket"))
        mixed = keys.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least != most").select("bucket")
        keys = keys.join(mixed, "bucket", "left_semi").join(bitmaps, ["doc_id", "n_shingles"]).transform(pinned)
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id", "bucket"), "doc_id"))
        chosen = keys.withColumn("place", place).filter(F.col("place") <= CENTRES)
        centres = chosen.select("bucket", F.struct("doc_id", "n_shingles", "group", "bits").alias("centre")).transform(pinned)
        new = _links(keys, centres, open_, least_percent).distinct().transform(pinned)
        if new.isEmpty():
            return joined
        links = new if links is None else links.union(new)
        joined = connected_components(links)
        # documents with the same key of two bands also share those of each, so these show all that is left
        bands = keys.filter(F.col("band") < BANDS).select("doc_id", "n_shingles", "group", "bucket")
        open_ = open_.join(_uncompared(_moved(bands, joined), CENTRES).select("doc_id"), "doc_id", "left_semi").transform(pinned)


def near_duplicates(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of five-word shingles.

    Returns per row: doc_id, n_shingles, component_id (the least doc_id reachable, its own without links) and kept
    (whether it is that document). Words are separated by ASCII white space and compared with A-Z as a-z. A NULL text
    or one without words has no shingles and no links. A NULL doc_id is in no group and kept; rows that repeat an id
    are in one group if their texts are linked to anything.

    Documents with equal sets are first folded into one. Each bucket then links its members only to its most connected
    one, which shares the most buckets with others, so that pairs grow with the members, not with their square. Where that
    leaves several groups in a bucket, :func:`_joined_groups` looks for links between them.

    :param least_percent: hundredths of their union that two linked sets share at least.
    """
    hashes = SpanHash(seed=8)

    def sketch(block: TextBlock) -> dict:
        sets = shingle_sets(block, hashes)
        return {
            "doc_id": block.rows.column("doc_id"),
            "n_shingles": [len(x) for x in sets],
            "set_key": [hashlib.blake2b(x, digest_size=12).digest() for x in sets],
            "buckets": [bucket_keys(x) if len(x) else None for x in sets],
        }

    def sets_of(block: TextBlock) -> dict:
        sets = shingle_sets(block, hashes)
        keys = [hashlib.blake2b(x, digest_size=12).digest() for x in sets]
        return {"doc_id": block.rows.column("doc_id"), "set_key": keys, "shingles": [x.tobytes() for x in sets]}

    texts = documents.select("doc_id", "text")
    sketches = map_blocks(texts, sketch, "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>").transform(pinned)
    # equal sets have equal sizes and buckets
    same = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
    heads = same.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")).transform(pinned)

    # pinned sides of joins let Spark split a bucket that many documents share
    keys = heads.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    full = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").transform(pinned)
    shared = keys.join(full, "bucket").groupBy("doc_id", "n_shingles").agg(F.sum("members").alias("reach"), F.collect_list("bucket").alias("buckets"))
    shared = shared.withColumn("group", F.col("doc_id")).transform(pinned)
    members = shared.select("doc_id", "n_shingles", "group", "reach", F.explode("buckets").alias("bucket"))
    centre = F.max(F.struct("reach", (-F.col("doc_id")).alias("last"), "doc_id", "n_shingles", "group")).alias("centre")
    centres = members.groupBy("bucket").agg(centre).transform(pinned)
    # an id with several texts has several sets, and is linked by any of them
    sets = map_blocks(texts.join(shared, "doc_id", "left_semi"), sets_of, "doc_id bigint, set_key binary, shingles binary").dropDuplicates(["doc_id", "set_key"]).transform(pinned)
    linked = connected_components(_links(members, centres, sets, least_percent))
    joined = _joined_groups(_moved(shared, linked), sets, least_percent)
    found = _moved(_moved(heads.select("set_key", F.col("doc_id").alias("group")), linked), joined).withColumnRenamed("group", "component")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(found, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it stands for its group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
