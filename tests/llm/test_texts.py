"""Operators that work on one text at a time, against plain Python readings of the same rules."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import licences, packing, pieces, repetition, syncmers
from fleetlens.llm.text_blocks import text_blocks
from tests.llm.conftest import invented

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts(documents, rows):
    got = {r.doc_id: r for r in repetition.repetition_rules(documents).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = SPACED.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert got[rows[0][0]].kept
    assert not got[rows[14][0]].kept


def test_pieces_equal_the_library(documents, rows):
    model = pieces.read_vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in pieces.encode_texts(documents, model).collect()}
    sums = {r.doc_id: r for r in pieces.encode_texts(documents, model, digests=True).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (got[doc_id].ids, got[doc_id].decoded, got[doc_id].n_tokens) == (ids, library.decode(ids), len(ids))
        assert sums[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert sums[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_packing_holds_every_token_once(documents, rows):
    vocabulary = packing.read_vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in packing.pack_documents(documents, vocabulary, digests=True).collect()}
    for row in packing.pack_documents(documents, vocabulary).collect():
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
        assert sums[row.doc_id, row.start] == zlib.crc32(np.array(row.ids, "<u4"))
    for doc_id, text, *_ in rows:
        own = sorted(by_document[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum((r.ids for r in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        size = sum(r.length for r in own)
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert size == packing.WINDOW or size & (size - 1) == 0 and size < packing.WINDOW


def test_special_tokens_are_read_as_the_library_does(spark):
    """Made-up texts that spell out a special token, whole or broken."""
    texts = ["<|endoftext|>", "one <|endoftext|>two, three", "<|endoftext |> <|endof text|>", "plain, text", "a" * 3000 + "<|endoftext|>", " ".join("abcdefghijklmnopqrstuvwxyz" * 4)[:125]]  # the last fills one window
    vocabulary = packing.read_vocabulary("byte_bpe_50k.json")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for special in (True, False):
        tokenizer = Tokenizer.from_str(vocabulary.decode())
        tokenizer.encode_special_tokens = not special
        packed = packing.pack_documents(documents, vocabulary, window=64, special_tokens=special).orderBy("doc_id", "start").collect()
        for i, text in enumerate(texts):
            assert sum((r.ids for r in packed if r.doc_id == i), []) == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_windows_are_filled_with_similar_texts():
    random = np.random.default_rng(3)
    topics = [random.integers(1000 * k, 1000 * k + 300, (6, 100)).astype(np.uint32) for k in range(5)]
    texts = [text for k in range(6) for text in (topic[k] for topic in topics)]
    full = [pieces_ for pieces_ in packing.pack(texts, 300) if len(pieces_) == 3 and sum(p[2] for p in pieces_) == 300]
    assert full
    assert all(len({text % 5 for text, _, _ in pieces_}) == 1 for pieces_ in full[:5])


def test_similar_texts_meet_wherever_they_are_stored(spark, monkeypatch):
    """Made-up pairs with rare words of their own, whose halves lie in different partitions, share windows."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    rows = [(i + 100 * half, f"{invented(i, 60)} {invented(500 + i + 100 * half, 20)}") for half in (0, 1) for i in range(40)]
    vocabulary = packing.read_vocabulary("byte_bpe_50k.json")
    found = []
    for parts in (2, 5):
        documents = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id bigint, text string")
        found.append({(r.doc_id, r.start): (r.sequence_id, r.offset) for r in packing.pack_documents(documents, vocabulary, window=1024).collect()})
    assert found[0] == found[1]
    shard = {doc_id: sequence >> 36 for (doc_id, _), (sequence, _) in found[0].items()}
    assert len({*shard.values()}) > 2
    assert sum(shard[i] == shard[i + 100] for i in range(40)) >= 36


def test_licence_places(documents, rows):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    got = {r.doc_id: r for r in licences.scan_licences(documents).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))
        found = [(i, label) for label, phrase in licences.BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row = got[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == (min(found, default=(None,))[0], max(found, default=(None,))[0])
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        assert 0 <= row.score <= 1
    assert got[rows[-2][0]].labels == "cc-by,cc-by-nc,reserved"
    assert got[rows[-1][0]].labels == "cc-by,gpl,gpl-3.0"


def test_fingerprints(documents, rows):
    prints = documents.select("doc_id", syncmers.fingerprint_of(F.col("text")).alias("own"))
    pairs = prints.crossJoin(prints.select(F.col("doc_id").alias("other_id"), F.col("own").alias("other")))
    near = {(r.doc_id, r.other_id): r.near for r in pairs.select("doc_id", "other_id", syncmers.likeness_of(F.col("own"), F.col("other")).alias("near")).collect()}
    own = dict(prints.collect())
    ids = [row[0] for row in rows]
    for i, (one, text, *_) in enumerate(rows):
        for j, (other, second, *_) in enumerate(rows):
            assert (own[one] == own[other]) == ((text or "") == (second or ""))
            assert 0 <= near[one, other] <= 1
            assert near[one, other] == near[other, one]
            assert near[one, other] == 1 or i != j
    assert min(near[ids[0], ids[i]] for i in (1, 2, 3, 4)) > 0.7  # a copy and texts with one changed word
    assert max(near[ids[i], ids[j]] for i in range(18, 30) for j in range(18, 30) if i != j) < 0.1  # unrelated texts


@pytest.mark.parametrize("size", [syncmers.K, syncmers.FINE_K])
@pytest.mark.parametrize("k", [24, 25, 100])
def test_closed_syncmers(k, size):
    data = np.random.default_rng(k).integers(97, 101, k).astype(np.uint8)
    with np.errstate(over="ignore"):
        value = lambda i: int(syncmers.mix(np.frombuffer(data[i : i + 8].tobytes(), "<u8"))[0])
        at, _ = syncmers.closed_syncmers(data, size)
    inner = lambda i: [value(j) for j in range(i, i + size - syncmers.S + 1)]
    assert at.tolist() == [i for i in range(k - size + 1) if min(inner(i)) in (inner(i)[0], inner(i)[-1])]


def test_short_texts_are_like_their_edits_only():
    text, other = "a parcel left the harbour before dawn", "nobody counts sheep in this village"
    near = lambda a, b: syncmers.text_likeness(*(syncmers.to_text(x.encode()) for x in (a, b)))
    with np.errstate(over="ignore"):
        assert near(text, text[:20] + other[:17]) > 0.2
        assert near(text, text * 20) > 0  # a long text has no fine anchors, so the coarse ones decide
        assert [near(text, other), near(text, ""), near("", ""), near("ab", "ab"), near("ab", "ac")] == [0, 0, 1, 1, 0]


def test_ids_after_the_chunk_table_was_emptied():
    encoder = packing.TextEncoder(packing.read_vocabulary("byte_bpe_50k.json"), special_tokens=False)
    encoder._table._limit = 20
    batch = pa.RecordBatch.from_arrays([pa.array([invented(seed, 40) for seed in range(12)])], ["text"])
    with np.errstate(over="ignore"):
        found = [ids.tolist() for block in text_blocks([batch], limit=300) for ids in encoder.texts(block)]
    assert found == [encoder._plain.encode(text, add_special_tokens=False).ids for text in batch.column("text").to_pylist()]
