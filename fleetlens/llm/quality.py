"""Quality classifier: a factorisation machine over hashed words, structure figures and text length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.labelled import id_remainder, labelled_sample
from fleetlens.llm.text_blocks import LOWER, SpanHash, TextBlock, byte_class, labels_of, map_blocks, mix, text_blocks
from fleetlens.sources.tables import read_table

WORD_BUCKETS = 1 << 14
FACTORS = 8
#: Each structure figure becomes one of so many features.
BINS = 12
#: Labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 4000
KEEP_SCORE = 0.7

_UPPER = byte_class(bytes(range(65, 91)))
_LETTER = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT = byte_class(b"0123456789")
_END = byte_class(b".,;:")
_ODD = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()"))


def _shares(block: TextBlock, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Structure figures of each text, as columns between 0 and 1."""
    data, n_words = block.data, np.diff(first)
    per_text = lambda values: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.float64)))[first])
    letters, size = np.maximum(block.count(_LETTER[data]), 1), np.maximum(np.diff(block.offsets), 1)
    count = np.maximum(n_words, 1)
    text_of = np.repeat(np.arange(len(block), dtype=np.uint64), n_words)
    codes, n = labels_of(words ^ mix(text_of + np.uint64(1)))
    fresh = np.zeros(len(words), bool)
    fresh[np.unique(codes, return_index=True)[1]] = True
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    return np.stack(
        (
            np.log2(size) / 20,
            np.log2(count) / 18,
            per_text(ends - starts) / count / 24,
            block.count(_UPPER[data]) / letters,
            np.sqrt(block.count(_ODD[data]) / size),
            np.sqrt(block.count(_DIGIT[data]) / size),
            block.count(_END[data]) / count,
            np.sqrt(block.count(data == 10) / count),
            per_text(fresh) / count,
            np.sqrt(per_text(again) / count),
            np.sqrt(per_text(_ODD[data[ends - 1]] if len(ends) else np.zeros(0)) / count),
        ),
        axis=1,
    )


N_SHARES = 11
N_FEATURES = WORD_BUCKETS + N_SHARES * BINS


def features(block: TextBlock, hashes: SpanHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: feature ids and values of all texts one after another, and each text's first entry (one more at the end).

    A text has each distinct hashed word once, all together of length one, and one feature for each structure figure.
    """
    starts, ends, first = block.words()
    words = hashes.spans(hashes.sums(LOWER[block.data]), starts, ends)
    text_of = np.repeat(np.arange(len(block)), np.diff(first))
    keys = np.unique(text_of * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64))
    owner, word = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    n_distinct = np.bincount(owner, minlength=len(block))
    bins = np.clip(_shares(block, starts, ends, first, words) * BINS, 0, BINS - 1).astype(np.int64)
    figures = WORD_BUCKETS + np.arange(N_SHARES) * BINS + bins
    ids = np.concatenate((word, figures.ravel()))
    values = np.concatenate((1 / np.sqrt(n_distinct[owner]), np.ones(figures.size)))
    order = np.argsort(np.concatenate((owner, np.repeat(np.arange(len(block)), N_SHARES))), kind="stable")
    return ids[order], values[order].astype(np.float32), np.concatenate(([0], np.cumsum(n_distinct + N_SHARES)))


@dataclass
class FactorisationMachine:
    """bias + sum w_i x_i + sum over pairs <v_i, v_j> x_i x_j, the pairs in linear time from sums and sums of squares."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit of each row; also the scaled factors of each entry and their sums by row, which the gradient needs."""
        scaled = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, first[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(1), first[:-1])
        linear = np.add.reduceat(self.linear[ids] * values, first[:-1])
        return self.bias + linear + 0.5 * ((sums * sums).sum(1) - squares), scaled, sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_machine(ids: np.ndarray, values: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int = 12, rate: float = 0.08, shrink: float = 1e-4) -> FactorisationMachine:
    """Fit by mini-batches with per-parameter step sizes; the same rows always give the same model."""
    random = np.random.default_rng(4)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), random.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32))
    seen_linear, seen_factors, seen_bias = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, FACTORS), 1e-2), 1e-2
    lengths = np.diff(first)
    for _ in range(epochs if len(label) else 0):
        for rows in np.array_split(random.permutation(len(label)), max(1, len(label) // 128)):
            size = lengths[rows]
            start = np.concatenate(([0], np.cumsum(size)))
            at = np.repeat(first[rows] - start[:-1], size) + np.arange(start[-1])
            own_ids, own_values = ids[at], values[at]
            logits, scaled, sums = model.logits(own_ids, own_values, start)
            error = (sigmoid(logits) - label[rows]) * weight[rows] / len(rows)
            by_entry = np.repeat(error, size) * own_values
            step = np.bincount(own_ids, by_entry, N_FEATURES) + shrink * model.linear
            seen_linear += step * step
            model.linear -= (rate * step / np.sqrt(seen_linear)).astype(np.float32)
            pull = by_entry[:, None] * (np.repeat(sums, size, axis=0) - scaled)
            step = np.stack([np.bincount(own_ids, pull[:, k], N_FEATURES) for k in range(FACTORS)], axis=1) + shrink * model.factors
            seen_factors += step * step
            model.factors -= (rate * step / np.sqrt(seen_factors)).astype(np.float32)
            seen_bias += error.sum() ** 2
            model.bias -= float(rate * error.sum() / np.sqrt(seen_bias))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorisationMachine:
    """Fit the classifier on a sample of the labelled documents.

    :param labels: doc_id and label, 1 for good documents and 0 for bad ones; rows with another label are left out.
    :param per_class: most documents of each label to fit on. Without labelled documents every score is 0.5.
    """
    hashes = SpanHash(seed=4)

    def rows(block: TextBlock) -> dict:
        ids, values, first = features(block, hashes)
        split = lambda x: [x[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        return {name: block.rows.column(name) for name in ("doc_id", "label", "weight")} | {"ids": split(ids.astype(np.int32)), "features": split(values)}

    sample = labelled_sample(documents, labels, per_class).select("doc_id", "text", F.col("label").cast("double"), "weight")
    table = map_blocks(sample, rows, "doc_id bigint, label double, weight double, ids array<int>, features array<float>").toArrow().sort_by("doc_id")
    flat = lambda name: np.concatenate([np.zeros(0), *(np.asarray(part.flatten()) for part in table[name].chunks)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(np.asarray(part.offsets)) for part in table["ids"].chunks)])
    first = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    return fit_machine(flat("ids").astype(np.int64), flat("features").astype(np.float32), first, table["label"].to_numpy(), table["weight"].to_numpy())


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Score of each whole text, from 0 to 1, higher for better ones.

    Only the text counts. A NULL text is scored like an empty one, by its structure figures; equal texts score alike.
    """
    hashes = SpanHash(seed=4)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            blocks = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])])
            return pa.array(np.concatenate([np.zeros(0), *(sigmoid(model.logits(*features(block, hashes))[0]) for block in blocks)]))

    return score(text)


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels; the rest is held out to measure it."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.filter(id_remainder(F.col("doc_id"), 4) != 2).select("doc_id", F.col("quality").alias("label")))
    scored = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
