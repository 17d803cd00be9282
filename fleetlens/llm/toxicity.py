"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios under a linear model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.labelled import id_remainder, labelled_sample
from fleetlens.llm.quality import sigmoid
from fleetlens.llm.text_blocks import LOWER, TextBlock, map_blocks
from fleetlens.sources.tables import read_table

#: Lengths of the n-grams, in bytes, and the number of hashed features.
GRAMS = (4, 5)
BUCKET_BITS = 20
#: Labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 1500
#: An n-gram counts if so many documents of the sample have it.
MIN_DOCUMENTS = 5
#: An n-gram counts if its shares in the two classes differ by so many standard errors.
MIN_DEVIATIONS = 3.8
TOXIC_SCORE = 0.7

#: Lower case, with every ASCII character that is no letter or digit as a space.
_PLAIN = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER], np.uint8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_sets(block: TextBlock) -> list[np.ndarray]:
    """The distinct hashed n-grams of each text; a text begins and ends with a space."""
    plain = _PLAIN[block.data]
    last = np.empty(1 << BUCKET_BITS, np.int32)
    out = []
    for low, high in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
        text = np.full(high - low + 2, 32, np.uint64)
        text[1:-1] = plain[low:high]
        parts, gram = [], text
        for n in range(2, max(GRAMS) + 1):
            if len(text) < n:
                break
            gram = (gram[:-1] << np.uint64(8)) | text[n - 1 :]
            if n in GRAMS:
                parts.append(((gram + np.uint64(n)) * _SPREAD) >> np.uint64(64 - BUCKET_BITS))
        grams = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)
        place = np.arange(len(grams), dtype=np.int32)
        last[grams] = place
        out.append(grams[last[grams] == place])  # one place of each n-gram is left
    return out


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, steps: int = 150) -> tuple[float, np.ndarray]:
    """Fit the classifier on a sample of the labelled documents; returns the bias and a weight for each hashed n-gram.

    :param labels: doc_id and label, 1 for toxic documents and 0 for others; rows with another label are left out.
    :param per_class: most documents of each label to fit on. Without both labels every score is 0.5.
    """
    rows = lambda block: {name: block.rows.column(name) for name in ("doc_id", "label", "weight")} | {"grams": gram_sets(block)}
    sample = labelled_sample(documents, labels, per_class).select("doc_id", "text", F.col("label").cast("double"), "weight")
    table = map_blocks(sample, rows, "doc_id bigint, label double, weight double, grams array<int>").toArrow()
    label, weight = table["label"].to_numpy(), table["weight"].to_numpy()
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(set(label.tolist())) < 2:
        return 0.0, weights
    grams = np.concatenate([np.asarray(part.flatten()) for part in table["grams"].chunks])
    lengths = np.concatenate([np.diff(np.asarray(part.offsets)) for part in table["grams"].chunks])
    owner = np.repeat(np.arange(len(label), dtype=np.int32), lengths)

    toxic = np.bincount(grams[label[owner] == 1], minlength=len(weights))
    clean = np.bincount(grams, minlength=len(weights)) - toxic
    ratio = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((clean + 0.5) / ((1 - label).sum() + 1))
    ratio[toxic + clean < MIN_DOCUMENTS] = 0
    # most n-grams tell nothing; those whose shares in the two classes differ by chance are left out
    share, n_toxic, n_clean = (toxic + clean) / len(label), label.sum(), (1 - label).sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / n_clean))
    ratio[np.abs(toxic / n_toxic - clean / n_clean) < MIN_DEVIATIONS * error] = 0
    used = np.flatnonzero(ratio)
    number = np.full(len(weights), -1, np.int32)
    number[used] = np.arange(len(used))
    told = number[grams] >= 0
    feature, owner, scale = number[grams[told]], owner[told], ratio[used]
    value = scale[feature]

    beta, bias, weight = np.zeros(len(used)), 0.0, weight / weight.sum()
    seen, seen_bias = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        logits = bias + np.bincount(owner, beta[feature] * value, len(label))
        error = (sigmoid(logits) - label) * weight
        step = np.bincount(feature, error[owner] * value, len(used)) + 1e-5 * beta
        seen += step * step
        seen_bias += error.sum() ** 2
        beta -= 0.05 * step / np.sqrt(seen)
        bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    weights[used] = beta * scale
    return float(bias), weights


def score_toxicity(documents: DataFrame, bias: float, weights: np.ndarray) -> DataFrame:
    """Score every whole text: doc_id and score, from 0 to 1, higher for more toxic texts.

    Only the text counts. A NULL text is scored like an empty one; repeated rows are scored one by one and alike.
    """

    def scores(block: TextBlock) -> dict:
        logits = np.array([bias + weights[grams].sum(dtype=np.float64) for grams in gram_sets(block)])
        return {"doc_id": block.rows.column("doc_id"), "score": sigmoid(logits)}

    return map_blocks(documents.select("doc_id", "text"), scores, "doc_id bigint, score double")


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels; the rest is held out to measure it."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.filter(id_remainder(F.col("doc_id"), 3) != 1).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(documents, *model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
