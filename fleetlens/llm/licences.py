"""Licence notices in texts: an index of rare licence words proposes places, templates are matched there by position."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

#: What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Notices whose every place is reported.
BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Further notices: their usual wording, and the phrase in it that has to stand there.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license"),
    "bsd": ("redistribution and use in source and binary forms", "source and binary forms"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "public-domain": ("released into the public domain", "into the public domain"),
}

TEMPLATES = {label: (phrase.split(), phrase.split()) for label, phrase in BASE.items()} | {
    label: (template.split(), phrase.split()) for label, (template, phrase) in NOTICES.items()
}


def _words(text: Column) -> Column:
    """Lower-case words; the empty strings before a leading and after a trailing separator are left out."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    first = F.when(words[0] == "", 2).otherwise(1)
    last = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), F.size(words) - 1).otherwise(F.size(words))
    return F.slice(words, first, F.greatest(last - first + 1, F.lit(0)))


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_rarity(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each template word over all rows of ``words``."""
    vocabulary = sorted({word for template, _ in TEMPLATES.values() for word in template})
    counts = words.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.array_contains("found", word)).alias(word) for word in vocabulary))
    row = counts.first().asDict()
    return {word: math.log(1 + (row["n"] + 0.5) / (row[word] + 0.5)) for word in vocabulary}


def scan_licences(documents: DataFrame) -> DataFrame:
    """Find licence notices in every whole text.

    Returns per row: doc_id; n_words; n_base, the number of places of base phrases; first_word and last_word, the
    least and greatest word at which one starts (NULL without any); base_labels and labels, distinct, sorted and
    comma-joined; notices, an array of (label, word, score) with each place found; score, the best one. The score of a
    place is the share of its template's words, weighted by rarity in these documents, that stand where they should.

    Of each template's required phrase only the rarest word is looked up. A NULL or empty text has no words, no
    labels and score 0. Repeated rows are scanned one by one.
    """
    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    vocabulary = sorted({word for template, _ in TEMPLATES.values() for word in template})
    rarity = word_rarity(texts.select(F.array_intersect("words", _literal(vocabulary)).alias("found")))
    anchors = {label: max(phrase, key=lambda word: (rarity[word], word)) for label, (_, phrase) in TEMPLATES.items()}

    words, hits = F.col("words"), F.col("hits")
    texts = texts.withColumn(
        "hits", F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i).isin(*sorted(set(anchors.values()))))
    )

    def notices(label: str) -> Column:
        template, phrase = TEMPLATES[label]
        lead = next(i for i in range(len(template)) if template[i : i + len(phrase)] == phrase)
        offset, total = phrase.index(anchors[label]), sum(rarity[word] for word in template)

        def score(start: Column) -> Column:
            at = lambda i: F.when(start + (i - lead) >= 0, F.get(words, F.greatest(start + (i - lead), F.lit(0))))
            return reduce(Column.__add__, (F.when(at(i) == word, rarity[word] / total).otherwise(0.0) for i, word in enumerate(template)))

        starts = F.transform(F.filter(hits, lambda i: F.get(words, i) == anchors[label]), lambda i: i - offset)
        whole = F.filter(starts, lambda start: (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase)) == _literal(phrase)))
        return F.transform(whole, lambda start: F.struct(F.lit(label).alias("label"), start.cast("bigint").alias("word"), F.least(score(start), F.lit(1.0)).alias("score")))

    nothing = F.array().cast("array<struct<label:string,word:bigint,score:double>>")
    found = texts.select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.when(F.size(hits) > 0, F.concat(*map(notices, TEMPLATES))).otherwise(nothing).alias("notices"),
    )
    base = F.filter("notices", lambda notice: notice["label"].isin(*BASE))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def licence_notices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
