"""Quality rules from repetition: how much of a text lies inside repeated word runs and repeated lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.text_blocks import SpanHash, TextBlock, byte_class, map_blocks, mix, recurring
from fleetlens.sources.tables import read_table

#: Largest share of a text's word characters that may lie inside word runs of each length found twice or more.
MAX_RUN_SHARE = {5: 0.25, 7: 0.20, 10: 0.15}
#: Largest share of word characters that may lie in lines equal to an earlier line of the text.
MAX_LINE_SHARE = 0.20

MIN_WORDS = 50
SYMBOLS = byte_class(b"#*$%&|<>")

_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "run_share double, line_share double, base_failed boolean, kept boolean"
)


def _covered(repeated: np.ndarray, starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Words inside at least one repeated run of ``size`` words."""
    edges = np.zeros(n + 1, np.int64)
    edges[starts[repeated]] += 1  # no start occurs twice
    edges[starts[repeated] + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(block: TextBlock, hashes: SpanHash) -> dict:
    """All repetition figures of the texts of a block."""
    starts, ends, first = block.words()
    n_words = np.diff(first)
    text_of = np.repeat(np.arange(len(block), dtype=np.uint64), n_words)
    own = mix(text_of + np.uint64(1))  # keeps equal runs of different texts apart
    sums = hashes.sums(block.data)
    word_sums = hashes.sums(hashes.spans(sums, starts, ends))

    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)))
    length = characters[ends] - characters[starts]
    per_text = lambda values: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])
    word_chars = per_text(length)

    def run_words(size: int) -> np.ndarray:
        windows = hashes.windows(word_sums, size)
        at = np.flatnonzero(text_of[: len(windows)] == text_of[size - 1 :][: len(windows)])
        return _covered(recurring(windows[at] ^ own[at]), at, size, len(starts))

    total = np.maximum(word_chars, 1)
    shares, failed = np.zeros(len(block)), np.zeros(len(block), bool)
    for size, most in MAX_RUN_SHARE.items():
        share = per_text(length * run_words(size)) / total
        failed |= share > most
        shares = np.maximum(shares, share)

    # a line ends at a line feed or at the end of its text; only lines with a word count
    cuts = np.flatnonzero(block.data == 10)
    line_ends = np.concatenate((block.offsets[1:], cuts))
    order = np.argsort(line_ends, kind="stable")  # where a text starts with a line feed, the text before ends first
    line_ends, closes = line_ends[order], order < len(block)
    line_starts = np.concatenate(([0], np.where(closes, line_ends, line_ends + 1)[:-1])).astype(np.int64)
    words_before = np.searchsorted(starts, np.stack((line_starts, line_ends)))
    spoken = np.flatnonzero(words_before[1] > words_before[0])
    text_of_line = np.searchsorted(block.offsets, line_starts[spoken], "right") - 1
    keys = hashes.spans(sums, line_starts[spoken], line_ends[spoken]) ^ mix(text_of_line.astype(np.uint64) + np.uint64(1))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    n_dup_lines = np.bincount(text_of_line[later], minlength=len(block))
    word_sizes = np.concatenate(([0], np.cumsum(length)))
    line_chars = word_sizes[words_before[1][spoken]] - word_sizes[words_before[0][spoken]]
    line_share = np.bincount(text_of_line[later], line_chars[later], minlength=len(block)) / total

    n_repeat_words = per_text(run_words(3))
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)
    return {
        "doc_id": block.rows.column("doc_id"),
        "n_words": n_words.astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": n_dup_lines.astype(np.int64),
        "n_repeat_words": n_repeat_words,
        "run_share": shares,
        "line_share": line_share,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > MAX_LINE_SHARE)),
    }


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measure repetition in every whole text and tell which texts to keep.

    One row per input row: word, symbol and repeated-line counts, the largest share of characters inside repeated
    word runs of 5, 7 or 10 words (``run_share``) and inside repeated lines (``line_share``), and the verdict. Words
    are separated by ASCII white space and compared exactly. A NULL or empty text has no words and fails the base
    rule; repeated rows are judged one by one; other columns are ignored.
    """
    hashes = SpanHash(seed=9)
    return map_blocks(documents.select("doc_id", "text"), lambda block: measure(block, hashes), _SCHEMA)


def repetition_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and keep decision of every document."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
