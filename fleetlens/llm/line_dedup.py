"""Removal of repeated lines across documents, in longer ones also where one word was changed, added or dropped."""

from __future__ import annotations

import functools
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.store import shared_dir
from fleetlens.sources.tables import read_table

#: In lines of fewer words one edit changes too much, so only their exact copies count.
MIN_WORDS = 8
#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?! |$)"


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and read back from a compressed table in the shared folder."""
    path = posixpath.join(shared_dir(rows.sparkSession), f"lines-{uuid.uuid4().hex}")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _spaced(line: Column) -> Column:
    """A line with a single space between its words: for tabs, and after characters of scripts that have none."""
    spaced = F.replace(line, F.lit("\t"), F.lit(" "))
    # those characters take three bytes or more
    return F.when(F.octet_length(line) >= F.length(line) + 2, F.regexp_replace(spaced, UNSPACED, "$1 ")).otherwise(spaced)


def _first_words(n: Column) -> Column:
    """The first n words of a line, or with a negative n the last ones."""
    return F.call_function("substring_index", F.col("line"), F.lit(" "), n)


def _halves() -> Column:
    """Keys of a line's first and last words, about half of them each.

    One edit leaves one of two lines' halves as it is. A line of n words may match one of n - 1, n or n + 1, whose
    halves are cut a word apart, so both cuts are used. Keys of first words are odd, those of last words even.
    """
    cuts = F.array_distinct(F.array(F.floor((F.col("n_words") - 1) / 2).cast("int"), F.floor(F.col("n_words") / 2).cast("int")))
    heads = F.transform(cuts, lambda n: F.xxhash64(n, _first_words(n)).bitwiseOR(F.lit(1)))
    tails = F.transform(cuts, lambda n: F.xxhash64(n, _first_words(-n)).bitwiseAND(F.lit(-2)))
    return F.concat(heads, tails)


def _variants() -> Column:
    """A key for each place of a line: the words around the place with the word there left out, and with nothing left out.

    Two lines are one word edit apart (or equal) exactly if they share such a key: what one has at the place, the other
    replaces, lacks or adds. All lines with the same key are therefore one edit apart from each other. Places inside a
    half that the line shares with others are left out if it shares no other half.
    """
    n = F.col("n_words")
    half = F.floor((n - 1) / 2).cast("int")
    low, high = F.when(F.col("tail"), 0).otherwise(half), F.when(F.col("head"), n).otherwise(n - half)

    def key(at: Column, skipped: int) -> Column:
        return F.struct(F.xxhash64(at, _first_words(at), _first_words(at + skipped - n)).alias("key"), at.alias("at"))

    return F.concat(
        F.transform(F.sequence(low, F.least(high, n - 1)), lambda at: key(at, 1)),
        F.transform(F.sequence(low, high), lambda at: key(at, 0)),
    )


def _one_edit(one: Column, other: Column, at: Column) -> Column:
    """Whether two word lists are equal but for at most one word of either at this place."""
    rest = lambda words, skipped: F.slice(words, at + 1 + skipped, F.size(words))
    tails = (rest(one, 1) == rest(other, 1)) | (rest(one, 0) == rest(other, 1)) | (rest(one, 1) == rest(other, 0))
    return (F.slice(one, 1, at) == F.slice(other, 1, at)) & tails


def _lines(documents: DataFrame) -> DataFrame:
    """Lines that aren't blank, as they are (``own``) and with spaced words, and their place (doc_id, line_no)."""
    lines = documents.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "own"))
    lines = lines.filter(F.col("own").rlike(r"[^\s\p{Z}]")).withColumn("line", _spaced(F.col("own")))
    return lines.withColumn("n_words", F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1)


def _standing(linked: DataFrame) -> DataFrame:
    """For each line that goes, an earlier one that stays and shares a key with it: place, earliest and at.

    Takes the keys of lines (place, key, at) and goes through the lines in rounds. The first of all open lines with a key is
    free under that key; a line that is free under all of its keys stays, and the others with these keys go. Lines that only
    resembled such a line are free in the next round, so a line never goes for one that went itself.
    """
    gone = []
    while True:
        firsts = linked.groupBy("key").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        judged = linked.join(firsts, "key")
        stays = judged.groupBy("place").agg(F.bool_and(F.col("place") == F.col("earliest")).alias("stays")).filter("stays").select(F.col("place").alias("earliest"))
        found = judged.filter("place > earliest").join(stays, "earliest", "left_semi").groupBy("place").agg(F.min(F.struct("earliest", "at")).alias("by")).select("place", "by.*").transform(_written)
        if found.isEmpty():
            return functools.reduce(DataFrame.union, gone, found)
        gone.append(found)
        settled = found.select("place").union(found.select("earliest"))
        linked = judged.select(linked.columns).join(settled, "place", "left_anti").transform(_written)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All lines that repeat an earlier one, equal or one word edit away: doc_id, line_no (from 0) and line_hash.

    Earlier means a lesser doc_id, then a lesser line number, and the earlier line itself stays. An edit replaces, adds or
    drops one word; words are what stands between single spaces or tabs, and single characters in scripts without spaces.
    Lines of fewer than ``min_words`` words are reported only as exact copies, blank lines never.
    """
    place = F.struct("doc_id", "line_no").alias("place")
    halves = F.when(F.col("n_words") >= min_words, _halves())
    lines = _lines(documents).select(place, F.xxhash64("own").alias("line_hash"), F.crc32(F.col("own").cast("binary")).alias("check"), halves.alias("halves"))
    # equal lines are folded into their first; the halves are the same for all of them
    distinct = lines.groupBy("line_hash", "check").agg(F.min(F.struct("place", "halves")).alias("first"), F.count(F.lit(1)).alias("n")).transform(_written)
    repeated = distinct.filter("n > 1").select("line_hash", "check", F.col("first.place").alias("earliest"))
    copies = lines.select("place", "line_hash", "check").join(repeated, ["line_hash", "check"]).filter("place > earliest").select("place", "line_hash")

    # only lines that share a half with another can have a neighbour; only they emit their variants
    halves = distinct.select("first.place", F.explode("first.halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sides = halves.join(shared, "half").groupBy("place").agg(F.bool_or(F.col("half") % 2 != 0).alias("head"), F.bool_or(F.col("half") % 2 == 0).alias("tail"))
    asked = sides.groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line_no", "head", "tail")).alias("asked"))
    chosen = (
        documents.select("doc_id", "text")
        .join(asked, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), F.inline("asked"))
        .select(place, F.get("lines", F.col("line_no")).alias("own"), "head", "tail")
        .filter("own IS NOT NULL")
        .select("place", _spaced(F.col("own")).alias("line"), F.xxhash64("own").alias("line_hash"), "head", "tail")
        .withColumn("n_words", F.size(F.split("line", " ")))
        .transform(_written)
    )
    variants = chosen.select("place", F.explode(_variants()).alias("variant")).select("place", "variant.*")
    frequent = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    near = _standing(variants.join(frequent, "key").select("place", "key", "at").transform(_written))
    edited = (
        near.join(chosen.select("place", "line", "line_hash"), "place")
        .join(chosen.select(F.col("place").alias("earliest"), F.col("line").alias("earlier")), "earliest")
        .filter(_one_edit(F.split("line", " "), F.split("earlier", " "), F.col("at")))
        .select("place", "line_hash")
    )
    return copies.union(edited).distinct().select("place.*", "line_hash")


def _without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each input row as ``row``, with all its lines and those that stay."""
    found = repeated_lines(documents, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("line_no", "line_hash")).alias("repeats"))
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(found, "doc_id", "left").withColumn("lines", F.split("row.text", "\n"))
    # the hash keeps a row apart from another one with the same id
    stays = lambda line, i: ~F.array_contains("repeats", F.struct(i.alias("line_no"), F.xxhash64(line).alias("line_hash")))
    return joined.select("row", "lines", F.when(F.col("repeats").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)).alias("left"))


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Take every line that repeats an earlier one, equal or one word edit away, out of the texts.

    Returns the rows and columns of ``documents``, with the remaining lines as ``text``. The first of the lines that
    repeat each other stays, and so do blank lines, NULL and empty texts, and rows without a doc_id. Rows that repeat
    an earlier row's id and text lose the same lines as that row. See :func:`repeated_lines` for ``min_words``.
    """
    kept = _without_repeats(documents, min_words).withColumn("row", F.col("row").withField("text", F.array_join("left", "\n")))
    return kept.select(*(F.col("row").getField(name).alias(name) for name in documents.columns))


def deduplicated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without repeated lines, and how many lines it had and lost."""
    kept = _without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return kept.select("row.doc_id", n_lines.cast("bigint").alias("n_lines"), (n_lines - F.coalesce(F.size("left"), F.lit(0))).cast("bigint").alias("n_removed"), F.array_join("left", "\n").alias("text"))
