"""Raw feed lines: selecting files by pattern, splitting CSV text and validating fields.

Input is a table of raw lines (``line_id``, ``file_name``, ``line_no``, ``line``)
as a folder glob would read them.  A file belongs to a feed when its name starts
with the feed name and ends with ``.csv`` (the pattern ``<feed>*.csv``, case
sensitive).  Each line of a matched file is classified once:

* ``blank`` or ``header`` lines are ignored;
* ``valid`` lines become typed rows with the feed's positional schema;
* any other line is a reject, with the first failing check as its reason:
  ``field_count``, ``missing_key``, ``bad_timestamp``, ``bad_number``.

Everything is one projection of built-in expressions (regular expressions,
``transform``, ``try_to_timestamp``) evaluated inside whole-stage code
generation; there is no Python per line.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.feeds import FEEDS, FeedSpec
from fleetlens.functions.timeparts import parse_utc_timestamp

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

# A whole CSV record, each field preceded by a comma: a quoted field (doubled
# quotes inside) or an unquoted field without commas or quotes.  Possessive
# quantifiers keep long junk lines from backtracking.
_RECORD = r'\A(?:,(?:"(?:[^"]++|"")*+"|[^,"]*+))++\z'
_FIELD = r',("(?:[^"]|"")*"|[^,"]*)'
# Decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

REASONS = ("field_count", "missing_key", "bad_timestamp", "bad_number")


def feed_of_file(file_name: Column, feeds: Sequence[FeedSpec] = FEEDS) -> Column:
    """The feed whose pattern ``<feed>*.csv`` a file name matches, else NULL."""
    expr = F.lit(None).cast("string")
    for spec in reversed(feeds):
        hit = file_name.startswith(spec.name) & file_name.endswith(".csv")
        expr = F.when(hit, F.lit(spec.name)).otherwise(expr)
    return expr


def glob_scan(lines: DataFrame, feeds: Sequence[FeedSpec] = FEEDS, require_all: bool = True) -> DataFrame:
    """Every line of every file matched by a feed pattern, unchanged, with its feed.

    With ``require_all`` the call fails when some feed matches no file: an
    ingest that silently skipped a feed would publish an empty table.  That
    check runs one small aggregate (the distinct matched feeds).
    Lines that :func:`read_line_files` read tell their ``feed`` themselves.
    """
    feed = F.col("feed") if "feed" in lines.columns else feed_of_file(F.col("file_name"), feeds)
    scanned = lines.select("line_id", feed.alias("feed"), "file_name", "line_no", "line").where(F.col("feed").isNotNull())
    if require_all:
        require_every_feed(scanned, feeds)
    return scanned


def require_every_feed(scanned: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> None:
    """Fail when some feed has no line in ``scanned`` (one small aggregate of distinct feeds)."""
    found = {r[0] for r in scanned.select("feed").distinct().collect()}
    missing = [f.name for f in feeds if f.name not in found]
    if missing:
        raise FileNotFoundError("no file matches " + ", ".join(f"'{m}*.csv'" for m in missing))


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"\A\x{FEFF}", ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of a cleaned line as an array, or NULL when the quoting is broken.

    A quoted field may hold commas; a doubled quote inside it is one quote; the
    enclosing quotes are removed.  Nothing is trimmed.
    """
    prefixed = F.concat(F.lit(","), text)
    raw = F.regexp_extract_all(prefixed, F.lit(_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(_RECORD), unquoted)


def _per_feed(feed_col: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    expr = default if default is not None else F.lit(None)
    for name, value in values.items():
        expr = F.when(feed_col == name, value).otherwise(expr)
    return expr


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _bad_time(fields: Column, i: int) -> Column:
    f = _field(fields, i)
    return (f != "") & parse_utc_timestamp(f).isNull()


def _bad_number(fields: Column, i: int) -> Column:
    f = _field(fields, i)
    return (f != "") & ~f.rlike(NUMBER_PATTERN)


def classify(scanned: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Add ``category`` (blank, header, valid or a reject reason) and the split ``fields``."""
    feed_col = F.col("feed")
    text = clean_line(F.col("line"))
    staged = scanned.withColumn("_text", text).withColumn("fields", split_fields(F.col("_text")))
    fields = F.col("fields")
    n_ok = _per_feed(feed_col, {f.name: F.size(fields) == len(f.columns) for f in feeds}, F.lit(False))
    headers = _per_feed(feed_col, {f.name: F.lit(f.header) for f in feeds})
    bad_ts = _per_feed(
        feed_col,
        {f.name: _or([_bad_time(fields, f.column_names.index(c)) for c in f.time_columns]) for f in feeds},
        F.lit(False),
    )
    bad_num = _per_feed(
        feed_col,
        {f.name: _or([_bad_number(fields, f.column_names.index(c)) for c in f.number_columns]) for f in feeds},
        F.lit(False),
    )
    category = (
        F.when(F.col("_text") == "", "blank")
        .when(F.col("_text") == headers, "header")
        .when(fields.isNull() | ~n_ok, "field_count")
        .when(_field(fields, 0) == "", "missing_key")
        .when(bad_ts, "bad_timestamp")
        .when(bad_num, "bad_number")
        .otherwise("valid")
    )
    return staged.withColumn("category", category).drop("_text")


def _or(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


# Typed columns shared by all feeds: each feed fills those it has, in this
# order of roles (key, vehicle, code, first time, second time, numbers).
SHARED_COLUMNS = (
    ("record_key", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("qr_code", T.StringType()),
    ("time_a", T.TimestampType()),
    ("time_b", T.TimestampType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("gross_amount", T.DoubleType()),
)


def _shared_name(spec: FeedSpec, column: str) -> str:
    if column == spec.key:
        return "record_key"
    if column in spec.time_columns:
        return ("time_a", "time_b")[spec.time_columns.index(column)]
    return column


def _typed_value(fields: Column, i: int, dtype: T.DataType) -> Column:
    raw = _field(fields, i)
    present = raw != ""
    if isinstance(dtype, T.TimestampType):
        return F.when(present, parse_utc_timestamp(raw))
    if isinstance(dtype, T.DoubleType):
        return F.when(present, raw.try_cast("double"))
    return F.when(present, raw)


def parsed_lines(classified: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Classified lines in a compact typed form.

    Valid lines carry their values in the shared typed columns; only rejected
    lines keep their original text.  This is the form an ingest writes once
    and derives every output from.
    """
    feed_col, fields = F.col("feed"), F.col("fields")
    valid = F.col("category") == "valid"
    cols = [
        F.col("line_id"), feed_col, F.col("file_name"), F.col("line_no"), F.col("category"),
        F.when(F.col("category").isin(*REASONS), F.col("line")).alias("line"),
    ]
    for shared, dtype in SHARED_COLUMNS:
        per_feed = {}
        for spec in feeds:
            for i, (name, t) in enumerate(spec.columns):
                if _shared_name(spec, name) == shared:
                    per_feed[spec.name] = _typed_value(fields, i, t)
        value = _per_feed(feed_col, per_feed, F.lit(None).cast(dtype))
        cols.append(F.when(valid, value).cast(dtype).alias(shared))
    return classified.select(*cols)


def feed_rows(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid rows of one feed from ``parsed_lines``: ``line_id`` then the feed columns in file order."""
    cols = [F.col("line_id")] + [
        F.col(_shared_name(spec, name)).cast(t).alias(name) for name, t in spec.columns
    ]
    return parsed.where((F.col("feed") == spec.name) & (F.col("category") == "valid")).select(*cols)


def typed_rows(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid lines of one feed as typed rows: ``line_id`` then the feed columns in file order.

    Empty fields become NULL; times are read as UTC; numbers as the nearest double.
    """
    return feed_rows(parsed_lines(classified), spec)


def rejects(classified: DataFrame) -> DataFrame:
    """Lines that no feed parser accepts, with the first failing check as ``reason``."""
    return classified.where(F.col("category").isin(*REASONS)).select(
        "line_id", "feed", "file_name", "line_no", F.col("category").alias("reason"), "line"
    )


def rejects_by_file(classified: DataFrame) -> DataFrame:
    """Rejected lines per delivery file and reason, and their share of the file's data lines.

    A delivery file is a file name with its time of arrival, which ``classified``
    must carry as ``arrived_at``.  Only the few counts per file are windowed.
    """
    file = ["file_name", "arrived_at", "feed"]
    counts = classified.groupBy(*file, "category").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no")
    )
    data = F.sum(F.when(~F.col("category").isin("blank", "header"), F.col("rejected"))).over(Window.partitionBy(*file))
    return counts.withColumn("data_lines", data).where(F.col("category").isin(*REASONS)).select(
        "file_name", "arrived_at", F.col("category").alias("reason"), "feed", "rejected", "first_line_no", "last_line_no",
        "data_lines", (F.col("rejected") / F.col("data_lines")).alias("rejected_share"),
    )


def read_line_files(spark: SparkSession, folder: str, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """The lines of a folder's CSV files ``<feed>*.csv`` in the form of a lines table, with their ``feed``.

    Each pattern is a scan of its own, so the scan tells the feed, an empty file is there like any other, and a feed
    without a file fails. A match may also be a folder of part files; its lines carry the folder's name. A line ends
    at a line feed only. Large files are read by several tasks, so lines have an id but no number within their file.
    """
    scans = []
    for spec in feeds:
        text = spark.read.option("lineSep", "\n").text(posixpath.join(folder, f"{spec.name}*.csv"))
        above = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2))
        in_folder = F.lit(posixpath.basename(folder.rstrip("/"))) != above
        name = F.when(in_folder & feed_of_file(above, [spec]).isNotNull(), above).otherwise(F.col("_metadata.file_name"))
        scans.append(text.select(F.lit(spec.name).alias("feed"), name.alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")))
    return functools.reduce(DataFrame.union, scans).select(F.monotonically_increasing_id().alias("line_id"), "*")


def validation_report(classified: DataFrame) -> DataFrame:
    """Lines per feed and category; per feed they add up to its scanned line count."""
    return classified.groupBy("feed", "category").agg(F.count(F.lit(1)).alias("lines"))
