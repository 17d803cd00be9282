"""Time expressions that do not depend on the session time zone.

Feed times are UTC instants.  Spark renders and truncates ``timestamp`` values in
the session time zone, so anything that prints a time, takes its date or its hour
works from the instant's microseconds since the epoch instead.  Parsing appends an
explicit ``+0000`` offset for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 6 digits.
TIMESTAMP_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, as a ``date``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_text(ts: Column | str, fraction: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, with '.ffffff' when ``fraction`` is set.

    Without a fraction, parts of a second are dropped rather than rounded.
    NULL stays NULL.
    """
    us = F.unix_micros(_col(ts))
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - of_day) / F.lit(MICROS_PER_DAY)).cast("int")).cast("string")
    secs = (of_day / F.lit(MICROS_PER_SECOND)).cast("long")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    text = F.concat(day, F.lit(" "), clock)
    if fraction:
        text = F.concat(text, F.format_string(".%06d", F.pmod(us, F.lit(MICROS_PER_SECOND))))
    return text


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as a UTC instant.

    Returns NULL for text that is not in that form or names no real time
    (such as February 30th); the caller decides whether that is an error.
    """
    t = _col(text)
    # the pattern allows 26 characters at most, so padding to 26 cuts nothing
    six = F.when(t.contains("."), F.rpad(t, 26, "0")).otherwise(F.concat(t, F.lit(".000000")))
    parsed = F.try_to_timestamp(F.concat(six, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSZ"))
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), parsed)


def delivery_day(source_file: Column | str) -> Column:
    """The delivery date named by the 8-digit date in a delivery file name."""
    digits = F.regexp_extract(_col(source_file), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
