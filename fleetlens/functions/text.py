"""Report lines and other rendered text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.timeparts import utc_text

# Sentence returned for a lookup key that matches nothing.
NO_RECORD_SENTENCE = "This query didn't hit any record."
# Separator between the lines of one report.
LINE_SEPARATOR = "<br>"
# How a missing value is printed inside a line.
NULL_TEXT = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c: Column | str, decimals: int) -> Column:
    """A number in plain notation with exactly ``decimals`` decimals; 'None' for NULL."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(NULL_TEXT)).otherwise(F.format_string(f"%.{decimals}f", x))


def text_or_none(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(NULL_TEXT))


def ride_line() -> Column:
    """'Gross amount: A, Ride distance: D, Start: (lng, lat), End: (lng, lat).'"""
    return F.concat(
        F.lit("Gross amount: "), fixed("gross_amount", 2),
        F.lit(", Ride distance: "), fixed("ride_distance", 2),
        F.lit(", Start: ("), fixed("start_lng", 6), F.lit(", "), fixed("start_lat", 6),
        F.lit("), End: ("), fixed("end_lng", 6), F.lit(", "), fixed("end_lat", 6),
        F.lit(")."),
    )


def deployment_line() -> Column:
    """'Task ID: T, Vehicle ID: V, QR Code: Q, Task timeline: created -> resolved'."""
    return F.concat(
        F.lit("Task ID: "), text_or_none("task_id"),
        F.lit(", Vehicle ID: "), text_or_none("vehicle_id"),
        F.lit(", QR Code: "), text_or_none("qr_code"),
        F.lit(", Task timeline: "), text_or_none(utc_text("time_task_created")),
        F.lit(" -> "), text_or_none(utc_text("time_task_resolved")),
    )


def dedup_message(loaded: Column | str, discarded: Column | str) -> Column:
    """'<loaded> records loaded, <discarded> duplicated records discarded.'"""
    return F.format_string(
        "%d records loaded, %d duplicated records discarded.", _col(loaded), _col(discarded)
    )


def csv_field(c: Column | str) -> Column:
    """One CSV field: empty for NULL, quoted with doubled quotes when needed."""
    x = _col(c)
    needs_quotes = x.rlike('[",\r\n]') | (x == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(x)
