"""The three fleet feeds: their columns, record key, version column and file pattern.

Every feed is a fixed, positional CSV layout.  The record key is always the first
column; the version column decides which of several rows for one key is the
latest.  Columns after the version in the tie-break list decide between rows that
share the greatest version, so that deduplication never depends on arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    version: str
    tie_break: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def header(self) -> str:
        """The header line a file of this feed may start with."""
        return ",".join(self.column_names)

    @property
    def pattern(self) -> str:
        """File name pattern of the feed's delivery files."""
        return f"{self.name}*.csv"

    @property
    def time_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.TimestampType)]

    @property
    def number_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.DoubleType)]


_S = T.StringType()
_TS = T.TimestampType()
_D = T.DoubleType()

DEPLOYMENTS = FeedSpec(
    name="deployments",
    columns=(
        ("task_id", _S),
        ("vehicle_id", _S),
        ("time_task_created", _TS),
        ("time_task_resolved", _TS),
    ),
    key="task_id",
    version="time_task_resolved",
    tie_break=("vehicle_id", "time_task_created"),
)

PICKUPS = FeedSpec(
    name="pickups",
    columns=(
        ("task_id", _S),
        ("vehicle_id", _S),
        ("qr_code", _S),
        ("time_task_created", _TS),
        ("time_task_resolved", _TS),
    ),
    key="task_id",
    version="time_task_resolved",
    tie_break=("vehicle_id", "qr_code", "time_task_created"),
)

RIDES = FeedSpec(
    name="rides",
    columns=(
        ("ride_id", _S),
        ("vehicle_id", _S),
        ("time_ride_start", _TS),
        ("time_ride_end", _TS),
        ("start_lat", _D),
        ("start_lng", _D),
        ("end_lat", _D),
        ("end_lng", _D),
        ("gross_amount", _D),
    ),
    key="ride_id",
    version="time_ride_end",
    tie_break=(
        "vehicle_id",
        "time_ride_start",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "gross_amount",
    ),
)

FEEDS: tuple[FeedSpec, ...] = (DEPLOYMENTS, PICKUPS, RIDES)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}


def feed(name: str) -> FeedSpec:
    try:
        return FEEDS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS_BY_NAME)}") from None
