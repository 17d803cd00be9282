"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for ride distances.
EARTH_RADIUS_M = 6_371_008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_lat(c: Column) -> Column:
    # NaN and infinities fail the range test as well, so they count as invalid.
    return c.isNotNull() & (c >= -90.0) & (c <= 90.0)


def _valid_lng(c: Column) -> Column:
    return c.isNotNull() & (c >= -180.0) & (c <= 180.0)


def haversine_m(
    lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str
) -> Column:
    """Surface distance in metres between two points given in degrees.

    NULL when any coordinate is missing or not finite, or out of range
    (latitude outside [-90, 90], longitude outside [-180, 180]).  The guard is
    explicit because the usual ``least(1, h)`` clamp would otherwise turn a
    missing coordinate into half the Earth's circumference.
    """
    a1, o1, a2, o2 = (_col(c) for c in (lat1, lng1, lat2, lng2))
    valid = _valid_lat(a1) & _valid_lng(o1) & _valid_lat(a2) & _valid_lng(o2)
    phi1, phi2 = F.radians(a1), F.radians(a2)
    half_dphi = F.radians(a2 - a1) / 2
    half_dlambda = F.radians(o2 - o1) / 2
    h = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.when(valid, F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h)))


def ride_distance(swap_axes: bool = False) -> Column:
    """Distance between a ride's start and end points.

    By default ``*_lat`` columns are latitudes.  ``swap_axes=True`` builds the
    points the other way round, reading each ``*_lat`` column as a longitude and
    each ``*_lng`` column as a latitude.
    """
    if swap_axes:
        return haversine_m("start_lng", "start_lat", "end_lng", "end_lat")
    return haversine_m("start_lat", "start_lng", "end_lat", "end_lng")
