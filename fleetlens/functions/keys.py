"""Routing of lookup keys.

A lookup key of exactly six characters is a QR code; any other key is a vehicle
id.  Routing counts characters as stored: no trimming and no case change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QR_CODE_LENGTH = 6
MODE_QR_CODE = "qr_code"
MODE_VEHICLE_ID = "vehicle_id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_mode(key: Column | str) -> Column:
    """'qr_code' for a six-character key, else 'vehicle_id'."""
    return F.when(F.length(_col(key)) == QR_CODE_LENGTH, F.lit(MODE_QR_CODE)).otherwise(
        F.lit(MODE_VEHICLE_ID)
    )


def reach_keys(vehicle_id: Column | str = "vehicle_id", qr_code: Column | str = "qr_code") -> Column:
    """The lookup keys that can reach a row, as an array.

    A row is reached by its code when the code has six characters, and by its
    vehicle id when the id does not.  Exploding this array and equi-joining on it
    replaces a join on ``key = CASE WHEN length(key) = 6 THEN qr_code ELSE
    vehicle_id END``, which Spark could only plan as a nested loop.
    """
    v, q = _col(vehicle_id), _col(qr_code)
    by_code = F.when(F.length(q) == QR_CODE_LENGTH, q)
    by_vehicle = F.when(F.length(v) != QR_CODE_LENGTH, v)
    return F.filter(F.array(by_code, by_vehicle), lambda k: k.isNotNull())
