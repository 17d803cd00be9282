"""Repair of damaged vehicle ids and QR codes, so that lookups find the records hidden behind them."""

from __future__ import annotations

import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.feeds import FEEDS, PICKUPS
from fleetlens.operators.asof import asof_backward
from fleetlens.plans.curated import CURATED_FEEDS_SQL, curated_feed
from fleetlens.plans.ingest import refresh_serving_tables
from fleetlens.sources.store import TableStore, output_root, pinned

#: Code that scanners report when they read none.
PLACEHOLDER = "000000"


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" \t\n\v\f\r"))


def repaired_vehicles(rows: DataFrame) -> DataFrame:
    """``rows`` with white space around each vehicle id removed, blank ids as NULL, and the ``old_vehicle_id``."""
    return rows.withColumn("old_vehicle_id", F.col("vehicle_id")).withColumn("vehicle_id", F.nullif(_trimmed("vehicle_id"), F.lit("")))


def repaired_codes(pickups: DataFrame) -> DataFrame:
    """``pickups`` with a well-formed ``qr_code`` wherever their vehicle ever had one, and the ``old_qr_code``.

    A code counts if it has six capitals or digits, once trimmed and in capitals, and isn't the placeholder. Any other is
    replaced by the vehicle's latest good code up to that pickup, or else by its first one after it; the smallest of several
    at one time. Without any, or for a pickup without vehicle or time, it becomes NULL.
    """
    code = F.translate(_trimmed("qr_code"), string.ascii_lowercase, string.ascii_uppercase)
    backwards = F.timestamp_micros(-F.unix_micros("time_task_created"))
    rows = pickups.withColumn("old_qr_code", F.col("qr_code")).withColumn("qr_code", code).withColumn("_backwards", backwards).transform(pinned)
    is_good = F.coalesce(F.col("qr_code").rlike(r"\A[A-Z0-9]{6}\z") & (F.col("qr_code") != PLACEHOLDER), F.lit(False))
    good, bad = rows.where(is_good), rows.where(~is_good)
    for time, match in (("time_task_created", "_before"), ("_backwards", "_after")):
        bad = asof_backward(bad, good.select("vehicle_id", time, "qr_code"), "vehicle_id", time, time, ["qr_code"], match, strict=False)
    filled = bad.withColumn("qr_code", F.coalesce("_before.qr_code", "_after.qr_code"))
    return good.unionByName(filled.select(good.columns)).drop("_backwards")


def repair_feeds(store: TableStore, curated: dict[str, DataFrame]) -> DataFrame:
    """Write the repaired feeds, which keep the old values beside the new, and both serving tables built from them.

    Returns one row per changed record. Repairing repaired feeds changes nothing.
    """
    fixed, changes = {}, []
    with store.together():
        for spec in FEEDS:
            rows = repaired_vehicles(curated[spec.name])
            rows = repaired_codes(rows) if spec is PICKUPS else rows
            written = store.spark.read.parquet(store.write(f"repaired_{spec.name}", rows))
            fixed[spec.name] = written.select(*spec.column_names)
            old, new = (F.col(c) if spec is PICKUPS else F.lit(None).cast("string") for c in ("old_qr_code", "qr_code"))
            changed = ~F.col("old_vehicle_id").eqNullSafe(F.col("vehicle_id")) | ~old.eqNullSafe(new)
            changes.append(written.where(changed).select(
                F.lit(spec.name).alias("feed"), F.col(spec.key).alias("record_key"), "old_vehicle_id",
                F.col("vehicle_id").alias("new_vehicle_id"), old.alias("old_qr_code"), new.alias("new_qr_code"),
            ))
        refresh_serving_tables(store, fixed["deployments"], fixed["pickups"], fixed["rides"])
    return changes[0].union(changes[1]).union(changes[2])


def damaged_key_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the vehicle ids and codes of all curated feeds; returns what changed."""
    return repair_feeds(TableStore(spark, posixpath.join(output_root(spark), "repaired")), {spec.name: curated_feed(spark, data_dir, spec) for spec in FEEDS})


_TRIM_SQL = "trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_VEHICLE_SQL = f"nullif({_TRIM_SQL.format('vehicle_id')}, '')"

# Reference SQL (DuckDB) over the stored feeds.
DAMAGED_KEY_REPAIR_SQL = f"""WITH {CURATED_FEEDS_SQL},
p AS (SELECT *, {_VEHICLE_SQL} AS v, translate({_TRIM_SQL.format('qr_code')}, '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS c FROM cur_pickups),
q AS (SELECT *, coalesce(regexp_full_match(c, '[A-Z0-9]{{6}}') AND c != '{PLACEHOLDER}', false) AS good FROM p),
g AS (SELECT v, time_task_created AS t, min(c) AS c FROM q WHERE good AND v IS NOT NULL AND time_task_created IS NOT NULL GROUP BY ALL),
b AS (SELECT q.task_id, arg_max(g.c, g.t) FILTER (g.t <= q.time_task_created) AS early, arg_min(g.c, g.t) FILTER (g.t > q.time_task_created) AS late
  FROM q JOIN g ON g.v = q.v WHERE NOT good GROUP BY q.task_id),
r AS (SELECT 'pickups' AS feed, q.task_id AS record_key, vehicle_id AS old_vehicle_id, v AS new_vehicle_id, qr_code AS old_qr_code,
    CASE WHEN good THEN c ELSE coalesce(early, late) END AS new_qr_code FROM q LEFT JOIN b USING (task_id)
  UNION ALL SELECT 'deployments', task_id, vehicle_id, {_VEHICLE_SQL}, NULL, NULL FROM cur_deployments
  UNION ALL SELECT 'rides', ride_id, vehicle_id, {_VEHICLE_SQL}, NULL, NULL FROM cur_rides)
SELECT * FROM r WHERE old_vehicle_id IS DISTINCT FROM new_vehicle_id OR old_qr_code IS DISTINCT FROM new_qr_code"""
