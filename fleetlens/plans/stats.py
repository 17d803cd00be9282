"""Approximate statistics over curated rides and the lookup log.

These size caches and partitions rather than feed reports, so mergeable
sketches are used where exact answers would need a full shuffle of the values:
``percentile_approx`` for quantiles and HyperLogLog++ (``approx_count_distinct``)
for distinct counts.  Both combine partial results per partition before the
shuffle.  Request counts per key are exact: a partially aggregated ``groupBy``
already ships one row per key and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import ride_distance
from fleetlens.functions.timeparts import utc_date, utc_hour_start
from fleetlens.plans.curated import CURATED_FEEDS_SQL, curated_rides
from fleetlens.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Share of all requests from which a key is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def ride_quantiles(rides: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of gross amount and ride distance, one row per measure and quantile."""
    long = rides.select(
        F.explode(
            F.array(
                F.struct(F.lit("gross_amount").alias("measure"), F.col("gross_amount").alias("value")),
                F.struct(F.lit("ride_distance").alias("measure"), ride_distance().alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value").where(F.col("value").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketched = long.groupBy("measure").agg(F.percentile_approx("value", qs, accuracy).alias("_values"))
    spark = rides.sparkSession
    grid = spark.createDataFrame(
        [(m, i, q) for m in ("gross_amount", "ride_distance") for i, q in enumerate(quantiles)],
        "measure string, _i int, quantile double",
    )
    return grid.join(sketched, "measure", "left").select(
        "measure", "quantile", F.get(F.col("_values"), F.col("_i")).cast("double").alias("value")
    )


def distinct_keys_per_hour(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC hour: exact requests and an estimate of distinct keys, between 1 and the request count."""
    r = requests.where(F.col("lookup_key").isNotNull())
    per_hour = r.groupBy(utc_hour_start("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("lookup_key", rsd).alias("_est")
    )
    return per_hour.select(
        "hour", "requests",
        F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("requests")).cast("long").alias("distinct_keys"),
    )


def heavy_hitters(requests: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Keys taking at least ``share`` of all requests with a key, with their request counts."""
    r = requests.where(F.col("lookup_key").isNotNull())
    per_key = r.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("requests"))
    total = r.count()
    return per_key.where(F.col("requests") >= F.lit(share * total)).select("lookup_key", "requests")


def distinct_vehicles_per_day(rides: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day of ride start: exact rides and an estimate of distinct vehicles, at most the ride count."""
    r = rides.where(F.col("time_ride_start").isNotNull())
    per_day = r.groupBy(utc_date("time_ride_start").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.approx_count_distinct("vehicle_id", rsd).alias("_est")
    )
    return per_day.select("day", "rides", F.least("_est", "rides").cast("long").alias("vehicles"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def approx_ride_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of amount and distance over curated rides."""
    return ride_quantiles(curated_rides(spark, data_dir))


def approx_distinct_keys_per_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and approximate distinct keys per hour of the lookup log."""
    return distinct_keys_per_hour(read_table(spark, data_dir, "lookup_requests"))


def heavy_hitter_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys taking at least one per cent of all requests."""
    return heavy_hitters(read_table(spark, data_dir, "lookup_requests"))


def approx_distinct_vehicles_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and approximate distinct vehicles per day of ride start."""
    return distinct_vehicles_per_day(curated_rides(spark, data_dir))


# Reference SQL (DuckDB) for the exact parts; the estimates are checked against
# exact counts within their stated error.
HEAVY_HITTER_KEYS_SQL = """WITH r AS (SELECT lookup_key FROM lookup_requests WHERE lookup_key IS NOT NULL)
SELECT lookup_key, count(*) AS requests FROM r GROUP BY lookup_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)"""

EXACT_DISTINCT_KEYS_PER_HOUR_SQL = """SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour,
  count(*) AS requests, count(DISTINCT lookup_key) AS distinct_keys
FROM lookup_requests WHERE lookup_key IS NOT NULL GROUP BY 1"""

EXACT_DISTINCT_VEHICLES_PER_DAY_SQL = f"""WITH {CURATED_FEEDS_SQL}
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS day, count(*) AS rides,
  count(DISTINCT vehicle_id) AS vehicles
FROM cur_rides WHERE time_ride_start IS NOT NULL GROUP BY 1"""
