"""Cheap-at-scale estimates: distinct counts, quantiles and frequent descriptions.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use the Greenwald-Khanna summaries of ``percentile_approx``; both
merge partial sketches map-side, so no group's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import normalise_description, utc_date
from cirrus.operators.decode import is_2xx
from cirrus.operators.readings import clean_readings

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_city_count(responses: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cities with a 2xx response per UTC fetch day."""
    # Copies of a payload cannot change a distinct count.
    ok = responses.where(is_2xx() & F.col("city").isNotNull() & F.col("fetched_at").isNotNull())
    return ok.groupBy(utc_date("fetched_at").alias("date")).agg(
        F.approx_count_distinct("city", rsd).cast("bigint").alias("approx_cities"))


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact reading counts and estimated 10th, 50th and 90th temperature percentiles per country."""
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    stats = clean_readings(readings).groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"), q.alias("q"))
    return stats.select("country", "n_readings", F.col("q")[0].alias("p10"),
                        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def desc_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised descriptions making up at least ``min_share`` of counted readings.

    Counting per description is a partial-then-final aggregate whose output
    is the (small) set of distinct descriptions; the total is a scalar
    subquery. The counts are exact, which is within any error bound.
    """
    rows = (clean_readings(readings).select(normalise_description("weather_desc").alias("desc_norm"))
            .where(F.col("desc_norm") != ""))
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("desc_norm").agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)
