"""Typed views of stored readings and forecasts, validity, and double inserts.

The old single-file store kept run stamps and forecast dates as text. The
typed views parse them once and name the arrival number ``id`` (the insert
counter of the old store, or the payload id of an ingested response), which
is the final tie-break of every order below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import parse_iso_date, parse_run_stamp
from cirrus.operators.ingest import HUMIDITY_MAX, HUMIDITY_MIN, TEMP_MAX_C, TEMP_MIN_C

READING_COLUMNS = ["id", "city", "country", "latitude", "longitude", "temp_c", "feels_like_c",
                   "humidity", "wind_speed_kmh", "wind_direction", "weather_desc",
                   "visibility_km", "pressure_mb", "uv_index", "fetched_at"]
FORECAST_VALUE_COLUMNS = ["max_temp_c", "min_temp_c", "avg_temp_c", "avg_humidity",
                          "total_rain_mm", "sunrise", "sunset"]


def typed_readings(reading_history: DataFrame) -> DataFrame:
    """Legacy readings with ``fetched_at`` as a timestamp (NULL if unreadable)."""
    return reading_history.withColumn("fetched_at", parse_run_stamp("fetched_at"))


def readings_from_store(current: DataFrame) -> DataFrame:
    """Stored current readings in the typed-readings shape (``id`` = payload id)."""
    return current.withColumnRenamed("payload_id", "id")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings that pass validation and have a readable stamp.

    Written as plain comparisons (NULL fails a WHERE clause just as the
    coalesced checks do) so that the bounds reach the Parquet scan.
    """
    temp, hum = F.col("temp_c"), F.col("humidity")
    return readings.where((temp >= TEMP_MIN_C) & (temp <= TEMP_MAX_C)
                          & (hum.isNull() | ((hum >= HUMIDITY_MIN) & (hum <= HUMIDITY_MAX)))
                          & F.col("fetched_at").isNotNull())


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Rows equal in every column but ``id`` counted once, keeping the smallest id.

    Grouping on all value columns is a hash aggregate with partial
    aggregation; repeated inserts collapse before the shuffle.
    """
    values = [c for c in readings.columns if c != "id"]
    return readings.groupBy(*values).agg(F.min("id").alias("id")).select(*readings.columns)


def typed_forecasts(forecast_history: DataFrame) -> DataFrame:
    """Legacy forecast days with a real ``forecast_date`` and a readable stamp."""
    return (forecast_history
            .withColumn("forecast_date", parse_iso_date("forecast_date"))
            .withColumn("fetched_at", parse_run_stamp("fetched_at"))
            .where(F.col("forecast_date").isNotNull() & F.col("fetched_at").isNotNull()))


def forecasts_from_store(forecast: DataFrame) -> DataFrame:
    """Stored forecast days in the typed-forecasts shape.

    A payload may list one date twice, so ``id`` holds its number and the
    position of the day.
    """
    return forecast.withColumn("id", F.struct("payload_id", "day_pos")).drop("payload_id", "day_pos")


def double_inserts(history: DataFrame, source: str) -> DataFrame:
    """Groups of two or more rows equal in every column but ``id``.

    One row per group: the kept (smallest) id, the number of copies and the
    other ids in ascending order. Copies of one group are few, so the id
    list is bounded by the number of times one run was re-inserted.
    """
    values = [c for c in history.columns if c != "id"]
    groups = history.groupBy(*values).agg(F.count(F.lit(1)).alias("n_copies"),
                                          F.min("id").alias("kept_id"),
                                          F.array_sort(F.collect_list("id")).alias("ids"))
    return (groups.where(F.col("n_copies") > 1)
            .select(F.lit(source).alias("source"), "kept_id",
                    F.col("n_copies").cast("bigint").alias("n_copies"),
                    F.slice("ids", 2, F.col("n_copies").cast("int") - 1).alias("dropped_ids"),
                    "city", "fetched_at"))
