"""The snapshot: the newest valid reading of every city, and what derives from it.

Snapshot order is ``fetched_at`` descending, then ``id`` ascending. Many
readings share one run stamp, so the arrival number decides ties.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.operators.history import valid_readings
from cirrus.operators.ordering import desc_instant, first_per_key

SNAPSHOT_COLUMNS = ["id", "city", "country", "latitude", "longitude", "temp_c", "feels_like_c",
                    "humidity", "wind_speed_kmh", "weather_desc", "fetched_at"]


def snapshot_order() -> list[Column]:
    """Ascending sort components of snapshot order."""
    return [desc_instant("fetched_at"), F.col("id")]


def latest_per_city(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per exact city: its first valid reading in snapshot order."""
    return first_per_key(valid_readings(readings), ["city"], snapshot_order(),
                         columns or SNAPSHOT_COLUMNS)


def snapshot_as_of(readings: DataFrame, as_of) -> DataFrame:
    """The snapshot as it stood at ``as_of``: only readings stamped at or before it."""
    cutoff = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return latest_per_city(readings.where(F.col("fetched_at") <= cutoff))


def stale_cities(cities: DataFrame, readings: DataFrame, as_of=None,
                 max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    """Listed cities active at ``as_of`` whose newest valid reading is missing or too old.

    ``as_of`` defaults to the newest stamp among valid readings, evaluated as
    a scalar subquery inside the plan, never collected to the driver.
    """
    valid = valid_readings(readings)
    if as_of is None:
        instant = valid.agg(F.max("fetched_at")).scalar()
    else:
        instant = F.lit(as_of).cast("timestamp")
    last = (valid.where(F.col("fetched_at") <= instant)
            .groupBy("city").agg(F.max("fetched_at").alias("last_fetched_at")))
    active = (cities.select("city", "active_from", "active_to")
              .where((F.col("active_from") <= instant)
                     & (F.col("active_to").isNull() | (F.col("active_to") > instant))))
    limit_micros = int(max_age.total_seconds() * 1_000_000)
    age_micros = F.unix_micros(instant) - F.unix_micros("last_fetched_at")
    return (active.join(last, "city", "left")
            .where(F.col("last_fetched_at").isNull() | (age_micros > F.lit(limit_micros)))
            .select("city", "last_fetched_at",
                    (age_micros / F.lit(3_600_000_000.0)).alias("age_hours")))
