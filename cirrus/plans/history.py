"""Queries over the stored reading and forecast history of a data folder.

Each function takes a session and the folder that holds the tables
(``reading_history.parquet``, ``forecast_history.parquet``, ``cities.parquet``)
and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import forecasts as fc
from cirrus.operators import history, metrics, neighbours, readings, snapshot
from cirrus.operators import temperature_map as grid
from cirrus.sources import tables


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.typed_readings(tables.reading_history(spark, data_dir))


def typed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.typed_forecasts(tables.forecast_history(spark, data_dir))


def history_snapshot(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    """The snapshot of the folder's history, carrying only the columns a query needs.

    The latest row per city is picked as one struct, which Spark cannot
    prune afterwards, so each query names its columns up front; the Parquet
    scan then reads only those plus what validation needs.
    """
    base = ["id", "city", "fetched_at"]
    columns = base + [c for c in needed if c not in base] if needed else None
    return snapshot.latest_per_city(typed_readings(spark, data_dir), columns)


# ---- snapshot and its derivatives ---------------------------------------
def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_snapshot(spark, data_dir)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The snapshot at ``as_of``; by default halfway between the oldest and newest stamp."""
    rows = typed_readings(spark, data_dir)
    if as_of is None:
        valid = history.valid_readings(rows)
        lo = valid.agg(F.min(F.unix_micros("fetched_at"))).scalar()
        hi = valid.agg(F.max(F.unix_micros("fetched_at"))).scalar()
        as_of = F.timestamp_micros(lo + F.floor((hi - lo) / 2))
    return snapshot.snapshot_as_of(rows, as_of)


def temperature_map(spark: SparkSession, data_dir: str, step_deg: float = 0.5,
                    max_km: float = 200.0) -> DataFrame:
    return grid.temperature_map(tables.cities(spark, data_dir), history_snapshot(spark, data_dir, "temp_c"),
                                step_deg, max_km)


def stale_cities(spark: SparkSession, data_dir: str, as_of=None,
                 max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    return snapshot.stale_cities(tables.cities(spark, data_dir), typed_readings(spark, data_dir),
                                 as_of, max_age)


def temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.temperature_ranking(history_snapshot(spark, data_dir, "temp_c"))


def humidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.humidity_ranking(history_snapshot(spark, data_dir, "humidity"))


def wind_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.wind_ranking(history_snapshot(spark, data_dir, "wind_speed_kmh"))


def top_hottest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return metrics.top_hottest(history_snapshot(spark, data_dir, "temp_c"), k)


def first_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return metrics.first_cities(history_snapshot(spark, data_dir, "city"), k)


def mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_temperature(history_snapshot(spark, data_dir, "temp_c"))


def city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.city_count(history_snapshot(spark, data_dir, "city"))


def current_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.current_extremes(history_snapshot(spark, data_dir, "temp_c", "humidity", "wind_speed_kmh"))


def feels_like_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.feels_like_comparison(history_snapshot(spark, data_dir, "temp_c", "feels_like_c"))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.country_summary(history_snapshot(spark, data_dir, "country", "temp_c", "humidity"))


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_matrix(history_snapshot(spark, data_dir, "temp_c", "humidity", "wind_speed_kmh", "feels_like_c"))


def wind_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.wind_legend(history_snapshot(spark, data_dir, "wind_speed_kmh"))


# ---- forecasts -----------------------------------------------------------
def dedupe_forecast(spark: SparkSession, data_dir: str, vintage: str = "earliest") -> DataFrame:
    return fc.dedupe_forecast(typed_forecasts(spark, data_dir), vintage)


def latest_vintage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.dedupe_forecast(typed_forecasts(spark, data_dir), "latest")


def forecast_series(spark: SparkSession, data_dir: str, from_date=None) -> DataFrame:
    return fc.forecast_series(dedupe_forecast(spark, data_dir), from_date)


def hottest_forecast(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return fc.hottest_forecast(history_snapshot(spark, data_dir, "temp_c"), typed_forecasts(spark, data_dir), k)


def first_cities_forecast(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return fc.first_cities_forecast(history_snapshot(spark, data_dir, "city"),
                                    typed_forecasts(spark, data_dir), k)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_revisions(typed_forecasts(spark, data_dir))


def city_forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_calendar(typed_forecasts(spark, data_dir))


def day_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.day_length(dedupe_forecast(spark, data_dir))


def heatwave_streaks(spark: SparkSession, data_dir: str, threshold_c: float = 35.0,
                     min_days: int = 2) -> DataFrame:
    return fc.heatwave_streaks(dedupe_forecast(spark, data_dir), threshold_c, min_days)


# ---- reading statistics --------------------------------------------------
def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_city_summary(typed_readings(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.rolling_temperature(daily_city_summary(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return readings.temperature_anomalies(typed_readings(spark, data_dir), threshold)


def humidity_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    return readings.humidity_anomalies(typed_readings(spark, data_dir), threshold)


def monthly_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.monthly_climate(tables.cities(spark, data_dir), daily_city_summary(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str, max_km: float = 200.0) -> DataFrame:
    return neighbours.neighbour_check(tables.cities(spark, data_dir), typed_readings(spark, data_dir), max_km)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.wind_rose(typed_readings(spark, data_dir))


def weather_desc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.weather_desc_frequency(typed_readings(spark, data_dir))


def coordinate_mismatch(spark: SparkSession, data_dir: str, max_km: float = 50.0) -> DataFrame:
    return readings.coordinate_mismatch(tables.cities(spark, data_dir),
                                        typed_readings(spark, data_dir), max_km)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.forecast_accuracy(typed_readings(spark, data_dir), typed_forecasts(spark, data_dir))


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.city_temperature_trend(daily_city_summary(spark, data_dir))


def legacy_double_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    rh = history.double_inserts(tables.reading_history(spark, data_dir), "reading_history")
    fh = history.double_inserts(tables.forecast_history(spark, data_dir), "forecast_history")
    return rh.unionByName(fh)
