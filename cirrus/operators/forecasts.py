"""Stored forecast days: vintage dedup, series, per-city lookups and trends.

Every ``(city, forecast_date)`` is forecast by several runs (vintages). The
default keeps the earliest vintage, as the original report did when it took
the first row loaded per date; ``vintage='latest'`` keeps the newest.
Inputs are typed forecasts (:func:`cirrus.operators.history.typed_forecasts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import clock_minutes, utc_date
from cirrus.operators.history import FORECAST_VALUE_COLUMNS
from cirrus.operators.metrics import first_cities, top_hottest
from cirrus.operators.ordering import desc_instant, first_per_key, position_within

DEDUPED_COLUMNS = ["city", "forecast_date", *FORECAST_VALUE_COLUMNS, "fetched_at", "id"]
SERIES_COLUMNS = ["city", "forecast_date", "max_temp_c", "min_temp_c", "avg_temp_c",
                  "avg_humidity", "total_rain_mm"]


def vintage_order(vintage: str = "earliest") -> list[Column]:
    if vintage == "earliest":
        first = F.unix_micros("fetched_at")
    elif vintage == "latest":
        first = desc_instant("fetched_at")
    else:
        raise ValueError(f"vintage must be 'earliest' or 'latest', not {vintage!r}")
    return [first, F.col("id")]


def dedupe_forecast(forecasts: DataFrame, vintage: str = "earliest",
                    extra_columns: list[str] | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """One row per exact ``(city, forecast_date)`` over all dates ever stored.

    ``columns`` narrows the carried row (the chosen row is one struct, which
    Spark cannot prune afterwards); by default every stored column is kept.
    """
    base = columns or DEDUPED_COLUMNS
    keep = base + [c for c in (extra_columns or []) if c not in base]
    return first_per_key(forecasts, ["city", "forecast_date"], vintage_order(vintage), keep)


def forecast_series(deduped: DataFrame, from_date=None) -> DataFrame:
    """Each city's forecast as a chronological series with its 0-based ``pos``.

    Rows of one city form one window partition; after dedup a city holds one
    row per target date, so partitions stay small even for a hot city.
    """
    rows = deduped
    if from_date is not None:
        rows = rows.where(F.col("forecast_date") >= F.lit(from_date).cast("date"))
    return position_within(rows.select(*SERIES_COLUMNS), ["city"], [F.col("forecast_date")])


def _forecast_of(cities: DataFrame, forecasts: DataFrame, vintage: str,
                 columns: list[str]) -> DataFrame:
    """Deduplicated forecasts of a handful of cities carrying their ``pos``.

    The city list is at most ``k`` rows, so it is broadcast, and the forecast
    rows are narrowed to those cities before the dedup shuffle.
    """
    narrowed = forecasts.join(F.broadcast(cities.select("city", "pos")), "city")
    return dedupe_forecast(narrowed, vintage, extra_columns=["pos"], columns=columns)


def hottest_forecast(snapshot: DataFrame, forecasts: DataFrame, k: int = 5,
                     vintage: str = "earliest") -> DataFrame:
    """Forecast rows of the ``k`` hottest cities; a city without any is skipped."""
    rows = _forecast_of(top_hottest(snapshot, k), forecasts, vintage, SERIES_COLUMNS)
    return rows.select(*SERIES_COLUMNS, "pos")


def first_cities_forecast(snapshot: DataFrame, forecasts: DataFrame, k: int = 5,
                          vintage: str = "earliest") -> DataFrame:
    """Mean-temperature forecast of the first ``k`` snapshot cities."""
    rows = _forecast_of(first_cities(snapshot, k), forecasts, vintage,
                        ["city", "forecast_date", "avg_temp_c"])
    w = Window.partitionBy("city").orderBy("forecast_date")
    return rows.select("pos", "city", "forecast_date",
                       (F.row_number().over(w) - 1).cast("bigint").alias("day_pos"), "avg_temp_c")


def report_trend(snapshot: DataFrame, forecasts: DataFrame, k: int = 5) -> DataFrame:
    """What the forecast is for the ``k`` hottest cities right now."""
    return hottest_forecast(snapshot, forecasts, k).select(
        "pos", "city", "forecast_date", "avg_temp_c", "min_temp_c", "max_temp_c")


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """How each city-date forecast moved between its first and last vintage."""
    micros, ident = F.unix_micros("fetched_at"), F.col("id")
    revisions = forecasts.groupBy("city", "forecast_date").agg(
        F.countDistinct("fetched_at").alias("n_vintages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by(F.struct("avg_temp_c"), F.struct(micros, ident)).alias("first"),
        F.min_by(F.struct("avg_temp_c"), F.struct(-micros, ident)).alias("last"))
    return revisions.select(
        "city", "forecast_date", F.col("n_vintages").cast("bigint").alias("n_vintages"),
        "first_fetched_at", "last_fetched_at",
        F.col("first.avg_temp_c").alias("first_avg_temp_c"),
        F.col("last.avg_temp_c").alias("last_avg_temp_c"),
        (F.col("last.avg_temp_c") - F.col("first.avg_temp_c")).alias("revision_c"))


def forecast_calendar(forecasts: DataFrame) -> DataFrame:
    """Every vintage's mean temperature per city and target date, longest lead first.

    Of rows that share a city, date and stamp, the one with the smallest id
    counts. A vintage without a mean temperature keeps its place in the lists.
    """
    vintages = forecasts.groupBy("city", "forecast_date", "fetched_at").agg(
        F.min_by(F.struct("avg_temp_c"), "id").alias("value"))
    lists = vintages.groupBy("city", "forecast_date").agg(
        F.array_sort(F.collect_list(F.struct("fetched_at", "value.avg_temp_c"))).alias("vintages"))
    lead = F.transform("vintages", lambda v: F.datediff("forecast_date", utc_date(v["fetched_at"])))
    return lists.select("city", "forecast_date", F.size("vintages").cast("bigint").alias("n_vintages"),
                        F.col("vintages.fetched_at").alias("fetched_at"), lead.alias("lead_days"),
                        F.col("vintages.avg_temp_c").alias("avg_temp_c"))


def day_length(deduped: DataFrame) -> DataFrame:
    """Sunrise and sunset as minutes after midnight and the daylight between."""
    rise, fall = clock_minutes("sunrise"), clock_minutes("sunset")
    return deduped.select("city", "forecast_date", rise.alias("sunrise_min"),
                          fall.alias("sunset_min"), (fall - rise).cast("int").alias("day_length_min"))


def heatwave_streaks(deduped: DataFrame, threshold_c: float = 35.0, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive dates with ``max_temp_c >= threshold_c`` per city.

    Gaps and islands: for hot days, the date minus the day's rank within its
    city is constant along a run of consecutive dates.
    """
    hot = deduped.where(F.col("max_temp_c") >= F.lit(threshold_c)).select(
        "city", "forecast_date", "max_temp_c")
    w = Window.partitionBy("city").orderBy("forecast_date")
    islands = hot.withColumn("run_key", F.date_sub("forecast_date", F.row_number().over(w)))
    runs = islands.groupBy("city", "run_key").agg(
        F.min("forecast_date").alias("start_date"), F.max("forecast_date").alias("end_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.max("max_temp_c").alias("peak_max_temp_c"))
    return runs.where(F.col("n_days") >= min_days).select(
        "city", "start_date", "end_date", "n_days", "peak_max_temp_c")
