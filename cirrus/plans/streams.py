"""Streaming queries over a data folder: each drains the landed responses once
(``availableNow``) through its checkpoint and returns the resulting table.

Run the functions of :mod:`cirrus.streaming.jobs` directly with
``available_now=False`` to keep them running as new files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.plans.ingest import stored_current
from cirrus.plans.reports import published_report
from cirrus.session import scratch_path
from cirrus.sources import schemas, tables
from cirrus.streaming import jobs


def _drain(spark: SparkSession, start, data_dir: str, warehouse: str | None,
           checkpoint: str | None) -> str:
    warehouse = warehouse or scratch_path(spark, "warehouse")
    checkpoint = checkpoint or scratch_path(spark, "stream-checkpoint")
    source, pattern = tables.stream_location(spark, data_dir, "responses")
    options = {"pattern": pattern}
    if start is not jobs.stream_ingest:  # which spreads its parsing itself
        options["parse_partitions"] = spark.sparkContext.defaultParallelism
    query = start(spark, source, warehouse, checkpoint, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warehouse


def stream_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stored current readings after streaming every landed response."""
    return stored_current(spark, _drain(spark, jobs.stream_ingest, data_dir, warehouse, checkpoint))


def stream_latest_per_city(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    wh = _drain(spark, jobs.stream_latest_per_city, data_dir, warehouse, checkpoint)
    return jobs.read_state_table(spark, wh, jobs.LATEST_READINGS, schemas.WEATHER_CURRENT)


def stream_forecast_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    wh = _drain(spark, jobs.stream_forecast_latest, data_dir, warehouse, checkpoint)
    return jobs.read_state_table(spark, wh, jobs.LATEST_FORECASTS, schemas.WEATHER_FORECAST)


def stream_quarantine_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    wh = _drain(spark, jobs.stream_quarantine_counts, data_dir, warehouse, checkpoint)
    return jobs.read_state_table(spark, wh, jobs.QUARANTINE_COUNTS, jobs.QUARANTINE_COUNTS_SCHEMA)


def stream_run_completeness(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    wh = _drain(spark, jobs.stream_run_completeness, data_dir, warehouse, checkpoint)
    return jobs.read_state_table(spark, wh, jobs.RUN_COMPLETENESS, jobs.RUN_COMPLETENESS_SCHEMA)


TREND_SCHEMA = "pos bigint, city string, forecast_date date, avg_temp_c double, min_temp_c double, max_temp_c double"


def live_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                 checkpoint: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The trend report after streaming every landed response with live reports."""
    out_dir = out_dir or scratch_path(spark, "reports")
    source, pattern = tables.stream_location(spark, data_dir, "responses")
    query = jobs.live_reports(spark, source, warehouse or scratch_path(spark, "warehouse"), out_dir,
                              checkpoint or scratch_path(spark, "stream-checkpoint"), pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    report = published_report(spark, out_dir, "trend")
    return spark.createDataFrame([], TREND_SCHEMA) if report is None else report
