"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from cirrus.compare import diff
from cirrus.plans import crawl, history, ingest, reports, snapshots, streams, upkeep
from cirrus.plans.sql import reference_sql

INPUTS = ["cities", "crawl_runs", "responses", "reading_history", "forecast_history"]
QUERIES = {
    **{name: getattr(history, name) for name in [
        "latest_per_city", "snapshot_as_of", "stale_cities", "temperature_ranking", "humidity_ranking",
        "wind_ranking", "top_hottest", "first_cities", "mean_temperature", "city_count",
        "current_extremes", "feels_like_comparison", "country_summary", "metric_matrix", "wind_legend",
        "dedupe_forecast", "latest_vintage_forecast", "forecast_series", "hottest_forecast",
        "first_cities_forecast", "forecast_revisions", "day_length", "heatwave_streaks",
        "daily_city_summary", "rolling_temperature", "temperature_anomalies", "wind_rose",
        "weather_desc_frequency", "coordinate_mismatch", "forecast_accuracy", "city_temperature_trend",
        "legacy_double_inserts", "humidity_anomalies", "monthly_climate_report", "neighbour_check",
        "city_forecast_calendar", "temperature_map"]},
    **{name: getattr(crawl, name) for name in [
        "request_manifest", "failed_requests", "resume_stopped_runs", "fetch_success_rate",
        "retry_profile", "late_arrivals", "delivery_duplicates", "city_name_variants", "outage_streaks",
        "sweep_latency"]},
    **{name: getattr(reports, name) for name in [
        "report_temperature", "report_trend", "report_heatmap", "report_bubble"]},
    # The reference stamps the cards with the newest stored reading.
    "report_dashboard": lambda spark, folder: reports.report_dashboard(
        spark, folder, as_of=history.latest_per_city(spark, folder).agg({"fetched_at": "max"}).first()[0]),
    **{name: getattr(crawl, name) for name in [
        "parse_responses", "extract_current", "explode_hourly", "rain_totals"]},
    **{name: getattr(ingest, name) for name in [
        "ingest_current", "ingest_forecast", "quarantine_rejects", "quarantine_summary", "hourly_profile",
        "ingest_batch", "forecast_skill"]},
    **{name: getattr(upkeep, name) for name in ["archive_history", "merge_city_spellings"]},
    **{name: getattr(streams, name) for name in [
        "stream_ingest", "stream_latest_per_city", "stream_forecast_latest", "stream_quarantine_counts",
        "stream_run_completeness"]},
    "upsert_snapshot_table": snapshots.upsert_snapshot_table,
}
SQL = reference_sql()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_every_reference_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    expected = duck(path).execute(SQL[name]).df()
    actual = QUERIES[name](spark, path).toPandas()
    assert diff(actual, expected) is None, diff(actual, expected)
