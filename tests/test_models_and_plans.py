"""Learned results on made-up rows, estimates against exact values, and plan shapes."""

from __future__ import annotations

import datetime as dt
import math
import random

from cirrus.operators import approx
from cirrus.plans import history

READING_DDL = ("id long, city string, country string, latitude double, longitude double, temp_c double, "
               "feels_like_c double, humidity long, wind_speed_kmh double, wind_direction string, "
               "weather_desc string, visibility_km double, pressure_mb double, uv_index long, fetched_at timestamp")
FORECAST_DDL = ("id long, city string, forecast_date date, max_temp_c double, min_temp_c double, "
                "avg_temp_c double, avg_humidity long, total_rain_mm double, sunrise string, sunset string, "
                "fetched_at timestamp")


def made_up_history(spark, days=40, seed=11):
    """Readings and forecasts where each city's forecast runs a fixed amount too warm.

    All values are made up for the test.
    """
    rng = random.Random(seed)
    bias = {"Alpha": 2.0, "Beta": -1.5, "Gamma": 0.5}
    readings, forecasts, rid = [], [], 0
    start = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    for city, b in bias.items():
        for d in range(days):
            stamp = start + dt.timedelta(days=d)
            truth = 20 + 5 * rng.random()
            rid += 1
            readings.append((rid, city, "X", 1.0, 1.0, truth, truth, 50, 10.0, "N", "Sunny", 10.0, 1000.0, 3, stamp))
            for lead in (0, 1, 2):
                rid += 1
                forecast = truth + b + rng.gauss(0, 0.3)
                forecasts.append((rid, city, stamp.date(), 30.0, 10.0, forecast, 50, 0.0, "", "",
                                  stamp - dt.timedelta(days=lead)))
    return (spark.createDataFrame(readings, READING_DDL), spark.createDataFrame(forecasts, FORECAST_DDL), bias)


def test_hottest_forecast_broadcasts_the_city_list(spark, small_dir):
    plan = history.hottest_forecast(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    df = history.typed_readings(spark, small_dir).where("temp_c between 10 and 20").select("city", "temp_c")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(temp_c), GreaterThanOrEqual(temp_c,10.0)" in plan
    assert "ReadSchema: struct<city:string,temp_c:double>" in plan


def test_request_manifest_is_an_equi_join(spark, small_dir):
    from cirrus.plans import crawl
    df = crawl.request_manifest(spark, small_dir)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "[day#" in plan and "salt#" in plan
