"""Column functions: coercion, compass, rounding, stamps and clock text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cirrus.functions import (clock_minutes, compass, normalise_description, one_decimal_text,
                              parse_iso_date, parse_run_stamp, round_one_decimal, to_decimal,
                              to_integer, whole_number_text)


def values(spark, expr, inputs, ddl="x string"):
    rows = spark.createDataFrame([(v,) for v in inputs], ddl).select(expr.alias("y")).collect()
    return [r.y for r in rows]


def test_decimal_text(spark):
    got = values(spark, to_decimal("x"), [" 12 ", "1e3", "", "1d", "N/A", "inf", "-0.5", "+5", ".5", "5.", None, "0x1p3", "45.0"])
    assert got == [12.0, 1000.0, None, None, None, None, -0.5, 5.0, 0.5, 5.0, None, None, 45.0]


def test_integer_text(spark):
    got = values(spark, to_integer("x"), ["+5", "12.0", "12.7", "1e3", " 7 ", "-999", None, "99999999999999999999"])
    assert got == [5, None, None, None, 7, -999, None, None]


def test_compass_points(spark):
    got = values(spark, compass("x"), [0, 11, 12, 348, 349, 360, -12, 250, 400, None], "x bigint")
    assert got == ["N", "N", "NNE", "NNW", "N", "N", "NNW", "WSW", "NE", None]


def test_compass_matches_python_rounding(spark):
    points = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
    degrees = list(range(-720, 1081))
    got = values(spark, compass("x"), degrees, "x bigint")
    assert got == [points[round(d / 22.5) % 16] for d in degrees]


def test_one_decimal_rounding_matches_python(spark):
    # Means of integer sums over small counts hit exact binary ties often.
    cases = [s / n for n in range(1, 25) for s in range(-300, 301, 7)] + [22.25, 22.75, 0.15, 2.675, -0.04]
    got = values(spark, round_one_decimal("x"), cases, "x double")
    assert got == [round(v, 1) for v in cases]
    labels = values(spark, one_decimal_text("x"), [31.0, 22.25, -0.04], "x double")
    assert labels == ["31.0", "22.2", "-0.0"]


def test_whole_number_text(spark):
    assert values(spark, whole_number_text("x"), [4.0, 4.5, 5.5, 30.49], "x double") == ["4", "4", "6", "30"]


def test_run_stamps(spark):
    got = values(spark, parse_run_stamp("x"), [
        "2026-07-01T12:27:59.593175+00:00", "2026-07-01T12:27:59+00:00", "2026-07-01 12:27:59",
        "2026-07-01 12:27:59x", "yesterday", None])
    assert [str(v) if v else None for v in got] == [
        "2026-07-01 12:27:59.593175", "2026-07-01 12:27:59", "2026-07-01 12:27:59", None, None, None]


def test_iso_dates(spark):
    got = values(spark, parse_iso_date("x"), ["2026-07-01", "2026-02-30", "2026-7-1", "20260701", "", None])
    assert [str(v) if v else None for v in got] == ["2026-07-01", None, None, None, None, None]


@pytest.mark.parametrize("text,minutes", [("12:05 AM", 5), ("01:30 AM", 90), ("12:00 PM", 720),
                                          ("07:15 PM", 1155), ("", None), ("7:15 PM", None),
                                          ("13:00 PM", None), ("05:10 am", None)])
def test_clock_minutes(spark, text, minutes):
    assert values(spark, clock_minutes("x"), [text]) == [minutes]


def test_description_normalisation(spark):
    got = values(spark, normalise_description("x"), ["  Partly   cloudy ", "PARTLY CLOUDY", "Ciel dégagé", "\tSunny ", ""])
    assert got == ["partly cloudy", "partly cloudy", "ciel dégagé", "sunny", ""]


def test_decimal_guard_stays_in_the_jvm(spark):
    df = spark.range(3).select(to_decimal(F.col("id").cast("string")).alias("y"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
