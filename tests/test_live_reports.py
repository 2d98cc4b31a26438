"""Reports kept up to date by a stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cirrus.operators import decode, history, ingest
from cirrus.plans.reports import DASHBOARD, published_report, report_datasets
from cirrus.operators.snapshot import latest_per_city
from cirrus.sources import tables
from cirrus.streaming import jobs


def contents(frame) -> list[str]:
    return sorted(str(row) for row in frame.drop("as_of").collect())


def test_live_reports_equal_those_over_all_responses(spark, small_dir, scratch):
    source, wh, out, checkpoint = (os.path.join(scratch, name) for name in ("landed", "wh", "out", "checkpoint"))
    landed = tables.responses(spark, small_dir)
    usable = F.coalesce(F.col("status") == 200, F.lit(False))

    def land_and_stream(rows) -> None:
        rows.coalesce(1).write.mode("append").parquet(source)
        jobs.live_reports(spark, source, wh, out, checkpoint).awaitTermination()

    land_and_stream(landed.where(~usable))
    assert published_report(spark, out, "trend") is None  # nothing to report yet, and the stream goes on
    late = usable & (F.pmod(F.xxhash64("payload_id"), F.lit(3)) == 0)
    land_and_stream(landed.where(usable & ~late))
    first = contents(published_report(spark, out, "trend"))
    land_and_stream(landed.where(late | (F.col("payload_id") % 7 == 0)))  # late rows and redelivered ones

    decoded = decode.decode_payloads(landed)
    snapshot = latest_per_city(history.readings_from_store(ingest.accepted_readings(decoded))).cache()
    expected = report_datasets(snapshot, history.forecasts_from_store(ingest.forecast_days(decoded)))
    assert len(expected) == 10 and set(DASHBOARD) < set(expected)
    for name in expected:
        assert contents(published_report(spark, out, name)) == contents(expected[name]()), name
    assert first and contents(published_report(spark, out, "trend"))


def test_a_date_listed_twice_gives_its_first_day(spark):
    rows = [(7, day, "Town", None, "2026-09-02", float(day)) for day in (2, 0, 1)]
    days = spark.createDataFrame(rows, "payload_id long, day_pos int, city string, fetched_at timestamp, forecast_date string, v double")
    typed = history.forecasts_from_store(days)
    assert typed.orderBy("id").first().v == 0.0 and typed.columns[-1] == "id"
