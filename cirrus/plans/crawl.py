"""Crawl-health queries over the crawl list, the runs and the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import crawl, decode, ingest
from cirrus.operators import payload_fields as fields
from cirrus.sources import tables


def request_manifest(spark: SparkSession, data_dir: str,
                     template: str = crawl.DEFAULT_TEMPLATE) -> DataFrame:
    return crawl.request_manifest(tables.crawl_runs(spark, data_dir), tables.cities(spark, data_dir),
                                  template)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.failed_requests(tables.crawl_runs(spark, data_dir), tables.cities(spark, data_dir),
                                 tables.responses(spark, data_dir))


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.resume_stopped_runs(tables.crawl_runs(spark, data_dir),
                                     tables.cities(spark, data_dir), tables.responses(spark, data_dir))


def fetch_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.fetch_success_rate(tables.crawl_runs(spark, data_dir),
                                    tables.cities(spark, data_dir), tables.responses(spark, data_dir))


def retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.retry_profile(tables.responses(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    return crawl.late_arrivals(tables.responses(spark, data_dir), threshold_seconds)


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.delivery_duplicates(tables.responses(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.city_name_variants(tables.cities(spark, data_dir), tables.crawl_runs(spark, data_dir),
                                    tables.responses(spark, data_dir))


def outage_streaks(spark: SparkSession, data_dir: str, min_runs: int = 2) -> DataFrame:
    return crawl.outage_streaks(tables.crawl_runs(spark, data_dir), tables.cities(spark, data_dir),
                                tables.responses(spark, data_dir), min_runs)


def sweep_latency(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return crawl.sweep_latency(tables.crawl_runs(spark, data_dir), tables.responses(spark, data_dir), k)


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.payload_fields(tables.responses(spark, data_dir))


# ---- decoded responses (no tables written) --------------------------------
def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_payloads(tables.responses(spark, data_dir))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_responses(tables.responses(spark, data_dir))


def extract_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_current(decoded(spark, data_dir))


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.hourly_slots(decoded(spark, data_dir))


def rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rain_totals(decoded(spark, data_dir))
