"""The whole job in order: tables, legacy migration, ingest, compaction, failed requests, reports.

Stored readings are the migrated legacy readings plus the ingested ones;
reports run over those stored tables with the arrival number (the legacy
insert id or the response's payload id) as the final tie-break. Failed
requests are written beside the reports so that a failed crawl is visible.
An empty snapshot stops the job before any report is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import crawl, history
from cirrus.plans import legacy
from cirrus.plans.ingest import ingest_responses
from cirrus.plans.reports import write_reports
from cirrus.plans.upkeep import compact
from cirrus.session import scratch_path
from cirrus.sources import store, tables
from cirrus.sources.reports import read_output, write_output
from cirrus.sources.store import Warehouse


def run_everything(spark: SparkSession, data_dir: str, warehouse: str, out_dir: str,
                   as_of=None) -> DataFrame:
    """Run the full job over the tables of ``data_dir``; returns ``output, n_rows``."""
    wh = Warehouse(spark, warehouse)
    wh.create_all()
    legacy.migrate_readings(spark, tables.reading_history(spark, data_dir), warehouse)
    legacy.migrate_forecasts(spark, tables.forecast_history(spark, data_dir), warehouse)
    ingest_responses(spark, tables.responses(spark, data_dir), warehouse)
    compact(spark, warehouse)

    failed = crawl.failed_requests(tables.crawl_runs(spark, data_dir), tables.cities(spark, data_dir),
                                   tables.responses(spark, data_dir))
    write_output(failed, out_dir, "failed_requests")
    failed_count = (read_output(spark, out_dir, "failed_requests")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                    .select(F.lit("failed_requests").alias("output"), "n_rows"))

    readings = history.readings_from_store(wh.read(store.CURRENT))
    forecasts = history.forecasts_from_store(wh.read(store.FORECAST))
    report_counts = write_reports(spark, readings, forecasts, out_dir, as_of)
    return report_counts.unionByName(failed_count)


def run_all(spark: SparkSession, data_dir: str, warehouse: str | None = None,
            out_dir: str | None = None) -> DataFrame:
    warehouse = warehouse or scratch_path(spark, "warehouse")
    out_dir = out_dir or scratch_path(spark, "reports")
    return run_everything(spark, data_dir, warehouse, out_dir)
