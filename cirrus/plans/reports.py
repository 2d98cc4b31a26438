"""The reporting job: one snapshot, ten named report outputs.

The snapshot (one row per city) is computed once and checkpointed to the
shared checkpoint folder; every report reads that copy. If there is no valid
reading at all the job raises before writing anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import forecasts as fc
from cirrus.operators import metrics, snapshot as snap
from cirrus.plans import history as hist
from cirrus.session import checkpoint_dir, scratch_path
from cirrus.sources.reports import read_output, write_output
from cirrus.sources.store import Warehouse


# Folder of the reports that are published together.
PUBLISHED = "reports"
# The outputs that make up the dashboard.
DASHBOARD = ["kpis", "wind", "feels_like", "dashboard_forecast"]


class EmptySnapshotError(RuntimeError):
    """No city has a valid stored reading, so there is nothing to report."""


def require_nonempty(snapshot: DataFrame) -> None:
    if snapshot.isEmpty():
        raise EmptySnapshotError("no valid readings: reports were not written")


def report_datasets(snapshot: DataFrame, forecasts: DataFrame,
                    as_of=None) -> dict[str, Callable[[], DataFrame]]:
    """The ten named report outputs over one snapshot and the typed forecasts."""
    return {
        "temperature": lambda: metrics.report_temperature(snapshot),
        "trend": lambda: fc.report_trend(snapshot, forecasts),
        "heatmap": lambda: metrics.report_heatmap(snapshot),
        "humidity": lambda: metrics.humidity_ranking(snapshot),
        "bubble": lambda: metrics.report_bubble(snapshot),
        "bubble_legend": lambda: metrics.wind_legend(snapshot),
        "kpis": lambda: metrics.report_dashboard(snapshot, as_of),
        "wind": lambda: metrics.wind_ranking(snapshot),
        "feels_like": lambda: metrics.feels_like_comparison(snapshot),
        "dashboard_forecast": lambda: fc.first_cities_forecast(snapshot, forecasts),
    }


def write_reports(spark: SparkSession, readings: DataFrame, forecasts: DataFrame, out_dir: str,
                  as_of=None, fmt: str = "parquet") -> DataFrame:
    """Build the snapshot once, write every report, return ``output, n_rows``."""
    checkpoint_dir(spark)
    snapshot = snap.latest_per_city(readings).checkpoint(eager=True)
    require_nonempty(snapshot)
    counts = []
    for name, build in report_datasets(snapshot, forecasts, as_of).items():
        write_output(build(), out_dir, name, fmt)
        counts.append(read_output(spark, out_dir, name, fmt)
                      .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                      .select(F.lit(name).alias("output"), "n_rows"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def publish_reports(spark: SparkSession, readings: DataFrame, forecasts: DataFrame, out_dir: str,
                    as_of=None) -> bool:
    """Replace all ten reports of ``out_dir`` at one instant.

    They are written as a new version, which readers see once it is complete.
    Without any valid reading nothing is written and the result is False.
    """
    checkpoint_dir(spark)
    snapshot = snap.latest_per_city(readings).checkpoint()
    if snapshot.isEmpty():
        return False

    def write(folder: str) -> None:
        for name, build in report_datasets(snapshot, forecasts, as_of).items():
            write_output(build(), folder, name)

    Warehouse(spark, out_dir).publish_version(PUBLISHED, write)
    return True


def published_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The current version of a published report; None before the first one."""
    version = Warehouse(spark, out_dir).latest_version(PUBLISHED)
    return None if version is None else read_output(spark, f"{out_dir}/{PUBLISHED}/version={version}", name)


def run_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                as_of=None) -> DataFrame:
    """Reports over the legacy history tables of ``data_dir``."""
    out_dir = out_dir or scratch_path(spark, "reports")
    return write_reports(spark, hist.typed_readings(spark, data_dir),
                         hist.typed_forecasts(spark, data_dir), out_dir, as_of)


def _single(spark: SparkSession, data_dir: str, name: str, out_dir: str | None, as_of=None) -> DataFrame:
    """Write one named report over the history of ``data_dir`` and return it."""
    out_dir = out_dir or scratch_path(spark, "reports")
    snapshot = hist.history_snapshot(spark, data_dir)
    require_nonempty(snapshot)
    dataset = report_datasets(snapshot, hist.typed_forecasts(spark, data_dir), as_of)[name]()
    write_output(dataset, out_dir, name)
    return read_output(spark, out_dir, name)


def report_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _single(spark, data_dir, "temperature", out_dir)


def report_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _single(spark, data_dir, "trend", out_dir)


def report_heatmap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _single(spark, data_dir, "heatmap", out_dir)


def report_bubble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _single(spark, data_dir, "bubble", out_dir)


def report_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of=None) -> DataFrame:
    """Write the key figures and the panels beside them; return the key figures."""
    checkpoint_dir(spark)
    out_dir = out_dir or scratch_path(spark, "reports")
    snapshot = hist.history_snapshot(spark, data_dir).checkpoint()
    require_nonempty(snapshot)
    datasets = report_datasets(snapshot, hist.typed_forecasts(spark, data_dir), as_of)
    for name in DASHBOARD:
        write_output(datasets[name](), out_dir, name)
    return read_output(spark, out_dir, "kpis")
