"""cirrus: weather observation and forecast analytics on Apache Spark.

The package turns landed weather-API responses into validated history
tables, sets rejected records aside with a reason, rolls hourly forecast
slots up to days and derives report-ready DataFrames (snapshots, rankings,
extremes, normalised metrics, forecast trends and crawl health) from that
history. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and pushes down the
work; the ``plans`` package wires them to tables on disk.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
