"""Readers for the landed input tables, always with a declared schema.

Each table lives as ``<folder>/<name>.parquet`` (a file or a folder of part
files). Only the columns a query selects are read: Parquet column pruning
and filter pushdown come from Catalyst, so readers return the full declared
schema and leave projection to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.session import configure
from cirrus.sources import schemas

INPUTS = {
    "cities": schemas.CITIES,
    "crawl_runs": schemas.CRAWL_RUNS,
    "responses": schemas.RESPONSES,
    "reading_history": schemas.READING_HISTORY,
    "forecast_history": schemas.FORECAST_HISTORY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table with its declared schema; dates derived from it are UTC dates."""
    configure(spark)
    return spark.read.schema(INPUTS[name]).parquet(table_path(folder, name))


def cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "cities")


def crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "crawl_runs")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "responses")


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "reading_history")


def forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "forecast_history")


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a table's files can be streamed.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of part files is streamed as is.
    """
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return path, None
    return folder, f"{name}.parquet"
