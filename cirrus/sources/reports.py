"""Named report outputs: each write replaces the previous version of that output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "json", "csv")


def output_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_output(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> None:
    """Overwrite the named output with the dataset's rows, as they are partitioned."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(output_path(out_dir, name))


def read_output(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.load(output_path(out_dir, name))
