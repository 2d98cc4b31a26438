"""Pieces shared by the text operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.session import checkpoint_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


# Rows that a task of a small intermediate table holds.
ROWS_PER_TASK = 100_000


def persisted(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads, and tasks that are repeated after an executor is lost, see
    the same rows. ``rows`` is about the number of rows, if known; a small
    table is then kept in as few files as it needs. Spark removes the files
    once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_dir(df.sparkSession)
    return (df if rows is None else df.coalesce(rows // ROWS_PER_TASK + 1)).checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
