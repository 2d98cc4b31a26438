"""Keyed merges: fold a batch of rows into a stored one-row-per-key table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.operators.ordering import desc_instant, first_per_key


def reading_order() -> list[Column]:
    """Newest first, then lowest arrival number: the order that decides the latest row."""
    return [desc_instant("fetched_at"), F.col("payload_id")]


def forecast_order() -> list[Column]:
    """Newest vintage first, then lowest payload id, then earliest day position."""
    return [desc_instant("fetched_at"), F.col("payload_id"), F.col("day_pos")]


def merge_first(current: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows of ``current`` replaced by batch rows that come first in ``order``.

    New keys are inserted; a key's stored row is replaced only by a row that
    sorts before it, so an older or late row never wins and re-merging the
    same batch changes nothing.
    """
    columns = current.columns
    both = current.unionByName(batch.select(*columns))
    return first_per_key(both, keys, order, columns)


def replace_keys(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is in ``updates`` replaced by the update."""
    columns = current.columns
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*columns))
