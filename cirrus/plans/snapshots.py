"""A stored latest-reading-per-city table maintained by merging batches.

Each batch of accepted readings is merged into the newest version of the
table: a new city is inserted, and a stored row is replaced only by a
reading that comes first in order ``fetched_at`` descending, then
``payload_id`` ascending. The result does not depend on how readings are
split into batches or in which order the batches arrive, and re-merging a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import decode, ingest
from cirrus.operators.merge import merge_first, reading_order
from cirrus.session import scratch_path
from cirrus.sources import schemas, tables
from cirrus.sources.store import Warehouse

SNAPSHOT_TABLE = "latest_reading_per_city"


def upsert_snapshot(spark: SparkSession, warehouse: str, batch: DataFrame) -> int:
    """Merge one batch of accepted readings; returns the new table version."""
    wh = Warehouse(spark, warehouse)
    current = wh.read_version(SNAPSHOT_TABLE, schemas.WEATHER_CURRENT)
    merged = merge_first(current, batch.select(*schemas.CURRENT_COLUMNS), ["city"], reading_order())
    return wh.write_version(SNAPSHOT_TABLE, merged)


def read_snapshot_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return Warehouse(spark, warehouse).read_version(SNAPSHOT_TABLE, schemas.WEATHER_CURRENT)


def upsert_snapshot_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's accepted readings into the stored snapshot table and return it."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    readings = ingest.accepted_readings(decode.decode_payloads(tables.responses(spark, data_dir)))
    upsert_snapshot(spark, warehouse, readings)
    return read_snapshot_table(spark, warehouse)
