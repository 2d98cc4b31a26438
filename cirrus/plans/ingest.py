"""The crawl ingest job: landed responses into the stored tables.

One job decodes every response once, checkpoints the decoded payloads to
the shared checkpoint folder (so the three table writes and the run report
share one parse and survive lost executors), drops payloads an earlier
batch already stored, appends readings, forecast days and rejections as one
batch, and commits the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions import utc_date
from cirrus.operators import decode, ingest, skill
from cirrus.session import checkpoint_dir, scratch_path
from cirrus.sources import schemas, store, tables
from cirrus.sources.store import Warehouse

CRAWL_BATCH_PREFIX = "crawl-"


@dataclass
class IngestResult:
    batch_id: str
    summary: DataFrame
    stored: bool


def processed_payloads(wh: Warehouse) -> DataFrame:
    """``(fetch_date, payload_id)`` of payloads a crawl batch already stored.

    Every usable 2xx payload leaves exactly one such row: its reading in the
    current table or its archive, or a reading- or payload-level rejection in
    quarantine.
    ``fetch_date`` is the stored tables' partition column, so filtering on
    it prunes the stored side to the days present in a new batch instead of
    reading every stored id.
    """
    key = [schemas.FETCH_DATE, "payload_id"]
    current, archived = (wh.read(spec, CRAWL_BATCH_PREFIX, with_partitions=True).select(*key)
                         for spec in (store.CURRENT, store.ARCHIVED_CURRENT))
    rejected = (wh.read(store.QUARANTINE, CRAWL_BATCH_PREFIX, with_partitions=True)
                .where(F.col("day_pos").isNull()).select(*key))
    return current.unionByName(archived).unionByName(rejected)


def unprocessed(wh: Warehouse, decoded: DataFrame) -> DataFrame:
    """Decoded payloads that no committed crawl batch has stored yet."""
    done = processed_payloads(wh)
    keyed = decoded.withColumn(schemas.FETCH_DATE, utc_date("fetched_at"))
    # The batch's fetch days (at most one value per day) become a partition
    # filter, so only those days of the stored tables are read. The decoded
    # batch is checkpointed or persisted by the callers, so this is cheap.
    days = [r[0] for r in keyed.where(F.col(schemas.FETCH_DATE).isNotNull())
            .select(schemas.FETCH_DATE).distinct().collect()]
    relevant = done.where(F.col(schemas.FETCH_DATE).isin(days))
    stamped = keyed.where(F.col(schemas.FETCH_DATE).isNotNull()).join(
        relevant, [schemas.FETCH_DATE, "payload_id"], "left_anti")
    # Payloads without a stamp are stored only as rejections, in the NULL-date partition.
    unstamped = keyed.where(F.col(schemas.FETCH_DATE).isNull()).join(
        done.where(F.col(schemas.FETCH_DATE).isNull()).select("payload_id"), "payload_id", "left_anti")
    return stamped.unionByName(unstamped).drop(schemas.FETCH_DATE)


def write_decoded_batch(wh: Warehouse, decoded: DataFrame, batch_id: str) -> None:
    """Append one batch of decoded payloads to all three tables and commit it.

    If stored days are replaced meanwhile, the batch is compared with the new
    ones and written again.
    """
    wh.create_all()
    while not wh.is_committed(batch_id):
        wh.begin(batch_id)
        # Persisted only to share one anti-join between the three writes; a lost
        # block is recomputed from the checkpointed or persisted input.
        fresh = unprocessed(wh, decoded).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.append(store.CURRENT, ingest.accepted_readings(fresh), batch_id)
            wh.append(store.FORECAST, ingest.forecast_days(fresh), batch_id)
            wh.append(store.QUARANTINE, ingest.quarantine_rows(fresh), batch_id)
        finally:
            fresh.unpersist()
        try:
            wh.commit(batch_id, [s.name for s in store.STORED])
        except store.StoreChanged:
            continue


def ingest_responses(spark: SparkSession, responses: DataFrame, warehouse: str,
                     batch_id: str | None = None) -> IngestResult:
    """Ingest a table of landed responses as one committed batch.

    Re-running over the same responses stores nothing twice: payloads that a
    committed crawl batch already holds are skipped, and a retried
    ``batch_id`` writes anew what its failed attempt left unfinished.
    """
    wh = Warehouse(spark, warehouse)
    batch_id = batch_id or store.new_batch_id(CRAWL_BATCH_PREFIX.rstrip("-"))
    checkpoint_dir(spark)
    decoded = decode.without_slots(decode.decode_payloads(responses)).checkpoint(eager=True)
    already = wh.is_committed(batch_id)
    write_decoded_batch(wh, decoded, batch_id)
    return IngestResult(batch_id, ingest.run_summary(decoded), not already)


def stored_current(spark: SparkSession, warehouse: str) -> DataFrame:
    return Warehouse(spark, warehouse).read(store.CURRENT, CRAWL_BATCH_PREFIX)


def stored_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    return Warehouse(spark, warehouse).read(store.FORECAST, CRAWL_BATCH_PREFIX)


def stored_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    return Warehouse(spark, warehouse).read(store.QUARANTINE, CRAWL_BATCH_PREFIX)


# ---- queries over a data folder -------------------------------------------
def _ingest_folder(spark: SparkSession, data_dir: str, warehouse: str | None) -> tuple[str, IngestResult]:
    warehouse = warehouse or scratch_path(spark, "warehouse")
    return warehouse, ingest_responses(spark, tables.responses(spark, data_dir), warehouse)


def ingest_batch(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest every landed response once and report per run what was stored."""
    _, result = _ingest_folder(spark, data_dir, warehouse)
    return result.summary


def ingest_current(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest, then return the stored current-reading table."""
    warehouse, _ = _ingest_folder(spark, data_dir, warehouse)
    return stored_current(spark, warehouse)


def ingest_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest, then return the stored forecast table."""
    warehouse, _ = _ingest_folder(spark, data_dir, warehouse)
    return stored_forecast(spark, warehouse)


def quarantine_rejects(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest, then return the stored quarantine table."""
    warehouse, _ = _ingest_folder(spark, data_dir, warehouse)
    return stored_quarantine(spark, warehouse)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per UTC fetch day and reason (rows without a stamp under a NULL date)."""
    rows = ingest.quarantine_rows(decode.decode_payloads(tables.responses(spark, data_dir)))
    return rows.groupBy(utc_date("fetched_at").alias("date"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("payload_id").cast("bigint").alias("n_payloads"),
        F.countDistinct("city").cast("bigint").alias("n_cities"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly forecast values per city and time of day."""
    slots = ingest.hourly_slots(decode.decode_payloads(tables.responses(spark, data_dir)))
    return (slots.where(F.col("time_hhmm").isNotNull())
            .groupBy("city", "time_hhmm").agg(
                F.count(F.lit(1)).cast("bigint").alias("n_slots"),
                F.avg("temp_c").alias("mean_temp_c"), F.avg("humidity").alias("mean_humidity"),
                F.avg("precip_mm").alias("mean_precip_mm")))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours ahead the hourly forecast beats assuming that the temperature stays."""
    checkpoint_dir(spark)
    decoded = decode.decode_payloads(tables.responses(spark, data_dir))
    return skill.forecast_skill(skill.usable_payloads(decoded).checkpoint(), tables.cities(spark, data_dir))
