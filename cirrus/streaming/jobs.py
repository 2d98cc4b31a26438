"""Structured Streaming jobs over landed responses.

Every job reads response files from a folder as they land and survives
restarts through its checkpoint folder:

``stream_ingest``            the batch ingest per micro-batch (``foreachBatch``);
                             batch ids derive from Spark's id of the query and
                             the epoch, so a replayed epoch is skipped or
                             finished, a new checkpoint starts new batches, and
                             redelivered payloads are dropped against the
                             committed tables.
``live_reports``             the same ingest, with all reports replaced after
                             each micro-batch.
``stream_latest_per_city``   newest accepted reading per city; state is one
                             row per city and never expires.
``stream_forecast_latest``   newest forecast day per city and target date.
``stream_quarantine_counts`` rejections per fetch hour and reason; counted in
                             the hour of ``fetched_at`` however late they land.
``stream_run_completeness``  payloads, successes and cities per crawl run.

Stateful results are kept in versioned keyed tables of the warehouse: each
micro-batch's updated keys are merged into the latest version. Merging an
epoch again gives the same rows, so a replayed epoch is simply merged. Counts
belong to the query that made them: a query with a new checkpoint counts from
the beginning and starts its table afresh.
There is no watermark anywhere: nothing is dropped for lateness.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators import decode, ingest
from cirrus.operators.merge import forecast_order, merge_first, reading_order, replace_keys
from cirrus.operators.history import forecasts_from_store, readings_from_store
from cirrus.plans.ingest import CRAWL_BATCH_PREFIX, write_decoded_batch
from cirrus.plans.reports import publish_reports
from cirrus.sources import schemas, store
from cirrus.sources.store import Warehouse

LATEST_READINGS = "stream_latest_per_city"
LATEST_FORECASTS = "stream_forecast_latest"
QUARANTINE_COUNTS = "stream_quarantine_counts"
RUN_COMPLETENESS = "stream_run_completeness"


def responses_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(frame: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _parse_input(stream: DataFrame, parse_partitions: int | None) -> DataFrame:
    """Optionally spread each micro-batch before parsing (for sources with few, large files)."""
    return stream.repartition(parse_partitions) if parse_partitions else stream


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """Spark's id of a streaming query, which its checkpoint keeps across restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


# ---- ingest ----------------------------------------------------------------
def stream_ingest(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                  pattern: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch of landed responses to the stored tables."""
    wh = Warehouse(spark, warehouse)

    def each(batch: DataFrame, epoch_id: int) -> None:
        decoded = decode.decode_payloads(batch).persist()
        try:
            write_decoded_batch(wh, decoded, f"crawl-stream-{_query_id(spark, checkpoint)}-{epoch_id:012d}")
        finally:
            decoded.unpersist()

    stream = responses_stream(spark, source_dir, pattern, max_files_per_trigger)
    return _start(stream, each, checkpoint, "append", available_now)


def live_reports(spark: SparkSession, source_dir: str, warehouse: str, out_dir: str, checkpoint: str,
                 pattern: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Store each micro-batch of landed responses, then replace all reports.

    The reports of a batch are built from the same stored rows, those of the
    crawl, and replaced together. They depend on these rows alone, so neither
    the cut into batches nor a replayed or late payload changes them. Until
    there is a valid reading, no report is written.
    """
    wh = Warehouse(spark, warehouse)

    def each(batch: DataFrame, epoch_id: int) -> None:
        decoded = decode.decode_payloads(batch).persist()
        try:
            write_decoded_batch(wh, decoded, f"crawl-stream-{_query_id(spark, checkpoint)}-{epoch_id:012d}")
        finally:
            decoded.unpersist()
        publish_reports(spark, readings_from_store(wh.read(store.CURRENT, CRAWL_BATCH_PREFIX)),
                        forecasts_from_store(wh.read(store.FORECAST, CRAWL_BATCH_PREFIX)), out_dir)

    stream = responses_stream(spark, source_dir, pattern, max_files_per_trigger)
    return _start(stream, each, checkpoint, "append", available_now)


# ---- keyed latest rows -----------------------------------------------------
def _versioned_sink(wh: Warehouse, name: str, checkpoint: str, merge, of_query: bool = False):
    """foreachBatch sink folding a micro-batch of updated keys into a versioned table.

    With ``of_query``, rows that a query with another checkpoint left are dropped first.
    """
    def each(updates: DataFrame, epoch_id: int) -> None:
        query = _query_id(wh.spark, checkpoint)
        current = wh.read_version(name, updates.schema)
        if of_query and (wh.version_info(name) or {}).get("query") != query:
            current = current.limit(0)
        merged = merge(current, updates).persist()
        try:
            wh.write_version(name, merged, {"query": query, "epoch": epoch_id})
        finally:
            merged.unpersist()

    return each


def stream_latest_per_city(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                           pattern: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True, parse_partitions: int | None = None) -> StreamingQuery:
    """Latest accepted reading per city, maintained as responses land."""
    readings = ingest.accepted_readings(decode.decode_responses(_parse_input(
        responses_stream(spark, source_dir, pattern, max_files_per_trigger), parse_partitions)))
    rank = F.struct(F.col("fetched_at"), (-F.col("payload_id")).alias("neg_id"))
    row = F.struct(*[F.col(c) for c in schemas.CURRENT_COLUMNS])
    latest = (readings.groupBy("city").agg(F.max_by(row, rank).alias("row"))
              .select(*[F.col(f"row.{c}").alias(c) for c in schemas.CURRENT_COLUMNS]))
    sink = _versioned_sink(Warehouse(spark, warehouse), LATEST_READINGS, checkpoint,
                           lambda cur, upd: merge_first(cur, upd, ["city"], reading_order()))
    return _start(latest, sink, checkpoint, "update", available_now)


def stream_forecast_latest(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                           pattern: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True, parse_partitions: int | None = None) -> StreamingQuery:
    """Newest forecast day per city and target date, maintained as responses land."""
    days = ingest.forecast_days(decode.decode_responses(_parse_input(
        responses_stream(spark, source_dir, pattern, max_files_per_trigger), parse_partitions)))
    rank = F.struct(F.col("fetched_at"), (-F.col("payload_id")).alias("neg_id"),
                    (-F.col("day_pos")).alias("neg_day"))
    row = F.struct(*[F.col(c) for c in schemas.FORECAST_COLUMNS])
    latest = (days.groupBy("city", "forecast_date").agg(F.max_by(row, rank).alias("row"))
              .select(*[F.col(f"row.{c}").alias(c) for c in schemas.FORECAST_COLUMNS]))
    sink = _versioned_sink(Warehouse(spark, warehouse), LATEST_FORECASTS, checkpoint,
                           lambda cur, upd: merge_first(cur, upd, ["city", "forecast_date"],
                                                        forecast_order()))
    return _start(latest, sink, checkpoint, "update", available_now)


# ---- counts ------------------------------------------------------------------
def stream_quarantine_counts(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                             pattern: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True, parse_partitions: int | None = None) -> StreamingQuery:
    """Rejections per UTC fetch hour and reason; redeliveries count once.

    One deduplication on (payload, day) feeds one aggregate. ``n_payloads``
    sums a per-row flag marking a payload's first rejection of each reason,
    which equals the number of distinct payloads per reason.
    """
    stream = _parse_input(responses_stream(spark, source_dir, pattern, max_files_per_trigger),
                          parse_partitions)
    rows = (ingest.flagged_quarantine_rows(decode.decode_responses(stream))
            .where(F.col("fetched_at").isNotNull())
            .withColumn("window_start", F.date_trunc("hour", "fetched_at"))
            .dropDuplicates(["payload_id", "day_pos"]))
    counts = rows.groupBy("window_start", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("first_of_reason"), 1)).cast("bigint").alias("n_payloads"))
    sink = _versioned_sink(Warehouse(spark, warehouse), QUARANTINE_COUNTS, checkpoint,
                           lambda cur, upd: replace_keys(cur, upd, ["window_start", "reason"]), of_query=True)
    return _start(counts, sink, checkpoint, "update", available_now)


def stream_run_completeness(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                            pattern: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True, parse_partitions: int | None = None) -> StreamingQuery:
    """Per crawl run: distinct payloads, 2xx payloads, cities served, landing span."""
    stream = responses_stream(spark, source_dir, pattern, max_files_per_trigger)
    payloads = (stream.select("payload_id", "run_id", "status", "landed_at").dropDuplicates(["payload_id"])
                .select("run_id", F.lit(1).alias("payload_hit"),
                        decode.is_2xx().cast("int").alias("ok_hit"), F.lit(0).alias("city_hit"),
                        "landed_at"))
    cities = (stream.where(decode.is_2xx() & F.col("city").isNotNull())
              .select("run_id", "city").dropDuplicates(["run_id", "city"])
              .select("run_id", F.lit(0).alias("payload_hit"), F.lit(0).alias("ok_hit"),
                      F.lit(1).alias("city_hit"), F.lit(None).cast("timestamp").alias("landed_at")))
    runs = payloads.unionByName(cities).groupBy("run_id").agg(
        F.sum("payload_hit").cast("bigint").alias("n_payloads"),
        F.sum("ok_hit").cast("bigint").alias("n_2xx"),
        F.sum("city_hit").cast("bigint").alias("n_cities_ok"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    sink = _versioned_sink(Warehouse(spark, warehouse), RUN_COMPLETENESS, checkpoint,
                           lambda cur, upd: replace_keys(cur, upd, ["run_id"]), of_query=True)
    return _start(runs, sink, checkpoint, "update", available_now)


def read_state_table(spark: SparkSession, warehouse: str, name: str, schema) -> DataFrame:
    return Warehouse(spark, warehouse).read_version(name, schema)


# Output schemas of the keyed tables, for reading them back.
QUARANTINE_COUNTS_SCHEMA = "window_start timestamp, reason string, n_rows bigint, n_payloads bigint"
RUN_COMPLETENESS_SCHEMA = ("run_id bigint, n_payloads bigint, n_2xx bigint, n_cities_ok bigint, "
                           "first_landed_at timestamp, last_landed_at timestamp")
