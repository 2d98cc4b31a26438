"""Upkeep of the stored tables: compaction, repair, archive and city names.

Frequent small ingests leave a partition per batch and day, and every read
opens them all. :func:`compact` rewrites finished days so that each is one
batch again. :func:`rebuild_days` replaces the stored rows of chosen days by
what the landed responses give, after a parser fix or a damaged batch.
:func:`archive` moves old rows that no report can show any more out of the way,
and :func:`merge_spellings` gives rows stored under a variant of a city's name
the listed one. All write the new rows beside the old ones and publish them
with one marker, so the old rows stay readable if the job dies.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions import fold_name, utc_date
from cirrus.operators import decode, ingest
from cirrus.plans.ingest import CRAWL_BATCH_PREFIX, ingest_responses
from cirrus.session import checkpoint_dir, scratch_path
from cirrus.sources import schemas, store, tables
from cirrus.sources.store import Replacement, Warehouse

STORED_NAMES = {"current": store.CURRENT, "forecast": store.FORECAST, "quarantine": store.QUARANTINE}
ARCHIVES = {store.CURRENT: store.ARCHIVED_CURRENT, store.FORECAST: store.ARCHIVED_FORECAST}


def _writer() -> Column:
    """The kind of job that wrote a row, from its batch."""
    return F.concat(F.substring_index(schemas.BATCH, "-", 1), F.lit("-"))


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hold each finished fetch day of the stored tables as one batch.

    A day is finished if it lies before the newest fetch day of any table; the
    newest day and rows without a stamp stay as they are. Rows migrated from
    the old store and rows of the crawl are told apart by their batches, so a
    day with both keeps one of each. Days that are one batch already aren't
    read. Returns the finished days as ``stored_table, fetch_date, n_rows``.
    """
    wh = Warehouse(spark, warehouse)
    replacement = Replacement(wh)
    newest = max((part.fetch_date for parts in replacement.partitions.values() for part in parts if part.fetch_date),
                 default=None)
    changed = False
    for spec in store.STORED:
        days: dict[tuple, list[store.Partition]] = {}
        for part in replacement.partitions[spec.name]:
            if part.fetch_date and part.fetch_date < newest:
                days.setdefault((part.fetch_date, part.writer), []).append(part)
        split = [part for parts in days.values() if len(parts) > 1 for part in parts]
        if not split:
            continue
        rows = wh.read_partitions(spec, [part.path for part in split])
        replacement.write(spec, rows.withColumn("writer", _writer()), sorted({part.writer for part in split}))
        replacement.drop(spec, split)
        changed = True
    if changed:
        replacement.publish()
    counts = [wh.read(spec, with_partitions=True).where(F.col(schemas.FETCH_DATE) < F.lit(newest))
              .groupBy(schemas.FETCH_DATE).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("stored_table"), schemas.FETCH_DATE, "n_rows")
              for name, spec in STORED_NAMES.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def rebuild_days(spark: SparkSession, responses: DataFrame, warehouse: str,
                 from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Replace the stored crawl rows of fetch days by what ``responses`` give.

    ``from_date`` and ``to_date`` are UTC dates of ``fetched_at``, both
    included; by default the oldest and the newest in ``responses``. Other
    days, rows without a stamp and migrated rows stay as they are; archived
    rows of these days are stored again. Returns,
    for each of these days that occurs in ``responses``, its successful
    payloads and the rows that the three tables now hold:
    ``fetch_date, n_2xx, n_readings, n_forecast_days, n_rejects``.
    """
    day = utc_date("fetched_at")
    span = responses.agg(F.min(day), F.max(day)).first()
    first, last = from_date or span[0], to_date or span[1]
    checkpoint_dir(spark)
    # Without any stamped response and any given date there is no day to rebuild.
    landed = responses.where(day.between(F.lit(first), F.lit(last)))
    decoded = decode.without_slots(decode.decode_payloads(landed)).checkpoint()
    wh = Warehouse(spark, warehouse)
    wh.create_all()
    if first is not None and last is not None:
        replacement = Replacement(wh)
        for spec, rows in ((store.CURRENT, ingest.accepted_readings(decoded)),
                           (store.FORECAST, ingest.forecast_days(decoded)),
                           (store.QUARANTINE, ingest.quarantine_rows(decoded))):
            for old in (spec, ARCHIVES.get(spec, spec)):
                replacement.drop(old, [part for part in replacement.partitions[old.name]
                                       if part.writer == CRAWL_BATCH_PREFIX and part.fetch_date
                                       and first <= part.fetch_date <= last])
            replacement.write(spec, rows.withColumn(schemas.FETCH_DATE, day).withColumn("writer", F.lit(CRAWL_BATCH_PREFIX)),
                              [CRAWL_BATCH_PREFIX])
        replacement.publish()
    found = decoded.groupBy(day.alias(schemas.FETCH_DATE)).agg(F.count(F.when(decode.is_2xx(), 1)).alias("n_2xx"))
    for column, spec in (("n_readings", store.CURRENT), ("n_forecast_days", store.FORECAST), ("n_rejects", store.QUARANTINE)):
        stored = (wh.read(spec, CRAWL_BATCH_PREFIX, with_partitions=True)
                  .groupBy(schemas.FETCH_DATE).agg(F.count(F.lit(1)).alias(column)))
        found = found.join(stored, schemas.FETCH_DATE, "left").fillna(0, [column])
    return found


def _with_shown(spec: store.TableSpec, old: DataFrame, everything: DataFrame) -> DataFrame:
    """``old`` rows with ``shown``: whether a report may still need them.

    Reports show the newest reading of a city and the earliest forecast of a
    city's day; rows that aren't old count in both orders.
    """
    if spec is store.CURRENT:
        keys, order = ["city"], F.struct((-F.unix_micros("fetched_at")).alias("at"), "payload_id")
    else:
        keys, order = ["city", "forecast_date"], F.struct(F.unix_micros("fetched_at").alias("at"), "payload_id", "day_pos")
    first = everything.where(F.col("fetched_at").isNotNull()).groupBy(*keys).agg(F.min(order).alias("first"))
    return old.join(first, keys, "left").withColumn("shown", F.coalesce(order == F.col("first"), F.lit(True))).drop("first")


def archive(spark: SparkSession, warehouse: str, keep_days: int = 30) -> DataFrame:
    """Move rows that no report can show any more into the archive tables.

    Old are fetch days more than ``keep_days`` before the newest one of the
    current and forecast tables. Rows without a stamp are never old. Days
    without a row to move are left as they are. Returns, for each old day,
    what stayed and what this run moved: ``stored_table, fetch_date, n_kept,
    n_archived``.
    """
    checkpoint_dir(spark)
    wh = Warehouse(spark, warehouse)
    replacement = Replacement(wh)
    stored = {spec: replacement.partitions[spec.name] for spec in ARCHIVES}
    newest = max((part.fetch_date for parts in stored.values() for part in parts if part.fetch_date), default=None)
    reports, changed = [], False
    for spec, archived in ARCHIVES.items():
        old = [part for part in stored[spec] if part.fetch_date and part.fetch_date < newest - timedelta(days=keep_days)]
        everything = wh.read_partitions(spec, [part.path for part in stored[spec]])
        rows = _with_shown(spec, wh.read_partitions(spec, [part.path for part in old]), everything)
        counts = rows.groupBy(schemas.FETCH_DATE, schemas.BATCH).agg(
            F.count_if("shown").alias("n_kept"), F.count_if(~F.col("shown")).alias("n_archived")).checkpoint()
        name = next(name for name, known in STORED_NAMES.items() if known is spec)
        reports.append(counts.groupBy(F.lit(name).alias("stored_table"), schemas.FETCH_DATE).agg(
            F.sum("n_kept").alias("n_kept"), F.sum("n_archived").alias("n_archived")))
        # One row per partition that has something to move.
        found = {tuple(row) for row in counts.where("n_archived > 0").select(schemas.FETCH_DATE, schemas.BATCH).collect()}
        split = [part for part in old if (part.fetch_date, part.batch) in found]
        if split:
            rows = _with_shown(spec, wh.read_partitions(spec, [part.path for part in split]), everything)
            rows, writers = rows.withColumn("writer", _writer()), sorted({part.writer for part in split})
            replacement.write(spec, rows.where("shown"), writers)
            replacement.write(archived, rows.where("not shown"), writers)
            replacement.drop(spec, split)
            changed = True
    if changed:
        replacement.publish()
    return reports[0].unionByName(reports[1])


def merge_spellings(spark: SparkSession, cities: DataFrame, warehouse: str) -> DataFrame:
    """Give stored readings and forecast days under a variant of a listed city its listed name.

    A variant differs only by case or outer spaces. One that fits several
    listed cities is left alone, as are names that fit none. Partitions
    without a variant aren't rewritten. Returns one row per changed spelling:
    ``variant, city, n_readings, n_forecast_days``.
    """
    checkpoint_dir(spark)
    wh = Warehouse(spark, warehouse)
    replacement = Replacement(wh)
    counted = {store.CURRENT: "n_readings", store.FORECAST: "n_forecast_days"}
    stored = {spec: wh.read_partitions(spec, [part.path for part in replacement.partitions[spec.name]]) for spec in counted}
    names = [rows.groupBy(F.col("city").alias("variant")).agg(*[
        F.count(F.lit(1) if other is spec else F.lit(None)).alias(column) for other, column in counted.items()])
        for spec, rows in stored.items()]
    names = names[0].unionByName(names[1]).groupBy("variant").agg(*[F.sum(column).alias(column) for column in counted.values()])
    listed = cities.select("city").where(F.col("city").isNotNull()).distinct()
    merged = (names.join(listed, F.col("variant") == F.col("city"), "left_anti").withColumn("key", fold_name("variant"))
              .join(listed.withColumn("key", fold_name("city")), "key")
              .groupBy("variant", *counted.values()).agg(F.min("city").alias("listed"), F.count(F.lit(1)).alias("n"))
              .where("n = 1").select("variant", "listed", *counted.values()).checkpoint())
    changed = False
    for spec, rows in stored.items():
        found = {tuple(row) for row in rows.join(merged, F.col("city") == F.col("variant"), "left_semi")
                 .select(schemas.FETCH_DATE, schemas.BATCH).distinct().collect()}
        split = [part for part in replacement.partitions[spec.name] if (part.fetch_date, part.batch) in found]
        if split:
            rows = (wh.read_partitions(spec, [part.path for part in split])
                    .join(merged.select("variant", "listed"), F.col("city") == F.col("variant"), "left")
                    .withColumn("city", F.coalesce("listed", "city")).withColumn("writer", _writer()))
            replacement.write(spec, rows, sorted({part.writer for part in split}))
            replacement.drop(spec, split)
            changed = True
    if changed:
        replacement.publish()
    return merged.withColumnRenamed("listed", "city")


# ---- queries over a data folder -------------------------------------------
def archive_history(spark: SparkSession, data_dir: str, keep_days: int = 30) -> DataFrame:
    """Ingest every landed response, then archive what no report can show any more."""
    warehouse = scratch_path(spark, "warehouse")
    ingest_responses(spark, tables.responses(spark, data_dir), warehouse)
    return archive(spark, warehouse, keep_days)


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed response, then store variant spellings under their listed city."""
    warehouse = scratch_path(spark, "warehouse")
    ingest_responses(spark, tables.responses(spark, data_dir), warehouse)
    return merge_spellings(spark, tables.cities(spark, data_dir), warehouse)
