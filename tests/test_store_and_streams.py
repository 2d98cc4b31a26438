"""Stored tables, reruns, migration, merges, streams and the whole job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cirrus.operators import decode, ingest
from cirrus.plans import ingest as ingest_plan
from cirrus.plans import reports, run_all, snapshots, streams
from cirrus.sources import schemas, store, tables
from cirrus.sources.store import Warehouse
from cirrus.streaming import jobs


def sorted_rows(df, key="payload_id"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_ingest_twice_stores_once(spark, small_dir, scratch):
    wh = os.path.join(scratch, "wh")
    first = ingest_plan.ingest_batch(spark, small_dir, wh).collect()
    second = ingest_plan.ingest_batch(spark, small_dir, wh).collect()
    assert sorted(first) == sorted(second)
    expected = ingest.accepted_readings(decode.decode_payloads(tables.responses(spark, small_dir)))
    stored = ingest_plan.stored_current(spark, wh)
    assert stored.count() == expected.count()
    assert sorted_rows(stored) == sorted_rows(expected.select(*stored.columns))
    assert stored.groupBy("payload_id").count().where("count > 1").count() == 0
    days = ingest_plan.stored_forecast(spark, wh)
    assert days.groupBy("payload_id", "day_pos").count().where("count > 1").count() == 0


def test_uncommitted_batch_is_invisible(spark, small_dir, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    decoded = decode.decode_payloads(tables.responses(spark, small_dir))
    wh.append(store.CURRENT, ingest.accepted_readings(decoded), "crawl-unfinished")
    assert wh.read(store.CURRENT).count() == 0
    wh.commit("crawl-unfinished", [store.CURRENT.name])
    assert wh.read(store.CURRENT).count() == ingest.accepted_readings(decoded).count()


def test_upsert_does_not_depend_on_batches(spark, small_dir, scratch):
    readings = ingest.accepted_readings(decode.decode_payloads(tables.responses(spark, small_dir)))
    one = os.path.join(scratch, "one")
    snapshots.upsert_snapshot(spark, one, readings)
    many = os.path.join(scratch, "many")
    parts = readings.withColumn("part", F.pmod(F.col("payload_id"), F.lit(3)))
    for part in (2, 0, 1, 0):
        snapshots.upsert_snapshot(spark, many, parts.where(F.col("part") == part).drop("part"))
    a = sorted_rows(snapshots.read_snapshot_table(spark, one), "city")
    b = sorted_rows(snapshots.read_snapshot_table(spark, many), "city")
    assert a == b and len(a) == readings.select("city").distinct().count()


def land_in_files(spark, small_dir, folder, n_files):
    """Split the responses into files in landing order, plus a redelivered copy."""
    rows = tables.responses(spark, small_dir).toPandas().sort_values(["landed_at", "payload_id"])
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + n_files - 1) // n_files
    chunks = [rows.iloc[i:i + size] for i in range(0, len(rows), size)]
    chunks.append(rows.iloc[:25])
    paths = []
    for i, chunk in enumerate(chunks):
        name = f"part-{i:04d}.parquet"
        # Files are written under a hidden name and published by a rename,
        # as a lander would, so the stream never sees a half-written file.
        chunk.to_parquet(os.path.join(folder, "." + name), index=False,
                         coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(os.path.join(folder, name))
    return paths


def publish(paths):
    for path in paths:
        os.rename(os.path.join(os.path.dirname(path), "." + os.path.basename(path)), path)


def test_stream_equals_batch_across_restarts(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    paths = land_in_files(spark, small_dir, landing, 4)
    wh, ckpt = os.path.join(scratch, "wh"), os.path.join(scratch, "ckpt")
    publish(paths[:2])
    jobs.stream_ingest(spark, landing, wh, ckpt, max_files_per_trigger=1).awaitTermination()
    publish(paths[2:])
    jobs.stream_ingest(spark, landing, wh, ckpt, max_files_per_trigger=1).awaitTermination()
    decoded = decode.decode_payloads(tables.responses(spark, small_dir))
    stored = ingest_plan.stored_current(spark, wh)
    expected = ingest.accepted_readings(decoded).select(*stored.columns)
    assert sorted_rows(stored) == sorted_rows(expected)
    q_stored = ingest_plan.stored_quarantine(spark, wh)
    assert q_stored.count() == ingest.quarantine_rows(decoded).count()
    assert ingest_plan.stored_forecast(spark, wh).count() == ingest.forecast_days(decoded).count()


def test_stateful_streams_equal_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    paths = land_in_files(spark, small_dir, landing, 3)
    publish(paths)
    wh = os.path.join(scratch, "wh")
    decoded = decode.decode_payloads(tables.responses(spark, small_dir))

    jobs.stream_latest_per_city(spark, landing, wh, os.path.join(scratch, "c1"),
                                max_files_per_trigger=1).awaitTermination()
    latest = jobs.read_state_table(spark, wh, jobs.LATEST_READINGS, schemas.WEATHER_CURRENT)
    accepted = ingest.accepted_readings(decoded)
    best = accepted.groupBy("city").agg(F.max_by("payload_id", F.struct("fetched_at", -F.col("payload_id"))).alias("p"))
    assert sorted((r.city, r.payload_id) for r in latest.collect()) == sorted(tuple(r) for r in best.collect())

    jobs.stream_quarantine_counts(spark, landing, wh, os.path.join(scratch, "c2"),
                                  max_files_per_trigger=1).awaitTermination()
    counts = jobs.read_state_table(spark, wh, jobs.QUARANTINE_COUNTS, jobs.QUARANTINE_COUNTS_SCHEMA)
    rows = ingest.quarantine_rows(decoded).where("fetched_at is not null")
    batch = rows.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("payload_id").alias("n_payloads"))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in batch.collect())

    jobs.stream_run_completeness(spark, landing, wh, os.path.join(scratch, "c3"),
                                 max_files_per_trigger=2).awaitTermination()
    runs = {r.run_id: r for r in jobs.read_state_table(spark, wh, jobs.RUN_COMPLETENESS,
                                                       jobs.RUN_COMPLETENESS_SCHEMA).collect()}
    summary = {r.run_id: r for r in ingest.run_summary(decoded).collect()}
    assert set(runs) == set(summary)
    assert all(runs[k].n_payloads == summary[k].n_payloads and runs[k].n_2xx == summary[k].n_2xx for k in runs)


def test_stream_forecast_latest_matches_batch(spark, small_dir):
    got = streams.stream_forecast_latest(spark, small_dir)
    days = ingest.forecast_days(decode.decode_payloads(tables.responses(spark, small_dir)))
    rank = F.struct("fetched_at", -F.col("payload_id"), -F.col("day_pos"))
    best = days.groupBy("city", "forecast_date").agg(F.max_by(F.struct("payload_id", "day_pos"), rank).alias("b"))
    assert sorted((r.city, r.forecast_date, r.payload_id, r.day_pos) for r in got.collect()) == \
        sorted((r.city, r.forecast_date, r.b.payload_id, r.b.day_pos) for r in best.collect())


def test_reports_refuse_an_empty_snapshot(spark, small_dir, scratch):
    empty = tables.reading_history(spark, small_dir).where("false")
    with pytest.raises(reports.EmptySnapshotError):
        reports.write_reports(spark, empty.transform(lambda d: d.withColumn("fetched_at", F.lit(None).cast("timestamp"))),
                              tables.forecast_history(spark, small_dir), os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_run_all_writes_every_output(spark, small_dir, scratch):
    counts = {r.output: r.n_rows for r in run_all.run_all(spark, small_dir, os.path.join(scratch, "wh"),
                                                          os.path.join(scratch, "out")).collect()}
    assert set(counts) == {"temperature", "trend", "heatmap", "humidity", "bubble", "bubble_legend", "kpis",
                           "wind", "feels_like", "dashboard_forecast", "failed_requests"}
    assert counts["kpis"] == 4 and counts["bubble_legend"] == 2
    assert counts["heatmap"] == 4 * counts["temperature"]


def test_rerun_prunes_stored_ids_by_day(spark, small_dir, scratch):
    wh = os.path.join(scratch, "wh")
    ingest_plan.ingest_batch(spark, small_dir, wh)
    decoded = decode.decode_payloads(tables.responses(spark, small_dir))
    fresh = ingest_plan.unprocessed(Warehouse(spark, wh), decoded)
    assert fresh.where("outcome != 'not_2xx'").count() == 0
    first_day = decoded.where("fetched_at is not null").agg(F.min(F.to_date("fetched_at"))).collect()[0][0]
    one_day = decoded.where(F.to_date("fetched_at") == F.lit(first_day))
    plan = ingest_plan.unprocessed(Warehouse(spark, wh), one_day)._jdf.queryExecution().optimizedPlan().toString()
    stored_filters = [line for line in plan.split("\n") if "Filter" in line and "fetch_date" in line]
    assert any(f"= {first_day.isoformat()})" in line for line in stored_filters)
    assert any("isnull(fetch_date" in line for line in stored_filters)


def test_retry_after_another_batch_stored_the_same_payloads(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    landed = tables.responses(spark, small_dir)
    expected = ingest.accepted_readings(decode.decode_payloads(landed)).count()
    # The first attempt dies before its commit.
    Warehouse(spark, root).append(
        store.CURRENT, ingest.accepted_readings(decode.decode_payloads(landed)), "crawl-a")
    ingest_plan.ingest_responses(spark, landed, root, "crawl-b")
    ingest_plan.ingest_responses(spark, landed, root, "crawl-a")
    assert ingest_plan.stored_current(spark, root).count() == expected


def test_new_files_are_ingested_after_a_checkpoint_is_reset(spark, small_dir, scratch):
    root, source, checkpoint = (os.path.join(scratch, name) for name in ("wh", "landed", "checkpoint"))
    landed = tables.responses(spark, small_dir)
    early = landed.where("payload_id % 2 = 0")
    early.coalesce(1).write.parquet(source)
    jobs.stream_ingest(spark, source, root, checkpoint).awaitTermination()
    os.rename(checkpoint, checkpoint + "-old")
    landed.where("payload_id % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    jobs.stream_ingest(spark, source, root, checkpoint).awaitTermination()
    expected = ingest.accepted_readings(decode.decode_payloads(landed)).count()
    assert ingest_plan.stored_current(spark, root).count() == expected


@pytest.mark.parametrize("start, name", [
    (jobs.stream_latest_per_city, jobs.LATEST_READINGS), (jobs.stream_forecast_latest, jobs.LATEST_FORECASTS),
    (jobs.stream_quarantine_counts, jobs.QUARANTINE_COUNTS), (jobs.stream_run_completeness, jobs.RUN_COMPLETENESS)])
def test_a_stateful_stream_replays_an_epoch_that_was_not_recorded(spark, small_dir, scratch, start, name):
    root, source, checkpoint = (os.path.join(scratch, part) for part in ("wh", "landed", "checkpoint"))
    tables.responses(spark, small_dir).coalesce(1).write.parquet(source)
    start(spark, source, root, checkpoint).awaitTermination()
    wh = Warehouse(spark, root)

    def rows() -> list:
        path = os.path.join(root, name, f"version={wh.latest_version(name)}")
        return sorted(map(str, spark.read.parquet(path).collect()))

    before = rows()
    commits = os.path.join(checkpoint, "commits")
    os.rename(commits, os.path.join(scratch, "lost commits"))  # as if Spark died before recording the epoch
    start(spark, source, root, checkpoint).awaitTermination()
    assert rows() == before
