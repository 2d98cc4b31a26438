"""Compacting, rebuilding, archiving and renaming stored rows."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cirrus.operators import decode, history, ingest, snapshot
from cirrus.plans import ingest as ingest_plan
from cirrus.plans import upkeep
from cirrus.plans.reports import report_datasets
from cirrus.sources import store, tables
from cirrus.sources.store import Replacement, Warehouse


def rows_of(spark, root: str, prefix: str | None = None) -> dict[str, list]:
    wh = Warehouse(spark, root)
    return {spec.name: sorted(map(str, wh.read(spec, prefix).collect())) for spec in store.STORED}


@pytest.fixture()
def landed(spark, small_dir):
    """Responses of the first six fetch days that occur, and those without a stamp."""
    rows = tables.responses(spark, small_dir)
    day = F.to_date("fetched_at")
    days = [r[0] for r in rows.where(day.isNotNull()).select(day).distinct().orderBy(day).limit(6).collect()]
    return rows.where(F.col("fetched_at").isNull() | day.isin(days))


def in_batches(spark, landed, root: str, numbers, of: int = 4) -> None:
    for number in numbers:
        ingest_plan.ingest_responses(spark, landed.where(F.pmod("payload_id", F.lit(of)) == number), root)


def test_a_compaction_that_dies_changes_nothing(spark, landed, scratch, monkeypatch):
    root = os.path.join(scratch, "wh")
    in_batches(spark, landed, root, range(4))
    before = rows_of(spark, root)

    def die(self) -> None:
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Replacement, "publish", die)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact(spark, root)
    assert rows_of(spark, root) == before
    upkeep.compact(spark, root)
    assert rows_of(spark, root) == before


def test_batches_written_during_a_compaction_are_kept(spark, landed, scratch, monkeypatch):
    root = os.path.join(scratch, "wh")
    in_batches(spark, landed, root, range(2))
    publish = Replacement.publish
    wh = Warehouse(spark, root)
    readings = ingest.accepted_readings(decode.decode_payloads(landed.where(F.pmod("payload_id", F.lit(4)) == 2)))
    wh.append(store.CURRENT, readings, "crawl-slow")

    def after_another_batch(self) -> None:
        in_batches(spark, landed, root, [3])
        publish(self)

    with monkeypatch.context() as patch:
        patch.setattr(Replacement, "publish", after_another_batch)
        upkeep.compact(spark, root)
    with pytest.raises(store.StoreChanged):  # begun before, so it has to be written again
        wh.commit("crawl-slow", [store.CURRENT.name])
    in_batches(spark, landed, root, [2])
    expected = ingest.accepted_readings(decode.decode_payloads(landed)).count()
    assert ingest_plan.stored_current(spark, root).count() == expected


def test_nothing_to_rebuild_or_compact(spark, landed, scratch):
    root = os.path.join(scratch, "wh")
    assert upkeep.compact(spark, root).count() == 0
    assert upkeep.rebuild_days(spark, landed.where("false"), root).count() == 0
    assert upkeep.rebuild_days(spark, landed, root, datetime.date(1999, 1, 1), datetime.date(1999, 1, 2)).count() == 0


def test_archived_rows_change_no_report_and_are_not_lost(spark, landed, scratch):
    root = os.path.join(scratch, "wh")
    in_batches(spark, landed, root, range(2), of=2)

    def reports() -> dict[str, list]:
        readings = history.readings_from_store(ingest_plan.stored_current(spark, root))
        forecasts = history.forecasts_from_store(ingest_plan.stored_forecast(spark, root))
        snap = snapshot.latest_per_city(readings)
        as_of = datetime.datetime(2026, 9, 5)
        return {name: sorted(map(str, build().collect()))
                for name, build in report_datasets(snap, forecasts, as_of).items()}

    def everything() -> dict[str, list]:
        wh = Warehouse(spark, root)
        return {spec.name: sorted(map(str, wh.read(spec).unionByName(wh.read(archived)).collect()))
                for spec, archived in upkeep.ARCHIVES.items()}

    shown, rows = reports(), everything()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replacement, "publish", lambda self: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upkeep.archive(spark, root, keep_days=1)
    assert everything() == rows and Warehouse(spark, root).read(store.ARCHIVED_CURRENT).count() == 0

    moved = upkeep.archive(spark, root, keep_days=1).groupBy("stored_table").agg(F.sum("n_archived")).collect()
    wh = Warehouse(spark, root)
    assert dict(map(tuple, moved)) == {"current": wh.read(store.ARCHIVED_CURRENT).count(),
                                       "forecast": wh.read(store.ARCHIVED_FORECAST).count()}
    assert all(n > 0 for _, n in moved) and reports() == shown and everything() == rows
    again = upkeep.archive(spark, root, keep_days=1)
    assert again.where("n_archived > 0").count() == 0 and again.count() > 0
    in_batches(spark, landed, root, [0], of=1)  # archived payloads aren't stored again
    assert everything() == rows
    upkeep.rebuild_days(spark, landed, root)  # all of these days are whole again, and none is archived
    assert everything() == rows and wh.read(store.ARCHIVED_CURRENT).count() == 0


def test_variant_spellings_take_the_listed_name(spark, landed, scratch):
    root = os.path.join(scratch, "wh")
    ingest_plan.ingest_responses(spark, landed, root)
    stored = [r.city for r in ingest_plan.stored_current(spark, root).groupBy("city").count().orderBy("city").collect()]
    a, b, c, d = [name for name in stored if name == name.strip() and name.upper() != name][:4]
    # A made-up crawl list in which a has another case, b outer spaces, c two spellings and d inner spaces.
    listed = spark.createDataFrame([(a.upper(),), (f" {b} ",), (c.upper(),), (f"{c} ",), (f"{d[0]} {d[1:]}",), (None,)], "city string")
    before = {spec: {tuple(r)[:2]: r.city for r in Warehouse(spark, root).read(spec).collect()}
              for spec in (store.CURRENT, store.FORECAST)}
    merged = {r.variant: (r.city, r.n_readings, r.n_forecast_days) for r in upkeep.merge_spellings(spark, listed, root).collect()}
    new = {a: a.upper(), b: f" {b} "}
    assert {name: merged[name][0] for name in new} == new and c not in merged and d not in merged
    for place, spec in ((1, store.CURRENT), (2, store.FORECAST)):
        rows = Warehouse(spark, root).read(spec)
        names = {variant: row[0] for variant, row in merged.items()}
        counts = dict(map(tuple, rows.groupBy("city").count().collect()))
        assert rows.count() == sum(counts.values()) and not set(names) & set(counts)
        for name in new:
            assert merged[name][place] == counts.get(new[name], 0)
        assert len(before[spec]) == len({tuple(r)[:2] for r in rows.collect()})
    after = rows_of(spark, root)
    assert upkeep.merge_spellings(spark, listed, root).count() == 0
    ingest_plan.ingest_responses(spark, landed, root)
    assert rows_of(spark, root) == after
    assert upkeep.merge_spellings(spark, listed, os.path.join(scratch, "empty")).count() == 0


def test_ingest_keeps_no_hourly_slots(spark, landed, scratch):
    summary = ingest_plan.ingest_responses(spark, landed, os.path.join(scratch, "wh")).summary
    kept = summary._jdf.queryExecution().analyzed().collectLeaves().head().schema().json()
    assert "forecast_date" in kept and "slots" not in kept
