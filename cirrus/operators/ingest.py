"""Ingest projections over decoded payloads: readings, forecast days, quarantine.

All functions take the output of :func:`cirrus.operators.decode.decode_payloads`
(one row per distinct payload) and are narrow: a filter, a projection or an
explode, with no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.operators.decode import PAYLOAD_REJECTS, is_2xx
from cirrus.sources import schemas

# Validation bounds of a current reading, inclusive.
TEMP_MIN_C, TEMP_MAX_C = -60.0, 65.0
HUMIDITY_MIN, HUMIDITY_MAX = 0, 100


def temperature_ok(temp="temp_c", lo: float = TEMP_MIN_C, hi: float = TEMP_MAX_C) -> Column:
    """Temperature present and within bounds; NULL fails."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return F.coalesce(t.between(lo, hi), F.lit(False))


def humidity_ok(humidity="humidity", lo: int = HUMIDITY_MIN, hi: int = HUMIDITY_MAX) -> Column:
    """Humidity within bounds; NULL passes."""
    h = F.col(humidity) if isinstance(humidity, str) else humidity
    return F.coalesce(h.between(lo, hi), F.lit(True))


def reading_reject(temp="temp_c", humidity="humidity") -> Column:
    """First failing reason of a reading, temperature before humidity; NULL if valid."""
    return (F.when(~temperature_ok(temp), F.lit("bad_temp"))
            .when(~humidity_ok(humidity), F.lit("bad_humidity")))


def extract_current(decoded: DataFrame) -> DataFrame:
    """One current-reading row per usable payload, before range checks."""
    return decoded.where(F.col("outcome") == "ok").select(*schemas.CURRENT_COLUMNS)


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Readings that pass validation; the rows the current table stores."""
    readings = extract_current(decoded)
    return readings.where(reading_reject().isNull())


def _ok_days(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("outcome") == "ok")
            .select("payload_id", "city", "fetched_at", F.explode("days").alias("d")))


def forecast_days(decoded: DataFrame) -> DataFrame:
    """Accepted forecast days of usable payloads, whatever the reading's validity."""
    return (_ok_days(decoded).where(F.col("d.reject").isNull())
            .select("payload_id", F.col("d.day_pos").alias("day_pos"), "city", "fetched_at",
                    *[F.col(f"d.{c}").alias(c) for c in schemas.FORECAST_COLUMNS[4:]]))


def rain_totals(decoded: DataFrame) -> DataFrame:
    """Stored first-slot rain beside the true sum over all hourly slots."""
    return (_ok_days(decoded).where(F.col("d.reject").isNull())
            .select("payload_id", F.col("d.day_pos").alias("day_pos"), "city",
                    F.col("d.forecast_date").alias("forecast_date"),
                    F.col("d.total_rain_mm").alias("rain_first_mm"),
                    F.col("d.rain_sum_mm").alias("rain_sum_mm")))


def hourly_slots(decoded: DataFrame) -> DataFrame:
    """Every hourly slot of every accepted forecast day as a typed row."""
    days = _ok_days(decoded).where(F.col("d.reject").isNull())
    return (days.select("payload_id", "city", F.col("d.day_pos").alias("day_pos"),
                        F.col("d.forecast_date").alias("forecast_date"),
                        F.explode("d.slots").alias("s"))
            .select("payload_id", "day_pos", F.col("s.slot").alias("slot"), "city",
                    "forecast_date", "s.time_hhmm", "s.temp_c", "s.humidity", "s.precip_mm",
                    "s.chance_of_rain"))


def flagged_quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine rows plus ``first_of_reason``: whether the row is its payload's
    first rejection with that reason.

    All rejections of a payload come from one decoded row: they are built as
    one array per payload and exploded once, and the flag is computed inside
    that row without a shuffle; counting flagged rows counts distinct
    (payload, reason) pairs.
    """
    outcome = F.col("outcome")
    reading = reading_reject()
    reject_type = "struct<day_pos:int,reason:string,first:boolean>"
    head_reason = F.when(outcome.isin(*PAYLOAD_REJECTS), outcome).when(outcome == "ok", reading)
    head = F.when(head_reason.isNotNull(), F.array(F.struct(
        F.lit(None).cast("int").alias("day_pos"), head_reason.alias("reason"), F.lit(True).alias("first"))))

    def flag(d: Column) -> Column:
        earlier = F.exists("days", lambda e: e["reject"].eqNullSafe(d["reject"]) & (e["day_pos"] < d["day_pos"]))
        return F.struct(d["day_pos"].alias("day_pos"), d["reject"].alias("reason"), (~earlier).alias("first"))

    days = F.when(outcome == "ok", F.transform(F.filter("days", lambda d: d["reject"].isNotNull()), flag))
    empty = F.array().cast(f"array<{reject_type}>")
    rejects = F.concat(F.coalesce(head.cast(f"array<{reject_type}>"), empty),
                       F.coalesce(days.cast(f"array<{reject_type}>"), empty))
    return (decoded.where(is_2xx())
            .select("payload_id", "city", "fetched_at", F.explode(rejects).alias("r"))
            .select("payload_id", F.col("r.day_pos").alias("day_pos"), "city", "fetched_at",
                    F.col("r.reason").alias("reason"), F.col("r.first").alias("first_of_reason")))


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Every rejection among 2xx payloads with the first failing reason.

    Payload-level and reading-level rows have a NULL ``day_pos``; day-level
    rows carry the day's position. Non-2xx responses never appear.
    """
    return flagged_quarantine_rows(decoded).drop("first_of_reason")


def run_summary(decoded: DataFrame) -> DataFrame:
    """Per run: payloads, 2xx payloads, stored readings, stored days and rejections.

    One aggregate over the decoded payloads; every count is derived from the
    same rules that decide what the tables store.
    """
    ok = F.col("outcome") == "ok"
    reading_bad = reading_reject()
    stored_reading = ok & reading_bad.isNull()
    bad_days = F.size(F.filter("days", lambda d: d["reject"].isNotNull()))
    good_days = F.size(F.filter("days", lambda d: d["reject"].isNull()))
    payload_reject = is_2xx() & F.col("outcome").isin(*PAYLOAD_REJECTS)
    n_rejects = (F.when(payload_reject, 1).otherwise(0)
                 + F.when(ok & reading_bad.isNotNull(), 1).otherwise(0)
                 + F.when(ok, F.coalesce(bad_days, F.lit(0))).otherwise(0))
    return decoded.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count(F.when(is_2xx(), 1)).alias("n_2xx"),
        F.count(F.when(stored_reading, 1)).alias("n_readings"),
        F.sum(F.when(ok, F.coalesce(good_days, F.lit(0))).otherwise(0)).cast("bigint").alias("n_forecast_days"),
        F.sum(n_rejects).cast("bigint").alias("n_rejects"),
    )
