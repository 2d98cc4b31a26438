"""How far ahead the hourly forecast beats assuming that nothing changes.

An hourly slot is a forecast for one instant. What was then observed depends on
the city and the instant alone, so it is looked up once for all forecasts of
the same slot. The look-up is an equi-join on the city and a stretch of time
as long as the largest allowed gap: a reading near enough lies in the
instant's own stretch or in one beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators.ingest import reading_reject

MAX_GAP_S = 90 * 60
_MICROS = 1_000_000


def usable_payloads(decoded: DataFrame) -> DataFrame:
    """Payloads whose reading is stored, with the hourly slots of their accepted days."""
    days = F.filter("days", lambda d: d["reject"].isNull())
    slots = F.flatten(F.transform(days, lambda d: F.transform(d["slots"], lambda s: F.struct(
        d["forecast_date"].alias("forecast_date"), s["time_hhmm"].alias("time_hhmm"), s["temp_c"].alias("temp_c")))))
    return decoded.where((F.col("outcome") == "ok") & reading_reject().isNull()).select(
        "payload_id", "city", F.unix_micros("fetched_at").alias("fetched"), "temp_c", slots.alias("slots"))


def hourly_forecasts(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, instant, fetched, forecast, now``: each usable slot that lies far enough ahead.

    Times of day are local to the city. Instants are in microseconds.
    """
    hhmm = F.col("slot.time_hhmm")
    minutes = F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100)) - F.col("utc_offset_min")
    instant = (F.unix_date("slot.forecast_date").cast("bigint") * 86_400 + minutes * 60) * _MICROS
    return (payloads.select("city", "fetched", F.col("temp_c").alias("now"), F.explode("slots").alias("slot"))
            .where(F.col("slot.temp_c").isNotNull() & hhmm.between(0, 2359) & (F.pmod(hhmm, F.lit(100)) < 60))
            .join(cities.select("city", "utc_offset_min"), "city")
            .select("city", instant.alias("instant"), "fetched", F.col("slot.temp_c").alias("forecast"), "now")
            .where(F.col("instant") - F.col("fetched") > MAX_GAP_S * _MICROS))


def observed_at(instants: DataFrame, payloads: DataFrame) -> DataFrame:
    """``city, instant, observed``: the temperature read nearest to each instant, if near enough.

    Of equally near readings the earlier counts, then the smaller ``payload_id``.
    """
    width = MAX_GAP_S * _MICROS
    stretch = F.floor(F.col("instant") / width)
    wanted = instants.select("city", "instant").distinct().withColumn(
        "stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    readings = payloads.select("city", "payload_id", "fetched", "temp_c",
                               F.floor(F.col("fetched") / width).alias("stretch"))
    gap = F.abs(F.col("instant") - F.col("fetched"))
    return (wanted.join(readings, ["city", "stretch"]).where(gap <= width).groupBy("city", "instant")
            .agg(F.min_by("temp_c", F.struct(gap, "fetched", "payload_id")).alias("observed")))


def forecast_skill(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Per whole hour ahead: errors of the forecast and of assuming the current temperature stays.

    ``payloads`` comes from :func:`usable_payloads`. ``skill`` is the share of
    the latter error that the forecast saves; null where there is no error.
    """
    forecasts = hourly_forecasts(payloads, cities)
    pairs = forecasts.join(observed_at(forecasts, payloads), ["city", "instant"])
    ahead = F.floor((F.col("instant") - F.col("fetched")) / (3600 * _MICROS)).cast("int")
    errors = pairs.groupBy(ahead.alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("now") - F.col("observed"))).alias("no_change_mae"))
    return errors.withColumn("skill", 1 - F.try_divide("forecast_mae", "no_change_mae"))
