"""Decode landed responses: one JSON parse per response, then typed columns.

Each distinct payload becomes one row carrying its keys, the payload-level
outcome, the typed current-reading fields and an array of typed forecast
days. Everything downstream (current readings, forecast days, hourly slots,
quarantine) is a projection, filter or explode of this one DataFrame, so a
job that needs several of them parses each body once.

Responses are shuffled on ``payload_id`` before parsing. That spreads the
parsing over the cluster however the landed files are cut, and the copies of
a redelivered payload then meet without another shuffle.

Outcomes, first that applies:

``not_2xx``      status is NULL or outside 200-299
``missing_key``  city or fetched_at is NULL
``bad_json``     body is NULL, empty, not valid JSON, has text after the value,
                 is not an object; ``current_condition``, ``nearest_area`` or
                 ``weather`` present, non-null and not an array of objects;
                 a day's ``hourly`` or ``astronomy`` present, non-null and not
                 an array
``bad_shape``    ``current_condition``, ``nearest_area``, ``nearest_area[0].country``
                 or ``current_condition[0].weatherDesc`` present but NULL or empty
``bad_wind``     ``current_condition[0].winddirDegree`` present but NULL or not
                 integer text
``ok``           otherwise
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import compass, parse_iso_date, round_one_decimal, to_decimal, to_integer
from cirrus.functions.text import is_integer_text
from cirrus.sources import schemas

KEY_COLUMNS = ["payload_id", "run_id", "city", "fetched_at", "attempt", "status", "landed_at"]
PAYLOAD_REJECTS = ["missing_key", "bad_json", "bad_shape", "bad_wind"]
LEAF_ARRAY_DDL = "array<map<string,string>>"
# With partial JSON results off, a type mismatch anywhere fails the whole record.
WHOLE_RECORD_FAILURE = "spark.sql.json.enablePartialResults"


def is_2xx(status="status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def _empty_leaf() -> Column:
    return F.create_map().cast("map<string,string>")


def _first_leaf(arr: Column) -> Column:
    """First object of an array of objects; an absent array acts as ``{}``."""
    return F.coalesce(F.get(arr, 0), _empty_leaf())


def _value_or(m: Column, key: str, default) -> Column:
    """``m[key]`` if the key is present (even when NULL), else ``default``."""
    return F.when(_has(m, key), m[key]).otherwise(F.lit(default))


def _not_all_objects(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))


def _barrier(df: DataFrame) -> DataFrame:
    """Re-emit the rows through a generator, which Catalyst cannot see through.

    Filters on columns computed above it are not pushed below it, so an
    expensive expression (the JSON parse) is never copied into a pushed
    filter and evaluated again.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.array(row)))


def _leaf(text: Column) -> Column:
    """An array element's JSON text as an object's values; NULL for anything else."""
    return F.from_json(text, schemas.LEAF, schemas.JSON_OPTIONS)


def _typed_day(d: Column, pos: Column) -> Column:
    """A forecast day with every hourly value coerced once."""
    hourly = F.transform(d["hourly"], _leaf)
    slots = F.coalesce(hourly, F.array().cast(schemas.LEAF_ARRAY))
    astro = F.coalesce(_leaf(F.get(d["astronomy"], 0)), _empty_leaf())

    def typed_slot(h: Column, j: Column) -> Column:
        return F.struct(
            j.cast("int").alias("slot"),
            to_integer(h["time"]).try_cast("int").alias("time_hhmm"),
            to_decimal(h["tempC"]).alias("temp_c"),
            h["tempC"].isNotNull().alias("temp_given"),
            to_integer(h["humidity"]).alias("humidity"),
            h["humidity"].isNotNull().alias("humidity_given"),
            to_decimal(h["precipMM"]).alias("precip_mm"),
            _has(h, "precipMM").alias("has_precip"),
            to_integer(h["chanceofrain"]).alias("chance_of_rain"),
        )

    return F.struct(
        pos.cast("int").alias("day_pos"),
        parse_iso_date(d["date"]).alias("forecast_date"),
        (hourly.isNotNull() & (F.size(hourly) == 0)).alias("hourly_empty"),
        to_decimal(d["maxtempC"]).alias("max_temp_c"),
        to_decimal(d["mintempC"]).alias("min_temp_c"),
        _value_or(astro, "sunrise", "").alias("sunrise"),
        _value_or(astro, "sunset", "").alias("sunset"),
        F.transform(slots, typed_slot).alias("slots"),
    )


def _slot_sums(d: Column) -> Column:
    """One pass over a typed day's slots: sums and counts of the present values."""
    zero = F.struct(F.lit(0.0).alias("t"), F.lit(0).alias("nt"), F.lit(0.0).alias("h"),
                    F.lit(0).alias("nh"), F.lit(0.0).alias("rain"), F.lit(False).alias("bad"))

    def add(acc: Column, s: Column) -> Column:
        t, h = s["temp_c"], s["humidity"]
        return F.struct(
            F.when(t.isNotNull(), acc["t"] + t).otherwise(acc["t"]).alias("t"),
            (acc["nt"] + F.when(t.isNotNull(), 1).otherwise(0)).alias("nt"),
            F.when(h.isNotNull(), acc["h"] + h).otherwise(acc["h"]).alias("h"),
            (acc["nh"] + F.when(h.isNotNull(), 1).otherwise(0)).alias("nh"),
            (acc["rain"] + F.coalesce(s["precip_mm"], F.lit(0.0))).alias("rain"),
            # A given value that is not number text spoils the whole day.
            (acc["bad"] | (s["temp_given"] & t.isNull()) | (s["humidity_given"] & h.isNull())).alias("bad"),
        )

    return F.struct(d.alias("day"), F.aggregate(d["slots"], zero, add).alias("sums"))


def _day(x: Column) -> Column:
    """Rollups and the day-level reject reason of a typed day and its slot sums."""
    d, sums = x["day"], x["sums"]
    slots = d["slots"]
    first = F.get(slots, 0)
    bad_hourly = d["hourly_empty"] | sums["bad"]
    return F.struct(
        d["day_pos"].alias("day_pos"),
        d["forecast_date"].alias("forecast_date"),
        F.when(bad_hourly, F.lit("bad_hourly"))
         .when(d["forecast_date"].isNull(), F.lit("bad_date")).alias("reject"),
        d["max_temp_c"].alias("max_temp_c"),
        d["min_temp_c"].alias("min_temp_c"),
        F.when(sums["nt"] > 0, round_one_decimal(sums["t"] / sums["nt"])).alias("avg_temp_c"),
        F.when(sums["nh"] > 0, F.rint(sums["h"] / sums["nh"]).try_cast("bigint")).alias("avg_humidity"),
        F.when(F.coalesce(first["has_precip"], F.lit(False)), first["precip_mm"])
         .otherwise(F.lit(0.0)).alias("total_rain_mm"),
        sums["rain"].alias("rain_sum_mm"),
        d["sunrise"].alias("sunrise"),
        d["sunset"].alias("sunset"),
        F.transform(slots, lambda s: F.struct(
            s["slot"].alias("slot"), s["time_hhmm"].alias("time_hhmm"), s["temp_c"].alias("temp_c"),
            s["humidity"].alias("humidity"), s["precip_mm"].alias("precip_mm"),
            s["chance_of_rain"].alias("chance_of_rain"))).alias("slots"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Per landed response row: keys, outcome, current fields and typed days.

    The body is parsed once, as the first element of an array whose second is
    a mark: unless exactly these two come out, the body is not a single JSON
    value or has text after it. With partial results off, any type mismatch
    anywhere in the document fails the whole record. Each stage below binds its
    expensive values (parsed document, nested texts, slot sums) to columns
    or lambda variables so later stages read them instead of recomputing.
    Copies of a payload are not merged here; see :func:`decode_payloads`.
    """
    responses.sparkSession.conf.set(WHOLE_RECORD_FAILURE, "false")
    keys = [F.col(c) for c in KEY_COLUMNS]
    parse = is_2xx() & F.col("city").isNotNull() & F.col("fetched_at").isNotNull()
    body = F.col("body")
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"{schemas.BODY_END}":"1"}}]'))
    docs = F.when(parse, F.from_json(wrapped, T.ArrayType(schemas.PAYLOAD, True), schemas.JSON_OPTIONS))
    stage1 = _barrier(responses.select(*keys, docs.alias("docs"), body))

    docs = F.col("docs")
    single = ((F.size(docs) == 2) & F.get(docs, 0).isNotNull()
              & F.get(docs, 1)[schemas.BODY_END].isNotNull())
    stage2 = stage1.select(*keys, F.when(single, F.get(docs, 0)).alias("doc"), body)

    doc = F.col("doc")
    cc_arr, na_arr = doc["current_condition"], doc["nearest_area"]
    # Absent and JSON-null top-level arrays both read as NULL; the key list is
    # consulted only for those rows.
    top_keys = F.when(doc.isNotNull() & (cc_arr.isNull() | na_arr.isNull()), F.json_object_keys(body))
    stage3 = stage2.select(
        *keys, doc.isNotNull().alias("parsed"), cc_arr.alias("cc_arr"), na_arr.alias("na_arr"),
        doc["weather"].alias("weather"), _first_leaf(cc_arr).alias("cc"), _first_leaf(na_arr).alias("na"),
        top_keys.alias("top_keys"))

    cc, na, weather = F.col("cc"), F.col("na"), F.col("weather")
    cc_arr, na_arr, top_keys = F.col("cc_arr"), F.col("na_arr"), F.col("top_keys")
    wrong_elements = (_not_all_objects(cc_arr) | _not_all_objects(na_arr) | _not_all_objects(weather))

    def present_null(arr: Column, key: str) -> Column:
        return arr.isNull() & F.coalesce(F.array_contains(top_keys, key), F.lit(False))

    def empty(arr: Column) -> Column:
        return arr.isNotNull() & (F.size(arr) == 0)

    shape_outer = present_null(cc_arr, "current_condition") | empty(cc_arr) \
        | present_null(na_arr, "nearest_area") | empty(na_arr)
    stage4 = stage3.select(
        *keys, "cc", "na",
        (~F.col("parsed") | wrong_elements).alias("bad_json"), shape_outer.alias("shape_outer"),
        F.from_json(na["country"], LEAF_ARRAY_DDL).alias("country_arr"),
        F.from_json(cc["weatherDesc"], LEAF_ARRAY_DDL).alias("desc_arr"),
        weather.alias("weather"))
    # Filters on the outcome stop here instead of re-deriving the inputs above.
    stage4 = _barrier(stage4)

    country_arr, desc_arr = F.col("country_arr"), F.col("desc_arr")
    bad_shape = (F.col("shape_outer")
                 | (_has(na, "country") & (country_arr.isNull() | (F.size(country_arr) == 0)))
                 | (_has(cc, "weatherDesc") & (desc_arr.isNull() | (F.size(desc_arr) == 0))))
    wind_text = cc["winddirDegree"]
    bad_wind = _has(cc, "winddirDegree") & ~F.coalesce(is_integer_text(wind_text), F.lit(False))
    outcome = (F.when(~is_2xx(), F.lit("not_2xx"))
               .when(F.col("city").isNull() | F.col("fetched_at").isNull(), F.lit("missing_key"))
               .when(F.col("bad_json"), F.lit("bad_json"))
               .when(bad_shape, F.lit("bad_shape"))
               .when(bad_wind, F.lit("bad_wind"))
               .otherwise(F.lit("ok")))
    country0 = F.coalesce(F.get(country_arr, 0), _empty_leaf())
    desc0 = F.coalesce(F.get(desc_arr, 0), _empty_leaf())
    return stage4.select(
        *keys,
        outcome.alias("outcome"),
        F.when(_has(na, "country"), _value_or(country0, "value", "IR"))
         .otherwise(F.lit("IR")).alias("country"),
        F.when(_has(na, "latitude"), to_decimal(na["latitude"])).otherwise(F.lit(0.0)).alias("latitude"),
        F.when(_has(na, "longitude"), to_decimal(na["longitude"])).otherwise(F.lit(0.0)).alias("longitude"),
        to_decimal(cc["temp_C"]).alias("temp_c"),
        to_decimal(cc["FeelsLikeC"]).alias("feels_like_c"),
        to_integer(cc["humidity"]).alias("humidity"),
        to_decimal(cc["windspeedKmph"]).alias("wind_speed_kmh"),
        F.when(_has(cc, "winddirDegree"), compass(to_integer(wind_text)))
         .otherwise(F.lit("N")).alias("wind_direction"),
        F.when(_has(cc, "weatherDesc"), _value_or(desc0, "value", ""))
         .otherwise(F.lit("")).alias("weather_desc"),
        to_decimal(cc["visibility"]).alias("visibility_km"),
        to_decimal(cc["pressure"]).alias("pressure_mb"),
        to_integer(cc["uvIndex"]).alias("uv_index"),
        F.transform(F.transform(F.transform("weather", _typed_day), _slot_sums), _day).alias("days"),
    )


def decode_payloads(responses: DataFrame) -> DataFrame:
    """One row per distinct ``payload_id`` (copies of a payload are identical)."""
    return decode_responses(responses.repartition("payload_id")).dropDuplicates(["payload_id"])


def without_slots(decoded: DataFrame) -> DataFrame:
    """Decoded payloads without the hourly slots of their days, which are most of their size."""
    return decoded.withColumn("days", F.transform("days", lambda day: day.dropFields("slots")))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every distinct payload: ``payload_id, run_id, city, fetched_at, status, outcome``."""
    return decode_payloads(responses).select(
        "payload_id", "run_id", "city", "fetched_at", "status", "outcome")
