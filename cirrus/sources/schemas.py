"""Declared schemas: landed inputs, the response payload and the stored tables.

Nothing is inferred. Leaf JSON objects are parsed as ``map<string,string>``
so that an absent key and an explicit JSON null stay distinguishable, and a
non-string value arrives as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR, DBL, LONG, INT = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DATE = T.TimestampType(), T.DateType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- landed inputs -------------------------------------------------------
CITIES = struct(("city", STR), ("country", STR), ("province", STR), ("latitude", DBL),
                ("longitude", DBL), ("elevation_m", INT), ("utc_offset_min", INT),
                ("active_from", TS), ("active_to", TS))

CRAWL_RUNS = struct(("run_id", LONG), ("fetched_at", TS), ("kind", STR), ("target_city", STR),
                    ("node", STR), ("finished_at", TS))

RESPONSES = struct(("payload_id", LONG), ("run_id", LONG), ("city", STR), ("fetched_at", TS),
                   ("attempt", INT), ("status", INT), ("landed_at", TS), ("body", STR))

READING_HISTORY = struct(("id", LONG), ("city", STR), ("country", STR), ("latitude", DBL),
                         ("longitude", DBL), ("temp_c", DBL), ("feels_like_c", DBL),
                         ("humidity", LONG), ("wind_speed_kmh", DBL), ("wind_direction", STR),
                         ("weather_desc", STR), ("visibility_km", DBL), ("pressure_mb", DBL),
                         ("uv_index", LONG), ("fetched_at", STR))

FORECAST_HISTORY = struct(("id", LONG), ("city", STR), ("forecast_date", STR),
                          ("max_temp_c", DBL), ("min_temp_c", DBL), ("avg_temp_c", DBL),
                          ("avg_humidity", LONG), ("total_rain_mm", DBL), ("sunrise", STR),
                          ("sunset", STR), ("fetched_at", STR))

# ---- response payload ----------------------------------------------------
LEAF = T.MapType(STR, STR, True)
LEAF_ARRAY = T.ArrayType(LEAF, True)
# Elements of a day's arrays may be anything; each arrives as its JSON text.
DAY = struct(("date", STR), ("maxtempC", STR), ("mintempC", STR),
             ("astronomy", T.ArrayType(STR, True)), ("hourly", T.ArrayType(STR, True)))
# The decoder puts an object with this key behind each body to see that the body ended there.
BODY_END = "end of body"
PAYLOAD = struct(("current_condition", LEAF_ARRAY), ("nearest_area", LEAF_ARRAY),
                 ("weather", T.ArrayType(DAY, True)), (BODY_END, STR))
# Strict JSON: no single quotes, NaN, comments or other extensions.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false",
                "allowBackslashEscapingAnyCharacter": "false", "allowComments": "false"}

# ---- stored tables -------------------------------------------------------
CURRENT_COLUMNS = ["payload_id", "city", "country", "latitude", "longitude", "temp_c",
                   "feels_like_c", "humidity", "wind_speed_kmh", "wind_direction",
                   "weather_desc", "visibility_km", "pressure_mb", "uv_index", "fetched_at"]
WEATHER_CURRENT = struct(("payload_id", LONG), ("city", STR), ("country", STR),
                         ("latitude", DBL), ("longitude", DBL), ("temp_c", DBL),
                         ("feels_like_c", DBL), ("humidity", LONG), ("wind_speed_kmh", DBL),
                         ("wind_direction", STR), ("weather_desc", STR),
                         ("visibility_km", DBL), ("pressure_mb", DBL), ("uv_index", LONG),
                         ("fetched_at", TS))

FORECAST_COLUMNS = ["payload_id", "day_pos", "city", "fetched_at", "forecast_date",
                    "max_temp_c", "min_temp_c", "avg_temp_c", "avg_humidity", "total_rain_mm",
                    "sunrise", "sunset"]
WEATHER_FORECAST = struct(("payload_id", LONG), ("day_pos", INT), ("city", STR),
                          ("fetched_at", TS), ("forecast_date", DATE), ("max_temp_c", DBL),
                          ("min_temp_c", DBL), ("avg_temp_c", DBL), ("avg_humidity", LONG),
                          ("total_rain_mm", DBL), ("sunrise", STR), ("sunset", STR))

QUARANTINE_COLUMNS = ["payload_id", "day_pos", "city", "fetched_at", "reason"]
QUARANTINE = struct(("payload_id", LONG), ("day_pos", INT), ("city", STR), ("fetched_at", TS),
                    ("reason", STR))

# Stored tables are partitioned by the UTC date of fetched_at and by the
# batch that wrote the rows; only committed batches are visible.
FETCH_DATE = "fetch_date"
BATCH = "batch"
