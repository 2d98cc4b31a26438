"""Decoding landed responses: payload outcomes, readings, days and quarantine.

All bodies below are made up for the tests; they imitate the weather API's
JSON with one fault each.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cirrus.plans.ingest import ingest_responses, stored_current
from cirrus.operators import decode, ingest

STAMP = dt.datetime(2026, 9, 1, 4, 19, 1, tzinfo=dt.timezone.utc)


def good_payload(**over):
    doc = {
        "current_condition": [{
            "temp_C": "31", "FeelsLikeC": "29", "humidity": "18", "windspeedKmph": "12",
            "winddirDegree": "250", "weatherDesc": [{"value": "Sunny"}], "visibility": "10",
            "pressure": "1012", "uvIndex": "7"}],
        "nearest_area": [{"latitude": "35.7", "longitude": "51.4", "country": [{"value": "Iran"}]}],
        "weather": [{
            "date": "2024-06-01", "maxtempC": "34", "mintempC": "20",
            "astronomy": [{"sunrise": "05:10 AM", "sunset": "07:15 PM"}],
            "hourly": [{"time": "0", "tempC": "20", "humidity": "30", "precipMM": "0.1"},
                       {"time": "300", "tempC": "21", "humidity": "31", "precipMM": "0.4"},
                       {"time": "600", "tempC": "24", "humidity": "30", "precipMM": "0.0"},
                       {"time": "900", "tempC": "24", "humidity": "31", "precipMM": "0.5"}]}],
    }
    doc.update(over)
    return doc


def responses(spark, bodies, status=200, city="Tehran", fetched_at=STAMP):
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i + 1, 7, city, fetched_at, 1, status, fetched_at, text))
    return spark.createDataFrame(rows, "payload_id long, run_id long, city string, fetched_at timestamp, "
                                       "attempt int, status int, landed_at timestamp, body string")


def outcome_of(spark, body, **kw):
    return decode.parse_responses(responses(spark, [body], **kw)).collect()[0].outcome


def test_reference_payload(spark):
    decoded = decode.decode_payloads(responses(spark, [good_payload()]))
    row = ingest.extract_current(decoded).collect()[0]
    assert (row.country, row.latitude, row.temp_c, row.humidity, row.wind_direction, row.weather_desc) == \
        ("Iran", 35.7, 31.0, 18, "WSW", "Sunny")
    day = ingest.forecast_days(decoded).collect()[0]
    assert (day.avg_temp_c, day.avg_humidity, day.total_rain_mm, day.sunrise) == (22.2, 30, 0.1, "05:10 AM")
    rain = ingest.rain_totals(decoded).collect()[0]
    assert rain.rain_first_mm == 0.1 and abs(rain.rain_sum_mm - 1.0) < 1e-12


@pytest.mark.parametrize("body,expected", [
    ("not json", "bad_json"),
    ('{"current_condition": [', "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ('["Tehran"]', "bad_json"),
    (None, "bad_json"),
    ("<html><body>503</body></html>", "bad_json"),
    ('{"current_condition": []} trailing', "bad_json"),
    ('{"weather": null}] trailing', "bad_json"),
    ('{"weather": null}, {"weather": null}', "bad_json"),
    ('{"weather": "x"}', "bad_json"),
    ('{"current_condition": [{}], "weather": [{"hourly": [null], "astronomy": [1]}]}', "ok"),
    ('{"current_condition": ["x"]}', "bad_json"),
    ('{"weather": [{"date": "2024-06-01", "hourly": "x"}]}', "bad_json"),
    ('{"current_condition": []}', "bad_shape"),
    ('{"current_condition": null}', "bad_shape"),
    ('{"nearest_area": null}', "bad_shape"),
    ('{"nearest_area": [{"country": []}]}', "bad_shape"),
    ('{"current_condition": [{"temp_C": "3", "weatherDesc": null}]}', "bad_shape"),
    ('{"current_condition": [{"temp_C": "3", "winddirDegree": "N/A"}]}', "bad_wind"),
    ('{"current_condition": [{"temp_C": "3", "winddirDegree": null}]}', "bad_wind"),
    ('{"current_condition": [{"temp_C": "3", "winddirDegree": "12.5"}]}', "bad_wind"),
    ("{}", "ok"),
    ('{"weather": null}', "ok"),
    ('{"Current_condition": []}', "ok"),
])
def test_payload_outcomes(spark, body, expected):
    assert outcome_of(spark, body) == expected


def test_status_and_keys_come_first(spark):
    assert outcome_of(spark, "not json", status=503) == "not_2xx"
    assert outcome_of(spark, "not json", status=None) == "not_2xx"
    assert outcome_of(spark, "not json", city=None) == "missing_key"


def test_defaults_only_for_absent_keys(spark):
    body = good_payload(nearest_area=[{"latitude": None, "longitude": "x", "country": [{}]}])
    body["current_condition"][0].pop("winddirDegree")
    body["current_condition"][0].pop("weatherDesc")
    row = ingest.extract_current(decode.decode_payloads(responses(spark, [body]))).collect()[0]
    assert (row.latitude, row.longitude, row.country, row.wind_direction, row.weather_desc) == \
        (None, None, "IR", "N", "")
    bare = ingest.extract_current(decode.decode_payloads(responses(spark, ["{}"]))).collect()[0]
    assert (bare.latitude, bare.longitude, bare.country, bare.temp_c) == (0.0, 0.0, "IR", None)


def test_day_rules(spark):
    days = [
        {"date": "2024-06-01", "hourly": []},
        {"date": "2024-06-02", "hourly": [{"tempC": "N/A"}]},
        {"date": "2024-06-03", "hourly": [{"tempC": "20", "humidity": "4.5"}]},
        {"date": "2024-02-30", "hourly": [{"tempC": "20"}]},
        {"hourly": [{"tempC": "20"}]},
        {"date": "2024-06-06"},
        {"date": "2024-06-07", "hourly": [{"humidity": "40"}, {"tempC": "21", "precipMM": None}],
         "astronomy": []},
    ]
    decoded = decode.decode_payloads(responses(spark, [good_payload(weather=days)]))
    rejects = {r.day_pos: r.reason for r in ingest.quarantine_rows(decoded).collect() if r.day_pos is not None}
    assert rejects == {0: "bad_hourly", 1: "bad_hourly", 2: "bad_hourly", 3: "bad_date", 4: "bad_date"}
    kept = {r.day_pos: r for r in ingest.forecast_days(decoded).collect()}
    assert sorted(kept) == [5, 6]
    assert (kept[5].avg_temp_c, kept[5].avg_humidity, kept[5].total_rain_mm, kept[5].sunrise) == (None, None, 0.0, "")
    assert (kept[6].avg_temp_c, kept[6].avg_humidity, kept[6].total_rain_mm, kept[6].sunset) == (21.0, 40, 0.0, "")
    slots = ingest.hourly_slots(decoded).where("day_pos = 6").orderBy("slot").collect()
    assert [(s.slot, s.temp_c, s.humidity, s.precip_mm) for s in slots] == [(0, None, 40, None), (1, 21.0, None, None)]


def test_reading_validation_order(spark):
    def payload(temp, hum):
        body = good_payload()
        body["current_condition"][0].update({"temp_C": temp, "humidity": hum})
        return body
    bodies = [payload("-60", "0"), payload("65", "100"), payload("-60.1", "5"), payload("65.1", "5"),
              payload("nan", "5"), payload("70", "120"), payload("20", "101"), payload("20", "-1"),
              payload("20", None)]
    decoded = decode.decode_payloads(responses(spark, bodies))
    accepted = sorted(r.payload_id for r in ingest.accepted_readings(decoded).collect())
    reasons = {r.payload_id: r.reason for r in ingest.quarantine_rows(decoded).collect() if r.day_pos is None}
    assert accepted == [1, 2, 9]
    assert reasons == {3: "bad_temp", 4: "bad_temp", 5: "bad_temp", 6: "bad_temp", 7: "bad_humidity", 8: "bad_humidity"}


def test_every_2xx_payload_is_stored_or_rejected_once(spark, mid_dir):
    from cirrus.sources import tables
    decoded = decode.decode_payloads(tables.responses(spark, mid_dir))
    ok = decoded.where("outcome = 'ok'").select("payload_id")
    stored = ingest.accepted_readings(decoded).select("payload_id")
    rejected = ingest.quarantine_rows(decoded).where("day_pos is null").select("payload_id", "reason")
    assert stored.join(rejected, "payload_id").count() == 0
    reading_level = rejected.where("reason in ('bad_temp', 'bad_humidity')").select("payload_id")
    assert ok.count() == stored.count() + reading_level.count()
    assert ok.subtract(stored.union(reading_level)).count() == 0


def test_body_is_parsed_once(spark, small_dir):
    from cirrus.sources import tables
    decoded = decode.decode_payloads(tables.responses(spark, small_dir))
    text = decoded._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json(ArrayType(StructType(StructField(current_condition") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_first_rejection_flags(spark):
    days = [{"date": "2024-06-01", "hourly": [{"tempC": "20"}]},
            {"date": "bad", "hourly": [{"tempC": "20"}]},
            {"date": "2024-06-03", "hourly": []},
            {"hourly": [{"tempC": "20"}]}]
    body = good_payload(weather=days)
    body["current_condition"][0]["temp_C"] = "99"
    rows = ingest.flagged_quarantine_rows(decode.decode_payloads(responses(spark, [body]))).collect()
    got = sorted((r.day_pos if r.day_pos is not None else -1, r.reason, r.first_of_reason) for r in rows)
    assert got == [(-1, "bad_temp", True), (1, "bad_date", True), (2, "bad_hourly", True), (3, "bad_date", False)]


@pytest.mark.parametrize("slot", [
    {"time": "99999999999"}, {"tempC": "1e999"}, {"humidity": str(2**63 - 1)}, None, 1])
def test_an_extreme_value_does_not_stop_the_good_payload_beside_it(spark, slot, scratch):
    """The extreme values are made up for the test."""
    odd = good_payload(weather=[{"date": "2024-06-01", "hourly": [slot, slot, slot]}])
    result = ingest_responses(spark, responses(spark, [odd, good_payload()]), scratch)
    assert result.summary.first().n_readings == 2
    assert stored_current(spark, scratch).count() == 2
    assert ingest.hourly_slots(decode.decode_payloads(responses(spark, [odd]))).count() == 3
