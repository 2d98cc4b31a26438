"""Neighbouring cities and JSON fields against plain Python."""

from __future__ import annotations

import datetime
import json
import math
import random

from pyspark.sql import functions as F

from cirrus.operators.neighbours import nearby_cities
from cirrus.operators.payload_fields import fields_of, payload_fields


def test_nearby_cities_equal_all_pairs(spark):
    rng = random.Random(1)
    places = [(90.0, 0.0), (-90.0, 17.0), (89.5, 179.9), (89.6, -10.0), (10.0, 179.95), (10.1, -179.9), (0.0, 0.0), (0.0, 0.0)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(rng.uniform(40, 44), rng.uniform(-3, 3)) for _ in range(50)]

    def km(a, b):
        (la, oa), (lb, ob) = (tuple(map(math.radians, place)) for place in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    table = spark.createDataFrame([(f"c{i}", *place) for i, place in enumerate(places)] + [("nowhere", None, None)],
                                  "city string, latitude double, longitude double")
    for max_km in (0.0, 150.0, 2500.0, 30_000.0):
        expected = {(f"c{i}", f"c{j}") for i, a in enumerate(places) for j, b in enumerate(places)
                    if i != j and km(a, b) <= max_km}
        got = [tuple(r) for r in nearby_cities(table, max_km).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_fields_of_odd_bodies():
    assert fields_of(' {"a": {"b c": [1, "x", [null]], "": true}, "a": 2.5, "e": {}, "f": []}\n') == {
        ("a", "object"), ("a", "number"), ("a.b c", "array"), ("a.b c[]", "number"), ("a.b c[]", "string"),
        ("a.b c[]", "array"), ("a.b c[][]", "null"), ("a.", "boolean"), ("e", "object"), ("f", "array")}
    assert fields_of("{}") == set()
    assert fields_of('{"n": 1%s}' % ("0" * 10_000)) == {("n", "number")}
    for body in (None, "", "null", "[{}]", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", '{"a": 1', '{"a": 1,}', "﻿{}"):
        assert fields_of(body) is None


def test_payload_fields_count_payloads_per_day(spark):
    def stamp(day):
        return datetime.datetime(2026, 9, day, 12)

    half = '{"bad": "\\ud800", "\\ud800": 1}'
    rows = [(1, 200, stamp(1), '{"a": [1, 2]}'), (1, 200, stamp(1), '{"a": [1, 2]}'), (2, 204, stamp(1), '{"a": "1"}'),
            (3, 200, stamp(1), "{}"), (4, 200, stamp(1), "oops"), (5, 500, stamp(1), '{"a": 1}'), (6, 200, None, '{"a": 1}'),
            (7, 200, stamp(2), half), (8, None, stamp(2), "{}"), (9, 200, stamp(3), None)]
    table = spark.createDataFrame(rows, "payload_id long, status int, fetched_at timestamp, body string")
    got = {(r.fetch_date.day, r.path, r.kind): (r.n_payloads, round(r.share, 6)) for r in payload_fields(table).collect()}
    third = (1, round(1 / 3, 6))
    assert got == {(1, "a", "array"): third, (1, "a[]", "number"): third, (1, "a", "string"): third,
                   (2, "bad", "string"): (1, 1.0), (2, "?", "number"): (1, 1.0)}
    assert payload_fields(table.where("false")).count() == 0


def test_payload_fields_of_landed_responses(spark, small_dir):
    from cirrus.sources import tables

    landed = tables.responses(spark, small_dir)
    bodies = (landed.where("status between 200 and 299 and fetched_at is not null")
              .select("payload_id", F.to_date("fetched_at").alias("day"), "body").distinct().collect())
    expected, total = {}, {}

    def walk(path, value, found):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        found.add((path, kind))
        for name, inner in value.items() if kind == "object" else ():
            walk(f"{path}.{name}", inner, found)
        for inner in value if kind == "array" else ():
            walk(f"{path}[]", inner, found)

    for row in bodies:
        try:
            document = json.loads(row.body or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            found: set = set()
            for name, value in document.items():
                walk(name, value, found)
            total[row.day] = total.get(row.day, 0) + 1
            for path, kind in found:
                expected[row.day, path, kind] = expected.get((row.day, path, kind), 0) + 1
    got = {(r.fetch_date, r.path, r.kind): r.n_payloads for r in payload_fields(landed).collect()}
    assert got == expected
