"""The temperature grid and the forecast's skill against plain Python."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from cirrus.operators.skill import forecast_skill
from cirrus.operators.temperature_map import temperature_map


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (la, oa), (lb, ob) = (tuple(map(math.radians, place)) for place in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def city_table(spark, places: list):
    return spark.createDataFrame([(f"c{i}", *place) for i, place in enumerate(places)],
                                 "city string, latitude double, longitude double")


@pytest.mark.parametrize("step, reach", [(5.0, 900.0), (10.0, 100.0), (20.0, 30_000.0)])
def test_map_equals_all_cells_and_cities(spark, step, reach):
    rng = random.Random(2)
    places = [(90.0, 0.0), (-90.0, 50.0), (88.0, 179.9), (-12.5, 180.0), (-12.4, -180.0), (2.5, 2.5), (2.5, 2.5), (5.0, 5.0)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    temps = [rng.uniform(-20, 40) for _ in places]
    cities = city_table(spark, [*places, (90.5, 0.0), (0.0, 181.0), (None, 3.0)])  # the last three lie nowhere
    snapshot = spark.createDataFrame([(f"c{i}", t) for i, t in enumerate(temps)]
                                     + [(f"c{len(places) + i}", 99.0) for i in range(3)] + [("unlisted", 99.0)],
                                     "city string, temp_c double")
    expected = {}
    for i in range(round(180 / step)):
        for j in range(round(360 / step)):
            cell = ((i + 0.5) * step - 90, (j + 0.5) * step - 180)
            near = [(d, t) for place, t in zip(places, temps) if (d := km(cell, place)) <= reach]
            if near:
                at = [t for d, t in near if d < 0.001]
                mean = sum(at) / len(at) if at else sum(t / d ** 2 for d, t in near) / sum(d ** -2 for d, _ in near)
                expected[cell] = (len(near), min(near)[0], mean)
    got = {(r.lat, r.lon): (r.n_cities, r.nearest_km, r.temp_c) for r in
           temperature_map(cities, snapshot, step, reach).collect()}
    assert got.keys() == expected.keys()
    for cell, row in expected.items():
        assert got[cell] == pytest.approx(row, abs=1e-6)


def test_map_without_cities_and_with_an_uneven_step(spark):
    nothing = spark.createDataFrame([], "city string, temp_c double")
    assert temperature_map(city_table(spark, [(1.0, 1.0)]), nothing).count() == 0
    with pytest.raises(ValueError):
        temperature_map(city_table(spark, [(1.0, 1.0)]), nothing, step_deg=0.7)


def test_skill_of_hand_written_forecasts(spark):
    day = datetime.date(2026, 9, 2)

    def at(hour: int, minute: int = 0) -> int:
        moment = datetime.datetime(2026, 9, 2, hour, minute, tzinfo=datetime.timezone.utc)
        return int(moment.timestamp()) * 1_000_000

    # City a lies two hours east of UTC, so its slot of 800 is 06:00 UTC.
    payloads = spark.createDataFrame([
        (1, "a", at(0), 10.0, [(day, 800, 14.0), (day, 860, 1.0), (day, 2400, 1.0), (day, None, 1.0), (day, 800, None),
                               (day, 330, 50.0), (None, 800, 1.0), (day, 2000, 1.0)]),
        (2, "a", at(5), 11.0, []),          # an hour before the slot of 800
        (4, "a", at(7), 20.0, None),        # an hour after it: the earlier one counts
        (3, "a", at(5), 99.0, []),          # the same moment: the smaller payload counts
        (5, "b", at(0), 7.0, [(day, 300, 8.0)]), (6, "b", at(4, 30), 7.0, []),  # exactly 90 minutes away
        (7, "unlisted", at(0), 7.0, [(day, 300, 8.0)]),
    ], "payload_id long, city string, fetched long, temp_c double, "
       "slots array<struct<forecast_date date, time_hhmm int, temp_c double>>")
    cities = spark.createDataFrame([("a", 120), ("b", 0), ("c", None)], "city string, utc_offset_min int")
    got = {r.lead_hours: tuple(r)[1:] for r in forecast_skill(payloads, cities).collect()}
    assert got == {6: (1, 3.0, 1.0, -2.0), 3: (1, 1.0, 0.0, None)}
    assert forecast_skill(payloads.where("false"), cities).count() == 0
