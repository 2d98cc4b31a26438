"""Compare readings with those of nearby cities at the same moment.

A wrong reading stands alone, while unusual weather shows in the neighbouring
cities as well. Neighbouring cities are found without comparing all pairs:
positions are points on the globe in space, space is cut into cubes as wide as
the search distance, and a city is compared only with those in its own and the
26 adjoining cubes. Poles and the date line need no special care that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import haversine_km
from cirrus.functions.geo import EARTH_RADIUS_KM
from cirrus.operators.readings import clean_readings


def nearby_cities(cities: DataFrame, max_km: float) -> DataFrame:
    """Ordered pairs ``city, near_city`` of different listed cities at most ``max_km`` apart."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # A hair wider than the distance, so that rounding never puts a pair two cubes apart.
    width = max_km * (1 + 1e-9) + 1e-6
    cube = [F.floor(axis * F.lit(EARTH_RADIUS_KM / width)) for axis in position]
    listed = cities.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "city", "latitude", "longitude", *[axis.alias(name) for axis, name in zip(cube, "xyz")])
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    around = listed.select(F.col("city").alias("near_city"), F.col("latitude").alias("near_lat"),
                           F.col("longitude").alias("near_lon"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    distance = haversine_km("latitude", "longitude", "near_lat", "near_lon")
    return (listed.join(around, ["x", "y", "z"])
            .where((F.col("city") != F.col("near_city")) & (distance <= F.lit(max_km)))
            .select("city", "near_city"))


def neighbour_check(cities: DataFrame, readings: DataFrame, max_km: float = 200.0) -> DataFrame:
    """Each reading's departure from its city's mean beside the median of its neighbours' departures.

    Neighbours are readings of other listed cities at most ``max_km`` away
    with the same stamp. Readings without any are left out, as are cities
    that aren't listed. Positions are those of the crawl list.
    """
    rows = (clean_readings(readings).select("id", "city", "fetched_at", "temp_c")
            .join(cities.select("city"), "city", "left_semi"))
    means = rows.groupBy("city").agg(F.avg("temp_c").alias("mean"))
    rows = rows.join(means, "city").withColumn("departure", F.col("temp_c") - F.col("mean")).drop("mean")
    others = rows.select(F.col("city").alias("near_city"), "fetched_at", F.col("departure").alias("near"))
    met = rows.join(nearby_cities(cities, max_km), "city").join(others, ["near_city", "fetched_at"])
    return (met.groupBy("id", "city", "fetched_at", "temp_c", "departure").agg(
        F.count(F.lit(1)).alias("n_neighbours"), F.median("near").alias("neighbour_departure"))
        .withColumn("difference", F.col("departure") - F.col("neighbour_departure")))
