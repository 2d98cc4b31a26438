"""Current city temperatures spread over a regular grid.

Each city is sent to the grid cells within its reach, so the work grows with
the cities and the cells around them and never compares every city with every
cell. The cells are found by the circle around the city: it spans some rows of
the grid, and in each row some columns, which may pass the date line or, near a
pole, go all the way round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions import haversine_km
from cirrus.functions.geo import EARTH_RADIUS_KM

# Cities closer to a cell's centre than this alone decide its temperature.
AT_CENTRE_KM = 0.001


def cells_in_reach(cities: DataFrame, step_deg: float, max_km: float) -> DataFrame:
    """``cities`` once for each cell whose centre ``lat, lon`` is at most ``max_km`` away, with ``km``."""
    rows = round(180 / step_deg)
    if rows < 1 or not math.isclose(rows * step_deg, 180):
        raise ValueError(f"step_deg must divide 180 degrees evenly, not {step_deg}")
    columns = 2 * rows
    # A hair wider than the distance, so that rounding never loses a cell; the distance itself decides.
    reach = min(max_km / EARTH_RADIUS_KM, math.pi) + 1e-9
    latitude, longitude = F.col("latitude"), F.col("longitude")

    def row_of(degrees: Column) -> Column:
        return F.greatest(F.least(F.floor((degrees + 90) / step_deg), F.lit(rows - 1)), F.lit(0))

    in_rows = cities.where(latitude.between(-90, 90) & longitude.between(-180, 180)).withColumn(
        "row", F.explode(F.sequence(row_of(latitude - math.degrees(reach)), row_of(latitude + math.degrees(reach)))))
    in_rows = in_rows.withColumn("lat", (F.col("row") + 0.5) * step_deg - 90)
    flat = F.cos(F.radians("lat")) * F.cos(F.radians("latitude"))
    edge = (math.cos(min(reach, math.pi)) - F.sin(F.radians("lat")) * F.sin(F.radians("latitude"))) \
        / F.greatest(flat, F.lit(1e-12))
    half = F.when(flat <= 1e-12, F.lit(180.0)).otherwise(
        F.degrees(F.acos(F.greatest(F.least(edge, F.lit(1.0)), F.lit(-1.0)))) + 1e-5)
    first = F.floor((longitude + 180 - half) / step_deg)
    last = F.least(F.floor((longitude + 180 + half) / step_deg), first + (columns - 1))
    return (in_rows.withColumn("column", F.explode(F.sequence(first, last)))
            .withColumn("lon", (F.pmod("column", F.lit(columns)) + 0.5) * step_deg - 180)
            .withColumn("km", haversine_km("lat", "lon", "latitude", "longitude"))
            .where(F.col("km") <= F.lit(float(max_km))).drop("row", "column"))


def temperature_map(cities: DataFrame, snapshot: DataFrame, step_deg: float = 0.5,
                    max_km: float = 200.0) -> DataFrame:
    """One row per grid cell with a city in reach: ``lat, lon, n_cities, nearest_km, temp_c``.

    ``snapshot`` holds the current ``temp_c`` per city; positions are those of
    the crawl list, and cities listed outside the globe are left out. A cell
    takes the mean of its cities weighted by one over the squared distance, or
    the plain mean of those right at its centre.
    """
    placed = snapshot.select("city", "temp_c").join(cities.select("city", "latitude", "longitude"), "city")
    weight = F.pow(F.greatest("km", F.lit(AT_CENTRE_KM)), F.lit(-2.0))
    temp = F.col("temp_c")
    mean = F.coalesce(F.avg(F.when(F.col("km") < AT_CENTRE_KM, temp)), F.sum(temp * weight) / F.sum(weight))
    return cells_in_reach(placed, step_deg, max_km).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n_cities"), F.min("km").alias("nearest_km"),
        # Rounding must not carry the mean past the temperatures that it comes from.
        F.greatest(F.least(mean, F.max(temp)), F.min(temp)).alias("temp_c"))
