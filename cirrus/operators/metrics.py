"""Report datasets over the snapshot: rankings, key figures, matrices, scaling.

Every function takes the snapshot (one row per city, see
:mod:`cirrus.operators.snapshot`). Global statistics (mean, min, max) are
one-row aggregates used as scalar subqueries, so no window ever spans the
whole table; positions come from :func:`cirrus.operators.ordering.with_position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions import celsius_label, whole_number_text
from cirrus.operators.ordering import desc_instant, top_k, with_position

# Display names of the four metrics, in the order the heatmap shows them.
METRICS = [("Temp (°C)", "temp_c"), ("Humidity (%)", "humidity"),
           ("Wind (km/h)", "wind_speed_kmh"), ("Feels Like (°C)", "feels_like_c")]
# Wind speed that stands in for a missing one when sizing bubbles.
WIND_FILL_KMH = 10.0
# Bubble sizes grow from BUBBLE_MIN by up to BUBBLE_SPAN; the epsilon keeps a
# constant wind column from dividing by zero.
BUBBLE_MIN, BUBBLE_SPAN, BUBBLE_EPSILON = 100.0, 1400.0, 1e-9


def snapshot_sort() -> list[Column]:
    return [desc_instant("fetched_at"), F.col("id").asc()]


def temperature_ranking(snapshot: DataFrame) -> DataFrame:
    """Coldest to hottest: ``pos, city, temp_c``."""
    order = [F.col("temp_c").asc_nulls_last(), *snapshot_sort()]
    return with_position(snapshot.select("id", "city", "temp_c", "fetched_at"), order) \
        .select("pos", "city", "temp_c")


def humidity_ranking(snapshot: DataFrame) -> DataFrame:
    """Driest to most humid, missing last, with a ``'45%'`` label."""
    order = [F.col("humidity").asc_nulls_last(), *snapshot_sort()]
    ranked = with_position(snapshot.select("id", "city", "humidity", "fetched_at"), order)
    return ranked.select("pos", "city", "humidity",
                         F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("label"))


def wind_ranking(snapshot: DataFrame) -> DataFrame:
    """Calmest to windiest, missing last and not filled in."""
    order = [F.col("wind_speed_kmh").asc_nulls_last(), *snapshot_sort()]
    return with_position(snapshot.select("id", "city", "wind_speed_kmh", "fetched_at"), order) \
        .select("pos", "city", "wind_speed_kmh")


def feels_like_comparison(snapshot: DataFrame) -> DataFrame:
    """Actual and felt temperature of every city, in snapshot order."""
    ranked = with_position(snapshot.select("id", "city", "temp_c", "feels_like_c", "fetched_at"),
                           snapshot_sort())
    return ranked.select("pos", "city", "temp_c", "feels_like_c")


def top_hottest(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest cities, ties at the cut cut: ``pos, city, temp_c``."""
    order = [F.col("temp_c").desc_nulls_last(), *snapshot_sort()]
    return top_k(snapshot.select("id", "city", "temp_c", "fetched_at"), order, k) \
        .select("pos", "city", "temp_c")


def first_cities(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` snapshot rows in snapshot order: ``pos, city, fetched_at``."""
    return top_k(snapshot.select("id", "city", "fetched_at"), snapshot_sort(), k) \
        .select("pos", "city", "fetched_at")


def mean_temperature(snapshot: DataFrame) -> DataFrame:
    """Unweighted mean temperature with its ``'Mean: 31.0 °C'`` label."""
    stats = snapshot.agg(F.count(F.lit(1)).alias("n_cities"), F.avg("temp_c").alias("mean_temp_c"))
    return stats.select(F.col("n_cities").cast("bigint").alias("n_cities"), "mean_temp_c",
                        F.concat(F.lit("Mean: "), celsius_label("mean_temp_c")).alias("label"))


def city_count(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(F.count(F.lit(1)).cast("bigint").alias("n_cities"))


def current_extremes(snapshot: DataFrame) -> DataFrame:
    """Hottest, coolest, most humid and windiest city in one aggregate.

    Rows whose metric is NULL are no candidates; equal values go to the
    first city in snapshot order. ``city`` and ``value`` are NULL when no
    row has the metric.
    """
    neg_ts, ident = desc_instant("fetched_at"), F.col("id")

    def pick(metric: str, highest: bool) -> Column:
        value = F.col(metric).cast("double")
        key = F.struct((-value if highest else value).alias("v"), neg_ts.alias("t"), ident.alias("i"))
        return F.min_by(F.struct(F.col("city").alias("city"), value.alias("value")),
                        F.when(value.isNotNull(), key))

    picks = snapshot.agg(pick("temp_c", True).alias("hottest"), pick("temp_c", False).alias("coolest"),
                         pick("humidity", True).alias("moistest"),
                         pick("wind_speed_kmh", True).alias("windiest"))
    rows = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(f"{k}.city").alias("city"),
                              F.col(f"{k}.value").alias("value"))
                     for k in ("hottest", "coolest", "moistest", "windiest")])
    return picks.select(F.inline(rows))


def country_summary(snapshot: DataFrame) -> DataFrame:
    """Per reported country: cities, temperature range and mean, mean humidity."""
    return snapshot.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cities"),
        F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("mean_temp_c"), F.avg("humidity").alias("mean_humidity"))


def metric_matrix(snapshot: DataFrame) -> DataFrame:
    """Long city-by-metric matrix of the four displayed metrics (NULLs kept)."""
    wide = snapshot.select("city", *[F.col(c).cast("double").alias(label) for label, c in METRICS])
    return wide.unpivot(["city"], [label for label, _ in METRICS], "metric", "value")


def report_heatmap(snapshot: DataFrame) -> DataFrame:
    """Metric matrix with a one-decimal annotation and a min-max normalised value."""
    matrix = metric_matrix(snapshot)
    ranges = matrix.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    span = F.col("hi") - F.col("lo")
    # ranges has one row per metric (four), so broadcasting it is bounded.
    return (matrix.join(F.broadcast(ranges), "metric")
            .select("city", "metric", "value",
                    (F.rint(F.col("value") * F.lit(10.0)) / F.lit(10.0)).alias("annotation"),
                    F.when(F.col("value").isNotNull() & (F.col("hi") != F.col("lo")),
                           (F.col("value") - F.col("lo")) / span).alias("normalized")))


def _bubble_size(wind: Column, lo: Column, hi: Column) -> Column:
    return F.lit(BUBBLE_MIN) + (wind - lo) / ((hi - lo) + F.lit(BUBBLE_EPSILON)) * F.lit(BUBBLE_SPAN)


def _wind_range(snapshot: DataFrame) -> tuple[Column, Column]:
    filled = snapshot.select(F.coalesce("wind_speed_kmh", F.lit(WIND_FILL_KMH)).alias("w"))
    return filled.agg(F.min("w")).scalar(), filled.agg(F.max("w")).scalar()


def report_bubble(snapshot: DataFrame) -> DataFrame:
    """Temperature-humidity bubbles sized by (filled) wind speed."""
    lo, hi = _wind_range(snapshot)
    wind = F.coalesce("wind_speed_kmh", F.lit(WIND_FILL_KMH))
    return snapshot.select("city", "temp_c", "humidity", wind.alias("wind_filled"),
                           _bubble_size(wind, lo, hi).alias("size"))


def wind_legend(snapshot: DataFrame) -> DataFrame:
    """Legend entries for the lowest and highest filled wind."""
    filled = snapshot.select(F.coalesce("wind_speed_kmh", F.lit(WIND_FILL_KMH)).alias("w"))
    stats = filled.agg(F.min("w").alias("lo"), F.max("w").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    entries = F.array(F.struct(F.lit("Low wind").alias("entry"), lo.alias("wind")),
                      F.struct(F.lit("High wind").alias("entry"), hi.alias("wind")))
    rows = stats.select("lo", "hi", F.inline(entries))
    return rows.where(F.col("wind").isNotNull()).select(
        "entry", "wind", _bubble_size(F.col("wind"), lo, hi).alias("size"),
        F.concat(F.col("entry"), F.lit(" ("), whole_number_text("wind"), F.lit(" km/h)")).alias("text"))


def report_temperature(snapshot: DataFrame) -> DataFrame:
    """Temperature bars: ranking, ``'31.0 °C'`` labels and the mean on every row."""
    mean = snapshot.agg(F.avg("temp_c")).scalar()
    return temperature_ranking(snapshot).select(
        "pos", "city", "temp_c", celsius_label("temp_c").alias("label"), mean.alias("mean_temp_c"))


def report_dashboard(snapshot: DataFrame, as_of=None) -> DataFrame:
    """Key-figure cards with display labels and the as-of stamp.

    ``as_of`` is the UTC instant shown on the cards, by default the moment the
    report is made.
    """
    kpis = current_extremes(snapshot)
    instant = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    kpi, value = F.col("kpi"), F.col("value")
    label = (F.when(value.isNull(), F.lit(None).cast("string"))
             .when(kpi.isin("hottest", "coolest"), celsius_label(value))
             .when(kpi == "moistest", F.concat(value.cast("bigint").cast("string"), F.lit(" %"))))
    stamp = F.concat(F.date_format(instant, "yyyy-MM-dd HH:mm"), F.lit(" UTC"))
    return kpis.select("kpi", "city", "value", label.alias("label"), stamp.alias("as_of"))
