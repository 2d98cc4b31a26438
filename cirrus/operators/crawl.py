"""Crawl health: what each run meant to fetch, what came back, what failed.

A *request* is one ``(run_id, city)`` of the manifest: a sweep asks for
every city active at the run's stamp, a refresh for its typed target. A
request's responses are the distinct payloads with the same run and exactly
the same city string.

The sweep manifest is an interval join (run stamp inside a city's active
interval). It is planned as an equi-join on the UTC day plus a salt: each
city is replicated once per day of its active interval that falls in the
range of run days, each run once per salt value, and the exact interval
test is a filter. The work is proportional to the output, and the salt
splits a day with many runs and many cities over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import fold_name, utc_date
from cirrus.operators.decode import is_2xx

# Statuses after which another attempt can succeed (NULL: no response came).
RETRYABLE_STATUSES = [408, 429, 500, 502, 503, 504]
# Request URL of the weather API, JSON format; '{city}' is replaced by the city as written.
DEFAULT_TEMPLATE = "https://wttr.in/{city}?format=j1"
PAYLOAD_COLUMNS = ["payload_id", "run_id", "city", "fetched_at", "attempt", "status", "landed_at"]


def distinct_payloads(responses: DataFrame) -> DataFrame:
    """One row per payload id, without the body (copies are identical)."""
    return responses.select(*PAYLOAD_COLUMNS).dropDuplicates(["payload_id"])


def request_manifest(runs: DataFrame, cities: DataFrame, template: str = DEFAULT_TEMPLATE,
                     salts: int = 8) -> DataFrame:
    """Every request each run was meant to make: ``run_id, city, fetched_at, url``."""
    if "{city}" not in template:
        raise ValueError("template must contain '{city}'")
    sweeps = runs.where(F.col("kind") == "sweep").select("run_id", "fetched_at")
    span = sweeps.agg(F.min(utc_date("fetched_at")).alias("lo"),
                      F.max(utc_date("fetched_at")).alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    first_day = F.greatest(utc_date("active_from"), lo)
    last_day = F.least(F.coalesce(utc_date("active_to"), hi), hi)
    city_days = (cities.select("city", "active_from", "active_to")
                 .where(first_day <= last_day)
                 .select("city", "active_from", "active_to",
                         F.explode(F.sequence(first_day, last_day)).alias("day"),
                         F.pmod(F.xxhash64("city"), F.lit(salts)).alias("salt")))
    run_days = sweeps.select("run_id", "fetched_at", utc_date("fetched_at").alias("day"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"))
    swept = (run_days.join(city_days, ["day", "salt"])
             .where((F.col("active_from") <= F.col("fetched_at"))
                    & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to"))))
             .select("run_id", "city", "fetched_at"))
    refreshed = (runs.where((F.col("kind") == "refresh") & F.col("target_city").isNotNull())
                 .select("run_id", F.col("target_city").alias("city"), "fetched_at"))
    url = F.replace(F.lit(template), F.lit("{city}"), F.col("city"))
    return swept.unionByName(refreshed).select("run_id", "city", "fetched_at", url.alias("url"))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per ``(run_id, city)``: attempts, whether any was 2xx, and the last status."""
    rank = F.struct(F.col("attempt"), F.col("payload_id"))
    return distinct_payloads(responses).groupBy("run_id", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(is_2xx().cast("int")).alias("any_2xx"),
        F.max_by(F.struct("status"), rank).alias("last"))


def requests_with_outcomes(runs: DataFrame, cities: DataFrame, responses: DataFrame,
                           template: str = DEFAULT_TEMPLATE) -> DataFrame:
    manifest = request_manifest(runs, cities, template)
    return manifest.join(request_outcomes(responses), ["run_id", "city"], "left")


def _retryable(status: Column) -> Column:
    return status.isNull() | status.isin(*RETRYABLE_STATUSES)


def failed_requests(runs: DataFrame, cities: DataFrame, responses: DataFrame,
                    template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Requests that never got a 2xx response, with the last status and retryability."""
    joined = requests_with_outcomes(runs, cities, responses, template)
    last_status = F.col("last.status")
    return (joined.where(F.coalesce(F.col("any_2xx"), F.lit(0)) == 0)
            .select("run_id", "city", "fetched_at",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    last_status.alias("last_status"), _retryable(last_status).alias("retryable")))


def resume_stopped_runs(runs: DataFrame, cities: DataFrame, responses: DataFrame,
                        template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Requests of stopped runs that have no response row at all."""
    stopped = runs.where(F.col("finished_at").isNull())
    manifest = request_manifest(stopped, cities, template)
    seen = responses.select("run_id", "city").where(F.col("city").isNotNull())
    return manifest.join(seen, ["run_id", "city"], "left_anti").select("run_id", "city", "fetched_at")


def fetch_success_rate(runs: DataFrame, cities: DataFrame, responses: DataFrame,
                       template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Per run: requests planned, succeeded and failed; payloads and retries."""
    per_run = requests_with_outcomes(runs, cities, responses, template).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requested"),
        F.count(F.when(F.col("any_2xx") == 1, 1)).cast("bigint").alias("succeeded"))
    payloads = distinct_payloads(responses).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_payloads"),
        F.count(F.when(F.col("attempt") > 1, 1)).cast("bigint").alias("n_retries"))
    requested = F.coalesce("requested", F.lit(0)).cast("bigint")
    succeeded = F.coalesce("succeeded", F.lit(0)).cast("bigint")
    return (runs.select("run_id", "kind", "fetched_at")
            .join(per_run, "run_id", "left").join(payloads, "run_id", "left")
            .select("run_id", "kind", "fetched_at", requested.alias("requested"),
                    succeeded.alias("succeeded"), (requested - succeeded).alias("failed"),
                    F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"),
                    F.coalesce("n_retries", F.lit(0)).cast("bigint").alias("n_retries"),
                    F.when(requested > 0, succeeded / requested).alias("success_rate")))


def retry_profile(responses: DataFrame) -> DataFrame:
    """Outcomes by attempt number: payloads per status and their share of the attempt."""
    counts = distinct_payloads(responses).groupBy("attempt", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_payloads"))
    per_attempt = F.sum("n_payloads").over(Window.partitionBy("attempt"))
    return counts.select("attempt", "status", "n_payloads",
                         (F.col("n_payloads") / per_attempt).alias("share"))


def late_arrivals(responses: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per UTC fetch day: payloads, late ones and the largest delay."""
    rows = distinct_payloads(responses).where(F.col("fetched_at").isNotNull())
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    per_day = rows.groupBy(utc_date("fetched_at").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_payloads"),
        F.count(F.when(delay > F.lit(threshold_seconds), 1)).cast("bigint").alias("n_late"),
        F.max(delay).alias("max_delay_s"))
    return per_day.withColumn("late_share", F.col("n_late") / F.col("n_payloads"))


def delivery_duplicates(responses: DataFrame) -> DataFrame:
    """Payloads that landed more than once."""
    groups = responses.groupBy("payload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_copies"), F.first("run_id").alias("run_id"),
        F.first("city").alias("city"), F.first("status").alias("status"),
        F.first("landed_at").alias("landed_at"))
    return groups.where(F.col("n_copies") > 1)


def city_name_variants(cities: DataFrame, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Requested spellings that differ from a listed city only by case or outer spaces."""
    listed = cities.select("city").where(F.col("city").isNotNull())
    from_responses = (distinct_payloads(responses).where(F.col("city").isNotNull())
                      .groupBy(F.col("city").alias("variant"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("n_responses")))
    from_runs = (runs.where(F.col("target_city").isNotNull())
                 .groupBy(F.col("target_city").alias("variant"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_runs")))
    candidates = (from_responses.join(from_runs, "variant", "full")
                  .join(listed.withColumnRenamed("city", "variant"), "variant", "left_anti"))
    keyed = listed.select("city", fold_name("city").alias("key"))
    return (candidates.withColumn("key", fold_name("variant")).join(keyed, "key")
            .select("variant", "city",
                    F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
                    F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs")))


def outage_streaks(runs: DataFrame, cities: DataFrame, responses: DataFrame, min_runs: int = 2,
                   template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Maximal stretches of consecutive failed sweep requests per city.

    Sweep requests are ordered per city by stamp, then run id. The running
    count of successes is constant along a stretch of failures, so it keys
    the stretch (gaps and islands in one window pass).
    """
    sweeps = runs.where(F.col("kind") == "sweep")
    reqs = requests_with_outcomes(sweeps, cities, responses, template).select(
        "run_id", "city", "fetched_at",
        (F.coalesce(F.col("any_2xx"), F.lit(0)) == 0).alias("failed"))
    w = (Window.partitionBy("city").orderBy("fetched_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = reqs.withColumn("stretch", F.sum((~F.col("failed")).cast("int")).over(w))
    first = F.struct("fetched_at", "run_id")
    stretches = keyed.where("failed").groupBy("city", "stretch").agg(
        F.min(first).alias("first"), F.max(first).alias("last"),
        F.count(F.lit(1)).cast("bigint").alias("n_runs"))
    return stretches.where(F.col("n_runs") >= min_runs).select(
        "city", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        F.col("first.fetched_at").alias("start_at"), F.col("last.fetched_at").alias("end_at"), "n_runs")


def sweep_latency(runs: DataFrame, responses: DataFrame, k: int = 3) -> DataFrame:
    """Per sweep run: how far its responses' landing times spread, and the ``k`` cities that came last.

    The median delay shows a host's pace without being moved by a straggler.
    A run without responses has a row as well.
    """
    sweeps = runs.where(F.col("kind") == "sweep").select("run_id", "node", "fetched_at")
    landed = (responses.select("payload_id", "run_id", "city", "landed_at").dropDuplicates(["payload_id"])
              .join(sweeps.select("run_id", F.col("fetched_at").alias("started_at")), "run_id"))
    delay = F.unix_micros("landed_at") - F.unix_micros("started_at")
    times = landed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"), (F.median(delay) / 1_000_000.0).alias("median_delay_s"))
    last = landed.where(F.col("city").isNotNull()).groupBy("run_id", "city").agg(F.max("landed_at").alias("at"))
    latest_first = Window.partitionBy("run_id").orderBy(F.desc("at"), "city")
    slowest = (last.withColumn("place", F.row_number().over(latest_first)).where(F.col("place") <= k)
               .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("place", "city"))).alias("slowest")))
    spread = (F.unix_micros("last_landed_at") - F.unix_micros("first_landed_at")) / 1_000_000.0
    return (sweeps.join(times, "run_id", "left").join(slowest, "run_id", "left")
            .select("run_id", "node", "fetched_at", F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"),
                    "first_landed_at", "last_landed_at", spread.alias("spread_s"), "median_delay_s",
                    F.coalesce(F.col("slowest.city"), F.array().cast("array<string>")).alias("slowest_cities")))
