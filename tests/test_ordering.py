"""Positions and first-row-per-key against brute force on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cirrus.operators.ordering import first_per_key, top_k, with_position


def made_up_rows(n: int, seed: int = 3):
    rng = random.Random(seed)
    # Repeated values and NULLs on purpose; ``id`` breaks every tie.
    return [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5]), rng.choice(["a", "b", "c", "a"])) for i in range(n)]


def test_with_position_equals_sorted_index(spark):
    rows = made_up_rows(500)
    df = spark.createDataFrame(rows, "id long, v double, k string")
    got = {r.id: r.pos for r in with_position(df, [F.col("v").asc_nulls_last(), F.col("id")], partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected)}


def test_with_position_over_many_rows_and_further_columns(spark):
    rows = (spark.range(200_000).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(5000)))
            .withColumn("note", F.concat(F.lit("row "), F.col("id").cast("string"))))
    got = with_position(rows, [F.col("v"), F.col("id")], partitions=16).toPandas().sort_values(["v", "id"])
    assert got["pos"].tolist() == list(range(200_000))
    assert (got["note"] == "row " + got["id"].astype(str)).all()


def test_with_position_on_one_row_and_empty(spark):
    one = spark.createDataFrame([(1, 1.0, "a")], "id long, v double, k string")
    assert [r.pos for r in with_position(one, [F.col("id")]).collect()] == [0]
    empty = spark.createDataFrame([], "id long, v double, k string")
    assert with_position(empty, [F.col("id")]).count() == 0


def test_first_per_key_equals_brute_force(spark):
    rows = made_up_rows(300)
    df = spark.createDataFrame(rows, "id long, v double, k string").where("v is not null")
    got = {r.k: r.id for r in first_per_key(df, ["k"], [-F.col("v"), F.col("id")]).collect()}
    best = {}
    for i, v, k in rows:
        if v is None:
            continue
        if k not in best or (-v, i) < best[k]:
            best[k] = (-v, i)
    assert got == {k: key[1] for k, key in best.items()}


def test_top_k_cuts_ties(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(10)], "id long, v double")
    got = top_k(df, [F.col("v").desc(), F.col("id")], 3).orderBy("pos").collect()
    assert [(r.pos, r.id) for r in got] == [(0, 0), (1, 1), (2, 2)]
