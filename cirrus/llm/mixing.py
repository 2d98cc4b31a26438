"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / source_size``
times. The documents of a source are put in order of size, their expected
copies are summed up from the first to each one, one random offset is added,
and a document is emitted once for every whole number its interval crosses.
In order of size the words taken differ from the target by less than the
longest document of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import persisted, word_count

# monotonically_increasing_id keeps the partition above this bit and the row number below it.
_PARTITION_BIT = 33


def source_targets(totals: DataFrame, weights: list[float], share: float,
                   max_repeat: float) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes in proportion. No target exceeds ``max_repeat``
    times its source; what is cut off goes to the others by weight. The level
    ``target / weight`` at which this settles is the largest of the levels
    found by assuming that the sources easiest to exhaust are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = totals.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_repeat))).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    easiest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(easiest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(easiest.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = weighed.withColumn("level", (budget - full) / open_weight)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, weights: list[float], share: float = 1.0,
                max_repeat: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Reads ``doc_id``, ``source`` and ``text`` and returns one row per input
    row: ``doc_id, source, size`` (words), ``source_size, target, copies``.
    A null text has no words; null is a source of its own. Runs with the same
    ``seed`` agree. Of rows that agree in ``doc_id``, source and size, which
    one gets an odd copy is not defined.
    """
    sizes = persisted(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_repeat)
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id", F.lit(seed)),
             F.col("doc_id")]
    placed = persisted(sizes.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id()))
    # One row per source and partition that it reaches into.
    stretches = placed.groupBy(F.shiftright("place", _PARTITION_BIT).alias("part"), "source").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "part", "source", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    offsets = stretches.alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "part", F.col("s.source").alias("stretch_source"), "shift", "source_size", "target")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # An offset in steps of 1/1024 stays exact when it is added to large sums.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / F.lit(1024.0)
    rank = F.col("place") + F.col("shift")
    copies = F.floor(rate * (rank + 1) + offset) - F.floor(rate * rank + offset)
    return (placed.join(F.broadcast(offsets),
                        (F.shiftright("place", _PARTITION_BIT) == F.col("part"))
                        & F.col("source").eqNullSafe(F.col("stretch_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.least(copies, F.ceil(rate)).cast("bigint").alias("copies")))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0,
                max_repeat: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents: rows of ``docs``, each as often as the plan takes it.

    All columns are unchanged. Rows that share a ``doc_id`` are each taken as
    often as the one among them that the plan takes most.
    """
    plan = (mixing_plan(docs, weights, share, max_repeat, seed)
            .groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))
