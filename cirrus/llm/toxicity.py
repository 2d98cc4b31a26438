"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is counted over texts labelled toxic and one over ordinary texts;
both give a probability to every run of six bytes, so that rare and inflected
forms of an expression are recognised by the parts they share with known
ones. Counts are discounted, and what that frees goes to all runs in
proportion to the same backoff counts: in how many surroundings a run's end
occurs, whatever the class.

A toxic text is mostly ordinary language with toxic expressions in between.
Its likelihood is therefore that of a mixture in which a small share of runs
follows the toxic model. A text's raw score is the log-likelihood of the
mixture less that of the ordinary model, divided by the text's length. Runs
that the toxic texts never showed count as ordinary.

Counting and smoothing are Spark aggregates over all labelled texts that take
part. A finished model is a table of all runs of the toxic texts, about 20
bytes for each, that every worker holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import persisted
from cirrus.llm.remembered import release
from cirrus.llm.words import mix, text_slices

ORDER = 6
DISCOUNT = 0.75
# Share of a toxic text's runs that follow the toxic model.
TOXIC_SHARE = 0.01
# Labelled rows that a model is fitted on at most, an even sample where there are more.
MAX_LABELLED = 1_000_000
# Places in a model's table for each run; free places end a search early.
ROOM = 5 / 3
# Raw scores are compared in steps of this size when the threshold is set.
STEP = 1 / 10000
HELD_RUNS = 1_000_000
# Texts are scored in slices of about this many bytes; each byte takes some 60 bytes of memory meanwhile.
SCORED_BYTES = 250_000
LOWEST = -20.0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_runs(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each byte, it and the five before it as one integer, zeros before a text's start."""
    low = _LOWER[data].astype(np.int64)
    place = np.arange(len(data)) - np.repeat(limits[:-1], np.diff(limits))
    runs = low.copy()
    for back in range(1, ORDER):
        runs[back:] |= np.where(place[back:] >= back, low[:-back], 0) << (8 * back)
    return runs


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs in a task's ``text``, apart for toxic and other texts.

    Counts are added up until there are ``HELD_RUNS`` different runs.
    """
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        toxic = keys & 1 == 1
        return pa.RecordBatch.from_arrays(
            [pa.array(keys >> 1), pa.array(np.where(toxic, counts, 0)), pa.array(np.where(toxic, 0, counts))],
            names=["run", "toxic", "other"])

    release()
    for batch in batches:
        toxic = np.asarray(batch.column(1)).astype(np.int64)
        for row, data, limits in text_slices(batch.column(0), 1_000_000):
            runs = byte_runs(data, limits) << 1 | np.repeat(toxic[row:row + len(limits) - 1], np.diff(limits))
            new, times = np.unique(runs, return_counts=True)
            keys, counts = np.append(keys, new), np.append(counts, times)
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            if len(heads):
                keys, counts = keys[heads], np.add.reduceat(counts, heads)
            if len(keys) >= HELD_RUNS:
                yield counted()
                keys, counts = keys[:0], counts[:0]
    yield counted()


def _run_values(runs: DataFrame) -> DataFrame:
    """``run, value``: what each run of the toxic texts adds to a text's score.

    ``runs`` has the counts ``toxic`` and ``other`` of every run.
    """
    end = F.col("run").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1)).alias("end")
    ends = persisted(runs.groupBy(end).agg(F.count(F.lit(1)).alias("before")))
    totals = runs.agg(*[f(name).alias(f"{kind}_{name}") for name in ("toxic", "other") for kind, f in (
        ("all", F.sum), ("kinds", lambda n: F.count_if(F.col(n) > 0)))])
    backoff = ends.agg(F.sum(F.col("before") * F.col("before")).alias("all_before"))

    def chance(name: str) -> Column:
        freed = DISCOUNT * F.col(f"kinds_{name}") * F.col("before") / F.col("all_before")
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + freed) / F.col(f"all_{name}")

    return (runs.where("toxic > 0").withColumn("end", end).join(ends, "end")
            .crossJoin(F.broadcast(totals.crossJoin(backoff)))  # a single row
            .select("run", F.log(1 - TOXIC_SHARE + TOXIC_SHARE * chance("toxic") / chance("other"))
                    .cast("float").alias("value")))


@dataclass(frozen=True)
class Table:
    """Values by run. A run is at its hashed place or, where others were first, at the next free one."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, runs: np.ndarray, values: np.ndarray) -> Table:
        """A table of different ``runs``."""
        size = int(ROOM * len(runs)) + 1
        keys, table = np.full(size, -1, np.int64), np.zeros(size, np.float32)
        place = cls._place(runs, size)
        while len(runs):
            free = keys[place] == -1
            keys[place[free]] = runs[free]
            settled = keys[place] == runs
            table[place[settled]] = values[settled]
            runs, values, place = runs[~settled], values[~settled], (place[~settled] + 1) % size
        return cls(keys, table)

    @staticmethod
    def _place(runs: np.ndarray, size: int) -> np.ndarray:
        return ((mix(runs.view(np.uint64)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The values of ``runs``, 0 for unknown ones."""
        place = self._place(runs, len(self.keys))
        key = self.keys[place]
        out = np.where(key == runs, self.values[place], np.float32(0))
        unsure = np.flatnonzero((key != runs) & (key != -1))
        place = place[unsure]
        while len(unsure):
            place = (place + 1) % len(self.keys)
            key, wanted = self.keys[place], runs[unsure]
            hit = key == wanted
            out[unsure[hit]] = self.values[place[hit]]
            further = ~hit & (key != -1)
            unsure, place = unsure[further], place[further]
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood differences of known runs, and the scale of the final score."""

    runs: Table
    threshold: float = 0.0
    slope: float = 1.0

    def raw(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Length-normalised log-likelihood difference of each text; ``LOWEST`` for an empty one."""
        values = self.runs.find(byte_runs(data, limits))
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        size = np.diff(limits)
        return np.where(size > 0, (sums[limits[1:]] - sums[limits[:-1]]) / np.maximum(size, 1), LOWEST)


def _fit_values(labelled: DataFrame) -> ToxicityModel:
    """Model of ``text, toxic`` rows, without a threshold yet."""
    # Few large tasks count most repetitions of a run before anything is shuffled.
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    counted = (labelled.select("text", F.col("toxic").cast("int")).coalesce(tasks)
               .mapInArrow(_count_runs, "run bigint, toxic bigint, other bigint"))
    runs = persisted(counted.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    known = _run_values(runs).toArrow()
    return ToxicityModel(Table.of(np.asarray(known["run"]), np.asarray(known["value"])))


def _scored(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and ``raw``, the unscaled score of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            raw = [shared.value.raw(data, limits) for _, data, limits in text_slices(batch.column(0), SCORED_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.concatenate([*raw, np.zeros(0)]))], names=[*columns, "raw"])

    rows = docs.select("text", *columns)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(run, f"{kinds}, raw double")


def _threshold(scored: DataFrame) -> tuple[float, float]:
    """Raw score that separates the classes with the lowest error rates, and a slope around it."""
    bins = (scored.groupBy(F.floor(F.greatest(F.least(F.col("raw"), F.lit(-LOWEST)), F.lit(LOWEST)) / STEP).alias("bin"))
            .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
            .orderBy("bin").toPandas())
    missed = bins["toxic"].cumsum() / max(bins["toxic"].sum(), 1)
    flagged = 1 - bins["other"].cumsum() / max(bins["other"].sum(), 1)
    best = int((missed + flagged).argmin())  # everything up to this bin counts as ordinary
    low = (bins["bin"][best] + 1) * STEP
    high = bins["bin"][best + 1] * STEP if best + 1 < len(bins) else low
    usual = bins["bin"][int((flagged <= 0.5).argmax())] * STEP
    threshold = (low + high) / 2
    return float(threshold), float(4 / max(threshold - usual, STEP))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel | None:
    """Fit a model on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Three quarters of the labelled rows are counted, the last quarter, unseen
    by the counts, sets the threshold. Rows without a label or ``doc_id`` are
    left out; a ``doc_id`` labelled twice counts as toxic if any label says
    so. At most about ``max_labelled`` labels are used. Where either part lacks
    a class, all labelled rows serve both ends. Returns None unless both
    classes occur among the labelled texts.
    """
    marks = persisted(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
                      .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = min(1.0, max_labelled / max(marks.count(), 1))
    marks = marks.where(draw < share)
    marks = marks.withColumn("unseen", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    labelled = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
    found = {tuple(row) for row in labelled.select("toxic", "unseen").distinct().collect()}
    if len({toxic for toxic, _ in found}) < 2:
        return None
    split = len(found) == 4  # with a handful of labels, a class may be missing on one side
    model = _fit_values(labelled.where(~F.col("unseen")) if split else labelled)
    threshold, slope = _threshold(_scored(labelled.where("unseen") if split else labelled, model, ["toxic"]))
    return ToxicityModel(model.runs, threshold, slope)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, from 0.5 on the text counts as toxic.

    Null and empty texts score below 0.5, and so does everything without a model.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    exponent = (F.lit(model.threshold) - F.col("raw")) * F.lit(model.slope)
    return _scored(docs, model, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(exponent))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that do not count as toxic, all columns unchanged."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            raw = [shared.value.raw(data, limits) for _, data, limits in text_slices(batch.column(at), SCORED_BYTES)]
            yield batch.filter(pa.array(np.concatenate([*raw, np.zeros(0)]) < model.threshold))

    return docs.mapInArrow(run, docs.schema)
