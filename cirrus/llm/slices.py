"""Find out across a corpus which strings occur in several documents.

Documents are packed into slices of some megabytes, which are written once
and then read by every pass. What slices ask of each other travels as packed
arrays of hashed keys: a slice sends each distinct key once, to the bucket
that the key's hash names, and a bucket answers with the keys that matter to
the slice. A key that very many documents share thus costs one entry per
slice. Buckets grow in number with the slices, so none outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import persisted
from cirrus.llm.words import text_slices

SLICE_BYTES = 3_000_000
# A bucket gets about as many keys as this many slices have.
BUCKET_SLICES = 8
# Stands for a null doc_id, which is smaller than any other.
NULL_ID = np.iinfo(np.int64).min


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def slice_documents(docs: DataFrame, size: int = SLICE_BYTES) -> DataFrame:
    """``slice, doc_ids, limits, texts``: all of ``doc_id, text`` in slices of about ``size`` bytes.

    Null texts are empty.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, texts, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            limits = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
            columns = [[number], [packed(np.concatenate(ids))], [packed(limits)],
                       [packed(np.concatenate(texts))]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                              names=["slice", "doc_ids", "limits", "texts"])

        for batch in batches:
            doc_ids = np.asarray(batch.column(0).cast(pa.int64()).fill_null(NULL_ID))
            for row, data, limits in text_slices(batch.column(1), size):
                ids.append(doc_ids[row:row + len(limits) - 1])
                sizes.append(np.diff(limits))
                texts.append(data)
                held += len(data)
                if held >= size:
                    yield closed()
                    number, ids, sizes, texts, held = number + 1, [], [], [], 0
        if ids:
            yield closed()

    return persisted(docs.select("doc_id", "text").mapInArrow(
        run, "slice bigint, doc_ids binary, limits binary, texts binary"))


def bucket_count(slices: DataFrame) -> int:
    return -(-slices.count() // BUCKET_SLICES) or 1


class Slice:
    """Documents of one slice: ``doc_ids`` and the bytes ``data[limits[i]:limits[i + 1]]``."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.number = batch["slice"][row].as_py()
        self.doc_ids = unpacked(batch["doc_ids"][row].as_py(), np.int64)
        self.limits = unpacked(batch["limits"][row].as_py(), np.int64)
        self.data = unpacked(batch["texts"][row].as_py(), np.uint8)
        self.answers = [a.as_py() for a in batch["answers"][row].values or []] if "answers" in batch.schema.names else []


def each_slice(slices: DataFrame, work: Callable[[Slice], Iterable[list]], schema: str) -> DataFrame:
    """Rows that ``work`` gives for each slice, as lists of column arrays."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for columns in work(Slice(batch, row)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return slices.mapInArrow(run, schema)


def bucketed(keys: np.ndarray, buckets: int) -> np.ndarray:
    """64-bit hashes as ``bucket << 32 | 32 further bits``."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def by_bucket(slice_number: int, bucket: np.ndarray, *columns: np.ndarray) -> Iterator[list]:
    """One row per bucket of ``columns``, whose rows must be in order of ``bucket``."""
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(bucket)]])
    if len(bucket):
        yield [bucket[starts].astype(np.int64), np.full(len(starts), slice_number, np.int64),
               *[[packed(c[a:b]) for a, b in zip(starts, stops)] for c in columns]]


def answered(slices: DataFrame, questions: DataFrame, answer: Callable[[pa.Table], list]) -> DataFrame:
    """``slices`` with ``answers``, what ``answer`` returns for the slice from all buckets.

    ``questions`` has ``bucket`` and ``slice``; ``answer`` gets the rows of a
    bucket and returns one binary answer for each of them, None for nothing.
    """
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"slice": table["slice"], "answer": pa.array(answer(table), pa.binary())})

    answers = (questions.groupBy("bucket").applyInArrow(run, "slice bigint, answer binary")
               .where("answer is not null").groupBy("slice").agg(F.collect_list("answer").alias("answers")))
    return slices.join(answers, "slice", "left")


def in_several_slices(slices: DataFrame, keys: Callable[[Slice], np.ndarray], buckets: int) -> DataFrame:
    """``slices`` with those of their bucketed ``keys`` (distinct, sorted) that other slices have too."""
    def ask(one: Slice) -> Iterator[list]:
        own = keys(one)
        return by_bucket(one.number, own >> np.uint64(32), own.astype(np.uint32))

    def answer(table: pa.Table) -> list:
        asked = [unpacked(k.as_py(), np.uint32) for k in table["keys"]]
        everything = np.sort(np.concatenate(asked))
        shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
        bucket = np.uint64(table["bucket"][0].as_py() << 32)
        common = [k[np.isin(k, shared, assume_unique=True)] for k in asked]
        return [packed(c | bucket) if len(c) else None for c in common]

    return answered(slices, each_slice(slices, ask, "bucket bigint, slice bigint, keys binary"), answer)


def shared_keys(one: Slice, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Sorted keys that several documents have, by the slice's answers or within the slice."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    within = keys[1:][(keys[1:] == keys[:-1]) & (owner[1:] != owner[:-1])]
    return np.unique(np.concatenate([within, *[unpacked(a, np.uint64) for a in one.answers]]))


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def earliest(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted ``keys`` and the smallest of the ``doc_ids`` of each."""
    order = np.lexsort((doc_ids, keys))
    keys, doc_ids = keys[order], doc_ids[order]
    head = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return keys[head], doc_ids[head]
