"""Token ids in bit-packed files.

Ids are stored in the fewest bits that hold the vocabulary's largest id. 64
ids of ``width`` bits fill ``width`` 64-bit little-endian words exactly, id
after id from the lowest bit up, so whole blocks are packed and unpacked with
a few numpy operations, and the place of any id follows from its number.

A file set is a Parquet folder, so that any store Spark writes to can hold
it and a failed task leaves nothing behind. Each row is a block of whole
documents in ascending order of ``doc_id``:

``part, block``  number of the file's task and of the block in it
``first``        ids in earlier blocks of the same part
``width``        bits per id
``doc_ids``      the documents in the block
``ends``         for each, the number of ids in the block up to its end
``packed``       the packed ids
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cirrus.llm.plain_words import PlainWords
from cirrus.llm.remembered import held
from cirrus.llm.words import text_slices

# A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18
_GROUP = 64
# Words that a worker remembers.
MEMORY = 1_000_000
# Texts are encoded in slices of about this size.
SLICE_BYTES = 8_000_000
# New words other than plain ones that the library gets at once.
TOGETHER = 1000
_BETWEEN = "\x01"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, filled up with zeros to a multiple of 64 ids."""
    padded = np.zeros((-(-len(ids) // _GROUP), _GROUP), np.uint64)
    padded.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(padded), width), np.uint64)
    for place in range(_GROUP):
        word, shift = divmod(place * width, 64)
        words[:, word] |= padded[:, place] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= padded[:, place] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, reading only the words that hold them."""
    group, last = start // _GROUP, -(-stop // _GROUP)
    words = np.frombuffer(packed, "<u8", (last - group) * width, group * width * 8).reshape(-1, width)
    ids = np.zeros((len(words), _GROUP), np.uint64)
    for place in range(_GROUP):
        word, shift = divmod(place * width, 64)
        ids[:, place] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            ids[:, place] |= words[:, word + 1] << np.uint64(64 - shift)
    ids &= np.uint64((1 << width) - 1)
    return ids.reshape(-1)[start - group * _GROUP:stop - group * _GROUP].astype(np.uint32)


def joined(values: pa.Array, limits: np.ndarray) -> pa.Array:
    """Entries ``limits[i]`` to ``limits[i + 1]`` of a large binary array without nulls, as one entry each."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[np.asarray(limits)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(limits) - 1, [None, pa.py_buffer(offsets), data])


class WordEncoder:
    """Encodes texts with a vocabulary that never joins characters across white space.

    Words are looked up once for a whole slice of texts, without the marks
    behind them. Each is encoded once and then remembered. New words that are
    not plain are encoded together, with a control character between them
    whose single id shows where one ends.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._plain = PlainWords(self._tokenizer, vocabulary)
        self._between = self._ids(_BETWEEN)[0]
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        plain = self._plain.encode(words)
        self._known.update(plain)
        others = [word for word in words if word not in plain]
        for start in range(0, len(others), TOGETHER):
            self._learn_others(others[start:start + TOGETHER])

    def _learn_others(self, words: list[str]) -> None:
        ids = self._ids(f" {_BETWEEN} ".join(words))
        ends = np.append(np.flatnonzero(ids == self._between), len(ids))
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self._known[word] = data[4 * start:4 * end]
                start = end + 1
        else:  # a word holds the control character itself
            self._known.update((word, self._ids(word).tobytes()) for word in words)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes."""
        every = words.dictionary_encode()
        different = every.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, different))
        new = [word for word, ids in zip(different, found) if ids is None]
        if new:
            if len(self._known) + len(new) > MEMORY:
                self._known.clear()
            self._learn(new)
            learned = map(self._known.__getitem__, new)
            found = [next(learned) if ids is None else ids for ids in found]
        return pa.array(found, pa.large_binary()).take(every.indices)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all(pa.array([text])))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for row, _, limits in text_slices(texts, SLICE_BYTES):
            some = texts.slice(row, len(limits) - 1).cast(pa.string()).fill_null("")
            words = pc.split_pattern(pc.replace_substring(some, "\n", " "), " ")
            every = words.flatten().dictionary_encode()
            parts, first = self._plain.parts(every.dictionary)
            ids = joined(self._look_up(parts), first).take(every.indices)
            ends, data = joined(ids, words.offsets).buffers()[1:]
            ends, ids = np.frombuffer(ends, np.int64) // 4, np.frombuffer(data or b"", np.uint32)
            yield from (ids[start:end] for start, end in zip(ends, ends[1:]))


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode every whole text of ``docs`` and write the ids to the new folder ``path``.

    ``vocabulary`` is the JSON of a tokenizer whose pattern splits at spaces.
    Each document's ids are followed by ``end_id``; a null text has no others.
    Documents are in ascending order of ``doc_id``, null first; rows that
    share a ``doc_id`` are all written, in no defined order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id).bit_length()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = held(WordEncoder, shared.value), np.array([end_id], np.uint32)
        part = TaskContext.get().partitionId()
        block = first = size = 0
        doc_ids, pieces, ends = [], [], []

        def closed() -> pa.RecordBatch:
            packed = pack(np.concatenate(pieces), width)
            columns = [[part], [block], [first], [width], [doc_ids], [ends], [packed]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("width", pa.int32()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("ends", pa.list_(pa.int64())),
                ("packed", pa.binary())])
            for doc_id, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                pieces += ids, end
                size += len(ids) + 1
                doc_ids.append(doc_id.as_py())
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield closed()
                    block, first, size = block + 1, first + size, 0
                    doc_ids, pieces, ends = [], [], []
        if doc_ids:
            yield closed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, f"part int, block int, first bigint, width int, doc_ids array<{kind}>, "
                         "ends array<bigint>, packed binary")
     .write.parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a file set, ``first`` counting the ids of all earlier blocks."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("ids"))  # a row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return (blocks.join(F.broadcast(before), "part")
            .withColumn("first", F.col("first") + F.col("before")).drop("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ``start`` counts the ids before it."""
    return _documents(read_blocks(spark, path), "ids array<int>", lambda each: pa.array(
        [one.view(np.int32) for one in each], pa.list_(pa.int32())))


def check_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the stored ids."""
    return _documents(read_blocks(spark, path), "ids_crc32 bigint", lambda each: pa.array(
        [zlib.crc32(one.tobytes()) for one in each], pa.int64()))


def _documents(blocks: DataFrame, column: str, values) -> DataFrame:
    """One row per document with ``values`` of the list of all documents' ids in a block."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, width, packed = (batch.column(i)[row].as_py() for i in range(3))
                ends = np.asarray(batch.column(4)[row].values)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(packed, width, 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3)[row].values, pa.array(first + starts), pa.array(ends - starts),
                     values([ids[a:b] for a, b in zip(starts, ends)])],
                    names=["doc_id", "start", "n_tokens", column.split()[0]])

    return (blocks.select("first", "width", "packed", "doc_ids", "ends")
            .mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, {column}"))
