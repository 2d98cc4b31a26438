"""Approximate nearest neighbours by NN-descent and greedy graph search.

Vectors are dealt out at random into shards, each of which links its vectors
to their nearest others by NN-descent: lists start within small cells of
vectors that lie on the same side of random planes, then each vector looks at
the lists of those in its own list, until few entries change.

Every query visits every shard. There it starts from the vectors of its cells
and looks at the links of the nearest ones found so far, until the best
``BEAM`` of them are all looked at. A vector thus travels once, and the lists
never leave their shard. Shards grow with the table, up to ``SHARD`` vectors,
so that a query has few of them to visit.

Nearness is the inner product. For the graph, vectors are given one more
component that makes all equally long, so that the largest inner product
belongs to the nearest point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import persisted

LIST = 32
BEAM = 160
# A table of this size is one shard; one of 100 times as many vectors has 10. None has more than SHARD.
FIRST_SHARD = 6_000
SHARD = 500_000
# Vectors in a starting cell, and how many times cells are drawn.
CELL = 4096
DRAWS = 4
# NN-descent ends once less than this share of the entries is still to be looked at.
SETTLED = 0.1
# Entries whose links are looked at in one step, and vectors that take a step together.
WIDTH = 4
BLOCK = 128

# An entry of a list is one number: its distance in the upper half, then its
# place among the points, then whether its links are still to be looked at.
_NOTHING = np.int64(0x7FFFFFFF7FFFFFFE)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without null, zero or non-finite vectors."""
    return vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0))


def _one_per_id(rows: DataFrame) -> DataFrame:
    """``rows`` with one vector for each ``vec_id``; equal rows may remain."""
    mark = F.xxhash64("vector")
    unlike = persisted(rows.groupBy("vec_id").agg(F.min(mark).alias("kept"), F.max(mark).alias("other"))
                       .where("kept != other").select("vec_id", "kept"))
    if unlike.isEmpty():
        return rows
    return rows.join(unlike, "vec_id", "left").where(F.col("kept").isNull() | (mark == F.col("kept"))).drop("kept")


def _entries(score: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Entries for points of length 1 at ``place``, with links to look at."""
    return ((2 - score) * np.float32(2**29)).astype(np.int64) << 32 | place.astype(np.int64) << 1 | 1


def _places(entries: np.ndarray) -> np.ndarray:
    """Places of ``entries``; the first of the row where there is nothing."""
    return (np.where(entries == _NOTHING, entries[:, :1], entries) & 0xFFFFFFFF) >> 1


def _turned(entries: np.ndarray) -> np.ndarray:
    """``entries`` with their halves exchanged."""
    return (entries & 0xFFFFFFFF) << 32 | entries >> 32


def _best(entries: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` nearest distinct entries of each row, in order."""
    # By place, as the distance of a point may differ in its last digits from one product to the next.
    entries = np.sort(_turned(entries), axis=1)
    again = entries[:, 1:] >> 33 == entries[:, :-1] >> 33
    entries[:, 1:][again] = _turned(_NOTHING)
    entries = np.sort(_turned(entries), axis=1)[:, :size]
    return np.pad(entries, ((0, 0), (0, size - entries.shape[1])), constant_values=_NOTHING)


class _Cells:
    """Points halved again and again by random planes, into cells of about ``CELL``."""

    def __init__(self, points: np.ndarray, rng: np.random.Generator):
        self.points, self.planes = points, []
        self.order, self.ends = np.arange(len(points)), np.array([len(points)])
        for _ in range((len(points) // CELL).bit_length()):
            a, b = points[rng.integers(len(points), size=2)]
            side = points @ (a - b)
            sizes = np.diff(self.ends, prepend=0)
            self.order = self.order[np.lexsort((side[self.order], np.repeat(np.arange(len(sizes)), sizes)))]
            middle = self.ends - (sizes + 1) // 2
            self.planes.append((a - b, side[self.order[middle]]))
            self.ends = np.column_stack([middle, self.ends]).ravel()

    def nearest(self, asked: np.ndarray, size: int) -> np.ndarray:
        """Entries for the ``size`` nearest points in the cell of each of ``asked``."""
        cell = np.zeros(len(asked), np.int64)
        for plane, middle in self.planes:
            cell = 2 * cell + (asked @ plane >= middle[cell])
        found = np.full((len(asked), size), _NOTHING)
        order = np.argsort(cell, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            near = self.order[self.ends[cell[rows[0]] - 1] if cell[rows[0]] else 0:self.ends[cell[rows[0]]]]
            members, most = self.points[near].T, min(size, len(near))
            for some in np.array_split(rows, len(rows) // BLOCK + 1):
                score = asked[some] @ members
                best = np.argpartition(score, len(near) - most, axis=1)[:, len(near) - most:]
                found[some, :most] = _entries(np.take_along_axis(score, best, axis=1), near[best])
        return found


def _step(asked: np.ndarray, entries: np.ndarray, points: np.ndarray, links: np.ndarray, width: int) -> np.ndarray:
    """``entries`` after a look at the links of the ``width`` nearest that are still to be looked at."""
    chosen = np.argsort(1 - (entries & 1), axis=1, kind="stable")[:, :width]
    near = links[np.take_along_axis(_places(entries), chosen, axis=1)].reshape(len(asked), -1)
    entries = entries.copy()
    np.put_along_axis(entries, chosen, np.take_along_axis(entries, chosen, axis=1) & ~1, axis=1)
    score = np.matmul(points[near], asked[:, :, None])[:, :, 0]
    return _best(np.concatenate([entries, _entries(score, near)], axis=1), entries.shape[1])


def _with_reversed(entries: np.ndarray) -> np.ndarray:
    """Links of each point: its list, and as many of the points that list it.

    Those that few others list come first, as they are hard to reach otherwise.
    """
    count, size = entries.shape
    listed = _places(entries)
    known = np.bincount(listed.ravel(), minlength=count)
    order = np.lexsort((np.repeat(known, size), listed.ravel()))
    target, origin = listed.ravel()[order], order // size
    place = np.arange(len(order)) - np.searchsorted(target, np.arange(count))[target]
    links = np.concatenate([listed, listed], axis=1).astype(np.int32)
    few = place < size
    links[target[few], size + place[few]] = origin[few]
    return links


def _linked(points: np.ndarray, cells: list[_Cells]) -> np.ndarray:
    """NN-descent: the links of each point. A point is in its own list."""
    entries = _best(np.concatenate([draw.nearest(points, LIST) for draw in cells], axis=1), LIST)
    while True:
        links = _with_reversed(entries)
        if np.count_nonzero(entries & 1) <= SETTLED * entries.size:
            return links
        for start in range(0, len(points), BLOCK):
            block = slice(start, start + BLOCK)
            entries[block] = _step(points[block], entries[block], points, links, 2 * WIDTH)


class _Shard:
    """Searchable vectors; of equal ones, the ``k + 1`` with the smallest ids count."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        whole = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        order = np.lexsort((ids, group))
        ids, group = ids[order], group[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1]))
        ids, group = ids[new], group[new]
        few = np.arange(len(ids)) - np.searchsorted(group, group) <= k
        self.ids, self.counts = ids[few], np.bincount(group[few])
        self.starts = np.cumsum(self.counts) - self.counts

        scaled = self.vectors / np.abs(self.vectors).max().astype(float)
        length = np.einsum("ij,ij->i", scaled, scaled)
        level = np.sqrt(length.max() - length)
        self.points = (np.column_stack([scaled, level]) / np.sqrt(length.max())).astype(np.float32)
        rng = np.random.default_rng(0)
        self.cells = [_Cells(self.points, rng) for _ in range(DRAWS)]
        self.links = _linked(self.points, self.cells)

    def search(self, query_ids: np.ndarray, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, ...]:
        """``query_id, vec_id, score`` of the ``k`` nearest others found for each query."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
        scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        asked = np.column_stack([scaled, np.zeros(len(scaled))]).astype(np.float32)
        entries = _best(np.concatenate([draw.nearest(asked, beam) for draw in self.cells], axis=1), beam)
        while len(rows := np.flatnonzero((entries & 1).any(axis=1))):
            entries[rows] = _step(asked[rows], entries[rows], self.points, self.links, WIDTH)

        entries = entries[:, :2 * self.k + 1]
        query, column = np.nonzero(entries != _NOTHING)
        point = _places(entries)[query, column]
        score = np.zeros(len(point))
        for a, b in zip(vectors.T.astype(float), self.vectors.T):
            score += a[query] * b[point]
        copies = self.counts[point]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = self.ids[np.repeat(self.starts[point], copies) + nth]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        other = ids != query_ids[query]
        query, ids, score = query[other], ids[other], score[other]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        few = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query_ids[query[few]], ids[few], score[few]


def _packed(kind: np.dtype, k: int) -> Callable:
    """Vectors as bytes; of equal ones in a batch, the ``k + 1`` with the smallest ids and all queries."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, asks = np.asarray(batch.column(0)), batch.column(2).to_numpy(zero_copy_only=False)
            vectors = [np.asarray(v.values, kind).tobytes() for v in batch.column(1)]
            seen: dict[bytes, int] = {}
            kept = np.zeros(len(ids), bool)
            for row in np.argsort(ids, kind="stable"):
                seen[vectors[row]] = seen.get(vectors[row], 0) + 1
                kept[row] = seen[vectors[row]] <= k + 1
            rows = np.flatnonzero(kept | asks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array([vectors[row] for row in rows], pa.binary()), pa.array(asks[rows])],
                names=["vec_id", "vector", "asks"])
    return run


def _searched(kind: np.dtype, k: int, beam: int) -> Callable:
    """Builds a shard from the rows that don't ask, which come first, and searches it for the others."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard, last = [], None, None
        for batch in batches:
            if not len(batch):
                continue
            ids, asks = np.asarray(batch.column(0)), batch.column(2).to_numpy(zero_copy_only=False)
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), kind).reshape(len(ids), -1)
            if not asks.all():
                held.append((ids[~asks], vectors[~asks]))
            if not asks.any() or not held and shard is None:
                continue
            if shard is None:
                shard = _Shard(*[np.concatenate(part) for part in zip(*held)], k)
                held = []
            ids, vectors = ids[asks], vectors[asks]
            new = np.append(ids[0] != last, ids[1:] != ids[:-1])  # equal rows may ask twice
            ids, vectors, last = ids[new], vectors[new], ids[-1]
            for start in range(0, len(ids), BLOCK):
                found = shard.search(ids[start:start + BLOCK], vectors[start:start + BLOCK], beam)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest others found for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; the result is ``query_id,
    rank`` (from 1)``, vec_id, score``, nearest first, ties to the smaller
    ``vec_id``. Rows with a null ``vec_id`` and vectors that are null, zero or
    hold null or non-finite components take no part; of rows that share a
    ``vec_id`` one does. Equal vectors are one point of the graph, which
    stands for the ``k + 1`` smallest ids among them: no others can be among
    the nearest.
    """
    usable = _usable(vectors)
    single = usable.schema["vector"].dataType.elementType.typeName() == "float"
    kind = np.dtype(np.float32 if single else np.float64)
    rows = _one_per_id(usable).withColumn("asks", F.coalesce(is_query, F.lit(False)))
    if not single:
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    count = usable.count()
    shards = max(round((count / FIRST_SHARD) ** 0.5), -(-count // SHARD), 1)
    rows = rows.mapInArrow(_packed(kind, k), "vec_id bigint, vector binary, asks boolean")
    # A vector goes to the shard that its hash names, and once more to every shard if it asks.
    home = F.struct(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    visits = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.struct(shard.alias("shard"), F.lit(True).alias("asks")))
    to = F.explode(F.when(F.col("asks"), F.concat(F.array(home), visits)).otherwise(F.array(home)))
    found = (rows.select("vec_id", "vector", to.alias("to")).select("vec_id", "vector", "to.*")
             .repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("asks", "vec_id").select("vec_id", "vector", "asks")
             .mapInArrow(_searched(kind, k, beam), "query_id bigint, vec_id bigint, score double"))
    top = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return persisted(found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
                     .select("query_id", "rank", "vec_id", "score"))
