"""Near-duplicate classes by DartMinHash signatures and banded joining.

A document is the set of its runs of five words. For its signature, hashed
darts are thrown at a board on which every element owns a region as wide as
its weight. A dart carries a rank and a coordinate of the signature; each
coordinate keeps the earliest dart that lands inside the document's regions.
Darts depend on the element alone, so two documents agree in a coordinate
with a probability equal to their weighted Jaccard similarity. Only ranks
that are likely to matter are thrown, which makes the cost of a signature
nearly independent of its length.

Documents that agree in a band of coordinates become candidates. In each
such bucket the member that agrees with most others acts as the centre, and
every other member is compared with it exactly. Members that are not similar
to the centre are split up by further coordinates of their signatures and
handled in the same way, until no bucket holds more than one. The connected
components of these links are nearly the classes. What a bucket may still
hide are links between members of different components. All such pairs are
compared by short sketches, which can rule out a link but never miss one, and
what passes is compared exactly. So every pair of candidates that is similar
ends in one class, while the members that are already connected, nearly all
of a large bucket, are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import persisted
from cirrus.llm.components import connected_components
from cirrus.llm.words import mix, text_slices, word_hashes, word_spans

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4
# Coordinates by which the members that are left in a bucket are split up.
SPLIT = 3
# 64-bit words in a sketch.
SKETCH = 16
# Members of a bucket that one task compares with the bucket's smaller components.
BLOCK = 2000
# Of the smaller components' members, as many are compared with a block at a time.
CHUNK = 200
# Elements are told apart by this many bits within a batch; the rest holds the document's number.
_ELEMENT_BITS = 44
# Chances that a cell of area 1 holds at most 0, 1, 2, ... darts.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)], dtype=float))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray,
                    size: int, spare: float = 3.0) -> np.ndarray:
    """Signatures of weighted sets: one row of ``size`` 64-bit values per set.

    Set ``i`` holds ``elements[first[i]:first[i + 1]]``, each once, with
    positive ``weights``. An empty set has a signature of zeros. Ranks up to a
    limit are thrown; sets in which a coordinate stays empty are done again
    with twice the limit.
    """
    out = np.zeros((len(first) - 1, size), np.uint64)
    total = np.add.reduceat(np.append(weights, 0.0), first[:-1]) * (np.diff(first) > 0)
    todo = np.flatnonzero(total > 0)
    while len(todo):
        limit = size * (np.log(size) + spare) / total[todo]
        counts = np.diff(first)[todo]
        owner = np.repeat(np.arange(len(todo)), counts)
        at = np.arange(len(owner)) + np.repeat(first[todo] - np.cumsum(counts) + counts, counts)
        ids, weight = elements[at], weights[at]
        found = []
        low, high = 0.0, 1.0  # the regions are thrown at in layers of weight
        while len(ids):
            width = high - low
            cells = np.ceil(limit[owner] * width).astype(np.int64)
            which = np.repeat(np.arange(len(ids)), cells)
            cell = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
            seed = mix(mix(ids, int(high))[which] + cell.astype(np.uint64))
            darts = np.searchsorted(_DARTS, _uniform(seed))
            dart = np.repeat(np.arange(len(which)), darts)
            number = np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart_id = mix(seed[dart] + number.astype(np.uint64), 1)
            element = which[dart]
            rank = (cell[dart] + _uniform(mix(dart_id, 2))) / width
            hit = rank <= limit[owner[element]]
            if high > 1 or (weight < 1).any():
                hit &= low + width * _uniform(mix(dart_id, 3)) < weight[element]
            found.append((rank[hit], owner[element[hit]], dart_id[hit]))
            further = weight > high
            ids, weight, owner = ids[further], weight[further], owner[further]
            low, high = high, 2 * high
        rank, owner, dart_id = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(-rank)  # of equal places the last, earliest dart stays
        slot = (owner * size + (mix(dart_id, 4) % np.uint64(size)).astype(np.int64))[order]
        kept = np.zeros(len(todo) * size, np.uint64)
        kept[slot] = dart_id[order]
        kept = kept.reshape(-1, size)
        full = (kept != 0).all(axis=1)
        out[todo[full]] = kept[full]
        todo = todo[~full]
        spare = 2 * spare + np.log(size)
    return out


def shingle_sets(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(elements, first)``: each text's distinct runs of five words, sorted.

    A text of one to four words has one element, all of its words.
    """
    starts, ends, first = word_spans(data, limits)
    words = np.append(word_hashes(data, starts, ends), np.zeros(SHINGLE, np.uint64))
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, counts > 0))
    runs = np.maximum(counts - SHINGLE + 1, counts > 0)
    at = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(runs) + runs, runs)
    length = np.minimum(counts, SHINGLE)[owner]
    value = np.zeros(len(at), np.uint64)
    for step in range(SHINGLE):
        value = mix(value + np.where(step < length, words[at + step], np.uint64(0)), step)
    keyed = (owner.astype(np.uint64) << np.uint64(_ELEMENT_BITS)) | (value >> np.uint64(64 - _ELEMENT_BITS))
    keyed = np.unique(keyed)
    bounds = np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(_ELEMENT_BITS)
    return keyed & np.uint64((1 << _ELEMENT_BITS) - 1), np.searchsorted(keyed, bounds)


def sketches(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, the parities of how many elements fall on each of ``64 * SKETCH`` bits.

    An element that only one of two sets holds changes one bit, so sketches
    differ in no more bits than there are such elements.
    """
    bits = 64 * SKETCH
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    times = np.bincount(owner * bits + (elements % np.uint64(bits)).astype(np.int64), minlength=(len(first) - 1) * bits)
    return np.packbits((times & 1).astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: digest of its set, band values, one byte of each coordinate, sketch and the set itself."""
    for batch in batches:
        for row, data, limits in text_slices(batch.column(1)):
            elements, first = shingle_sets(data, limits)
            signature = dart_signatures(elements, np.ones(len(elements)), first, BANDS * ROWS)
            bands = np.zeros((len(signature), BANDS), np.uint64)
            for step in range(ROWS):
                bands = mix(bands + signature[:, step::ROWS], step)
            short = (elements & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            digests = [blake2b(elements[a:b].tobytes(), digest_size=16).digest()
                       for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(digests)), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()),
                                         pa.array(bands.ravel().view(np.int64))),
                pa.array([mark.tobytes() for mark in signature.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * SKETCH, pa.int32()),
                                         pa.array(sketches(elements, first).ravel())),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(short)),
            ], names=["doc_id", "node", "bands", "marks", "sketch", "elements"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` of nodes ``(a, b)`` with ``linked``: whether their sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"),
                    (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .select("a", "b", (F.col("common") >= similarity * (F.col("sizes") - F.col("common")))
                    .alias("linked")))


def _mixed_buckets(members: DataFrame, component: DataFrame, nodes: DataFrame) -> DataFrame:
    """The members of buckets whose members are in different components, with size and sketch.

    ``main`` is the component that most of the bucket belongs to.
    """
    bucket = ["band", "value"]
    members = members.select(*bucket, "node").join(component, "node", "left").select(
        *bucket, "node", F.coalesce("component", "node").alias("component"))
    kinds = members.groupBy(*bucket, "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (kinds.groupBy(*bucket).agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"),
                                        F.count(F.lit(1)).alias("kinds"))
             .where("kinds > 1").select(*bucket, F.col("top.component").alias("main"),
                                        F.ceil(F.col("n") / BLOCK).alias("blocks")))
    mixed_members = members.join(mixed, bucket)
    short = nodes.select("node", F.size("elements").alias("size"), "sketch").join(
        mixed_members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return persisted(mixed_members.join(short, "node"))


def _words(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` 64-bit words from lists or binary values of that length."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, width)
    return column.flatten().to_numpy().view(np.uint64).reshape(-1, width)


def _meetings(similarity: float, exact: bool):
    """One pair of each two components that meet in a group of ``group, outside, node, component, size, sketch``.

    Each row from outside the main component meets the group's own rows, which
    come first. The pair is the one whose sketches leave most room or, if
    ``exact``, one whose ``elements`` are similar.
    """
    def alike(x: pa.Scalar, y: pa.Scalar, sizes: int) -> bool:
        common = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy()))
        return common >= similarity * (sizes - common)

    def met(own: pa.RecordBatch, others: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = [side["size"].to_numpy().astype(np.int64) for side in (others, own)]
        names = _words(pa.concat_arrays([others["component"], own["component"]]), 2)
        _, name = np.unique(names, axis=0, return_inverse=True)
        x_name, y_name = name.ravel()[:len(others)], name.ravel()[len(others):]
        both = sizes[0][:, None] + sizes[1]
        low = np.minimum(sizes[0][:, None], sizes[1])
        x, y = np.nonzero((x_name[:, None] != y_name) & (low + 1e-6 >= similarity * (both - low)))
        apart = np.zeros(len(x), np.int64)
        for x_word, y_word in zip(_words(others["sketch"], SKETCH).T, _words(own["sketch"], SKETCH).T):
            apart += np.bitwise_count(x_word[x] ^ y_word[y])
        # Sets of this similarity differ in at most this share of their elements.
        slack = (1 - similarity) / (1 + similarity) * both[x, y] + 1e-6 - apart
        order = np.argsort(-slack, kind="stable")[:np.count_nonzero(slack >= 0)]
        x, y, slack = x[order], y[order], slack[order]
        ends = np.minimum(x_name[x], y_name[y]) * len(name) + np.maximum(x_name[x], y_name[y])
        if exact:
            linked: dict[int, int] = {}
            for at, pair in enumerate(ends.tolist()):
                if pair not in linked and alike(others["elements"][x[at]], own["elements"][y[at]], both[x[at], y[at]]):
                    linked[pair] = at
            kept = np.array([*linked.values()], np.int64)
        else:
            kept = np.unique(ends, return_index=True)[1]
        x, y = pa.array(x[kept]), pa.array(y[kept])
        yield pa.RecordBatch.from_arrays(
            [others["node"].take(x), own["node"].take(y), others["component"].take(x), own["component"].take(y),
             pa.array(slack[kept])], names=["x", "y", "of_x", "of_y", "slack"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own = None, []
        for batch in batches:
            kind = np.stack([batch["group"].to_numpy(), batch["outside"].to_numpy(zero_copy_only=False)], axis=1)
            cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if kind[start, 0] != group:
                    group, own = kind[start, 0], []
                part = batch.slice(start, end - start)
                if not kind[start, 1]:
                    own.append(part)
                    continue
                for rows in own:
                    for at in range(0, len(part), CHUNK):
                        yield from met(rows, part.slice(at, CHUNK))
    return run


def _hidden_pairs(mixed: DataFrame, similarity: float, exact: bool = False) -> DataFrame:
    """A pair ``(a, b)`` of each two components ``(c, d)`` that share a bucket and may be similar.

    With ``exact``, ``mixed`` has ``elements`` too and the pairs are similar.
    """
    rows = [name for name in mixed.columns if name not in ("band", "value", "main", "blocks")]
    # Each member is in one block of its bucket; those outside the main component meet all blocks.
    own = mixed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("outside", F.lit(0))
    others = mixed.where("component != main").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).withColumn("outside", F.lit(1))
    met = (own.unionByName(others).select(F.xxhash64("band", "value", "block").alias("group"), "outside", *rows)
           .repartition("group").sortWithinPartitions("group", "outside")
           .mapInArrow(_meetings(similarity, exact), "x binary, y binary, of_x binary, of_y binary, slack double"))
    pair = F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return (met.groupBy(F.least("of_x", "of_y").alias("c"), F.greatest("of_x", "of_y").alias("d"))
            .agg(F.max_by(pair, F.struct("slack", pair)).alias("pair")).select("c", "d", "pair.*"))


def _components(signed: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` for all sets of ``signed`` that are similar to another candidate."""
    nodes = signed.where(F.size("elements") > 0)
    links, members = _links(nodes, similarity)
    component = persisted(connected_components(links))
    mixed = _mixed_buckets(members, component, nodes)
    # One link is enough to connect two components, so the most promising pair goes first.
    first = persisted(_hidden_pairs(mixed, similarity))
    if first.isEmpty():
        return component
    tested = _similar(first.select("a", "b").distinct(), _sets_of(first, nodes), similarity)
    found = persisted(component.select(F.col("node").alias("a"), F.col("component").alias("b"))
                      .unionByName(tested.where("linked").select("a", "b")))
    component = persisted(connected_components(found))
    names = [component.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "cd"]
    apart = persisted(first.select("c", "d").join(names[0], "c", "left").join(names[1], "d", "left")
                      .where(F.coalesce("of_c", "c") != F.coalesce("of_d", "d")).select("c", "d"))
    if apart.isEmpty():
        return component
    # Components that are still apart meet once more, with every possible pair compared exactly.
    open_ones = apart.select(F.explode(F.array("c", "d")).alias("component")).distinct()
    mixed = mixed.join(open_ones, "component", "left_semi")
    for name in ("component", "main"):
        now = component.select(F.col("node").alias(name), F.col("component").alias("now"))
        mixed = mixed.join(now, name, "left").withColumn(name, F.coalesce("now", name)).drop("now")
    sets = nodes.select("node", "elements").dropDuplicates(["node"])
    linked = persisted(_hidden_pairs(mixed.join(sets, "node"), similarity, exact=True).select("a", "b"))
    return component if linked.isEmpty() else connected_components(found.unionByName(linked))


def _sets_of(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, elements`` of the ends of ``pairs``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.select("node", "elements").join(ends, "node", "left_semi").dropDuplicates(["node"])


def _links(nodes: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` between similar distinct sets, and the buckets' members that may have more.

    Left out of the members are the centres, which have met their whole bucket.
    """
    most = nodes.count()
    buckets = nodes.select("node", "bands").dropDuplicates(["node"]).select(
        "node", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = persisted(buckets.join(shared, ["band", "value"]), BANDS * most)
    # The more documents a node meets in all its buckets, the more central it is.
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    marks = nodes.select("node", "marks").join(reach, "node").dropDuplicates(["node"])
    members = persisted(members.drop("n").join(marks, "node"), BANDS * most)
    sets = persisted(nodes.select("node", "elements").join(reach, "node", "left_semi")
                     .dropDuplicates(["node"]), BANDS * most)
    links, first = [], None
    while True:
        centres = (members.groupBy("band", "value")
                   .agg(F.max(F.struct("reach", "node")).alias("top"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("band", "value", F.col("top.node").alias("centre")))
        size = members.count()  # each turn's tables hold no more rows than its members
        spokes = persisted(members.join(centres, ["band", "value"]).where("node != centre"), size)
        first = spokes if first is None else first
        if spokes.isEmpty():
            return reduce(DataFrame.unionByName, links, spokes.select(
                F.col("node").alias("a"), F.col("centre").alias("b"))), first
        ends = [F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")]
        tested = persisted(_similar(spokes.select(*ends).distinct(), sets, similarity), size)
        links.append(tested.where("linked").select("a", "b"))
        apart = spokes.select("*", *ends).join(tested.where("not linked"), ["a", "b"], "left_semi")
        # The next coordinates after those that the bucket's members share already.
        following = [F.pmod(F.col("band") * ROWS + ROWS + SPLIT * len(links) - step, F.lit(BANDS * ROWS)) + 1
                     for step in range(1, SPLIT + 1)]
        members = persisted(apart.select(
            "band", F.xxhash64("value", *[F.substring("marks", at, F.lit(1)) for at in following]).alias("value"),
            "node", "marks", "reach"), size)
        sets = persisted(sets.join(members.select("node").distinct(), "node", "left_semi"), size)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id, class_id, class_size, kept``.

    Two texts are linked when the sets of their runs of five words have a
    Jaccard similarity of at least ``similarity``; a class holds all that
    links connect and is named after its smallest ``doc_id``, the one that is
    kept. Texts without words, null included, are copies of each other. Only
    ``doc_id`` and ``text`` are read. Rows with a null ``doc_id`` belong to
    their class and are kept only where it has no other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = persisted(docs.select("doc_id", "text").mapInArrow(
        _signed, f"doc_id {kind}, node binary, bands array<bigint>, marks binary, sketch array<bigint>, elements array<int>"))
    component = _components(signed, similarity)
    labelled = persisted(signed.select("doc_id", "node").join(component, "node", "left")
                         .select("doc_id", F.coalesce("component", "node").alias("component")))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(32)).alias("spread")
    part = labelled.groupBy("component", spread).agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"))
    classes = (part.groupBy("component").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"),
                                             F.collect_list("spread").alias("spreads"))
               .select("component", "class_id", "class_size", F.explode("spreads").alias("spread")))
    return (labelled.withColumn("spread", spread).join(classes, ["component", "spread"])
            .select("doc_id", "class_id", "class_size",
                    F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, all columns unchanged.

    Rows that share a ``doc_id`` stay or go together; they stay if one is kept.
    """
    dropped = (near_duplicates(docs, similarity).groupBy("doc_id").agg(F.max("kept").alias("kept"))
               .where("not kept").select(F.col("doc_id").alias("dropped_id")))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")
