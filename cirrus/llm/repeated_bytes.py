"""Remove byte strings that an earlier document holds, whatever word borders they cross.

Any 50 bytes hold 35 strings of 16 bytes. The one with the smallest hash
stands for them; equal strings of 50 bytes choose the same one, and
neighbouring ones mostly share their choice. Where a choice occurs in a single
document, nothing is repeated. The surroundings of the others are sent to one
place per choice. There all their strings of 50 bytes are indexed with the
smallest ``doc_id`` that has each, and the slices learn which of theirs an
earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cirrus.llm.slices import (
    NULL_ID, Slice, answered, bucketed, contains, each_slice, in_several_slices, packed, shared_keys,
    slice_documents, unpacked)
from cirrus.llm.words import BYTE_CODES, running_hashes

LENGTH = 50
SEED = 16
_CHOICES = LENGTH - SEED + 1
# Slices and buckets send each other a row each, so slices are large.
SLICE_BYTES = 8_000_000
# Every byte takes part in several arrays of 8-byte numbers, so a slice is worked on in parts of about this size.
PART_BYTES = 1_000_000


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for each i in turn."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _parts(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of items that end at ``ends`` bytes, of about ``PART_BYTES`` each."""
    cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)])


def _stretches(one: Slice, buckets: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with the same choice: ``first, count, key, document``."""
    found = []
    for a, b in _parts(one.limits[1:]):
        start = one.limits[a]
        first, *others, owner = _part_stretches(one.data[start:one.limits[b]], one.limits[a:b + 1] - start, buckets)
        found.append((first + start, *others, owner + a))
    return tuple(np.concatenate(column) for column in zip(*found))


def _part_stretches(data: np.ndarray, limits: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    sizes = np.maximum(np.diff(limits) - LENGTH + 1, 0)
    if not sizes.sum():
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64))
    hashes = running_hashes(BYTE_CODES[data], np.arange(len(data) - SEED + 1), SEED)
    # The place in the lower half makes the leftmost of equal strings the choice.
    best = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < _CHOICES:
        step = min(span, _CHOICES - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    first = _ragged(limits[:-1], sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    choice = (best[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.append(True, (choice[1:] != choice[:-1]) | (owner[1:] != owner[:-1])))
    counts = np.diff(np.append(heads, len(first)))
    return first[heads], counts, bucketed(hashes[choice[heads]], buckets), owner[heads]


def _prints(counts: np.ndarray, text: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the strings of stretches with ``counts`` strings each, whose bytes follow each other in ``text``."""
    ends = np.cumsum(counts + LENGTH - 1)
    # Texts hold several times as many bytes as there are strings.
    for a, b in _parts(ends):
        start = ends[a] - counts[a] - LENGTH + 1
        first = ends[a:b] - counts[a:b] - LENGTH + 1 - start
        yield running_hashes(BYTE_CODES[text[start:ends[b - 1]]], _ragged(first, counts[a:b]), LENGTH)


def _repeated(table: pa.Table) -> list:
    """For each slice, its stretches with strings that a smaller document has, one bit for each string."""
    first, counts, doc_ids, texts = (
        [unpacked(x.as_py(), kind) for x in table[name]] for name, kind in
        (("first", np.int64), ("counts", np.uint8), ("doc_ids", np.int64), ("texts", np.uint8)))
    counts = [c.astype(np.int64) for c in counts]
    prints = np.concatenate([part for c, text in zip(counts, texts) for part in _prints(c, text)])
    count = np.concatenate(counts)
    order = np.argsort(prints)
    prints = prints[order]
    heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    del prints
    doc_id = np.repeat(np.concatenate(doc_ids), count)[order]
    smallest = np.repeat(np.minimum.reduceat(doc_id, heads), np.diff(np.append(heads, len(order))))
    taken = np.empty(len(order), bool)
    taken[order] = smallest < doc_id
    bits = taken.astype(np.uint64) << _ragged(np.zeros(len(count), np.int64), count).astype(np.uint64)
    masks = np.add.reduceat(bits, np.cumsum(count) - count)
    out = []
    for start, mask in zip(first, np.split(masks, np.cumsum([len(f) for f in first])[:-1])):
        some = mask != 0
        out.append(packed(np.concatenate([start[some], mask[some].view(np.int64)])) if some.any() else None)
    return out


def remove_repeated_bytes(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of 50 bytes that covers it also
    starts in a document with a smaller ``doc_id``; strings are those of the
    input and never reach over the end of a text. ``n_spans`` counts the
    unbroken runs of removed bytes, ``kept`` holds the others. A null text is
    empty. A null ``doc_id`` is smaller than any other, and rows that share a
    ``doc_id`` take nothing from each other. Only ``doc_id``, an integer, and
    ``text`` are read.
    """
    slices = slice_documents(docs, slice_bytes)
    buckets = max(slices.count(), 1)

    def choices(one: Slice) -> np.ndarray:
        return np.unique(_stretches(one, buckets)[2])

    def ask(one: Slice) -> Iterator[list]:
        first, counts, keys, owner = _stretches(one, buckets)
        asked = np.flatnonzero(contains(shared_keys(one, keys, owner), keys))
        asked = asked[np.argsort(keys[asked] >> np.uint64(32), kind="stable")]
        bucket = (keys[asked] >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for part in np.split(asked, cuts) if len(asked) else []:
            text = one.data[_ragged(first[part], counts[part] + LENGTH - 1)]
            yield [[int(keys[part[0]] >> np.uint64(32))], [one.number], [packed(first[part])],
                   [packed(counts[part].astype(np.uint8))], [packed(one.doc_ids[owner[part]])], [packed(text)]]

    def result(one: Slice) -> Iterator[list]:
        repeated = np.zeros(len(one.data) + _CHOICES, bool)  # where a string starts that has to go
        for answer in one.answers:
            first, mask = unpacked(answer, np.int64).reshape(2, -1)
            for place in range(_CHOICES):
                repeated[first[(mask >> place) & 1 == 1] + place] = True
        for a, b in _parts(one.limits[1:]):
            start, end = one.limits[a], one.limits[b]
            data, limits, doc_ids = one.data[start:end], one.limits[a:b + 1] - start, one.doc_ids[a:b]
            sums = np.concatenate([np.zeros(LENGTH, np.int64), np.cumsum(repeated[start:end])])
            gone = sums[LENGTH:] > sums[:-LENGTH]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = limits[1:-1][limits[1:-1] < len(gone)]
            begins[inner] = gone[inner]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[limits] for x in (gone, begins))
            texts = [data[x:y][~gone[x:y]].tobytes() for x, y in zip(limits, limits[1:])]
            yield [pa.array(doc_ids, mask=doc_ids == NULL_ID), np.diff(limits), np.diff(removed),
                   np.diff(spans), [sha256(t).hexdigest() for t in texts], pa.array(texts, pa.binary())]

    maybe = in_several_slices(slices, choices, buckets)
    questions = each_slice(maybe, ask, "bucket bigint, slice bigint, first binary, counts binary, "
                                       "doc_ids binary, texts binary")
    return each_slice(answered(slices, questions, _repeated), result,
                      "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                      "kept binary")
