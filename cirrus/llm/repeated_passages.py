"""Remove word passages that an earlier document holds, found by recompression.

Texts are recompressed: in each round neighbouring symbols, at first words,
are joined to a pair if the first belongs to one half of the alphabet and the
second to the other. Names are fingerprints of what a symbol stands for, so
the whole corpus uses the same names. Equal neighbours are never joined, so a
run keeps its symbols one by one. Whether two symbols are joined depends on
them alone: equal passages get equal symbols except near their ends.

Two rounds give symbols of one to four words. A window of 13 words always
holds one that cannot depend on what surrounds the window; the one with the
smallest fingerprint stands for it. Windows whose symbol occurs in a single
document are unique. The others are compared by a fingerprint of all 13 words,
and the smallest ``doc_id`` that has each is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cirrus.llm.slices import (
    NULL_ID, SLICE_BYTES, Slice, answered, bucket_count, bucketed, by_bucket, contains, each_slice, earliest,
    in_several_slices, packed, shared_keys, slice_documents, unpacked)
from cirrus.llm.words import mix, running_hashes, word_hashes, word_spans

WINDOW = 13
ROUNDS = 2
# Words at either end of a window whose symbols may depend on what surrounds it.
MARGIN = 3


def recompress(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(names, starts)`` of the symbols after all rounds; ``starts`` has one more entry, the end."""
    starts = np.arange(len(names) + 1)
    for turn in range(ROUNDS):
        first = mix(names, turn) >> np.uint64(63) == 0
        joined = np.zeros(len(names) + 1, bool)  # whether a symbol is joined to the one before
        joined[1:-1] = first[:-1] & ~first[1:] & (owner[1:] == owner[:-1])
        heads = np.flatnonzero(~joined[:-1])
        pair = joined[heads + 1]
        second = names[np.minimum(heads + 1, len(names) - 1)]
        names = np.where(pair, mix(names[heads] + mix(second, 9), turn), names[heads])
        owner, starts = owner[heads], np.append(starts[heads], starts[-1])
    return names, starts


class Windows:
    """All windows of a slice: the word each starts at, its document and its symbol."""

    def __init__(self, one: Slice):
        begins, ends, self.first = word_spans(one.data, one.limits)
        words = word_hashes(one.data, begins, ends)
        counts = np.diff(self.first)
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(words)) - np.repeat(self.first[:-1], counts)
        self.start = np.flatnonzero(place + WINDOW <= counts[owner])
        self.owner = owner[self.start]
        self.doc_id = one.doc_ids[self.owner]
        self.print = running_hashes(words, self.start, WINDOW)
        self.size = len(words)
        self._words, self._word_owner = words, owner

    def symbols(self, buckets: int) -> np.ndarray:
        """The bucketed fingerprint of the symbol that stands for each window."""
        names, starts = recompress(self._words, self._word_owner)
        names = np.append(mix(names, 5), np.full(WINDOW, ~np.uint64(0)))
        ends = np.append(starts[1:], np.full(WINDOW, self.size + WINDOW))
        at = np.searchsorted(starts, self.start + MARGIN)
        smallest = names[at]
        for step in range(1, WINDOW - 2 * MARGIN):
            inside = ends[at + step] <= self.start + WINDOW - MARGIN
            smallest = np.where(inside, np.minimum(smallest, names[at + step]), smallest)
        return bucketed(smallest, buckets)


def _first_holders(table: pa.Table) -> list:
    """For each slice, the keys that another slice has in a smaller document, and that document."""
    keys = [unpacked(k.as_py(), np.uint64) for k in table["keys"]]
    own = [unpacked(d.as_py(), np.int64) for d in table["holders"]]
    known, holder = earliest(np.concatenate(keys), np.concatenate(own))
    out = []
    for key, doc_id in zip(keys, own):
        first = holder[np.searchsorted(known, key)]
        better = first < doc_id
        out.append(packed(np.concatenate([key[better].view(np.int64), first[better]])) if better.any() else None)
    return out


def remove_repeated_passages(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept`` for every row of ``docs``.

    A word goes if a window of 13 words that covers it also starts in a
    document with a smaller ``doc_id``; the windows are those of the input.
    ``kept`` holds the other words joined by single spaces. A null text has no
    words. A null ``doc_id`` is smaller than any other, and rows that share a
    ``doc_id`` take nothing from each other. Only ``doc_id``, an integer, and
    ``text`` are read.
    """
    slices = slice_documents(docs, slice_bytes)
    buckets = bucket_count(slices)

    def symbols(one: Slice) -> np.ndarray:
        return np.unique(Windows(one).symbols(buckets))

    def ask(one: Slice) -> Iterator[list]:
        windows = Windows(one)
        symbol = windows.symbols(buckets)
        shared = contains(shared_keys(one, symbol, windows.owner), symbol)
        keys, holders = earliest(windows.print[shared], windows.doc_id[shared])
        bucket = keys % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return by_bucket(one.number, bucket[order], keys[order], holders[order])

    def result(one: Slice) -> Iterator[list]:
        windows = Windows(one)
        found = [unpacked(a, np.int64).reshape(2, -1) for a in one.answers]
        keys = np.concatenate([windows.print, *[f[0].view(np.uint64) for f in found]])
        known, holder = earliest(keys, np.concatenate([windows.doc_id, *[f[1] for f in found]]))
        repeated = windows.start[holder[np.searchsorted(known, windows.print)] < windows.doc_id]
        change = np.zeros(windows.size + WINDOW + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + WINDOW, -1)
        stays = np.cumsum(change)[:windows.size] == 0
        texts = []
        for row, (a, b) in enumerate(zip(windows.first, windows.first[1:])):
            words = one.data[one.limits[row]:one.limits[row + 1]].tobytes().split()
            texts.append(b" ".join(compress(words, stays[a:b].tolist())))
        removed = np.concatenate([[0], np.cumsum(~stays)])
        yield [pa.array(one.doc_ids, mask=one.doc_ids == NULL_ID), np.diff(windows.first),
               removed[windows.first[1:]] - removed[windows.first[:-1]],
               [sha256(t).hexdigest() for t in texts], pa.array(texts, pa.binary()).cast(pa.string())]

    maybe = in_several_slices(slices, symbols, buckets)
    questions = each_slice(maybe, ask, "bucket bigint, slice bigint, keys binary, holders binary")
    return each_slice(answered(slices, questions, _first_holders), result,
                      "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
