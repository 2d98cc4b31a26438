"""Align the tokens of two tokenizers and count which ones overlap.

Both tokenizers cut the same bytes. Where both cut, a group ends; within a
group every token of one side is linked to those of the other whose bytes it
overlaps. Most groups hold one token of each side with the same bytes. An
array gives, for each id of the first vocabulary, the id of the second with
the same bytes; such groups are recognised by it and noted by their first id
alone. To count links across a table, slices of it exchange each different
pair of ids once.

Both sides also cut where a word starts behind a single space, so each
stretch between such places is aligned once per worker and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cirrus.llm.common import persisted
from cirrus.llm.plain_words import PlainWords, byte_letters
from cirrus.llm.remembered import held
from cirrus.llm.slices import bucket_count, by_bucket, packed, unpacked

# Texts are aligned in portions of about this many characters, which bounds a worker's memory.
PORTION = 400_000
# Stretches that a worker remembers. Once there are more, those met again since the last time stay,
# up to this share. Longer ones are aligned anew each time.
MEMORY = 250_000
STAYING = 0.75
LONGEST_REMEMBERED = 64
# Links are counted in slices of about this many, which bounds a worker's memory too.
SLICE_LINKS = 2_000_000
# A row counts as this many more, so that rows without links fill slices too.
ROW_LINKS = 20
# No token of the first tokenizer reaches over the start of a word behind a single space.
_SPACED = re.compile(r"(?<=[^\s▁])(?= \w)").split


class Aligner:
    """Aligns a byte-level tokenizer (first) with a piece model (second)."""

    def __init__(self, files: tuple[str, bytes]):
        vocabulary, model = files
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._first = Tokenizer.from_str(vocabulary)
        self._first.encode_special_tokens = True
        self._plain = PlainWords(self._first, vocabulary)
        self._second = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        entries = self._first.get_vocab()
        self._first_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self._first_bytes[number] = bytes(map(letters.__getitem__, entry))
        ids = range(self._second.get_piece_size())
        pieces = [self._second.id_to_piece(i) for i in ids]
        self._second_bytes = [bytes([int(piece[3:5], 16)]) if self._second.is_byte(i)
                              else piece.replace("▁", " ").encode() for i, piece in zip(ids, pieces)]
        plain = {self._second_bytes[i]: i for i in ids if not (
            self._second.is_byte(i) or self._second.is_control(i) or self._second.is_unknown(i))}
        # For each first id, the second id with the same bytes, or -1.
        self.same = np.array([plain.get(token, -1) for token in self._first_bytes])
        self._first_size = np.array(list(map(len, self._first_bytes)))
        self._second_size = np.array(list(map(len, self._second_bytes)))
        a, b = [f"{i}" for i in range(len(self.same))], [f"{i}" for i in ids]
        # How a token is written: a whole group, or with the sign that follows it inside one.
        self._written = [f"{i}|{s};" for i, s in enumerate(self.same)]
        self._written += [i + "," for i in a] + [i + "|" for i in a] + [i + "," for i in b] + [i + ";" for i in b]
        # Unless pieces reach over the start of a word, both sides cut there and each stretch is aligned once.
        reaching = any(re.search("[^▁]▁", piece) for piece in pieces if len(piece) > 1)
        self._stretches = (lambda text: [text]) if reaching else _SPACED
        self._known: dict[str, tuple[int, int, int, str, bytes, bytes] | None] = {}
        self._met_again: set[str] = set()

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, all at once; one that either side doesn't give back byte for byte is None."""
        first = self._plain.encode(stretches)
        odd = [stretch for stretch in stretches if stretch not in first]
        first.update(zip(odd, [np.array(one.ids, np.uint32).tobytes() for one in self._first.encode_batch_fast(
            odd, add_special_tokens=False)]))
        firsts = [first[stretch] for stretch in stretches]
        seconds = self._second.encode([stretch[1:] for stretch in stretches], num_threads=1)
        whole = [stretch.encode() for stretch in stretches]
        first_bytes, second_bytes = self._first_bytes.__getitem__, self._second_bytes.__getitem__
        while stretches:
            n_a, n_b, size = (np.array(list(map(len, rows))) for rows in (firsts, seconds, whole))
            n_a //= 4
            a = np.frombuffer(b"".join(firsts), np.uint32).astype(np.int64)
            b = np.fromiter(chain.from_iterable(seconds), np.int64)
            a_end, b_end, stretch_end = np.cumsum(self._first_size[a]), np.cumsum(self._second_size[b]), np.cumsum(size)
            if n_a.all() and n_b.all() and all(
                    (ends[np.cumsum(n) - 1] == stretch_end).all() for ends, n in ((a_end, n_a), (b_end, n_b))) and (
                    b"".join(map(first_bytes, a.tolist())) == b"".join(map(second_bytes, b.tolist())) == b"".join(whole)):
                break
            kept = [b"".join(map(first_bytes, memoryview(a).cast("I"))) == b"".join(map(second_bytes, b)) == text
                    for a, b, text in zip(firsts, seconds, whole)]
            self._known.update((stretch, None) for stretch, good in zip(stretches, kept) if not good)
            stretches, firsts, seconds, whole = (
                list(compress(rows, kept)) for rows in (stretches, firsts, seconds, whole))
        else:
            return
        cut = np.intersect1d(a_end, b_end, assume_unique=True)  # every stretch ends at one
        # Between two neighbouring ends of any side lies exactly one link.
        link_end = np.sort(np.concatenate([a_end, b_end]))
        link_end = link_end[np.append(np.diff(link_end) > 0, True)]
        a_group, b_group, link_group = (np.searchsorted(cut, ends) for ends in (a_end, b_end, link_end))
        a_count, b_count = (np.bincount(group, minlength=len(cut)) for group in (a_group, b_group))
        a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
        plain = (a_count == 1) & (b_count == 1)
        plain[plain] = self.same[a[a_first[plain]]] == b[b_first[plain]]
        odd = ~plain[link_group]
        pair = (a[np.searchsorted(a_end, link_end[odd])] << 32) | b[np.searchsorted(b_end, link_end[odd])]
        n_groups = np.diff(np.searchsorted(cut, stretch_end, "right"), prepend=0)
        groups = self._groups(a, b, plain, a_group, b_group, a_first, n_groups)
        same, pairs = (_parts(values, np.searchsorted(ends, stretch_end, "right")) for values, ends in (
            (a[a_first[plain]].astype(np.int32), cut[plain]), (pair, link_end[odd])))
        self._known.update(zip(stretches,
                               zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), groups, same, pairs)))

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns of :data:`ALIGNED` for ``texts``."""
        parts = [self._stretches(" " + text) if text else [] for text in texts]
        distinct = set(chain.from_iterable(parts))
        new = distinct.difference(self._known)
        old = distinct - new
        self._met_again |= old
        if len(self._known) + len(new) > MEMORY:
            staying = self._met_again if len(self._met_again) + len(new) <= STAYING * MEMORY else old
            self._known = {stretch: self._known[stretch] for stretch in staying}
            self._met_again = set()
        self._learn(list(new))
        rows, same, pairs = [], [], []
        for stretches in parts:
            found = list(map(self._known.__getitem__, stretches))
            if not found or None in found:
                rows.append((0, 0, 0, ""))
                same.append(b"")
                pairs.append(b"")
                continue
            n_a, n_b, n_groups, groups, alike, others = zip(*found)
            rows.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups)))
            same.append(b"".join(alike))
            pairs.append(b"".join(others))
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self._known[stretch]
        n_same, n_pairs = np.array(list(map(len, same))) // 4, np.array(list(map(len, pairs))) // 8
        pair, number = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), n_pairs)
        keyed, times = np.unique(owner * max(len(pair), 1) + number, return_counts=True)
        owner, number = np.divmod(keyed, max(len(pair), 1))
        sizes = np.bincount(owner, minlength=len(texts))
        n_a, n_b, n_groups, groups = zip(*rows)
        return [*map(pa.array, (n_a, n_b, n_groups, n_same + n_pairs)), pa.array(groups),
                _lists(np.frombuffer(b"".join(same), np.int32), n_same),
                _lists(pair[number], sizes), _lists(times, sizes)]

    def _groups(self, a: np.ndarray, b: np.ndarray, plain: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                a_first: np.ndarray, n_groups: np.ndarray) -> list[str]:
        """Each stretch's groups written as ``a1,a2|b1;a3|b2,b3``."""
        size, more = len(self.same), len(self._second_bytes)
        a_odd, b_odd = ~plain[a_group], ~plain[b_group]
        a_last = np.append(a_group[1:] != a_group[:-1], True)[:len(a)]
        b_last = np.append(b_group[1:] != b_group[:-1], True)[:len(b)]
        sign = np.concatenate([a[a_first[plain]], (a + size * (1 + a_last))[a_odd],
                               (b + 3 * size + more * b_last)[b_odd]])
        place = np.concatenate([2 * np.flatnonzero(plain), 2 * a_group[a_odd], 2 * b_group[b_odd] + 1])
        order = np.argsort(place, kind="stable")
        signs, limits = sign[order].tolist(), np.searchsorted(place[order], 2 * np.cumsum(n_groups)).tolist()
        written = self._written.__getitem__
        return ["".join(map(written, signs[start:end]))[:-1] for start, end in zip([0, *limits], limits)]


def _parts(values: np.ndarray, limits: np.ndarray) -> list[bytes]:
    """``values`` up to each limit from the one before, as bytes."""
    data, ends = values.tobytes(), (values.itemsize * limits).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "same array<int>, pairs array<bigint>, times array<bigint>")
_NAMES = [column.split()[0] for column in ALIGNED.split(", ")]


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text.

    ``vocabulary`` is the JSON of a byte-level tokenizer, ``model`` the file of
    a piece model. Both see the text behind one space; special strings in it
    are ordinary text. Returns per row ``doc_id``, the number of tokens of
    either side, of groups and of links, and ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``. ``same`` lists the first ids of groups that hold one
    token of each side with equal bytes; ``pairs`` (first id * 2**32 + second
    id) and ``times`` count the links of all other groups.

    A text that is null or empty, or that either side doesn't give back byte
    for byte, has no tokens. Further columns are ignored; repeated rows give
    repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(Aligner, shared.value)
        for batch in batches:
            start, size, texts = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= PORTION or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)), *aligner.align(texts)], names=["doc_id", *_NAMES])
                    start, size, texts = row, 0, []

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _slice_columns(rows: pa.RecordBatch, same: np.ndarray, kept: list[str]) -> list[pa.Array]:
    """One row of :func:`_sliced`, but for its number."""
    plain, pairs, times = map(_flat, map(rows.column, ("same", "pairs", "times")))
    number = np.bincount(plain, minlength=len(same))
    ids = np.flatnonzero(number)
    alike = (ids << 32) | same[ids]
    others, which = np.unique(pairs, return_inverse=True)
    keys = np.union1d(alike, others)
    place = np.zeros(len(same), np.uint32)
    place[ids] = np.searchsorted(keys, alike)
    links = np.concatenate([place[plain], np.searchsorted(keys, others).astype(np.uint32)[which]])
    totals = np.zeros(len(keys), np.int64)
    totals[place[ids]] = number[ids]
    np.add.at(totals, links[len(plain):], times)
    times = np.concatenate([np.ones(len(plain), np.uint32), times.astype(np.uint32)])
    sizes = np.concatenate([rows.column(name).value_lengths().to_numpy() for name in ("same", "pairs")])
    held = pa.StructArray.from_arrays(list(map(rows.column, kept)), names=kept)
    return [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), held),
            *(pa.array([packed(values)]) for values in (keys, totals, links, times, sizes.astype(np.uint32)))]


def _sliced(aligned: DataFrame, same: np.ndarray, kept: list[str]) -> DataFrame:
    """``aligned`` in slices of about :data:`SLICE_LINKS` links.

    ``rows`` holds the columns ``kept``. ``keys`` are the slice's different
    pairs of ids in ascending order and ``totals`` their links in it.
    ``links`` gives places in ``keys``, each for as many links as ``times``
    says: first those of groups of equal bytes, then the others, both row by
    row. ``sizes`` says how many each row has, in the same order.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0

        def closed() -> pa.RecordBatch:
            (rows,) = pa.Table.from_batches(parts).combine_chunks().to_batches()
            return pa.RecordBatch.from_arrays([pa.array([number]), *_slice_columns(rows, same, kept)], names=names)

        for batch in batches:
            ends, start = np.cumsum(batch.column("n_links").to_numpy() + ROW_LINKS), 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, before + SLICE_LINKS - size)) + 1, len(batch))
                parts.append(batch.slice(start, stop - start))
                size, start = size + ends[stop - 1] - before, stop
                if size >= SLICE_LINKS:
                    yield closed()
                    number, parts, size = number + 1, [], 0
        if parts:
            yield closed()

    binary = ["keys", "totals", "links", "times", "sizes"]
    names = ["slice", "rows", *binary]
    schema = StructType().add("slice", "long").add("rows", ArrayType(aligned.select(*kept).schema))
    for name in binary:
        schema = schema.add(name, "binary")
    return persisted(aligned.mapInArrow(run, schema))


def _by_second(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each pair, which its second id names, and the pairs' order by bucket."""
    bucket = (keys & 0xFFFFFFFF) % buckets
    return bucket, np.argsort(bucket, kind="stable")


def _count_bucket(table: pa.Table) -> pa.Table:
    """Twice the count of each pair that a slice asks for, plus 1 if it is the highest of the second id."""
    asked = [unpacked(keys.as_py(), np.int64) for keys in table["keys"]]
    pair, number = np.unique(np.concatenate(asked), return_inverse=True)
    count = np.zeros(len(pair), np.int64)
    np.add.at(count, number, np.concatenate([unpacked(totals.as_py(), np.int64) for totals in table["totals"]]))
    second, group = np.unique(pair & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(second), np.int64)
    np.maximum.at(highest, group, count)
    found = (2 * count + (count == highest[group]))[number]
    answers = np.split(found, np.cumsum(list(map(len, asked)))[:-1])
    return pa.table({"slice": table["slice"], "bucket": table["bucket"], "counts": pa.array(map(packed, answers), pa.binary())})


def with_link_counts(aligned: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Replace the links of :func:`align_documents` by what the whole table says of them.

    The count of a pair of ids is the number of links in the table that join
    them. ``count_sum`` adds up the counts of a row's links; ``n_best`` is the
    number of its links whose count is the highest of their second id. Other
    columns are kept.

    Rows are packed into slices, which are kept in the shared checkpoint
    folder, so that no text is encoded twice. A slice sends each different
    pair once, to the bucket of the pair's second id, and gets its count back.
    What is exchanged thus grows with the table, whatever its size.
    """
    kept = [name for name in aligned.columns if name not in ("same", "pairs", "times")]
    slices = _sliced(aligned, Aligner((vocabulary, model)).same, kept)
    buckets = bucket_count(slices)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *data in zip(*(column.to_pylist() for column in batch.columns)):
                keys, totals = (unpacked(values, np.int64) for values in data)
                bucket, order = _by_second(keys, buckets)
                for columns in by_bucket(number, bucket[order], keys[order], totals[order]):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["bucket", "slice", "keys", "totals"])

    def answer(one: pa.Table, answers: pa.Table) -> pa.Table:
        rows = one["rows"].combine_chunks().flatten().flatten()
        keys = unpacked(one["keys"][0].as_py(), np.int64)
        links, times, sizes = (unpacked(one[name][0].as_py(), np.uint32) for name in ("links", "times", "sizes"))
        found = np.zeros(len(keys), np.int64)
        if len(keys):
            found[_by_second(keys, buckets)[1]] = np.concatenate(
                [unpacked(counts.as_py(), np.int64) for counts in answers.sort_by("bucket")["counts"]])
        limits = np.append(0, np.cumsum(sizes, dtype=np.int64))
        best, count = (np.diff(np.append(0, np.cumsum(values[links] * times))[limits]).reshape(2, -1).sum(0)
                       for values in (found & 1, found >> 1))
        return pa.table([*rows, pa.array(best), pa.array(count)], names=[*kept, "n_best", "count_sum"])

    counts = (slices.select("slice", "keys", "totals").mapInArrow(ask, "bucket bigint, slice bigint, keys binary, totals binary")
              .groupBy("bucket").applyInArrow(_count_bucket, "slice bigint, bucket bigint, counts binary"))
    return slices.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(
        answer, aligned.select(*kept).schema.add("n_best", "long").add("count_sum", "long"))
