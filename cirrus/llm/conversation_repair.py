"""Cheapest repair of conversations whose turns do not follow each other.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user's and an assistant's turn. Rows may be kept, given another
role or deleted, and empty turns may be inserted, each at a cost.

The grammar is in Chomsky normal form: ``[p, r] -> [p, q] [q, r]``, where
``[p, q]`` derives a span of rows that takes a conversation from state ``p``
to state ``q``. A chart cell holds, for each ``[p, q]``, the cheapest cost and
the least of the edit strings ("audits") that reach it. Cells of single rows
are closed under insertions, and cells are then combined bottom-up by span
length. All splits of a span derive the same, so one split into halves is
enough and the chart of a conversation grows with its length, not with its
cube. Of equally cheap audits none begins with another, because what follows
would be paid insertions; so the least audit of a span consists of the least
audits of its halves.

Spark finds repeated turns with an aggregate and parses one letter per row;
the texts take no part until the edits are joined to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import persisted

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
CUT_OFF = 3  # for a truncated row that stays
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
STATES = range(4)
_NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
_ENDS = (0, 3)
_MAY_FOLLOW = {"su", "ua", "au"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in STATES:
            more = right.get((q, r))
            if more is not None:
                found = cost + more[0], audit + more[1]
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def _insertions() -> Cell:
    """The cell of no rows: what insertions alone can do."""
    cell = {(p, p): (0, "") for p in STATES}
    step = dict(cell) | {(p, _NEXT[p][0]): (INSERT, "I") for p in STATES}
    while (longer := _joined(cell, step)) != cell:
        cell = longer
    return cell


_NO_ROWS = _insertions()


@lru_cache(maxsize=None)
def _row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row; ``fault`` is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``."""
    cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault not in "bd":
        stays = CUT_OFF if fault == "t" else 0
        for p in STATES:
            q, role = _NEXT[p]
            cell[p, q] = (stays + KEEP, "K") if role[0] == initial else (stays + REROLE, "R")
        if initial == "s":
            cell[0, 1] = (stays + KEEP, "K")
    return _joined(_joined(_NO_ROWS, cell), _NO_ROWS)


@lru_cache(maxsize=100_000)
def _short_span(initials: str, faults: str) -> Cell:
    if len(initials) == 1:
        return _row_cell(initials, faults)
    half = (len(initials) + 1) // 2
    return _joined(_short_span(initials[:half], faults[:half]), _short_span(initials[half:], faults[half:]))


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the repair of rows with these role initials and faults."""
    cells = [_short_span(initials[at:at + 8], faults[at:at + 8]) for at in range(0, len(initials), 8)] or [_NO_ROWS]
    while len(cells) > 1:
        cells = [_joined(*cells[at:at + 2]) if at + 1 < len(cells) else cells[at] for at in range(0, len(cells), 2)]
    return min(cells[0][0, end] for end in _ENDS if (0, end) in cells[0])


def _marked(turns: DataFrame) -> DataFrame:
    """One short row per turn, in order: its key, the role's initial and its first fault."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    seen = F.rtrim(text, F.lit(BLANKS))
    initial = role.substr(1, 1)
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), _said().alias("said"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(seen == "", "b").when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    rows = rows.withColumn("words", F.struct("conv_id", "said"))
    again = (rows.where("fault != 'b'").groupBy("words")
             .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "said")
    place = F.struct("turn", "said")
    # Copies of a row in the same turn come next to each other.
    repeated = (F.struct("turn") > F.col("first")) | (F.lag(place).over(in_order) == place)
    return (rows.join(again, "words", "left")
            .withColumn("repeated", F.coalesce(repeated, F.lit(False)))
            .select("conv_id", "turn", "said", "initial",
                    F.when((F.col("fault") != "b") & F.col("repeated"), "d").otherwise(F.col("fault")).alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "said"))


def _said() -> Column:
    """Digest of a row's role and text."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Slices of batches sorted by ``conv_id``, and whether each is the last of its conversation."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column(0)
        if held is not None:
            yield held, held.column(0)[0].as_py() != key[0].as_py()
        codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(batch)]
        for start, end in zip(bounds[:-2], bounds[1:]):
            yield batch.slice(start, end - start), True
        held = batch.slice(bounds[-2])
    if held is not None:
        yield held, True


# Rows that are handed on at once, unless a single conversation is longer.
_PORTION = 20_000
_EDIT = [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("turn", pa.int64()), ("said", pa.binary())]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _counts(turns: np.ndarray, initials: str, faults: str) -> list[int]:
    """Missing turns, the rows of each fault, and neighbours that may not follow each other."""
    gaps = int(turns[-1] - turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
    illegal = sum([pair not in _MAY_FOLLOW for pair in map(str.__add__, initials, initials[1:])])
    return [gaps, *map(faults.count, "bdt"), illegal]


def _edits(rows: pa.Table, audits: list[str], systems: list[bool]) -> pa.RecordBatch:
    """One row per edit of the conversations that ``rows`` holds one after the other.

    ``systems`` tells which of them keep a system turn in front.
    """
    lengths = np.array([len(audit) for audit in audits])
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    edit = np.frombuffer("".join(audits).encode(), "S1")
    row = np.cumsum(edit != b"I") - 1
    stays = np.cumsum(edit != b"D")
    number = stays - np.append(0, stays)[first] - 1 - np.repeat(systems, lengths)  # of its turn, -1 for system
    role = np.where(number % 2 == 0, "user", "assistant")
    source = pa.array(row, mask=edit == b"I")
    # An insertion has no row of its own, so the conversation is named by that of its edit's neighbours.
    starts = np.cumsum([0] + [len(audit) - audit.count("I") for audit in audits])[:-1]
    return pa.RecordBatch.from_arrays([
        rows.column(0).take(pa.array(np.repeat(starts, lengths))).combine_chunks(),
        pa.array(np.arange(len(edit)) - first), pa.array(edit.astype(str)),
        pa.array(role, mask=(edit == b"K") | (edit == b"D")),
        rows.column("turn").take(source).combine_chunks(), rows.column("said").take(source).combine_chunks(),
    ], names=["conv_id", *[name for name, _ in _EDIT]])


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit of every conversation, and one row per conversation with its counts and audit."""
    pieces, size, start, audits, systems, reports, names = [], 0, 0, [], [], [], []

    def flush() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(pieces)
        edits = _edits(rows, audits, systems)
        empty = [pa.nulls(len(edits), pa.int64()) for _ in _COUNTS]
        columns = [name for name, _ in _EDIT]
        yield pa.RecordBatch.from_arrays([*edits.columns, *empty, pa.nulls(len(edits), pa.string())],
                                         names=["conv_id", *columns, *_COUNTS, "audit"])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(names)).combine_chunks(), *[pa.nulls(len(audits), kind) for _, kind in _EDIT],
             *[pa.array(column, pa.int64()) for column in zip(*reports)], pa.array(audits)],
            names=["conv_id", *columns, *_COUNTS, "audit"])

    for piece, last in _pieces(batches):
        pieces.append(piece)
        size += len(piece)
        if not last:
            continue
        conversation = pieces[start:]
        turns = np.concatenate([part.column(1).drop_null().to_numpy() for part in conversation])
        initials, faults = ("".join([letter for part in conversation for letter in part.column(at).to_pylist()])
                            for at in (3, 4))
        cost, audit = cheapest_repair(initials, faults)
        reports.append([*_counts(turns, initials, faults), cost])
        audits.append(audit)
        kept = audit.lstrip("D")
        systems.append(kept[:1] == "K" and initials[len(audit) - len(kept)] == "s")
        names.append(size - 1)
        start = len(pieces)
        if size >= _PORTION:
            yield from flush()
            pieces, size, start, audits, systems, reports, names = [], 0, 0, [], [], [], []
    if pieces:
        yield from flush()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation in ``conv_id, turn, role, text``.

    Returns a report and the repaired turns. The report has one row per
    conversation: ``gaps`` in the turn numbers, rows whose first fault is
    ``blank``, ``duplicate`` or ``truncated``, neighbouring roles that are
    ``illegal``, and the ``cost`` and ``audit`` (initials of keep, rerole,
    delete, insert) of the repair. The repaired turns are ``conv_id, place,
    role, text``, ordered by ``place``; inserted ones are empty.

    Rows are taken by turn, nulls first, and rows of one turn by a digest of
    role and text. A null role or text counts as one space. Rows with a null
    ``conv_id`` form one conversation. Repeated rows are duplicates. Further
    columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    parsed = persisted(_marked(turns).mapInArrow(
        _parsed, f"conv_id {kind}, place bigint, edit string, role string, turn bigint, said binary, "
                 + "".join(f"{name} bigint, " for name in _COUNTS) + "audit string"))
    report = parsed.where("place is null").select("conv_id", *_COUNTS, "audit")
    key = F.struct("conv_id", "turn", "said").alias("key")
    texts = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), _said().alias("said"),
                         F.col("role").alias("old_role"), "text").select(key, "old_role", "text").dropDuplicates(["key"])
    stay = parsed.where("edit != 'D'").select("conv_id", "place", "role", key)
    repaired = stay.join(texts, "key", "left").select(
        "conv_id", "place", F.coalesce("role", "old_role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    written = None
    for piece, last in _pieces(batches):
        lines = "\n".join(map("%s:%s".__mod__, zip(piece.column(1).to_pylist(), piece.column(2).to_pylist()))).encode()
        if written is None:
            written = sha256(lines)
        else:
            written.update(b"\n" + lines)
        if last:
            yield pa.RecordBatch.from_arrays([piece.column(0).slice(0, 1), pa.array([written.hexdigest()])],
                                             names=["conv_id", "sha256"])
            written = None


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation, ordered by ``place``.

    The lines of a conversation pass through one task, in order and without
    being held. A conversation without turns has no row.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return rows.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
