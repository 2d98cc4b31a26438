"""Exact deduplication in which only possibly repeated texts are shuffled.

First pass: every text is hashed to a cell of a fixed-size filter and the
cells are counted, so the filter knows which cells were hit more than once.
Second pass: each row looks its cell up in the broadcast filter. A row whose
cell was hit once is certainly unique and passes straight through; the others
are grouped by the SHA-256 of their text, which decides exactly. A filter
that is small for the input sends more rows to the exact step and never
changes the result.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts the row with the largest ``doc_id`` stays; a null ``doc_id``
is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import ascii_lower, persisted

# Cells in the filter. The broadcast form packs 64 cells in a row, so at most 2**20 rows of two longs.
FILTER_CELLS = 1 << 26
# A group of copies is spread over this many tasks before it is joined back.
SPREAD = 32


def _cell(digest: Column, cells: int) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(cells - 1))


def repeated_cells(cells: DataFrame) -> DataFrame:
    """Filter rows ``(word, bits)``: the cells that more than one row of ``cells`` hits."""
    twice = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (twice.groupBy(F.shiftright("cell", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")))


def _flagged(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``maybe``: whether the row's ``cell`` is in the broadcast filter."""
    hit = F.expr("(shiftright(bits, cast(cell & 63 as int)) & 1L) = 1L")
    return (rows.withColumn("word", F.shiftright("cell", 6))
            .join(F.broadcast(repeated), "word", "left")
            .withColumn("maybe", F.coalesce(hit, F.lit(False)))
            .drop("word", "bits"))


def _digests(docs: DataFrame, cells: int) -> DataFrame:
    digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256))
    return (docs.select("doc_id", digest.alias("digest"))
            .withColumn("cell", _cell(F.col("digest"), cells)))


def _groups(candidates: DataFrame) -> DataFrame:
    """Per digest and spread value: the ``doc_id`` that stays and the group's size.

    Copies are counted per spread value first, so that neither the counting
    nor the join back meets a large group in one task.
    """
    part = candidates.groupBy("digest", "spread").agg(
        F.max("doc_id").alias("top"), F.count(F.lit(1)).alias("n"))
    whole = part.groupBy("digest").agg(
        F.max("top").alias("keep_id"), F.sum("n").alias("group_size"),
        F.collect_list("spread").alias("spreads"))
    return whole.select("digest", "keep_id", "group_size", F.explode("spreads").alias("spread"))


def exact_duplicates(docs: DataFrame, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Only ``doc_id`` and ``text`` are read; further columns are ignored.
    ``group_size`` counts rows. Rows that repeat the surviving ``doc_id`` are
    all marked as kept; :func:`drop_exact_duplicates` keeps one of them.
    ``filter_cells`` must be a power of two.
    """
    rows = persisted(_digests(docs, filter_cells))
    flagged = _flagged(rows, repeated_cells(rows))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    straight = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), sha)
    candidates = flagged.where("maybe").withColumn(
        "spread", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    decided = candidates.join(_groups(candidates), ["digest", "spread"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), sha)
    return straight.unionByName(decided)


def drop_exact_duplicates(docs: DataFrame, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    If several rows share the surviving ``doc_id``, one of them stays, the
    smallest in the order of its text, null as an empty one.
    """
    rows = persisted(_digests(docs, filter_cells))
    repeated = persisted(repeated_cells(rows))
    whole = (docs.select(F.struct("*").alias("row"))
             .withColumn("digest", F.unhex(F.sha2(ascii_lower(F.col("row.text")), 256)))
             .withColumn("cell", _cell(F.col("digest"), filter_cells)))
    flagged = _flagged(whole, repeated)
    candidates = _flagged(rows, repeated).where("maybe")
    winners = candidates.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    copies = flagged.where("maybe").alias("c").join(
        winners.alias("w"), (F.col("c.digest") == F.col("w.digest"))
        & F.col("c.row.doc_id").eqNullSafe(F.col("w.keep_id")))
    one = copies.groupBy("w.digest").agg(F.min_by("c.row", F.coalesce("c.row.text", F.lit(""))).alias("row"))
    return flagged.where(~F.col("maybe")).select("row.*").unionByName(one.select("row.*"))
