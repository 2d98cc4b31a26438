"""How many tokens a piece model makes of each text.

The count comes from byte-pair merging alone. The characters of a text form a
linked list, and a heap holds the adjacent pairs that the vocabulary can join.
The pair of the lowest rank is popped and joined until none is left. Each
merge removes one symbol, so the count is that of the first symbols less the
merges, and no identifiers are made. A character without an entry of its own
that no merge has taken up is spelled in bytes, one token each.

No entry reaches over the start of a word, so a text is cut there and the
counts of short words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cirrus.llm.remembered import Remembered, held

SPACE = "▁"
# Longer stretches are counted anew each time, so that the memory stays small.
LONGEST_REMEMBERED = 64


class _Counts(Remembered):
    def __missing__(self, stretch: str) -> int:
        return super().__missing__(stretch) if len(stretch) <= LONGEST_REMEMBERED else self._make(stretch)


class PieceCounter:
    """Counts tokens for one byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        if not any(map(self._model.is_byte, ids)) or any(map(self._model.is_unused, ids)):
            raise ValueError("only models with byte fallback and without unused pieces are counted")
        self._rank = {self._model.id_to_piece(i): -self._model.get_score(i) for i in ids
                      if not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i))}
        joined = [piece for piece in self._rank if len(piece) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in joined):
            self._cut = lambda text: [text]
        elif any("\n" in piece for piece in joined):
            self._cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        else:
            self._cut = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
        self._counts = _Counts(self._merged)

    def _merged(self, text: str) -> int:
        """Tokens left of ``text`` when no adjacent pair can be joined any more."""
        rank, symbols, end = self._rank.get, list(text), len(text)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = []
        for at, pair in enumerate(map(add, text, text[1:])):
            order = rank(pair)
            if order is not None:
                heap.append((order, at, pair))
        heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            # A symbol that was joined meanwhile no longer spells this pair with its neighbour.
            if right == end or symbols[left] + symbols[right] != pair:
                continue
            merges += 1
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                longer = pair + symbols[following]
                order = rank(longer)
                if order is not None:
                    heappush(heap, (order, left, longer))
            previous = before[left]
            if previous >= 0:
                longer = symbols[previous] + pair
                order = rank(longer)
                if order is not None:
                    heappush(heap, (order, previous, longer))
        spelled = sum([len(symbol.encode()) - 1 for symbol in symbols if symbol and rank(symbol) is None])
        return end - merges + spelled

    def count(self, text: str) -> int:
        """Tokens of ``text`` without begin and end marks."""
        return sum(map(self._counts.__getitem__, self._cut(self._model.normalize(text))))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    ``model`` is the content of a model file; special strings inside a text
    are ordinary text. ``over_limit`` tells whether there are more than
    ``limit`` tokens. A null text counts as empty and has none. Further
    columns are ignored; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = held(PieceCounter, shared.value).count
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                 pa.array([count(text.as_py()) for text in texts], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
