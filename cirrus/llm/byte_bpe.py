"""Byte-level BPE encoding and decoding in linear time.

A text is split by the vocabulary's pattern and each match is encoded on its
own. Bytes are mapped one to one to Latin-1 characters, so that an
Aho-Corasick automaton finds every vocabulary entry inside a match in one
pass. The encoding is then built from the left out of longest entries. An
entry may follow another only if merging the bytes of both by rank gives back
exactly these two; that answer is remembered per pair. Where no entry fits,
the last one is taken back and a shorter one tried, and the position left
behind is closed for good, so each position is visited a bounded number of
times. The result is the one that merging by rank gives.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cirrus.llm.remembered import Remembered, held

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern reaches over a space that is followed by anything but white space.
_SPACED = re.compile(r" (?=\S)").split
_NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file that holds a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte tokens and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._split = regex.compile(pattern).findall
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._rank = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token in self._rank:
            self._automaton.add_word(token, len(token))
        self._automaton.make_automaton()
        self._halves = Remembered(self._last_merge)
        self._fits = Remembered(self._stay_apart)
        self._pieces = Remembered(self._piece_ids)
        self._spaced = Remembered(lambda chunk: self._chunk_ids(" " + chunk))

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two halves whose merge completes ``token``; None if merging never yields it."""
        parts = list(token)
        while len(parts) > 2:
            joined = [self._rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == _NEVER:
                return None
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the bytes of both tokens by rank gives back these two.

        The merges next to the border are undone, latest first. The tokens stay
        apart unless what then meets at the border would have merged earlier.
        """
        left, right = pair
        rank, limit = self._rank, _NEVER
        while rank.get(left + right, _NEVER) >= limit:
            made_left = rank[left] if len(left) > 1 else -1
            made_right = rank[right] if len(right) > 1 else -1
            if made_left == made_right == -1:
                return True
            halves = self._halves[left if made_left > made_right else right]
            if halves is None:
                return False
            if made_left > made_right:
                left, limit = halves[1], made_left
            else:  # of equal merges the leftmost comes first
                right, limit = halves[0], made_right + 1
        return False

    def _tokens(self, latin: str) -> list[str]:
        """The tokens of a match that is not itself a vocabulary entry."""
        size = len(latin)
        longest = [0] * (size + 1)  # by start; of one start, longer entries are found later
        for end, length in self._automaton.iter(latin):
            longest[end + 1 - length] = length
        closed = bytearray(size + 1)
        path: list[str] = []
        at, length = 0, longest[0]
        while at < size:
            while length:
                token = latin[at:at + length]
                if not closed[at + length] and token in self._rank and (
                        not path or self._fits[path[-1], token]):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                length = longest[at]
            else:
                closed[at] = 1
                if not path:
                    raise ValueError("the vocabulary lacks single bytes of the text")
                length = len(path.pop())
                at -= length
                length -= 1
        return path

    def _piece_ids(self, piece: str) -> bytes:
        latin = piece.encode("utf-8").decode("latin-1")
        tokens = [latin] if latin in self._rank else self._tokens(latin)
        return b"".join([self._rank[token].to_bytes(4, "little") for token in tokens])

    def _chunk_ids(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() and chunk[0] == " ":
            return self._piece_ids(chunk)
        return b"".join([self._pieces[piece] for piece in self._split(chunk)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = _SPACED(text)
        spaced = self._spaced
        return self._chunk_ids(first) + b"".join([spaced[chunk] for chunk in rest])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids``, in the form of :meth:`encode`, stand for."""
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I")))


def _each(docs: DataFrame, ranks: dict[bytes, int], schema: str, columns) -> DataFrame:
    """Apply ``columns(encoder, texts) -> list of arrays`` to batches of ``doc_id, text``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *[column.split()[0] for column in schema.split(", ")]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(ByteBpe, shared.value)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns(encoder, texts)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids`` (array of int).

    A null text counts as empty and has no ids. Further columns are ignored;
    repeated rows give repeated results.
    """
    def columns(encoder: ByteBpe, texts: Iterable[str]) -> list[pa.Array]:
        encoded = [encoder.encode(text) for text in texts]
        limits = np.cumsum([0, *map(len, encoded)]) // 4
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return [pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(ids))]

    return _each(docs, ranks, "ids array<int>", columns)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole text, decode the ids again and give digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes).
    A null text counts as empty.
    """
    def columns(encoder: ByteBpe, texts: Iterable[str]) -> list[pa.Array]:
        counts, ids_digests, text_digests = [], [], []
        for text in texts:
            ids = encoder.encode(text)
            counts.append(len(ids) // 4)
            ids_digests.append(sha256(ids).hexdigest())
            text_digests.append(sha256(encoder.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                pa.array(text_digests, pa.string())]

    return _each(docs, ranks, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)
