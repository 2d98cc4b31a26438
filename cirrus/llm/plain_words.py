"""Encode plain words by the pieces that a vocabulary cuts them into.

The tokenizers library keeps track of where each character of a text came
from, which takes longer than the merges. Printable Latin-1 characters need no
more than lower-casing, so a word of them is cut by the vocabulary's own
pattern here, and the pieces of many words go to the library's model at once.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

_ALONE, _BEHIND_SPACE = re.compile("[!-~À-ÿ]+").fullmatch, re.compile(" [!-~À-ÿ]+").fullmatch
_OTHER = re.compile("[^\n!-~À-ÿ]").search
_ACCENTED = re.compile("[ À-ÿ]").sub
# Plain letters, and behind them any marks but apostrophes, which may belong with letters.
_MARKS = "".join(chr(code) for code in range(0x21, 0x7F) if not chr(code).isalnum() and chr(code) != "'")
_MARKED = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(_MARKS)}]*$"
_PART = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ]*[{re.escape(_MARKS)}]*").fullmatch
# What these do to a word is nothing, or to write it in lower case.
_IDLE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
_LOWER = {"type": "Lowercase"}
# How byte-level vocabularies split a text unless they name another pattern.
_USUAL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# How vocabularies of whole words do, which leave out spaces.
_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words that the model gets at once.
TOGETHER = 100


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write each byte.

    Bytes that print as one character in Latin-1 stand for themselves; the
    others take the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


def _steps(part: dict | None, name: str) -> list[dict]:
    """The parts of a sequence, or the only part."""
    return [] if part is None else part[name] if part["type"] == "Sequence" else [part]


def _pattern(steps: list[dict]) -> str | None:
    """The pattern whose matches a byte-level vocabulary encodes; None if it splits in another way."""
    *before, last = steps or [{"type": None}]
    if last["type"] != "ByteLevel" or last["add_prefix_space"]:
        return None
    if last["use_regex"]:
        return None if before else _USUAL
    if len(before) == 1 and before[0]["type"] == "Split" and before[0]["behavior"] == "Removed" and before[0]["invert"]:
        return before[0]["pattern"].get("Regex")
    return None


class PlainWords:
    """Ids of plain words by one vocabulary, whose JSON is ``vocabulary``."""

    def __init__(self, tokenizer: Tokenizer, vocabulary: str):
        content = json.loads(vocabulary)
        changes = [step for step in _steps(content["normalizer"], "normalizers") if step not in _IDLE]
        pattern = _pattern(_steps(content["pre_tokenizer"], "pretokenizers"))
        self._split = regex.compile(pattern).findall if pattern and changes in ([], [_LOWER]) else None
        self._lower = bool(changes)
        # Pieces of the usual pattern begin with the space before them; others are without spaces.
        self._between, self._plain = ("", _BEHIND_SPACE) if pattern == _USUAL else (" ", _ALONE)
        added = [] if tokenizer.encode_special_tokens else [re.escape(token["content"]) for token in content["added_tokens"]]
        self._added = re.compile("|".join(added)).search if added else None
        self._cuts_marks = self._split is not None and pattern == _WITHOUT_SPACES and not any(
            _PART(token["content"]) for token in content["added_tokens"])
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self._letters = {char: "".join(map(letters.__getitem__, char.encode())) for char in map(chr, [32, *range(0xC0, 0x100)])}
        suffix = len(content["model"].get("end_of_word_suffix") or "")
        entries = content["model"]["vocab"]
        self._size = np.zeros(max(entries.values(), default=0) + 1, np.int64)
        for entry, number in entries.items():
            self._size[number] = len(entry) - suffix * (suffix > 0 and entry.endswith(content["model"]["end_of_word_suffix"]))
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()

    def parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Parts that give the ids of ``words``, and the number of parts before each word and in all.

        Marks behind a word of plain letters are a part of their own, and the
        letters are in lower case if the vocabulary has no others, so that far
        fewer parts than words differ. Other words are one part, unchanged.
        """
        if not self._cuts_marks:
            return words, np.arange(len(words) + 1)
        marked = pc.match_substring_regex(words, _MARKED)
        if self._lower:
            words = pc.if_else(marked, pc.utf8_lower(words), words)
        _, limits, data = words.buffers()
        limits = np.frombuffer(limits, np.int32)[words.offset:words.offset + len(words) + 1]
        cuts = limits[:-1] + np.asarray(pc.binary_length(pc.utf8_rtrim(words, _MARKS)))
        cut = np.asarray(marked) & (cuts < limits[1:])
        limits = np.sort(np.concatenate([limits, cuts[cut]]))
        return (pa.StringArray.from_buffers(len(limits) - 1, pa.py_buffer(limits), data),
                np.concatenate([[0], np.cumsum(1 + cut)]))

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as unsigned 32-bit integers, of the plain ones among different ``words``.

        A plain word has printable Latin-1 characters only, behind one space
        if the vocabulary's tokens begin with it.
        """
        if self._split is None:
            return {}
        lines = "\n".join(words)
        if self._added and self._added(lines):
            words = [word for word in words if not self._added(word)]
            lines = "\n".join(words)
        alone = self._between and "" not in words and lines.count("\n") < len(words) and not _OTHER(lines)
        plain, known = words if alone else list(filter(self._plain, words)), {}
        for start in range(0, len(plain), TOGETHER):
            some = plain[start:start + TOGETHER]
            known.update(zip(some, self._ids(some)))
        return known

    def _ids(self, words: list[str]) -> list[bytes]:
        text = self._between.join(words)
        pieces = "\n".join(self._split(text.lower() if self._lower else text))
        if pieces.isascii():
            pieces, size = pieces.replace(" ", self._letters[" "]), map(len, words)
        else:
            pieces, size = _ACCENTED(lambda found: self._letters[found[0]], pieces), map(len, map(str.encode, words))
        (encoded,) = self._model.encode_batch_fast([pieces], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        limits = np.searchsorted(np.cumsum(self._size[ids]), np.cumsum(list(size)), "right")
        data, ends = ids.tobytes(), (4 * limits).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]
