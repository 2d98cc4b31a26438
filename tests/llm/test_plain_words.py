"""Plain words get the library's ids without the library's slower ways."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cirrus.llm import token_files
from cirrus.llm.plain_words import PlainWords
from cirrus.llm.queries import piece_model
from cirrus.llm.token_alignment import Aligner
from cirrus.llm.token_files import WordEncoder

PARTS = ["The", "ing", "a", "ÄÖ", "ß", "é", "'S", "'re", "'", "12", "...", "×", "***", "ÿ", "_", "<s>", "|", "x"]


def read(vocabularies: str, name: str) -> str:
    with open(os.path.join(vocabularies, name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize(("name", "before"), [("word_bpe_49k.json", ""), ("byte_bpe_50k.json", " ")])
def test_plain_words_equal_the_library(vocabularies, name, before):
    vocabulary, rng = read(vocabularies, name), random.Random(5)
    tokenizer = Tokenizer.from_str(vocabulary)
    words = list({before + "".join(rng.choices(PARTS, k=rng.randint(1, 5))) for _ in range(1500)})
    got = PlainWords(tokenizer, vocabulary).encode([*words, before + "漢", before + "a\x1cb", f"{before}ı", ""])
    assert {word: np.frombuffer(ids, np.uint32).tolist() for word, ids in got.items()} == {
        word: tokenizer.encode(word, add_special_tokens=False).ids for word in words}
    assert PlainWords(tokenizer, vocabulary).encode([f"{before}a<|endoftext|>"]) == {}


def test_encoders_leave_only_other_words_to_the_library(vocabularies, monkeypatch):
    encoder, seen = WordEncoder(read(vocabularies, "word_bpe_49k.json")), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: seen.append(text) or ids(text))
    encoder.encode("Plain words, schöne Wörter and 漢字")
    assert seen == ["漢字"]


def test_words_are_learned_once_without_case_and_marks(vocabularies, monkeypatch):
    encoder, learned = WordEncoder(read(vocabularies, "word_bpe_49k.json")), []
    encode = encoder._plain.encode
    monkeypatch.setattr(encoder._plain, "encode", lambda words: learned.extend(words) or encode(words))
    encoder.encode("Word, word WORD... Été, été; it's")
    encoder.encode("word; (word) été...")
    assert learned == ["word", ",", "...", "été", ";", "it's", "(word)"]


@pytest.mark.parametrize(("slice_bytes", "memory"), [(8_000_000, 1_000_000), (500, 100)])
def test_slices_of_texts_equal_the_library(vocabularies, monkeypatch, slice_bytes, memory):
    monkeypatch.setattr(token_files, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(token_files, "MEMORY", memory)
    vocabulary, rng = read(vocabularies, "word_bpe_49k.json"), random.Random(6)
    library, parts = Tokenizer.from_str(vocabulary), [*PARTS, " ", " ", "\n", "\t", "漢", "İ", "\u0331", "\x01", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1000))]
    assert [ids.tolist() for ids in WordEncoder(vocabulary).encode_all(pa.array(texts))] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_stretches_that_lose_bytes_leave_the_others_aligned(vocabularies):
    aligner = Aligner((read(vocabularies, "byte_bpe_50k.json"), piece_model()))
    alone = aligner.align(["two words"])[0].to_pylist()
    assert aligner.align(["a▁b keeps no bytes", "two words"])[0].to_pylist() == [0, *alone]
