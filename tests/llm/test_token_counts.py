"""Token counts against the library of the piece model."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from cirrus.llm.queries import piece_model
from cirrus.llm.token_counts import PieceCounter, count_tokens

ODD_TEXTS = [None, "", " ", "  two  spaces \n\n line", "<s>x</s><unk><0x0A>", "a" * 30_000, "x\x00y \x1c ▁ z", "漢字😀 é ①\r\n"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=piece_model())


def test_counts_equal_the_library_on_random_texts(library):
    rng, counter = random.Random(13), PieceCounter(piece_model())
    for _ in range(5000):
        text = "".join(rng.choices("aabcdethe ing  '\n\té漢字😀01-_=/ß▁\x00①<s>.", k=rng.randrange(90)))
        assert counter.count(text) == len(library.encode(text)), text


def test_table_of_odd_and_repeated_rows(spark, docs, library):
    long_text = " ".join(f"word{i}" for i in range(60_000))
    rows = [*enumerate([*ODD_TEXTS, long_text]), (0, None), (3, "again"), (None, "no id")]
    got = count_tokens(docs(*rows), piece_model(), limit=4096).collect()
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert count_tokens(docs(*rows).where("false"), piece_model()).count() == 0
