"""Helpers for the text operators: small made-up documents and the vocabulary folder."""

from __future__ import annotations

import os

import pytest


DOCS = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="session")
def docs(spark):
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, source)``; ``kept`` is a clashing extra column."""
    def build(*rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", "extra") for r in rows], DOCS)
    return build


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
