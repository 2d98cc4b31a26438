"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cirrus.llm import token_alignment
from cirrus.llm.queries import piece_model
from cirrus.llm.token_alignment import Aligner, align_documents, byte_letters, with_link_counts

ODD_TEXTS = [None, "", " ", "  two  spaces \n\n line", "<s>x</s><unk><|endoftext|>", "a▁b keeps no bytes", "z \x1c \x00 y",
             "漢字😀 é ①\r\n", "aaaaaaaaaaaaaaa " * 3, "antidisestablishmentarianism 1234567 ...!"]


def plain_alignment(texts: dict, vocabulary: str, model: bytes) -> dict:
    first, second, letters = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model), byte_letters()
    first.encode_special_tokens = True
    links, written, sizes = {}, {}, {}
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a = b = a_bytes = b_bytes = []

        def spans(tokens, pieces):
            at = 0
            for token, piece in zip(tokens, pieces):
                yield token, at, at + len(piece)
                at += len(piece)

        a_spans, b_spans = list(spans(a, a_bytes)), list(spans(b, b_bytes))
        links[key] = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        cuts = sorted({e for _, _, e in a_spans} & {f for _, _, f in b_spans})
        groups = [(",".join(str(i) for i, _, e in a_spans if low < e <= high), ",".join(str(j) for j, _, f in b_spans if low < f <= high))
                  for low, high in zip([0, *cuts], cuts)]
        written[key] = ";".join(map("|".join, groups))
        sizes[key] = len(a), len(b), len(groups), len(links[key])
    counts = Counter(link for found in links.values() for link in found)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return {key: (*sizes[key], written[key], sum(counts[link] == highest[link[1]] for link in found),
                  sum(counts[link] for link in found)) for key, found in links.items()}


def test_alignment_equals_all_pairs(spark, docs, vocabularies):
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as file:
        both = file.read(), piece_model()
    rng = random.Random(11)
    texts = ODD_TEXTS + ["".join(rng.choices(["the ", "ing", "a", " ", "é", "ß", "\n", "tion", "01", "漢", ". ", "<s>"], k=40)) for _ in range(80)]
    texts += texts[-3:]  # repeated rows count again
    table = docs(*enumerate(texts))
    got = with_link_counts(align_documents(table, *both), *both).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert {r.doc_id: tuple(r[1:]) for r in got.collect()} == plain_alignment(dict(enumerate(texts)), *both)
    assert with_link_counts(align_documents(table.where("false"), *both), *both).count() == 0


def test_counts_join_many_slices_without_choosing_a_join_by_size(spark, docs, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_LINKS", 40)
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as file:
        both = file.read(), piece_model()
    rng = random.Random(12)
    texts = [None, "", *["".join(rng.choices(["the ", "ing", " ", "é", "tion", "01", ". "], k=rng.randrange(90))) for _ in range(60)]]
    got = with_link_counts(align_documents(docs(*enumerate(texts)).repartition(3), *both), *both)
    rows = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got.collect()}
    assert rows == plain_alignment(dict(enumerate(texts)), *both)
    # A join that is broadcast for small tables only makes the exchanged data leap as the table grows.
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_full_memory_keeps_what_recurs_and_changes_no_result(vocabularies, monkeypatch):
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as file:
        aligner = Aligner((file.read(), piece_model()))
    rng = random.Random(13)
    portions = [[None, "the same words", " ".join(f"{rng.randrange(10**6)}x" for _ in range(rng.randrange(1, 30)))] for _ in range(40)]
    expected = [aligner.align(texts) for texts in portions]
    monkeypatch.setattr(token_alignment, "MEMORY", 40)
    aligner._known.clear()
    learnt, learn = [], aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda stretches: (learnt.extend(stretches), learn(stretches)))
    assert [aligner.align(texts) for texts in portions] == expected
    assert len(aligner._known) <= 40 and learnt.count(" same") == 1
