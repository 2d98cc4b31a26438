"""Exact and near duplicates and repeated strings against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from cirrus.llm import components, exact_dedup, near_dedup, repeated_bytes, repeated_passages, slices

ODD = [(1, None), (2, ""), (3, "Same Text"), (4, "same text"), (4, "same text"), (5, "sÄme"), (6, "säme"),
       (None, "same TEXT"), (7, "word " * 30_000)]


def made_up_texts(seed: int = 5, n: int = 60) -> list[tuple[int, str]]:
    """Random words with copied stretches and a few edits."""
    rng = random.Random(seed)
    words = ["ab", "cd", "é", "fgh", "ij", "klmno", "p"]
    texts = []
    for doc_id in range(n):
        text = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(90))]
        if texts and rng.random() < 0.6:
            other = rng.choice(texts)[1].split()
            a = rng.randrange(len(other) + 1)
            text[len(text) // 2:len(text) // 2] = other[a:a + rng.randrange(60)]
        texts.append((doc_id, " ".join(text)))
    return texts


@pytest.mark.parametrize("cells", [1, 64, 1 << 20])
def test_exact_duplicates_whatever_the_filter(docs, cells):
    got = exact_dedup.exact_duplicates(docs(*ODD), cells).select("doc_id", "keep_id", "group_size", "kept").collect()
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 4, False), (4, 4, 4, True), (4, 4, 4, True),
                (5, 5, 1, True), (6, 6, 1, True), (None, 4, 4, False), (7, 7, 1, True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    left = exact_dedup.drop_exact_duplicates(docs(*ODD), cells)
    assert left.columns == docs(*ODD).columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 7]


def test_exact_duplicates_keep_the_row_of_a_null_text(docs):
    left = exact_dedup.drop_exact_duplicates(docs((1, ""), (2, ""), (9, None)))
    assert [tuple(r) for r in left.collect()] == [(9, None, "en", "s", "extra")]


def test_operators_take_an_empty_table(docs):
    nothing = docs((1, "x")).where("false")
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


@pytest.mark.parametrize("per_task", [0, 30, 500_000])
def test_components_whatever_one_task_connects(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1000, 1020)] + [(7, 7)]
    links += [(rng.randrange(60), rng.randrange(60)) for _ in range(30)] * 2
    lowest = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in lowest:
        for a, b in links:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(lowest.items())


def test_near_duplicates_link_at_the_similarity(docs):
    words = [f"w{i}" for i in range(200)]
    edited = words[:100] + ["new"] + words[101:]          # 191 of 201 runs in common
    far = [w if i % 12 else "x" for i, w in enumerate(words)]
    texts = [(10, " ".join(words)), (11, " ".join(edited)), (12, " ".join(far)), (13, "\n".join(words)),
             (14, None), (15, " "), (16, "a b"), (16, "a b"), (None, "a b")]
    got = {(r.doc_id, r.class_id, r.class_size, r.kept) for r in near_dedup.near_duplicates(docs(*texts)).collect()}
    assert got == {(10, 10, 3, True), (11, 10, 3, False), (13, 10, 3, False), (12, 12, 1, True),
                   (14, 14, 2, True), (15, 14, 2, False), (16, 16, 3, True), (None, 16, 3, False)}
    left = near_dedup.drop_near_duplicates(docs(*texts))
    assert sorted(r.doc_id for r in left.collect()) == [10, 12, 14, 16, 16]


def test_near_duplicates_find_links_beside_the_centre_of_a_bucket(docs):
    """B is like M, which has many near copies, and C is like B, but not like M."""
    rng = random.Random(3)

    def changed(text, places):
        return [f"n{rng.randrange(10**9)}" if i in places else w for i, w in enumerate(text)]

    texts, expected = [], {}
    for group in range(30):
        m = [f"g{group}w{i}" for i in range(400)]
        b = changed(m, [300])
        c = changed(b, range(36, 74))
        near = [changed(m, [rng.randrange(100, 290)]) for _ in range(17)]
        for text in (b, c, m, *near):
            expected[len(texts)] = group * 20
            texts.append((len(texts), " ".join(text)))
    b, c, m = ({tuple(text.split()[i:i + 5]) for i in range(396)} for _, text in texts[:3])
    assert len(b & c) / len(b | c) > 0.8 > len(c & m) / len(c | m)
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs(*texts)).collect()}
    assert got == expected


def test_near_duplicate_classes_equal_all_pairs(docs):
    """Many edited copies of few texts, so that about half of a bucket's pairs are just not similar."""
    rng = random.Random(9)
    texts = []
    for group in range(4):
        base = [f"g{group}w{i}" for i in range(300)]
        texts += [" ".join("x%d" % rng.randrange(10**9) if rng.random() < share else w for w in base)
                  for share in rng.choices([0.002, 0.01, 0.02, 0.03], k=60)]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if expected[i] != expected[j] and len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if name == high else name for name in expected]
    assert 8 < len(set(expected)) < 200
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs(*enumerate(texts))).collect()}
    assert got == dict(enumerate(expected))


def test_sketches_differ_in_no_more_bits_than_sets_in_elements():
    rng = np.random.default_rng(2)
    for size in (3, 200, 5000):
        one, two = (np.unique(rng.integers(0, 2 * size, size)).astype(np.uint64) for _ in range(2))
        a, b = near_dedup.sketches(np.append(one, two), np.array([0, len(one), len(one) + len(two)]))
        assert 0 < np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(one, two))


def test_dart_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 1 << 44, 50).astype(np.uint64)
    one = rng.random(50) * 3
    two = one * rng.choice([0.3, 1, 2], 50)
    signatures = near_dedup.dart_signatures(np.tile(elements, 2), np.append(one, two), np.array([0, 50, 100]), 4000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.04


@pytest.mark.parametrize("size", [500, 1_000_000])
def test_repeated_passages_equal_brute_force(docs, size):
    texts = made_up_texts() + [(100, None), (101, "a " * 40), (102, "a " * 41)]
    expected, seen = {}, set()
    for doc_id, text in texts:
        words = (text or "").split()
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(13)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = (len(words), len(gone), sha256(kept.encode()).hexdigest(), kept)
    rows = repeated_passages.remove_repeated_passages(docs(*texts), size).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


@pytest.mark.parametrize("size", [500, 1_000_000])
def test_repeated_bytes_equal_brute_force(docs, size):
    texts = made_up_texts(8) + [(100, None), (101, "a" * 90), (102, "a" * 91)]
    expected, seen = {}, set()
    for doc_id, text in texts:
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest(), kept)
    rows = repeated_bytes.remove_repeated_bytes(docs(*texts), size).collect()
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in rows} == expected


def test_long_texts_share_a_slice_and_are_worked_on_in_parts(docs):
    rng = random.Random(4)
    texts = [rng.randbytes(100_000).hex() for _ in range(16)]  # made up for the test
    table = docs(*enumerate(texts + [texts[0], "x" + texts[15][100:]])).coalesce(1)
    # Each slice sends a row to each bucket, so few slices are needed.
    assert slices.slice_documents(table, repeated_bytes.SLICE_BYTES).count() == 1
    removed = {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_bytes(table).collect()}
    assert removed == dict.fromkeys(range(16), 0) | {16: 200_000, 17: 199_900}
