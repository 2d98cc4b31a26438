"""The repair of conversations against plain search and brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from cirrus.llm.conversation_repair import cheapest_repair, conversation_digests, repair_conversations

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def plain_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cheapest edits by trying all audits with at most four insertions between rows."""
    best = (10 ** 9, "")
    for choice in product("KRD", repeat=len(initials)):
        if any(fault in "bd" and edit != "D" for fault, edit in zip(faults, choice)):
            continue
        spent = sum(COSTS[e] + 3 * (f == "t" and e != "D") for e, f in zip(choice, faults))
        if spent > best[0]:
            continue
        for inserts in product(range(3), repeat=len(initials) + 1):
            cost = spent + 3 * sum(inserts)
            if cost > best[0]:
                continue
            audit = "".join("I" * n + e for n, e in zip(inserts, [*choice, ""]))
            if (cost, audit) < best and fits(initials, audit):
                best = cost, audit
    return best


def fits(initials: str, audit: str) -> bool:
    """Whether some roles for the changed and new turns give a whole conversation."""
    row, pattern = 0, ""
    for edit in audit:
        pattern += {"K": initials[row:row + 1] if edit == "K" else "", "D": "", "R": "?", "I": "?"}[edit]
        row += edit != "I"
    whole = ["", *[s + "ua" * n for n in range(1, len(pattern) + 1) for s in ("", "s")]]
    return any(len(w) == len(pattern) and all(p == c or p == "?" and c != "s" for p, c in zip(pattern, w)) for w in whole)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4])
def test_cheapest_repair_equals_all_edits(size):
    rng = random.Random(size)
    for _ in range(60 if size > 2 else 20):
        initials = "".join(rng.choices("suua-", k=size))
        faults = "".join(rng.choices("---btd", k=size))
        assert cheapest_repair(initials, faults) == plain_repair(initials, faults), (initials, faults)


def test_long_conversations_stay_cheap():
    assert cheapest_repair("ua" * 50_000, "-" * 100_000) == (0, "K" * 100_000)
    cost, audit = cheapest_repair("u" * 9_999, "-" * 9_999)
    assert cost == 3 * 5_000 and len(audit) - audit.count("I") == 9_999


def plain_report(rows: list[tuple]) -> tuple:
    """The same report from a conversation's rows in plain Python."""
    texts = [(role or " ", " " if text is None else text) for _, role, text in rows]
    faults, seen = "", set()
    for role, text in texts:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults += "b" if not last else "d" if (role, text) in seen else "-" if last[0] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(role[0] if role[0] in "sua" else "-" for role, _ in texts)
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_repair(initials, faults)
    out, row = [], 0
    for edit in audit:
        role, text = texts[row] if edit != "I" else ("", "")
        if edit != "D":
            if edit != "K":
                role = "assistant" if out and out[-1][0] == "u" else "user"
            out.append(f"{role}:{text}")
        row += edit != "I"
    return gaps, *map(faults.count, "bdt"), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


def test_repair_of_made_up_conversations(spark):
    """All turns are made up for the test; faults and odd values are deliberate."""
    rng = random.Random(7)
    table = {}
    for conv in [None, *range(60)]:
        turns = sorted(rng.sample(range(20), rng.randrange(1, 12)))
        rows = [(turn, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                 rng.choice(["Yes.", "No!", "and then", "", " \t\n", None, f"It is {rng.random()}. ", "Why?\r\n"])) for turn in turns]
        if conv and conv % 3 == 0:
            rows[0] = (None, *rows[0][1:])
        if conv and conv % 4 == 0:
            rows.insert(1, rows[0])
        table[conv] = rows
    table[99] = [(i, "user" if i % 2 == 0 else "assistant", f"{i} " + "long " * 2000 + ".") for i in range(1200)]
    flat = [(conv, *row, "extra") for conv, rows in table.items() for row in rows]
    rng.shuffle(flat)
    turns = spark.createDataFrame(flat, "conv_id long, turn int, role string, text string, said string")
    report, repaired = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, sha256(b"").hexdigest())) for r in report.collect()}
    assert got == {conv: plain_report(rows) for conv, rows in table.items()}


def test_repair_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    report, repaired = repair_conversations(turns)
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
