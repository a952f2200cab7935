"""Conversation repair against a search over all repairs, on made-up chat turns."""

from __future__ import annotations

import heapq
import random
from hashlib import md5, sha256

import pytest

from shiftwise.llm import conversation_repair as cr

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


def cheapest(rows: list[tuple]) -> tuple:
    """Duplicates, unfinished rows, cost, edits and repaired turns, by trying the cheapest edits first."""
    seen, states = set(), []
    for _, role, text in rows:
        states.append("blank" if not text.strip() else "again" if (role, text) in seen else "whole" if text.strip()[-1] in ".!?" else "cut")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return states.count("again"), states.count("cut"), cost, edits, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, edits + "I", at, due[0], (*out, (due, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, out))
            if states[at] in ("whole", "cut"):
                own = cost + (states[at] == "cut")
                heapq.heappush(queue, (own + 2, edits + "R", at + 1, due[0], (*out, (due, text))))
                if (last, role[:1]) in FOLLOWS:
                    heapq.heappush(queue, (own, edits + "K", at + 1, role[:1], (*out, (role, text))))


@pytest.mark.parametrize("segment", [2, 4096])
def test_repairs_match_a_search(spark, monkeypatch, segment):
    monkeypatch.setattr(cr, "SEGMENT_ROWS", segment)
    draw = random.Random(segment)
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             draw.choice(["Yes.", "No!", "So", "", None, "Why?\n", *map("Text {}.".format, range(20))]), "clash")
            for c in range(60) for _ in range(c % 12 + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    found = cr.audits(table)
    got = {r.conv_id: r for r in found.collect()}
    turns: dict[int, list] = {}
    for r in cr.repaired_turns(table, found).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in cr.turn_digests(cr.repaired_turns(table, found)).collect()}
    for c in range(60):
        own = sorted(((t, " " if r is None else r, " " if x is None else x) for i, t, r, x, _ in rows if i == c),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).hexdigest()))
        again, cut, cost, edits, out = cheapest(own)
        assert (got[c].duplicate, got[c].truncated, got[c].cost, got[c].audit) == (again, cut, cost, edits)
        assert turns.get(c, []) == out
        assert not out or digests[c] == sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        numbers = {t for t, _, _ in own if t is not None}
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_equal_hashes_are_no_proof_of_equal_edits():
    start = cr.Edits(None, "")
    a, b = cr.Edits(start, "K"), cr.Edits(start, "R")
    b.hash = a.hash  # a made-up collision
    assert not cr.same(a, b) and cr.precedes(a, b) and not cr.precedes(b, a)


def test_no_conversations_need_no_repair(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.audits(none).count() == cr.repaired_turns(none, cr.audits(none)).count() == 0
