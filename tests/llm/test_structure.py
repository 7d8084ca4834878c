"""Structure repair against a search over all edits, on conversations that are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from fleetlens.llm.structure import repair_structure

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and digest of the first cheapest edits, by exhaustive search in order of cost and audit."""
    seen, faults = set(), []
    for turn in turns:
        spoken = turn[1].rstrip(" \t\n\v\f\r")
        faults.append("gone" if not spoken or turn in seen else "cut" if spoken[-1] not in ".!?" else "")
        seen.add(turn)
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(todo)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        options = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(todo, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] != "gone":
                extra = 3 * (faults[i] == "cut")
                options += [(extra, "K", i + 1, role, text), (3 + extra, "R", i + 1, "user", text), (3 + extra, "R", i + 1, "assistant", text)]
        for more, edit, j, role, text in options:
            if (last, role[:1]) in NEXT:
                heapq.heappush(todo, (cost + more, audit + edit, j, role[0], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("segment", [3, 2048])
def test_equals_an_exhaustive_search(spark, segment):
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "", " \n", f"so {i}", f"{i}?"]))
                         for i in range(rng.randrange(1, 14))] for c in range(150)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    found = {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in repair_structure(spark.createDataFrame(rows, SCHEMA), segment=segment).collect()}
    assert found == {c: cheapest(turns) for c, turns in conversations.items()}


def test_counts_by_hand(spark):
    rows = [(1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Well"), (1, 7, "assistant", " "), (None, None, None, None), (2**60 + 1, 0, "user", "Ok.")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as conv", "1 as part", "2 as n")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:8] for r in repair_structure(frame, ids).collect()}
    assert found == {1: (3, 1, 1, 1, 2, 11, "KDKD"), None: (0, 1, 0, 0, 0, 4, "D"), 2**60 + 1: (0, 0, 0, 0, 0, 3, "KI"), 9: (0, 0, 0, 0, 0, 0, "")}


def test_many_equal_rows_and_no_rows(spark):
    turns = spark.range(5000).selectExpr("1L as conv_id", "3L as turn", "'user' as role", "'Hi.' as text")
    row = repair_structure(turns).collect()[0]
    assert (row["duplicate"], row["illegal"], row["cost"]) == (4999, 4999, 4 * 4999 + 3)
    assert row["audit"] == "K" + "D" * 4999 + "I"
    assert repair_structure(turns.where("false")).collect() == []
