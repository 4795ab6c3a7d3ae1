"""Conversation repair against a plain search, one conversation at a time. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from cairn.llm import conversation_repair as cr

SPACES = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, place string, symbols int"


def repair_one(rows):
    """Every field of the report for ``(turn, role, text)`` rows, and the repaired turns."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    def after(state, role):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[state].count(role[:1]) and role[:1]

    @cache
    def best(at, state, inserted=0):
        ways = [(0, "", ())] if at == len(rows) and state in ("", "a") else []

        def add(cost, edit, turn, rest):
            if rest:
                ways.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))

        for role in ("user", "assistant"):
            if after(state, role):
                if inserted < 3:
                    add(3, "I", (role, ""), best(at, role[0], inserted + 1))
                if at < len(rows) and faults[at] in ("", "truncated"):
                    add(6 if faults[at] else 3, "R", (role, rows[at][2]), best(at + 1, role[0]))
        if at < len(rows):
            add(4, "D", None, best(at + 1, state))
            if faults[at] in ("", "truncated") and rows[at][1] and after(state, rows[at][1]):
                add(3 if faults[at] else 0, "K", rows[at][1:], best(at + 1, rows[at][1][0]))
        return min(ways, default=None)

    cost, audit, turns = best(0, "")
    numbers = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit}, list(turns)


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "  ", "", None, "Ends well. \n", "é?", *map("Turn {}.".format, range(20))]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x", 1)
            for conv in [None, *range(150)] for _ in range(rng.randint(1, 9))]
    rows += rows[:20]
    repair = cr.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))
    repaired = defaultdict(list)
    for row in repair.turns.orderBy("conv_id", "number").collect():
        assert row["number"] == len(repaired[row["conv_id"]])
        repaired[row["conv_id"]].append((row["role"], row["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in cr.transcript_digests(repair.turns).collect()}
    report = repair.report.collect()
    assert len(report) == len({r[0] for r in rows}) == 151
    for found in report:
        conv = found["conv_id"]
        want, turns = repair_one([r[1:4] for r in rows if r[0] == conv])
        assert {k: found[k] for k in want} == want
        assert repaired[conv] == turns
        if turns:
            assert digests[conv] == hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def test_a_long_conversation_is_cut_and_joined(spark):
    turns = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    repair = cr.repair_conversations(turns.where("turn != 9999"))
    report = repair.report.first()
    assert (report["gaps"], report["illegal"], report["cost"]) == (1, 1, 3)
    assert report["audit"].count("I") == 1 and len(report["audit"]) == 20_000
    assert repair.turns.count() == 20_000


def test_rules_share_their_halves():
    rules = cr.learn_rules(["ABAB", "ABABC"])
    assert rules[0][0] == "AB" and rules[1][0] == rules[0][1] * 2
    matrices = cr.rule_matrices([(p.translate({65: "B", 66: "C", 67: "D"}), n) for p, n in rules[:1]])
    assert len(matrices) == 17


def test_no_conversations(spark):
    repair = cr.repair_conversations(spark.createDataFrame([], TURNS))
    assert repair.report.collect() == repair.turns.collect() == []


@pytest.mark.parametrize("sequence", ["A", "ABCD", "MNOP", "BFCGA" * 3])
def test_any_grouping_gives_the_same_repair(sequence):
    whole = cr.INSERTIONS
    for symbol in sequence:
        whole = cr.times(whole, cr.turn_matrix(symbol))
    middle = len(sequence) // 2
    halves = [cr.INSERTIONS, cr.INSERTIONS]
    for half, part in enumerate((sequence[:middle], sequence[middle:])):
        for symbol in part:
            halves[half] = cr.times(halves[half], cr.turn_matrix(symbol))
    joined = cr.times(*halves)
    assert {k: (w.cost, cr.spell(w.rope)) for k, w in whole.items()} == {
        k: (w.cost, cr.spell(w.rope)) for k, w in joined.items()}
