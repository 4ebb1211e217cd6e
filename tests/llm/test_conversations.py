"""Conversation repair against all possible edits. All turns here are made up for the tests."""

import itertools
import random

import pytest

from tagtrail.llm import conversations
from tagtrail.llm.conversations import apply_audit, cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def every_repair(turns, longest):
    """Cost and audit of all edits that give a sound conversation of at most ``longest`` turns."""
    targets = [""] + [s + "ua" * k for k in range(1, longest // 2 + 1) for s in ("", "s")]

    def edits(i, target):
        if i == len(turns) and not target:
            yield 0, ""
        if i < len(turns):
            role, extra = turns[i]
            yield from ((cost + 3, "D" + rest) for cost, rest in edits(i + 1, target))
            if role and target:
                if role == target[0]:
                    yield from ((cost + extra, "K" + rest) for cost, rest in edits(i + 1, target[1:]))
                if target[0] != "s":
                    yield from ((cost + extra + 2, "R" + rest) for cost, rest in edits(i + 1, target[1:]))
        if target and target[0] != "s":
            yield from ((cost + 2, "I" + rest) for cost, rest in edits(i, target[1:]))

    return min(found for target in targets for found in edits(0, target))


def test_no_edits_are_cheaper():
    kinds = [("u", 0), ("a", 0), ("s", 0), ("", 0), ("t", 1), ("u", 1)]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            want = every_repair(turns, 2 * n + 1)
            assert cheapest_repair(turns) == want, turns
            assert conversations._align_by_phase(turns) == want, turns


def test_long_conversations_are_repaired_alike():
    rnd = random.Random(2)
    for n in (5, 9, 40, 300):
        for _ in range(60 if n < 100 else 5):
            turns = [("ua"[i % 2], 0) for i in range(n)]
            for i in rnd.choices(range(n), k=n // 3):
                turns[i] = rnd.choice([("u", 0), ("s", 0), ("", 0), ("s", 1), ("a", 1), (" ", 0)])
            turns = tuple(turns)
            assert conversations._align_to_lengths(turns) == conversations._align_by_phase(turns)


def test_faults_are_counted_and_repaired(spark):
    talk = [
        (1, 5, "assistant", "Fine. ", None),
        (1, 2, "system", "Be kind.", None),
        (1, 3, "user", "How are you", None),
        (1, 3, "user", "How are you", None),
        (1, 9, "user", " \n", None),
        (2, None, None, None, "x"),
        (None, 1, "user", "Alone?", None),
        (3, 1, "tool", "42.", None),
        (3, 2, "assistant", "It is 42!", None),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(talk, SCHEMA)).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 1, 1, 1, 1)
    assert (first.cost, first.audit) == (7, "KKDKD")
    assert [tuple(t) for t in first.repaired] == [
        ("system", "Be kind."), ("user", "How are you"), ("assistant", "Fine. ")
    ]
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert (got[None].cost, got[None].audit) == (2, "KI")
    assert [tuple(t) for t in got[None].repaired] == [("user", "Alone?"), ("assistant", "")]
    assert (got[3].cost, got[3].audit, got[3].illegal) == (2, "RK", 1)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [20_001])
def test_very_long_conversation(spark, n):
    turns = spark.range(n).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    (row,) = repair_conversations(turns).collect()
    assert (row.cost, row.audit) == (2, "K" * n + "I")
    assert len(apply_audit([(None, "user", "x")] * n, row.audit)) == n + 1 == len(row.repaired)
