"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of turn.

A sound conversation may open with one system turn; after it, user and assistant take turns, and the
assistant has the last word. The repair finds the cheapest edits that turn a conversation into a sound
one. Its turns are aligned to the string of roles they should have, as in Wagner and Fischer's edit
distance, for every length that string may have. As all these strings end alike, one table holds the
alignments to all lengths; a first, plain repair tells how far from the diagonal a cheaper one can lie
(Ukkonen's band), and nothing else is computed. The audits of equally cheap repairs are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.tables import SPACES

#: Costs of the edits, and what a turn costs that is kept although its text was cut off.
DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1
#: Conversations with more turns are repaired without the table, which would outgrow a task's memory.
TABLE_TURNS = 2_000
FAR = 1 << 40
ALLOWED_PAIRS = {"su", "ua", "au"}
NEXT_ROLE = {"u": "user", "a": "assistant"}
LAST_SIGN = re.compile(r"[.!?][ \t-\r]*\Z").search

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired array<struct<role:string,text:string>>"
)
#: A turn as the alignment sees it: the initial of its role ("" if it has to go) and its extra cost.
Turn = tuple[str, int]


def _plain_cost(turns: tuple[Turn, ...]) -> int:
    """What it costs to rename every turn that is out of turn: a bound for the cheapest repair."""
    cost, expected = 0, "u"
    for role, extra in turns:
        if not role:
            cost += DELETE
            continue
        cost += extra + RENAME * (role != expected)
        expected = "a" if expected == "u" else "u"
    return cost + INSERT * (expected == "a")


def _align_to_lengths(turns: tuple[Turn, ...]) -> tuple[int, str]:
    n, bound = len(turns), _plain_cost(turns)
    below, above = bound // DELETE + 1, bound // INSERT + 1
    # costs[i, d]: turns i.. against the last r roles of "..uaua", where r = n - i + d - below
    shift = np.arange(below + above + 1) - below
    steps = INSERT * np.arange(len(shift))
    costs = np.full((n + 1, len(shift) + 1), FAR)
    for i in range(n, -1, -1):
        left = n - i + shift
        if i == n:
            row = np.where(left == 0, 0, FAR)
        else:
            role, extra = turns[i]
            row = costs[i + 1, 1:] + DELETE
            if role:
                wrong = np.where(left % 2 == 0, role != "u", role != "a")
                match = costs[i + 1, :-1] + extra + RENAME * wrong
                row = np.minimum(row, np.where(left > 0, match, FAR))
            row[left < 0] = FAR
        costs[i, :-1] = np.minimum.accumulate(row - steps) + steps

    def audit(i: int, d: int) -> str:
        """The first of the cheapest audits in the order of their letters."""
        edits = []
        while i < n or d > below:
            cost = costs[i, d]
            if i < n and costs[i + 1, d + 1] + DELETE == cost:
                edits.append("D")
                i, d = i + 1, d + 1
            elif d and costs[i, d - 1] + INSERT == cost:
                edits.append("I")
                d -= 1
            else:
                edits.append("K" if turns[i][0] == "ua"[(n - i + d - below) % 2] else "R")
                i += 1
        return "".join(edits)

    ways = [(costs[0, d], "", 0, d) for d in range(len(shift)) if n + shift[d] in range(0, 2 * n + 3, 2)]
    for i, (role, extra) in enumerate(turns):
        if role == "s" and DELETE * i <= bound:
            rest = n - i - 1 + shift
            ways += [
                (DELETE * i + extra + costs[i + 1, d], "D" * i + "K", i + 1, d)
                for d in np.flatnonzero((rest >= 2) & (rest % 2 == 0))
            ]
    cost = min(way[0] for way in ways)
    return int(cost), min(start + audit(i, d) for total, start, i, d in ways if total == cost)


# Phases of a sound conversation: before its first turn, after a system turn, after an assistant, after
# a user. It may end in the first and the third of them.
START, SYSTEM, ASSISTANT, USER = range(4)


def _following(phase: int) -> int:
    return ASSISTANT if phase == USER else USER


def _align_by_phase(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """The same repair with one cost per turn and phase, whatever the length of the result."""
    costs = [[0, 2 * INSERT, 0, INSERT]]
    for role, extra in reversed(turns):
        after = costs[-1]
        now = [cost + DELETE for cost in after]
        if role:
            for phase in range(4):
                wrong = role != ("a" if phase == USER else "u")
                now[phase] = min(now[phase], after[_following(phase)] + extra + RENAME * wrong)
        if role == "s":
            now[START] = min(now[START], after[SYSTEM] + extra)
        for phase in (USER, ASSISTANT, USER, START, SYSTEM):
            now[phase] = min(now[phase], now[_following(phase)] + INSERT)
        costs.append(now)
    costs.reverse()

    edits, i, phase = [], 0, START
    while i < len(turns) or phase in (SYSTEM, USER):
        cost, following = costs[i][phase], _following(phase)
        if i < len(turns) and costs[i + 1][phase] + DELETE == cost:
            edits.append("D")
            i += 1
            continue
        if costs[i][following] + INSERT == cost:
            edits.append("I")
            phase = following
            continue
        role, extra = turns[i]
        i += 1
        if role == "s" and phase == START and costs[i][SYSTEM] + extra == cost:
            edits.append("K")
            phase = SYSTEM
        else:
            edits.append("K" if role == ("a" if phase == USER else "u") else "R")
            phase = following
    return costs[0][START], "".join(edits)


@lru_cache(maxsize=50_000)
def cheapest_repair(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of several, the audit that comes first in ASCII order.

    The audit has a letter for each edit: K keeps a turn, R renames its role to user or assistant, D
    deletes it and I inserts an empty turn of a user or an assistant.
    """
    return (_align_to_lengths if len(turns) <= TABLE_TURNS else _align_by_phase)(turns)


def apply_audit(turns: list[tuple], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns that the edits of ``audit`` leave."""
    rest, repaired, expected = iter(turns), [], "u"
    for edit in audit:
        turn = next(rest) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        role = turn[1] if edit == "K" else NEXT_ROLE[expected]
        repaired.append((role, turn[2]))
        expected = "a" if role[0] == "u" else "u"
    return repaired


def examine(turns: list[tuple]) -> tuple:
    """The columns of ``REPORT`` for the turns (number, role, text) of one conversation in order."""
    counts, seen, symbols = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        fault = None
        if not text.strip(SPACES):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not LAST_SIGN(text):
            fault = "truncated"
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        gone = fault in ("blank", "duplicate")
        symbols.append(("", 0) if gone else (role[:1] or " ", CUT_OFF * (fault == "truncated")))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ALLOWED_PAIRS for a, b in zip(initials, initials[1:]))
    numbers = {turn[0] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_repair(tuple(symbols))
    return gaps, *counts.values(), illegal, cost, audit, apply_audit(turns, audit)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation in ``turns`` (conv_id, turn, role, text) and repair it.

    Returns one row per conv_id with

    * gaps: turn numbers missing between the first and the last one;
    * blank, duplicate, truncated: turns with this as their first fault. They hold no visible
      character, repeat role and text of an earlier turn, or do not end with ``.``, ``!`` or ``?``;
    * illegal: neighbours whose roles may not follow each other;
    * cost, audit: the cheapest repair (see ``cheapest_repair``). Blank and duplicate turns must go;
    * repaired: role and text of the turns after it.

    Turns are taken by number, nulls first, and equal numbers by role and text. Null roles and texts
    count as one space, null ids are one conversation, other columns play no part, and an empty table
    gives an empty result. A repaired conversation is one value, so it must fit into a task's memory.
    """
    blank = F.lit(" ")
    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = batch["turns"].flatten(), np.cumsum(batch["turns"].value_lengths())
            every = list(zip(*(flat.field(i).to_pylist() for i in range(3))))
            reports = [examine(every[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            *numbers, audits, repaired = zip(*reports) if reports else [[]] * 8
            columns = [pa.array(c, pa.int64()) for c in numbers] + [pa.array(audits, pa.string())]
            sizes = np.cumsum([0, *map(len, repaired)])
            roles, texts = zip(*(t for r in repaired for t in r)) if sizes[-1] else ((), ())
            values = pa.StructArray.from_arrays(
                [pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["role", "text"]
            )
            columns.append(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values))
            names = ["conv_id", *(field.split()[0] for field in REPORT.split(", ")[:7]), "repaired"]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names)

    return whole.mapInArrow(run, schema)
