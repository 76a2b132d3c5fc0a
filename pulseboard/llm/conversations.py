"""Repair conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each turn is kept, given another role or deleted, and
turns without text may be inserted; the cheapest way wins.

The cost of finishing a conversation from each state of that rule is a vector. Less
its smallest entry, it is one of few vectors, so a table made once tells for every
vector and every block of turns what vector stands before the block and what the block
adds (the method of the Four Russians). A conversation is read backward by one lookup
a block. Only then is each block expanded, from the vector after it, to choose among
equally cheap edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a turn that breaks off costs TRUNCATED more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns in a block.
BLOCK = 4
#: State after a turn of a role: start, after system, after user, after a whole pair.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a new or changed turn gets in each state.
DUE = ("u", "u", "a", "u")
FULL = {"u": "user", "a": "assistant"}
#: What a turn can be: role initial and whether it breaks off; the last is one that must go.
SIGNS = [(role, broken) for role in ("s", "u", "a", "") for broken in (False, True)] + [("", None)]
MUST_GO = len(SIGNS) - 1
WHITE = " \t\n\v\f\r"


def _inserted(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may also be inserted first."""
    for _ in range(2):
        costs = [min(costs[q], INSERT + costs[STEPS[q][DUE[q]]]) for q in range(4)]
    return tuple(costs)


def _edits(sign: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Initial, cost to the end and next state of each edit of a turn, initials ascending."""
    role, broken = SIGNS[sign]
    yield "D", DELETE + after[state], state
    if sign != MUST_GO:
        more = TRUNCATED * broken
        if role in STEPS[state]:
            yield "K", more + after[STEPS[state][role]], STEPS[state][role]
        due = STEPS[state][DUE[state]]
        yield "R", REROLE + more + after[due], due


def _before(sign: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn, from those after it."""
    return _inserted([min(cost for _, cost, _ in _edits(sign, q, after)) for q in range(4)])


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, list[list[int]], list[list[int]]]:
    """All vectors, and by vector and block, then by vector and turn: the vector before it and the cost it adds."""
    vectors = [_inserted([0, 1 << 20, 1 << 20, 0])]
    number, into, added = {vectors[0]: 0}, [], []
    for vector in vectors:  # grows while it is read
        row, costs = [], []
        for sign in range(len(SIGNS)):
            found = _before(sign, vector)
            low = min(found)
            found = tuple(c - low for c in found)
            if found not in number:
                number[found] = len(vectors)
                vectors.append(found)
            row.append(number[found])
            costs.append(low)
        into.append(row)
        added.append(costs)
    one, cost = np.array(into), np.array(added)
    block, total = one, cost
    for _ in range(BLOCK - 1):  # one more turn before those of the block
        total = (total[:, None, :] + cost[block].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block = one[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, block, total, into, added


def cheapest_edits(signs: list[int]) -> tuple[int, str]:
    """The least cost and the initials of the edits: Delete, Insert, Keep, Rerole.

    Of equally cheap ways, the one whose initials come first in ASCII order.
    """
    vectors, blocks, totals, single, single_cost = block_tables()
    whole = len(signs) % BLOCK
    now = cost = 0
    ends = []
    for end in range(len(signs), whole, -BLOCK):
        ends.append((end - BLOCK, now))
        code = 0
        for sign in signs[end - BLOCK:end]:
            code = code * len(SIGNS) + sign
        now, cost = int(blocks[now, code]), cost + int(totals[now, code])
    if whole:
        ends.append((0, now))
        for sign in reversed(signs[:whole]):
            now, cost = single[now][sign], cost + single_cost[now][sign]
    cost += vectors[now][0]
    out, state = [], 0
    for begin, after in reversed(ends):
        inside = [after]
        part = signs[begin:begin + BLOCK] if begin or not whole else signs[:whole]
        for sign in reversed(part):
            inside.append(single[inside[-1]][sign])
        inside.reverse()
        for place, sign in enumerate(part):
            low = single_cost[inside[place + 1]][sign]
            while True:
                here = vectors[inside[place]][state] + low
                choices = {name: (total, to) for name, total, to in _edits(sign, state, vectors[inside[place + 1]])}
                due = STEPS[state][DUE[state]]
                choices["I"] = (INSERT + vectors[inside[place]][due] + low, due)
                name = min(n for n, (total, _) in choices.items() if total == here)
                out.append(name)
                state = choices[name][1]
                if name != "I":
                    break
    while state in (1, 2):
        out.append("I")
        state = STEPS[state][DUE[state]]
    return cost, "".join(out)


def repair_turns(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, whose turns
    (number, role, text) are in order."""
    blank = duplicate = truncated = illegal = 0
    seen, signs, before = set(), [], None
    for _, role, text in turns:
        said = text.rstrip(WHITE)
        initial = role[:1]
        sign = SIGNS.index((initial if initial in ("s", "u", "a") else "", False))
        if not said:
            blank, sign = blank + 1, MUST_GO
        elif (role, text) in seen:
            duplicate, sign = duplicate + 1, MUST_GO
        elif said[-1] not in ".!?":
            truncated, sign = truncated + 1, sign + 1
        seen.add((role, text))
        signs.append(sign)
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
    cost, audit = cheapest_edits(signs)
    repaired, state, rest = [], 0, iter(turns)
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, "", "")
        if edit != "D":
            role = role if edit == "K" else FULL[DUE[state]]
            state = STEPS[state][role[0]]
            repaired.append({"role": role, "text": text})
    numbers = {n for n, _, _ in turns if n is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": blank, "duplicate": duplicate,
            "truncated": truncated, "illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired}


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
REPORT_ARROW = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                          ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
#: Conversations in one batch of results.
LOT = 500


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a task, whose rows follow each other in order."""
    now, turns, done = None, [], []
    for batch in batches:
        for conv, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if turns and conv != now:
                done.append({"conv_id": now, **repair_turns(turns)})
                turns = []
                if len(done) == LOT:
                    yield pa.RecordBatch.from_pylist(done, REPORT_ARROW)
                    done = []
            now = conv
            turns.append(tuple(turn))
    if turns:
        done.append({"conv_id": now, **repair_turns(turns)})
    if done:
        yield pa.RecordBatch.from_pylist(done, REPORT_ARROW)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text).

    gaps: numbers missing between the first and last turn. blank, duplicate (role and
    text stood earlier) and truncated (ends without . ! or ?): turns by their first
    fault; blank and duplicate ones must be deleted. illegal: neighbouring turns whose
    roles may not follow each other. cost and audit: the cheapest edits (see
    `cheapest_edits`). repaired: the turns after them.

    Turns are taken by number, those without one first, equal numbers by role and text.
    A NULL role or text counts as one space. An empty table gives an empty result; other
    columns are ignored. A task holds one conversation at a time, since its row of the
    result holds the whole conversation too.
    """
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
                        F.coalesce(turns["role"], F.lit(" ")).alias("role"), F.coalesce(turns["text"], F.lit(" ")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, REPORT))
