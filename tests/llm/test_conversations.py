"""Repairing conversations, against a search over all edits."""

import heapq
import random

from pulseboard.llm import conversations as c


def search(signs):
    """The cheapest edits by trying them all, cheapest first."""
    open_ways, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(open_ways)
        if at == len(signs) and state in (0, 3):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        due = c.STEPS[state]["a" if state == 2 else "u"]
        heapq.heappush(open_ways, (cost + 3, edits + "I", at, due))
        if at < len(signs):
            role, broken = c.SIGNS[signs[at]]
            heapq.heappush(open_ways, (cost + 4, edits + "D", at + 1, state))
            if signs[at] != c.MUST_GO:
                heapq.heappush(open_ways, (cost + 3 + 3 * broken, edits + "R", at + 1, due))
                if role in c.STEPS[state]:
                    heapq.heappush(open_ways, (cost + 3 * broken, edits + "K", at + 1, c.STEPS[state][role]))


def test_cheapest_edits():
    pick = random.Random(5)
    for length in list(range(14)) * 200:
        signs = [pick.randrange(len(c.SIGNS)) for _ in range(length)]
        assert c.cheapest_edits(signs) == search(signs)


def test_repair(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
             (2, 5, "assistant", "So."), (2, 5, "assistant", "So."), (2, None, "user", " \t"), (2, 6, None, "What"),
             (3, None, None, None)]
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, cost int")
    found = {r["conv_id"]: r for r in c.repair_conversations(rows).collect()}
    assert [tuple(found[1])[1:8]] == [(1, 0, 0, 0, 0, 0, "KKK")]
    assert [(t["role"], t["text"]) for t in found[1]["repaired"]] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    # Equal turn numbers are taken by role and text; the NULL role is neither user nor assistant.
    assert tuple(found[2])[1:8] == (0, 1, 1, 1, 2, *search([8, 4, 8, 7]))
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 4, "D") and found[3]["repaired"] == []
    assert c.repair_conversations(rows.where("false")).count() == 0
