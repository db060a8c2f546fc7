"""Conversation repair against a search over all edits, on turns made up for the tests."""

import heapq
import random
import re

from moodscope.llm.turn_repair import SYMBOLS, cheapest_edits, repair_conversations


def searched(kinds):
    """Cheapest edits, then the first in ASCII order, by trying them all in order of cost."""
    best, waiting = None, [(0, "", 0, "")]
    while waiting and (best is None or waiting[0][0] <= best[0]):
        cost, edits, place, roles = heapq.heappop(waiting)
        if place == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        ways = [(5, "I", 0, role) for role in "ua"]
        if place < len(kinds):
            ways.append((2, "D", 1, ""))
            if kinds[place]:
                initial, cut_off = divmod(kinds[place] - 1, 2)
                ways.append((5 * cut_off, "K", 1, "?sua"[initial]))
                ways += [(1 + 5 * cut_off, "R", 1, role) for role in "ua"]
        for more, edit, step, role in ways:
            heapq.heappush(waiting, (cost + more, edits + edit, place + step, roles + role))
    return best


def test_edits_are_the_cheapest_and_first():
    random.seed(3)
    for size in (0, 1, 2, 3, 4, 5):
        for _ in range(40):
            kinds = [random.randrange(SYMBOLS) for _ in range(size)]
            assert cheapest_edits(kinds) == searched(kinds)


def test_long_conversations_cost_what_their_turns_cost():
    # user, assistant, ... with every tenth pair blank
    kinds = [0 if i % 20 < 2 else 5 + 2 * (i % 2) for i in range(10_002)]
    cost, edits = cheapest_edits(kinds)
    assert cost == 2 * kinds.count(0) and edits == "".join("D" if kind == 0 else "K" for kind in kinds)


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 2, "user", "Why?"), (1, 3, "user", " \n"), (1, 3, "user", "Why?"), (1, 7, "assistant", "So."),
        (2, None, None, None),
        (3, 1, "tool", "cut off"), (3, None, None, "First."), (3, 1, "system", None),
        (None, 1, "user", "Hi."),
    ]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id int, turn int, role string, text string, cost string, report int")
    found = {row.conv_id: row for row in repair_conversations(turns).collect()}
    assert tuple(found[1])[1:-1] == (3, 1, 1, 0, 2, 4, "KDDK")
    assert [tuple(turn) for turn in found[1].repaired] == [("user", "Why?"), ("assistant", "So.")]
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    # One whole turn is cheaper to delete than to complete with an answer.
    assert tuple(found[3])[1:] == (0, 1, 0, 1, 2, 6, "DDD", [])
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "D", [])
    assert repair_conversations(turns.limit(0)).count() == 0
