"""Repairs the order of speakers in conversations at the lowest cost.

A conversation is well formed if its roles read: an optional system turn, then
user and assistant in turn, beginning with a user and ending with an assistant.
Turns may be kept, given another role, deleted or inserted, each at a cost, and
the cheapest series of edits is wanted.

What the rest of a conversation costs depends on the turn that has to come next,
of which there are four cases: a vector of four costs. Less its smallest cost, only
few such vectors exist, so the step over every possible block of four turns
is computed once, as a table (the method of the Four Russians). A conversation is
then passed from its end in blocks, one lookup each. After that, the blocks are
opened again in the opposite order, and at every turn the first edit in the
alphabet that still leads to the lowest cost is taken.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 4

# What was said so far: nothing, a system turn, or a last turn by the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after the turn that has to come next; it is a user's in all states but USER.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A conversation may end before it began, or after an assistant's turn.
AT_END = (0, 2 * INSERT, INSERT, 0)

# Turns as the tables see them: one that must go, or a role's initial and whether the text is cut off.
INITIALS = "sua"
MUST_GO = 0
SYMBOLS = 1 + 2 * (len(INITIALS) + 1)

REPORT = """struct<gaps:bigint, blank:bigint, duplicate:bigint, truncated:bigint, illegal:bigint, cost:bigint,
audit:string, repaired:array<struct<role:string, text:string>>>"""


def symbol(role: str, cut_off: bool) -> int:
    """Number of a turn that may stay."""
    return 1 + 2 * (INITIALS.find(role[0]) + 1 if role else 0) + cut_off


def uses(kind: int, state: int) -> list[tuple[str, int, int]]:
    """``edit, cost, next state`` of each way to use a turn, edits in alphabetical order."""
    found = [("D", DELETE, state)]
    if kind == MUST_GO:
        return found
    number, cut_off = divmod(kind - 1, 2)
    initial = INITIALS[number - 1] if number else ""
    following = FOLLOWING[state]
    if initial == "s" and state == NOTHING:
        found.append(("K", TRUNCATED * cut_off, SYSTEM))
    elif initial and initial == ROLES[following][0]:
        found.append(("K", TRUNCATED * cut_off, following))
    return [*found, ("R", REROLE + TRUNCATED * cut_off, following)]


def before(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Lowest costs from each state in front of a turn, from those behind it."""
    found = [min(cost + costs[after] for _, cost, after in uses(kind, state)) for state in range(4)]
    for _ in range(2):
        found = [min(cost, INSERT + found[FOLLOWING[state]]) for state, cost in enumerate(found)]
    return tuple(found)


def edits_at(costs: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
    """The edits up to and including the one of a turn, and the state after it. ``costs`` are those behind the turn."""
    front, inserted = before(costs, kind), ""
    while True:
        best = [(edit, after) for edit, cost, after in uses(kind, state) if cost + costs[after] == front[state]]
        if best and (best[0][0] == "D" or front[state] != INSERT + front[FOLLOWING[state]]):
            return inserted + best[0][0], best[0][1]
        inserted, state = inserted + "I", FOLLOWING[state]


class Tables(NamedTuple):
    """``vectors`` has every normalised cost vector. By the number of a vector behind a turn or a block, and
    the turn's or block's own, the others give the vector in front, what was taken off its costs, and the edits
    from each state."""

    vectors: list[tuple[int, ...]]
    turn: np.ndarray
    turn_cost: np.ndarray
    turn_edits: list[list[list[tuple[str, int]]]]
    block: np.ndarray
    block_cost: np.ndarray


@cache
def tables() -> Tables:
    vectors, turn, cost, edits = [AT_END], [], [], []
    for vector in vectors:
        fronts = [before(vector, kind) for kind in range(SYMBOLS)]
        normal = [tuple(value - min(front) for value in front) for front in fronts]
        vectors += [front for front in dict.fromkeys(normal) if front not in vectors]
        turn.append([vectors.index(front) for front in normal])
        cost.append([min(front) for front in fronts])
        edits.append([[edits_at(vector, kind, state) for state in range(4)] for kind in range(SYMBOLS)])
    turn, cost = np.array(turn), np.array(cost)
    block, block_cost = turn, cost
    for _ in range(BLOCK - 1):
        # One more turn in front of each block: the first digit of the block's number.
        longer = turn[block], block_cost[..., None] + cost[block]
        block, block_cost = (np.moveaxis(table, -1, 1).reshape(len(vectors), -1) for table in longer)
    return Tables(vectors, turn, cost, edits, block, block_cost)


def cheapest_edits(kinds: list[int]) -> tuple[int, str]:
    """The lowest cost of a repair and its edits: D(elete), I(nsert), K(eep) and R(erole).

    Of equally cheap series, the first in ASCII order is taken.
    """
    known = tables()
    vector, cost, blocks = 0, 0, []
    single = len(kinds) % BLOCK
    for start in range(len(kinds) - BLOCK, single - 1, -BLOCK):
        number = 0
        for kind in kinds[start : start + BLOCK]:
            number = number * SYMBOLS + kind
        blocks.append((start, start + BLOCK, vector))
        cost += int(known.block_cost[vector, number])
        vector = known.block[vector, number]
    blocks.append((0, single, vector))
    for kind in reversed(kinds[:single]):
        cost += int(known.turn_cost[vector, kind])
        vector = known.turn[vector, kind]
    cost += known.vectors[vector][NOTHING]

    edits, state = [], NOTHING
    for start, end, vector in reversed(blocks):
        behind = []
        for kind in reversed(kinds[start:end]):
            behind.append(vector)
            vector = known.turn[vector, kind]
        for kind in kinds[start:end]:
            edit, state = known.turn_edits[behind.pop()][kind][state]
            edits.append(edit)
    while AT_END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return cost, "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns. New and changed turns take the role that has to come next."""
    repaired, left, state = [], iter(turns), NOTHING
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else FOLLOWING[state]
        repaired.append((role if edit == "K" else ROLES[state], text))
    return repaired


def inspect(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, whose rows are in order."""
    turns = [(row["role"] or "", row["text"] or "") for row in rows]
    numbers = {row["turn"] for row in rows} - {None}
    seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        said = text.strip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        kinds.append(MUST_GO if fault in ("blank", "duplicate") else symbol(role, fault == "truncated"))
    cost, edits = cheapest_edits(kinds)
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        "cost": cost, "audit": edits, "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has ``role`` and ``text``. Turns are taken by ``order_column``, NULL
    first; ties go by role, then text. The first fault of a turn counts:

    - ``blank``: no text but white space. It must be deleted.
    - ``duplicate``: role and text occurred earlier. It must be deleted.
    - ``truncated``: the text doesn't end in ``.``, ``!`` or ``?``. To leave it costs 5.

    ``gaps`` counts numbers missing from the order column, ``illegal`` the pairs of
    neighbours whose roles can't follow each other. Deleting costs 2, changing a
    role 1 and inserting an empty turn 5. ``audit`` has the initial of each edit.

    A NULL role or text is taken as empty; a row with neither only names its conversation, which
    may so have no turns: then all figures are 0, with nothing repaired. Rows
    with a NULL id form one conversation. Further columns are ignored. A
    conversation is repaired within one task, like any row of the result.
    """

    @F.arrow_udf(REPORT)
    def inspected(conversations: pa.Array) -> pa.Array:
        # One conversation at a time becomes Python objects.
        parts = [conversations.slice(i, 1).to_pylist()[0] for i in range(len(conversations))]
        return pa.array(map(inspect, parts), kind)

    kind = pa.struct([
        *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])
    turn = F.struct(F.col(order_column).cast("bigint").alias("turn"), "role", "text")
    said = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), turn)
    chats = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return chats.select("conv_id", inspected.asNondeterministic()("turns").alias("report")).select("conv_id", "report.*")


def digest_repairs(repairs: DataFrame) -> DataFrame:
    """The repairs with a SHA-256 of the turns (``role:text``, a line break between) in place of the turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
