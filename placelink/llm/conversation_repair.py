"""Repair of chat conversations with the cheapest edits.

A sound conversation alternates between user and assistant, starts with the
user after at most one system turn and ends with the assistant. Turns can be
blank, repeated, cut off or filed under the wrong role, and turns can be
missing. The repair keeps, renames, deletes and inserts turns at the lowest
total cost.

The edits are found by iterative-deepening A*: a depth-first search tries them
in alphabetical order within a cost bound, which grows until a path fits. What
the faults ahead cost at least prunes the search, and a table of failed states
keeps it from trying them twice. The first path found is the answer, so of
equally cheap repairs the alphabetically first one counts. Long conversations
are searched piece by piece from the end, so the work grows with their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.session import work_root

# Costs of the edits; an unfinished turn that stays costs extra.
DELETE, INSERT, RENAME, UNFINISHED = 4, 3, 3, 3

# What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
# Role that comes next, which an inserted or renamed turn takes.
_NEXT = (USER, USER, ASSISTANT, USER)
# Roles (by initial) that may follow as they are.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Turns to insert at the end of a conversation.
_CLOSING = ("", "II", "I", "")

# Turns searched at once.
PIECE = 32
_BLANKS = " \t\n\x0b\f\r"


# ------------------------------------------------------------------ search

def _edits(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits before or at a turn in alphabetical order: letter, cost, turns used and next state."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, _NEXT[state])]
    if code != "x":
        extra = UNFINISHED if code.isupper() else 0
        if (state, code.lower()) in _KEPT:
            found.append(("K", extra, 1, _KEPT[state, code.lower()]))
        found.append(("R", RENAME + extra, 1, _NEXT[state]))
    return found


@lru_cache(maxsize=1 << 16)
def _cheapest(codes: str, state: int, ahead: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and last state of the best way through ``codes``, where
    ``ahead`` has the cost of what follows for each last state."""
    least = [min(ahead)]
    for code in reversed(codes):
        least.append(least[-1] + (DELETE if code == "x" else UNFINISHED if code.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, left: int) -> tuple[str, int] | None:
        if at == len(codes):
            return ("", state) if ahead[state] <= left else None
        if least[at] > left or failed.get((at, state), -1) >= left:
            return None
        for letter, cost, used, after in _edits(codes[at], state):
            found = search(at + used, after, left - cost)
            if found:
                return letter + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while not (found := search(0, state, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation.

    ``codes`` has one letter per turn: the role's initial (``o`` for other
    roles), in upper case if the turn is unfinished, or ``x`` if it must go.
    The edits are ``D`` delete, ``I`` insert, ``K`` keep and ``R`` rename.
    """
    ahead, choices = tuple(INSERT * len(c) for c in _CLOSING), []
    for start in reversed(range(0, len(codes), PIECE)):
        base = min(ahead)
        rest = tuple(a - base for a in ahead)
        found = [_cheapest(codes[start:start + PIECE], s, rest) for s in (range(4) if start else [START])]
        choices.append(found)
        ahead = tuple(cost + base for cost, _, _ in found)
    state, letters = START, []
    for found in reversed(choices):
        _, edits, state = found[state]
        letters.append(edits)
    return ahead[START], "".join(letters) + _CLOSING[state]


# --------------------------------------------------------------- DataFrames

def diagnose(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """Every turn with its ``number`` in the conversation (from 1) and its first ``fault``.

    Turns are ordered by ``turn`` (null first), then role and text. Faults:
    ``blank`` (no visible character), ``duplicate`` (role and text came
    before), ``truncated`` (does not end in ``.``, ``!`` or ``?``), else null.
    ``illegal`` tells that the role may not follow the one before, ``new_turn``
    that the turn's number differs from the one before. A null role or text
    counts as empty; rows without a conversation id are one conversation.
    """
    work_root(turns.sparkSession)
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    visible = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(visible == "", "blank").when(F.col("_nth") > 1, "duplicate")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(order)
    return rows.withColumn("_nth", nth).select(
        "conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("number"),
        fault.alias("fault"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    ).checkpoint()


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation. Rows come in order; a conversation takes one byte per turn."""
    current, codes, seen = None, [], False
    for batch in batches:
        done = []
        for key, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if seen and key != current:
                done.append((current, *cheapest_edits("".join(codes))))
                codes = []
            current, seen = key, True
            codes.append(code)
        codes = ["".join(codes)]
        yield _planned(done, batch.schema.field(0).type)
    if seen:
        yield _planned([(current, *cheapest_edits("".join(codes)))], batch.schema.field(0).type)


def _planned(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    ids, cost, edits = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, key), pa.array(cost, pa.int64()), pa.array(edits, pa.string())], ["conv_id", "cost", "edits"])


def plan_repairs(diagnosed: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``edits`` (see ``cheapest_edits``) of every conversation."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    rows = diagnosed.select("conv_id", "number", code.alias("code")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "number").select("conv_id", "code")
    key = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_plan, f"conv_id {key}, cost long, edits string")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, the turn it was and its new role."""
    for batch in batches:
        for i, edits in enumerate(batch.column(1).to_pylist()):
            letters = np.frombuffer(edits.encode(), np.uint8)
            kept = letters != ord("D")
            number = np.cumsum(letters != ord("I"))[kept]
            letters = letters[kept]
            place = np.arange(1, len(letters) + 1)
            # An odd number of turns starts with a system turn.
            role = np.where((place - len(letters) % 2) % 2 == 1, "user", "assistant").astype(object)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(0)).take(pa.array(np.full(len(place), i))), pa.array(place),
                 pa.array(number, mask=letters == ord("I")), pa.array(role, pa.string(), mask=letters == ord("K"))],
                ["conv_id", "place", "number", "new_role"])


def repaired_turns(diagnosed: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    Inserted turns have an empty text. A conversation of which nothing is left has no row.
    """
    key = plans.schema["conv_id"].dataType.simpleString()
    edited = plans.select("conv_id", "edits").mapInArrow(
        _places, f"conv_id {key}, place long, number long, new_role string").alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("d.conv_id")) & (F.col("e.number") == F.col("d.number"))
    return edited.join(diagnosed.alias("d"), same, "left").select(
        "e.conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def fault_counts(diagnosed: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), turns with each fault and ``illegal`` successions."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return diagnosed.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
