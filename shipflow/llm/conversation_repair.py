"""Mends damaged conversations by the cheapest edits that let an optional system turn and user-assistant pairs remain.

Keeping, rerolling and deleting turns and inserting empty ones lead through a lattice: one layer for each turn
still to come, one node for each state of the dialogue. The cheapest way through it is found by an auction.
A path grows from a node along the arc that costs least together with the price of where it leads; if
the node's own price is lower than that, the price is raised and the path steps back. Prices never overrate what
remains to be paid, so once the path meets a node with a final price, its origin's price is final too.

Layers are settled from the last turn to the first, each from the prices of the next one alone. The way
forward then follows arcs whose cost is exactly the difference of prices, the alphabetically first where
several are. Both passes stream over a conversation's sorted turns, so its length is no limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States of the dialogue so far, and where a system, user or assistant turn leads from each.
NOTHING, SYSTEM, USER, PAIR = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": PAIR}, {"u": USER})
COMPLETE = (NOTHING, PAIR)
ROLES = {"u": "user", "a": "assistant"}
#: A turn as the edits see it: its role's initial and its fault. The last layer has no turn.
Turn = tuple[str, str] | None
_END = (0, 0, 0, 0)

_SPACES = " \t\n\x0b\x0c\r"
_TURNS = "conv_id bigint, place bigint, turn bigint, role string, text string, fault string"
_EDITED = f"{_TURNS}, edit string, new_role string"
_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}


def _arcs(turn: Turn, state: int) -> list[tuple[str, int, bool, int, str]]:
    """(edit, cost, whether it uses up the turn, next state, new role's initial), edits in alphabetical order."""
    inserts = [("I", INSERT, False, following, role) for role, following in NEXT[state].items() if role in ROLES]
    if turn is None:
        return inserts + ([("", 0, True, state, "")] if state in COMPLETE else [])
    role, fault = turn
    arcs = [("D", DELETE, True, state, ""), *inserts]
    if fault in ("blank", "duplicate"):
        return arcs
    extra = TRUNCATED if fault == "truncated" else 0
    if role in NEXT[state]:
        arcs.append(("K", KEEP + extra, True, NEXT[state][role], role))
    return arcs + [("R", REROLE + extra, True, following, new) for new, following in NEXT[state].items() if new in ROLES]


@lru_cache(maxsize=1 << 16)
def layer_prices(turn: Turn, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """What remains to be paid from each state before `turn`, if `ahead` is what remains from each state after it."""
    prices, settled = [min(ahead)] * 4, [False] * 4
    arcs = [_arcs(turn, state) for state in range(4)]
    for origin in range(4):
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            best, used, to = min((cost + (ahead if used else prices)[to], used, to) for _, cost, used, to, _ in arcs[node])
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            elif used:
                break
            else:
                path.append(to)
        for node in path:
            settled[node] = True
    return tuple(prices)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turn: Turn, ahead: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, str], ...], int]:
    """The (edit, new role's initial) pairs up to and with the one that uses up the turn, and the state afterwards."""
    prices = layer_prices(turn, ahead)
    edits = []
    while True:
        tight = (arc for arc in _arcs(turn, state) if arc[1] + (ahead if arc[2] else prices)[arc[3]] == prices[state])
        edit, _, used, state, role = next(tight)
        if edit:
            edits.append((edit, role))
        if used:
            return tuple(edits), state


def _based(prices: tuple[int, ...]) -> tuple[int, ...]:
    """Only differences matter, and they are under 16 since a few inserts lead from any state to any later one."""
    least = min(prices)
    return tuple(p - least for p in prices)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its fault and edit, and the turns to insert, in order of conv_id and place.

    `conversations` holds conv_id, turn, role and text; other columns are left aside. Turns go by number, null first, then by role
    and text. fault is blank (no text but white space), duplicate (an earlier turn has the same role and text) or
    truncated (the last character is none of . ! ?), the first that applies. edit is K(eep), R(erole), D(elete) or I(nsert);
    new_role is the role afterwards, null for deleted turns. Where role or text alone is null it counts as empty. A row
    that has neither is no turn and has no edit; it keeps its conversation in the result. An empty table gives no rows.

    What is left has an optional system turn, then pairs of user and assistant, or nothing at all, judged by
    roles' initials. Edits cost 0, 1, 2 and 5; blank and duplicate turns must go, and a truncated turn that stays costs 5 more.
    Rows of one conversation pass through one task in order, whatever their number.
    """
    present = F.col("role").isNotNull() | F.col("text").isNotNull()
    turns = conversations.select("conv_id", F.col("turn").cast("bigint"), *(F.when(present, F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")))
    by_number = (F.col("turn").asc_nulls_first(), "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*by_number, "again")).cast("bigint")
    # One shuffle: everything below only sorts within these partitions.
    judged = turns.repartition("conv_id").withColumn("again", again).withColumn("place", place)
    judged = judged.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))
    priced = judged.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(_price, f"{_TURNS}, ahead int")
    return priced.sortWithinPartitions("conv_id", "place").mapInArrow(_edit, _EDITED)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each turn, from the last to the first, what remains to be paid after it, four bits for each state."""
    conversation, prices = None, _END
    for batch in batches:
        ahead = []
        for conv_id, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "fault"))):
            if conv_id != conversation:
                conversation, prices = conv_id, _based(layer_prices(None, _END))
            ahead.append(prices[0] | prices[1] << 4 | prices[2] << 8 | prices[3] << 12)
            if role is not None:
                prices = _based(layer_prices((role[:1], fault), prices))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.int32())], [*batch.schema.names, "ahead"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows the tight arcs of each conversation. Inserted turns come before the turn at which they are due."""
    conversation, state, place = None, NOTHING, 0
    rows: list[tuple[Any, ...]] = []

    def insert(role: str) -> None:
        nonlocal place
        rows.append((conversation, place, None, None, "", None, "I", ROLES[role]))
        place += 1

    def finish() -> None:
        if conversation is not None:
            for _, role in cheapest_edits(None, _END, state)[0]:
                insert(role)

    for batch in batches:
        for conv_id, _, turn, role, text, fault, ahead in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                finish()
                conversation, state, place = conv_id, NOTHING, 0
            edit = new_role = None
            if role is not None:
                edits, state = cheapest_edits((role[:1], fault), tuple(ahead >> shift & 15 for shift in (0, 4, 8, 12)), state)
                for _, inserted in edits[:-1]:
                    insert(inserted)
                edit, new = edits[-1]
                new_role = {"K": role, "R": ROLES.get(new)}.get(edit)
            rows.append((conv_id, place, turn, role, text, fault, edit, new_role))
            place += 1
        yield _batch(rows, _EDITED)
        rows.clear()
    finish()
    yield _batch(rows, _EDITED)


def _batch(rows: list[tuple[Any, ...]], columns: str) -> pa.RecordBatch:
    fields = [field.split() for field in columns.split(", ")]
    values = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def repair_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_turns`: its faults, the edits and their cost, and what is left as a digest.

    gaps counts missing turn numbers, illegal neighbouring roles that can't follow each other; audit joins the edits'
    letters. repaired_sha256 is the SHA-256 of the remaining turns as role:text lines. `edited` must come
    straight from `repair_turns`, whose order it relies on.
    """
    return edited.mapInArrow(_summarise, _REPORT)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[Any, ...]] = []
    conversation = None
    for batch in batches:
        for conv_id, _, turn, role, text, fault, edit, new_role in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                if conversation is not None:
                    rows.append(summary())
                conversation, summary = conv_id, _Summary(conv_id)
            summary.add(turn, role, text, fault, edit, new_role)
        yield _batch(rows, _REPORT)
        rows.clear()
    if conversation is not None:
        yield _batch([summary()], _REPORT)


class _Summary:
    """What one conversation's report needs, gathered turn by turn."""

    COST = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def __init__(self, conv_id: int):
        self.conv_id, self.digest, self.left = conv_id, hashlib.sha256(), False
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.edits: list[str] = []
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str | None, new_role: str | None) -> None:
        if edit is None:
            return
        self.edits.append(edit)
        self.cost += self.COST[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = (turn if self.first is None else self.first), turn, self.numbers + 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.left else ''}{new_role}:{text}".encode())
            self.left = True

    def __call__(self) -> tuple[Any, ...]:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())
