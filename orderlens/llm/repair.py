"""Conversations repaired with the cheapest edits.

A repaired conversation is empty or alternates user and assistant turns, after a
system turn at most. Viterbi search finds the edits: for each role that the repaired
turns may end with, the cheapest way there survives. The ways form a tree; as soon as
all survivors share an ancestor, the edits up to it are certain and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for leaving a turn that breaks off
# A way can always take over another's further edits by one insertion and one deletion more.
WIDEST_LEAD = COST[INSERT] + COST[DELETE]

ROLES = {"s": "system", "u": "user", "a": "assistant"}
NOTHING = ""  # no turn yet
MAY_FOLLOW = {NOTHING: "su", "s": "u", "u": "a", "a": "u"}
WHITE = " \t\n\v\f\r"

Way = tuple[str, int]  # initial of the last role, cost beyond that of the cheapest way


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated


class Edit(NamedTuple):
    """What becomes of a turn; ``given`` is None for an insertion, ``role`` and ``text`` for a deletion."""

    edit: str
    cost: int
    given: Turn | None
    role: str | None
    text: str | None


@dataclass(eq=False)
class Node:
    """One turn's edits on a way. A node is kept while a later one refers to it."""

    before: Node | None = None
    edits: str = ""
    turn: Turn | None = None
    later: set[Node] = field(default_factory=set)


def _inserted(last: str) -> str:
    """The role that an inserted or changed turn takes after ``last``."""
    return "a" if last == "u" else "u"


@lru_cache(maxsize=100_000)
def advance(ways: tuple[Way, ...], initial: str, fault: str | None) -> tuple[tuple[Way, int, str], ...]:
    """The survivors after one more turn: (way, number of the way it continues, edits).

    ``ways`` stand in the ASCII order of all their edits so far. Each covers the same turns
    and ends with an edit of the last one, so none begins another, and ways that
    tie are told apart by that order first and by their new edits next.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    best: dict[str, tuple[int, int, str]] = {}
    for number, (last, cost) in enumerate(ways):
        for insertions in range(3):
            options = [(DELETE, last, COST[DELETE])]
            if fault in (None, "truncated"):
                options.append((REROLE, _inserted(last), COST[REROLE] + extra))
                if initial and initial in MAY_FOLLOW[last]:
                    options.append((KEEP, initial, COST[KEEP] + extra))
            for edit, ends, price in options:
                found = (cost + price, number, INSERT * insertions + edit)
                best[ends] = min(best.get(ends, found), found)
            last, cost = _inserted(last), cost + COST[INSERT]
    least = min(best.values())[0]
    near = sorted((number, edits, ends, cost - least) for ends, (cost, number, edits) in best.items() if cost <= least + WIDEST_LEAD)
    return tuple(((ends, cost), number, edits) for number, edits, ends, cost in near)


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that repair a conversation; of several such rows of edits the first in ASCII order."""
    last = NOTHING
    root = Node()
    ways: tuple[Way, ...] = ((NOTHING, 0),)
    ends = [root]

    def certain(edits: str, turn: Turn | None) -> Iterator[Edit]:
        nonlocal last
        for edit in edits:
            given = None if edit == INSERT else turn
            if edit == DELETE:
                yield Edit(edit, COST[edit], given, None, None)
                continue
            last = turn.role[:1] if edit == KEEP else _inserted(last)
            extra = TRUNCATED_COST if given and given.fault == "truncated" else 0
            yield Edit(edit, COST[edit] + extra, given, turn.role if edit == KEEP else ROLES[last], given.text if given else "")

    for turn in turns:
        steps = advance(ways, turn.role[:1], turn.fault)
        nodes = []
        for _, number, edits in steps:
            nodes.append(Node(ends[number], edits, turn))
            ends[number].later.add(nodes[-1])
        for node in ends:  # forget the ways that did not survive
            while node.before and not node.later:
                node.before.later.discard(node)
                node = node.before
        ways, ends = tuple(way for way, _, _ in steps), nodes
        while len(root.later) == 1:
            (root,) = root.later
            root.before = None
            yield from certain(root.edits, root.turn)

    missing = {NOTHING: "", "a": "", "u": INSERT, "s": INSERT * 2}
    _, chosen = min((cost + len(missing[end]) * COST[INSERT], number) for number, (end, cost) in enumerate(ways))
    rest, node = [], ends[chosen]
    while node is not root:
        rest.append(node)
        node = node.before
    for node in reversed(rest):
        yield from certain(node.edits, node.turn)
    yield from certain(missing[ways[chosen][0]], None)


def _fault(text: str, repeated: bool) -> str | None:
    said = text.rstrip(WHITE)
    return "blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(turn, role, text, _fault(text, repeated)) for _, turn, role, text, repeated in group)


def _in_order(turns: DataFrame) -> DataFrame:
    """``turns`` by conversation and turn, each marked if an earlier one has its role and text."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text")


def repaired(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: conv_id, ``number`` (from 0), ``edit`` (K keep, R change the role, D
    delete, I insert an empty turn), ``cost``, ``turn``, ``fault`` (blank, duplicate or
    truncated) and the repaired ``role`` and ``text``, null where deleted. Turns are sorted
    by turn, nulls first, then role and text. Roles go by their initial. Null roles and texts count as empty;
    rows without conv_id form one conversation; repeated rows are duplicates. A
    conversation is read as a stream, so its length is not bounded by memory
    unless every one of its turns needs an edit.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, conversation in _conversations(batches):
            for number, e in enumerate(cheapest_edits(conversation)):
                turn, fault = (e.given.turn, e.given.fault) if e.given else (None, None)
                done.append((conv_id, number, e.edit, e.cost, turn, fault, e.role, e.text))
                size += len(e.text or "") + 100
                if size > 1 << 22:
                    yield _batch(done, _EDITS)
                    done, size = [], 0
        yield _batch(done, _EDITS)

    return _in_order(turns).mapInArrow(
        edit, "conv_id bigint, number bigint, edit string, cost bigint, turn bigint, fault string, role string, text string"
    )


_EDITS = pa.schema([
    ("conv_id", pa.int64()), ("number", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
    ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string()),
])
_REPORT = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _report(conv_id: int | None, edits: Iterable[Edit]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    numbers = illegal = cost = 0
    audit, text, started = [], hashlib.sha256(), False
    for e in edits:
        audit.append(e.edit)
        cost += e.cost
        if e.role is not None:
            text.update(("\n" * started + f"{e.role}:{e.text}").encode("utf-8", "replace"))
            started = True
        if e.given:
            turn, role = e.given.turn, e.given.role[:1]
            if e.given.fault:
                faults[e.given.fault] += 1
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if turn is not None:
                numbers += turn != last
                first, last = turn if first is None else first, turn
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` and what its repair takes.

    One row per conversation: ``gaps`` (turn numbers missing between the first and the last),
    blank, duplicate and truncated turns, ``illegal`` (neighbouring roles that may not
    follow each other), ``cost`` and ``audit`` (the edits' letters) of the repair, and a checksum
    of the repaired turns. Rows are read as by :func:`repaired`.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, conversation in _conversations(batches):
            done.append(_report(conv_id, cheapest_edits(conversation)))
            if len(done) == 10_000:
                yield _batch(done, _REPORT)
                done = []
        yield _batch(done, _REPORT)

    counts = ", ".join(f"{name} bigint" for name in _REPORT.names[:7])
    return _in_order(turns).mapInArrow(report, f"{counts}, audit string, repaired_sha256 string")
