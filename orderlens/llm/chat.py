"""Chat conversations as training text, with typed content parts.

A turn's content is a list of parts: text, images, audio or documents. A visitor
flattens them in order. Text is escaped so that it can never be mistaken for the
template's own marks; every other part becomes a placeholder, and its reference
and the number of tokens it will expand to are recorded. The text of assistant
turns is marked as what a model should learn from.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<turn:bigint,kind:string,ref:string,tokens:bigint,at:bigint>"
SCHEMA = (
    "conv_id bigint, part bigint, formatted string, loss array<struct<start:bigint,end:bigint>>, "
    f"attachments array<{ATTACHMENT}>, expanded_tokens bigint"
)
END = "</turn>\n"
LONGEST_PART = 1 << 24

_SPECIAL = re.compile(r"\\|###|</turn>|<\|")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash before everything that the template gives a meaning."""
    return _SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn into text, collecting attachments as it goes."""

    turn: int | None
    start: int
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        """Neighbouring texts are escaped as one, since they may only together look like a mark."""
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        """One token for each patch of 28 by 28 pixels."""
        self._attach(part, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> None:
        """25 tokens a second."""
        self._attach(part, math.ceil((part["seconds"] or 0) * 25))

    def visit_document(self, part: dict) -> None:
        """600 tokens a page."""
        self._attach(part, (part["pages"] or 0) * 600)

    def visit_other(self, part: dict) -> None:
        self._attach(part | {"type": "file"}, 0)

    def finish(self) -> None:
        """Write down the texts since the last attachment."""
        self._add(escape("".join(self.texts)))
        self.texts.clear()

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.start += len(text)

    def _attach(self, part: dict, tokens: int) -> None:
        """Every placeholder stands for at least one token."""
        self.finish()
        self.attachments.append(
            {"turn": self.turn, "kind": part["type"], "ref": part["ref"], "tokens": max(tokens, 1), "at": self.start}
        )
        self._add(f"<|{part['type']}|>")


def text_content(text: Column) -> Column:
    """Plain text as a list of one part."""
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *nothing)).cast(f"array<{PART}>")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; very long ones continue in further rows, split between turns."""
    row, fresh = None, True

    def finished() -> pa.RecordBatch:
        done = row | {"formatted": "".join(row["formatted"]), "expanded_tokens": sum(a["tokens"] for a in row["attachments"])}
        done.pop("length")
        return pa.RecordBatch.from_pylist([done], schema=_ARROW)

    for batch in batches:
        for turn in batch.to_pylist():
            same = row is not None and turn["conv_id"] == row["conv_id"]
            if row is not None and (not same or row["length"] >= LONGEST_PART):
                yield finished()
                fresh = True
            if fresh:
                row = {"conv_id": turn["conv_id"], "part": row["part"] + 1 if same else 0, "formatted": [], "loss": [], "attachments": [], "length": 0}
                fresh = False
            head = f"### {escape(turn['role'] or '').replace(':', chr(92) + ':')}: "
            visitor = PartVisitor(turn["turn"], row["length"] + len(head))
            for part in turn["content"] or ():
                if part is not None:
                    visitor.visit(part)
            visitor.finish()
            if turn["role"] == "assistant":
                row["loss"].append({"start": row["length"] + len(head), "end": visitor.start})
            row["formatted"] += [head, *visitor.pieces, END]
            row["attachments"] += visitor.attachments
            row["length"] = visitor.start + len(END)
    if row is not None:
        yield finished()


_ATTACHMENTS = pa.list_(pa.struct([("turn", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64()), ("at", pa.int64())]))
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("attachments", _ATTACHMENTS), ("expanded_tokens", pa.int64()),
])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as text, from ``turns`` (conv_id, turn, role, content).

    ``content`` is a list of parts (see ``PART``). Returns conv_id, ``part`` (0; higher
    where a conversation of over ``LONGEST_PART`` characters continues), ``formatted``,
    ``loss`` (spans of ``formatted`` to learn from), ``attachments`` and
    ``expanded_tokens``. Turns are sorted by turn, equal ones by role and text; repeated
    rows are kept. Null roles, contents and texts count as empty; rows without
    conv_id form one conversation.
    """
    texts = F.transform("content", lambda p: p["text"])
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "content")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", texts)
    )
    return ordered.mapInArrow(_format, SCHEMA)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation; placeholders stay in the text."""
    for found in _TURN.finditer(formatted):
        yield unescape(found[1]), unescape(found[2])


_DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted text.

    n_turns, a checksum of all roles and texts, the number and checksum of characters to
    learn from (as they were before escaping), and formatted_chars.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _DIGESTS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        schema, now = pa.schema(list(zip(names, kinds))), None

        def finished() -> list:
            conv, turns, said, chars, learned, length = now
            return [conv, turns, said.hexdigest(), chars, learned.hexdigest(), length]

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if now:
                        done.append(finished())
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(row["formatted"]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"] : span["end"]])
                    now[3] += len(text)
                    now[4].update(text.encode("utf-8", "replace"))
                now[5] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finished()))], schema=schema)

    in_order = formatted.select("conv_id", "part", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return in_order.mapInArrow(summarise, _DIGESTS)
