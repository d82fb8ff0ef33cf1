"""Conversation repair against an exhaustive search. All turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from orderlens.llm import repair
from orderlens.llm.repair import Turn


def exhaustive(turns):
    """(cost, edits) of the cheapest repair, first in ASCII order, by trying all edits."""

    @lru_cache(None)
    def best(i, last, inserted):
        following = "a" if last == "u" else "u"
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            found.append((3, "I", best(i, following, inserted + 1)))
        if i < len(turns):
            turn, extra = turns[i], 3 * (turns[i].fault == "truncated")
            found.append((4, "D", best(i + 1, last, 0)))
            if turn.fault in (None, "truncated"):
                found.append((3 + extra, "R", best(i + 1, following, 0)))
                if turn.role and last + turn.role[:1] in ("s", "u", "su", "ua", "au"):
                    found.append((extra, "K", best(i + 1, turn.role[:1], 0)))
        return min(f if len(f) == 2 else (f[0] + f[2][0], f[1] + f[2][1]) for f in found) if found else (10**9, "")

    return best(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(3)
    for _ in range(5000):
        roles = draw.choice([["user", "assistant"], ["user", "assistant", "system"], ["user", "assistant", "system", "tool", ""]])
        faults = draw.choice([[None], [None, None, "truncated"], [None, "blank", "truncated", "duplicate"]])
        turns = [Turn(i, draw.choice(roles), "text", draw.choice(faults)) for i in range(draw.randrange(11))]
        edits = list(repair.cheapest_edits(turns))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == exhaustive(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.role))


def test_edits_come_while_the_conversation_goes_on():
    """Only the last few turns of a sound conversation are held back."""
    read = 0

    def turns():
        nonlocal read
        for read in range(100_000):
            yield Turn(read, "ua"[read % 2], "text.", None)

    for number, _ in enumerate(repair.cheapest_edits(turns())):
        assert read - number < 10


ROWS = [
    (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"),
    (2, None, None, None), (None, 3, "assistant", "Who?"),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("own"))
    report = {r["conv_id"]: r for r in repair.repair_report(turns).collect()}
    one = report[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 0, 1, 1, 1)
    assert (one["audit"], one["cost"]) == ("KKDD", 8)
    assert one["repaired_sha256"] == hashlib.sha256(b"user:Hi there.\nassistant:Hello.").hexdigest()
    assert (report[2]["blank"], report[2]["audit"], report[2]["gaps"]) == (1, "D", 0)
    assert (report[None]["audit"], report[None]["cost"]) == ("IK", 3)
    edits = repair.repaired(turns).where("conv_id = 1").orderBy("number").collect()
    assert [(e["edit"], e["role"], e["text"], e["fault"]) for e in edits] == [
        ("K", "user", "Hi there.", None), ("K", "assistant", "Hello.", None), ("D", None, None, "duplicate"), ("D", None, None, "truncated"),
    ]
    assert repair.repaired(turns.limit(0)).collect() == repair.repair_report(turns.limit(0)).collect() == []
