"""Periodic runs against a direct search, on word rows made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from orderlens.llm import repetition


def direct_runs(words):
    """Every stretch of equal words a period apart, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b, p) for (a, b), p in found.items())


def test_runs_equal_a_direct_search():
    draw = random.Random(7)
    for _ in range(3000):
        n = draw.choice([0, 1, 5, 6, 9, 20, 60, 150])
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(n)]
        for _ in range(draw.randrange(3) if n else 0):
            first = draw.randrange(n)
            period = 1 + draw.randrange(max(1, (n - first) // 3))
            for i in range(first, first + draw.randrange(n - first + 1)):
                words[i] = words[first + (i - first) % period]
        assert repetition.periodic_runs(words) == direct_runs(words)


def test_long_texts_of_one_word_and_of_one_long_period():
    assert repetition.periodic_runs([b"ha"] * 50_000) == [(0, 50_000, 1)]
    assert repetition.periodic_runs([b"%d" % (i % 9_000) for i in range(40_000)]) == [(0, 40_000, 9_000)]


def test_grammar_spells_its_text():
    """Every place of a symbol holds the same words."""
    words = [int(c) for c in "12312312341231231234" * 3]
    symbols, rest = repetition.grammar(words)
    assert sum(length for _, length in rest) == len(words) and len(rest) < len(words) / 4
    for s in symbols:
        assert len({tuple(words[p : p + s.length]) for p in s.places}) == 1


def test_collapsed_texts_and_digests(spark):
    rows = [(1, "so it goes " * 5 + "on"), (2, None), (3, " \t\n"), (4, "a b  c"), (4, "a b  c"), (None, "x x x x x x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    got = repetition.repetitions(docs)
    texts = sorted((r["doc_id"] or 0, r["collapsed"], len(r["runs"])) for r in got.collect())
    assert texts == [(0, "x", 1), (1, "so it goes on", 1), (2, "", 0), (3, "", 0), (4, "a b c", 0), (4, "a b c", 0)]
    first = repetition.run_digests(got).where("doc_id = 1").first()
    assert first["runs_sha256"] == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"so it goes on").hexdigest()
    assert (first["start"], first["length"], first["period"], first["exponent_milli"]) == (0, 15, 3, 5000)
    assert repetition.run_digests(got).where("doc_id = 2").first()["length"] is None
    assert repetition.repetitions(docs.limit(0)).collect() == []
