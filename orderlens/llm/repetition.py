"""Words that repeat periodically within a text, found through a grammar of it.

Re-Pair replaces the most frequent pairs of neighbouring words by new symbols, again
and again. Every stretch that repeats periodically then crosses the boundary between
the two halves of some symbol. Each symbol is examined once, in one of the places
where it stands; what is found there holds for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
# A pair of words inside a run of four periods, or of one word six times, stands there this often at least.
LEAST_PAIRS = 3

Run = tuple[int, int, int]  # start, end, period


@dataclass
class Symbol:
    """A pair of neighbouring symbols: words in its first half, words in all, and where it stands."""

    half: int
    length: int
    places: list[int] = field(default_factory=list)


def grammar(words: list[int], start: int = 0) -> tuple[list[Symbol], list[tuple[int, int]]]:
    """Re-Pair: the symbols that stand for pairs, and (position, length) of what is left of ``words`` in the end.

    Each pass replaces the most frequent pairs that have no symbol in common, until
    no pair is left ``LEAST_PAIRS`` times. ``start`` is the position of the first word.
    """
    symbols: list[Symbol] = []
    row, places, lengths = words, list(range(start, start + len(words))), [1] * len(words)
    fresh = max(words, default=0) + 1
    while True:
        names: dict[tuple[int, int], int] = {}
        used: set[int] = set()
        for pair, count in Counter(zip(row, row[1:])).most_common():
            if count < LEAST_PAIRS:
                break
            if used.isdisjoint(pair):
                used.update(pair)
                names[pair] = fresh + len(symbols)
                symbols.append(Symbol(0, 0))
        if not names:
            return symbols, list(zip(places, lengths))
        shorter, at, sizes, i = [], [], [], 0
        while i < len(row):
            name = names.get((row[i], row[i + 1])) if i + 1 < len(row) else None
            at.append(places[i])
            if name is None:
                shorter.append(row[i])
                sizes.append(lengths[i])
                i += 1
            else:
                symbol = symbols[name - fresh]
                symbol.half, symbol.length = lengths[i], lengths[i] + lengths[i + 1]
                symbol.places.append(places[i])
                shorter.append(name)
                sizes.append(symbol.length)
                i += 2
        row, places, lengths = shorter, at, sizes


def crossing_runs(words: list[int], low: int, middle: int, high: int) -> list[Run]:
    """Runs within words[low:high] that hold both words next to ``middle``, each with its least period."""
    found: list[Run] = []
    last = words[middle - 1]
    for period in range(1, (high - low) // LEAST_PERIODS + 1):
        # A run of several periods repeats the word before the boundary one period later or earlier.
        for anchor in (middle - 1, middle - 1 - period):
            if anchor < low or anchor + period >= high or words[anchor] != last or words[anchor + period] != last:
                continue
            if any(period % p == 0 and begin <= anchor < end - period for begin, end, p in found):
                continue
            begin, end = anchor, anchor + 1
            while begin > low and words[begin - 1] == words[begin - 1 + period]:
                begin -= 1
            while end + period < high and words[end] == words[end + period]:
                end += 1
            end += period
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period) and begin < middle < end:
                found.append((begin, end, period))
                break
    return found


def periodic_runs(words: list[bytes]) -> list[Run]:
    """All runs of ``words``, by start and period.

    A run is a stretch with least period p, at least ``LEAST_PERIODS`` * p and
    ``LEAST_WORDS`` words long, that neighbouring words don't continue.
    """
    pairs = Counter(zip(words, words[1:]))
    frequent = {pair for pair, count in pairs.items() if count >= LEAST_PAIRS}
    if not frequent:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    found: set[Run] = set()
    start = 0
    for i in range(1, len(words) + 1):  # no run goes on across a rare pair
        if i == len(words) or (words[i - 1], words[i]) not in frequent:
            if i - start >= LEAST_WORDS:
                found.update(_stretch_runs(ids, start, i))
            start = i
    return _merged(found)


def _stretch_runs(words: list[int], start: int, end: int) -> Iterator[Run]:
    """Runs of words[start:end] that cross a boundary of its grammar, wherever the symbol stands."""
    symbols, rest = grammar(words[start:end], start)
    for symbol in symbols:
        if symbol.length >= LEAST_WORDS:
            first = symbol.places[0]
            for begin, stop, period in crossing_runs(words, first, first + symbol.half, first + symbol.length):
                for place in symbol.places:
                    yield begin - first + place, stop - first + place, period
    while len(rest) > 1:  # what is left is paired up evenly, to one symbol for the whole stretch
        for (low, half), (middle, length) in zip(rest[::2], rest[1::2]):
            yield from crossing_runs(words, low, middle, middle + length)
        rest = [(rest[i][0], sum(length for _, length in rest[i : i + 2])) for i in range(0, len(rest), 2)]


def _merged(runs: set[Run]) -> list[Run]:
    """The longest of the runs with one period that overlap by at least that period."""
    merged: list[Run] = []
    for begin, end, period in sorted(runs, key=lambda run: (run[2], run[0])):
        if merged and merged[-1][2] == period and begin <= merged[-1][1] - period:
            merged[-1] = merged[-1][0], max(end, merged[-1][1]), period
        else:
            merged.append((begin, end, period))
    least: dict[tuple[int, int], int] = {}
    for begin, end, period in merged:
        least.setdefault((begin, end), period)
    return sorted((begin, end, period) for (begin, end), period in least.items())


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that only repeat the first period of a run."""
    dropped = bytearray(len(words))
    for begin, end, period in runs:
        dropped[begin + period : end] = b"\1" * (end - begin - period)
    return [word for word, gone in zip(words, dropped) if not gone] if runs else words


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repetitions(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document of ``docs`` (doc_id, text), and its text without the repeats.

    Returns doc_id, ``runs`` (start, length and period in words, by start and period)
    and ``collapsed`` (the remaining words with single spaces between them). Words are
    separated by ASCII white space. Null and empty texts have no runs and an empty
    ``collapsed``. Repeated rows are each returned; other columns are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                found = periodic_runs(words)
                runs.append([{"start": a, "length": b - a, "period": p} for a, b, p in found])
                texts.append(b" ".join(without_repeats(words, found)))
            collapsed = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, _RUNS), collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start:bigint,length:bigint,period:bigint>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{run}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and checksums of all runs and of the collapsed text, for each document."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    named = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), F.array_join(lines, "").alias("lines"))
    length, period = -F.col("longest.less"), F.col("longest.period")
    return named.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.encode("lines", "UTF-8"), 256).alias("runs_sha256"), F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )
