"""Document fingerprints from closed syncmers, as DataFrame expressions.

A run of ``K`` words is an anchor if the least hash among its inner runs of
``S`` words lies at its start or end. Whether a run is an anchor depends on its
own words alone, so an edit elsewhere never moves or removes it, and equal
passages have equal anchors wherever they stand. A fingerprint keeps the
``SIZE`` least anchor hashes; comparing two estimates the share of anchors in
common.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 3
S = 1
SIZE = 64


def word_hashes(text: Column) -> Column:
    """A hash for each word, without case; none for null, empty or blank texts."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def anchor_at(words: Column, i: Column, k: int = K, s: int = S) -> Column:
    """The hash of the ``k`` words from place ``i`` if they are a closed syncmer, else null."""
    hashes = [F.get(words, i + j) for j in range(k)]
    inner = hashes if s == 1 else [F.xxhash64(*hashes[j : j + s]) for j in range(k - s + 1)]
    if len(inner) < 3:
        return F.xxhash64(*hashes)
    return F.when(F.least(inner[0], inner[-1]) <= F.least(F.lit(2**63 - 1), *inner[1:-1]), F.xxhash64(*hashes))


def anchors(words: Column, k: int = K, s: int = S) -> Column:
    """(place, hash) of every anchor in an array of word hashes, for matching passages by position."""
    places = F.when(F.size(words) >= k, F.sequence(F.lit(0), F.size(words) - k)).otherwise(F.array().cast("array<int>"))
    found = F.transform(places, lambda i: F.struct(i.alias("place"), anchor_at(words, i, k, s).alias("hash")))
    return F.filter(found, lambda a: a["hash"].isNotNull())


def fingerprint(words: Column, k: int = K, s: int = S, size: int = SIZE) -> Column:
    """The least anchor hashes (32 bits each, ascending) of an array of word hashes.

    Texts of fewer than ``k`` words have one anchor made of all their words; texts
    without words have an empty fingerprint.
    """
    places = F.sequence(F.lit(0), F.size(words) - k)
    short = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(words)))
    hashes = F.when(F.size(words) >= k, F.transform(places, lambda i: anchor_at(words, i, k, s))).otherwise(short)
    kept = F.transform(F.array_compact(hashes), lambda h: F.shiftrightunsigned(h, 32))
    return F.slice(F.sort_array(F.array_distinct(kept)), 1, size)


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each hash."""
    return F.array_join(F.transform(print_, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of anchors that two texts have in common, from 0 to 1; 1 if neither has any."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.array_intersect(F.array_intersect(a, b), least)
    return F.when(F.size(least) == 0, 1.0).otherwise(F.size(shared) / F.size(least))
