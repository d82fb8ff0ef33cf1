"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint's 64 bits are cut into three segments. If two fingerprints differ in
at most three bits, either one segment is equal and another differs in at most one
bit, or each segment differs in one bit and so half of each is equal. A key joins
about 21 equal bits with a Golay codeword near a segment that differs in at most one
bit. Such keys bring every close pair together while, even among billions of
fingerprints, few others meet; the bits are then counted exactly.

Copies share a fingerprint, so groups of copies shrink to one row first. Groups of
near copies are tied to one hub per key before pairs are formed, and pairs are
only formed between documents not yet connected: work does not grow with the
square of a group. Such pairs must also agree on one of four sets of bits, as three
differing bits leave one of four sets untouched, so unlike members of a crowded key
do not meet. Keys that two fingerprints share are settled in the aggregate that
counts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.llm.golay import nearby_codewords
from orderlens.llm.tables import read, stored

SEED = 42
MAX_BITS = 3
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# (segment near a codeword, equal bits): another whole segment, or half of each other one.
_KEYS = [(near, (_SEGMENTS[equal],)) for near in range(3) for equal in range(3) if near != equal]
_KEYS += [(0, (half, other)) for half in ((22, 11), (33, 10)) for other in ((43, 11), (54, 10))]
_SETS = [0x1111111111111111 << i for i in range(MAX_BITS + 1)]  # every fourth bit, so each set has bits outside any key
_PIECE = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case. Repeated
    shingles count each time. Fewer words than a shingle make one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    shingle = min(shingle, len(words))
    total = len(words) - shingle + 1 if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _PIECE):
        part = words[start : start + _PIECE + shingle - 1]
        shingles = list(map(b" ".join, zip(*(part[i:] for i in range(shingle)))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, [SEED] * len(shingles)), np.uint64, len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def _cut(bits: np.ndarray, start: int, width: int) -> np.ndarray:
    return (bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, fp, copies) for each key of each fingerprint."""
    for batch in batches:
        bits = batch["fp"].to_numpy(np.int64).view(np.uint64)
        near = [nearby_codewords(_cut(bits, *segment)) for segment in _SEGMENTS]
        for kind, (segment, equal) in enumerate(_KEYS):
            exact = np.full(len(bits), kind)
            for start, width in equal:
                exact = exact << width | _cut(bits, start, width)
            codewords, used = near[segment]
            rows, columns = np.nonzero(used)
            yield pd.DataFrame({
                "key": exact[rows] << 12 | codewords[rows, columns],
                "fp": batch["fp"].to_numpy()[rows],
                "copies": batch["copies"].to_numpy()[rows],
            })


def _apart(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _with_sets(members: DataFrame, fp: str) -> DataFrame:
    """Each of ``members`` once for every set of bits, with the number and the value of the set."""
    masks = [F.lit(mask if mask < 1 << 63 else mask - (1 << 64)) for mask in _SETS]
    return members.select("*", F.posexplode(F.array(*(F.col(fp).bitwiseAND(m) for m in masks))).alias("set", "value"))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``fingerprints`` (distinct fp, copies) within three bits.

    Not every close pair is returned, but any two close fingerprints are connected.
    """
    members = stored(fingerprints.mapInPandas(_keys, "key long, fp long, copies long"), "simhash-keys")
    met = stored(
        members.groupBy("key").agg(
            F.max(F.struct("copies", "fp"))["fp"].alias("hub"),
            F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("fp").alias("n"),
        ).where("n > 1"),
        "simhash-met",
    )
    direct = met.where((F.col("n") == 2) & (_apart("a", "b") <= MAX_BITS)).select("a", "b")
    crowded = stored(members.select("key", "fp").join(met.where("n > 2").select("key", "hub"), "key"), "simhash-crowded")
    spokes = crowded.where(_apart("fp", "hub").between(1, MAX_BITS)).select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    spokes = stored(spokes.union(direct).distinct(), "simhash-spokes")
    tied = connected_components(spokes).withColumnRenamed("node", "fp")
    tagged = stored(
        crowded.drop("hub").join(tied, "fp", "left").withColumn("component", F.coalesce("component", "fp")),
        "simhash-tagged",
    )
    main = (
        tagged.groupBy("key", "component").agg(F.count("fp").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("n").alias("parts"))
        .where("parts > 1").select("key", "main")
    )
    mixed = stored(tagged.join(main, "key"), "simhash-mixed")
    outside = mixed.where("component != main").select("key", F.col("fp").alias("a"), F.col("component").alias("own"))
    inside = mixed.select("key", F.col("fp").alias("b"), "component")
    bridges = (
        _with_sets(inside, "b").join(_with_sets(outside, "a"), ["key", "set", "value"])
        .where((F.col("own") != F.col("component")) & (_apart("a", "b") <= MAX_BITS))
    )
    return spokes.union(bridges.select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``key`` reachable over links of at most three
    differing bits. Null and empty texts have fingerprint 0 and are linked like
    others. Rows with equal keys are kept; a row without key gets its group's id.
    """
    compute = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)), "long")
    prints = stored(docs.select(F.col(key).alias("id"), compute(F.col(text)).alias("fp")), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")), "simhash-distinct")
    linked = connected_components(linked_fingerprints(distinct.select("fp", "copies")))
    grouped = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = stored(grouped.join(firsts, "component").select("fp", "component_id"), "simhash-groups")
    return prints.join(owners, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` without near duplicates: each group keeps the document with the smallest doc_id.

    Rows without doc_id are kept.
    """
    groups = near_duplicates(docs, shingle)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, source_dir, "documents"))
