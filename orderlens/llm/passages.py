"""Passages that several documents share, by content-defined chunking.

A gear hash rolls over each text and ends a chunk where its top bits are zero.
Chunk ends depend only on the last few bytes, so after an insertion the old
boundaries return and shared passages fall into equal chunks wherever they
stand. Chunks are compared by digest; neighbouring chunks that other documents
also have make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read, stored

LEAST_CHUNK = 8
LONGEST_CHUNK = 1024
CUT_BITS = 4  # a chunk ends after every 16 bytes on average, once it has LEAST_CHUNK
# Bytes of equal chunks in a row; single common lines are shorter. A shared text also needs some bytes
# before its first and after its last common boundary, so one just above this length can be missed.
LEAST_PASSAGE = 96

_SLICE = 1 << 20
_GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, dtype=np.uint16)


def _candidate_ends(data: bytes) -> Iterator[int]:
    """Places where the gear hash of the 16 bytes before them has its top bits zero."""
    for start in range(0, len(data), _SLICE):
        before = min(15, start)
        part = np.frombuffer(data, np.uint8, min(_SLICE, len(data) - start) + before, start - before)
        rolled = _GEAR[part]
        for width in (1, 2, 4, 8):  # doubling the bytes that the hash covers
            older = np.zeros_like(rolled)
            older[width:] = rolled[:-width]
            rolled = rolled + (older << np.uint16(width))
        ends = np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + (start - before + 1)
        yield from ends[ends > start].tolist()


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``, the last being its length."""
    found, last = [], 0
    for end in _candidate_ends(data):
        while end - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            found.append(last)
        if end - last >= LEAST_CHUNK:
            found.append(end)
            last = end
    while len(data) - last > LONGEST_CHUNK:
        last += LONGEST_CHUNK
        found.append(last)
    return found + [len(data)] if len(data) > last else found


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, starts, ends, digests = [], [], [], []
        for key, text in zip(batch["doc_id"], batch["text"]):
            data = text.encode("utf-8", "replace")
            cut = chunk_ends(data)
            begin = [0, *cut][:-1]
            ids.append(np.full(len(cut), key, np.int64))
            starts += begin
            ends += cut
            digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(begin, cut)]
        if ids:
            yield pd.DataFrame({
                "doc_id": np.concatenate(ids), "start": np.array(starts, np.int32), "end": np.array(ends, np.int32),
                "digest": np.array(digests, np.uint64).view(np.int64),
            })


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage of ``docs`` (doc_id, text) that another document has too.

    One row per occurrence: doc_id, ``start`` and ``end`` (byte offsets in the UTF-8
    text), ``first_doc_id`` (the smallest id that has part of it, or the document's
    own where it keeps the passage) and ``first``, true where it does. Each chunk is
    kept by the smallest id that has it, so no text is lost everywhere. Passages of fewer than
    ``LEAST_PASSAGE`` bytes and repeats within one document do not count. Rows
    without text or id have no passages; rows with equal ids are one document.
    """
    usable = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    chunks = stored(usable.mapInPandas(_chunks, "doc_id long, start int, end int, digest long"), "passage-chunks")
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    shared = stored(owners.where("owner != last").select("digest", "owner"), "shared-chunks")
    found = chunks.join(shared, "digest").dropDuplicates(["doc_id", "start"]).repartition("doc_id")
    parts = _joined(found.withColumn("first", F.col("owner") == F.col("doc_id")))
    # A short part that an earlier document has too is no repeat of its own, so it stays with the text around it.
    kept = F.col("first") | (F.col("end") - F.col("start") < LEAST_PASSAGE)
    return (
        _joined(parts.withColumn("first", kept)).where(F.col("end") - F.col("start") >= LEAST_PASSAGE)
        .select("doc_id", "start", "end", F.when(F.col("first"), F.col("doc_id")).otherwise(F.col("owner")).alias("first_doc_id"), "first")
    )


def _joined(spans: DataFrame) -> DataFrame:
    """Neighbouring ``spans`` (doc_id, start, end, owner, first) of a document joined where ``first`` is the same."""
    before = Window.partitionBy("doc_id", "first").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = spans.withColumn("run", F.col("end") - F.sum(F.col("end") - F.col("start")).over(before))
    return runs.groupBy("doc_id", "first", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("owner").alias("owner")
    ).drop("run")


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out, except in the document that has it first."""
    spans = passages.where("not first").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, found in zip(texts, spans):
            if text is not None and found is not None:
                data, last, parts = text.encode("utf-8", "replace"), 0, []
                for span in found:
                    parts.append(data[last : span["start"]])
                    last = span["end"]
                text = b"".join([*parts, data[last:]]).decode("utf-8", "ignore")
            kept.append(text)
        return pd.Series(kept, dtype=object)

    joined = docs.join(spans, "doc_id", "left")
    changed = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans"))
    return joined.withColumn("text", changed).select(docs.columns)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage that documents share, once per document."""
    return repeated_passages(read(spark, source_dir, "documents"))
