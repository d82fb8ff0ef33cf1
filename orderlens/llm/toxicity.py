"""Toxicity scores from FTRL-proximal logistic regression.

Features are hashed words, pairs of neighbouring words and skip-grams (pairs
with one or two words between them). Every coordinate has its own learning
rate, and the L1 penalty keeps weights at exactly zero until the evidence for
them is strong, so the trained model is a short list of (feature, weight) that
travels to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_features
from orderlens.llm.tables import bounded_sample, held_out, read

BITS = 20
SHARD_ROWS = 2000
CALIBRATING = -1

_WORD_BYTES = np.zeros(256, np.uint64)
_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
_BYTE_VALUES = _WORD_BYTES * (np.arange(256, dtype=np.uint64) + np.uint64(7))
_PRIME = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(0x100000001B3, -1, 2**64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(byte_features.SLICE, _PRIME))
_INVERSE_POWERS = np.cumprod(np.full(byte_features.SLICE, _INVERSE))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word (a run of letters and digits), in order and without case."""
    data = text.lower().encode("utf-8", "replace")
    found, start = [], 0
    while start < len(data):
        end = start + byte_features.SLICE
        if end < len(data):  # end the slice between words
            cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
            end = cut + 1 if cut > start else end
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)
        inside = _WORD_BYTES[part].astype(bool)
        first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(first):
            sums = np.add.reduceat(_BYTE_VALUES[part] * _POWERS[: len(part)], first)
            found.append(sums * _INVERSE_POWERS[first])
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def feature_ids(text: str | None) -> np.ndarray:
    """Hashed ids of a text's words, word pairs and skip-grams, repeats included."""
    words = word_hashes(text or "")
    parts = [words * _MIX]
    for gap in (1, 2, 3):
        if len(words) > gap:
            parts.append((words[:-gap] * np.uint64(2 * gap + 1) + (words[gap:] ^ np.uint64(gap)) * _PRIME) * _MIX)
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 3.0,
         beta: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes over the examples (arrays of distinct feature ids)."""
    size = (1 << BITS) + 1  # the bias is the last coordinate and has no L1 penalty
    z, n = np.zeros(size), np.zeros(size)

    def weights(ids: np.ndarray) -> np.ndarray:
        pull = np.where(ids == size - 1, 0.0, l1)
        kept = np.abs(z[ids]) > pull
        return np.where(kept, -(z[ids] - np.sign(z[ids]) * pull) / ((beta + np.sqrt(n[ids])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for ids, label in zip(examples, labels):
            ids = np.append(ids, size - 1)
            w = weights(ids)
            gradient = byte_features.sigmoid(w.sum()) - label
            step = (np.sqrt(n[ids] + gradient**2) - np.sqrt(n[ids])) / alpha
            z[ids] += gradient - step * w
            n[ids] += gradient**2
    final = weights(np.arange(size))
    return final[:-1], float(final[-1])


@dataclass
class ToxicityModel:
    """Sparse weights (sorted feature ids and their weights) and the calibration of their sum."""

    ids: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def sums(self, texts: pd.Series) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.ids] = self.weights
        known = dense != 0
        features = (feature_ids(text) for text in texts)
        return np.array([dense[np.unique(ids[known[ids]])].sum() for ids in features], float)

    def score(self, texts: pd.Series) -> pd.Series:
        return pd.Series(byte_features.sigmoid(self.slope * self.sums(texts) + self.offset))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        max_rows: int = 14000) -> ToxicityModel:
    """Learn from at most about ``max_rows`` labelled rows, chosen by a hash of ``key``.

    A fifth of the sample is kept aside. The rest is dealt to shards of about
    ``SHARD_ROWS`` rows that learn side by side; the model is the mean of theirs,
    calibrated on the rows kept aside. Rows without a label are not learned
    from, null texts count as empty. If a class has no examples, every score is
    near the share of toxic rows (one half without any rows).
    """
    usable = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(label).cast("int").alias("y"))
    sample = bounded_sample(usable.where("y is not null"), "k", max_rows)
    shards = max(1, sample.select("k").count() // SHARD_ROWS)
    draw = F.xxhash64("k", F.lit("shard"))
    dealt = sample.withColumn(
        "shard", F.when(F.pmod(draw, F.lit(5)) == 0, CALIBRATING).otherwise(F.pmod(F.shiftright(draw, 8), F.lit(shards)))
    )

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["k", "y"])
        weights, _ = ftrl([np.unique(feature_ids(t)) for t in rows["t"]], rows["y"].to_numpy(float))
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"id": kept, "w": weights[kept] / shards})

    learned = (
        dealt.where(F.col("shard") != CALIBRATING).groupBy("shard").applyInPandas(learn, "id int, w double")
        .groupBy("id").agg(F.sum("w").alias("w")).toPandas().sort_values("id")
    )
    model = ToxicityModel(learned["id"].to_numpy(np.int32), learned["w"].to_numpy(np.float32))
    sums = F.pandas_udf(lambda texts: pd.Series(model.sums(texts)), "double")
    aside = dealt.where(F.col("shard") == CALIBRATING).select(sums("t").alias("s"), "y").toPandas()
    if len(aside):
        model.slope, model.offset = byte_features.calibrate(aside["s"].to_numpy(float), aside["y"].to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5).

    Null texts count as empty and get the lowest evidence, not a null score. Columns of
    ``docs`` of the same names are replaced.
    """
    estimate = F.pandas_udf(lambda texts: model.score(texts), "double")
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, estimate(F.col(text)).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    labels = read(spark, source_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    model = fit(docs.where(~held_out()).join(labels, "doc_id"))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
