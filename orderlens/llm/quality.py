"""Quality scores by co-training two classifiers with different views of a page.

One classifier reads the text (hashed byte n-grams, case kept). The other never
sees words: it gets what describes the page, such as its length, lines, mix of
characters, how often words repeat, its language and source. Starting from the
labelled pages, each labels the unlabelled pages it is surest of for the other
to learn from, over a few rounds. Both are then calibrated on labelled pages
kept aside, and the mean of their log-odds scores every page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_features
from orderlens.llm.tables import bounded_sample, read

TEXT_BINS = 1024
CATEGORY_BINS = 32

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
_SENTENCE_MARK = np.isin(np.arange(256), [*b".,;:?!'\""])
_SYMBOL = ~(_SPACE | _DIGIT | _LETTER | _SENTENCE_MARK)


def page_features(data: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Numbers that describe a page without its words."""
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    total, letters, lines = max(len(data), 1), max(bytes_seen[_LETTER].sum(), 1), data.count(b"\n") + 1
    numbers = [
        np.log1p(len(data)) / 10,
        np.log1p(len(data) / lines) / 10,
        bytes_seen[_UPPER].sum() / letters,
        bytes_seen[_DIGIT].sum() / total,
        bytes_seen[_SYMBOL].sum() / total * 5,
        bytes_seen[_SENTENCE_MARK].sum() / total * 5,
        len(words) / total * 3,
        np.log1p(len(words) / max(len(set(words)), 1)),
        float(not words),
    ]
    categories = np.zeros(CATEGORY_BINS)
    for value in (f"lang={lang}", f"source={source}"):
        categories[crc32(value.encode("utf-8", "replace")) % CATEGORY_BINS] = 0.3
    return np.concatenate([numbers, categories]).astype(np.float32)


def views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The text view and the page view of each row of (text, lang, source)."""
    encoded = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
    text = [byte_features.ngram_profile(data, TEXT_BINS) for data in encoded]
    page = [page_features(*row) for row in zip(encoded, batch["lang"], batch["source"])]
    return np.stack(text), np.stack(page)


@dataclass
class QualityModel:
    """Weights of both views, and slope and offset that calibrate each view's log-odds."""

    weights: list[np.ndarray] = field(default_factory=list)
    calibration: list[tuple[float, float]] = field(default_factory=list)
    prior: float = 0.5

    def log_odds(self, view: int, features: np.ndarray) -> np.ndarray:
        slope, offset = self.calibration[view]
        return slope * (features @ self.weights[view][:-1, 0] + self.weights[view][-1, 0]) + offset

    def score(self, batch: pd.DataFrame) -> pd.DataFrame:
        if not self.weights:
            return pd.DataFrame({c: np.full(len(batch), self.prior) for c in ("text_score", "page_score", "score")})
        text, page = (self.log_odds(i, x) for i, x in enumerate(views(batch)))
        return pd.DataFrame({
            "text_score": byte_features.sigmoid(text),
            "page_score": byte_features.sigmoid(page),
            "score": byte_features.sigmoid((text + page) / 2),
        }).astype(float)


def co_train(labelled: list[np.ndarray], labels: np.ndarray, unlabelled: list[np.ndarray],
             rounds: int = 4, share: float = 0.1, sure: float = 0.95) -> QualityModel:
    """Train both views, exchanging confident labels for ``rounds`` rounds.

    In each round a view labels up to ``share`` of the unlabelled pages for the
    other view: the surest ones of each class, in the classes' proportion, and
    only where it is at least ``sure``.
    """
    prior = float(labels.mean()) if len(labels) else 0.5
    aside = np.arange(len(labels)) % 4 == 0
    if min(labels[~aside].sum(), (1 - labels[~aside]).sum()) < 1 or len(set(labels[aside])) < 2:
        return QualityModel(prior=prior)
    known = [x[~aside] for x in labelled]
    lent: list[dict[int, int]] = [{}, {}]  # per view: unlabelled row -> label given by the other view
    weights: list[np.ndarray] = [np.empty(0)] * 2
    for turn in range(rounds + 1):
        for view in (0, 1):
            rows = np.array(list(lent[view]), int)
            x = np.concatenate([known[view], unlabelled[view][rows]]) if len(rows) else known[view]
            y = np.concatenate([labels[~aside], list(lent[view].values())])
            weights[view] = byte_features.fit_logistic(x, y[:, None].astype(np.float32), epochs=15)
        if turn == rounds or not len(unlabelled[0]):
            break
        for view, other in ((0, 1), (1, 0)):
            chance = byte_features.sigmoid(unlabelled[view] @ weights[view][:-1, 0] + weights[view][-1, 0])
            for label, part in ((1, prior), (0, 1 - prior)):
                confidence = chance if label else 1 - chance
                surest = np.argsort(-confidence, kind="stable")[: int(np.ceil(share * part * len(chance)))]
                lent[other].update({int(i): label for i in surest if confidence[i] >= sure})
    raw = [labelled[v][aside] @ weights[v][:-1, 0] + weights[v][-1, 0] for v in (0, 1)]
    return QualityModel(weights, [byte_features.calibrate(r, labels[aside]) for r in raw], prior)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, max_unlabelled: int = 4000) -> QualityModel:
    """Co-train on a bounded sample of ``docs`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality).

    Features are computed in tasks; what reaches the driver is bounded by the two
    limits. Null labels count as unlabelled. If a class has no examples, every
    page scores the share of good labels (one half without labels).
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("y")).where("y is not null")
    rows = docs.select("doc_id", "text", "lang", "source")
    good = bounded_sample(rows.join(known, "doc_id"), "doc_id", max_labelled)
    rest = bounded_sample(rows.join(known, "doc_id", "left_anti"), "doc_id", max_unlabelled)

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                text, page = views(batch)
                yield pd.DataFrame({"k": batch["doc_id"].astype("string"), "y": batch["y"],
                                    "t": [x.astype(np.float16).tobytes() for x in text],
                                    "p": [x.astype(np.float16).tobytes() for x in page]})

    both = good.unionByName(rest.withColumn("y", F.lit(-1)))
    got = both.mapInPandas(featurize, "k string, y int, t binary, p binary").collect()
    got.sort(key=lambda r: (r["y"] < 0, crc32((r["k"] or "").encode()), r["k"] or "", bytes(r["t"])))
    y = np.array([r["y"] for r in got], int)
    if not (y >= 0).any():
        return QualityModel()
    both_views = [np.stack([np.frombuffer(r[c], np.float16) for r in got]).astype(np.float32) for c in ("t", "p")]
    return co_train([x[y >= 0] for x in both_views], y[y >= 0], [x[y < 0] for x in both_views])


def scores(model: QualityModel) -> Column:
    """The scores of a page, from its columns text, lang and source."""
    estimate = F.pandas_udf(
        lambda text, lang, source: model.score(pd.DataFrame({"text": text, "lang": lang, "source": source})),
        "text_score double, page_score double, score double",
    )
    return estimate("text", "lang", "source")


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score`` and ``score``, the chance that a page is good.

    Null texts count as empty; null languages and sources are values of their
    own. Columns of ``docs`` of the same names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text_score", "page_score", "score", "_quality")]
    return docs.select(*kept, scores(model).alias("_quality")).select(*kept, "_quality.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, and whether to keep it (a score of at least one half)."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    scored = score(docs, fit(docs, read(spark, source_dir, "labels")))
    return scored.select("doc_id", "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))
