"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one binary classifier over hashed
byte n-grams predicts each bit. A text's bit margins are compared with all
codewords; the loss of each bit counts by how well that bit's classifier does
on texts of the language in question, and the nearest codeword wins. A wrong
bit or two still leaves the right codeword nearest. If the second nearest is
almost as close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orderlens.llm import byte_features
from orderlens.llm.tables import held_out, read, sample_of_each

UNKNOWN = "und"
RESULT = "lang_pred string, score double, ambiguous boolean"


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """A codeword of -1/+1 bits for each class.

    Up to seven classes get every way of splitting them in two, which puts
    codewords as far apart as possible; more classes get the best of many random
    codes of about ten bits per doubling of the classes.
    """
    if classes < 2:
        return np.ones((classes, 1), np.float32)
    if classes <= 7:
        splits = np.arange(1, 2 ** (classes - 1))
        bits = (splits[None, :] >> np.arange(classes)[:, None]) & 1
        return (2 * bits - 1).astype(np.float32)
    draw = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(classes)))
    best, distance = None, -1
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (classes, width)).astype(np.float32)
        agreement = code @ code.T - 2 * width * np.eye(classes)
        if (closest := (width - agreement.max()) / 2) > distance and abs(code.sum(0)).max() < classes:
            best, distance = code, closest
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, the bit classifiers and how far to trust each bit per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    bins: int
    ambiguous_below: float = 0.2

    def margins(self, profiles: np.ndarray) -> np.ndarray:
        return profiles @ self.weights[:-1] + self.weights[-1]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Probability of each language from the weighted losses to its codeword."""
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.code[None], -30, 30)))
        distance = (loss * self.trust[None]).sum(2) * self.code.shape[1] ** 0.5
        closeness = np.exp(distance.min(1, keepdims=True) - distance)
        return closeness / closeness.sum(1, keepdims=True)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if text is None or not self.languages or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, True))
                continue
            profile = byte_features.ngram_profile(text.lower().encode("utf-8", "replace"), self.bins)
            chances = self.decode(self.margins(profile[None]))[0]
            best = int(chances.argmax())
            second = float(np.delete(chances, best).max()) if len(chances) > 1 else 0.0
            top = float(chances[best])
            rows.append((self.languages[best], top, top - second < self.ambiguous_below))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        max_rows: int = 4000, bins: int = 4096) -> LanguageModel:
    """Learn from about ``max_rows`` labelled rows, chosen by a hash of ``key``, and some of every language.

    Rows without a language or text are not learned from; without any, every
    text is predicted as unknown. Profiles are computed in tasks, and only
    the ``bins`` numbers of each of these rows reach the driver.
    """
    usable = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).dropna()

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "l": batch["l"],
                "p": [byte_features.ngram_profile(t.lower().encode("utf-8", "replace"), bins)
                      .astype(np.float16).tobytes() for t in batch["t"]],
                "k": batch["k"].astype("string"),
            })

    sample, _ = sample_of_each(usable, "k", "l", max_rows)
    sample = sample.mapInPandas(profiles, "l string, p binary, k string")
    rows = sorted(sample.collect(), key=lambda r: (r["k"], r["l"], bytes(r["p"])))
    languages = sorted({r["l"] for r in rows})
    if not rows:
        return LanguageModel([], codewords(0), np.zeros((bins + 1, 1), np.float32), np.ones((0, 1)), bins)
    features = np.stack([np.frombuffer(r["p"], np.float16) for r in rows]).astype(np.float32)
    truth = np.array([languages.index(r["l"]) for r in rows])
    code = codewords(len(languages))
    weights = byte_features.fit_logistic(features, (code[truth] > 0).astype(np.float32))
    model = LanguageModel(languages, code, weights, np.ones_like(code), bins)
    right = (model.margins(features) * code[truth]) > 0
    accuracy = np.stack([right[truth == c].mean(0) for c in range(len(languages))])
    trust = np.maximum(accuracy - 0.5, 0.01)
    model.trust = trust / trust.sum(1, keepdims=True)
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score 0. Columns of
    ``docs`` of the same names are replaced.
    """
    predict = F.pandas_udf(lambda texts: model.predict(texts), RESULT)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous", "_language")]
    return docs.select(*kept, predict(F.col(text)).alias("_language")).select(*kept, "_language.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the documents."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
