"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept. Low-quality documents, near
duplicates and documents holding benchmark items go; documents of
under-represented languages are repeated; the rest is written as token files.

Null texts count as empty, and empty texts as copies of each other. A document that is
listed twice stays so, unless it is a copy of another. Rows without doc_id are no copies
and hold no benchmark items. Empty tables give empty results, and further columns
are kept as they are up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, mixing, quality, simhash, token_files
from orderlens.llm.tables import read, stored

#: Shares of tokens by language. No document is left out to reach them.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def keep_good_pages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; without labels, all of them."""
    model = quality.fit(docs, read(spark, source_dir, "labels"))
    return docs.where(quality.scores(model)["score"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_leaks(docs, read(spark, source_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document at least once, and more often where its language is short of tokens.

    Languages that no document has leave their share to the others.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    weights = mixing.present(LANGUAGE_WEIGHTS, labelled)
    return mixing.mixed(docs, mixing.mixing_rates(docs, labelled, weights, least=1.0))


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of the documents, described by position, length and checksum."""
    return token_files.tokenized(docs)


STAGES = [
    ("quality classifier", keep_good_pages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mixing", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
