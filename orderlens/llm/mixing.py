"""Document rates that bring a mixture of domains to target weights.

Documents need not belong to one domain: a word classifier, kept as a table and
learned from labelled documents, gives each document a share in every domain.
Projected-gradient least squares then finds a nonnegative rate for each document
so that the expected tokens per domain match the targets. Every step is an
aggregate over all documents that returns one number per domain or pair of
domains, and the rates themselves are column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read, sample_of_each, stored

VOCABULARY = 2000
EVIDENCE = 20  # a text counts as much as this many of its known words, so mixed texts keep mixed shares
TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _words(df: DataFrame, *keep: str) -> DataFrame:
    """A row for each word of ``text`` (one with a null word for texts without any)."""
    words = F.filter(F.split(F.lower("text"), r"[\s\p{Punct}]+"), lambda w: w != "")
    return df.select(*keep, F.explode_outer(words).alias("word"))


def domain_words(labelled: DataFrame, max_rows: int = 4000) -> tuple[list[str], list[float], DataFrame]:
    """The domains of ``labelled`` (doc_id, text, domain), their shares, and a classifier table.

    The table holds the ``VOCABULARY`` words that tell domains apart best, each
    with its log-likelihood in every domain (w0, w1, ...). It is learned from
    about ``max_rows`` rows and some of every domain; rows without a domain are ignored.
    """
    sample, rates = sample_of_each(labelled, "doc_id", "domain", max_rows)
    counts = stored(_words(sample, "domain").where("word is not null").groupBy("word", "domain").agg(F.count("word").alias("n")), "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    domains, everything = sorted(totals), sum(totals.values())
    shares = [totals[d] / everything for d in domains]
    per_word = counts.groupBy("word").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)).alias(f"n{k}") for k, d in enumerate(domains))
    )
    likely = [F.log((F.col(f"n{k}") + s) / (totals[d] + 1)) for k, (d, s) in enumerate(zip(domains, shares))]
    telling = sum((F.col(f"n{k}") * (likely[k] - F.log(F.col("n") / everything)) for k in range(len(domains))), F.lit(0.0))
    best = per_word.orderBy(telling.desc(), "word").limit(VOCABULARY)
    real = [totals[d] / rates[d] for d in domains]  # rare domains are sampled more densely
    return domains, [n / sum(real) for n in real], stored(best.select("word", *(x.alias(f"w{k}") for k, x in enumerate(likely))), "domain-model")


def memberships(docs: DataFrame, domains: list[str], shares: list[float], model: DataFrame) -> DataFrame:
    """(doc_id, tokens, p0, p1, ...): words of each document and its share in every domain.

    Texts without known words get the domains' overall shares. The model table has
    at most ``VOCABULARY`` rows, so every task can hold it.
    """
    known = _words(docs, "doc_id").join(F.broadcast(model), "word", "left")
    summed = known.groupBy("doc_id").agg(
        F.count("word").alias("tokens"), F.count("w0").alias("known"), *(F.sum(f"w{k}").alias(f"s{k}") for k in range(len(domains)))
    )
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("known", F.lit(1)))
    logits = [F.coalesce(F.col(f"s{k}") * weight, F.lit(0.0)) + float(np.log(s)) for k, s in enumerate(shares)]
    summed = summed.select("doc_id", "tokens", *(x.alias(f"l{k}") for k, x in enumerate(logits)))
    most = F.greatest(*(f"l{k}" for k in range(len(domains)))) if len(domains) > 1 else F.col("l0")
    parts = summed.select("doc_id", "tokens", *(F.exp(F.col(f"l{k}") - most).alias(f"e{k}") for k in range(len(domains))))
    total = sum((F.col(f"e{k}") for k in range(len(domains))), F.lit(0.0))
    return parts.select("doc_id", "tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(domains))))


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0, steps: int = 30, tolerance: float = 1e-4) -> Column:
    """The rate of each row of ``members`` as a column expression.

    Starts from rate 1 and moves the expected domain totals towards ``weights``,
    with every rate at ``least`` or more. The total stays that of the corpus, or,
    if ``least`` is 1, grows until no domain has to shrink.
    """
    k = len(weights)
    share = [F.col(f"p{i}") for i in range(k)]

    def totals(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        movable = F.when(rate > least, F.col("tokens")).otherwise(0)
        row = members.select("*", rate.alias("rate"), movable.alias("free")).agg(
            *(F.sum(F.col("tokens") * F.col("rate") * p) for p in share),
            *(F.sum(F.col("free" if least < 1 else "tokens") * a * b) for a in share for b in share),
        ).first()
        numbers = np.array([x or 0.0 for x in row], float)
        return numbers[:k], numbers[k:].reshape(k, k)

    rate = F.lit(1.0)
    now, spread = totals(rate)
    goal = np.array(weights) / sum(weights) * now.sum()
    if least >= 1:
        goal *= max(1.0, max((n / g for n, g in zip(now, goal) if g > 0), default=1.0))
    for _ in range(steps):
        if np.abs(goal - now).sum() <= tolerance * goal.sum():
            break
        move = np.linalg.lstsq(spread, goal - now, rcond=1e-9)[0]
        rate = F.greatest(F.lit(float(least)), sum((p * float(m) for p, m in zip(share, move)), rate))
        now, spread = totals(rate)
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """doc_id, tokens, domain shares, ``rate`` and ``copies`` for every doc_id of ``docs``.

    ``targets`` weighs the domains of ``labelled``; domains not named there get
    weight 0, and one named there that no labelled row has is an error. The tokens of rows
    with one doc_id add up. ``copies`` is the rate rounded up or down by a hash of doc_id, so its
    expected value is the rate. Null and empty texts have no tokens and do not sway the
    fit. Without labelled rows or targets every rate is 1.
    """
    domains, shares, model = domain_words(labelled)
    unknown = [d for d, weight in targets.items() if weight and domains and d not in domains]
    if unknown:
        raise ValueError(f"no labelled row has domain {', '.join(unknown)}")
    weights = [float(targets.get(d, 0.0)) for d in domains]
    if not sum(weights):
        return docs.select("doc_id").distinct().select(
            "doc_id", F.lit(None).cast("long").alias("tokens"), F.create_map().cast("map<string,double>").alias("domains"),
            F.lit(1.0).alias("rate"), F.lit(1).cast("long").alias("copies"),
        )
    members = stored(memberships(docs, domains, shares, model), "domain-members")
    rate = fit_rates(members, weights, least)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return members.select(
        "doc_id", "tokens", F.create_map(*(x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{k}")))).alias("domains"), rate.alias("rate")
    ).withColumn("copies", F.floor(F.col("rate") + draw).cast("long"))


def present(targets: Mapping[str, float], labelled: DataFrame) -> dict[str, float]:
    """Those of ``targets`` that some row of ``labelled`` has; the others leave their share to them."""
    found = {r["domain"] for r in labelled.where(F.col("domain").isin(list(targets))).select("domain").distinct().collect()}
    return {domain: weight for domain, weight in targets.items() if domain in found}


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as its ``copies``; rows without doc_id appear once."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    times = F.coalesce("copies", F.lit(1))
    again = F.when(times > 0, F.sequence(F.lit(1).cast("long"), times))
    joined = rows.join(rates.where("doc_id is not null").select("doc_id", "copies"), "doc_id", "left")
    return joined.select("row", F.explode(again)).select("row.*")


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's rate for a mixture with fixed shares of languages."""
    docs = read(spark, source_dir, "documents")
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing_rates(docs, labelled, present(TARGETS, labelled))
