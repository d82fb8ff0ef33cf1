"""Lookups by a key that a few values dominate.

A join deals all rows of a key to one task. Here the few keys with many rows are
found first, by a sketch over the key column alone. Only their rows are spread over
``SALTS`` tasks by another column, and only their lookup rows are repeated for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
HOT_SHARE = 0.01  # of all rows; at most 1 / HOT_SHARE keys can have it
TRACKED = 10_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Values of ``key`` that about ``share`` of the rows of ``df`` have, or more."""
    known = df.select(key).where(F.col(key).isNotNull())
    top = known.agg(F.expr(f"approx_top_k({key}, {round(1 / share)}, {TRACKED})").alias("top"), F.count(key).alias("rows")).first()
    return [r["item"] for r in top["top"] or () if r["count"] >= share * top["rows"]]


def salted_join(
    df: DataFrame, table: DataFrame, key: str, spread: str, how: str = "left", hot: Sequence | None = None
) -> DataFrame:
    """Join ``df`` with ``table``, which has few rows for each ``key``.

    ``how`` keeps rows of ``df``: left, inner, left_semi or left_anti. ``spread`` is
    a column of ``df`` with many values. ``hot`` are the keys to spread; without it they are looked
    for in ``df``, which costs another pass, so give those of a table it comes from where ``df`` is no plain scan.
    """
    dominant = F.col(key).isin(list(hot_keys(df, key) if hot is None else hot))
    salts = F.when(dominant, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = table.withColumn("_salt", F.explode(salts))
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")  # rows without a key match nothing, wherever they go
    salted = df.withColumn("_salt", F.when(dominant | F.col(key).isNull(), salt).otherwise(0))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def salted_lookup(
    df: DataFrame, keys: DataFrame, key: str, spread: str, how: str = "left", flag: str | None = None, hot: Sequence | None = None
) -> DataFrame:
    """Join ``df`` with the distinct values of ``key`` in ``keys``.

    With ``how`` left, ``flag`` is true where the value is known and null elsewhere.
    """
    known = keys.select(key).distinct()
    if flag:
        known = known.withColumn(flag, F.lit(True))
    return salted_join(df, known, key, spread, how, hot)
