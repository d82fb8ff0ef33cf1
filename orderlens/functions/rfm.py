"""RFM scoring expressions: quartile buckets from exact ranks, codes and labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels by three-digit RFM code, highest threshold first.
SEGMENT_THRESHOLDS = [
    (400, "Champions"),
    (300, "Loyal"),
    (200, "Potential Loyalists"),
    (100, "At Risk"),
]
LOWEST_SEGMENT = "Lost"


def quartile_bucket(rank: Column | str, n: Column | str) -> Column:
    """Quartile 1..4 of a 1-based rank among n rows.

    Cuts at ranks 1 + k(n-1)/4, closed on the right, the way quantile cuts over
    ranks 1..n split them: bucket = max(1, (4(rank-1) + n - 2) div max(n-1, 1)).
    Unlike ``ntile(4)`` this puts the short quartiles in the middle when n mod 4
    is 2 or 3. One row gets bucket 1.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    m = F.col(n) if isinstance(n, str) else n
    numerator = F.lit(4) * (r - F.lit(1)) + m - F.lit(2)
    denominator = F.greatest(m - F.lit(1), F.lit(1))
    return F.greatest(F.lit(1), F.floor(numerator / denominator)).cast("int")


def first_rank(bucket: int, n: int) -> int:
    """The least 1-based rank among ``n`` > 1 rows whose quartile is at least ``bucket``."""
    return 1 + math.ceil((bucket * (n - 1) - n + 2) / 4)


def rfm_code(r_score: Column | str, f_score: Column | str, m_score: Column | str) -> Column:
    r, f, m = (F.col(c) if isinstance(c, str) else c for c in (r_score, f_score, m_score))
    return (F.lit(100) * r + F.lit(10) * f + m).cast("int")


def segment_label(code: Column | str) -> Column:
    """Segment name for a three-digit code; only the hundreds digit can reach a threshold."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for threshold, label in SEGMENT_THRESHOLDS:
        expr = F.when(c >= threshold, label) if expr is None else expr.when(c >= threshold, label)
    return expr.otherwise(LOWEST_SEGMENT)
