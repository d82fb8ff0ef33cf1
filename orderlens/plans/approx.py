"""Approximate answers for very large order histories: distinct buyers per day
(HyperLogLog++), order value quantiles (Greenwald-Khanna), best sellers
(frequent-items sketch) and RFM scores from approximate quartile cut points.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.rfm import first_rank, rfm_code, segment_label
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.rfm import SCORE_COLUMNS
from orderlens.plans.warehouse import customer_metrics, fact_orders
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import ShopTables

QUANTILE_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_buyers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_buyers")
    )


def approx_order_value_quantiles(
    fact: DataFrame, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Rank error at most n / accuracy; no rows for an empty fact."""
    probs = [float(p) for p in probabilities]
    values = fact.agg(
        F.percentile_approx(F.col("total_amount").cast("double"), probs, accuracy).alias("_q")
    )
    return (
        values.where(F.col("_q").isNotNull())
        .select(F.posexplode("_q").alias("_i", "order_value"))
        .select(
            F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("probability"),
            F.col("order_value").cast("double").alias("order_value"),
        )
    )


def approx_top_products(
    order_items: DataFrame, report_share: float = 0.0075, tracked: int = 10_000
) -> DataFrame:
    """Products on at least ``report_share`` of the lines naming a product.

    One mergeable summary of at most ``tracked`` counters per task keeps counts
    within 0.05% of all lines, so products on 1% of lines are always reported and
    products under 0.5% never are.
    """
    at_most = math.ceil(1 / report_share) + 1
    summary = order_items.where("product_id is not null").agg(
        F.expr(f"approx_top_k(product_id, {at_most}, {tracked})").alias("top"), F.count("product_id").alias("total")
    )
    return (
        summary.select("total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(report_share) * F.col("total"))
        .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("approx_lines"))
    )


def _at_or_after(measure: str, cut: tuple, id_col: str = "customer_id") -> Column:
    value, boundary_id = cut
    m = F.col(measure)
    return (m > F.lit(value)) | ((m == F.lit(value)) & (F.col(id_col) >= F.lit(boundary_id)))


def _cut_points(base: DataFrame, measures: list[str], targets: list[int], n: int, accuracy: int) -> dict:
    """Approximate (value, id) pair at each target rank of each measure.

    One pass finds values near the target ranks with ``percentile_approx``;
    one pass counts rows below and equal to each value; where a target falls
    inside a block of equal values, one more pass places it among the block's
    ids. Otherwise the value already sits at a block edge.
    """
    fractions = [min(1.0, max(0.0, (t - 0.5) / n)) for t in targets]
    found = base.agg(*[F.percentile_approx(m, fractions, accuracy).alias(m) for m in measures]).first()
    values = {m: list(found[m]) for m in measures}
    counted = base.agg(
        *[
            agg.alias(f"{m}:{i}:{kind}")
            for m in measures
            for i, v in enumerate(values[m])
            for kind, agg in (
                ("below", F.count_if(F.col(m) < F.lit(v))),
                ("equal", F.count_if(F.col(m) == F.lit(v))),
            )
        ]
    ).first()
    cuts, inside = {}, []
    for m in measures:
        for i, v in enumerate(values[m]):
            below, equal = counted[f"{m}:{i}:below"], counted[f"{m}:{i}:equal"]
            within = targets[i] - below
            if 1 <= within <= equal:
                inside.append(
                    F.percentile_approx(
                        F.when(F.col(m) == F.lit(v), F.col("customer_id")),
                        min(1.0, (within - 0.5) / equal),
                        accuracy,
                    ).alias(f"{m}:{i}")
                )
            else:
                cuts[(m, i)] = (v, -(2**63) if within <= 0 else 2**63 - 1)
    if inside:
        ids = base.agg(*inside).first()
        for m in measures:
            for i, v in enumerate(values[m]):
                if (m, i) not in cuts:
                    cuts[(m, i)] = (v, ids[f"{m}:{i}"])
    return cuts


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM scores from approximate quartile cut points, without any global sort.

    The three cut ranks of each measure are located by :func:`_cut_points`
    (at most three aggregation passes over the narrow measures); scores are
    then plain comparisons with the cut (value, id) pairs. Only customers whose
    rank lies within about n / accuracy of a cut can get a neighbouring score.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    measures = ["days_since_last_order", "total_orders", "total_spent"]
    base = metrics.select("customer_id", *measures).checkpoint()
    n = base.count()
    if n <= 1:
        scored = base.select(
            "customer_id", F.lit(4).alias("r_score"), F.lit(1).alias("f_score"), F.lit(1).alias("m_score")
        )
    else:
        targets = [first_rank(b, n) for b in (2, 3, 4)]
        cuts = _cut_points(base, measures, targets, n, accuracy)

        def bucket(m: str) -> Column:
            return sum((F.when(_at_or_after(m, cuts[(m, i)]), 1).otherwise(0) for i in range(3)), F.lit(1))

        scored = base.select(
            "customer_id",
            (F.lit(5) - bucket("days_since_last_order")).cast("int").alias("r_score"),
            bucket("total_orders").cast("int").alias("f_score"),
            bucket("total_spent").cast("int").alias("m_score"),
        )
    return (
        scored.withColumn("rfm_score", rfm_code("r_score", "f_score", "m_score"))
        .withColumn("rfm_segment", segment_label("rfm_score"))
        .select(*SCORE_COLUMNS)
    )


# ---------------------------------------------------------------- jobs


def approx_distinct_buyers_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_buyers_daily(ShopTables(spark, source_dir).orders)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return approx_order_value_quantiles(fact_orders(shop.orders, shop.order_items))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(ShopTables(spark, source_dir).order_items)


def approx_rfm_scores_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    metrics = customer_metrics(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)
    return approx_rfm_scores(metrics)
