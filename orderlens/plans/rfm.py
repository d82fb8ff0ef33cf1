"""RFM (recency, frequency, monetary) scoring of all customers and the
segment reports built on it.

Each customer is ranked 1..n by recency (days since last order), frequency
(order rows) and spend, ties broken by ascending ``customer_id``; ranks become
quartile scores (recency reversed), a three-digit code and a segment label.
Ranks are exact and global but never funnel all customers through one task:
see :mod:`orderlens.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.money import amount_or_zero, mean_as_double, ratio
from orderlens.functions.rfm import quartile_bucket, rfm_code, segment_label
from orderlens.operators.ranking import exact_rank, rank_quartiles
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.warehouse import (
    CUSTOMER_METRICS_SQL,
    FACT_ORDERS_SQL,
    customer_metrics,
    fact_orders,
    segment_shares,
)
from orderlens.sources.tables import ShopTables

SCORE_COLUMNS = ["customer_id", "r_score", "f_score", "m_score", "rfm_score", "rfm_segment"]


def rank_customers(metrics: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add r_rank, f_rank, m_rank (1..n, ties by customer_id) and n per group."""
    ranked = exact_rank(
        metrics,
        ["days_since_last_order", "customer_id"],
        group_by=group_by,
        rank_col="r_rank",
        count_col="n",
    )
    ranked = exact_rank(ranked, ["total_orders", "customer_id"], group_by=group_by, rank_col="f_rank")
    return exact_rank(ranked, ["total_spent", "customer_id"], group_by=group_by, rank_col="m_rank")


def score_ranks(ranked: DataFrame) -> DataFrame:
    """Quartile scores, code and label from r/f/m ranks and n."""
    return (
        ranked.withColumn("r_score", (F.lit(5) - quartile_bucket("r_rank", "n")).cast("int"))
        .withColumn("f_score", quartile_bucket("f_rank", "n"))
        .withColumn("m_score", quartile_bucket("m_rank", "n"))
        .withColumn("rfm_score", rfm_code("r_score", "f_score", "m_score"))
        .withColumn("rfm_segment", segment_label("rfm_score"))
    )


def score_customers(metrics: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Metrics plus ranks, scores and segment for every row."""
    return score_ranks(rank_customers(metrics, group_by))


def segment_customers(metrics: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Metrics plus ``rfm_segment``, which depends on the recency score alone, so that few customers need a rank."""
    scored = rank_quartiles(metrics, "days_since_last_order", "customer_id", group_by, "r_quartile")
    r_score = F.lit(5) - F.col("r_quartile")
    return scored.withColumn("rfm_segment", segment_label(rfm_code(r_score, F.lit(1), F.lit(1)))).drop("r_quartile")


class CustomerScores:
    """Customer measures and RFM scores of one shop at one ``as_of``, computed once."""

    def __init__(self, shop: ShopTables, as_of: dt.date | str = EXTRACT_DATE):
        self.shop = shop
        self.as_of = as_of
        self._scored: DataFrame | None = None
        self._segmented: DataFrame | None = None

    @property
    def metrics(self) -> DataFrame:
        fact = fact_orders(self.shop.orders, self.shop.order_items)
        return customer_metrics(self.shop.customers, fact, self.as_of)

    @property
    def scored(self) -> DataFrame:
        """Metrics, ranks, scores and segment per customer (materialised by the ranking)."""
        if self._scored is None:
            self._scored = score_customers(self.metrics)
        return self._scored

    @property
    def segmented(self) -> DataFrame:
        """Metrics and segment per customer (materialised by the ranking)."""
        if self._segmented is None:
            self._segmented = segment_customers(self.metrics)
        return self._segmented

    def dim_customers(self) -> DataFrame:
        return dim_customers(self.shop.customers, self.segmented)


def dim_customers(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """Contact attributes, tier, measures, segment and recency per customer."""
    measures = scored.select(
        "customer_id", "total_orders", "total_spent", "rfm_segment", "days_since_last_order"
    )
    return customers.join(measures, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "state",
        "customer_segment",
        "total_orders",
        "total_spent",
        "rfm_segment",
        "days_since_last_order",
    )


def segment_distribution(scored: DataFrame) -> DataFrame:
    """Customers and share per segment, largest first."""
    return segment_shares(scored, "rfm_segment", "customers").orderBy(F.desc("customers"), "rfm_segment")


def segment_profile(scored: DataFrame) -> DataFrame:
    """Mean spend, mean order count and size per segment, by segment name."""
    return (
        scored.groupBy("rfm_segment")
        .agg(
            mean_as_double("total_spent").alias("avg_total_spent"),
            mean_as_double("total_orders").alias("avg_total_orders"),
            F.count(F.lit(1)).cast("long").alias("customers"),
        )
        .orderBy("rfm_segment")
    )


def rfm_cell_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("rfm_score", "r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )


def segment_tier_matrix(customers: DataFrame, scored: DataFrame) -> DataFrame:
    tiers = customers.select("customer_id", "customer_segment")
    return (
        scored.select("customer_id", "rfm_segment", "total_spent")
        .join(tiers, "customer_id", "inner")
        .groupBy("rfm_segment", "customer_segment")
        .agg(
            F.count(F.lit(1)).cast("long").alias("customers"),
            mean_as_double("total_spent").alias("avg_total_spent"),
        )
    )


def top_customers(customers: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest spend, ties by lower id (a top-k report)."""
    top = (
        scored.select("customer_id", "total_orders", "total_spent", "rfm_segment")
        .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
        .limit(k)
    )
    names = customers.select("customer_id", "first_name", "last_name")
    order = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return (
        top.join(names, "customer_id", "inner")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select(
            "rank",
            "customer_id",
            "first_name",
            "last_name",
            "total_orders",
            "total_spent",
            "rfm_segment",
        )
    )


def segment_payment_mix(fact: DataFrame, scored: DataFrame) -> DataFrame:
    """Per RFM segment and payment method: order rows, revenue and the share of
    the segment's revenue. Fact rows of unregistered customers are left out.

    Fact rows are reduced per (customer, payment method) before meeting the
    one-row-per-customer segments, so a hot customer costs a partial aggregate.
    """
    per_customer = fact.groupBy("customer_id", "payment_method").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    segments = scored.select("customer_id", "rfm_segment")
    mix = (
        per_customer.join(segments, "customer_id", "inner")
        .groupBy("rfm_segment", "payment_method")
        .agg(
            F.sum("_orders").cast("long").alias("orders"),
            amount_or_zero(F.sum("_revenue")).alias("revenue"),
        )
    )
    segment_total = F.sum("revenue").over(Window.partitionBy("rfm_segment"))
    return mix.withColumn("revenue_share", ratio(F.col("revenue"), segment_total))


# ---------------------------------------------------------------- jobs


def _scores(spark: SparkSession, source_dir: str, as_of) -> CustomerScores:
    return CustomerScores(ShopTables(spark, source_dir), as_of)


def customer_ranks_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return _scores(spark, source_dir, as_of).scored.select(
        "customer_id", "r_rank", "f_rank", "m_rank", "n"
    )


def rfm_scores_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return _scores(spark, source_dir, as_of).scored.select(*SCORE_COLUMNS)


def dim_customers_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return _scores(spark, source_dir, as_of).dim_customers()


def segment_distribution_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return segment_distribution(_scores(spark, source_dir, as_of).segmented)


def segment_profile_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return segment_profile(_scores(spark, source_dir, as_of).segmented)


def rfm_cell_counts_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return rfm_cell_counts(_scores(spark, source_dir, as_of).scored)


def segment_tier_matrix_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    scores = _scores(spark, source_dir, as_of)
    return segment_tier_matrix(scores.shop.customers, scores.segmented)


def top_customers_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, k: int = 10
) -> DataFrame:
    scores = _scores(spark, source_dir, as_of)
    return top_customers(scores.shop.customers, scores.segmented, k)



def segment_payment_mix_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    scores = _scores(spark, source_dir, as_of)
    return segment_payment_mix(fact_orders(scores.shop.orders, scores.shop.order_items), scores.segmented)

# ------------------------------------------------- reference SQL (DuckDB)


def _bucket_sql(rank: str) -> str:
    return f"GREATEST(1, CAST(FLOOR((4.0 * ({rank} - 1) + n - 2) / GREATEST(n - 1, 1)) AS INTEGER))"


CUSTOMER_RANKS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL})
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (ORDER BY days_since_last_order, customer_id) AS BIGINT) AS r_rank,
       CAST(ROW_NUMBER() OVER (ORDER BY total_orders, customer_id) AS BIGINT) AS f_rank,
       CAST(ROW_NUMBER() OVER (ORDER BY total_spent, customer_id) AS BIGINT) AS m_rank,
       CAST(COUNT(*) OVER () AS BIGINT) AS n,
       total_orders, total_spent, days_since_last_order
FROM m
"""

SCORED_CUSTOMERS_SQL = f"""
WITH r AS ({CUSTOMER_RANKS_SQL}),
s AS (
  SELECT *, 5 - {_bucket_sql('r_rank')} AS r_score,
         {_bucket_sql('f_rank')} AS f_score,
         {_bucket_sql('m_rank')} AS m_score
  FROM r)
SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN 100 * r_score + 10 * f_score + m_score >= 400 THEN 'Champions'
            WHEN 100 * r_score + 10 * f_score + m_score >= 300 THEN 'Loyal'
            WHEN 100 * r_score + 10 * f_score + m_score >= 200 THEN 'Potential Loyalists'
            WHEN 100 * r_score + 10 * f_score + m_score >= 100 THEN 'At Risk'
            ELSE 'Lost' END AS rfm_segment
FROM s
"""

RFM_SCORES_SQL = f"""
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, rfm_score, rfm_segment
FROM ({SCORED_CUSTOMERS_SQL})
"""

CUSTOMER_RANKS_ONLY_SQL = f"SELECT customer_id, r_rank, f_rank, m_rank, n FROM ({CUSTOMER_RANKS_SQL})"

DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state, c.customer_segment,
       s.total_orders, s.total_spent, s.rfm_segment, s.days_since_last_order
FROM shop_customers c JOIN ({SCORED_CUSTOMERS_SQL}) s ON c.customer_id = s.customer_id
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT rfm_segment, CAST(COUNT(*) AS BIGINT) AS customers,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY rfm_segment
"""

SEGMENT_PROFILE_SQL = f"""
SELECT rfm_segment,
       CAST(SUM(total_spent) AS DOUBLE) / COUNT(*) AS avg_total_spent,
       CAST(SUM(total_orders) AS DOUBLE) / COUNT(*) AS avg_total_orders,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY rfm_segment
"""

RFM_CELL_COUNTS_SQL = f"""
SELECT rfm_score, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, CAST(COUNT(*) AS BIGINT) AS customers
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY ALL
"""

SEGMENT_TIER_MATRIX_SQL = f"""
SELECT s.rfm_segment, c.customer_segment, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(s.total_spent) AS DOUBLE) / COUNT(*) AS avg_total_spent
FROM ({SCORED_CUSTOMERS_SQL}) s JOIN shop_customers c ON s.customer_id = c.customer_id
GROUP BY s.rfm_segment, c.customer_segment
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.total_spent DESC, s.customer_id) AS INTEGER) AS rank,
       s.customer_id, c.first_name, c.last_name, s.total_orders, s.total_spent, s.rfm_segment
FROM ({SCORED_CUSTOMERS_SQL}) s JOIN shop_customers c ON s.customer_id = c.customer_id
ORDER BY s.total_spent DESC, s.customer_id LIMIT 10
"""

SEGMENT_PAYMENT_MIX_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
m AS (
  SELECT s.rfm_segment, f.payment_method, CAST(COUNT(*) AS BIGINT) AS orders,
         CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS revenue
  FROM f JOIN ({SCORED_CUSTOMERS_SQL}) s ON f.customer_id = s.customer_id
  GROUP BY 1, 2)
SELECT rfm_segment, payment_method, orders, revenue,
       COALESCE(CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY rfm_segment) AS DOUBLE), 0), 0)
         AS revenue_share
FROM m
"""
