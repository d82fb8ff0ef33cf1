"""Customer behaviour: repeat buying, gaps between orders, monthly cohorts,
basket sizes, spend concentration, sign-up conversion and behavioural clusters.

Per-customer distinct counts first take the distinct (customer, value) pairs,
which shuffle on both columns, and only then group by customer; a reseller
account with a large share of all orders therefore never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, month_start
from orderlens.functions.money import ratio, sum_amount
from orderlens.operators.ranking import exact_rank
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.warehouse import CUSTOMER_METRICS_SQL, customer_metrics, fact_orders
from orderlens.sources.tables import ShopTables


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    per_buyer = (
        orders.select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return per_buyer.agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if(F.col("_orders") >= 2).cast("long").alias("repeat_buyers"),
    ).withColumn("rate", ratio("repeat_buyers", "buyers"))


def inter_order_gap(orders: DataFrame) -> DataFrame:
    days = orders.select("customer_id", "order_date").distinct()
    return (
        days.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("order_days"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .where(F.col("order_days") >= 2)
        .withColumn(
            "mean_gap_days",
            F.datediff("last_order", "first_order").cast("double") / (F.col("order_days") - 1),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Cohort = month of a customer's first order; active customers per later month."""
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    per_offset = (
        active.join(cohorts, "customer_id", "inner")
        .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return per_offset.join(sizes, "cohort_month", "inner")


def basket_size_distribution(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    lines = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    distinct_orders = orders.select("order_id").distinct()
    return (
        distinct_orders.join(lines, "order_id", "left")
        .groupBy(F.coalesce(F.col("_lines"), F.lit(0)).cast("int").alias("line_count"))
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
    )


def _ceil_share(count: Column, share: Fraction) -> Column:
    """ceil(share * count) in exact integer arithmetic (0.2 * 35 is not 7 in floating point)."""
    p, q = share.numerator, share.denominator
    return F.floor((count * F.lit(p) + F.lit(q - 1)) / F.lit(q)).cast("long")


def revenue_pareto(metrics: DataFrame, top_share: Fraction = Fraction(1, 5)) -> DataFrame:
    """Share of spend from the top fifth of buyers (by spend, ties by lower id)."""
    buyers = metrics.where(F.col("total_orders") >= 1).select("customer_id", "total_spent")
    ranked = exact_rank(
        buyers,
        [F.col("total_spent").desc(), F.col("customer_id").asc()],
        rank_col="_rank",
        count_col="_n",
    )
    cut = _ceil_share(F.col("_n"), top_share)
    summary = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        sum_amount(F.when(F.col("_rank") <= cut, F.col("total_spent"))).alias("top_revenue"),
        sum_amount("total_spent").alias("total_revenue"),
    )
    return summary.select(
        "buyers",
        _ceil_share(F.col("buyers"), top_share).alias("top_buyers"),
        "top_revenue",
        "total_revenue",
        ratio("top_revenue", "total_revenue").alias("top_share"),
    )


def new_customers_by_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id").distinct().withColumn("_bought", F.lit(True))
    return (
        customers.select("customer_id", "signup_date")
        .join(buyers, "customer_id", "left")
        .groupBy(month_start("signup_date").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("signups"),
            F.count("_bought").cast("long").alias("buyers"),
        )
        .withColumn("conversion", ratio("buyers", "signups"))
    )


def customer_clusters(metrics: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means clusters of customers on scaled recency, log order count and log spend.

    Spark ML fits the centres with distributed passes over the customers; the
    model itself is k small vectors. Clusters are numbered by descending mean
    spend so that cluster 0 is always the highest-value group.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    spent = F.col("total_spent").cast("double")  # refunds can take it below zero
    features = metrics.select(
        "customer_id",
        "days_since_last_order",
        "total_orders",
        "total_spent",
        F.col("days_since_last_order").cast("double").alias("_recency"),
        F.log1p(F.col("total_orders").cast("double")).alias("_frequency"),
        (F.signum(spent) * F.log1p(F.abs(spent))).alias("_monetary"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_recency", "_frequency", "_monetary"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster"),
        ]
    )
    assigned = pipeline.fit(features).transform(features)
    # One row per cluster (k rows): numbering them in a single window is bounded.
    ordering = assigned.groupBy("_cluster").agg(F.avg(F.col("total_spent").cast("double")).alias("_mean"))
    numbered = ordering.withColumn(
        "_order", F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("_cluster").asc()))
    )
    return assigned.join(F.broadcast(numbered.select("_cluster", "_order")), "_cluster", "inner").select(
        "customer_id",
        (F.col("_order") - 1).cast("int").alias("cluster"),
        "days_since_last_order",
        "total_orders",
        "total_spent",
    )


def time_to_next_order(orders: DataFrame, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """After how many days customers order again: a Kaplan-Meier estimate of the share still waiting.

    Each day on which a customer orders begins a wait for the next one. Waits that
    go on at ``as_of`` count among those at risk up to their length so far.
    """
    day = F.lit(as_date(as_of))
    days = orders.where((F.col("order_date") <= day) & F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.select(F.datediff(F.coalesce(following, day), "order_date").alias("days"), following.isNotNull().alias("_back"))
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("_waits"), F.count_if("_back").alias("returned"))
    # One row per number of days from here on.
    longer = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("_waits").over(longer)).where("returned > 0")
    still = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", still.alias("share_waiting"))


# ---------------------------------------------------------------- jobs


def time_to_next_order_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    return time_to_next_order(ShopTables(spark, source_dir).orders, as_of)


def repeat_purchase_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_rate(ShopTables(spark, source_dir).orders)


def inter_order_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inter_order_gap(ShopTables(spark, source_dir).orders)


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(ShopTables(spark, source_dir).orders)


def basket_size_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return basket_size_distribution(shop.orders, shop.order_items)


def _metrics(shop: ShopTables, as_of) -> DataFrame:
    return customer_metrics(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)


def revenue_pareto_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return revenue_pareto(_metrics(ShopTables(spark, source_dir), as_of))


def new_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return new_customers_by_month(shop.customers, shop.orders)


def customer_clusters_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, k: int = 4
) -> DataFrame:
    return customer_clusters(_metrics(ShopTables(spark, source_dir), as_of), k)


# ------------------------------------------------- reference SQL (DuckDB)

REPEAT_PURCHASE_RATE_SQL = """
WITH b AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       COALESCE(CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS rate
FROM b
"""

INTER_ORDER_GAP_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS order_days,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(DISTINCT order_date) - 1)
         AS mean_gap_days
FROM shop_orders GROUP BY customer_id HAVING COUNT(DISTINCT order_date) >= 2
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
            AS INTEGER) AS month_offset,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(MAX(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, COUNT(*) AS n FROM shop_order_items GROUP BY order_id)
SELECT CAST(COALESCE(l.n, 0) AS INTEGER) AS line_count, CAST(COUNT(*) AS BIGINT) AS orders
FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1
"""

REVENUE_PARETO_SQL = f"""
WITH b AS (SELECT customer_id, total_spent FROM ({CUSTOMER_METRICS_SQL}) WHERE total_orders >= 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id) AS rk,
             COUNT(*) OVER () AS n FROM b)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers, CAST((COUNT(*) + 4) // 5 AS BIGINT) AS top_buyers,
       CAST(COALESCE(SUM(total_spent) FILTER (WHERE rk <= (n + 4) // 5), 0) AS DECIMAL(18,2))
         AS top_revenue,
       CAST(COALESCE(SUM(total_spent), 0) AS DECIMAL(18,2)) AS total_revenue,
       COALESCE(CAST(SUM(total_spent) FILTER (WHERE rk <= (n + 4) // 5) AS DOUBLE)
                / NULLIF(CAST(SUM(total_spent) AS DOUBLE), 0), 0) AS top_share
FROM r
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH b AS (SELECT DISTINCT customer_id FROM shop_orders)
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
       CAST(COUNT(*) AS BIGINT) AS signups, CAST(COUNT(b.customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(b.customer_id) AS DOUBLE) / COUNT(*) AS conversion
FROM shop_customers c LEFT JOIN b ON c.customer_id = b.customer_id GROUP BY 1
"""

TIME_TO_NEXT_ORDER_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE order_date <= DATE '{EXTRACT_DATE}'),
w AS (SELECT order_date, LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM d),
l AS (SELECT COALESCE(next, DATE '{EXTRACT_DATE}') - order_date AS days, next IS NOT NULL AS back FROM w),
r AS (
  SELECT a.days, (SELECT COUNT(*) FROM l b WHERE b.days >= a.days) AS at_risk, a.returned
  FROM (SELECT days, COUNT(*) AS returned FROM l WHERE back GROUP BY days) a)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       (SELECT product(1 - CAST(b.returned AS DOUBLE) / b.at_risk) FROM r b WHERE b.days <= r.days) AS share_waiting
FROM r
"""
