"""Sales reports over the order fact, narrowed by a date range and a status list.

Filters are plain predicates on the fact, so Catalyst pushes the date range and
the status list into the order scan. ``None`` means no filter; an empty status
list keeps no rows; a null status matches no list. Product and segment reports
ignore the filters by design.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import date_lit
from orderlens.functions.money import ratio, sum_amount
from orderlens.plans.warehouse import (
    DIM_PRODUCTS_SQL,
    FACT_COLUMNS,
    FACT_ORDERS_SQL,
    fact_orders,
    product_profit,
    segment_shares,
)
from orderlens.sources.tables import ShopTables


def filter_fact(
    fact: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows with start_date <= order_date <= end_date and status in statuses."""
    if start_date is not None:
        fact = fact.where(F.col("order_date") >= date_lit(start_date))
    if end_date is not None:
        fact = fact.where(F.col("order_date") <= date_lit(end_date))
    if statuses is not None:
        wanted = list(statuses)
        fact = fact.where(F.col("status").isin(wanted) if wanted else F.lit(False))
    return fact


def filtered_fact(
    orders: DataFrame,
    order_items: DataFrame,
    start_date=None,
    end_date=None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Filter the orders first, then attach totals: fewer rows reach the join.

    With a filter, lines are first cut to the kept orders (a semi join on
    order_id, which the aggregation by order_id then reuses), so a narrow date
    range does not aggregate every line of the history.
    """
    kept = filter_fact(orders, start_date, end_date, statuses)
    if start_date is not None or end_date is not None or statuses is not None:
        order_items = order_items.join(kept.select("order_id").distinct(), "order_id", "left_semi")
    return fact_orders(kept, order_items)


def filter_domain(orders: DataFrame) -> DataFrame:
    """Each distinct status (null included) with the overall order date range."""
    per_status = orders.groupBy("status").agg(
        F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")
    )
    everything = Window.partitionBy()
    return per_status.select(
        "status",
        F.min("_lo").over(everything).alias("min_date"),
        F.max("_hi").over(everything).alias("max_date"),
    )


def filtered_kpis(fact: DataFrame) -> DataFrame:
    """One row over the kept rows; zeros when nothing is kept."""
    return fact.agg(
        sum_amount("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        ratio(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_order_value"),
        F.count_if(F.col("status") == "Completed").cast("long").alias("completed_orders"),
    )


def orders_by_status(fact: DataFrame) -> DataFrame:
    """Rows per status and share, largest first (a handful of rows to sort)."""
    return segment_shares(fact, "status", "orders").orderBy(F.desc("orders"), "status")


def revenue_by_payment(fact: DataFrame) -> DataFrame:
    """Revenue per payment method, smallest first, as the dashboard bars show it."""
    return (
        fact.groupBy("payment_method")
        .agg(sum_amount("total_amount").alias("revenue"))
        .orderBy("revenue", "payment_method")
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per order date in date order, for the trend line."""
    return fact.groupBy("order_date").agg(sum_amount("total_amount").alias("revenue")).orderBy("order_date")


def top_products(products: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog products with the highest revenue, ties by lower id."""
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = (
        product_profit(products, order_items)
        .select("product_id", "product_name", "category", "revenue")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        "revenue",
    ).orderBy("rank")


def top_products_from_dimension(dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The k products of a built product dimension with the highest revenue."""
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = dim_products.select("product_id", "product_name", "category", "revenue").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        "revenue",
    ).orderBy("rank")


def recent_orders(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k newest fact rows, ties by higher order id."""
    order = [F.col("order_date").desc(), F.col("order_id").desc()]
    top = fact.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *FACT_COLUMNS
    ).orderBy("rank")


# ---------------------------------------------------------------- jobs


def _fact(spark, source_dir, start_date, end_date, statuses):
    shop = ShopTables(spark, source_dir)
    return filtered_fact(shop.orders, shop.order_items, start_date, end_date, statuses)


def filter_domain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_domain(ShopTables(spark, source_dir).orders)


def filtered_orders_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None
) -> DataFrame:
    return _fact(spark, source_dir, start_date, end_date, statuses).select(*FACT_COLUMNS)


def filtered_kpis_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None
) -> DataFrame:
    return filtered_kpis(_fact(spark, source_dir, start_date, end_date, statuses))


def orders_by_status_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None
) -> DataFrame:
    return orders_by_status(_fact(spark, source_dir, start_date, end_date, statuses))


def revenue_by_payment_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None
) -> DataFrame:
    return revenue_by_payment(_fact(spark, source_dir, start_date, end_date, statuses))


def daily_revenue_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None
) -> DataFrame:
    return daily_revenue(_fact(spark, source_dir, start_date, end_date, statuses))


def top_products_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return top_products(shop.products, shop.order_items, k)


def recent_orders_job(
    spark: SparkSession, source_dir: str, start_date=None, end_date=None, statuses=None, k: int = 20
) -> DataFrame:
    """The newest orders are picked first, so only their lines are totalled."""
    shop = ShopTables(spark, source_dir)
    kept = filter_fact(shop.orders, start_date, end_date, statuses)
    newest = kept.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(k)
    lines = shop.order_items.join(newest.select("order_id").distinct(), "order_id", "left_semi")
    return recent_orders(fact_orders(newest, lines), k)


# ------------------------------------------------- reference SQL (DuckDB)

FILTER_DOMAIN_SQL = """
SELECT status, MIN(MIN(order_date)) OVER () AS min_date, MAX(MAX(order_date)) OVER () AS max_date
FROM shop_orders GROUP BY status
"""

FILTERED_ORDERS_SQL = FACT_ORDERS_SQL

FILTERED_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       COALESCE(CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS avg_order_value,
       CAST(COUNT(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed_orders
FROM ({FACT_ORDERS_SQL})
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT status, CAST(COUNT(*) AS BIGINT) AS orders,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM ({FACT_ORDERS_SQL}) GROUP BY status
"""

REVENUE_BY_PAYMENT_SQL = f"""
SELECT payment_method, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({FACT_ORDERS_SQL}) GROUP BY payment_method
"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({FACT_ORDERS_SQL}) GROUP BY order_date
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, revenue
FROM ({DIM_PRODUCTS_SQL}) ORDER BY revenue DESC, product_id LIMIT 10
"""

RECENT_ORDERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date DESC, order_id DESC) AS INTEGER) AS rank,
       order_id, customer_id, order_date, status, payment_method, total_amount, item_count
FROM ({FACT_ORDERS_SQL}) ORDER BY order_date DESC, order_id DESC LIMIT 20
"""
