"""Revenue breakdowns by product category, supplier, month, status, payment,
region and day, with running and moving totals.

Lines are reduced per product or per (order, category) before they meet the
catalogue or the orders, so the large side of every join is already aggregated.
Day-level windows run over one row per day, a table bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import amount_or_zero, percent, ratio, sum_amount
from orderlens.plans.warehouse import (
    DIM_PRODUCTS_SQL,
    FACT_ORDERS_SQL,
    PRODUCT_PROFIT_SQL,
    fact_orders,
    product_profit,
)
from orderlens.schemas import AMOUNT
from orderlens.sources.tables import ShopTables


def category_revenue(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per category: revenue, units, products with lines, and profit."""
    return product_profit(products, order_items).groupBy("category").agg(
        sum_amount("revenue").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.count_if(F.col("has_lines")).cast("long").alias("products_sold"),
        sum_amount("profit").alias("profit"),
    )


def _lines_by_order_category(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """(order_id, category) with amount, units; lines of unknown products drop out."""
    categories = products.select("product_id", "category")
    return (
        order_items.where(F.col("product_id").isNotNull())
        .join(categories, "product_id", "inner")
        .groupBy("order_id", "category")
        .agg(
            sum_amount("total_amount").alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        )
    )


def _order_attributes(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id (copies of an order row agree)."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def category_monthly_revenue(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    per_order = _lines_by_order_category(products, order_items)
    dated = per_order.join(_order_attributes(orders, "order_date"), "order_id", "inner")
    return dated.groupBy(month_start("order_date").alias("month"), "category").agg(
        sum_amount("revenue").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def cancellation_rate_by_category(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    per_order = _lines_by_order_category(products, order_items).select("order_id", "category")
    with_status = per_order.join(_order_attributes(orders, "status"), "order_id", "inner")
    lost = F.col("status").isin("Cancelled", "Refunded")
    return (
        with_status.groupBy("category")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.count_if(lost).cast("long").alias("lost_orders"),
        )
        .withColumn("rate", ratio("lost_orders", "orders"))
    )


def monthly_revenue_by_status(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        sum_amount("total_amount").alias("revenue"),
    )


def payment_status_matrix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("payment_method", "status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        sum_amount("total_amount").alias("revenue"),
    )


def revenue_by_state(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer region: order rows, buyers, revenue; unknown customers form null."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    states = customers.select("customer_id", "state")
    return (
        per_customer.join(states, "customer_id", "left")
        .groupBy("state")
        .agg(
            F.sum("_orders").cast("long").alias("orders"),
            F.count(F.lit(1)).cast("long").alias("buyers"),
            sum_amount("_revenue").alias("revenue"),
        )
    )


def cumulative_daily_revenue(fact: DataFrame) -> DataFrame:
    daily = fact.groupBy("order_date").agg(sum_amount("total_amount").alias("revenue"))
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(AMOUNT))


def moving_avg_revenue_7d(fact: DataFrame) -> DataFrame:
    """Trailing seven calendar days per order date; missing days count as zero."""
    daily = fact.groupBy("order_date").agg(sum_amount("total_amount").alias("revenue"))
    trailing = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select(
        "order_date",
        F.sum("revenue").over(trailing).cast(AMOUNT).alias("revenue_7d"),
    ).withColumn("avg_revenue_7d", F.col("revenue_7d").cast("double") / F.lit(7.0))


def top_products_per_category(
    products: DataFrame, order_items: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-selling products of each category, ties by lower id.

    ``row_number() <= k`` lets Spark limit each group before the shuffle.
    """
    order = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (
        product_profit(products, order_items)
        .select("category", "product_id", "product_name", "revenue")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "product_name", "revenue")
    )


def discount_by_category(products: DataFrame, order_items: DataFrame) -> DataFrame:
    per_product = (
        order_items.where(F.col("total_amount").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("discount_percent").alias("_discount"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("_gross"),
            F.sum("total_amount").alias("_net"),
        )
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    return (
        joined.groupBy("category")
        .agg(
            F.sum("_lines").cast("long").alias("lines"),
            (F.sum("_discount").cast("double") / F.sum("_lines")).alias("avg_discount"),
            amount_or_zero(F.sum("_gross")).alias("gross"),
            amount_or_zero(F.sum("_net")).alias("net"),
        )
        .withColumn(
            "discount_share",
            F.when(F.col("gross") == 0, F.lit(0.0)).otherwise(
                F.lit(1.0) - F.col("net").cast("double") / F.col("gross").cast("double")
            ),
        )
    )


def supplier_profitability(products: DataFrame, order_items: DataFrame) -> DataFrame:
    return (
        product_profit(products, order_items)
        .groupBy("supplier")
        .agg(
            F.count(F.lit(1)).cast("long").alias("products"),
            sum_amount("revenue").alias("revenue"),
            sum_amount("profit").alias("profit"),
        )
        .withColumn("margin", percent("profit", "revenue"))
    )


def inventory_value_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("long").alias("units_in_stock"),
        sum_amount(F.col("stock_quantity") * F.col("cost")).alias("stock_value"),
        F.count_if(F.col("cost").isNull()).cast("long").alias("products_without_cost"),
    )


# ---------------------------------------------------------------- jobs


def _fact(shop: ShopTables) -> DataFrame:
    return fact_orders(shop.orders, shop.order_items)


def category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return category_revenue(shop.products, shop.order_items)


def category_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return category_monthly_revenue(shop.products, shop.orders, shop.order_items)


def cancellation_rate_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return cancellation_rate_by_category(shop.products, shop.orders, shop.order_items)


def monthly_revenue_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_status(_fact(ShopTables(spark, source_dir)))


def payment_status_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_status_matrix(_fact(ShopTables(spark, source_dir)))


def revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return revenue_by_state(shop.customers, _fact(shop))


def cumulative_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_daily_revenue(_fact(ShopTables(spark, source_dir)))


def moving_avg_revenue_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return moving_avg_revenue_7d(_fact(ShopTables(spark, source_dir)))


def top_products_per_category_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return top_products_per_category(shop.products, shop.order_items, k)


def discount_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return discount_by_category(shop.products, shop.order_items)


def supplier_profitability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return supplier_profitability(shop.products, shop.order_items)


def inventory_value_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_value_by_category(ShopTables(spark, source_dir).products)


# ------------------------------------------------- reference SQL (DuckDB)

CATEGORY_REVENUE_SQL = f"""
WITH d AS ({DIM_PRODUCTS_SQL}),
sold AS (SELECT DISTINCT product_id FROM shop_order_items WHERE product_id IS NOT NULL)
SELECT d.category, CAST(SUM(d.revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(d.units_sold) AS BIGINT) AS units_sold,
       CAST(COUNT(sold.product_id) AS BIGINT) AS products_sold,
       CAST(SUM(d.profit) AS DECIMAL(18,2)) AS profit
FROM d LEFT JOIN sold ON d.product_id = sold.product_id GROUP BY d.category
"""

_LINES_WITH_ORDER = """
SELECT i.*, o.order_date, o.status, p.category
FROM shop_order_items i
JOIN (SELECT DISTINCT order_id, order_date, status FROM shop_orders) o ON i.order_id = o.order_id
JOIN shop_products p ON i.product_id = p.product_id
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(SUM(COALESCE(total_amount, 0)) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM ({_LINES_WITH_ORDER}) GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT CASE WHEN status IN ('Cancelled', 'Refunded') THEN order_id END) AS BIGINT)
         AS lost_orders,
       CAST(COUNT(DISTINCT CASE WHEN status IN ('Cancelled', 'Refunded') THEN order_id END) AS DOUBLE)
         / COUNT(DISTINCT order_id) AS rate
FROM ({_LINES_WITH_ORDER}) GROUP BY category
"""

MONTHLY_REVENUE_BY_STATUS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({FACT_ORDERS_SQL}) GROUP BY 1, 2
"""

PAYMENT_STATUS_MATRIX_SQL = f"""
SELECT payment_method, status, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({FACT_ORDERS_SQL}) GROUP BY 1, 2
"""

REVENUE_BY_STATE_SQL = f"""
SELECT c.state, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS buyers,
       CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({FACT_ORDERS_SQL}) f LEFT JOIN shop_customers c ON f.customer_id = c.customer_id
GROUP BY c.state
"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT order_date, SUM(total_amount) AS revenue FROM ({FACT_ORDERS_SQL}) GROUP BY 1)
SELECT order_date, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_date) AS DECIMAL(18,2)) AS cumulative_revenue
FROM d
"""

MOVING_AVG_REVENUE_7D_SQL = f"""
WITH d AS (SELECT order_date, SUM(total_amount) AS revenue FROM ({FACT_ORDERS_SQL}) GROUP BY 1)
SELECT a.order_date, CAST(SUM(b.revenue) AS DECIMAL(18,2)) AS revenue_7d,
       CAST(SUM(b.revenue) AS DOUBLE) / 7.0 AS avg_revenue_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY a.order_date
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank, product_id, product_name, revenue FROM (
  SELECT category, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)
         AS INTEGER) AS rank, product_id, product_name, revenue
  FROM ({DIM_PRODUCTS_SQL})) WHERE rank <= 3
"""

DISCOUNT_BY_CATEGORY_SQL = """
SELECT p.category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(i.discount_percent) AS DOUBLE) / COUNT(*) AS avg_discount,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS gross,
       CAST(SUM(i.total_amount) AS DECIMAL(18,2)) AS net,
       CASE WHEN SUM(i.quantity * i.unit_price) = 0 THEN 0.0
            ELSE 1.0 - CAST(SUM(i.total_amount) AS DOUBLE) / CAST(SUM(i.quantity * i.unit_price) AS DOUBLE)
       END AS discount_share
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
WHERE i.total_amount IS NOT NULL GROUP BY p.category
"""

SUPPLIER_PROFITABILITY_SQL = f"""
SELECT supplier, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(18,2)) AS profit,
       COALESCE(100.0 * CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0), 0)
         AS margin
FROM ({PRODUCT_PROFIT_SQL}) GROUP BY supplier
"""

INVENTORY_VALUE_BY_CATEGORY_SQL = """
SELECT category, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(COALESCE(SUM(stock_quantity), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(stock_quantity * cost), 0) AS DECIMAL(18,2)) AS stock_value,
       CAST(COUNT(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS products_without_cost
FROM shop_products GROUP BY category
"""
