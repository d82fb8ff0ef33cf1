"""The warehouse build: order totals, the order fact, customer and product
measures, and the headline KPIs.

Aggregation happens before every join (lines to orders, orders to customers,
lines to products), so each join is one-to-one on its key and a hot customer
or product only costs a partial aggregate per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import date_lit
from orderlens.functions.money import amount_or_zero, percent, ratio, sum_amount, zero_amount
from orderlens.operators.lookup import salted_join
from orderlens.plans import EXTRACT_DATE
from orderlens.schemas import AMOUNT
from orderlens.session import shared_root
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "total_amount",
    "item_count",
]

# Recency given to customers who never ordered; an ordinary value for ranking.
NO_ORDER_RECENCY = 999


def order_totals(order_items: DataFrame) -> DataFrame:
    """Per order id of the lines: summed amount and quantity, lines naming a product."""
    return order_items.groupBy("order_id").agg(
        sum_amount("total_amount").alias("total_amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.count("product_id").cast("long").alias("item_count"),
    )


def fact_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every extracted order row with its line total (0.00 without lines).

    Repeated extract rows stay repeated; lines of unknown orders drop out.
    """
    totals = order_totals(order_items).select("order_id", "total_amount", "item_count")
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        amount_or_zero("total_amount").alias("total_amount"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
    )


def fact_order_lines(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order's customer, date, status and payment, and its product's category.

    profit = amount - quantity * cost, 0.00 where the cost is unknown. A line of a
    missing order or product keeps nulls in their columns.
    """
    placed = orders.select("order_id", "customer_id", "order_date", "status", "payment_method").dropDuplicates(["order_id"])
    catalog = products.select("product_id", "category", "cost")
    lines = salted_join(order_items, catalog, "product_id", "order_item_id").join(placed, "order_id", "left")
    amount = amount_or_zero("total_amount")
    profit = amount - F.coalesce("quantity", F.lit(0)) * F.col("cost")
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        "category",
        "quantity",
        amount.alias("total_amount"),
        amount_or_zero(profit).alias("profit"),
    )


def warehouse_kpis(fact: DataFrame) -> DataFrame:
    """One row: buyers, distinct orders, revenue, mean per fact row, completed orders.

    Rows sharing an order id are copies, so the fact is first reduced per
    order; the fact comes out of a join on order_id, so that reduction needs
    no further shuffle, and only the buyer count remains a distinct count.
    """
    per_order = fact.groupBy("order_id").agg(
        F.min("customer_id").alias("_customer"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_amount").alias("_revenue"),
        F.max(F.col("status") == "Completed").alias("_completed"),
    )
    return per_order.agg(
        F.count_distinct("_customer").cast("long").alias("total_customers"),
        F.count("order_id").cast("long").alias("total_orders"),
        sum_amount("_revenue").alias("total_revenue"),
        ratio(F.sum("_revenue"), F.sum("_rows")).alias("avg_order_value"),
        F.count_if(F.col("_completed") & F.col("order_id").isNotNull()).cast("long").alias("completed_orders"),
    )


# The headline KPI query as Spark SQL over a view named fact_orders.
WAREHOUSE_KPIS_SPARK_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       COALESCE(try_divide(CAST(SUM(total_amount) AS DOUBLE), COUNT(*)), 0D) AS avg_order_value,
       CAST(COUNT(DISTINCT CASE WHEN status = 'Completed' THEN order_id END) AS BIGINT)
         AS completed_orders
FROM fact_orders
"""


def warehouse_kpis_sql(spark: SparkSession, fact: DataFrame, view: str = "fact_orders") -> DataFrame:
    """The KPI row computed by Spark SQL over ``fact`` registered as a temporary view."""
    fact.createOrReplaceTempView(view)
    return spark.sql(WAREHOUSE_KPIS_SPARK_SQL.replace("FROM fact_orders", f"FROM {view}"))


def customer_metrics(
    customers: DataFrame, fact: DataFrame, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    """Per registered customer: orders, spend, first/last order, recency, tenure.

    Counts fact rows (a repeated extract row counts twice) of every status.
    Customers without orders get 0 orders, 0.00, recency 999 and tenure 0.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    day = date_lit(as_of)
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
            amount_or_zero("total_spent").alias("total_spent"),
            "first_order",
            "last_order",
            F.coalesce(F.datediff(day, F.col("last_order")), F.lit(NO_ORDER_RECENCY))
            .cast("int")
            .alias("days_since_last_order"),
            F.coalesce(F.datediff(day, F.col("first_order")), F.lit(0))
            .cast("int")
            .alias("customer_age_days"),
        )
    )


def product_sales(order_items: DataFrame) -> DataFrame:
    """Per product id on the lines: revenue and units, whatever the order's fate."""
    return (
        order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            sum_amount("total_amount").alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold"),
        )
    )


def product_profit(
    products: DataFrame, order_items: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """Every catalog product with revenue, units, profit and margin.

    Sales come from ``order_items`` or, already aggregated, from ``sales``
    (product_id, revenue, units_sold). profit = revenue - units * cost, exact
    in cents, 0.00 when cost is unknown; margin = 100 * profit / revenue as a
    double, 0 without revenue or cost.
    """
    if sales is None:
        sales = product_sales(order_items)
    sales = sales.withColumn("has_lines", F.lit(True))
    joined = products.join(sales, "product_id", "left").withColumn(
        "has_lines", F.coalesce(F.col("has_lines"), F.lit(False))
    )
    revenue = amount_or_zero("revenue")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("long")
    profit = F.when(F.col("cost").isNull(), zero_amount()).otherwise(
        (revenue - units * F.col("cost")).cast(AMOUNT)
    )
    return (
        joined.withColumn("revenue", revenue)
        .withColumn("units_sold", units)
        .withColumn("profit", profit)
        .withColumn(
            "profit_margin",
            F.when(F.col("cost").isNull(), F.lit(0.0)).otherwise(percent("profit", "revenue")),
        )
    )


def dim_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    return product_profit(products, order_items).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "price",
        "cost",
        "rating",
        "review_count",
        "revenue",
        "units_sold",
        "profit",
        "profit_margin",
    )


def segment_shares(labelled: DataFrame, label: str, count_name: str) -> DataFrame:
    """Rows per label with their percentage of all rows (few groups, one small window)."""
    from pyspark.sql import Window

    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("percent", percent(F.col(count_name), total))


# ---------------------------------------------------------------- jobs


def order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(ShopTables(spark, source_dir).order_items)


def fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return fact_orders(shop.orders, shop.order_items)


def fact_order_lines_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the line-level fact under ``root`` in place of the one stored before, and read it back."""
    shop = ShopTables(spark, source_dir)
    publication = Publication(spark, root or f"{shared_root(spark)}/orderlens/fact_order_lines")
    publication.write("fact_order_lines", fact_order_lines(shop.order_items, shop.orders, shop.products))
    publication.commit()
    return publication.read("fact_order_lines")


def warehouse_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return warehouse_kpis(fact_orders(shop.orders, shop.order_items))


def customer_metrics_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return customer_metrics(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)


def product_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales(ShopTables(spark, source_dir).order_items)


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return dim_products(shop.products, shop.order_items)


# ------------------------------------------------- reference SQL (DuckDB)

FACT_ORDERS_SQL = """
WITH totals AS (
  SELECT order_id,
         SUM(COALESCE(total_amount, 0)) AS total_amount,
         COUNT(product_id) AS item_count
  FROM shop_order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.payment_method,
       CAST(COALESCE(t.total_amount, 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(COALESCE(t.item_count, 0) AS BIGINT) AS item_count
FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id
"""

FACT_ORDER_LINES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT l.order_item_id, l.order_id, l.product_id, o.customer_id, o.order_date, o.status, o.payment_method,
       p.category, l.quantity, COALESCE(l.total_amount, 0) AS total_amount,
       CAST(COALESCE(COALESCE(l.total_amount, 0) - COALESCE(l.quantity, 0) * p.cost, 0) AS DECIMAL(18,2)) AS profit
FROM shop_order_items l LEFT JOIN o USING (order_id) LEFT JOIN shop_products p ON p.product_id = l.product_id
"""

ORDER_TOTALS_SQL = """
SELECT order_id,
       CAST(SUM(COALESCE(total_amount, 0)) AS DECIMAL(18,2)) AS total_amount,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
       CAST(COUNT(product_id) AS BIGINT) AS item_count
FROM shop_order_items GROUP BY order_id
"""

WAREHOUSE_KPIS_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL})
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       COALESCE(CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS avg_order_value,
       CAST(COUNT(DISTINCT CASE WHEN status = 'Completed' THEN order_id END) AS BIGINT)
         AS completed_orders
FROM fact
"""

CUSTOMER_METRICS_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
per AS (
  SELECT customer_id, COUNT(*) AS total_orders, SUM(total_amount) AS total_spent,
         MIN(order_date) AS first_order, MAX(order_date) AS last_order
  FROM fact GROUP BY customer_id)
SELECT c.customer_id,
       CAST(COALESCE(p.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(p.total_spent, 0) AS DECIMAL(18,2)) AS total_spent,
       p.first_order, p.last_order,
       CAST(COALESCE(DATE '{EXTRACT_DATE}' - p.last_order, 999) AS INTEGER) AS days_since_last_order,
       CAST(COALESCE(DATE '{EXTRACT_DATE}' - p.first_order, 0) AS INTEGER) AS customer_age_days
FROM shop_customers c LEFT JOIN per p ON c.customer_id = p.customer_id
"""

PRODUCT_SALES_SQL = """
SELECT product_id,
       CAST(SUM(COALESCE(total_amount, 0)) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold
FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_PROFIT_SQL = f"""
WITH s AS ({PRODUCT_SALES_SQL}),
j AS (
  SELECT p.*, CAST(COALESCE(s.revenue, 0) AS DECIMAL(18,2)) AS rev,
         CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units
  FROM shop_products p LEFT JOIN s ON p.product_id = s.product_id),
k AS (
  SELECT *, CASE WHEN cost IS NULL THEN CAST(0 AS DECIMAL(18,2))
                 ELSE CAST(rev - units * cost AS DECIMAL(18,2)) END AS profit
  FROM j)
SELECT product_id, product_name, category, sub_category, price, cost, stock_quantity, supplier,
       rating, review_count, created_at,
       rev AS revenue, units AS units_sold, profit,
       CASE WHEN cost IS NULL OR rev = 0 THEN 0.0
            ELSE CAST(profit AS DOUBLE) * 100.0 / CAST(rev AS DOUBLE) END AS profit_margin
FROM k
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, sub_category, price, cost, rating, review_count,
       revenue, units_sold, profit, profit_margin
FROM ({PRODUCT_PROFIT_SQL})
"""
