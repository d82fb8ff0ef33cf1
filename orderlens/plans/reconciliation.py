"""Why the order fact and the two dimensions add up to different revenues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import sum_amount
from orderlens.plans.warehouse import customer_metrics, fact_orders, order_totals, product_profit, product_sales
from orderlens.sources.tables import ShopTables

# (parts, total): the parts add up to the total.
LAWS = [
    (("order_lines", "lines_without_order", "repeated_orders"), "fact_orders"),
    (("fact_orders", "unknown_customers"), "dim_customers"),
    (("order_lines", "lines_without_product"), "dim_products"),
]


class RevenueMismatchError(ValueError):
    """The revenues of the warehouse tables differ by more than the known reasons."""


def _amounts(df: DataFrame, **items: Column) -> DataFrame:
    """(item, amount): the sum of each expression over ``df``."""
    sums = df.agg(*(sum_amount(x).alias(name) for name, x in items.items()))
    return sums.unpivot([], list(items), "item", "amount")


def revenue_reconciliation(customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Eight amounts that lead from the order lines to the revenue of each warehouse table.

    Raises ``RevenueMismatchError`` if they don't add up, for example because a
    customer or product is listed twice.
    """
    amount = F.col("total_amount")
    copies = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
    per_order = order_totals(order_items).join(copies, "order_id", "left")
    fact = fact_orders(orders, order_items)
    buyers = fact.groupBy("customer_id").agg(F.sum("total_amount").alias("total_amount"))
    sales = order_items.groupBy("product_id").agg(sum_amount("total_amount").alias("total_amount"))
    parts = [
        _amounts(per_order, order_lines=amount, lines_without_order=F.when(F.col("copies").isNull(), -amount),
                 repeated_orders=amount * (F.col("copies") - 1)),
        _amounts(fact, fact_orders=amount),
        _amounts(buyers.join(customers.select("customer_id"), "customer_id", "left_anti"), unknown_customers=-amount),
        _amounts(customer_metrics(customers, fact), dim_customers=F.col("total_spent")),
        _amounts(sales.join(products.select("product_id"), "product_id", "left_anti"), lines_without_product=-amount),
        _amounts(product_profit(products, sales=product_sales(order_items)), dim_products=F.col("revenue")),
    ]
    result = reduce(DataFrame.unionByName, parts)
    found = {r["item"]: r["amount"] for r in result.collect()}
    for items, total in LAWS:
        if sum(found[i] for i in items) != found[total]:
            raise RevenueMismatchError(f"{' + '.join(items)} is {sum(found[i] for i in items)}, but {total} is {found[total]}")
    return customers.sparkSession.createDataFrame(list(found.items()), result.schema)


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return revenue_reconciliation(shop.customers, shop.products, shop.orders, shop.order_items)


REVENUE_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, product_id, COALESCE(total_amount, 0) AS amount FROM shop_order_items),
t AS (SELECT order_id, SUM(amount) AS amount FROM l GROUP BY order_id),
f AS (SELECT o.order_id, o.customer_id, COALESCE(t.amount, 0) AS amount,
             ROW_NUMBER() OVER (PARTITION BY o.order_id) AS copy
      FROM shop_orders o LEFT JOIN t USING (order_id)),
items AS (
  SELECT 'order_lines' AS item, SUM(amount) AS amount FROM l
  UNION ALL SELECT 'lines_without_order', -SUM(amount) FROM l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
  UNION ALL SELECT 'repeated_orders', SUM(amount) FROM f WHERE copy > 1
  UNION ALL SELECT 'fact_orders', SUM(amount) FROM f
  UNION ALL SELECT 'unknown_customers', -SUM(amount) FROM f WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = f.customer_id)
  UNION ALL SELECT 'dim_customers', SUM(amount) FROM f JOIN shop_customers USING (customer_id)
  UNION ALL SELECT 'lines_without_product', -SUM(amount) FROM l WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
  UNION ALL SELECT 'dim_products', SUM(amount) FROM l JOIN shop_products USING (product_id))
SELECT item, CAST(COALESCE(amount, 0) AS DECIMAL(18,2)) AS amount FROM items
"""
