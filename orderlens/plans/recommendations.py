"""Products to recommend to customers: what others bought with what they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.lookup import hot_keys, salted_join
from orderlens.plans.baskets import frequent_pairs, order_baskets
from orderlens.sources.tables import ShopTables

LINES_PER_TASK = 100_000  # bounds the candidates that a task keeps in memory


def product_neighbours(order_items: DataFrame, neighbours: int = 20) -> DataFrame:
    """(product_id, neighbour, together): the products most often in one order with each product."""
    ways = F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("neighbour")),
                   F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("neighbour")))
    both = frequent_pairs(order_items, min_orders=1).select(F.inline(ways), F.col("orders_together").alias("together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "neighbour")
    return both.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= neighbours).drop("_place")


def product_recommendations(orders: DataFrame, order_items: DataFrame, neighbours: int = 20, k: int = 5) -> DataFrame:
    """Up to ``k`` products per customer, scored by how often they are bought with those the customer owns.

    The neighbours of an owned product travel to its customer as one list, and are added up there. The
    product itself stands in the list without a number, which rules it out as a candidate.
    """
    placed = orders.where("customer_id is not null").select("customer_id", "order_id").distinct()
    owned = order_baskets(order_items).join(placed, "order_id").select("customer_id", "product_id").distinct()
    near = product_neighbours(order_items, neighbours).groupBy("product_id").agg(F.collect_list(F.struct("neighbour", "together")).alias("_near"))
    lists = salted_join(owned, near, "product_id", "customer_id", hot=hot_keys(order_items, "product_id"))
    itself = F.array(F.struct(F.col("product_id").alias("neighbour"), F.lit(None).cast("long").alias("together")))
    tasks = 1 + order_items.count() // LINES_PER_TASK
    candidates = (
        lists.repartition(tasks, "customer_id")
        .select("customer_id", F.inline(F.concat(itself, F.coalesce("_near", F.array()))))
        .groupBy("customer_id", F.col("neighbour").alias("product_id"))
        .agg(F.sum("together").alias("score"), F.count_if(F.col("together").isNull()).alias("_owned"))
        .where("_owned = 0")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "product_id", "score")


def product_recommendations_job(spark: SparkSession, source_dir: str, neighbours: int = 20, k: int = 5) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return product_recommendations(shop.orders, shop.order_items, neighbours, k)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
t AS (SELECT x.product_id AS p, y.product_id AS q, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
near AS (SELECT * FROM t QUALIFY ROW_NUMBER() OVER (PARTITION BY p ORDER BY together DESC, q) <= 20),
owned AS (SELECT DISTINCT o.customer_id, b.product_id FROM shop_orders o JOIN b USING (order_id) WHERE o.customer_id IS NOT NULL),
scored AS (
  SELECT owned.customer_id, near.q AS product_id, SUM(near.together) AS score
  FROM owned JOIN near ON owned.product_id = near.p
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer_id = owned.customer_id AND o.product_id = near.q)
  GROUP BY 1, 2)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, CAST(score AS BIGINT) AS score
FROM scored QUALIFY rank <= 5
"""
