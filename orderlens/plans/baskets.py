"""Products bought together.

Only products present in at least ``min_orders`` orders can be part of a pair
that qualifies, so baskets are first cut down to those products (a semi join on
the frequent set) before the self join on the order. An order with more than
``block`` remaining products is split into chunks by a hash of the product, and
its pairs are formed per (order, chunk, chunk) block, so even an order holding
a large share of all lines spreads its pairs over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.operators.lookup import hot_keys, salted_lookup
from orderlens.sources.tables import ShopTables

DEFAULT_BLOCK = 2000


def order_baskets(order_items: DataFrame) -> DataFrame:
    """The distinct products of each order."""
    return order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def _chunked(kept: DataFrame, block: int) -> DataFrame:
    """Baskets with ``_chunks`` (1 for ordinary orders) and the product's ``_chunk``."""
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    oversized = sizes.where(F.col("_size") > block).select(
        "order_id", F.ceil(F.col("_size") / F.lit(block)).cast("int").alias("_chunks")
    )
    with_chunks = kept.join(oversized, "order_id", "left").withColumn(
        "_chunks", F.coalesce(F.col("_chunks"), F.lit(1))
    )
    return with_chunks.withColumn(
        "_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int")
    )


def _pairs(kept: DataFrame, block: int) -> DataFrame:
    """(order_id, product_a, product_b) for every pair a < b within an order."""
    chunked = _chunked(kept, block)
    # The left side sends each product to the blocks (its chunk, j >= its chunk),
    # the right side to the blocks (i <= its chunk, its chunk).
    left = chunked.select(
        "order_id",
        F.col("_chunk").alias("_i"),
        F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_j"),
        F.col("product_id").alias("_x"),
    )
    right = chunked.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_i"),
        F.col("_chunk").alias("_j"),
        F.col("product_id").alias("_y"),
    )
    joined = left.join(right, ["order_id", "_i", "_j"], "inner").where(
        (F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y"))
    )
    return joined.select(
        "order_id",
        F.least("_x", "_y").alias("product_a"),
        F.greatest("_x", "_y").alias("product_b"),
    )


def frequent_pairs(order_items: DataFrame, min_orders: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, with that number."""
    kept = order_baskets(order_items)
    if min_orders > 1:  # products in fewer orders cannot be part of such a pair
        sold = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
        frequent = sold.where(F.col("_orders") >= min_orders)
        kept = salted_lookup(kept, frequent, "product_id", "order_id", "left_semi", hot=hot_keys(order_items, "product_id"))
    return (
        _pairs(kept, block)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("long").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


def product_pair_counts(order_items: DataFrame, min_orders: int = 5, block: int = DEFAULT_BLOCK) -> DataFrame:
    baskets = order_baskets(order_items)
    pairs = frequent_pairs(order_items, min_orders, block)
    baskets_with_products = baskets.select("order_id").distinct().count()
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        ratio("orders_together", F.lit(baskets_with_products)).alias("support"),
    )


def product_pair_counts_job(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    return product_pair_counts(ShopTables(spark, source_dir).order_items, min_orders)


def product_affinity_lift(order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Confidence both ways and lift of the pairs bought together in min_orders orders.

    confidence_a_b = orders with both / orders with a; lift = orders with both
    * baskets / (orders with a * orders with b). Per-product basket counts
    are joined twice, by product id, to the (already filtered) pairs.
    """
    baskets = order_baskets(order_items)
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    total = baskets.select("order_id").distinct().count()
    pairs = frequent_pairs(order_items, min_orders)
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    joined = pairs.join(a, "product_a", "inner").join(b, "product_b", "inner")
    return joined.select(
        "product_a",
        "product_b",
        "orders_together",
        F.col("orders_a").cast("long").alias("orders_a"),
        F.col("orders_b").cast("long").alias("orders_b"),
        ratio("orders_together", "orders_a").alias("confidence_a_b"),
        ratio("orders_together", "orders_b").alias("confidence_b_a"),
        ratio(F.col("orders_together") * F.lit(float(total)), F.col("orders_a") * F.col("orders_b")).alias("lift"),
    )


def product_affinity_lift_job(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    return product_affinity_lift(ShopTables(spark, source_dir).order_items, min_orders)


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS baskets FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, CAST(together AS BIGINT) AS orders_together,
       CAST(together AS DOUBLE) / n.baskets AS support
FROM p, n
"""

PRODUCT_AFFINITY_LIFT_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS baskets FROM b),
per AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
p AS ({PRODUCT_PAIR_COUNTS_SQL})
SELECT p.product_a, p.product_b, p.orders_together,
       CAST(pa.orders AS BIGINT) AS orders_a, CAST(pb.orders AS BIGINT) AS orders_b,
       CAST(p.orders_together AS DOUBLE) / pa.orders AS confidence_a_b,
       CAST(p.orders_together AS DOUBLE) / pb.orders AS confidence_b_a,
       CAST(p.orders_together AS DOUBLE) * n.baskets / (pa.orders * pb.orders) AS lift
FROM p JOIN per pa ON pa.product_id = p.product_a JOIN per pb ON pb.product_id = p.product_b, n
"""
