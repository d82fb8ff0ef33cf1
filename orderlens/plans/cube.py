"""Sales totals by month, category, status and payment method, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import sum_amount, zero_amount
from orderlens.plans.warehouse import FACT_ORDER_LINES_SQL, fact_order_lines
from orderlens.session import shared_root
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables

DIMENSIONS = ["month", "category", "status", "payment_method"]
MEASURES = ["revenue", "units", "orders", "customers"]
LINES_PER_TASK = 50_000  # bounds what a task keeps in memory: up to 16 rows for each line


def sales_cube(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Revenue, units, orders and customers of ``lines`` for every combination of dimensions.

    ``level`` adds up 8, 4, 2 and 1 for the dimensions that are totalled over. The order
    of a line determines all of them but the category, so orders are counted with
    a flag on one of their categories instead of as distinct ids. Lines are summed
    up per customer before they are repeated for the subtotals. All rows of a customer are in one of
    ``tasks`` tasks (without it, Spark chooses how many), so customers are told apart there and only totals leave it.
    """
    spread = [tasks] if tasks else []
    per_order = lines.repartition(*spread, "order_id").groupBy("order_id", "customer_id", month_start("order_date").alias("month"), *DIMENSIONS[1:]).agg(
        F.sum("total_amount").alias("_revenue"), F.sum("quantity").alias("_units")
    )
    one = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    per_customer = per_order.withColumn("_one", one.cast("int")).repartition(*spread, "customer_id").groupBy("customer_id", *DIMENSIONS).agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_units").alias("_units"), F.count("order_id").alias("_in_category"), F.sum("_one").alias("_orders")
    )
    sums = ["_revenue", "_units", "_in_category", "_orders"]
    levels = F.array(*(
        F.struct(F.lit(level).alias("level"), *(F.when(F.lit(not level & bit), F.col(d)).alias(d) for d, bit in zip(DIMENSIONS, (8, 4, 2, 1))))
        for level in range(16)
    ))
    repeated = per_customer.select("customer_id", *sums, F.inline(levels))
    by_customer = repeated.groupBy("customer_id", "level", *DIMENSIONS).agg(*(F.sum(c).alias(c) for c in sums))
    cube = by_customer.groupBy("level", *DIMENSIONS).agg(
        sum_amount("_revenue").alias("revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.when(F.col("level").bitwiseAND(4) == 0, F.sum("_in_category")).otherwise(F.sum("_orders")).cast("long").alias("orders"),
        F.count("customer_id").cast("long").alias("customers"),
    ).select("level", *DIMENSIONS, *MEASURES)
    if not lines.isEmpty():
        return cube
    nothing = [zero_amount().alias("revenue"), *(F.lit(0).cast("long").alias(c) for c in MEASURES[1:])]
    kinds = {f.name: f.dataType for f in cube.schema}
    return lines.sparkSession.range(1).select(F.lit(15).alias("level"), *(F.lit(None).cast(kinds[d]).alias(d) for d in DIMENSIONS), *nothing)


def sales_cube_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the cube under ``root`` in place of the one stored before, and read it back."""
    shop = ShopTables(spark, source_dir)
    publication = Publication(spark, root or f"{shared_root(spark)}/orderlens/sales_cube")
    lines = fact_order_lines(shop.order_items, shop.orders, shop.products)
    publication.write("sales_cube", sales_cube(lines, 1 + shop.order_items.count() // LINES_PER_TASK))
    publication.commit()
    return publication.read("sales_cube")


SALES_CUBE_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM ({FACT_ORDER_LINES_SQL}))
SELECT CAST(GROUPING(month, category, status, payment_method) AS INTEGER) AS level, month, category, status, payment_method,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS revenue, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM l GROUP BY CUBE (month, category, status, payment_method)
"""
