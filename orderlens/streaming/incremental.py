"""Keeping the warehouse current as orders and lines arrive.

Order lines, the largest input, are read as a stream and aggregated in Spark's
state store per order (amount, lines naming a product) and per product (revenue,
units). Order rows are appended exactly once by the streaming file sink, one folder
per month. New order rows and changed order totals make up one more stream: it
tells which months of the order fact to write again, while all others stay as
they are. ``refresh`` publishes the fact with both dimensions as one version; a run
stopped before that leaves the former version in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.functions.money import amount_or_zero
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.rfm import dim_customers, segment_customers
from orderlens.plans.warehouse import customer_metrics, product_profit
from orderlens.schemas import AMOUNT, FACT_ORDERS, ORDER_ITEMS, ORDERS
from orderlens.session import new_run_dir
from orderlens.sources.files import make_directory
from orderlens.sources.publish import Publication, newest_records
from orderlens.sources.tables import ShopTables
from orderlens.streaming.tables import changes_schema, keep_changes, newest, read_stream, run_available

DIM_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "price", "cost",
    "rating", "review_count", "revenue", "units_sold", "profit", "profit_margin",
]


ORDER_TOTALS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("total_amount", AMOUNT),
        StructField("item_count", LongType()),
    ]
)
PRODUCT_SALES = StructType(
    [
        StructField("product_id", LongType()),
        StructField("revenue", AMOUNT),
        StructField("units_sold", LongType()),
    ]
)
STORED_ORDERS = StructType([ORDERS[c] for c in ("order_id", "customer_id", "order_date", "status", "payment_method")]).add("month", StringType())


class IncrementalWarehouse:
    """Warehouse state under ``root`` fed by streams of orders and order lines."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        products: DataFrame,
        as_of: dt.date | str = EXTRACT_DATE,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customers = customers
        self.products = products
        self.as_of = as_of
        self.orders_path = f"{self.root}/orders"
        self.totals_path = f"{self.root}/order_totals"
        self.sales_path = f"{self.root}/product_sales"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def ingest_lines(self, lines: DataFrame) -> None:
        """Keep per-order and per-product sums of a stream of order lines."""
        keep_changes(
            lines.groupBy("order_id").agg(
                F.sum(amount_or_zero("total_amount")).cast(AMOUNT).alias("total_amount"),
                F.count("product_id").cast("long").alias("item_count"),
            ),
            self.totals_path,
            self._checkpoint("order_totals"),
        )
        keep_changes(
            lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(
                F.sum(amount_or_zero("total_amount")).cast(AMOUNT).alias("revenue"),
                F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold"),
            ),
            self.sales_path,
            self._checkpoint("product_sales"),
        )

    def ingest_orders(self, orders: DataFrame) -> None:
        """Append a stream of order rows, each exactly once, to the stored orders of their month."""
        run_available(
            self.spark,
            orders.withColumn("month", F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none"))).select(*STORED_ORDERS.fieldNames())
            .writeStream.format("parquet")
            .partitionBy("month")
            .option("path", self.orders_path)
            .option("checkpointLocation", self._checkpoint("orders")),
        )

    def update_fact(self) -> None:
        """Write the months of the order fact again that have new orders or changed totals."""
        paths = {self.orders_path: STORED_ORDERS, self.totals_path: changes_schema(ORDER_TOTALS)}
        orders, totals = (
            read_stream(self.spark, make_directory(self.spark, path), schema).select("order_id") for path, schema in paths.items()
        )
        run_available(
            self.spark,
            orders.union(totals)
            .writeStream.foreachBatch(lambda changed, _: self._replace_months(changed))
            .option("checkpointLocation", self._checkpoint("fact")),
        )

    def _replace_months(self, changed: DataFrame) -> None:
        """Write the whole months of the order fact that hold ``changed`` orders, and commit them with the others."""
        orders = self.spark.read.schema(STORED_ORDERS).parquet(self.orders_path)
        touched = orders.join(changed.distinct(), "order_id", "left_semi").select("month").distinct().collect()
        if not touched:
            return
        orders = orders.where(F.col("month").isin([r["month"] for r in touched]))
        totals = newest(self.spark, self.totals_path, ["order_id"], ORDER_TOTALS, among=orders.select("order_id"))
        fact = orders.join(totals, "order_id", "left").select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            "payment_method",
            amount_or_zero("total_amount").alias("total_amount"),
            F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
            "month",
        )
        publication = Publication(self.spark, f"{self.root}/fact")
        publication.replace_parts("fact_orders", fact, "month", newest_records(self.spark, f"{self.root}/fact", "fact_orders"))
        publication.commit()

    def dim_products(self) -> DataFrame:
        sales = newest(self.spark, self.sales_path, ["product_id"], PRODUCT_SALES)
        return product_profit(self.products, sales=sales).select(*DIM_PRODUCT_COLUMNS)

    def refresh(self) -> DataFrame:
        """Publish fact_orders, dim_customers and dim_products as one version."""
        self.update_fact()
        parts = newest_records(self.spark, f"{self.root}/fact", "fact_orders")
        publication = Publication(self.spark, f"{self.root}/warehouse")
        if parts:
            publication.take_over(parts)
            fact = self.spark.read.schema(FACT_ORDERS).parquet(*[r["path"] for r in parts])
        else:
            fact = self.spark.createDataFrame([], FACT_ORDERS)
            publication.write("fact_orders", fact)
        scored = segment_customers(customer_metrics(self.customers, fact, self.as_of))
        publication.write("dim_customers", dim_customers(self.customers, scored))
        publication.write("dim_products", self.dim_products())
        return publication.commit()


def incremental_warehouse_refresh_job(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: dt.date | str = EXTRACT_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    warehouse = IncrementalWarehouse(
        spark, root or new_run_dir(spark, "incremental_warehouse"), shop.customers, shop.products, as_of
    )
    warehouse.ingest_lines(read_stream(spark, shop.path("shop_order_items"), ORDER_ITEMS, files_per_batch))
    warehouse.ingest_orders(read_stream(spark, shop.path("shop_orders"), ORDERS, files_per_batch))
    return warehouse.refresh()
