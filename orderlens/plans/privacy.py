"""Erasing personal data that the shop no longer needs, without changing any sales figure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date
from orderlens.plans import EXTRACT_DATE
from orderlens.session import new_run_dir
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables

KEEP_DAYS = 730
PERSONAL = ["first_name", "last_name", "email", "phone", "city", "zip_code"]


def erase_customers(customers: DataFrame, orders: DataFrame, oldest_kept: dt.date) -> DataFrame:
    """``customers`` with ``erased``, and nulls in the personal columns of those for whom it is true.

    Due are inactive customers who signed up before ``oldest_kept`` and have not ordered since.
    """
    buyers = orders.where(F.col("order_date") >= F.lit(oldest_kept)).select("customer_id", F.lit(True).alias("_buys")).distinct()
    due = ~F.col("is_active") & (F.col("signup_date") < F.lit(oldest_kept)) & F.col("_buys").isNull()
    marked = customers.join(buyers, "customer_id", "left").withColumn("erased", F.coalesce(due, F.lit(False)))
    kept = [F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in customers.columns]
    return marked.select(*kept, "erased")


def erase_addresses(orders: DataFrame, oldest_kept: dt.date) -> DataFrame:
    """``orders`` without the shipping addresses of those placed before ``oldest_kept``."""
    return orders.withColumn("shipping_address", F.when(F.col("order_date") >= F.lit(oldest_kept), F.col("shipping_address")))


def personal_data_retention_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, keep_days: int = KEEP_DAYS, root: str | None = None
) -> DataFrame:
    """Publish customers and orders after erasure under ``root``; returns the customers."""
    shop = ShopTables(spark, source_dir)
    oldest_kept = as_date(as_of) - dt.timedelta(days=keep_days)
    publication = Publication(spark, root or new_run_dir(spark, "personal_data_retention"))
    publication.write("shop_customers", erase_customers(shop.customers, shop.orders, oldest_kept))
    publication.write("shop_orders", erase_addresses(shop.orders, oldest_kept))
    publication.commit()
    return publication.read("shop_customers")


PERSONAL_DATA_RETENTION_SQL = f"""
WITH c AS (
  SELECT *, NOT is_active AND signup_date < DATE '{EXTRACT_DATE}' - {KEEP_DAYS} AND NOT EXISTS (
    SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id AND o.order_date >= DATE '{EXTRACT_DATE}' - {KEEP_DAYS}) AS erased
  FROM shop_customers s)
SELECT customer_id, {", ".join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in PERSONAL[:5])}, state,
       CASE WHEN NOT erased THEN zip_code END AS zip_code, signup_date, customer_segment, is_active, erased
FROM c
"""
