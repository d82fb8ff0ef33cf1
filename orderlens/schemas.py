"""Explicit schemas of the raw shop extracts and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money: catalogue prices fit decimal(12,2); summed amounts use decimal(18,2).
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
FRACTION = DecimalType(3, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("signup_date", DateType()),
    ("customer_segment", StringType()),
    ("is_active", BooleanType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("price", PRICE),
    ("cost", PRICE),
    ("stock_quantity", IntegerType()),
    ("supplier", StringType()),
    ("rating", DoubleType()),
    ("review_count", IntegerType()),
    ("created_at", DateType()),
)

ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("shipping_address", StringType()),
    ("payment_method", StringType()),
    ("delivery_date", DateType()),
    ("is_gift", BooleanType()),
)

ORDER_ITEMS = _struct(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
    ("discount_percent", FRACTION),
    ("total_amount", AMOUNT),
)

STATUS_FEED = _struct(
    ("event_id", LongType()),
    ("order_id", LongType()),
    ("status", StringType()),
    ("event_time", TimestampType()),
    ("received_at", TimestampType()),
    ("source", StringType()),
    ("note", StringType()),
)

ORDER_ARCHIVE = _struct(
    ("order_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("payment_method", StringType()),
    ("total_amount", AMOUNT),
)

FACT_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("payment_method", StringType()),
    ("total_amount", AMOUNT),
    ("item_count", LongType()),
)

DIM_CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("customer_segment", StringType()),
    ("total_orders", LongType()),
    ("total_spent", AMOUNT),
    ("rfm_segment", StringType()),
    ("days_since_last_order", IntegerType()),
)

DIM_PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("price", PRICE),
    ("cost", PRICE),
    ("rating", DoubleType()),
    ("review_count", IntegerType()),
    ("revenue", AMOUNT),
    ("units_sold", LongType()),
    ("profit", AMOUNT),
    ("profit_margin", DoubleType()),
)

# Raw extract tables by their stored names.
SOURCE_TABLES: dict[str, StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "order_status_feed": STATUS_FEED,
    "shop_order_archive": ORDER_ARCHIVE,
}

WAREHOUSE_TABLES: dict[str, StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
}
