"""Data quality of the raw extracts: orphans, gaps, duplicates, drift and
rule-based validation with quarantine.

Existence checks are anti or semi joins on the key, and every per-key measure
is aggregated before it is joined, so a hot key costs one partial aggregate per
task rather than one oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.lookup import hot_keys, salted_lookup
from orderlens.functions.dates import date_lit
from orderlens.functions.money import sum_amount
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.warehouse import order_totals
from orderlens.schemas import AMOUNT, ORDERS
from orderlens.session import new_run_dir
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables

ORDER_COLUMNS = [f.name for f in ORDERS.fields]


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; rows sharing an id are exact copies."""
    return orders.dropDuplicates(["order_id"]).select(*ORDER_COLUMNS)


def orphan_order_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids with lines but no order row: line count, amount and units."""
    orphans = order_items.join(orders.select("order_id").distinct(), "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        sum_amount("total_amount").alias("amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
    )


def orders_without_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    empty = orders.join(order_items.select("order_id").distinct(), "order_id", "left_anti")
    return empty.dropDuplicates(["order_id"]).select("order_id", "customer_id", "order_date", "status")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    # Distinct buyer ids first: a reseller's many orders collapse before the shuffle.
    buyers = orders.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "signup_date", "customer_segment", "is_active"
    )


def unsold_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    # Distinct sold ids first: a best seller's lines collapse before the shuffle.
    sold = order_items.select("product_id").distinct()
    unsold = products.join(sold, "product_id", "left_anti")
    return unsold.select(
        "product_id",
        "category",
        "stock_quantity",
        "created_at",
        (F.col("stock_quantity") * F.col("cost")).cast(AMOUNT).alias("stock_value"),
    )


def email_key(email: str = "email"):
    """Email without surrounding white space, lower-cased with full Unicode mapping."""
    trimmed = F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def duplicate_emails(customers: DataFrame) -> DataFrame:
    # Distinct (key, customer) pairs first: they shuffle on both columns, so
    # an address shared by a large share of customers is counted by partial
    # aggregates rather than gathered in one task.
    pairs = (
        customers.where(F.col("email").isNotNull())
        .select(email_key().alias("email_key"), "customer_id")
        .distinct()
    )
    return (
        pairs.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).cast("long").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .where(F.col("customers") >= 2)
    )


def price_drift_by_product(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Products sold at a unit price other than the catalogue price.

    Lines are first reduced to (product, unit price, line count), which is
    small whatever the line volume; only that joins the catalogue.
    """
    per_price = (
        order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    joined = per_price.join(products.select("product_id", "price"), "product_id", "inner")
    drifted = F.when(F.col("unit_price") != F.col("price"), F.col("_lines")).otherwise(F.lit(0))
    return (
        joined.groupBy("product_id", "price")
        .agg(
            F.sum("_lines").cast("long").alias("lines"),
            F.sum(drifted).cast("long").alias("drifted_lines"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
        .where(F.col("drifted_lines") > 0)
    )


def unknown_customer_orders(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per unregistered customer id: distinct orders and their revenue (copies once)."""
    unknown = (
        orders.select("order_id", "customer_id")
        .transform(lambda rows: salted_lookup(rows, customers, "customer_id", "order_id", "left_anti"))
        .dropDuplicates(["order_id"])
    )
    totals = order_totals(order_items).select("order_id", "total_amount")
    return (
        unknown.join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            sum_amount("total_amount").alias("revenue"),
        )
    )


def future_dated_orders(orders: DataFrame, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    day = date_lit(as_of)
    return (
        orders.where(F.col("order_date") > day)
        .dropDuplicates(["order_id"])
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.datediff(F.col("order_date"), day).cast("int").alias("days_ahead"),
        )
    )


def line_pricing(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line repriced exactly (half-up to cents) against its stored amount."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    expected = F.round(
        F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_percent")), 2
    ).cast(AMOUNT)
    return (
        order_items.join(catalog, "product_id", "left")
        .withColumn("expected_amount", expected)
        .select(
            "order_item_id",
            "catalog_price",
            "expected_amount",
            "total_amount",
            (F.col("total_amount") - F.col("expected_amount")).cast(AMOUNT).alias("difference"),
        )
    )


# ------------------------------------------------------- validation rules

VALID_STATUSES = ["Completed", "Shipped", "Processing", "Cancelled", "Refunded"]

# Rule names per raw table, in reporting order.
VALIDATION_RULES = {
    "shop_customers": ["null customer_id"],
    "shop_products": ["null price", "null cost"],
    "shop_orders": [
        "null order_id",
        "customer_id not in shop_customers",
        "status null or not one of Completed, Shipped, Processing, Cancelled, Refunded",
        "order_date after as_of",
        "repeated row",
    ],
    "shop_order_items": [
        "order_id not in shop_orders",
        "product_id null or not in shop_products",
        "quantity below 1",
        "total_amount null or negative",
    ],
}


def _flag_rules(df: DataFrame, rules: dict[str, object]) -> DataFrame:
    names = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return df.withColumn("broken_rules", F.array_compact(F.array(*names)))


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def flag_violations(shop: ShopTables, as_of: dt.date | str = EXTRACT_DATE) -> dict[str, DataFrame]:
    """Each raw table with ``broken_rules``: the names of the rules its row breaks."""
    rules = VALIDATION_RULES
    customers = _flag_rules(
        shop.customers, {rules["shop_customers"][0]: F.col("customer_id").isNull()}
    )
    products = _flag_rules(
        shop.products,
        {rules["shop_products"][0]: F.col("price").isNull(), rules["shop_products"][1]: F.col("cost").isNull()},
    )

    # Copies of an order row are told apart by their place in the files; every
    # copy but the first is a repeat. The least tag per id comes from a
    # partial aggregate, so a hot id never gathers its rows in one task.
    tagged = shop.orders.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_tag"))
    first_tag = tagged.groupBy("order_id").agg(F.min("_tag").alias("_first_tag"))
    orders = salted_lookup(
        tagged.join(first_tag, "order_id", "left"), shop.customers, "customer_id", "order_id", flag="_known_customer",
        hot=hot_keys(shop.orders, "customer_id"),
    )
    o = rules["shop_orders"]
    orders = _flag_rules(
        orders,
        {
            o[0]: F.col("order_id").isNull(),
            o[1]: F.col("_known_customer").isNull(),
            o[2]: F.col("status").isNull() | ~F.col("status").isin(VALID_STATUSES),
            o[3]: F.col("order_date") > date_lit(as_of),
            o[4]: F.col("order_id").isNotNull() & (F.col("_tag") != F.col("_first_tag")),
        },
    ).select(*ORDER_COLUMNS, "broken_rules")

    i = rules["shop_order_items"]
    items = salted_lookup(
        shop.order_items.join(_known(shop.orders, "order_id", "_known_order"), "order_id", "left"),
        shop.products, "product_id", "order_item_id", flag="_known_product", hot=hot_keys(shop.order_items, "product_id"),
    )
    items = _flag_rules(
        items,
        {
            i[0]: F.col("_known_order").isNull(),
            i[1]: F.col("_known_product").isNull(),
            i[2]: F.col("quantity") < 1,
            i[3]: F.col("total_amount").isNull() | (F.col("total_amount") < 0),
        },
    ).select(*shop.order_items.columns, "broken_rules")
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_orders": orders,
        "shop_order_items": items,
    }


def validate_sources(
    spark: SparkSession, shop: ShopTables, out_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    """Split each raw table into clean and quarantined rows and count violations.

    Each table is written once, partitioned into ``quarantined=false`` (clean
    rows) and ``quarantined=true`` (rows with the names of the rules they
    break), as one published version of ``out_dir``; the per-rule counts are
    observed on that same write.
    """
    publication = Publication(spark, out_dir)
    counts = []
    for table, flagged in flag_violations(shop, as_of).items():
        rules = VALIDATION_RULES[table]
        observation = Observation()
        observed = flagged.observe(
            observation,
            *[
                F.count_if(F.array_contains("broken_rules", rule)).alias(f"rule{i}")
                for i, rule in enumerate(rules)
            ],
        )
        publication.write(
            table,
            observed.withColumn("quarantined", F.size("broken_rules") > 0),
            partition_by=["quarantined"],
        )
        found = observation.get
        counts.extend((table, rule, int(found[f"rule{i}"])) for i, rule in enumerate(rules))
    publication.commit()
    return spark.createDataFrame(counts, "table_name string, rule string, violations bigint")


# ---------------------------------------------------------------- jobs


def dedup_orders_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the deduplicated orders under ``root`` (or a new run folder) and read them back."""
    publication = Publication(spark, root or new_run_dir(spark, "dedup_orders"))
    publication.write("orders", dedup_orders(ShopTables(spark, source_dir).orders))
    publication.commit()
    return spark.read.schema(ORDERS).parquet(publication.location("orders"))


def orphan_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return orphan_order_lines(shop.order_items, shop.orders)


def orders_without_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return orders_without_lines(shop.orders, shop.order_items)


def customers_without_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return customers_without_orders(shop.customers, shop.orders)


def unsold_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return unsold_products(shop.products, shop.order_items)


def duplicate_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_emails(ShopTables(spark, source_dir).customers)


def price_drift_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return price_drift_by_product(shop.products, shop.order_items)


def unknown_customer_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return unknown_customer_orders(shop.orders, shop.order_items, shop.customers)


def future_dated_orders_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return future_dated_orders(ShopTables(spark, source_dir).orders, as_of)


def line_pricing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return line_pricing(shop.order_items, shop.products)


def source_validation_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, root: str | None = None
) -> DataFrame:
    out = root or new_run_dir(spark, "source_validation")
    return validate_sources(spark, ShopTables(spark, source_dir), out, as_of)


# ------------------------------------------------- reference SQL (DuckDB)

DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(COALESCE(total_amount, 0)) AS DECIMAL(18,2)) AS amount,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM shop_order_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, signup_date, customer_segment, is_active FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, category, stock_quantity, created_at,
       CAST(stock_quantity * cost AS DECIMAL(18,2)) AS stock_value
FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
"""

DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_key, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       MIN(customer_id) AS first_customer_id
FROM shop_customers WHERE email IS NOT NULL
GROUP BY lower(trim(email)) HAVING COUNT(DISTINCT customer_id) >= 2
"""

PRICE_DRIFT_BY_PRODUCT_SQL = """
SELECT p.product_id, p.price, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE i.unit_price <> p.price) AS BIGINT) AS drifted_lines,
       MIN(i.unit_price) AS min_unit_price, MAX(i.unit_price) AS max_unit_price
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
GROUP BY p.product_id, p.price
HAVING COUNT(*) FILTER (WHERE i.unit_price <> p.price) > 0
"""

UNKNOWN_CUSTOMER_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id FROM shop_orders
  WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
t AS (SELECT order_id, SUM(COALESCE(total_amount, 0)) AS amt FROM shop_order_items GROUP BY order_id)
SELECT o.customer_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(COALESCE(t.amt, 0)), 0) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN t ON o.order_id = t.order_id GROUP BY o.customer_id
"""

FUTURE_DATED_ORDERS_SQL = f"""
SELECT DISTINCT order_id, customer_id, order_date, status,
       CAST(order_date - DATE '{EXTRACT_DATE}' AS INTEGER) AS days_ahead
FROM shop_orders WHERE order_date > DATE '{EXTRACT_DATE}'
"""

LINE_PRICING_SQL = """
SELECT i.order_item_id, p.price AS catalog_price,
       CAST(ROUND(i.quantity * i.unit_price * (1 - i.discount_percent), 2) AS DECIMAL(18,2))
         AS expected_amount,
       i.total_amount,
       CAST(i.total_amount - ROUND(i.quantity * i.unit_price * (1 - i.discount_percent), 2)
            AS DECIMAL(18,2)) AS difference
FROM shop_order_items i LEFT JOIN shop_products p ON i.product_id = p.product_id
"""

SOURCE_VALIDATION_SQL = f"""
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id) AS copy FROM shop_orders)
SELECT 'shop_customers' AS table_name, 'null customer_id' AS rule,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM shop_customers
UNION ALL SELECT 'shop_products', 'null price', COUNT(*) FILTER (WHERE price IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'null cost', COUNT(*) FILTER (WHERE cost IS NULL) FROM shop_products
UNION ALL SELECT 'shop_orders', 'null order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id not in shop_customers',
  COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
  FROM shop_orders
UNION ALL SELECT 'shop_orders',
  'status null or not one of Completed, Shipped, Processing, Cancelled, Refunded',
  COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Completed','Shipped','Processing','Cancelled','Refunded'))
  FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_date after as_of',
  COUNT(*) FILTER (WHERE order_date > DATE '{EXTRACT_DATE}') FROM shop_orders
UNION ALL SELECT 'shop_orders', 'repeated row',
  COUNT(*) FILTER (WHERE order_id IS NOT NULL AND copy > 1) FROM o
UNION ALL SELECT 'shop_order_items', 'order_id not in shop_orders',
  COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
  FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'product_id null or not in shop_products',
  COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
  FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'quantity below 1', COUNT(*) FILTER (WHERE quantity < 1)
  FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'total_amount null or negative',
  COUNT(*) FILTER (WHERE total_amount IS NULL OR total_amount < 0) FROM shop_order_items
"""
