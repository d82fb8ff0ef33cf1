"""The full warehouse rebuild and the jobs that load, snapshot and export data.

``build_warehouse`` writes the order fact first and derives the customer
measures from the written fact, so order totals are computed once; all three
tables are then committed together (see :mod:`orderlens.sources.publish`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.reports import (
    daily_revenue,
    filter_domain,
    filter_fact,
    filtered_fact,
    filtered_kpis,
    orders_by_status,
    recent_orders,
    revenue_by_payment,
    top_products,
    top_products_from_dimension,
)
from orderlens.plans.rfm import dim_customers, segment_customers, segment_profile
from orderlens.plans.warehouse import (
    FACT_COLUMNS,
    customer_metrics,
    dim_products,
    fact_orders,
    warehouse_kpis_sql,
)
from orderlens.schemas import FACT_ORDERS, SOURCE_TABLES
from orderlens.session import new_run_dir
from orderlens.sources.csv import publish_csv, read_csv
from orderlens.sources.jdbc import export_tables
from orderlens.sources.publish import Publication, read_set
from orderlens.sources.tables import ShopTables

RAW_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]


def build_warehouse(
    spark: SparkSession,
    shop: ShopTables,
    root: str,
    as_of: dt.date | str = EXTRACT_DATE,
    report: bool = True,
) -> DataFrame:
    """Rebuild dim_customers, dim_products and fact_orders under ``root``.

    Returns (table_name, rows). Errors propagate; nothing is committed unless
    all three tables were written. The fact is stored clustered by order date.
    """
    publication = Publication(spark, root)
    # Clustered by order date: each file and row group covers a narrow date
    # range, so date-filtered reads of the fact skip the rest by statistics.
    fact = fact_orders(shop.orders, shop.order_items)
    publication.write(
        "fact_orders",
        fact.repartitionByRange("order_date", "order_id").sortWithinPartitions("order_date", "order_id"),
    )
    fact = spark.read.schema(FACT_ORDERS).parquet(publication.location("fact_orders"))
    scored = segment_customers(customer_metrics(shop.customers, fact, as_of))
    publication.write("dim_customers", dim_customers(shop.customers, scored))
    publication.write("dim_products", dim_products(shop.products, shop.order_items))
    counts = publication.commit()

    if report:
        kpis = warehouse_kpis_sql(spark, fact, "built_fact_orders").first()
        print("warehouse", publication.version, {r[1]: r[2] for r in publication.records})
        print("kpis", kpis.asDict())
        segments = (
            publication.read("dim_customers")
            .groupBy("rfm_segment")
            .count()
            .orderBy(F.desc("count"))
            .collect()
        )
        print("segments", {row["rfm_segment"]: row["count"] for row in segments})
    return counts.orderBy("table_name")


def load_counts(shop: ShopTables, tables: Sequence[str] = (*RAW_TABLES, "order_status_feed")) -> DataFrame:
    """Rows per raw table, each read with its declared schema (mismatch raises)."""
    readers = {
        "shop_customers": lambda: shop.customers,
        "shop_products": lambda: shop.products,
        "shop_orders": lambda: shop.orders,
        "shop_order_items": lambda: shop.order_items,
        "order_status_feed": lambda: shop.status_feed,
    }
    counted = [
        readers[name]().agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counted)


def csv_snapshot(spark: SparkSession, shop: ShopTables, out_dir: str) -> DataFrame:
    """Snapshot each raw table as a CSV folder under ``out_dir`` and verify the round trip.

    The four folders are published together as a new version of ``out_dir``.
    """
    sources = {
        "shop_customers": shop.customers,
        "shop_products": shop.products,
        "shop_orders": shop.orders,
        "shop_order_items": shop.order_items,
    }
    publication = Publication(spark, out_dir)
    results = []
    for name, df in sources.items():
        written = publish_csv(publication, name, df)
        back = read_csv(spark, publication.location(name), SOURCE_TABLES[name])
        read_back = back.count()
        differing = back.exceptAll(df).count()
        results.append((name, written, read_back, differing))
    publication.commit()
    return spark.createDataFrame(
        results, "table_name string, rows_written bigint, rows_read_back bigint, rows_differing bigint"
    )


def export_path(out_root: str, as_of: dt.date | str, prefix: str = "orders") -> str:
    return f"{out_root}/{prefix}_{as_date(as_of):%Y%m%d}"


def filtered_export(
    spark: SparkSession,
    shop: ShopTables,
    out_root: str,
    as_of: dt.date | str = EXTRACT_DATE,
    start_date=None,
    end_date=None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the filtered fact as CSV under a folder stamped yyyyMMdd; returns the rows read back."""
    fact = filtered_fact(shop.orders, shop.order_items, start_date, end_date, statuses).select(*FACT_COLUMNS)
    publication = Publication(spark, export_path(out_root, as_of))
    publish_csv(publication, "orders", fact)
    publication.commit()
    return read_csv(spark, publication.location("orders"), FACT_ORDERS)


def sales_report_set(
    spark: SparkSession,
    shop: ShopTables | None,
    out_root: str,
    as_of: dt.date | str = EXTRACT_DATE,
    start_date=None,
    end_date=None,
    statuses: Sequence[str] | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Refresh every dashboard report in one run; returns (report, rows, path).

    With ``warehouse_root`` the reports read the newest published warehouse
    (fact and both dimensions from one version), as a dashboard over a built
    warehouse does; otherwise they are computed from the raw extracts of
    ``shop``. The filtered fact is written once and every filtered report reads
    it back; product and segment reports use all data. All reports and the CSV
    export are committed together.
    """
    publication = Publication(spark, out_root)
    if warehouse_root is not None:
        tables = read_set(spark, warehouse_root, ["fact_orders", "dim_customers", "dim_products"])
        kept = filter_fact(tables["fact_orders"], start_date, end_date, statuses).select(*FACT_COLUMNS)
        customers_scored = tables["dim_customers"]
        best_sellers = top_products_from_dimension(tables["dim_products"])
        domain = filter_domain(tables["fact_orders"])
    else:
        kept = filtered_fact(shop.orders, shop.order_items, start_date, end_date, statuses).select(*FACT_COLUMNS)
        customers_scored = segment_customers(
            customer_metrics(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)
        )
        best_sellers = top_products(shop.products, shop.order_items)
        domain = filter_domain(shop.orders)
    publication.write("filtered_fact", kept)
    fact = spark.read.schema(FACT_ORDERS).parquet(publication.location("filtered_fact"))
    reports: Mapping[str, DataFrame] = {
        "filter_domain": domain,
        "filtered_kpis": filtered_kpis(fact),
        "orders_by_status": orders_by_status(fact),
        "revenue_by_payment": revenue_by_payment(fact),
        "daily_revenue": daily_revenue(fact),
        "top_products": best_sellers,
        "segment_profile": segment_profile(customers_scored),
        "recent_orders": recent_orders(fact),
    }
    for name, df in reports.items():
        publication.write(name, df)
    export = f"export_{as_date(as_of):%Y%m%d}"
    publish_csv(publication, export, fact)
    publication.commit()
    return spark.createDataFrame(
        [(name, rows, path) for _, name, rows, path, _ in publication.records if name != "filtered_fact"],
        "report string, rows bigint, path string",
    )


def export_warehouse(
    spark: SparkSession,
    shop: ShopTables,
    url: str,
    connection: Mapping[str, str],
    as_of: dt.date | str = EXTRACT_DATE,
) -> DataFrame:
    """Publish the three warehouse tables to a database given by the caller."""
    fact = fact_orders(shop.orders, shop.order_items)
    scored = segment_customers(customer_metrics(shop.customers, fact, as_of))
    tables = {
        "dim_customers": dim_customers(shop.customers, scored),
        "dim_products": dim_products(shop.products, shop.order_items),
        "fact_orders": fact,
    }
    return export_tables(spark, tables, url, connection)


# ---------------------------------------------------------------- jobs


def build_warehouse_job(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    return build_warehouse(
        spark, ShopTables(spark, source_dir), root or new_run_dir(spark, "warehouse"), as_of
    )


def load_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_counts(ShopTables(spark, source_dir))


def csv_snapshot_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "csv_snapshot")
    return csv_snapshot(spark, ShopTables(spark, source_dir), out_dir)


def filtered_export_job(
    spark: SparkSession,
    source_dir: str,
    out_root: str | None = None,
    as_of: dt.date | str = EXTRACT_DATE,
    start_date=None,
    end_date=None,
    statuses=None,
) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "filtered_export")
    return filtered_export(spark, ShopTables(spark, source_dir), out_root, as_of, start_date, end_date, statuses)


def sales_report_set_job(
    spark: SparkSession,
    source_dir: str,
    out_root: str | None = None,
    as_of: dt.date | str = EXTRACT_DATE,
    start_date=None,
    end_date=None,
    statuses=None,
) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "sales_report_set")
    return sales_report_set(
        spark, ShopTables(spark, source_dir), out_root, as_of, start_date, end_date, statuses
    )


# ------------------------------------------------- reference SQL (DuckDB)

LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}"
    for t in (*RAW_TABLES, "order_status_feed")
)

CSV_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, "
    f"CAST(COUNT(*) AS BIGINT) AS rows_read_back, CAST(0 AS BIGINT) AS rows_differing FROM {t}"
    for t in RAW_TABLES
)

BUILD_WAREHOUSE_SQL = """
SELECT 'dim_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM shop_customers
UNION ALL SELECT 'dim_products', CAST(COUNT(*) AS BIGINT) FROM shop_products
UNION ALL SELECT 'fact_orders', CAST(COUNT(*) AS BIGINT) FROM shop_orders
"""
