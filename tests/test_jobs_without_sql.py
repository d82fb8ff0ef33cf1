"""Jobs whose output no single SQL statement states: checked by round trips,
by agreement with the standalone queries, or on inputs with a known answer."""

import datetime as dt
from decimal import Decimal as D

from orderlens.plans import build, customers, reports, rfm
from orderlens.sources.publish import published_paths, read_published
from orderlens.sources.tables import ShopTables
from tests.oracle import rows


def test_clusters_recover_well_separated_groups(spark):
    # Made-up customers in four clearly different behaviour groups.
    groups = [(5, 40, D("9000.00")), (30, 8, D("1500.00")), (200, 2, D("150.00")), (999, 0, D("0.00"))]
    data = []
    cid = 1
    for recency, orders, spent in groups:
        for j in range(25):
            # Non-buyers all share 0 orders, 0.00 and recency 999.
            jitter = j % 3 if orders else 0
            data.append((cid, orders + jitter, spent * (1 + D(j) / 1000), None, None, recency + (j % 2 if orders else 0), 0))
            cid += 1
    metrics = spark.createDataFrame(
        data,
        "customer_id bigint, total_orders bigint, total_spent decimal(18,2), first_order date, "
        "last_order date, days_since_last_order int, customer_age_days int",
    )
    out = customers.customer_clusters(metrics, k=4).collect()
    assert len(out) == 100
    by_group = {}
    for row in out:
        by_group.setdefault((row["customer_id"] - 1) // 25, set()).add(row["cluster"])
    assert all(len(v) == 1 for v in by_group.values())
    assert sorted(next(iter(v)) for v in by_group.values()) == [0, 1, 2, 3]
    assert by_group[0] == {0}


def test_sales_report_set_matches_standalone_reports(spark, sf0001, scratch):
    params = {"start_date": "2026-01-01", "end_date": "2026-06-30", "statuses": ["Completed", "Shipped"]}
    out = {r["report"]: r for r in build.sales_report_set_job(spark, sf0001, out_root=scratch, **params).collect()}
    standalone = {
        "filtered_kpis": reports.filtered_kpis_job(spark, sf0001, **params),
        "orders_by_status": reports.orders_by_status_job(spark, sf0001, **params),
        "revenue_by_payment": reports.revenue_by_payment_job(spark, sf0001, **params),
        "daily_revenue": reports.daily_revenue_job(spark, sf0001, **params),
        "recent_orders": reports.recent_orders_job(spark, sf0001, **params),
        "top_products": reports.top_products_job(spark, sf0001),
        "segment_profile": rfm.segment_profile_job(spark, sf0001),
        "filter_domain": reports.filter_domain_job(spark, sf0001),
    }
    for name, expected in standalone.items():
        written = read_published(spark, scratch, name)
        assert rows(written.collect()) == rows(expected.collect()), name
        assert out[name]["rows"] == expected.count()
    export = out[f"export_{dt.date(2026, 6, 30):%Y%m%d}"]
    assert export["rows"] == reports.filtered_orders_job(spark, sf0001, **params).count()


def test_build_warehouse_rerun_publishes_identical_tables(spark, sf0001, scratch):
    shop = ShopTables(spark, sf0001)
    build.build_warehouse(spark, shop, scratch, report=False)
    first = {n: read_published(spark, scratch, n) for n in ("dim_customers", "dim_products", "fact_orders")}
    first = {n: df.collect() for n, df in first.items()}
    build.build_warehouse(spark, shop, scratch, report=False)
    for name, before in first.items():
        assert rows(read_published(spark, scratch, name).collect()) == rows(before)
    assert len({v for v, _ in published_paths(spark, scratch, "fact_orders")}) == 2


def test_load_counts_fail_on_a_drifted_table(spark, sf0001, scratch):
    import pytest

    from orderlens.sources.tables import SchemaMismatchError

    # A made-up extract folder whose products lost their cost column.
    for name in ("shop_customers", "shop_orders", "shop_order_items", "order_status_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/shop_products.parquet").drop("cost").write.parquet(
        f"{scratch}/shop_products.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        build.load_counts_job(spark, scratch).collect()


def test_report_set_from_a_built_warehouse_matches_raw(spark, sf0001, scratch):
    shop = ShopTables(spark, sf0001)
    warehouse_root = f"{scratch}/warehouse"
    build.build_warehouse(spark, shop, warehouse_root, report=False)
    params = {"start_date": "2026-03-01", "statuses": ["Completed", "Refunded"]}
    build.sales_report_set(spark, shop, f"{scratch}/raw", **params)
    build.sales_report_set(spark, None, f"{scratch}/built", warehouse_root=warehouse_root, **params)
    for name in ("filtered_kpis", "orders_by_status", "daily_revenue", "top_products",
                 "segment_profile", "recent_orders", "filter_domain"):
        raw = read_published(spark, f"{scratch}/raw", name).collect()
        built = read_published(spark, f"{scratch}/built", name).collect()
        assert rows(raw) == rows(built), name
