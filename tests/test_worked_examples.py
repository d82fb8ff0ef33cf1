"""Reports whose answers were worked out by hand, on small tables made up for the tests.

The shop is that of ``fixtures``. On 2024-06-30 its customers rank by recency as
1, 2, 3, 4, 5, 6 and at the end of March and of May as 4, 1, 2, 3, 5, 6: the first two are
Champions, the next Loyal, then Potential Loyalists, and the last two At Risk.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.plans import cube, customers, history, planning, privacy, trends
from orderlens.plans.accounts import customer_account_groups
from orderlens.plans.warehouse import customer_metrics, fact_order_lines, fact_orders, warehouse_kpis
from orderlens.plans.rfm import segment_customers, segment_distribution
from orderlens.schemas import CUSTOMERS, STATUS_FEED
from orderlens.sources.publish import read_published
from orderlens.sources.tables import ShopTables
from orderlens.streaming import feed
from tests import fixtures

DAY = dt.date


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def fact(spark):
    return fact_orders(fixtures.orders(spark), fixtures.order_items(spark))


def test_monthly_history(spark, fact):
    got = history.rfm_monthly_history(fixtures.customers(spark), fact, fixtures.AS_OF, months=2)
    assert found(got) == [
        (DAY(2024, 5, 31), "At Risk", 2, 0.0), (DAY(2024, 5, 31), "Champions", 2, 50.0),
        (DAY(2024, 5, 31), "Loyal", 1, 0.0), (DAY(2024, 5, 31), "Potential Loyalists", 1, 0.0),
        (DAY(2024, 6, 30), "At Risk", 2, 0.0), (DAY(2024, 6, 30), "Champions", 2, 185.0),
        (DAY(2024, 6, 30), "Loyal", 1, 70.0), (DAY(2024, 6, 30), "Potential Loyalists", 1, 0.0),
    ]


def test_segment_migration(spark, fact):
    got = history.segment_migration(fixtures.customers(spark), fact, fixtures.AS_OF)
    assert found(got) == [
        ("At Risk", "At Risk", 2), ("Champions", "Champions", 1), ("Champions", "Potential Loyalists", 1),
        ("Loyal", "Champions", 1), ("Potential Loyalists", "Loyal", 1),
    ]


def test_customer_history(spark, fact):
    got = history.dim_customers_history(fixtures.customers(spark), fact, fixtures.AS_OF, months=2).where("customer_id <= 2")
    assert found(got) == [
        (1, DAY(2024, 6, 1), None, "Champions", True, D("200.00")),
        (2, DAY(2024, 6, 1), DAY(2024, 6, 30), "Loyal", False, D("70.00")),
        (2, DAY(2024, 7, 1), None, "Champions", True, D("0.00")),
    ]


def test_cohorts_and_waits(spark):
    orders = fixtures.orders(spark)
    january, march, june = DAY(2024, 1, 1), DAY(2024, 3, 1), DAY(2024, 6, 1)
    assert found(customers.cohort_retention(orders)) == [(january, 0, 1, 1), (january, 5, 1, 1), (march, 0, 1, 1), (june, 0, 2, 2)]
    # Customer 1 comes back after 181 days; the others have waited for less by then.
    assert found(customers.time_to_next_order(orders, fixtures.AS_OF)) == [(181, 1, 1, 0.0)]
    again = orders.union(orders.where("customer_id = 2").withColumn("order_date", F.lit(DAY(2024, 6, 25))))
    assert found(customers.time_to_next_order(again, fixtures.AS_OF)) == [(181, 1, 1, 0.0), (5, 5, 1, 0.8)]


def test_account_groups(spark):
    contacts = [(3, " Ann@x.org", None, "CA"), (1, "ann@X.org ", "1-555-123-4567", "CA"), (7, "b@x.org", "(555) 123 4567", "CA"),
                (8, " ", "555 123 4567", "NY"), (9, " ", "123", "NY")]
    rows = [(i, None, None, email, phone, None, state, None, None, None, True) for i, email, phone, state in contacts]
    assert found(customer_account_groups(spark.createDataFrame(rows, CUSTOMERS))) == [(1, 1, 3), (3, 1, 3), (7, 1, 3), (8, 8, 1), (9, 9, 1)]


@pytest.fixture
def events(spark):
    def at(day, hour):
        return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, 1, "Processing", at(1, 9), at(1, 10)), (2, 1, "Shipped", at(3, 9), at(3, 9)), (2, 1, "Shipped", at(3, 9), at(3, 9)),
        (3, 2, "Processing", at(1, 23), at(3, 1)), (4, 2, "Cancelled", at(1, 23), at(3, 0)), (5, 3, "Shipped", at(3, 0), at(4, 0)),
    ]
    return spark.createDataFrame([(*r, "shop", None) for r in rows], STATUS_FEED)


def test_backlog(spark, events):
    assert found(trends.order_backlog_daily(events)) == [(DAY(2026, 1, 1), 1, 0), (DAY(2026, 1, 2), 1, 0), (DAY(2026, 1, 3), 0, 2)]


def test_late_events(spark, events, scratch):
    """An event exactly 24 hours late is not late yet."""
    events.coalesce(1).write.parquet(f"{scratch}/feed")
    pipeline = feed.FeedPipeline(spark, f"{scratch}/feed", f"{scratch}/state")
    pipeline.deduplicate()
    assert found(feed.late_event_report(pipeline.arrival_days())) == [
        (DAY(2026, 1, 1), 1, 0, 1.0), (DAY(2026, 1, 3), 3, 2, 26.0), (DAY(2026, 1, 4), 1, 0, 24.0),
    ]


def test_cube(spark):
    lines = fact_order_lines(fixtures.order_items(spark), fixtures.orders(spark), fixtures.products(spark))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.sales_cube(lines).collect()}
    assert got[15, None, None, None, None] == (D("440.00"), 8, 4, 3)
    june = DAY(2024, 6, 1)
    assert got[7, june, None, None, None] == (D("340.00"), 7, 3, 3)
    assert got[3, june, "Home", None, None] == (D("320.00"), 6, 3, 3) and got[3, june, "Books", None, None] == (D("20.00"), 1, 1, 1)
    assert found(cube.sales_cube(lines.limit(0))) == [(15, None, None, None, None, D("0.00"), 0, 0, 0)]


def test_stock_classes(spark):
    got = planning.product_stock_classes(fixtures.products(spark), fixtures.orders(spark), fixtures.order_items(spark), fixtures.AS_OF)
    # Revenue 280, 140, 20 and 0 of 440: 64% before the second, 95.5% before the third.
    assert found(got) == [(1, D("280.00"), 3, "A", "Z"), (2, D("140.00"), 4, "A", "Z"), (3, D("20.00"), 1, "C", "Z"), (4, D("0.00"), 0, "C", "Z")]


def test_erasing_twice_changes_nothing_more_and_no_figure(spark, sf0001, scratch):
    shop = ShopTables(spark, sf0001)
    privacy.personal_data_retention_job(spark, sf0001, root=scratch)
    people, orders = (read_published(spark, scratch, name) for name in ("shop_customers", "shop_orders"))
    oldest_kept = DAY(2024, 6, 30)
    assert people.where("erased").count() > 0 and people.where("erased and (email is not null or zip_code is not null)").count() == 0
    again = privacy.erase_customers(people.drop("erased"), orders, oldest_kept)
    assert found(again) == found(people) and found(privacy.erase_addresses(orders, oldest_kept)) == found(orders)
    assert orders.count() == shop.orders.count() and orders.where(F.col("order_date") < oldest_kept).where("shipping_address is not null").count() == 0
    for figure in (
        lambda c, o: warehouse_kpis(fact_orders(o, shop.order_items)),
        lambda c, o: segment_distribution(segment_customers(customer_metrics(c, fact_orders(o, shop.order_items)))),
    ):
        assert found(figure(people, orders)) == found(figure(shop.customers, shop.orders))
