"""RFM scoring, product profit and reports on a hand-made shop with known answers."""

import datetime as dt
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.functions.rfm import quartile_bucket, segment_label
from orderlens.plans import reports
from orderlens.plans.rfm import score_customers
from orderlens.plans.warehouse import customer_metrics, dim_products, fact_orders, warehouse_kpis
from tests import fixtures


@pytest.fixture(scope="module")
def shop(spark):
    return {
        "customers": fixtures.customers(spark),
        "products": fixtures.products(spark),
        "orders": fixtures.orders(spark),
        "items": fixtures.order_items(spark),
    }


@pytest.fixture(scope="module")
def scored(shop):
    fact = fact_orders(shop["orders"], shop["items"])
    metrics = customer_metrics(shop["customers"], fact, fixtures.AS_OF)
    return {r["customer_id"]: r for r in score_customers(metrics).collect()}


def test_customer_measures_and_scores(scored):
    expected = {
        1: (2, D("300.00"), 0, 181, 444, "Champions"),
        2: (1, D("70.00"), 10, 10, 423, "Champions"),
        3: (1, D("70.00"), 10, 10, 334, "Loyal"),
        4: (1, D("0.00"), 121, 121, 241, "Potential Loyalists"),
        5: (0, D("0.00"), 999, 0, 111, "At Risk"),
        6: (0, D("0.00"), 999, 0, 112, "At Risk"),
    }
    for cid, (orders, spent, recency, age, code, segment) in expected.items():
        row = scored[cid]
        assert (
            row["total_orders"], row["total_spent"], row["days_since_last_order"],
            row["customer_age_days"], row["rfm_score"], row["rfm_segment"],
        ) == (orders, spent, recency, age, code, segment), cid


def test_product_profit(shop):
    rows = {r["product_id"]: r for r in dim_products(shop["products"], shop["items"]).collect()}
    assert (rows[1]["revenue"], rows[1]["units_sold"], rows[1]["profit"]) == (D("280.00"), 3, D("100.00"))
    assert round(rows[1]["profit_margin"], 2) == 35.71
    assert (rows[2]["profit"], round(rows[2]["profit_margin"], 2)) == (D("-20.00"), -14.29)
    assert (rows[4]["revenue"], rows[4]["units_sold"], rows[4]["profit"], rows[4]["profit_margin"]) == (
        D("0.00"), 0, D("0.00"), 0.0
    )


def test_kpis_and_reports(shop):
    fact = fact_orders(shop["orders"], shop["items"])
    kpi = warehouse_kpis(fact).first()
    assert (kpi["total_customers"], kpi["total_orders"], kpi["total_revenue"], kpi["completed_orders"]) == (
        4, 5, D("440.00"), 2
    )
    assert kpi["avg_order_value"] == pytest.approx(88.0)
    payment = {r[0]: r[1] for r in reports.revenue_by_payment(fact).collect()}
    assert payment == {"Credit Card": D("70.00"), "COD": D("100.00"), "UPI": D("270.00")}
    daily = {r[0]: r[1] for r in reports.daily_revenue(fact).collect()}
    assert daily[dt.date(2024, 3, 1)] == D("0.00")
    recent = [r["order_id"] for r in reports.recent_orders(fact).orderBy("rank").collect()]
    assert recent == [100000, 100003, 100002, 100004, 100001]


def test_empty_status_list_gives_zero_row_and_no_groups(shop):
    fact = reports.filter_fact(fact_orders(shop["orders"], shop["items"]), statuses=[])
    kpi = reports.filtered_kpis(fact).collect()
    assert len(kpi) == 1
    assert tuple(kpi[0]) == (D("0.00"), 0, 0, 0.0, 0)
    assert reports.orders_by_status(fact).count() == 0


@pytest.mark.parametrize("n", list(range(1, 41)) + [150, 1001])
def test_quartile_formula_matches_qcut_on_ranks(spark, n):
    """Compared with pandas' quantile cut of ranks 1..n (qcut needs n >= 2)."""
    ranks = spark.range(1, n + 1).select(
        F.col("id").alias("rank"), quartile_bucket(F.col("id"), F.lit(n)).alias("bucket")
    )
    got = [r["bucket"] for r in ranks.orderBy("rank").collect()]
    if n == 1:
        assert got == [1]
        return
    expected = pd.qcut(pd.Series(range(1, n + 1)), 4, labels=[1, 2, 3, 4]).astype(int).tolist()
    assert got == expected


def test_lowest_label_is_kept_for_codes_below_100(spark):
    labels = spark.createDataFrame([(99,), (100,), (444,)], "c int").select(segment_label("c")).collect()
    assert [r[0] for r in labels] == ["Lost", "At Risk", "Champions"]
