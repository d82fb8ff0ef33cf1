"""Physical plans: built-in expressions only, filters pushed into the scans,
columns pruned, rows shuffled before they are repeated and not after."""

import re

import pytest

from orderlens.plans import breakdowns, cube, customers, quality, recommendations, reports, rfm, warehouse
from tests import fixtures

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    warehouse.fact_orders_job,
    warehouse.customer_metrics_job,
    warehouse.dim_products_job,
    warehouse.warehouse_kpis_job,
    reports.filtered_kpis_job,
    reports.daily_revenue_job,
    breakdowns.category_monthly_revenue_job,
    breakdowns.top_products_per_category_job,
    customers.cohort_retention_job,
    quality.line_pricing_job,
    quality.duplicate_emails_job,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf0001, capsys, job):
    plan = _plan(job(spark, sf0001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_rfm_scores_stay_in_the_jvm(spark, sf0001, capsys):
    plan = _plan(rfm.rfm_scores_job(spark, sf0001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_filters_reach_the_scan(spark, sf0001, capsys):
    df = reports.filtered_kpis_job(
        spark, sf0001, start_date="2026-01-01", end_date="2026-03-31", statuses=["Completed"]
    )
    plan = _plan(df, capsys)
    assert "GreaterThanOrEqual(order_date,2026-01-01)" in plan
    assert "LessThanOrEqual(order_date,2026-03-31)" in plan
    assert "EqualTo(status,Completed)" in plan or "In(status, [Completed])" in plan


def test_revenue_reports_read_only_needed_columns(spark, sf0001, capsys):
    plan = _plan(reports.daily_revenue_job(spark, sf0001), capsys)
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    assert all("shipping_address" not in line and "note" not in line for line in read_schemas)


def _shuffles_after_repeating(df, capsys) -> list[str]:
    """The keys of the shuffles that follow the last step that makes several rows of each."""
    capsys.readouterr()
    df.explain()
    last_steps = re.split(r"Generate inline|Expand", capsys.readouterr().out)[0]
    return re.findall(r"hashpartitioning\((.*?)\)", last_steps)


def test_cube_shuffles_subtotals_without_their_customers(spark, capsys):
    lines = warehouse.fact_order_lines(fixtures.order_items(spark), fixtures.orders(spark), fixtures.products(spark))
    keys = _shuffles_after_repeating(cube.sales_cube(lines), capsys)
    assert keys and not any("customer_id" in k for k in keys)


def test_recommendations_shuffle_no_single_candidates(spark, capsys):
    found = recommendations.product_recommendations(fixtures.orders(spark), fixtures.order_items(spark))
    assert _shuffles_after_repeating(found, capsys) == []
