"""Report filters: date range and status list narrow the fact exactly as SQL does."""

import pytest

from orderlens.plans import reports
from tests.oracle import assert_same

FILTERS = [
    {"start_date": "2026-01-01", "end_date": "2026-06-30", "statuses": ["Completed", "Shipped"]},
    {"statuses": []},
    {"start_date": "2025-12-01"},
    {"end_date": "2025-09-30", "statuses": ["Cancelled", "Refunded", "completed"]},
]


def _where(params):
    parts = []
    if "start_date" in params:
        parts.append(f"order_date >= DATE '{params['start_date']}'")
    if "end_date" in params:
        parts.append(f"order_date <= DATE '{params['end_date']}'")
    if "statuses" in params:
        values = params["statuses"]
        parts.append("status IN (" + ", ".join(f"'{v}'" for v in values) + ")" if values else "FALSE")
    return " AND ".join(parts)


@pytest.mark.parametrize("params", FILTERS)
def test_filtered_orders(spark, odd, params):
    sql = f"SELECT * FROM ({reports.FILTERED_ORDERS_SQL}) WHERE {_where(params)}"
    assert_same(reports.filtered_orders_job(spark, odd, **params), sql, odd)


@pytest.mark.parametrize("params", FILTERS)
def test_filtered_kpis(spark, odd, params):
    fact = f"SELECT * FROM ({reports.FILTERED_ORDERS_SQL}) WHERE {_where(params)}"
    sql = reports.FILTERED_KPIS_SQL.replace(f"FROM ({reports.FACT_ORDERS_SQL})", f"FROM ({fact})")
    assert_same(reports.filtered_kpis_job(spark, odd, **params), sql, odd)
