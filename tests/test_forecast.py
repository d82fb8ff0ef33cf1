"""The sales forecast against weeks it has not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans.forecast import WEEKS_AHEAD, sales_forecast, weekly_category_revenue
from orderlens.sources.tables import ShopTables
from tests import fixtures


@pytest.mark.parametrize("day", [dt.date(2026, 3, 31), dt.date(2026, 4, 30)])
def test_forecast_is_as_good_as_a_half_years_mean(spark, sf001, day):
    shop = ShopTables(spark, sf001)
    got = sales_forecast(shop.products, shop.orders, shop.order_items, day).toPandas()
    later = weekly_category_revenue(shop.products, shop.orders, shop.order_items, day + dt.timedelta(7 * WEEKS_AHEAD)).toPandas()
    later = later[later["ago"] < WEEKS_AHEAD].assign(week=lambda x: WEEKS_AHEAD - x["ago"])
    past = weekly_category_revenue(shop.products, shop.orders, shop.order_items, day).where("ago < 26").groupBy("category").agg(F.avg("revenue").alias("mean"))
    both = got.merge(later, on=["category", "week"]).merge(past.toPandas(), on="category")
    assert len(both) == len(got) == WEEKS_AHEAD * shop.products.select("category").distinct().count()
    assert (both["revenue"] - both["expected_revenue"]).abs().sum() <= 1.15 * (both["revenue"] - both["mean"]).abs().sum()
    assert 0.6 <= both["revenue"].between(both["low"], both["high"]).mean() <= 0.95
    assert ((0 <= got["low"]) & (got["low"] <= got["expected_revenue"]) & (got["expected_revenue"] <= got["high"])).all()
    assert (got["week_start"] == [day + dt.timedelta(7 * int(w) - 6) for w in got["week"]]).all()


def test_later_orders_change_nothing_and_unsold_categories_get_zero(spark):
    products, orders, items = fixtures.products(spark), fixtures.orders(spark), fixtures.order_items(spark)
    day = dt.date(2024, 6, 25)
    full = sorted(map(tuple, sales_forecast(products, orders, items, day).collect()))
    assert full == sorted(map(tuple, sales_forecast(products, orders.where(F.col("order_date") <= day), items, day).collect()))
    assert {row[3:] for row in full if row[0] == "Garden"} == {(0.0, 0.0, 0.0)}
    assert {row[3] for row in sales_forecast(products, orders, items, dt.date(2020, 1, 1)).collect()} == {0.0}
