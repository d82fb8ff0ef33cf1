"""Purchase propensity: ranks buyers at least as well as counting their orders."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from orderlens.plans.planning import purchase_propensity, purchase_propensity_job
from orderlens.sources.publish import write_counted
from orderlens.sources.tables import ShopTables
from tests import fixtures


def area_under_roc(scores, labels) -> float:
    order = scores.rank()
    positives = labels.sum()
    return (order[labels].sum() - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def test_propensity_predicts_the_next_quarter(spark, sf001):
    day = dt.date(2026, 3, 31)
    orders = ShopTables(spark, sf001).orders
    past = orders.where(F.col("order_date") <= day).groupBy("customer_id").agg(F.count_distinct("order_id").alias("past"))
    later = orders.where(F.col("order_date").between(day + dt.timedelta(1), day + dt.timedelta(90)))
    later = later.select("customer_id", F.lit(True).alias("later")).distinct()
    rows = purchase_propensity_job(spark, sf001, as_of=day).join(past, "customer_id", "left").join(later, "customer_id", "left").toPandas()
    assert rows["probability"].between(0, 1).all()
    actual = rows["later"].notna()
    assert area_under_roc(rows["probability"], actual) >= area_under_roc(rows["past"].fillna(0), actual) - 0.01
    assert abs(rows["probability"].mean() - actual.mean()) < 0.05


def test_later_orders_change_nothing_and_no_orders_give_zero(spark):
    customers, orders = fixtures.customers(spark), fixtures.orders(spark)
    early = purchase_propensity(customers, orders, "2020-01-01").toPandas()
    assert len(early) == 6 and np.all(early["probability"] == 0)
    day = dt.date(2024, 6, 25)
    with_later = purchase_propensity(customers, orders, day).toPandas().set_index("customer_id").sort_index()
    without = purchase_propensity(customers, orders.where(F.col("order_date") <= day), day).toPandas()
    assert with_later.equals(without.set_index("customer_id").sort_index())


def test_runs_after_a_table_was_published_in_the_same_session(spark, sf0001, scratch):
    """Row counts observed while writing stay with the session, which scoring must not send to the tasks."""
    write_counted(spark.range(10).toDF("n"), f"{scratch}/published")
    shop = ShopTables(spark, sf0001)
    assert purchase_propensity_job(spark, sf0001).count() == shop.customers.count()
