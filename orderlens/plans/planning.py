"""Looking ahead: stock to reorder, and what customers are likely to spend and do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date, date_lit
from orderlens.functions.money import amount_or_zero, ratio, sum_amount
from orderlens.operators.ranking import running_sum
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.warehouse import CUSTOMER_METRICS_SQL, customer_metrics, fact_orders
from orderlens.sources.tables import ShopTables

SHORTEST_AGE = 30  # days; a first order must not inflate a customer's order rate
HORIZON = 90  # days ahead for which orders are predicted


def reorder_plan(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: dt.date | str = EXTRACT_DATE,
    window_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Per product: units sold in the window, days its stock lasts at that rate, and units to order."""
    last = as_date(as_of)
    recent = orders.where(
        (F.col("order_date") > F.lit(last - dt.timedelta(days=window_days)))
        & (F.col("order_date") <= F.lit(last))
        & ~F.col("status").eqNullSafe("Cancelled")
    )
    sold = order_items.join(recent.select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return (
        products.join(sold, "product_id", "left")
        .withColumn("units_sold", units)
        .select(
            "product_id",
            "supplier",
            "stock_quantity",
            "units_sold",
            F.when(F.col("units_sold") > 0, F.col("stock_quantity").cast("long") * window_days / F.col("units_sold")).alias("days_of_cover"),
            F.greatest(F.ceil(F.col("units_sold") * cover_days / F.lit(window_days)) - F.col("stock_quantity"), F.lit(0))
            .cast("long")
            .alias("reorder_quantity"),
        )
    )


def product_stock_classes(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: dt.date | str = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """Each product with its class by share of revenue (A, B, C) and by steadiness of sales (X, Y, Z).

    Over ``months`` calendar months up to ``as_of``. Limits are compared in whole numbers.
    """
    last = F.lit(as_date(as_of))
    placed = orders.where((F.col("order_date") <= last) & (F.col("order_date") >= F.add_months(F.trunc(last, "month"), 1 - months)))
    placed = placed.select("order_id", F.trunc("order_date", "month").alias("month")).distinct()
    monthly = order_items.where("product_id is not null").join(placed, "order_id").groupBy("product_id", "month").agg(
        sum_amount("total_amount").alias("_revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(18,0)").alias("_units")
    )
    sold = monthly.groupBy("product_id").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_units").alias("_units"), F.sum(F.col("_units") * F.col("_units")).alias("_squares")
    )
    known = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", amount_or_zero("_revenue").alias("revenue"), *(F.coalesce(c, F.lit(0)).cast("decimal(19,0)").alias(c) for c in ("_units", "_squares"))
    )
    ranked = running_sum(known, [F.desc("revenue"), F.col("product_id")], "revenue", "_better")
    total = ranked.agg(F.sum("revenue")).first()[0] or 0
    share, units, squares = F.col("_better") * 100, F.col("_units"), F.col("_squares")
    # The variance is squares / months - (units / months)^2, and the mean units / months.
    revenue_class = F.when(F.col("revenue") <= 0, "C").when(share < F.lit(total * 80), "A").when(share < F.lit(total * 95), "B").otherwise("C")
    demand_class = F.when(units <= 0, "Z").when(squares * (4 * months) <= units * units * 5, "X").when(squares * months <= units * units * 2, "Y")
    return ranked.select(
        "product_id", "revenue", units.cast("long").alias("units_sold"), revenue_class.alias("revenue_class"), demand_class.otherwise("Z").alias("demand_class")
    )


def customer_lifetime_value(metrics: DataFrame) -> DataFrame:
    """Per customer: spend to date, and the next year's at the present order rate and mean order value."""
    spent, orders = F.col("total_spent").cast("double"), F.col("total_orders")
    return (
        metrics.withColumn("avg_order_value", ratio(spent, orders))
        .withColumn("orders_per_year", orders * 365.0 / F.greatest("customer_age_days", F.lit(SHORTEST_AGE)))
        .withColumn("expected_spend", F.col("orders_per_year") * F.col("avg_order_value"))
        .select(
            "customer_id", "total_orders", "total_spent", "avg_order_value", "orders_per_year", "expected_spend",
            (spent + F.col("expected_spend")).alias("lifetime_value"),
        )
    )


def _order_habits(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer, what its orders up to ``as_of`` say about its next ones, and whether it ordered soon after.

    Order counts are rates over the time that the orders span, so that a model
    learned at an earlier date also fits a longer history. A few stray old orders
    don't stretch that time.
    """
    past = orders.where((F.col("order_date") <= F.lit(as_of)) & F.col("customer_id").isNotNull())
    age = F.datediff(F.lit(as_of), "order_date")
    oldest = past.agg(F.percentile_approx(age, 0.99, 10_000)).first()[0] or 0
    span = float(max(oldest, HORIZON))
    habits = past.groupBy("customer_id").agg(
        (F.count("order_id") / span * HORIZON).alias("rate"),
        F.count_if(age < HORIZON).cast("double").alias("lately"),
        (F.greatest(1 - F.min(age) / span, F.lit(0.0))).alias("freshness"),
    )
    soon = F.col("order_date").between(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=HORIZON)))
    ordered = orders.where(soon).select("customer_id", F.lit(1.0).alias("ordered")).distinct()
    known = customers.select("customer_id").join(habits, "customer_id", "left").join(ordered, "customer_id", "left")
    return known.fillna(0.0, ["rate", "lately", "freshness", "ordered"]).withColumn("root_rate", F.sqrt("rate"))


FEATURES = ["rate", "root_rate", "lately", "freshness"]


def _propensity(habits: DataFrame, seed: int, max_rows: int) -> Column:
    """The chance to order soon, learned by logistic regression from about ``max_rows`` customers at most.

    Customers are chosen by a hash of id and ``seed``. The result is a plain formula of
    the learned weights, so that scoring doesn't carry the fitted model to the tasks.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    share = min(1.0, max_rows / max(habits.count(), 1))
    chosen = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(habits.where(chosen))
    model = LogisticRegression(featuresCol="_features", labelCol="ordered", regParam=1e-4).fit(rows)
    weighted = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-weighted))


def purchase_propensity(
    customers: DataFrame, orders: DataFrame, as_of: dt.date | str = EXTRACT_DATE, seed: int = 42, max_rows: int = 1_000_000
) -> DataFrame:
    """The chance that each customer orders in the ``HORIZON`` days after ``as_of``.

    The model learns from who ordered in the last such period up to ``as_of``. One
    learned a period earlier is tested on that last period, and the result is
    printed. Later orders have no influence. Without any orders every chance is 0.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    day, period = as_date(as_of), dt.timedelta(days=HORIZON)
    known = orders.where(F.col("order_date") <= F.lit(day)).select("order_id", "customer_id", "order_date").distinct()
    if known.isEmpty() or customers.isEmpty():
        return customers.select("customer_id", F.lit(0.0).alias("probability"))
    last = _order_habits(customers, known, day - period)
    tested = last.withColumn("probability", _propensity(_order_habits(customers, known, day - 2 * period), seed, max_rows))
    means = tested.agg(F.avg("probability").alias("predicted"), F.avg("ordered").alias("actual")).first()
    area = BinaryClassificationEvaluator(labelCol="ordered", rawPredictionCol="probability").evaluate(tested)
    print(f"purchase propensity, tested on orders from {day - period} to {day}:",
          {"area_under_roc": round(area, 4), "mean_predicted": round(means["predicted"], 4), "ordered": round(means["actual"], 4)})
    return _order_habits(customers, known, day).select("customer_id", _propensity(last, seed, max_rows).alias("probability"))


# ---------------------------------------------------------------- jobs


def reorder_plan_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, window_days: int = 90, cover_days: int = 30
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return reorder_plan(shop.products, shop.orders, shop.order_items, as_of, window_days, cover_days)


def product_stock_classes_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return product_stock_classes(shop.products, shop.orders, shop.order_items, as_of)


def customer_lifetime_value_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return customer_lifetime_value(customer_metrics(shop.customers, fact_orders(shop.orders, shop.order_items), as_of))


def purchase_propensity_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, seed: int = 42
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return purchase_propensity(shop.customers, shop.orders, as_of, seed)


# ------------------------------------------------- reference SQL (DuckDB)

REORDER_PLAN_SQL = f"""
WITH recent AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE order_date > DATE '{EXTRACT_DATE}' - 90 AND order_date <= DATE '{EXTRACT_DATE}' AND status IS DISTINCT FROM 'Cancelled'),
sold AS (SELECT product_id, SUM(quantity) AS units FROM shop_order_items JOIN recent USING (order_id) GROUP BY product_id),
p AS (SELECT p.*, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold FROM shop_products p LEFT JOIN sold USING (product_id))
SELECT product_id, supplier, stock_quantity, units_sold,
       CASE WHEN units_sold > 0 THEN CAST(stock_quantity AS DOUBLE) * 90 / units_sold END AS days_of_cover,
       CAST(GREATEST((units_sold * 30 + 89) // 90 - stock_quantity, 0) AS BIGINT) AS reorder_quantity
FROM p
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
r AS (SELECT *, COALESCE(CAST(total_spent AS DOUBLE) / NULLIF(total_orders, 0), 0) AS avg_order_value,
             CAST(total_orders AS DOUBLE) * 365 / GREATEST(customer_age_days, 30) AS orders_per_year FROM m)
SELECT customer_id, total_orders, total_spent, avg_order_value, orders_per_year,
       orders_per_year * avg_order_value AS expected_spend,
       CAST(total_spent AS DOUBLE) + orders_per_year * avg_order_value AS lifetime_value
FROM r
"""

PRODUCT_STOCK_CLASSES_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, date_trunc('month', order_date) AS month FROM shop_orders
  WHERE order_date <= DATE '{EXTRACT_DATE}' AND order_date >= date_trunc('month', DATE '{EXTRACT_DATE}') - INTERVAL 11 MONTH),
m AS (SELECT product_id, month, SUM(total_amount) AS revenue, SUM(quantity) AS units FROM shop_order_items JOIN o USING (order_id) GROUP BY ALL),
g AS (SELECT product_id, unnest(generate_series(0, 11)) AS back FROM shop_products),
p AS (
  SELECT g.product_id, CAST(SUM(COALESCE(revenue, 0)) AS DECIMAL(18,2)) AS revenue, CAST(SUM(COALESCE(units, 0)) AS BIGINT) AS units_sold,
         stddev_pop(COALESCE(units, 0)) AS spread, AVG(COALESCE(units, 0)) AS mean
  FROM g LEFT JOIN m ON m.product_id = g.product_id AND m.month = date_trunc('month', DATE '{EXTRACT_DATE}') - to_months(CAST(back AS INTEGER))
  GROUP BY g.product_id),
r AS (SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS better, SUM(revenue) OVER () AS total FROM p)
SELECT product_id, revenue, units_sold,
       CASE WHEN revenue <= 0 THEN 'C' WHEN better * 100 < total * 80 THEN 'A' WHEN better * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class,
       CASE WHEN units_sold <= 0 THEN 'Z' WHEN spread <= mean / 2 + 1e-9 THEN 'X' WHEN spread <= mean + 1e-9 THEN 'Y' ELSE 'Z' END AS demand_class
FROM r
"""
