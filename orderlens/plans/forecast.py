"""Weekly revenue of each product category in the weeks to come, with a likely range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date
from orderlens.functions.money import amount_or_zero
from orderlens.plans import EXTRACT_DATE
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import ShopTables

WEEKS_AHEAD = 8
SPANS = (26, 13, 8)  # weeks whose mean may be the forecast
HISTORY = 52
LIKELY = (0.1, 0.9)


def weekly_category_revenue(products: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: dt.date) -> DataFrame:
    """category, weeks before ``as_of`` (0 for the last seven days) and revenue, zero where nothing was sold.

    Covers up to ``HISTORY`` weeks, but not those before regular orders begin; a few stray
    old ones do not count as a beginning.
    """
    age = F.datediff(F.lit(as_of), "order_date")
    past = orders.where(age >= 0)
    days = (past.agg(F.percentile_approx(age, 0.99, 10_000)).first()[0] or 0) + 1
    weeks = max(1, min(HISTORY, days // 7))
    placed = past.where(age < 7 * weeks).select("order_id", F.floor(age / 7).cast("int").alias("ago")).dropDuplicates(["order_id"])
    sold = order_items.join(placed, "order_id").groupBy("product_id", "ago").agg(F.sum("total_amount").alias("revenue"))
    by_category = sold.join(products.select("product_id", "category"), "product_id").groupBy("category", "ago").agg(F.sum("revenue").alias("revenue"))
    every = products.select("category").distinct().select("category", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ago"))
    return every.join(by_category, ["category", "ago"], "left").select("category", "ago", amount_or_zero("revenue").cast("double").alias("revenue"))


def sales_forecast(products: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Expected revenue of each category in each of the next ``WEEKS_AHEAD`` weeks, and its likely range.

    The forecast is the mean of the last weeks, as many as would have forecast past weeks
    best from ``WEEKS_AHEAD`` weeks before them. The range is that of the past weeks' revenue relative
    to those forecasts, leaving out a tenth at either end. The errors are printed. Without past weeks to
    try it on, the longest mean is used, and the range is from nothing to twice as much.
    """
    ensure_checkpoint_dir(products.sparkSession)
    day = as_date(as_of)
    weekly = weekly_category_revenue(products, orders, order_items, day).checkpoint()
    weeks = weekly.agg(F.max("ago")).first()[0]
    in_order = Window.partitionBy("category").orderBy(F.desc("ago"))
    earlier = {n: in_order.rowsBetween(-(WEEKS_AHEAD + n - 1), -WEEKS_AHEAD) for n in SPANS}
    tried = weekly.select("*", *(F.avg("revenue").over(w).alias(f"mean{n}") for n, w in earlier.items()))
    tried = tried.where(F.col("ago") <= (weeks or 0) + 1 - WEEKS_AHEAD - max(SPANS))  # weeks with the longest span before them
    errors = tried.agg(*(F.sum(F.abs(F.col("revenue") - F.col(f"mean{n}"))).alias(str(n)) for n in SPANS), F.sum("revenue").alias("sum")).first()
    span, ratios = max(SPANS), None
    if errors["sum"]:
        span = min(SPANS, key=lambda n: errors[str(n)])
        ratios = tried.where(f"mean{span} > 0").agg(F.percentile(F.col("revenue") / F.col(f"mean{span}"), F.array(*map(F.lit, LIKELY)))).first()[0]
        print("sales forecast, error on past weeks as a share of their revenue:", {f"mean of {n} weeks": round(errors[str(n)] / errors["sum"], 4) for n in SPANS})
    low, high = ratios or (0.0, 2.0)
    expected = weekly.where(F.col("ago") < span).groupBy("category").agg(F.greatest(F.avg("revenue"), F.lit(0.0)).alias("expected_revenue"))
    ahead = expected.select("*", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_AHEAD))).alias("week"))
    return ahead.select(
        "category", "week", F.date_add(F.lit(day), F.col("week") * 7 - 6).alias("week_start"), "expected_revenue",
        (F.col("expected_revenue") * max(0.0, min(low, 1.0))).alias("low"), (F.col("expected_revenue") * max(high, 1.0)).alias("high"),
    )


def sales_forecast_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return sales_forecast(shop.products, shop.orders, shop.order_items, as_of)
