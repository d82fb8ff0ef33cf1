"""Trends over the calendar: revenue next to a year earlier, and orders waiting each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_date
from orderlens.functions.money import sum_amount
from orderlens.plans.warehouse import FACT_ORDERS_SQL, fact_orders
from orderlens.sources.tables import ShopTables


def weekly_revenue_yoy(fact: DataFrame, archive: DataFrame) -> DataFrame:
    """Revenue per ISO week with that of the same week a year earlier.

    Archived orders count unless the order fact still has them.
    """
    closed = archive.join(fact.select("order_id"), "order_id", "left_anti")
    sales = fact.select("order_date", "total_amount").union(closed.select("order_date", "total_amount"))
    weeks = (
        sales.where("order_date is not null")
        .groupBy(F.trunc("order_date", "week").alias("week_start"))
        .agg(sum_amount("total_amount").alias("revenue"))
        .select(F.expr("extract(yearofweek from week_start)").cast("int").alias("iso_year"), F.weekofyear("week_start").alias("iso_week"),
                "week_start", "revenue")
    )
    earlier = weeks.select((F.col("iso_year") + 1).alias("iso_year"), "iso_week", F.col("revenue").alias("revenue_year_earlier"))
    growth = (F.col("revenue") - F.col("revenue_year_earlier")).cast("double")
    change = F.try_divide(100 * growth, F.col("revenue_year_earlier").cast("double"))
    return weeks.join(earlier, ["iso_year", "iso_week"], "left").select(
        "iso_year", "iso_week", "week_start", "revenue", "revenue_year_earlier", change.alias("change_percent")
    )


def order_backlog_daily(events: DataFrame) -> DataFrame:
    """Per UTC day, how many orders were in processing or shipped when it ended.

    Events are reduced to each order's last status per day; an order then enters
    its status on one day and leaves it on the day of its next one. Days are added
    up over the calendar, one row per day.
    """
    dated = events.where("event_time is not null").withColumn("day", utc_date("event_time"))
    day_ends = dated.groupBy("order_id", "day").agg(F.max(F.struct("event_time", "event_id", "status"))["status"].alias("status"))
    following = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    spans = day_ends.withColumn("next_day", following).where(F.col("status").isin("Processing", "Shipped"))
    changes = spans.select("day", "status", F.lit(1).alias("n")).union(
        spans.where("next_day is not null").select("next_day", "status", F.lit(-1))
    )
    per_day = changes.groupBy("day").agg(
        *(F.sum(F.when(F.col("status") == s, F.col("n")).otherwise(0)).alias(s.lower()) for s in ("Processing", "Shipped"))
    )
    bounds = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        "day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("long").alias(s) for s in ("processing", "shipped"))
    )


def weekly_revenue_yoy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return weekly_revenue_yoy(fact_orders(shop.orders, shop.order_items), shop.order_archive)


def order_backlog_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog_daily(ShopTables(spark, source_dir).status_feed)


WEEKLY_REVENUE_YOY_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
sales AS (
  SELECT order_date, total_amount FROM fact
  UNION ALL
  SELECT order_date, COALESCE(total_amount, 0) FROM shop_order_archive a
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = a.order_id)),
w AS (
  SELECT CAST(isoyear(order_date) AS INTEGER) AS iso_year, CAST(week(order_date) AS INTEGER) AS iso_week,
         CAST(date_trunc('week', MIN(order_date)) AS DATE) AS week_start, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
  FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT w.*, e.revenue AS revenue_year_earlier,
       100 * CAST(w.revenue - e.revenue AS DOUBLE) / NULLIF(CAST(e.revenue AS DOUBLE), 0) AS change_percent
FROM w LEFT JOIN w e ON e.iso_year = w.iso_year - 1 AND e.iso_week = w.iso_week
"""

ORDER_BACKLOG_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, status, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day FROM order_status_feed),
days AS (SELECT CAST(UNNEST(generate_series(MIN(event_day), MAX(event_day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
spans AS (
  SELECT status, event_day, LEAD(event_day) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS next_day FROM e)
SELECT day, COUNT(*) FILTER (status = 'Processing') AS processing, COUNT(*) FILTER (status = 'Shipped') AS shipped
FROM days LEFT JOIN spans ON event_day <= day AND (next_day IS NULL OR next_day > day)
GROUP BY day
"""
