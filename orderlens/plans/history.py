"""RFM segments at past dates: month-end history and segment migration.

All snapshot dates are scored in one pass. Each fact row is assigned to the
first snapshot on or after its order date and reduced per (customer, snapshot);
a dense customer x snapshot grid (an explode of the few dates, not a join)
then takes running sums per customer, so a customer's measures at a snapshot
cover every order dated on or before it. Ranks are exact per snapshot.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date
from orderlens.functions.money import amount_or_zero, mean_as_double
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.rfm import segment_customers
from orderlens.plans.warehouse import FACT_ORDERS_SQL, NO_ORDER_RECENCY, fact_orders
from orderlens.session import shared_root
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables


def month_end_snapshots(as_of: dt.date | str, months: int = 12) -> list[dt.date]:
    """Last days of the ``months`` calendar months ending with as_of's month.

    The newest snapshot is as_of itself when it is not a month end.
    """
    day = as_date(as_of)
    out = []
    year, month = day.year, day.month
    for _ in range(months):
        last = dt.date(year, month, calendar.monthrange(year, month)[1])
        out.append(min(last, day))
        year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return sorted(out)


def metrics_at_snapshots(
    customers: DataFrame, fact: DataFrame, snapshots: Sequence[dt.date]
) -> DataFrame:
    """customer_id, snapshot_date and the RFM measures over orders up to each date."""
    dates = sorted({as_date(d) for d in snapshots})
    date_array = F.array(*[F.lit(d) for d in dates])
    first_snapshot = F.try_element_at(
        F.filter(date_array, lambda s: s >= F.col("order_date")), F.lit(1)
    )
    partial = (
        fact.select("customer_id", "order_date", "total_amount")
        .withColumn("snapshot_date", first_snapshot)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_spent"),
            F.max("order_date").alias("_last"),
        )
    )
    grid = customers.select("customer_id", F.explode(date_array).alias("snapshot_date"))
    upto = (
        Window.partitionBy("customer_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dense = grid.join(partial, ["customer_id", "snapshot_date"], "left")
    return dense.select(
        "customer_id",
        "snapshot_date",
        F.coalesce(F.sum("_orders").over(upto), F.lit(0)).cast("long").alias("total_orders"),
        amount_or_zero(F.sum("_spent").over(upto)).alias("total_spent"),
        F.max("_last").over(upto).alias("last_order"),
    ).withColumn(
        "days_since_last_order",
        F.coalesce(F.datediff("snapshot_date", "last_order"), F.lit(NO_ORDER_RECENCY)).cast("int"),
    )


def scores_at_snapshots(
    customers: DataFrame, fact: DataFrame, snapshots: Sequence[dt.date]
) -> DataFrame:
    metrics = metrics_at_snapshots(customers, fact, snapshots)
    return segment_customers(metrics, group_by=["snapshot_date"])


def rfm_monthly_history(
    customers: DataFrame, fact: DataFrame, as_of: dt.date | str = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    scored = scores_at_snapshots(customers, fact, month_end_snapshots(as_of, months))
    return scored.groupBy("snapshot_date", "rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        mean_as_double("total_spent").alias("avg_total_spent"),
    )


def segment_migration(
    customers: DataFrame, fact: DataFrame, as_of: dt.date | str = EXTRACT_DATE, days_back: int = 90
) -> DataFrame:
    later = as_date(as_of)
    earlier = later - dt.timedelta(days=days_back)
    scored = scores_at_snapshots(customers, fact, [earlier, later])
    moves = scored.groupBy("customer_id").agg(
        F.max(F.when(F.col("snapshot_date") == F.lit(earlier), F.col("rfm_segment"))).alias("from_segment"),
        F.max(F.when(F.col("snapshot_date") == F.lit(later), F.col("rfm_segment"))).alias("to_segment"),
    )
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )


def dim_customers_history(
    customers: DataFrame, fact: DataFrame, as_of: dt.date | str = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """One row per customer and period in one segment, as seen at month ends, with the revenue of its days.

    A period begins the day after the first snapshot that shows its segment. Orders are
    summed up by the last snapshot before them, so that they need not be compared with periods.
    """
    snapshots = month_end_snapshots(as_of, months)
    scored = scores_at_snapshots(customers, fact, snapshots).select("customer_id", "snapshot_date", "rfm_segment")
    before = F.try_element_at(F.filter(F.array(*map(F.lit, reversed(snapshots))), lambda s: s < F.col("order_date")), F.lit(1))
    sales = fact.select("customer_id", "total_amount", before.alias("snapshot_date")).where("snapshot_date is not null")
    sales = sales.groupBy("customer_id", "snapshot_date").agg(F.sum("total_amount").alias("_revenue"))
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    changed = ~F.lag("rfm_segment").over(by_date).eqNullSafe(F.col("rfm_segment"))
    begun = F.max(F.when(F.col("_changed"), F.col("snapshot_date"))).over(by_date)
    periods = (
        scored.join(sales, ["customer_id", "snapshot_date"], "left")
        .withColumn("_changed", changed)
        .withColumn("valid_from", F.date_add(begun, 1))
        .groupBy("customer_id", "valid_from", "rfm_segment")
        .agg(amount_or_zero(F.sum("_revenue")).alias("revenue"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    ended = periods.withColumn("valid_to", F.date_sub(following, 1))
    return ended.select("customer_id", "valid_from", "valid_to", "rfm_segment", F.col("valid_to").isNull().alias("is_current"), "revenue")


# ---------------------------------------------------------------- jobs


def dim_customers_history_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE, root: str | None = None
) -> DataFrame:
    """Publish the customer history under ``root`` in place of the one stored before, and read it back."""
    shop = ShopTables(spark, source_dir)
    publication = Publication(spark, root or f"{shared_root(spark)}/orderlens/dim_customers_history")
    history = dim_customers_history(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)
    publication.write("dim_customers_history", history)
    publication.commit()
    return publication.read("dim_customers_history")


def rfm_monthly_history_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return rfm_monthly_history(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)


def segment_migration_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return segment_migration(shop.customers, fact_orders(shop.orders, shop.order_items), as_of)


# ------------------------------------------------- reference SQL (DuckDB)


def _bucket(rank: str) -> str:
    return f"GREATEST(1, CAST(FLOOR((4.0 * ({rank} - 1) + n - 2) / GREATEST(n - 1, 1)) AS INTEGER))"


def scored_snapshots_sql(snapshots: Sequence[dt.date]) -> str:
    """Segments per (snapshot_date, customer_id), by brute force over every date."""
    dates = ", ".join(f"DATE '{as_date(d)}'" for d in sorted(set(snapshots)))
    return f"""
WITH fact AS ({FACT_ORDERS_SQL}),
g AS (SELECT customer_id, unnest([{dates}]) AS snapshot_date FROM shop_customers),
m AS (
  SELECT g.snapshot_date, g.customer_id, COUNT(f.order_date) AS total_orders,
         COALESCE(SUM(f.total_amount), 0) AS total_spent,
         COALESCE(g.snapshot_date - MAX(f.order_date), 999) AS rec
  FROM g LEFT JOIN fact f ON f.customer_id = g.customer_id AND f.order_date <= g.snapshot_date
  GROUP BY 1, 2),
r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY rec, customer_id) AS r_rank,
    ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY total_orders, customer_id) AS f_rank,
    ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY total_spent, customer_id) AS m_rank,
    COUNT(*) OVER (PARTITION BY snapshot_date) AS n
  FROM m),
s AS (SELECT *, 5 - {_bucket('r_rank')} AS r_score FROM r)
SELECT snapshot_date, customer_id, total_spent,
       CASE WHEN r_score = 4 THEN 'Champions' WHEN r_score = 3 THEN 'Loyal'
            WHEN r_score = 2 THEN 'Potential Loyalists' ELSE 'At Risk' END AS rfm_segment
FROM s
"""


RFM_MONTHLY_HISTORY_SQL = f"""
SELECT snapshot_date, rfm_segment, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(total_spent) AS DOUBLE) / COUNT(*) AS avg_total_spent
FROM ({scored_snapshots_sql(month_end_snapshots(EXTRACT_DATE))}) GROUP BY 1, 2
"""

_EARLIER = EXTRACT_DATE - dt.timedelta(days=90)

SEGMENT_MIGRATION_SQL = f"""
WITH s AS ({scored_snapshots_sql([_EARLIER, EXTRACT_DATE])}),
p AS (
  SELECT customer_id,
         MAX(rfm_segment) FILTER (WHERE snapshot_date = DATE '{_EARLIER}') AS from_segment,
         MAX(rfm_segment) FILTER (WHERE snapshot_date = DATE '{EXTRACT_DATE}') AS to_segment
  FROM s GROUP BY customer_id)
SELECT from_segment, to_segment, CAST(COUNT(*) AS BIGINT) AS customers FROM p GROUP BY 1, 2
"""

DIM_CUSTOMERS_HISTORY_SQL = f"""
WITH s AS ({scored_snapshots_sql(month_end_snapshots(EXTRACT_DATE))}),
c AS (SELECT *, LAG(rfm_segment) OVER (PARTITION BY customer_id ORDER BY snapshot_date) IS DISTINCT FROM rfm_segment AS changed FROM s),
p AS (
  SELECT customer_id, snapshot_date + 1 AS valid_from, rfm_segment,
         LEAD(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to
  FROM c WHERE changed)
SELECT p.customer_id, p.valid_from, p.valid_to, p.rfm_segment, p.valid_to IS NULL AS is_current,
       CAST(COALESCE(SUM(f.total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM p LEFT JOIN ({FACT_ORDERS_SQL}) f
  ON f.customer_id = p.customer_id AND f.order_date >= p.valid_from AND (p.valid_to IS NULL OR f.order_date <= p.valid_to)
GROUP BY ALL
"""
