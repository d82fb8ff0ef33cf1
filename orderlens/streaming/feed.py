"""The order status change feed, processed as a stream.

The feed arrives at least once and out of order. One streaming query removes
repeated events (state keyed by event_id, no watermark, because an event
counts however late it arrives) and appends each event exactly once to a
Parquet events table through the file sink. Downstream queries read that
events table as a stream and keep keyed aggregates up to date:

* per order: latest event, event count, arrival and status milestones;
* per (hour, status, order): events in the hour the change really happened;
* per arrival day: events, late events and the largest delay;
* the latest status of every order, merged into the stored order fact.

Every query checkpoints its progress. Each micro-batch appends the current
rows of the keys it changed to a Parquet table, whose newest row of a key counts
(see :mod:`orderlens.streaming.tables`), so a batch costs work in proportion to
the batch and a restart neither loses nor repeats events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import hours_between, utc_date, utc_hour_start, utc_midnight_seconds
from orderlens.functions.money import ratio
from orderlens.plans import EXTRACT_DATE
from orderlens.plans.warehouse import fact_orders
from orderlens.schemas import STATUS_FEED
from orderlens.session import new_run_dir
from orderlens.sources.publish import Publication
from orderlens.sources.tables import ShopTables
from orderlens.streaming.tables import keep_changes, newest, read_stream, run_available

LATE_AFTER_HOURS = 24


def latest_event() -> F.Column:
    """The greatest (event_time, event_id) with its status: the order's latest event."""
    return F.max(F.struct("event_time", "event_id", "status")).alias("latest")


class FeedPipeline:
    """Streaming queries over one feed, keeping their state under ``root``."""

    def __init__(self, spark: SparkSession, feed_path: str, root: str, files_per_batch: int | None = None):
        self.spark = spark
        self.feed_path = feed_path
        self.root = root.rstrip("/")
        self.files_per_batch = files_per_batch

    # ------------------------------------------------------------ plumbing

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    def _events_stream(self) -> DataFrame:
        return read_stream(self.spark, self.events_path, STATUS_FEED)

    def _keyed_aggregate(self, name: str, keys: list[str], frame: DataFrame, aggregates: list) -> DataFrame:
        """Keep ``aggregates`` per key in Spark's state store; returns them as of now."""
        updates = frame.groupBy(*keys).agg(*aggregates)
        keep_changes(updates, f"{self.root}/{name}", self._checkpoint(name))
        return newest(self.spark, f"{self.root}/{name}", keys, updates.schema)

    # ------------------------------------------------------------ stages

    def deduplicate(self) -> DataFrame:
        """Append every distinct event once to the events table; returns that table."""
        feed = read_stream(self.spark, self.feed_path, STATUS_FEED, self.files_per_batch)
        run_available(
            self.spark,
            feed.dropDuplicates(["event_id"])
            .writeStream.format("parquet")
            .option("path", self.events_path)
            .option("checkpointLocation", self._checkpoint("events")),
        )
        return self.spark.read.schema(STATUS_FEED).parquet(self.events_path)

    def order_state(self) -> DataFrame:
        events = self._events_stream()
        status = F.col("status")
        return self._keyed_aggregate(
            "order_state",
            ["order_id"],
            events,
            [
                latest_event(),
                F.count(F.lit(1)).alias("events"),
                F.max("received_at").alias("last_received_at"),
                F.min("event_time").alias("first_event_time"),
                F.max("event_time").alias("last_event_time"),
                F.min(F.when(status == "Processing", F.col("event_time"))).alias("processing_at"),
                F.min(F.when(status == "Completed", F.col("event_time"))).alias("completed_at"),
                F.collect_set("status").alias("statuses"),
            ],
        )

    def hourly_counts(self) -> DataFrame:
        events = self._events_stream().withColumn("hour_start", utc_hour_start("event_time"))
        return self._keyed_aggregate(
            "hourly", ["hour_start", "status", "order_id"], events, [F.count(F.lit(1)).alias("events")]
        )

    def arrival_days(self) -> DataFrame:
        events = self._events_stream().withColumn("received_date", utc_date("received_at"))
        delay = hours_between("received_at", "event_time")
        return self._keyed_aggregate(
            "arrivals",
            ["received_date"],
            events,
            [
                F.count(F.lit(1)).alias("events"),
                F.count_if(delay > LATE_AFTER_HOURS).alias("late_events"),
                F.max(delay).alias("max_delay_hours"),
            ],
        )

    def merge_into_fact(self, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge the latest feed status of every order into ``fact`` and store the result.

        ``fact`` is the newest extract, one row per order. The stream keeps the
        latest event of every order in the state store and appends the changed
        orders to a status table, so a micro-batch never touches the fact.
        Each run publishes the merged fact under ``<root>/fact``, and the events
        of orders missing from it under ``<root>/quarantine``. Returns both.
        """
        latest = self._keyed_aggregate("feed_status", ["order_id"], self._events_stream(), [latest_event()])
        merged = fact.join(latest, "order_id", "left").select(
            *[
                F.coalesce(F.col("latest.status"), F.col("status")).alias("status")
                if c == "status"
                else F.col(c)
                for c in fact.columns
            ],
            F.when(F.col("latest").isNotNull(), F.lit("feed")).otherwise(F.lit("extract")).alias("status_source"),
        )
        stored = Publication(self.spark, f"{self.root}/fact")
        stored.write("fact_orders", merged)
        stored.commit()
        merged = stored.read("fact_orders")
        unknown_orders = latest.select("order_id").join(merged.select("order_id"), "order_id", "left_anti")
        events = self.spark.read.schema(STATUS_FEED).parquet(self.events_path)
        quarantine = Publication(self.spark, f"{self.root}/quarantine")
        quarantine.write("events", events.join(unknown_orders, "order_id", "left_semi"))
        quarantine.commit()
        return merged, quarantine.read("events")


# ------------------------------------------------------ results from state


def order_status_current(state: DataFrame) -> DataFrame:
    return state.select(
        "order_id",
        F.col("latest.status").alias("status"),
        F.col("latest.event_time").alias("event_time"),
        F.col("events").cast("long").alias("events"),
        "last_received_at",
    )


def status_funnel(state: DataFrame) -> DataFrame:
    reached = state.select("order_id", F.explode("statuses").alias("status"))
    per_status = reached.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    orders_in_feed = state.count()
    return per_status.withColumn("share", ratio(F.col("orders"), F.lit(orders_in_feed)))


def fulfillment_times(state: DataFrame) -> DataFrame:
    return state.where(F.col("processing_at").isNotNull() & F.col("completed_at").isNotNull()).select(
        "order_id",
        "processing_at",
        "completed_at",
        hours_between("completed_at", "processing_at").alias("hours"),
    )


def feed_unknown_orders(state: DataFrame, orders: DataFrame) -> DataFrame:
    return state.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", F.col("events").cast("long").alias("events"), "first_event_time", "last_event_time"
    )


def hourly_status_changes(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("hour_start", "status").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def late_event_report(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        "received_date",
        F.col("events").cast("long").alias("events"),
        F.col("late_events").cast("long").alias("late_events"),
        "max_delay_hours",
    )


def status_snapshot_disagreement(
    feed: DataFrame, orders: DataFrame, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    """Orders whose extract status differs from the feed's latest status at as_of.

    A batch query over the events before midnight UTC that ends as_of; repeated
    events do not change which is the latest.
    """
    cutoff = utc_midnight_seconds(as_of) + 86400
    latest = (
        feed.where(F.unix_seconds("event_time") < F.lit(cutoff))
        .groupBy("order_id")
        .agg(latest_event())
    )
    extract = orders.select("order_id", F.col("status").alias("extract_status")).dropDuplicates(["order_id"])
    return (
        extract.join(latest, "order_id", "inner")
        .where(~F.col("extract_status").eqNullSafe(F.col("latest.status")))
        .select(
            "order_id",
            "extract_status",
            F.col("latest.status").alias("feed_status"),
            F.col("latest.event_time").alias("feed_event_time"),
        )
    )


def _consecutive_events(feed: DataFrame) -> DataFrame:
    """Each event next to the order's previous one: order_id, from/to status and times.

    Events count once and are ordered within an order by (event_time, event_id).
    Each is numbered by an exact per-order rank (range partitioned, so even a
    very busy order is spread over several tasks) and joined to the event
    numbered one lower: a lag without gathering an order's events in one task.
    """
    from orderlens.operators.ranking import exact_rank

    events = feed.dropDuplicates(["event_id"]).select("order_id", "event_id", "event_time", "status")
    ranked = exact_rank(events, ["event_time", "event_id"], group_by=["order_id"], rank_col="seq")
    earlier = ranked.select(
        "order_id",
        (F.col("seq") + 1).alias("seq"),
        F.col("status").alias("from_status"),
        F.col("event_time").alias("from_time"),
    )
    return ranked.join(earlier, ["order_id", "seq"], "inner").select(
        "order_id",
        "from_status",
        F.col("status").alias("to_status"),
        "from_time",
        F.col("event_time").alias("to_time"),
    )


def status_step_durations(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per status transition: how many, and the median and 90th percentile hours it took.

    Quantiles come from ``percentile_approx`` (rank error at most
    transitions / accuracy), a bounded summary per transition.
    """
    steps = _consecutive_events(feed).withColumn("_hours", hours_between("to_time", "from_time"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.percentile_approx("_hours", 0.5, accuracy).alias("median_hours"),
        F.percentile_approx("_hours", 0.9, accuracy).alias("p90_hours"),
    )


def status_transition_counts(feed: DataFrame) -> DataFrame:
    """How often each status follows another within an order's event history."""
    steps = _consecutive_events(feed)
    per_order = steps.groupBy("from_status", "to_status", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("_n").cast("long").alias("transitions"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


# ---------------------------------------------------------------- jobs
# A job given the ``root`` of an earlier run takes up its checkpoints and reads only
# what has arrived since. Jobs may share a root: they then share its events and state.


def _pipeline(spark: SparkSession, source_dir: str, job: str, root: str | None) -> FeedPipeline:
    shop = ShopTables(spark, source_dir)
    return FeedPipeline(spark, shop.path("order_status_feed"), root or new_run_dir(spark, job))


def feed_dedup_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, "feed_dedup", root).deduplicate()


def _order_state(spark: SparkSession, source_dir: str, job: str, root: str | None) -> DataFrame:
    pipeline = _pipeline(spark, source_dir, job, root)
    pipeline.deduplicate()
    return pipeline.order_state()


def order_status_current_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return order_status_current(_order_state(spark, source_dir, "order_status_current", root))


def status_funnel_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return status_funnel(_order_state(spark, source_dir, "status_funnel", root))


def fulfillment_times_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return fulfillment_times(_order_state(spark, source_dir, "fulfillment_times", root))


def feed_unknown_orders_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    state = _order_state(spark, source_dir, "feed_unknown_orders", root)
    return feed_unknown_orders(state, ShopTables(spark, source_dir).orders)


def status_change_counts_hourly_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    pipeline = _pipeline(spark, source_dir, "status_change_counts_hourly", root)
    pipeline.deduplicate()
    return hourly_status_changes(pipeline.hourly_counts())


def late_event_report_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    pipeline = _pipeline(spark, source_dir, "late_event_report", root)
    pipeline.deduplicate()
    return late_event_report(pipeline.arrival_days())


def fact_orders_status_merge_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    pipeline = _pipeline(spark, source_dir, "fact_orders_status_merge", root)
    pipeline.deduplicate()
    fact = fact_orders(shop.orders, shop.order_items).dropDuplicates(["order_id"])
    merged, _ = pipeline.merge_into_fact(fact)
    return merged


def status_snapshot_disagreement_job(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    return status_snapshot_disagreement(shop.status_feed, shop.orders, as_of)



def status_transition_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transition_counts(ShopTables(spark, source_dir).status_feed)


def status_step_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_step_durations(ShopTables(spark, source_dir).status_feed)

# ------------------------------------------------- reference SQL (DuckDB)

_EVENTS = "(SELECT DISTINCT * FROM order_status_feed)"

_LATEST = f"""
SELECT order_id, status, event_time FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM {_EVENTS}) WHERE rn = 1
"""

# Timestamps are returned as naive UTC values, the way Spark collects them.
def _utc(column: str) -> str:
    return f"timezone('UTC', {column})"


FEED_DEDUP_SQL = f"""
SELECT event_id, order_id, status, {_utc('event_time')} AS event_time,
       {_utc('received_at')} AS received_at, source, note
FROM {_EVENTS}
"""

ORDER_STATUS_CURRENT_SQL = f"""
SELECT l.order_id, l.status, {_utc('l.event_time')} AS event_time, CAST(a.events AS BIGINT) AS events,
       {_utc('a.last_received_at')} AS last_received_at
FROM ({_LATEST}) l JOIN (
  SELECT order_id, COUNT(*) AS events, MAX(received_at) AS last_received_at FROM {_EVENTS}
  GROUP BY order_id) a ON l.order_id = a.order_id
"""

STATUS_FUNNEL_SQL = f"""
SELECT status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / (SELECT COUNT(DISTINCT order_id) FROM order_status_feed)
         AS share
FROM {_EVENTS} GROUP BY status
"""

FULFILLMENT_TIMES_SQL = f"""
SELECT order_id, {_utc('processing_at')} AS processing_at, {_utc('completed_at')} AS completed_at,
       (epoch_us(completed_at) - epoch_us(processing_at)) / 3600000000.0 AS hours
FROM (SELECT order_id,
             MIN(event_time) FILTER (WHERE status = 'Processing') AS processing_at,
             MIN(event_time) FILTER (WHERE status = 'Completed') AS completed_at
      FROM {_EVENTS} GROUP BY order_id)
WHERE processing_at IS NOT NULL AND completed_at IS NOT NULL
"""

FEED_UNKNOWN_ORDERS_SQL = f"""
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS events, {_utc('MIN(event_time)')} AS first_event_time,
       {_utc('MAX(event_time)')} AS last_event_time
FROM {_EVENTS} e
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id)
GROUP BY order_id
"""

STATUS_CHANGE_COUNTS_HOURLY_SQL = f"""
SELECT {_utc('to_timestamp(FLOOR(epoch(event_time) / 3600) * 3600)')} AS hour_start, status,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM {_EVENTS} GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(FLOOR(epoch(received_at) / 86400) AS INTEGER) AS DATE)
         AS received_date,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000)
            AS BIGINT) AS late_events,
       MAX((epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0) AS max_delay_hours
FROM {_EVENTS} GROUP BY 1
"""

STATUS_SNAPSHOT_DISAGREEMENT_SQL = f"""
WITH l AS (
  SELECT order_id, status, event_time FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM {_EVENTS}
    WHERE epoch(event_time) < {utc_midnight_seconds(EXTRACT_DATE) + 86400}) WHERE rn = 1),
o AS (SELECT DISTINCT order_id, status FROM shop_orders)
SELECT o.order_id, o.status AS extract_status, l.status AS feed_status,
       {_utc('l.event_time')} AS feed_event_time
FROM o JOIN l ON o.order_id = l.order_id
WHERE o.status IS DISTINCT FROM l.status
"""


def _fact_status_merge_sql() -> str:
    from orderlens.plans.warehouse import FACT_ORDERS_SQL

    return f"""
WITH f AS (SELECT DISTINCT * FROM ({FACT_ORDERS_SQL}))
SELECT f.order_id, f.customer_id, f.order_date, COALESCE(l.status, f.status) AS status,
       f.payment_method, f.total_amount, f.item_count,
       CASE WHEN l.order_id IS NULL THEN 'extract' ELSE 'feed' END AS status_source
FROM f LEFT JOIN ({_LATEST}) l ON f.order_id = l.order_id
"""


FACT_ORDERS_STATUS_MERGE_SQL = _fact_status_merge_sql()

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH e AS (
  SELECT order_id, status,
         LAG(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS from_status
  FROM {_EVENTS})
SELECT from_status, status AS to_status, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM e WHERE from_status IS NOT NULL GROUP BY 1, 2
"""
