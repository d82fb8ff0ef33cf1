"""Streaming feed jobs: exactly-once results across restarts and late files."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.schemas import STATUS_FEED
from orderlens.streaming import feed
from tests.oracle import duck, rows


def _split_feed(spark, source_dir, out_dir, parts=3):
    """Write the feed as ``parts`` files, each a slice in arrival order, plus repeats."""
    events = spark.read.parquet(f"{source_dir}/order_status_feed.parquet")
    ordered = events.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{out_dir}/feed/part{i}"
        # Each later slice repeats a few events of the first slice, as an
        # at-least-once feed would.
        chunk = ordered.where(F.col("_slice") == i).drop("_slice")
        if i > 1:
            chunk = chunk.unionByName(ordered.where(F.col("_slice") == 1).drop("_slice").limit(5))
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage_files(paths, target, upto):
    os.makedirs(target, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                dest = os.path.join(target, f"slice{i}-{name}")
                if not os.path.exists(dest):
                    with open(os.path.join(path, name), "rb") as src, open(dest, "wb") as out:
                        out.write(src.read())


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    paths = _split_feed(spark, sf0001, scratch)
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"

    _stage_files(paths, landing, 2)
    first = feed.FeedPipeline(spark, landing, state, files_per_batch=1)
    first.deduplicate()
    first.order_state()

    # A new run of the same pipeline resumes from its checkpoints.
    _stage_files(paths, landing, 3)
    again = feed.FeedPipeline(spark, landing, state, files_per_batch=1)
    events = again.deduplicate()
    state_rows = again.order_state()
    # Running once more with nothing new changes nothing.
    again.deduplicate()
    again.order_state()

    assert events.count() == events.select("event_id").distinct().count()
    assert_same_rows(feed.order_status_current(state_rows), feed.ORDER_STATUS_CURRENT_SQL, sf0001)
    assert_same_rows(events, feed.FEED_DEDUP_SQL, sf0001)


def assert_same_rows(df, sql, source_dir):
    assert rows(df.collect()) == rows(duck(source_dir).execute(sql).fetchall())


def test_hourly_and_arrival_state_resume(spark, sf0001, scratch):
    paths = _split_feed(spark, sf0001, scratch)
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    _stage_files(paths, landing, 1)
    pipeline = feed.FeedPipeline(spark, landing, state, files_per_batch=1)
    pipeline.deduplicate()
    pipeline.hourly_counts()
    pipeline.arrival_days()
    _stage_files(paths, landing, 3)
    pipeline.deduplicate()
    hourly = feed.hourly_status_changes(pipeline.hourly_counts())
    arrivals = feed.late_event_report(pipeline.arrival_days())
    assert_same_rows(hourly, feed.STATUS_CHANGE_COUNTS_HOURLY_SQL, sf0001)
    assert_same_rows(arrivals, feed.LATE_EVENT_REPORT_SQL, sf0001)


def test_fact_merge_quarantines_unknown_orders(spark, sf0001, scratch):
    from orderlens.plans.warehouse import fact_orders
    from orderlens.sources.tables import ShopTables

    shop = ShopTables(spark, sf0001)
    pipeline = feed.FeedPipeline(spark, shop.path("order_status_feed"), f"{scratch}/state")
    pipeline.deduplicate()
    merged, quarantined = pipeline.merge_into_fact(
        fact_orders(shop.orders, shop.order_items).dropDuplicates(["order_id"])
    )
    unknown = shop.status_feed.join(shop.orders.select("order_id"), "order_id", "left_anti")
    assert quarantined.count() == unknown.dropDuplicates(["event_id"]).count()
    assert merged.count() == shop.orders.select("order_id").distinct().count()
    assert_same_rows(merged, feed.FACT_ORDERS_STATUS_MERGE_SQL, sf0001)


def test_fact_merge_takes_in_new_orders(spark, sf0001, scratch):
    from orderlens.sources.publish import read_published

    # Made-up events and extracts: order 1 has two events at the same time, order 3 comes with the second extract.
    at = dt.datetime(2026, 1, 5, 12)
    events = [(1, 1, "Processing", at), (2, 1, "Shipped", at), (3, 3, "Refunded", at)]
    spark.createDataFrame(
        [(e, o, s, t, t, "shop", None) for e, o, s, t in events], STATUS_FEED
    ).coalesce(1).write.parquet(f"{scratch}/feed")
    extract = [(1, "Completed"), (2, "Cancelled"), (3, "Completed")]
    for orders in (2, 3):
        pipeline = feed.FeedPipeline(spark, f"{scratch}/feed", f"{scratch}/state")
        pipeline.deduplicate()
        pipeline.merge_into_fact(spark.createDataFrame(extract[:orders], "order_id long, status string"))
        stored = sorted(map(tuple, read_published(spark, f"{scratch}/state/fact", "fact_orders").collect()))
        assert stored == [(1, "Shipped", "feed"), (2, "Cancelled", "extract"), (3, "Refunded", "feed")][:orders]


def test_job_resumes_under_its_root(spark, sf0001, scratch):
    paths = _split_feed(spark, sf0001, scratch)
    landing, root = f"{scratch}/source/order_status_feed.parquet", f"{scratch}/root"
    _stage_files(paths, landing, 2)
    feed.order_status_current_job(spark, f"{scratch}/source", root)
    _stage_files(paths, landing, 3)
    assert_same_rows(feed.order_status_current_job(spark, f"{scratch}/source", root), feed.ORDER_STATUS_CURRENT_SQL, sf0001)
    # The last batch read the one new file alone.
    with open(f"{root}/_checkpoints/events/sources/0/1") as log:
        assert [line.count("slice2-") for line in log if line.startswith("{")] == [1]


def test_snapshot_disagreement_uses_only_events_before_cutoff(spark, sf0001):
    df = feed.status_snapshot_disagreement_job(spark, sf0001)
    assert_same_rows(df, feed.STATUS_SNAPSHOT_DISAGREEMENT_SQL, sf0001)
    assert df.where(F.col("feed_event_time") >= F.lit("2026-07-01T00:00:00Z").cast("timestamp")).count() == 0


def test_feed_schema_is_declared():
    assert [f.name for f in STATUS_FEED.fields][:3] == ["event_id", "order_id", "status"]


def test_step_durations_are_within_quantile_tolerance(spark, sf0001):
    import math

    got = {(r[0], r[1]): r for r in feed.status_step_durations_job(spark, sf0001).collect()}
    steps = duck(sf0001).execute(
        "WITH e AS (SELECT order_id, status, event_time, "
        "LAG(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS f, "
        "LAG(event_time) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS ft "
        "FROM (SELECT DISTINCT * FROM order_status_feed)) "
        "SELECT f, status, (epoch_us(event_time) - epoch_us(ft)) / 3600000000.0 FROM e WHERE f IS NOT NULL"
    ).fetchall()
    by_step = {}
    for f, t, hours in steps:
        by_step.setdefault((f, t), []).append(hours)
    assert set(got) == set(by_step)
    for key, values in by_step.items():
        values.sort()
        n = len(values)
        assert got[key]["transitions"] == n
        for column, p in (("median_hours", 0.5), ("p90_hours", 0.9)):
            lo = sum(1 for v in values if v < got[key][column])
            hi = sum(1 for v in values if v <= got[key][column])
            target = math.ceil(p * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, column)
