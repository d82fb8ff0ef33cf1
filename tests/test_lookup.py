"""Salted lookups equal plain joins and spread a hot key over tasks."""

from pyspark.sql import functions as F

from orderlens.operators.lookup import hot_keys, salted_lookup
from orderlens.plans.customers import customer_clusters


def test_lookup_spreads_a_hot_key(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"))
    rows = rows.union(spark.createDataFrame([(5000, None)], "id long, k long"))
    keys = spark.createDataFrame([(7,), (7,), (9,), (None,)], "k long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flagged = salted_lookup(rows, keys, "k", "id", flag="known")
        tasks = flagged.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
        assert flagged.count() == 2001 and flagged.where("known").count() == flagged.where("k in (7, 9)").count()
        assert max(r["count"] for r in tasks) < 0.6 * sum(r["count"] for r in tasks)
        assert salted_lookup(rows, keys, "k", "id", "left_semi").count() == flagged.where("known").count()
        assert salted_lookup(rows, keys, "k", "id", "left_anti").count() == flagged.where("known is null").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_dominant_keys_are_hot(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 10 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id")).alias("k"))
    assert hot_keys(rows, "k") == [7]
    assert hot_keys(rows.limit(0), "k") == []


def test_clusters_accept_customers_refunded_below_zero(spark):
    rows = [(i, i, i % 5, float(i * 10)) for i in range(20)] + [(99, 5, 1, -50.0)]
    metrics = spark.createDataFrame(rows, "customer_id long, days_since_last_order int, total_orders long, total_spent double")
    assert customer_clusters(metrics, k=2).count() == 21
