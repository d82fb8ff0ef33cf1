"""Reads with declared schemas, CSV round trips, publication and validation."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlens.plans import quality
from orderlens.sources.publish import latest_version, publish, read_published
from orderlens.sources.tables import SchemaMismatchError, ShopTables, read_source


def test_schema_mismatch_is_an_error(spark, scratch):
    # A made-up extract whose order_id became a string.
    spark.createDataFrame([("1", 2)], "order_id string, customer_id bigint").write.parquet(
        f"{scratch}/shop_orders.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch, "shop_orders")


# Changes to the second of two files, made up for the test.
DRIFTS = {
    "missing column": lambda df: df.drop("payment_method"),
    "undeclared column": lambda df: df.withColumn("coupon", F.lit("x")),
    "files differ": lambda df: df.withColumn("is_gift", F.lit("yes")),
}


@pytest.mark.parametrize("first", [0, 1])
@pytest.mark.parametrize("problem", DRIFTS)
def test_every_file_of_a_table_is_checked(spark, sf0001, scratch, first, problem):
    orders = ShopTables(spark, sf0001).orders.limit(5)
    table = f"{scratch}/some orders/shop_orders.parquet"
    for number, df in enumerate([orders, DRIFTS[problem](orders)]):
        df.coalesce(1).write.parquet(f"{table}/part={number ^ first}")
        os.rename(f"{table}/part={number ^ first}", f"{scratch}/{number}")
    for number in (0, 1):
        (name,) = [n for n in os.listdir(f"{scratch}/{number}") if n.endswith(".parquet")]
        shutil.copy(f"{scratch}/{number}/{name}", f"{table}/part-{number ^ first}.parquet")
    with pytest.raises(SchemaMismatchError, match="column|differ"):
        read_source(spark, f"{scratch}/some orders", "shop_orders")


def test_a_table_of_equal_files_is_read(spark, sf0001, scratch):
    orders = ShopTables(spark, sf0001).orders
    orders.repartition(3).write.parquet(f"{scratch}/shop_orders.parquet")
    assert read_source(spark, scratch, "shop_orders").count() == orders.count()


def test_csv_keeps_leading_zero_zip_codes(spark, sf0001, scratch):
    from orderlens.plans.build import csv_snapshot

    result = {r["table_name"]: r for r in csv_snapshot(spark, ShopTables(spark, sf0001), scratch).collect()}
    for row in result.values():
        assert row["rows_written"] == row["rows_read_back"]
        assert row["rows_differing"] == 0


def test_publication_switches_whole_sets(spark, scratch):
    root = f"{scratch}/published"
    assert latest_version(spark, root) is None
    publish(spark, root, {"a": spark.range(2), "b": spark.range(3)}, version="v1")
    publish(spark, root, {"a": spark.range(5), "b": spark.range(7)}, version="v2")
    assert read_published(spark, root, "a").count() == 5
    assert read_published(spark, root, "b").count() == 7
    assert read_published(spark, root, "b", version="v1").count() == 3


def test_validation_splits_every_row(spark, odd, scratch):
    shop = ShopTables(spark, odd)
    quality.validate_sources(spark, shop, scratch)
    for table, source in {
        "shop_customers": shop.customers,
        "shop_products": shop.products,
        "shop_orders": shop.orders,
        "shop_order_items": shop.order_items,
    }.items():
        written = read_published(spark, scratch, table)
        assert written.count() == source.count()
        clean = written.where(~F.col("quarantined").cast("boolean"))
        assert clean.where(F.size("broken_rules") > 0).count() == 0


def test_published_set_as_sql_views(spark, scratch):
    from orderlens.sources.publish import register_views

    root = f"{scratch}/views"
    publish(spark, root, {"a": spark.range(4), "b": spark.range(6)})
    register_views(spark, root, ["a", "b"], prefix="published_")
    assert spark.sql("SELECT COUNT(*) FROM published_a").first()[0] == 4
    assert spark.sql("SELECT COUNT(*) FROM published_b").first()[0] == 6
