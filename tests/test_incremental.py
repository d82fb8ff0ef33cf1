"""The streamed warehouse ends equal to a full rebuild, also across restarts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans.build import build_warehouse
from orderlens.schemas import ORDER_ITEMS, ORDERS
from orderlens.sources.publish import Publication, newest_records, read_published
from orderlens.sources.tables import ShopTables
from orderlens.streaming.incremental import IncrementalWarehouse
from orderlens.streaming.tables import read_stream


def _slices(spark, df, key, target, parts):
    """Write ``df`` as ``parts`` files ordered by ``key``; returns their folders."""
    from pyspark.sql import Window

    sliced = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(key)))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{target}/slice{i}"
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _land(folders, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                dest = os.path.join(landing, f"{i}-{name}")
                if not os.path.exists(dest):
                    with open(os.path.join(folder, name), "rb") as src, open(dest, "wb") as out:
                        out.write(src.read())


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_equals_full_rebuild(spark, sf0001, scratch):
    shop = ShopTables(spark, sf0001)
    order_files = _slices(spark, shop.orders, "order_id", f"{scratch}/orders_src", 3)
    line_files = _slices(spark, shop.order_items, "order_item_id", f"{scratch}/items_src", 3)
    orders_landing, items_landing = f"{scratch}/orders", f"{scratch}/items"
    root = f"{scratch}/incremental"

    _land(order_files, orders_landing, 1)
    _land(line_files, items_landing, 2)
    first = IncrementalWarehouse(spark, root, shop.customers, shop.products)
    first.ingest_lines(read_stream(spark, items_landing, ORDER_ITEMS, 1))
    first.ingest_orders(read_stream(spark, orders_landing, ORDERS, 1))
    first.refresh()

    _land(order_files, orders_landing, 3)
    _land(line_files, items_landing, 3)
    resumed = IncrementalWarehouse(spark, root, shop.customers, shop.products)
    resumed.ingest_lines(read_stream(spark, items_landing, ORDER_ITEMS, 1))
    resumed.ingest_orders(read_stream(spark, orders_landing, ORDERS, 1))
    counts = {r["table_name"]: r["rows"] for r in resumed.refresh().collect()}

    full_root = f"{scratch}/full"
    build_warehouse(spark, shop, full_root, report=False)
    for name in ("dim_customers", "dim_products", "fact_orders"):
        incremental = read_published(spark, f"{root}/warehouse", name)
        full = read_published(spark, full_root, name)
        assert _same(incremental, full), name
    assert counts["fact_orders"] == shop.orders.count()


# Made-up orders and lines of three months; a later file brings one order and one late line.
FIRST_ORDERS = [(1, 1, dt.date(2026, 1, 5)), (2, 2, dt.date(2026, 2, 5)), (2, 2, dt.date(2026, 2, 5)), (3, 1, dt.date(2026, 3, 5))]
FIRST_LINES = [(1, 1, 10), (2, 2, 20)]
LATER_ORDERS = [(4, 2, dt.date(2026, 3, 9))]
LATER_LINES = [(3, 1, 5), (4, 4, 7)]


def _arrive(spark, scratch, orders, lines):
    order_rows = [(o, c, day, "Shipped", None, None, None, False) for o, c, day in orders]
    spark.createDataFrame(order_rows, ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
    line_rows = [(i, o, 1, 1, Decimal(amount), Decimal(0), Decimal(amount)) for i, o, amount in lines]
    spark.createDataFrame(line_rows, ORDER_ITEMS).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")


def _warehouse(spark, scratch, sf0001):
    shop = ShopTables(spark, sf0001)
    warehouse = IncrementalWarehouse(spark, f"{scratch}/root", shop.customers, shop.products)
    warehouse.ingest_lines(read_stream(spark, f"{scratch}/lines", ORDER_ITEMS))
    warehouse.ingest_orders(read_stream(spark, f"{scratch}/orders", ORDERS))
    return warehouse


def _months(spark, scratch):
    return {r["path"].rsplit("=", 1)[1]: (r["path"], r["rows"]) for r in newest_records(spark, f"{scratch}/root/warehouse", "fact_orders")}


def _totals(spark, scratch):
    fact = read_published(spark, f"{scratch}/root/warehouse", "fact_orders")
    return sorted((r["order_id"], int(r["total_amount"])) for r in fact.collect())


def test_only_months_with_changes_are_written_again(spark, sf0001, scratch):
    _arrive(spark, scratch, FIRST_ORDERS, FIRST_LINES)
    _warehouse(spark, scratch, sf0001).refresh()
    before = _months(spark, scratch)
    assert {month: rows for month, (_, rows) in before.items()} == {"2026-01": 1, "2026-02": 2, "2026-03": 1}
    _arrive(spark, scratch, LATER_ORDERS, LATER_LINES)
    _warehouse(spark, scratch, sf0001).refresh()
    after = _months(spark, scratch)
    assert after["2026-02"] == before["2026-02"]
    assert after["2026-01"][0] != before["2026-01"][0] and after["2026-03"][1] == 2
    assert _totals(spark, scratch) == [(1, 15), (2, 20), (2, 20), (3, 0), (4, 7)]
    _warehouse(spark, scratch, sf0001).refresh()
    assert _months(spark, scratch) == after


def test_a_stopped_refresh_leaves_the_old_table_and_is_made_up_for(spark, sf0001, scratch, monkeypatch):
    _arrive(spark, scratch, FIRST_ORDERS, FIRST_LINES)
    _warehouse(spark, scratch, sf0001).refresh()
    before = _totals(spark, scratch)
    _arrive(spark, scratch, LATER_ORDERS, LATER_LINES)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(Publication, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            _warehouse(spark, scratch, sf0001).refresh()
    assert _totals(spark, scratch) == before
    _warehouse(spark, scratch, sf0001).refresh()
    assert _totals(spark, scratch) == [(1, 15), (2, 20), (2, 20), (3, 0), (4, 7)]
