"""Approximate queries stay within their stated error bounds."""

import bisect

from orderlens.functions.rfm import first_rank
from orderlens.plans import approx, rfm
from orderlens.sources.tables import ShopTables
from tests.oracle import duck


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in approx.approx_distinct_buyers_daily_job(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute("SELECT order_date, COUNT(DISTINCT customer_id) FROM shop_orders GROUP BY 1")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for day, count in exact.items():
        assert abs(got[day] - count) <= max(1, 0.05 * count), day


def test_order_value_quantile_ranks(spark, sf001):
    values = sorted(
        float(r[0])
        for r in duck(sf001)
        .execute(
            "WITH t AS (SELECT order_id, SUM(COALESCE(total_amount, 0)) a FROM shop_order_items GROUP BY 1) "
            "SELECT COALESCE(t.a, 0) FROM shop_orders o LEFT JOIN t USING (order_id)"
        )
        .fetchall()
    )
    n = len(values)
    got = approx.approx_order_value_quantiles_job(spark, sf001).collect()
    assert sorted(r["probability"] for r in got) == approx.QUANTILE_PROBABILITIES
    for p, v in got:
        lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_products_report_the_heavy_ones(spark, sf001):
    got = {r[0]: r[1] for r in approx.approx_top_products_job(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute("SELECT product_id, COUNT(*) FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    total = sum(exact.values())
    for product, count in exact.items():
        if count >= 0.01 * total:
            assert product in got
        if count < 0.005 * total:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_top_products_with_null_and_very_large_ids(spark):
    big = 2**60
    values = [big] * 500 + [big + 1] * 300 + list(range(400)) + [None] * 300
    df = spark.createDataFrame([(v,) for v in values], "product_id long").repartition(4)
    got = {r["product_id"]: r["approx_lines"] for r in approx.approx_top_products(df).collect()}
    assert got == {big: 500, big + 1: 300}


def test_approx_rfm_differs_only_near_cuts(spark, sf001):
    shop = ShopTables(spark, sf001)
    exact = {r["customer_id"]: r for r in rfm.CustomerScores(shop).scored.collect()}
    got = {r["customer_id"]: r for r in approx.approx_rfm_scores_job(spark, sf001).collect()}
    n = len(exact)
    cuts = [first_rank(b, n) for b in (2, 3, 4)]
    for cid, e in exact.items():
        g = got[cid]
        for digit, rank in (("r_score", "r_rank"), ("f_score", "f_rank"), ("m_score", "m_rank")):
            if g[digit] != e[digit]:
                assert abs(g[digit] - e[digit]) == 1
                assert min(abs(e[rank] - c) for c in cuts) <= 0.01 * n
        assert g["rfm_score"] == 100 * g["r_score"] + 10 * g["f_score"] + g["m_score"]
