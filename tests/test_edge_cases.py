"""Boundary cases of ranking and scoring, on small made-up tables."""

import datetime as dt
from decimal import Decimal as D


from orderlens.operators.ranking import exact_rank
from orderlens.plans.approx import approx_rfm_scores
from orderlens.plans.rfm import score_customers
from orderlens.plans.warehouse import customer_metrics, dim_products, fact_orders
from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

METRICS = (
    "customer_id bigint, total_orders bigint, total_spent decimal(18,2), first_order date, "
    "last_order date, days_since_last_order int, customer_age_days int"
)


def test_no_customers_gives_no_scores(spark):
    metrics = spark.createDataFrame([], METRICS)
    assert score_customers(metrics).count() == 0
    assert approx_rfm_scores(metrics).count() == 0


def test_one_customer_is_bucket_one_everywhere(spark):
    metrics = spark.createDataFrame([(7, 2, D("10.00"), None, None, 3, 9)], METRICS)
    row = score_customers(metrics).first()
    assert (row["r_score"], row["f_score"], row["m_score"], row["rfm_score"]) == (4, 1, 1, 411)
    assert row["rfm_segment"] == "Champions"
    approx = approx_rfm_scores(metrics).first()
    assert approx["rfm_score"] == 411


def test_ranks_are_a_permutation_with_heavy_ties(spark):
    # A third of the rows share one value; ties must still get distinct ranks by id.
    rows = [(i, 999 if i % 3 == 0 else i % 17) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    ranked = exact_rank(df, ["v", "id"], rank_col="r", count_col="n", ranges=7).collect()
    expected = {cid: pos for pos, (cid, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])), 1)}
    assert {r["id"]: r["r"] for r in ranked} == expected
    assert {r["n"] for r in ranked} == {3000}


def test_old_buyer_ranks_after_non_buyers(spark):
    # Made-up shop: customer 1 last ordered 1,200 days before as_of; 2 never ordered.
    as_of = dt.date(2024, 6, 30)
    customers = spark.createDataFrame(
        [(i, "A", "B", None, None, None, "CA", "00001", as_of, "Gold", True) for i in (1, 2, 3)], CUSTOMERS
    )
    orders = spark.createDataFrame(
        [
            (1, 1, as_of - dt.timedelta(days=1200), "Completed", None, None, None, False),
            (2, 3, as_of, "Completed", None, "UPI", None, False),
        ],
        ORDERS,
    )
    items = spark.createDataFrame([], ORDER_ITEMS)
    metrics = customer_metrics(customers, fact_orders(orders, items), as_of)
    scored = {r["customer_id"]: r for r in score_customers(metrics).collect()}
    assert scored[1]["days_since_last_order"] == 1200
    assert scored[2]["days_since_last_order"] == 999
    # Ascending recency: 3 (0 days), then 2 (999), then 1 (1200).
    assert scored[3]["r_score"] > scored[2]["r_score"] > scored[1]["r_score"]


def test_fully_discounted_product_has_zero_margin(spark):
    products = spark.createDataFrame(
        [(1, "Free", "Toys", "Budget", D("10.00"), D("4.00"), 1, "S", None, 0, dt.date(2024, 1, 1))], PRODUCTS
    )
    items = spark.createDataFrame([(1, 5, 1, 2, D("10.00"), D("1.00"), D("0.00"))], ORDER_ITEMS.simpleString())
    row = dim_products(products, items).first()
    assert (row["revenue"], row["units_sold"], row["profit"]) == (D("0.00"), 2, D("-8.00"))
    assert row["profit_margin"] == 0.0


def test_null_payment_method_is_its_own_group(spark):
    from orderlens.plans.reports import revenue_by_payment

    orders = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 1), "Completed", None, None, None, False),
         (2, 1, dt.date(2024, 1, 2), "Completed", None, "UPI", None, False)],
        ORDERS,
    )
    items = spark.createDataFrame(
        [(1, 1, 9, 1, D("5.00"), D("0.00"), D("5.00")), (2, 2, 9, 1, D("7.00"), D("0.00"), D("7.00"))],
        ORDER_ITEMS,
    )
    got = {r[0]: r[1] for r in revenue_by_payment(fact_orders(orders, items)).collect()}
    assert got == {None: D("5.00"), "UPI": D("7.00")}


def test_pareto_top_fifth_is_exact_for_35_buyers(spark):
    from orderlens.plans.customers import revenue_pareto

    rows = [(i, 1, D(str(i)), None, None, 1, 1) for i in range(1, 36)]
    out = revenue_pareto(spark.createDataFrame(rows, METRICS)).first()
    assert (out["buyers"], out["top_buyers"]) == (35, 7)
    assert out["top_revenue"] == D(sum(range(29, 36)))


def test_pairs_of_an_oversized_order_match_brute_force(spark):
    from collections import Counter
    from itertools import combinations

    from orderlens.plans.baskets import product_pair_counts

    # Made-up lines: order 1 holds 40 products, far above the block of 7, so
    # its pairs are formed in chunk blocks; the other orders are small.
    lines = [(1, p) for p in range(1, 41)]
    for order in range(2, 40):
        lines += [(order, order % 7 + 1), (order, order % 5 + 10), (order, order % 3 + 20), (order, order % 7 + 1)]
    rows = [(i, o, p, 1, D("1.00"), D("0.00"), D("1.00")) for i, (o, p) in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, ORDER_ITEMS)
    got = {(r[0], r[1]): r[2] for r in product_pair_counts(df, min_orders=2, block=7).collect()}
    baskets = {}
    for order, product in lines:
        baskets.setdefault(order, set()).add(product)
    counted = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    assert got == {pair: n for pair, n in counted.items() if n >= 2}
