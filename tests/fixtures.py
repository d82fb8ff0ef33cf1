"""A small hand-made shop whose expected results are worked out by hand.

All rows are made up for the tests. Customers 2 and 3 have identical measures
and are told apart only by id; six customers make ``ntile(4)`` give wrong
quartiles; order 100004 has no lines; product 4 never sells; product 2 sells at
a loss; a line belongs to an order that is missing; customer 99 is unknown.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

AS_OF = dt.date(2024, 6, 30)


def customers(spark: SparkSession):
    rows = [
        (i, f"First{i}", f"Last{i}", f"c{i}@example.com", "555-0100", "Town", "CA", "00501",
         dt.date(2023, 1, 1), "Gold", True)
        for i in range(1, 7)
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def products(spark: SparkSession):
    rows = [
        (1, "Lamp", "Home", "Standard", D("100.00"), D("60.00"), 5, "Acme", 4.5, 10, dt.date(2023, 1, 1)),
        (2, "Kettle", "Home", "Budget", D("50.00"), D("40.00"), 0, "Acme", None, 0, dt.date(2023, 1, 1)),
        (3, "Book", "Books", "Standard", D("20.00"), D("8.00"), 7, "Pages", 3.0, 2, dt.date(2023, 1, 1)),
        (4, "Rake", "Garden", "Eco-friendly", D("10.00"), D("5.00"), 3, "Green", None, 0, dt.date(2023, 1, 1)),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def orders(spark: SparkSession):
    rows = [
        (100000, 1, dt.date(2024, 6, 30), "Completed", "1 Main St, Town", "UPI", dt.date(2024, 7, 5), False),
        (100001, 1, dt.date(2024, 1, 1), "Cancelled", "1 Main St, Town", "COD", None, False),
        (100002, 2, dt.date(2024, 6, 20), "Completed", "2 Main St, Town", "Credit Card", dt.date(2024, 6, 25), True),
        (100003, 3, dt.date(2024, 6, 20), "Shipped", "3 Main St, Town", "UPI", None, False),
        (100004, 4, dt.date(2024, 3, 1), "Processing", "4 Main St, Town", "COD", None, False),
    ]
    return spark.createDataFrame(rows, ORDERS)


def order_items(spark: SparkSession):
    rows = [
        (1, 100000, 1, 2, D("100.00"), D("0.10"), D("180.00")),
        (2, 100000, 3, 1, D("20.00"), D("0.00"), D("20.00")),
        (3, 100001, 1, 1, D("100.00"), D("0.00"), D("100.00")),
        (4, 100002, 2, 2, D("50.00"), D("0.30"), D("70.00")),
        (5, 100003, 2, 2, D("50.00"), D("0.30"), D("70.00")),
    ]
    return spark.createDataFrame(rows, ORDER_ITEMS)
