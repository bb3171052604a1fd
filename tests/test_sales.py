"""Payment, delivery, seller and sales reports on small made-up rows with hand-written results."""

from __future__ import annotations

import datetime as dt
import math

from tierlake.operators import sales

UTC = dt.timezone.utc


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_payments_and_items_do_not_multiply_each_other(spark):
    orders = spark.createDataFrame([(o, "shipped") for o in "abcdefg"], "order_id string, order_status string")
    items = [("a", 10.0, 1.0), ("a", 5.0, 0.5), ("b", 3.0, 0.0), ("c", 9.0, 1.0), ("d", 9.0, 1.0), ("f", math.nan, 0.0), ("x", 1.0, 1.0)]
    payments = [("a", 16.0), ("a", 0.504), ("c", 12.0), ("d", 4.0), ("d", 5.0), ("e", 2.0), ("f", 1.0), ("x", 2.0)]
    got = sales.payment_reconciliation(
        orders,
        spark.createDataFrame(items, "order_id string, price double, freight_value double"),
        spark.createDataFrame(payments, "order_id string, payment_value double"),
    )
    assert {r.order_id: (r.outcome, r.difference) for r in got.collect()} == {
        "a": ("matched", 0.0), "b": ("unpaid", -3.0), "c": ("overpaid", 2.0), "d": ("underpaid", -1.0),
        "e": ("no_items", 2.0), "f": ("unknown", None), "g": ("no_items", 0.0),
    }


def test_late_and_open_deliveries_per_state(spark):
    rows = [
        ("c1", 2024, 1, at(1), at(3, 12), at(3)), ("c1", 2024, 1, at(1), at(2, 12), at(9)), ("c2", 2024, 1, at(1), None, at(2)),
        ("lost", 2024, 1, at(1), at(5), None), ("c3", None, None, None, at(5), at(4)),
    ]
    ddl = "customer_id string, order_year int, order_month int, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "SP"), ("c3", None)], "customer_id string, customer_state string")
    got = {tuple(r) for r in sales.delivery_performance(spark.createDataFrame(rows, ddl), customers).collect()}
    assert got == {(2024, 1, "SP", 3, 2, 1, 2.0), (2024, 1, None, 1, 1, 0, 4.0), (None, None, None, 1, 1, 1, None)}


def test_sellers_are_late_only_with_shipped_items(spark):
    items = [("s", "a", 1.5, at(2)), ("s", "a", 2.5, at(4)), ("s", "b", 1.0, at(1)), ("s", "lost", 1.0, at(1)), (None, "a", 7.0, None)]
    orders = spark.createDataFrame([("a", at(3)), ("b", None)], "order_id string, order_delivered_carrier_date timestamp")
    sold = spark.createDataFrame(items, "seller_id string, order_id string, price double, shipping_limit_date timestamp")
    assert {tuple(r) for r in sales.seller_scorecard(sold, orders).collect()} == {("s", 3, 4, 6.0, 2, 1), (None, 1, 1, 7.0, 0, 0)}


def test_cube_counts_orders_and_people_once_in_every_subset(spark):
    # One person with two customer ids, an unknown customer, and an order with two categories.
    lines = [("o1", "c1", at(1), "toys", 2.0), ("o1", "c1", at(1), "books", 3.0), ("o2", "c2", at(1, month=2), "toys", 4.0), ("o3", "lost", at(2), None, 1.0)]
    customers = spark.createDataFrame([("c1", "p", "SP"), ("c2", "p", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    cube = sales.sales_cube(
        spark.createDataFrame(lines, "order_id string, customer_id string, order_purchase_timestamp timestamp, product_category_name string, total_price double"), customers
    )
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert rows[(False, False, False, None, None, None)] == (3, 1, 4, 10.0)
    assert rows[(False, True, False, None, "SP", None)] == (2, 1, 3, 9.0) and rows[(False, True, False, None, None, None)] == (1, 0, 1, 1.0)
    assert rows[(False, False, True, None, None, "toys")] == (2, 1, 2, 6.0)
    assert rows[(True, False, False, dt.date(2024, 1, 1), None, None)] == (2, 1, 3, 6.0)
    for subset in {r[:3] for r in rows}:
        assert sum(v[2] for k, v in rows.items() if k[:3] == subset) == 4
    assert len({r[:3] for r in rows}) == 8
