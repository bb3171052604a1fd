"""Order versions, product pairs and batch volumes on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from tierlake.contracts import ORDERS
from tierlake.operators.baskets import basket_lines, product_pairs, products_bought_together
from tierlake.operators.cleaning import clean_table
from tierlake.operators.history import as_of, row_history
from tierlake.operators.reports import batch_volume_anomalies

ORDER_DDL = ", ".join(f"{c} string" for c in ORDERS.column_names) + ", ingestion_date date"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_order_versions_give_every_past_state(spark):
    order = lambda oid, status, n, ts="2024-01-01 10:00:00", customer="c1": (oid, customer, status, ts, None, None, None, None, day(n))
    rows = [
        order("o1", "shipped", 1), order("o1", "shipped", 1), order("o1", "shipped", 2), order("o1", "delivered", 3), order("o1", "shipped", 5),
        order("o2", "approved", 4), order("o2", "created", 4), order("o2", None, 6), order("o2", None, 7), order("o2", None, 8, "junk"),
        order("o3", "shipped", 2), order("o3", "lost", 3, customer=None), order(None, "shipped", 3),
    ]
    raw = spark.createDataFrame(rows, ORDER_DDL)
    history = row_history(raw, ORDERS)
    spans = sorted((r.order_id, r.order_status or "", r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in history.collect())
    assert spans == [
        ("o1", "delivered", 3, 5), ("o1", "shipped", 1, 3), ("o1", "shipped", 5, None),
        ("o2", "", 6, 8), ("o2", "", 8, None), ("o2", "approved", 4, 6), ("o3", "shipped", 2, None),
    ]
    for n in range(10):
        held = clean_table(raw.where(raw.ingestion_date <= day(n)), ORDERS).select(*ORDERS.column_names)
        assert sorted(map(repr, as_of(history, day(n)).collect())) == sorted(map(repr, held.collect()))


def test_pairs_of_a_very_large_order_are_all_counted(spark):
    orders = {"big": [f"p{i:03}" for i in range(70)], "small": ["p001", "p002", "p001"], "one": ["p001"], "other": ["p002", "p001"]}
    lines = basket_lines(spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id string, product_id string"))
    want = Counter(pair for ps in orders.values() for pair in combinations(sorted(set(ps)), 2))
    for block in (7, 256):
        assert {(r.product_a, r.product_b): r.orders_together for r in product_pairs(lines, block).collect()} == want
    row = products_bought_together(lines).where("product_a = 'p001' AND product_b = 'p002'").first()
    assert tuple(row) == ("p001", "p002", 3, 4, 3, 3 * 4 / (4 * 3))


def test_batch_volumes_are_judged_by_the_28_days_before(spark):
    # Ten rows a day; then none, half, just under half, twice and just over twice the usual.
    sizes = [10] * 28 + [0, 5, 4, 20, 21, 10]
    rows = [(str(i), day(n)) for n, size in enumerate(sizes) for i in range(size)]
    early = [("x", day(0)), ("x", day(40))]
    tables = {"a_raw": spark.createDataFrame(rows, "id string, ingestion_date date"), "b_raw": spark.createDataFrame(early, "id string, ingestion_date date")}
    got = sorted(tuple(r) for r in batch_volume_anomalies(tables).collect())
    assert got == [("a_raw", day(28), 0, 10.0, "missing"), ("a_raw", day(30), 4, 10.0, "low"), ("a_raw", day(32), 21, 10.0, "high")]
