"""Sketch-based counts stay within 5% of the exact counts, and exact for small months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierlake.contracts import ORDERS, PAYMENTS
from tierlake.operators import marts
from tierlake.operators.cleaning import clean_table
from tierlake.plans import jobs
from tierlake.sources.raw import RawLayer

from compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_sales_metrics_against_exact(spark, scale):
    raw = RawLayer.export(spark, data_dir(scale))
    orders = clean_table(raw.read("orders"), ORDERS, "2026-04-01")
    payments = clean_table(raw.read("payments"), PAYMENTS, "2026-04-01")
    exact = {(r[0], r[1]): r for r in marts.sales_metrics(orders, payments).collect()}
    approx = {(r[0], r[1]): r for r in marts.approx_sales_metrics(orders, payments).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert a["total_revenue"] == e["total_revenue"] and a["avg_order_value"] == e["avg_order_value"]
        if e["total_orders"] <= 100:
            assert a["approx_orders"] == e["total_orders"]
        else:
            assert abs(a["approx_orders"] - e["total_orders"]) <= 0.05 * e["total_orders"]


def test_small_months_are_exact(spark):
    # Made-up processed rows: one month with three paid orders.
    orders = spark.createDataFrame(
        [("o1", 2024, 1), ("o2", 2024, 1), ("o3", 2024, 1), ("o4", None, None)],
        "order_id string, order_year int, order_month int",
    )
    payments = spark.createDataFrame(
        [("o1", 1.0), ("o1", 2.0), ("o2", 3.0), ("o3", 4.0), ("o4", 5.0)], "order_id string, payment_value double"
    )
    got = {(r[0], r[1]): r["approx_orders"] for r in marts.approx_sales_metrics(orders, payments).collect()}
    assert got == {(2024, 1): 3, (None, None): 1}


def test_approx_distinct_ids_within_five_percent(spark):
    directory = data_dir("sf0.1")
    got = {r["table_name"]: r for r in jobs.approx_distinct_keys_profile(spark, directory).collect()}
    raw = RawLayer.export(spark, directory)
    for name in ("customers", "orders", "order_items", "payments", "products"):
        df = raw.read(name)
        exact = df.agg(F.count_distinct(df.columns[0]), F.count(F.lit(1))).first()
        row = got[f"{name}_raw"]
        assert row["rows"] == exact[1]
        assert abs(row["approx_distinct_ids"] - exact[0]) <= 0.05 * exact[0]


def test_preview_returns_ten_distinct_processed_orders(spark):
    directory = data_dir("sf0.01")
    preview = jobs.preview_table(spark, directory).collect()
    assert len(preview) == 10 and len({r["order_id"] for r in preview}) == 10
    full = {r["order_id"]: r for r in clean_table(RawLayer.export(spark, directory).read("orders"), ORDERS, None).collect()}
    assert all(tuple(full[r["order_id"]]) == tuple(r) for r in preview)
