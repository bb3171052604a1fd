"""The small golden raw layer, read from CSV, through cleaning, curated tables and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from tierlake.contracts import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tierlake.operators import marts, reports
from tierlake.operators.cleaning import clean_table
from tierlake.sources.raw import RawLayer

from golden import write_raw_layer

RUN_DATE = dt.date(2026, 4, 1)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    root = write_raw_layer(str(tmp_path_factory.mktemp("golden-raw")))
    return RawLayer.csv(spark, root)


@pytest.fixture(scope="module")
def clean(raw):
    return {c.name: clean_table(raw.read(c.name), c, RUN_DATE) for c in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS)}


def by_key(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_csv_reader_keeps_text_and_batch_date(raw):
    rows = raw.read("customers").collect()
    assert len(rows) == 7
    assert rows[0]["customer_zip_code_prefix"] == "01409"
    assert {r["ingestion_date"] for r in rows} == {dt.date(2026, 3, 31)}
    assert sum(r["customer_id"] is None for r in rows) == 1


def test_processed_row_counts(clean):
    counts = {name: df.count() for name, df in clean.items()}
    assert counts == {"customers": 4, "orders": 5, "order_items": 5, "payments": 5, "products": 2}


def test_customer_masks(clean):
    rows = by_key(clean["customers"], "customer_id")
    assert {k[0]: r["customer_zip_code_prefix"] for k, r in rows.items()} == {
        "c1": "01", "c2": "97", "c3": None, "c4": "22"
    }
    assert {r["customer_city"] for r in rows.values()} == {"REDACTED"}
    assert {r["ingestion_date"] for r in rows.values()} == {RUN_DATE}


def test_orders_keep_bad_timestamps_and_raw_batch(clean):
    rows = by_key(clean["orders"], "order_id")
    assert rows[("o3",)]["order_purchase_timestamp"] is None
    assert rows[("o3",)]["order_year"] is None
    assert rows[("o2",)]["order_purchase_timestamp"] == dt.datetime(2018, 2, 1, 2, 30)
    assert (rows[("o2",)]["order_year"], rows[("o2",)]["order_month"]) == (2018, 2)
    assert {r["ingestion_date"] for r in rows.values()} == {dt.date(2026, 3, 31)}


def test_validation_comes_before_dedup(clean):
    items = by_key(clean["order_items"], "order_id", "order_item_id")
    assert items[("o2", 1)]["price"] == 40.0
    assert ("o4", 2) not in items and ("o5", 2) not in items
    assert items[("o1", 2)]["freight_value"] == 0.0


def test_customer_orders_summary(clean):
    s = by_key(marts.customer_orders_summary(clean["customers"], clean["orders"], clean["payments"]), "customer_id")
    assert set(s) == {("c1",), ("c2",), ("c3",)}
    c1 = s[("c1",)]
    assert (c1["total_orders"], c1["total_spent"]) == (2, 205.0)
    assert c1["avg_order_value"] == pytest.approx(205.0 / 3)
    assert (s[("c3",)]["total_spent"], s[("c3",)]["avg_order_value"]) == (None, None)
    assert {r["customer_city"] for r in s.values()} == {"REDACTED"}


def test_order_details_fanout_and_item_grain(clean):
    enriched = marts.order_details_enriched(clean["orders"], clean["order_items"], clean["products"], clean["payments"])
    got = sorted((r["order_id"], r["product_id"], r["total_price"]) for r in enriched.collect())
    assert got == sorted(
        [("o1", "p1", 110.0), ("o1", "p1", 110.0), ("o1", "p2", 50.0), ("o1", "p2", 50.0), ("o2", "p1", 45.0), ("o4", "p2", 33.0)]
    )
    grain = marts.order_details_item_grain(clean["orders"], clean["order_items"], clean["products"])
    assert grain.count() == 4


def test_sales_metrics(clean):
    m = by_key(marts.sales_metrics(clean["orders"], clean["payments"]), "order_year", "order_month")
    assert (m[(2018, 1)]["total_revenue"], m[(2018, 1)]["total_orders"], m[(2018, 1)]["avg_order_value"]) == (240.0, 2, 80.0)
    assert (m[(2018, 2)]["total_revenue"], m[(2018, 2)]["total_orders"]) == (45.0, 1)
    assert (m[(None, None)]["total_revenue"], m[(None, None)]["total_orders"]) == (22.0, 1)
    approx = by_key(marts.approx_sales_metrics(clean["orders"], clean["payments"]), "order_year", "order_month")
    assert {k: r["approx_orders"] for k, r in approx.items()} == {(2018, 1): 2, (2018, 2): 1, (None, None): 1}


def test_reports(clean, raw):
    q = reports.customer_data_quality(clean["customers"], RUN_DATE).collect()
    assert [tuple(r) for r in q] == [(RUN_DATE, 4, 4, 0)]
    raw_q = reports.customer_data_quality(raw.read("customers"), RUN_DATE).collect()
    assert [tuple(r)[1:] for r in raw_q] == [(7, 6, 1)]
    f = reports.data_freshness(clean["orders"], RUN_DATE).collect()
    assert f[0]["latest_order_time"] == dt.datetime(2018, 2, 5, 8, 0)
    v = by_key(reports.orders_volume(clean["orders"]), "order_year", "order_month")
    assert {k: r["total_orders"] for k, r in v.items()} == {(2018, 1): 2, (2018, 2): 2, (None, None): 1}


def test_reports_on_empty_input(spark, clean):
    empty = clean["customers"].limit(0)
    assert [tuple(r)[1:] for r in reports.customer_data_quality(empty, RUN_DATE).collect()] == [(0, 0, 0)]
    assert reports.data_freshness(clean["orders"].limit(0), RUN_DATE).collect()[0]["latest_order_time"] is None


def test_validation_summary_adds_up(raw):
    for contract in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS):
        r = reports.validation_summary(contract.source_name, raw.read(contract.name), contract).first()
        assert r["raw_rows"] == r["missing_required"] + r["invalid_amount"] + r["duplicates_removed"] + r["kept"]
    items = reports.validation_summary("order_items_raw", raw.read("order_items"), ORDER_ITEMS).first()
    assert (items["missing_required"], items["invalid_amount"], items["duplicates_removed"], items["kept"]) == (1, 3, 0, 5)


def test_quarantine_reasons(raw):
    q = reports.quarantine(raw.read("order_items"), ORDER_ITEMS).collect()
    assert sorted((r["order_id"], r["reason"]) for r in q) == [
        ("o2", "invalid_amount"), ("o4", "invalid_amount"), ("o5", "invalid_amount"), ("o5", "missing_required")
    ]


def test_sales_metrics_job_runs_from_raw_csv_in_one_call(spark, tmp_path):
    from tierlake.plans import jobs

    root = write_raw_layer(str(tmp_path / "landing"))
    got = {(r["order_year"], r["order_month"]): r["total_revenue"] for r in jobs.sales_metrics(spark, root).collect()}
    assert got == {(2018, 1): 240.0, (2018, 2): 45.0, (None, None): 22.0}


def test_single_joins(clean):
    customers, orders, items = clean["customers"], clean["orders"], clean["order_items"]
    products, payments = clean["products"], clean["payments"]
    assert marts.join_customer_orders(customers, orders).count() == 4
    paid_or_not = marts.left_join_payments(orders, payments)
    assert paid_or_not.count() == 6 and paid_or_not.where("payment_value IS NULL").count() == 1
    assert marts.join_order_items(orders, items).count() == 5
    assert marts.join_products(items, products).count() == 4
    assert marts.payment_fanout(items, payments).count() == 7
    assert marts.join_paid_orders(orders, payments).count() == 5
