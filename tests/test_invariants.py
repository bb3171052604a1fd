"""Invariants of the lake over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.contracts import ORDERS, PAYMENTS, REFRESH_ORDER
from tierlake.functions import money
from tierlake.operators import marts
from tierlake.operators.cleaning import clean_table
from tierlake.plans import pipeline
from tierlake.session import start_job
from tierlake.sources.raw import RawLayer

from compare import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return RawLayer.export(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("contract", REFRESH_ORDER, ids=lambda c: c.name)
def test_cleaned_keys_are_unique(raw, contract):
    df = clean_table(raw.read(contract.name), contract, "2026-04-01")
    keys = [F.col(k) for k in contract.key]
    assert df.count() == df.select(F.struct(*keys).alias("k")).distinct().count()


def test_monthly_revenue_adds_up_to_payments_of_known_orders(raw):
    orders = clean_table(raw.read("orders"), ORDERS)
    payments = clean_table(raw.read("payments"), PAYMENTS, "2026-04-01")
    monthly = marts.sales_metrics(orders, payments).agg(F.sum("total_revenue")).first()[0]
    known = payments.join(orders.select("order_id"), "order_id", "left_semi").agg(money.money_sum("payment_value")).first()[0]
    assert monthly == pytest.approx(known, rel=1e-12)


def test_refresh_on_a_later_date_leaves_one_copy(spark, tmp_path, raw):
    spark.conf.set("spark.tierlake.lakeRoot", str(tmp_path / "lake"))
    try:
        spark.conf.set("spark.tierlake.runDate", "2026-04-01")
        first = start_job(spark, "first")
        pipeline.refresh_lake(first, raw, include_curated=False)
        spark.conf.set("spark.tierlake.runDate", "2026-04-02")
        second = start_job(spark, "second")
        rows = pipeline.refresh_lake(second, raw, include_curated=False)
    finally:
        spark.conf.unset("spark.tierlake.lakeRoot")
        spark.conf.unset("spark.tierlake.runDate")
    counts = {t: n for _, t, _, n in rows}
    items = spark.read.parquet(second.lake.processed("order_items"))
    assert items.count() == counts["order_items"]
    assert {r[0] for r in items.select("ingestion_date").distinct().collect()} == {dt.date(2026, 4, 2)}
    assert counts["customers"] == clean_table(raw.read("customers"), REFRESH_ORDER[0]).count()
