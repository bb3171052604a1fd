"""Physical plans: pushdown, pruning, skew-safe dedup, no Python rows, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tierlake.contracts import ORDERS
from tierlake.operators import marts
from tierlake.operators.cleaning import clean_table
from tierlake.plans import jobs
from tierlake.sources.raw import RawLayer

from compare import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def raw(spark):
    return RawLayer.export(spark, data_dir("sf0.01"))


def test_dedup_limits_each_key_before_the_shuffle(raw):
    plan = plan_of(clean_table(raw.read("orders"), ORDERS, "2026-04-01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange"), "the partial limit runs below the exchange"


def test_retention_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.raw_retention_orders(spark, data_dir("sf0.01")))
    assert "PushedFilters" in plan and "ingestion_date" in plan.split("PushedFilters")[1].split("\n")[0]


def test_pruned_months_read_only_their_partitions(spark):
    plan = plan_of(jobs.partition_pruned_orders(spark, data_dir("sf0.01")))
    line = [ln for ln in plan.splitlines() if "PartitionFilters" in ln][0]
    assert "order_year" in line and "order_month" in line


def test_report_reads_only_the_columns_it_needs(raw):
    from tierlake.operators import reports

    plan = plan_of(reports.customer_data_quality(raw.read("customers"), "2026-04-01"))
    schemas = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<customer_id:string>"]


@pytest.mark.parametrize(
    "name",
    ["customer_orders_summary", "order_details_enriched", "sales_metrics", "validation_summary", "resent_key_changes",
     "orphan_references", "approx_sales_metrics", "monthly_category_revenue"],
)
def test_no_python_rows_or_cartesian_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_customer_summary_aggregates_before_joining_customers(raw):
    from tierlake.contracts import CUSTOMERS, PAYMENTS

    c = {t.name: clean_table(raw.read(t.name), t, "2026-04-01") for t in (CUSTOMERS, ORDERS, PAYMENTS)}
    plan = plan_of(marts.customer_orders_summary(c["customers"], c["orders"], c["payments"]))
    assert "HashAggregate" in plan
    assert "Expand" not in plan, "no distinct aggregate is needed"


def test_results_do_not_depend_on_partitioning(spark, raw):
    from tierlake.contracts import PAYMENTS

    def run(n):
        o = clean_table(raw.read("orders").repartition(n), ORDERS, "2026-04-01")
        p = clean_table(raw.read("payments").repartition(n), PAYMENTS, "2026-04-01")
        return sorted((repr(tuple(r)) for r in marts.sales_metrics(o, p).collect()))

    assert run(1) == run(7)


def test_joins_reuse_the_partitioning_of_their_inputs(spark, raw):
    """Without broadcasts, the joins add no shuffle of their own."""
    from tierlake.contracts import CUSTOMERS, PAYMENTS

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        c = {t.name: clean_table(raw.read(t.name), t, "2026-04-01") for t in (CUSTOMERS, ORDERS, PAYMENTS)}
        sales = plan_of(marts.sales_metrics(c["orders"], c["payments"]))
        sketched = plan_of(marts.approx_sales_metrics(c["orders"], c["payments"]))
        summary = plan_of(marts.customer_orders_summary(c["customers"], c["orders"], c["payments"]))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    def exchanges(plan: str) -> int:
        return len(re.findall(r"Exchange \(\d+\)", plan))

    # Dedup of orders and of payments, the per-order roll-up, the monthly groups.
    assert exchanges(sales) == 4
    # Both dedups, payments by order for the join, the monthly groups.
    assert exchanges(sketched) == 4
    # Dedup of customers, orders and payments, the per-order roll-up and the
    # per-customer groups; the order join and the customer join add none.
    assert exchanges(summary) == 5
