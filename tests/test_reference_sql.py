"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from tierlake.plans import jobs
from tierlake.plans.reference_sql import BY_JOB
from tierlake.streaming import jobs as streams

from compare import data_dir, duckdb_rows, rows_match


def job_function(name: str):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, name):
    directory = data_dir("sf0.01")
    df = job_function(name)(spark, directory)
    cols, expected = duckdb_rows(BY_JOB[name], directory)
    assert df.columns == cols
    ok, why = rows_match(df.collect(), expected)
    assert ok, why


ODD_TABLE_JOBS = [
    "clean_customers", "clean_orders", "clean_order_items", "clean_payments", "clean_products",
    "customer_orders_summary", "order_details_enriched", "sales_metrics", "validation_summary",
    "duplicate_keys_report", "resent_key_changes", "job_monitor_dashboard", "skip_empty_files",
    "payment_reconciliation", "delivery_performance", "seller_scorecard", "sales_cube",
]


@pytest.mark.parametrize("name", ODD_TABLE_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The same check on a small copy of the tables full of NULLs, repeats and repeated keys."""
    directory = data_dir("odd")
    if not os.path.isdir(directory):
        pytest.skip("no table copy with odd rows next to the scale folders")
    df = job_function(name)(spark, directory)
    cols, expected = duckdb_rows(BY_JOB[name], directory)
    assert df.columns == cols
    ok, why = rows_match(df.collect(), expected)
    assert ok, why
