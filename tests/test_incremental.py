"""Incremental merges equal a full rebuild and are safe to replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.contracts import CUSTOMERS, ORDERS, PAYMENTS
from tierlake.operators.cleaning import clean_table
from tierlake.plans import incremental, pipeline
from tierlake.session import start_job

ORDER_DDL = ", ".join(f"{c} string" for c in ORDERS.column_names) + ", ingestion_date date"
PAY_DDL = ", ".join(f"{c} string" for c in PAYMENTS.column_names) + ", ingestion_date date"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def order(oid, ts, status="shipped", batch=D1):
    return (oid, "c1", status, ts, None, None, None, "2024-03-01 00:00:00", batch)


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture()
def orders_raw(spark):
    # Made-up raw orders: o1 moves from January to March in the second batch,
    # o3 is re-sent with a worse timestamp, o4 exists only in the first batch.
    before = [order("o1", "2024-01-05 10:00:00"), order("o2", "2024-01-06 10:00:00"),
              order("o3", "2024-02-10 10:00:00"), order("o4", "not-a-date")]
    batch = [order("o1", "2024-03-02 10:00:00", "delivered", D2), order("o3", "junk", "delivered", D2),
             order("o5", "2024-02-11 10:00:00", batch=D2)]
    return spark.createDataFrame(before, ORDER_DDL), spark.createDataFrame(batch, ORDER_DDL)


def test_order_merge_equals_rebuild_and_replays_cleanly(spark, orders_raw):
    before, batch = orders_raw
    job = start_job(spark, "test_merge_orders")
    pipeline.build_processed_from(job, before, ORDERS)
    merged = incremental.merge_batch(job, batch, ORDERS)
    expected = rows_of(clean_table(before.unionByName(batch), ORDERS))
    assert rows_of(merged) == expected
    assert rows_of(incremental.merge_batch(job, batch, ORDERS)) == expected
    old_batch_again = incremental.merge_batch(job, before, ORDERS)
    assert rows_of(old_batch_again) == expected, "an older batch never replaces newer rows"


def test_moving_the_only_order_out_of_a_month_empties_it(spark):
    job = start_job(spark, "test_merge_move")
    before = spark.createDataFrame([order("o1", "2024-01-05 10:00:00")], ORDER_DDL)
    batch = spark.createDataFrame([order("o1", "2024-03-02 10:00:00", batch=D2)], ORDER_DDL)
    pipeline.build_processed_from(job, before, ORDERS)
    merged = incremental.merge_batch(job, batch, ORDERS)
    assert [(r["order_year"], r["order_month"]) for r in merged.collect()] == [(2024, 3)]
    assert spark.table(job.table("processed", "orders")).where("order_month = 1").count() == 0


def test_customer_merge_keeps_raw_values_for_the_next_survivor(spark):
    ddl = ", ".join(f"{c} string" for c in CUSTOMERS.column_names) + ", ingestion_date date"
    # Made-up customers: c1 moves to a new zip in the second batch.
    before = spark.createDataFrame([("c1", "u1", "01409", "alpha", "SP", D1), ("c2", "u2", "22775", "beta", "RJ", D1)], ddl)
    batch = spark.createDataFrame([("c1", "u1", "99001", "gamma", "SP", D2), ("c1", "u1", "11001", "gamma", "SP", D2)], ddl)
    job = start_job(spark, "test_merge_customers")
    pipeline.build_processed_from(job, before, CUSTOMERS)
    merged = {r["customer_id"]: r for r in incremental.merge_batch(job, batch, CUSTOMERS).collect()}
    assert merged["c1"]["customer_zip_code_prefix"] == "11"
    assert merged["c2"]["customer_zip_code_prefix"] == "22"
    again = {r["customer_id"]: r for r in incremental.merge_batch(job, batch, CUSTOMERS).collect()}
    assert again == merged


def test_sales_months_refresh_equals_rebuild(spark, orders_raw):
    before, batch = orders_raw
    pays_before = spark.createDataFrame(
        [("o1", "1", "boleto", "1", "10.00", D1), ("o2", "1", "boleto", "1", "20.00", D1), ("o3", "1", "boleto", "1", "5.00", D1)],
        PAY_DDL,
    )
    pays_batch = spark.createDataFrame([("o5", "1", "voucher", "1", "7.50", D2), ("o2", "2", "voucher", "1", "1.00", D2)], PAY_DDL)
    job = start_job(spark, "test_sales_months")
    pipeline.build_processed_from(job, before, ORDERS)
    pipeline.build_processed_from(job, pays_before, PAYMENTS)
    incremental.build_sales_metrics(job)
    touched = incremental.refresh_sales_metrics_months(job, batch, pays_batch)
    assert (2024, 1) in touched and (2024, 3) in touched
    from tierlake.operators import marts

    full = marts.sales_metrics(
        clean_table(before.unionByName(batch), ORDERS), clean_table(pays_before.unionByName(pays_batch), PAYMENTS)
    )
    assert rows_of(pipeline.read_curated(job, "sales_metrics")) == rows_of(full)
    assert pipeline.read_curated(job, "sales_metrics").where(F.col("order_month") == 2).count() == 1


def _files_by_month(root):
    import os

    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(dirpath, f)
                out[p] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_merge_leaves_untouched_months_byte_for_byte(spark):
    # Made-up orders: December and the NULL month are not named by the batch.
    before = spark.createDataFrame(
        [order("o1", "2024-01-05 10:00:00"), order("o2", "2023-12-06 10:00:00"), order("o4", "not-a-date")], ORDER_DDL
    )
    batch = spark.createDataFrame([order("o1", "2024-03-02 10:00:00", "delivered", D2)], ORDER_DDL)
    job = start_job(spark, "test_merge_untouched")
    pipeline.build_processed_from(job, before, ORDERS)
    root = job.lake.processed("orders").replace("file:", "")
    files_before = _files_by_month(root)
    incremental.merge_batch(job, batch, ORDERS)
    files_after = _files_by_month(root)
    untouched = [p for p in files_before if "order_month=1/" not in p]
    assert len(untouched) == 2
    for p in untouched:
        assert files_after.get(p) == files_before[p]
    assert spark.read.parquet(root).where("order_month = 1").count() == 0


def test_order_leaving_the_null_month_empties_it(spark):
    job = start_job(spark, "test_merge_null_month")
    before = spark.createDataFrame([order("o1", "not-a-date"), order("o2", "2024-01-05 10:00:00")], ORDER_DDL)
    batch = spark.createDataFrame([order("o1", "2024-03-02 10:00:00", batch=D2)], ORDER_DDL)
    pipeline.build_processed_from(job, before, ORDERS)
    merged = incremental.merge_batch(job, batch, ORDERS)
    assert sorted((r["order_id"], r["order_month"]) for r in merged.collect()) == [("o1", 3), ("o2", 1)]


def test_payment_merge_matches_null_key_parts_and_keeps_old_dates(spark):
    # Made-up payments: o1's NULL sequence number is re-sent in the later batch.
    d0 = dt.date(2023, 12, 1)
    before = spark.createDataFrame(
        [("o1", None, "boleto", "1", "10.00", D1), ("o2", "1", "voucher", "1", "5.00", d0), ("o3", "01", "boleto", "1", "3.00", D1)],
        PAY_DDL,
    )
    batch = spark.createDataFrame([("o1", None, "boleto", "1", "12.00", D2), ("o3", "1", "boleto", "2", "4.00", D2)], PAY_DDL)
    job = start_job(spark, "test_merge_payments_state")
    pipeline.build_processed_from(job, before, PAYMENTS)
    state_root = job.lake.state("payments").replace("file:", "")
    old_files = {p: v for p, v in _files_by_month(state_root).items() if "batch_year=2023" in p}
    merged = rows_of(incremental.merge_batch(job, batch, PAYMENTS))
    assert merged == rows_of(clean_table(before.unionByName(batch), PAYMENTS, job.run_date))
    values = sorted((r["order_id"], r["payment_value"]) for r in pipeline.read_processed(job, PAYMENTS).collect())
    assert values == [("o1", 12.0), ("o2", 5.0), ("o3", 4.0)]
    after = _files_by_month(state_root)
    assert old_files and all(after.get(p) == v for p, v in old_files.items())
    assert rows_of(incremental.merge_batch(job, batch, PAYMENTS)) == merged


def test_merges_after_full_loads_keep_earlier_rows(spark):
    # Made-up payments: two full loads with a merge after each.
    before = spark.createDataFrame([("o1", "1", "boleto", "1", "10.00", D1), ("o2", "1", "boleto", "1", "20.00", D1)], PAY_DDL)
    batch = spark.createDataFrame([("o3", "1", "voucher", "1", "7.50", D2)], PAY_DDL)

    class Raw:
        def read(self, table):
            return before

    job = start_job(spark, "test_merge_after_refresh")
    expected = rows_of(clean_table(before.unionByName(batch), PAYMENTS, job.run_date))
    for _ in range(2):
        pipeline.build_processed(job, Raw(), PAYMENTS)
        assert rows_of(incremental.merge_batch(job, batch, PAYMENTS)) == expected


def test_merge_refuses_a_table_without_state(spark):
    job = start_job(spark, "test_merge_without_state")
    rows = spark.createDataFrame([("o1", "1", "boleto", "1", "10.00", D1)], PAY_DDL)
    clean_table(rows, PAYMENTS, job.run_date).write.parquet(job.lake.processed("payments"))
    with pytest.raises(incremental.MissingStateError):
        incremental.merge_batch(job, rows, PAYMENTS)


def test_merge_of_new_rows_leaves_the_stored_table_in_place(spark, monkeypatch):
    # Made-up payments: 5,000 stored, 5,000 new and one sent again.
    def payments(first, last, value, day):
        order_id = F.md5(F.col("id").cast("string")).alias("order_id")
        texts = [F.lit(v).alias(c) for c, v in (("payment_sequential", "1"), ("payment_type", "boleto"), ("payment_installments", "1"), ("payment_value", value))]
        return spark.range(first, last).select(order_id, *texts, F.lit(day).alias("ingestion_date"))

    job = start_job(spark, "test_merge_in_place")
    before, batch = payments(0, 5000, "5.00", D1), payments(4999, 10_000, "7.00", D2)
    pipeline.build_processed_from(job, before, PAYMENTS)
    plans, write = {}, incremental.write_table

    def noted(df, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(incremental, "write_table", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for the batch, enough for what is sent again.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40KB")
    try:
        merge = incremental.merge_batches(job, batch, PAYMENTS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (merge.new_keys, merge.changed_keys) == (5000, 1)
    assert "SortMergeJoin" not in plans["changes"] + plans["rows"]
    assert rows_of(pipeline.read_processed(job, PAYMENTS)) == rows_of(clean_table(before.union(batch), PAYMENTS, job.run_date))
