"""Catching up with waiting batches: whole, repeatable, and safe to restart after a failure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierlake.contracts import BASE_TABLES, CURATED_TABLES, REFRESH_ORDER
from tierlake.operators.cleaning import LayoutError, clean_table
from tierlake.plans import incremental, pipeline
from tierlake.session import start_job
from tierlake.sources.journal import BatchJournal, ConcurrentMergeError

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)

# Made-up rows: (batch date, values). Order o1 is re-sent and moves to March; o2 stays as it is.
ROWS = {
    "customers": [(D1, "c1", "u1", "01409", "alpha", "SP"), (D1, "c2", "u2", "22775", "beta", "RJ"), (D2, "c1", "u1", "99001", "gamma", "SP")],
    "products": [(D1, "p1", "toys", *["1"] * 7), (D2, "p1", "toys", *["1"] * 7), (D2, "p2", "books", *["2"] * 7)],
    "orders": [
        (D1, "o1", "c1", "shipped", "2024-01-05 10:00:00", None, None, None, None), (D1, "o2", "c2", "shipped", "2023-12-05 10:00:00", None, None, None, None),
        (D2, "o1", "c1", "delivered", "2024-03-05 10:00:00", None, None, None, None), (D3, "o3", "c2", "shipped", "2024-03-07 10:00:00", None, None, None, None),
    ],
    "order_items": [(D1, "o1", "1", "p1", "s1", None, "10.00", "1.00"), (D2, "o1", "1", "p1", "s1", None, "12.00", "1.00"), (D3, "o3", "1", "p2", "s1", None, "NaN", "0")],
    "payments": [(D1, "o1", "1", "boleto", "1", "11.00"), (D1, "o2", "1", "boleto", "1", "5.00"), (D3, "o3", "1", "voucher", "1", "7.00")],
}


def raw(spark, keep) -> dict:
    out = {}
    for name, rows in ROWS.items():
        ddl = "ingestion_date date, " + ", ".join(f"{c} string" for c in BASE_TABLES[name].column_names)
        df = spark.createDataFrame([r for r in rows if keep(r[0])], ddl)
        out[name] = df.select(*BASE_TABLES[name].column_names, "ingestion_date")
    return out


def lake(spark, name, tables):
    job = start_job(spark, name)
    for contract in REFRESH_ORDER:
        pipeline.build_processed_from(job, tables[contract.name], contract)
    pipeline.refresh_curated(job)
    return job


def content(job) -> dict:
    tables = {c.name: pipeline.read_processed(job, c) for c in REFRESH_ORDER} | {n: pipeline.read_curated(job, n) for n in CURATED_TABLES}
    return {n: sorted(repr(tuple(r)) for r in df.collect()) for n, df in tables.items()}


def files(root: str) -> dict:
    root = root.replace("file:", "")
    paths = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    return {p: os.stat(p).st_mtime_ns for p in paths}


@pytest.fixture(scope="module")
def rebuilt(spark):
    return content(lake(spark, "rebuilt", raw(spark, lambda d: True)))


def test_catch_up_equals_a_rebuild_and_leaves_other_months(spark, rebuilt):
    job = lake(spark, "catch_up", raw(spark, lambda d: d == D1))
    months = {**files(job.lake.processed("orders")), **files(job.lake.curated("sales_metrics"))}
    rows = {r[1]: r[2:] for r in incremental.catch_up(job, raw(spark, lambda d: d > D1))}
    assert content(job) == rebuilt
    assert rows["customers"] == (2, 2, 0, 1, None)  # the masked city does not count as a change, the zip does
    assert rows["products"] == (1, 2, 1, 0, None)
    assert rows["orders"] == (2, 3, 1, 1, None)
    assert rows["order_items"] == (1, 2, 1, 1, 12.0)
    assert rows["payments"] == (2, 3, 1, 0, 23.0)
    after = {**files(job.lake.processed("orders")), **files(job.lake.curated("sales_metrics"))}
    december = {p: t for p, t in months.items() if "order_month=12" in p}
    assert len(december) == 2 and all(after.get(p) == t for p, t in december.items())

    again = incremental.catch_up(job, raw(spark, lambda d: d > D1))
    assert content(job) == rebuilt and all(r[4] in (0, None) and r[5] in (0, None) for r in again)
    assert BatchJournal(spark, job.lake.journal("orders")).applied == {D1, D2, D3}


def test_batches_in_any_order_give_the_same_lake(spark, rebuilt):
    job = lake(spark, "any_order", raw(spark, lambda d: d == D1))
    for day in (D3, D2):
        incremental.catch_up(job, raw(spark, lambda d: d == day))
    assert content(job) == rebuilt


def test_a_missing_column_stops_everything(spark):
    job = lake(spark, "missing_column", raw(spark, lambda d: d == D1))
    waiting, before = raw(spark, lambda d: d > D1), content(job)
    waiting["payments"] = waiting["payments"].drop("payment_type")
    with pytest.raises(LayoutError):
        incremental.catch_up(job, waiting)
    assert content(job) == before and not os.path.exists(job.lake.raw("customers").replace("file:", ""))


@pytest.mark.parametrize("fails_in", ["replace_partitions", "publish"])
def test_a_restart_finishes_what_a_failed_run_began(spark, rebuilt, monkeypatch, fails_in):
    job = lake(spark, f"restart_{fails_in}", raw(spark, lambda d: d == D1))
    done = getattr(incremental, fails_in)
    calls = []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("executor lost")
        return done(*args, **kwargs)

    monkeypatch.setattr(incremental, fails_in, failing)
    with pytest.raises(OSError):
        incremental.catch_up(job, raw(spark, lambda d: d > D1))
    monkeypatch.setattr(incremental, fails_in, done)
    incremental.catch_up(job, raw(spark, lambda d: d > D1))
    assert content(job) == rebuilt


def test_two_merges_from_one_state_collide(spark):
    job = start_job(spark, "collide")
    one, two = BatchJournal(spark, job.lake.journal("x")), BatchJournal(spark, job.lake.journal("x"))
    one.write({D1})
    with pytest.raises(ConcurrentMergeError):
        two.write({D2})
    assert BatchJournal(spark, job.lake.journal("x")).applied == {D1}


def test_status_counts_pending_batches_and_refuses_broken_tables(spark):
    job = lake(spark, "status", raw(spark, lambda d: d == D1))
    everything = raw(spark, lambda d: True)

    class Raw:
        def read(self, table):
            return everything[table]

    before = content(job)
    rows = {r[0]: r[1:] for r in incremental.lake_status(job, Raw())}
    assert rows == {
        "customers": (2, D1, 1, 1, 1), "products": (1, D1, 1, 2, 1), "orders": (2, D1, 2, 2, 1),
        "order_items": (1, D1, 2, 2, 1), "payments": (2, D1, 1, 1, 0),
    }
    assert content(job) == before
    incremental.catch_up(job, everything)
    assert all(r[3:] == (0, 0, 0) for r in incremental.lake_status(job, Raw()))
    table = pipeline.read_processed(job, BASE_TABLES["payments"])
    for broken in (table.union(table.limit(1)), table.withColumn("payment_value", F.lit(-1.0)), table.withColumn("order_id", F.lit(None).cast("string"))):
        with pytest.raises(incremental.StoredTableError):
            incremental.check_stored(broken, BASE_TABLES["payments"])


def test_many_batch_dates_make_few_files(spark):
    # Made-up payments over 1,000 batch dates.
    job = start_job(spark, "many_dates")
    day = F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("id").cast("int"))
    rows = spark.range(1000).select(
        F.col("id").cast("string").alias("order_id"), F.lit("1").alias("payment_sequential"), F.lit("boleto").alias("payment_type"),
        F.lit("1").alias("payment_installments"), F.lit("5.00").alias("payment_value"), day.alias("ingestion_date"),
    )
    payments = BASE_TABLES["payments"]
    pipeline.build_processed_from(job, rows, payments)
    assert len(files(job.lake.state("payments"))) <= 12
    assert sorted(pipeline.read_processed(job, payments).collect()) == sorted(clean_table(rows, payments, job.run_date).collect())
