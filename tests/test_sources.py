"""CSV batches: header handling, short files, swapped columns, landing and retention."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierlake.contracts import ORDERS, PAYMENTS
from tierlake.operators.cleaning import LayoutError, typed_scan
from tierlake.operators.retention import apply_retention
from tierlake.sources.raw import BatchExistsError, append_raw_batch, csv_scan, csv_scan_typed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"


def test_empty_and_header_only_files_add_no_rows(spark, tmp_path):
    root = str(tmp_path / "payments")
    write(f"{root}/ingestion_date=2024-01-01/a.csv", HEADER + "o1,1,boleto,1,10.00\n")
    write(f"{root}/ingestion_date=2024-01-02/b.csv", HEADER)
    write(f"{root}/ingestion_date=2024-01-03/c.csv", "")
    rows = csv_scan(spark, root, PAYMENTS).collect()
    assert len(rows) == 1 and rows[0]["ingestion_date"] == dt.date(2024, 1, 1)


def test_short_rows_fill_with_null_and_values_stay_text(spark, tmp_path):
    root = str(tmp_path / "payments")
    write(f"{root}/ingestion_date=2024-01-01/a.csv", HEADER + "o1,01,voucher\n" + "o2,1,boleto,1, 49.90 \n")
    rows = {r["order_id"]: r for r in csv_scan(spark, root, PAYMENTS).collect()}
    assert rows["o1"]["payment_sequential"] == "01" and rows["o1"]["payment_value"] is None
    typed = {r["order_id"]: r for r in csv_scan_typed(spark, root, PAYMENTS).collect()}
    assert typed["o1"]["payment_sequential"] == 1 and typed["o2"]["payment_value"] == 49.9


def test_swapped_header_fails(spark, tmp_path):
    root = str(tmp_path / "payments")
    swapped = "payment_sequential,order_id,payment_type,payment_installments,payment_value\n"
    write(f"{root}/ingestion_date=2024-01-01/a.csv", swapped + "1,o1,boleto,1,10.00\n")
    with pytest.raises(Exception):
        csv_scan(spark, root, PAYMENTS).collect()


def test_typed_scan_checks_declared_layout(spark):
    df = spark.createDataFrame([("o1", "1", "x", "1", "1.0", dt.date(2024, 1, 1))],
                               "payment_sequential string, order_id string, payment_type string, "
                               "payment_installments string, payment_value string, ingestion_date date")
    with pytest.raises(LayoutError):
        typed_scan(df, PAYMENTS, ordered=True)
    with pytest.raises(LayoutError):
        typed_scan(df.drop("payment_type"), PAYMENTS, ordered=False)


def test_append_batch_keeps_earlier_batches_and_refuses_a_second_copy(spark, tmp_path):
    root = str(tmp_path / "orders")
    cols = ORDERS.column_names
    first = spark.createDataFrame([tuple(["o1", "c1", " shipped"] + [None] * 5)], ", ".join(f"{c} string" for c in cols))
    second = spark.createDataFrame([tuple(["o2", "c2", "delivered"] + ["2024-01-02 10:00:00"] * 5)],
                                   ", ".join(f"{c} string" for c in cols))
    append_raw_batch(spark, first, root, "2024-01-01")
    append_raw_batch(spark, second, root, "2024-01-02")
    with pytest.raises(BatchExistsError):
        append_raw_batch(spark, second, root, "2024-01-02")
    rows = {r["order_id"]: r for r in csv_scan(spark, root, ORDERS).collect()}
    assert set(rows) == {"o1", "o2"}
    assert rows["o1"]["order_purchase_timestamp"] is None
    assert rows["o2"]["ingestion_date"] == dt.date(2024, 1, 2)


def test_retention_keeps_rows_strictly_after_the_cutoff(spark):
    dates = [dt.date(2024, 12, 16), dt.date(2024, 12, 17), dt.date(2025, 1, 15), dt.date(2025, 2, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "ingestion_date date")
    kept = [r[0] for r in apply_retention(df, "ingestion_date", 30, dt.date(2025, 1, 15)).orderBy("ingestion_date").collect()]
    assert kept == dates[1:]
    assert apply_retention(df, "ingestion_date", 30, "2025-01-15").where(F.col("ingestion_date") < "2024-12-17").count() == 0


def test_landed_text_comes_back_unchanged(spark, tmp_path):
    from tierlake.sources.raw import append_raw_batch, csv_scan

    # Made-up order values with outer spaces, quotes and commas.
    values = [" shipped ", 'say "yes", then', "a,b", 'ends with "']
    rows = [(f"o{i}", "c1", v, *[None] * 5) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDERS.column_names))
    append_raw_batch(spark, df, str(tmp_path / "orders"), "2024-01-01")
    got = csv_scan(spark, str(tmp_path / "orders"), ORDERS).orderBy("order_id").collect()
    assert [r["order_status"] for r in got] == values
