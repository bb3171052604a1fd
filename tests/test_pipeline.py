"""Refresh plans, catalog registration, partition recovery and report tables."""

from __future__ import annotations

import os

import pytest

from tierlake.contracts import ORDERS
from tierlake.plans import jobs, pipeline
from tierlake.session import start_job
from tierlake.sources.catalog import create_report_table, recover_partitions
from tierlake.sources.raw import RawLayer

from golden import write_raw_layer


@pytest.fixture()
def raw(spark, tmp_path):
    return RawLayer.csv(spark, write_raw_layer(str(tmp_path / "raw")))


def test_refresh_lake_twice_gives_one_copy(spark, raw):
    job = start_job(spark, "test_refresh")
    first = pipeline.refresh_lake(job, raw)
    second = pipeline.refresh_lake(job, raw)
    assert first == second
    assert [(layer, t, step) for layer, t, step, _ in first] == [
        ("processed", "customers", 1), ("processed", "products", 2), ("processed", "orders", 3),
        ("processed", "order_items", 4), ("processed", "payments", 5),
        ("curated", "customer_orders_summary", 6), ("curated", "order_details_enriched", 7), ("curated", "sales_metrics", 8),
    ]
    assert {t: n for _, t, _, n in second}["order_details_enriched"] == 6
    keys = spark.table(job.table("processed", "orders")).groupBy("order_id").count().where("count > 1").count()
    assert keys == 0


class FlakyRaw:
    """A raw layer whose reads of one table fail a given number of times."""

    def __init__(self, raw, table, failures):
        self.raw, self.table, self.failures = raw, table, failures
        self.calls = 0

    def read(self, table):
        if table == self.table:
            self.calls += 1
            if self.calls <= self.failures:
                raise OSError(f"{table} is unavailable")
        return self.raw.read(table)


def test_refresh_stops_at_first_failing_step(spark, raw):
    job = start_job(spark, "test_refresh_fail")
    flaky = FlakyRaw(raw, "orders", failures=10)
    waits = []
    with pytest.raises(pipeline.StepFailed) as err:
        pipeline.refresh_lake(job, flaky, sleep=waits.append)
    assert err.value.step == 3 and err.value.table == "orders"
    assert flaky.calls == 2, "a failed step is retried once"
    assert spark.catalog.tableExists(job.table("processed", "products"))
    assert not spark.catalog.tableExists(job.table("processed", "order_items"))


def test_customers_step_retries_twice_after_30_seconds(spark, raw):
    job = start_job(spark, "test_refresh_retry")
    flaky = FlakyRaw(raw, "customers", failures=2)
    waits = []
    rows = pipeline.refresh_lake(job, flaky, include_curated=False, sleep=waits.append)
    assert flaky.calls == 3 and waits[0] == 30.0
    assert rows[0][:2] == ("processed", "customers")


def test_partitioned_table_reads_empty_until_recovered(spark, raw):
    job = start_job(spark, "test_recover")
    pipeline.build_processed(job, raw, ORDERS, register=False)
    pipeline.ensure_databases(job, ("processed",))
    name = pipeline.register_processed(job, ORDERS, recover=False)
    assert spark.table(name).count() == 0
    recover_partitions(spark, name)
    recover_partitions(spark, name)
    assert spark.table(name).count() == 5
    assert spark.table(name).where("order_year IS NULL").count() == 1


def test_layer_database_carries_classification(spark, raw):
    job = start_job(spark, "test_db")
    pipeline.ensure_databases(job, ("curated",))
    props = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {job.database('curated')}").collect()}
    assert "Public" in props["Properties"]


def test_summary_table_hides_city_in_catalog(spark, raw):
    job = start_job(spark, "test_curated")
    for c in pipeline.REFRESH_ORDER:
        pipeline.build_processed(job, raw, c)
    pipeline.refresh_curated(job)
    assert "customer_city" not in spark.table(job.table("curated", "customer_orders_summary")).columns
    assert "customer_city" in pipeline.read_curated(job, "customer_orders_summary").columns


def test_report_table_creation_refuses_existing(spark, raw):
    job = start_job(spark, "test_reports")
    pipeline.ensure_databases(job, ("reporting",))
    df = spark.createDataFrame([(1,)], "n int")
    create_report_table(spark, df, job.database("reporting"), "r", job.lake.reporting("r"))
    with pytest.raises(FileExistsError):
        create_report_table(spark, df, job.database("reporting"), "r", job.lake.reporting("r"))
    files = spark.read.parquet(job.lake.reporting("r")).inputFiles()
    assert all(f.endswith(".snappy.parquet") for f in files)


def test_refresh_reports_twice_leaves_one_copy(spark, raw):
    job = start_job(spark, "test_refresh_reports")
    for c in pipeline.REFRESH_ORDER:
        pipeline.build_processed(job, raw, c)
    assert pipeline.refresh_reports(job) == pipeline.refresh_reports(job)
    assert dict(pipeline.refresh_reports(job)) == {"customer_data_quality": 1, "data_freshness": 1, "orders_volume": 3}


def test_raw_csv_tables_register_with_their_batches(spark, raw):
    from tierlake.plans.jobs import register_raw_table

    job = start_job(spark, "test_raw_register")
    pipeline.ensure_databases(job, ("raw",))
    name = register_raw_table(job, raw, ORDERS)
    df = spark.table(name)
    assert df.count() == 7
    assert df.where("ingestion_date = DATE'2026-03-31'").count() == 7
    assert df.columns[-1] == "ingestion_date"


def test_empty_results_read_back_as_empty_tables(spark, tmp_path):
    from tierlake.plans import jobs
    from tierlake.streaming import jobs as streams

    from golden import RAW_CSV

    root = str(tmp_path / "landing")
    write_raw_layer(root)
    # Every payment of this made-up layer is negative, so nothing is paid.
    pay = os.path.join(root, "payments", "ingestion_date=2026-03-31", "batch-00001.csv")
    header = RAW_CSV["payments"].split("\n")[0]
    with open(pay, "w", encoding="utf-8") as fh:
        fh.write(header + "\no1,1,boleto,1,-3.00\n")
    metrics = jobs.sales_metrics(spark, root)
    assert metrics.count() == 0
    assert metrics.columns == ["order_year", "order_month", "total_revenue", "total_orders", "avg_order_value"]
    events = str(tmp_path / "events")
    ddl = ("event_id bigint, event_time timestamp, source string, detail_type string, "
           "detail struct<job_name:string, job_run_id:string, state:string, message:string, execution_seconds:bigint>")
    import datetime as dt

    spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "lake.jobs", "Job State Change",
                            ("clean-orders", "r1", "SUCCEEDED", None, 5))], ddl).write.parquet(events)
    job = start_job(spark, "test_empty_alerts")
    assert streams.failure_alerts_stream(job, events).count() == 0


def test_command_line_runs_a_job(spark, tmp_path):
    from tierlake.__main__ import job_names, main

    assert {"refresh_lake", "sales_metrics", "job_failure_alerts"} <= set(job_names())
    root = write_raw_layer(str(tmp_path / "landing"))
    out = str(tmp_path / "out")
    assert main(["sales_metrics", root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_reading_jobs_leave_an_existing_lake_as_it_is(spark, tmp_path):
    source = write_raw_layer(str(tmp_path / "raw"))
    grant = [("role/lake-analyst", "curated", "*", None, ["SELECT"])]
    ddl = "principal string, database_name string, table_name string, column_names array<string>, permissions array<string>"
    spark.createDataFrame(grant, ddl).write.parquet(f"{source}/lake_grants.parquet")
    spark.conf.set("spark.tierlake.lakeRoot", str(tmp_path / "lake"))
    try:
        jobs.refresh_lake(spark, source)

        def files():
            tables = [p for layer in ("processed", "curated", "state") for p in (tmp_path / "lake" / layer).rglob("*.parquet")]
            return {str(p): p.stat().st_mtime_ns for p in tables}

        before = files()
        for job in (
            jobs.preview_table, jobs.partition_pruned_orders, jobs.processed_retention_orders, jobs.orphan_references,
            jobs.orders_volume_report, jobs.customer_data_quality_report, jobs.data_freshness_report, jobs.refresh_report_tables,
            jobs.analyst_summary_view, jobs.analyst_sales_metrics_view, jobs.governed_sql_query,
        ):
            job(spark, source).collect()
        assert before and files() == before
    finally:
        spark.conf.unset("spark.tierlake.lakeRoot")
