"""Streams: equal to batch, restart-safe, independent of micro-batch boundaries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tierlake.contracts import ORDERS
from tierlake.operators.cleaning import clean_table
from tierlake.session import start_job
from tierlake.streaming import events as ev
from tierlake.streaming import jobs as streams
from tierlake.streaming.runners import read_file_stream, run_to_parquet

from compare import data_dir

EVENT_DDL = (
    "event_id bigint, event_time timestamp, source string, detail_type string, "
    "detail struct<job_name:string, job_run_id:string, state:string, message:string, execution_seconds:bigint>"
)


def job_event(i, minute, state, run="r1", secs=None, source="lake.jobs", kind="Job State Change"):
    # Made-up job events for the tests.
    t = dt.datetime(2025, 1, 1, 10, 0) + dt.timedelta(minutes=minute)
    return (i, t, source, kind, ("clean-orders", run, state, f"trace {i}" if state == "FAILED" else None, secs))


def write_events(spark, folder, name, rows):
    """Drop one new Parquet file with ``rows`` into the flat event folder."""
    staging = f"{folder}-staging-{name}"
    spark.createDataFrame(rows, EVENT_DDL).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_alerts_restart_sends_nothing_twice(spark, tmp_path):
    folder = str(tmp_path / "events")
    write_events(spark, folder, "a", [job_event(1, 0, "FAILED", secs=5), job_event(1, 0, "FAILED", secs=5),
                                      job_event(2, 1, "failed", secs=5), job_event(3, 2, "SUCCEEDED", secs=9)])
    job = start_job(spark, "test_alerts")
    first = streams.failure_alerts_stream(job, folder)
    assert [r["event_id"] for r in first.collect()] == [1]
    write_events(spark, folder, "b", [job_event(4, 3, "TIMEOUT", run="r2", secs=600), job_event(1, 0, "FAILED", secs=5)])
    again = streams.failure_alerts_stream(job, folder)
    assert sorted(r["event_id"] for r in again.collect()) == [1, 4]


def test_window_counts_merge_across_micro_batches(spark, tmp_path):
    folder = str(tmp_path / "events")
    write_events(spark, folder, "a", [job_event(1, 0, "SUCCEEDED", secs=10), job_event(2, 4, "FAILED", secs=20)])
    write_events(spark, folder, "b", [job_event(3, 1, "SUCCEEDED", run="r2", secs=30), job_event(2, 4, "FAILED", secs=20),
                                      job_event(4, 7, "STOPPED", run="r3", secs=None)])
    job = start_job(spark, "test_windows")
    windows = streams.job_windows_stream(job, folder)
    dash = {r["window_start"]: r for r in ev.job_monitor_dashboard(windows).collect()}
    first = dash[dt.datetime(2025, 1, 1, 10, 0)]
    assert (first["succeeded"], first["failed"], first["avg_execution_seconds"]) == (2, 1, 20.0)
    second = dash[dt.datetime(2025, 1, 1, 10, 5)]
    assert (second["succeeded"], second["failed"], second["avg_execution_seconds"]) == (0, 0, None)


def test_run_outcomes_take_the_latest_final_event(spark, tmp_path):
    folder = str(tmp_path / "events")
    write_events(spark, folder, "a", [job_event(1, 0, "STARTING"), job_event(2, 1, "RUNNING"),
                                      job_event(5, 0, "RUNNING", run="r9")])
    write_events(spark, folder, "b", [job_event(3, 9, "FAILED", secs=500), job_event(4, 9, "STOPPED", secs=501)])
    job = start_job(spark, "test_runs")
    runs = {r["job_run_id"]: r for r in streams.job_run_outcomes_stream(job, folder).collect()}
    assert runs["r1"]["final_state"] == "STOPPED" and runs["r1"]["execution_seconds"] == 501
    assert runs["r1"]["started_at"] == dt.datetime(2025, 1, 1, 10, 0)
    assert runs["r9"]["final_state"] is None


def test_orders_upsert_is_independent_of_batching_and_order(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "orders_raw.parquet"))
    expected = sorted(repr(tuple(r)) for r in clean_table(raw, ORDERS).collect())
    folder = str(tmp_path / "raw_orders")
    # Newest batches first: a late older batch must not replace newer rows.
    dates = [r[0] for r in raw.select("ingestion_date").distinct().orderBy(F.desc("ingestion_date")).collect()]
    groups = [dates[i::4] for i in range(4)]
    for n, group in enumerate(groups):
        raw.where(F.col("ingestion_date").isin(group)).coalesce(1).write.parquet(os.path.join(folder, f"part={n}"))
    job = start_job(spark, "test_upsert")
    stream_dirs = [os.path.join(folder, f"part={n}") for n in range(4)]
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for n, d in enumerate(stream_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(flat, f"{n:02d}-{name}"))
    got = streams.orders_upsert_stream(job, flat, max_files_per_trigger=1)
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected
    again = streams.orders_upsert_stream(job, flat, max_files_per_trigger=1)
    assert sorted(repr(tuple(r)) for r in again.collect()) == expected


def test_arrivals_keep_raw_table_folders_only(spark, tmp_path):
    ddl = ("event_id bigint, event_time timestamp, source string, detail_type string, "
           "detail struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>")
    t = dt.datetime(2025, 1, 1)
    # Made-up storage notifications for the test.
    rows = [
        (1, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("orders/ingestion_date=2025-01-01/batch-1.csv", 10))),
        (1, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("orders/ingestion_date=2025-01-01/batch-1.csv", 10))),
        (2, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("orders/ingestion_date=2025-01-01/empty.csv", 0))),
        (3, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("Orders/ingestion_date=2025-01-01/b.csv", 5))),
        (4, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("scripts/clean_orders.py", 5))),
        (5, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("payments/ingestion_date=2025-01-02/x/y.csv", 5))),
        (6, t, "lake.storage", "Object Created", (("tl-raw-zone",), ("payments/ingestion_date=2025-01-02/p.csv", None))),
        (7, t, "lake.storage", "Object Deleted", (("tl-raw-zone",), ("payments/ingestion_date=2025-01-02/p.csv", 5))),
        (8, t, "lake.storage", "Object Created", (("tl-scripts",), ("payments/ingestion_date=2025-01-02/p.csv", 5))),
    ]
    folder = str(tmp_path / "objects")
    spark.createDataFrame(rows, ddl).write.parquet(folder)
    job = start_job(spark, "test_arrivals")
    got = streams.arrivals_stream(job, folder).collect()
    assert [(r["event_id"], r["table_name"], r["batch_date"]) for r in got] == [(1, "orders", dt.date(2025, 1, 1))]


def test_file_stream_reads_a_single_file(spark, tmp_path):
    path = os.path.join(data_dir("sf0.001"), "job_runs.parquet")
    stream = read_file_stream(spark, path)
    sink = str(tmp_path / "sink")
    run_to_parquet(stream.select("event_id"), sink, str(tmp_path / "ck"))
    assert spark.read.parquet(sink).count() == spark.read.parquet(path).count()


def test_orders_upsert_streams_landed_csv_batches(spark, tmp_path):
    from golden import RAW_CSV

    root = str(tmp_path / "landing" / "orders")
    header, *lines = RAW_CSV["orders"].strip().split("\n")
    # Two landed batches: the second re-sends o4 as delivered with a later time.
    batches = {"2024-01-01": lines, "2024-01-02": ["o4,c3,delivered,2018-02-06 09:00:00,,,,"]}
    for day, rows in batches.items():
        folder = os.path.join(root, f"ingestion_date={day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "batch.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *rows]) + "\n")
    job = start_job(spark, "test_upsert_csv")
    got = {r["order_id"]: r for r in streams.orders_upsert_stream(job, root, max_files_per_trigger=1).collect()}
    assert set(got) == {"o1", "o2", "o3", "o4", "o5"}
    assert got["o4"]["order_status"] == "delivered"
    assert got["o4"]["ingestion_date"] == dt.date(2024, 1, 2)
    assert (got["o2"]["order_year"], got["o2"]["order_month"]) == (2018, 2)


def test_late_events_and_old_files_still_count(spark, tmp_path):
    folder = str(tmp_path / "events")
    week = 7 * 24 * 60
    write_events(spark, folder, "a", [job_event(1, 2 * week, "FAILED", secs=5)])
    job = start_job(spark, "test_late")
    assert streams.failure_alerts_stream(job, folder).count() == 1
    write_events(spark, folder, "b", [job_event(2, 0, "FAILED", run="r2", secs=7)])
    for name in os.listdir(folder):
        if name.startswith("b-"):
            os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
    assert sorted(r["event_id"] for r in streams.failure_alerts_stream(job, folder).collect()) == [1, 2]
    assert sum(r["failed"] for r in streams.job_windows_stream(job, folder).collect()) == 2


def test_incidents_follow_late_events(spark, tmp_path):
    # Made-up job events: (event id, time, job, state); some arrive after later ones.
    def add(n, rows):
        ddl = "event_id bigint, event_time timestamp, source string, detail_type string, detail struct<job_name:string,job_run_id:string,state:string,message:string,execution_seconds:bigint>"
        rows = [(i, dt.datetime.fromisoformat(f"2025-01-{t}"), "lake.jobs", "Job State Change", (job, f"r{i}", state, f"m{i}", 1)) for i, t, job, state in rows]
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{tmp_path}/events/part{n}")

    def incidents(which=ev.LAKE_JOBS, job=None):
        rows = streams.job_incidents_stream(job or run, f"{tmp_path}/events/*", which).collect()
        return sorted((r.job_name, r.first_event_id, r.failures, r.last_message, r.resolved_at and r.resolved_at.isoformat()[8:13]) for r in rows)

    run = start_job(spark, "incidents")
    add(1, [(1, "01 10:00", "a", "FAILED"), (2, "01 11:00", "a", "TIMEOUT"), (3, "03 09:00", "a", "FAILED"), (4, "04 09:00", "a", "SUCCEEDED"),
            (5, "01 10:00", "b", "STOPPED"), (6, "01 10:30", "b", "failed"), (7, "02 08:00", None, "FAILED")])
    assert incidents() == [("a", 1, 3, "m3", "04T09"), ("b", 5, 1, "m5", None)]
    # A late success splits the first outage; copies and other states change nothing.
    add(2, [(8, "02 12:00", "a", "SUCCEEDED"), (3, "03 09:00", "a", "FAILED"), (9, "02 13:00", "a", "RUNNING"), (10, "05 10:00", "b", "FAILED")])
    assert incidents() == [("a", 1, 2, "m2", "02T12"), ("a", 3, 1, "m3", "04T09"), ("b", 5, 2, "m10", None)]
    assert incidents() == [("a", 1, 2, "m2", "02T12"), ("a", 3, 1, "m3", "04T09"), ("b", 5, 2, "m10", None)]
    # Several outages within one day, the last one open.
    add(3, [(11, "01 09:00", "a", "SUCCEEDED"), (12, "01 10:30", "a", "SUCCEEDED"), (13, "06 10:00", "b", "SUCCEEDED")])
    assert incidents() == [("a", 1, 1, "m1", "01T10"), ("a", 2, 1, "m2", "02T12"), ("a", 3, 1, "m3", "04T09"), ("b", 5, 2, "m10", "06T10")]
    assert incidents(ev.JobFilter(jobs=("b",)), start_job(spark, "incidents_b")) == [("b", 5, 2, "m10", "06T10")]
