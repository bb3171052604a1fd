"""Streaming jobs over the event tables and raw order batches.

Each job reads its input as a file stream, runs until everything available
has been consumed (``availableNow``) and returns the final table. Run on a
schedule or with a continuous trigger, the same plans keep the tables current;
their checkpoints live in the run's lake, so a restart resumes where the last
committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.contracts import ORDERS, REFRESH_ORDER
from tierlake.plans import pipeline
from tierlake.plans.incremental import merge_batches
from tierlake.session import JobRun, start_job
from tierlake.sources.lake import path_exists
from tierlake.sources.raw import RawLayer
from tierlake.streaming import events as ev
from tierlake.streaming.runners import (
    EpochLog,
    read_file_stream,
    read_raw_batch_stream,
    run_daily_view,
    run_foreach_batch,
)


def _events_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def daily_view(job: JobRun, events_path: str, name: str, select, summarize=lambda events: events) -> DataFrame:
    """Daily results over the events that ``select`` keeps; see :func:`run_daily_view`."""
    stream = read_file_stream(job.spark, events_path)
    return run_daily_view(stream, select, summarize, job.lake.sink(name), job.lake.checkpoint(name))


def failure_alerts_stream(job: JobRun, events_path: str, which: ev.JobFilter = ev.LAKE_JOBS) -> DataFrame:
    """Alert each failed, timed-out or stopped run once."""
    return daily_view(job, events_path, "job_failure_alerts", lambda df: ev.job_failure_alerts(df, which)).drop("day")


def job_failure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert rows for job runs that ended FAILED, TIMEOUT or STOPPED."""
    job = start_job(spark, "job_failure_alerts")
    return failure_alerts_stream(job, _events_path(source_dir, "job_runs"))


def job_windows_stream(job: JobRun, events_path: str, name: str = "job_windows", which: ev.JobFilter = ev.LAKE_JOBS) -> DataFrame:
    """Five-minute job window sums over all final events that have arrived; no window reaches into another day."""
    windows = lambda events: ev.job_window_partials(events).withColumn("day", F.to_date("window_start"))
    return daily_view(job, events_path, name, lambda df: ev.final_job_events(df, which), windows).drop("day")


def job_incidents_stream(job: JobRun, events_path: str, which: ev.JobFilter = ev.LAKE_JOBS) -> DataFrame:
    """One row per outage of a job; an open one changes as events arrive, and late events can split or join some."""
    final = lambda df: ev.lake_job_events(df, which).where(F.col("state").isin(*ev.FINAL_STATES))
    return ev.job_incidents(daily_view(job, events_path, "job_incidents", final, ev.failure_stretches))


def job_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated failures of a job as one incident, until it succeeds again."""
    return job_incidents_stream(start_job(spark, "job_incidents"), _events_path(source_dir, "job_runs"))


def job_success_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful job runs per job per five-minute window."""
    job = start_job(spark, "job_success_counts")
    return ev.job_success_counts(job_windows_stream(job, _events_path(source_dir, "job_runs")))


def job_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed job runs per job per five-minute window."""
    job = start_job(spark, "job_failure_counts")
    return ev.job_failure_counts(job_windows_stream(job, _events_path(source_dir, "job_runs")))


def job_avg_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean execution time of finished runs per job per five-minute window."""
    job = start_job(spark, "job_avg_duration")
    return ev.job_avg_duration(job_windows_stream(job, _events_path(source_dir, "job_runs")))


def job_monitor_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successes, failures and mean duration per job per five-minute window."""
    job = start_job(spark, "job_monitor_dashboard")
    return ev.job_monitor_dashboard(job_windows_stream(job, _events_path(source_dir, "job_runs")))


def job_run_outcomes_stream(job: JobRun, events_path: str, which: ev.JobFilter = ev.LAKE_JOBS) -> DataFrame:
    """Per job run: start, final state, end and duration.

    Each day keeps what its events say of a run as minima and maxima; a run's days are merged on reading.
    """
    partials = lambda events: ev.run_partials(events, "day")
    return ev.job_run_outcomes(ev.merge_run_partials(daily_view(job, events_path, "job_run_outcomes", lambda df: ev.lake_job_events(df, which), partials)))


def job_run_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per job run with its final state and duration."""
    job = start_job(spark, "job_run_outcomes")
    return job_run_outcomes_stream(job, _events_path(source_dir, "job_runs"))


def arrivals_stream(job: JobRun, events_path: str) -> DataFrame:
    """Qualifying raw-file arrivals, each event once."""
    return daily_view(job, events_path, "raw_arrivals", ev.skip_empty_files).drop("day")


def skip_empty_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty file creations under a raw table folder, each event once."""
    job = start_job(spark, "skip_empty_files")
    return arrivals_stream(job, _events_path(source_dir, "object_events"))


def refresh_on_arrival_stream(job: JobRun, events_path: str, raw: RawLayer) -> list[tuple[str, int]]:
    """Rebuild the processed layer from all raw batches for every micro-batch with an arrival.

    A micro-batch without a new qualifying arrival rebuilds nothing; an event that an earlier
    micro-batch has handled is not new. The rebuild always reads every raw batch, never
    just the arriving file, so duplicates across batches are resolved.
    """
    spark = job.spark
    stream = ev.skip_empty_files(read_file_stream(spark, events_path))
    log = EpochLog(job.lake.sink("refresh_log"))

    def handle(batch: DataFrame, epoch: int) -> None:
        ids = batch.select("event_id").distinct()
        handled = log.read(spark, ids.schema, before=epoch)
        if not ids.join(handled, "event_id", "left_anti").isEmpty():
            for contract in REFRESH_ORDER:
                pipeline.build_processed(job, raw, contract)
        # Logged last: a batch that fails half way is new again when it is replayed.
        log.write(ids, epoch)

    run_foreach_batch(stream, handle, job.lake.checkpoint("refresh_on_arrival"))
    out = []
    for contract in REFRESH_ORDER:
        if path_exists(spark, job.lake.processed(contract.name)):
            out.append((contract.name, spark.table(job.table("processed", contract.name)).count()))
    return out


def refresh_on_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the processed layer whenever a qualifying raw file arrives."""
    job = start_job(spark, "refresh_on_arrival")
    rows = refresh_on_arrival_stream(job, _events_path(source_dir, "object_events"), RawLayer.open(spark, source_dir))
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


def orders_upsert_stream(job: JobRun, raw_orders_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep processed orders current by upserting each micro-batch of raw orders.

    Each micro-batch is validated, typed and deduplicated on its own, then
    merged into the month-partitioned table; only the months it touches are
    rewritten. The survivor rule makes the result independent of how rows
    are grouped into micro-batches and of their arrival order.
    """
    spark = job.spark

    def handle(batch: DataFrame, epoch: int) -> None:
        # A micro-batch may hold a part of a raw batch.
        merge_batches(job, batch, ORDERS, whole=False)

    stream = read_raw_batch_stream(spark, raw_orders_path, ORDERS, max_files_per_trigger=max_files_per_trigger)
    run_foreach_batch(stream, handle, job.lake.checkpoint("orders_upsert"))
    return pipeline.read_processed(job, ORDERS)


def stream_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders kept current by streaming raw order batches into it."""
    job = start_job(spark, "stream_orders_upsert")
    return orders_upsert_stream(job, f"{source_dir.rstrip('/')}/{ORDERS.source_name}.parquet")
