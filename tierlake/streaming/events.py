"""Job-state and storage events: filters, alerts and five-minute job charts.

Events arrive at least once and late. Repeated copies share their ``event_id``.
The transforms here work on batch and streaming DataFrames alike; the ``jobs``
module runs them as restartable streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAKE_JOBS_SOURCE = "lake.jobs"
JOB_STATE_CHANGE = "Job State Change"
STORAGE_SOURCE = "lake.storage"
OBJECT_CREATED = "Object Created"
RAW_BUCKET = "tl-raw-zone"

# States that end a job run, compared exactly (upper case).
FINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")
ALERT_STATES = ("FAILED", "TIMEOUT", "STOPPED")

# The raw tables whose folders may trigger a refresh.
RAW_TABLE_FOLDERS = ("customers", "orders", "order_items", "payments", "products")

WINDOW_SECONDS = 300


def raw_key_pattern(tables=RAW_TABLE_FOLDERS) -> str:
    """``TABLE/ingestion_date=YYYY-MM-DD/FILE`` with an exact, case-sensitive table name."""
    return r"^(" + "|".join(tables) + r")/ingestion_date=(\d{4}-\d{2}-\d{2})/([^/]+)$"


@dataclass(frozen=True)
class JobFilter:
    """Which events count: their source and type, and the jobs they are about (None: every job)."""

    source: str = LAKE_JOBS_SOURCE
    detail_type: str = JOB_STATE_CHANGE
    jobs: tuple[str, ...] | None = None


LAKE_JOBS = JobFilter()


def lake_job_events(events: DataFrame, which: JobFilter = LAKE_JOBS) -> DataFrame:
    """Job state changes, by default of all the lake's jobs, with the detail fields flattened."""
    chosen = events.where((F.col("source") == which.source) & (F.col("detail_type") == which.detail_type))
    if which.jobs is not None:
        chosen = chosen.where(F.col("detail.job_name").isin(*which.jobs))
    return chosen.select(
        "event_id",
        "event_time",
        F.col("detail.job_name").alias("job_name"),
        F.col("detail.job_run_id").alias("job_run_id"),
        F.col("detail.state").alias("state"),
        F.col("detail.message").alias("message"),
        F.col("detail.execution_seconds").alias("execution_seconds"),
    )


def final_job_events(events: DataFrame, which: JobFilter = LAKE_JOBS) -> DataFrame:
    """State changes that end a job run."""
    return lake_job_events(events, which).where(F.col("state").isin(*FINAL_STATES)).drop("message")


def job_failure_alerts(events: DataFrame, which: JobFilter = LAKE_JOBS) -> DataFrame:
    """Alert rows for runs that ended FAILED, TIMEOUT or STOPPED (exact case)."""
    return lake_job_events(events, which).where(F.col("state").isin(*ALERT_STATES)).select(
        "event_id", "event_time", "job_name", "job_run_id", "state", "message"
    )


def window_start(col: str = "event_time", seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``col``."""
    return F.window(F.col(col), f"{seconds} seconds").start


def job_window_partials(job_events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per five-minute window and job: counts and duration sums that add up.

    Only final events (SUCCEEDED, FAILED, TIMEOUT, STOPPED) are kept. The
    columns are sums, so partials of disjoint event sets (one per micro-batch)
    merge by adding them.
    """
    final = job_events.where(F.col("state").isin(*FINAL_STATES))
    return final.groupBy(
        F.window(F.col("event_time"), f"{seconds} seconds").alias("w"), F.col("job_name")
    ).agg(
        F.count(F.lit(1)).alias("final_events"),
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.sum("execution_seconds").alias("duration_sum"),
        F.count("execution_seconds").alias("duration_runs"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "job_name",
        "final_events",
        "succeeded",
        "failed",
        "duration_sum",
        "duration_runs",
    )


def job_success_counts(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("succeeded") > 0).select(
        "window_start", "window_end", "job_name", F.col("succeeded").cast("bigint").alias("succeeded")
    )


def job_failure_counts(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("failed") > 0).select(
        "window_start", "window_end", "job_name", F.col("failed").cast("bigint").alias("failed")
    )


def job_avg_duration(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("duration_runs") > 0).select(
        "window_start",
        "window_end",
        "job_name",
        F.col("duration_runs").cast("bigint").alias("runs"),
        (F.col("duration_sum") / F.col("duration_runs")).cast("double").alias("avg_execution_seconds"),
    )


def job_monitor_dashboard(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("final_events") > 0).select(
        "window_start",
        "job_name",
        F.col("succeeded").cast("bigint").alias("succeeded"),
        F.col("failed").cast("bigint").alias("failed"),
        F.when(F.col("duration_runs") > 0, F.col("duration_sum") / F.col("duration_runs"))
        .cast("double")
        .alias("avg_execution_seconds"),
    )


def failure_stretches(final_events: DataFrame) -> DataFrame:
    """Per job and day: stretches of failures, each up to the success that ends it.

    ``final_events`` has ``day`` and each event once. ``stretch`` counts the successes before. Stretches without a
    failure are left out, but for the first of a day, which tells when an earlier failure was over.
    """
    order = Window.partitionBy("job_name", "day").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    failed, done = F.col("state").isin(*ALERT_STATES), F.col("state") == "SUCCEEDED"
    first = F.struct("event_time", "event_id")
    last = F.struct("event_time", "event_id", "state", "message")
    return (
        final_events.where("job_name IS NOT NULL")
        .withColumn("stretch", F.count_if(done).over(order))
        .groupBy("job_name", "day", "stretch")
        .agg(
            F.count_if(failed).alias("failures"), F.min(F.when(failed, first)).alias("first"),
            F.max(F.when(failed, last)).alias("last"), F.min(F.when(done, F.col("event_time"))).alias("resolved_at"),
        )
        .where("failures > 0 OR stretch = 0")
    )


def job_incidents(stretches: DataFrame) -> DataFrame:
    """Failures of one job with no success between them as one incident, from the stretches of all days.

    Only the first and the last stretch of a day can go on in another day; the others are incidents as they are. So
    however often a job fails, few rows per day are put in order.
    """
    inner = F.col("resolved_at").isNotNull() & (F.col("stretch") > 0)
    order = Window.partitionBy("job_name").orderBy("day", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    edges = stretches.where(~inner).withColumn("incident", F.count_if(F.col("resolved_at").isNotNull()).over(order))
    joined = edges.groupBy("job_name", "incident").agg(
        F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("resolved_at").alias("resolved_at")
    )
    columns = ["job_name", "failures", "first", "last", "resolved_at"]
    incidents = stretches.where(inner).select(*columns).unionByName(joined.select(*columns)).where("failures > 0")
    return incidents.select(
        F.col("first.event_id").alias("first_event_id"), "job_name", F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("last_failure_at"), "failures", F.col("last.state").alias("last_state"),
        F.col("last.message").alias("last_message"), "resolved_at",
    )


def run_partials(job_events: DataFrame, *by: str) -> DataFrame:
    """Per job run: first event time and the latest final event, as mergeable maxima.

    ``min`` and ``max`` are idempotent, so a redelivered event changes nothing
    and partials from different micro-batches merge with the same functions.
    """
    final = F.when(
        F.col("state").isin(*FINAL_STATES),
        F.struct(
            F.col("event_time").alias("t"),
            F.col("event_id").alias("id"),
            F.col("state").alias("state"),
            F.col("execution_seconds").alias("secs"),
        ),
    )
    return (
        job_events.where(F.col("job_run_id").isNotNull())
        .groupBy("job_run_id", *by)
        .agg(
            F.min("job_name").alias("job_name"),
            F.min("event_time").alias("started_at"),
            F.max(final).alias("final_event"),
        )
    )


def merge_run_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("job_run_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("started_at").alias("started_at"),
        F.max("final_event").alias("final_event"),
    )


def job_run_outcomes(runs: DataFrame) -> DataFrame:
    return runs.select(
        "job_run_id",
        "job_name",
        "started_at",
        F.col("final_event.state").alias("final_state"),
        F.col("final_event.t").alias("ended_at"),
        F.col("final_event.secs").alias("execution_seconds"),
    )


def skip_empty_files(events: DataFrame, bucket: str = RAW_BUCKET, tables=RAW_TABLE_FOLDERS) -> DataFrame:
    """Non-empty file creations under a raw table folder: the arrivals that trigger a refresh."""
    pattern = raw_key_pattern(tables)
    key = F.col("detail.object.key")
    return events.where(
        (F.col("source") == STORAGE_SOURCE)
        & (F.col("detail_type") == OBJECT_CREATED)
        & (F.col("detail.bucket.name") == bucket)
        & (F.col("detail.object.size") > 0)
        & key.rlike(pattern)
    ).select(
        "event_id",
        "event_time",
        F.regexp_extract(key, pattern, 1).alias("table_name"),
        F.regexp_extract(key, pattern, 2).try_cast("date").alias("batch_date"),
        key.alias("object_key"),
        F.col("detail.object.size").alias("object_size"),
    )
