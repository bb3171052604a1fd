"""Session settings and the location of a job run's lake.

Jobs read their parameters from the Spark session so a scheduler can set them
per run with ``--conf``:

``spark.tierlake.lakeRoot``
    Root folder of the lake. When set, jobs write there and register their
    tables in the plain layer databases (``raw``, ``processed``...). When
    unset, every job run gets a fresh folder under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``) and its own prefixed
    databases, so runs never overwrite each other.
``spark.tierlake.runDate``
    Date stamped on processed tables and reports (default 2026-04-01).
``spark.tierlake.asOfDate``
    Date retention counts back from (default 2025-01-15).
``spark.tierlake.batchCutoff``
    Incremental jobs merge the latest batch on or before this date
    (default 2024-06-30).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierlake.sources.lake import Lake

CONF_PREFIX = "spark.tierlake."

# Parameters of the lake's reference run: the date stamped on processed
# tables, the retention reference date and the incremental batch cutoff.
DEFAULT_RUN_DATE = dt.date(2026, 4, 1)
DEFAULT_AS_OF_DATE = dt.date(2025, 1, 15)
DEFAULT_BATCH_CUTOFF = dt.date(2024, 6, 30)


def _conf(spark: SparkSession, key: str, default=None):
    try:
        value = spark.conf.get(CONF_PREFIX + key, None)
    except Exception:
        value = None
    return default if value in (None, "") else value


def _date(spark: SparkSession, key: str, default: dt.date) -> dt.date:
    value = _conf(spark, key)
    return default if value is None else dt.date.fromisoformat(value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) or spark.tierlake.lakeRoot"
        )
    return value.rstrip("/")


@dataclass(frozen=True)
class JobRun:
    """Where one job run writes and which databases it registers tables in."""

    spark: SparkSession
    lake: Lake
    db_prefix: str
    run_date: dt.date
    as_of: dt.date
    batch_cutoff: dt.date

    def database(self, layer: str) -> str:
        return f"{self.db_prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"


def start_job(spark: SparkSession, job_name: str) -> JobRun:
    """Prepare the session for a job and resolve its lake.

    The session time zone is set to UTC: every timestamp in the lake is UTC,
    and date parts such as the purchase month must not shift with the client.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = _conf(spark, "lakeRoot")
    if root:
        lake = Lake(root)
        prefix = ""
    else:
        run_id = uuid.uuid4().hex[:12]
        lake = Lake(f"{checkpoint_root(spark)}/tierlake-runs/{job_name}-{run_id}")
        prefix = f"tl_{run_id}_"
    return JobRun(
        spark=spark,
        lake=lake,
        db_prefix=prefix,
        run_date=_date(spark, "runDate", DEFAULT_RUN_DATE),
        as_of=_date(spark, "asOfDate", DEFAULT_AS_OF_DATE),
        batch_cutoff=_date(spark, "batchCutoff", DEFAULT_BATCH_CUTOFF),
    )
