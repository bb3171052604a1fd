"""Retention as a filter on a date column.

Each layer keeps data younger than its limit (raw 30, processed 90, curated
365 days). Filtering on the batch-date partition column lets Spark prune
whole batch folders instead of reading and discarding rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.contracts import LAYER_RETENTION_DAYS


def retention_cutoff(as_of, days: int) -> dt.date:
    """The oldest date still kept: strictly after ``as_of - days``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=days) + dt.timedelta(days=1)


def apply_retention(df: DataFrame, date_col: str, days: int, as_of) -> DataFrame:
    """Keep rows whose ``date_col`` is strictly after ``as_of - days``.

    The bound is a literal so the filter reaches the scan as a partition or
    pushed-down filter. Rows dated after ``as_of`` are kept.
    """
    return df.where(F.col(date_col) >= F.lit(retention_cutoff(as_of, days)))


def layer_retention(df: DataFrame, layer: str, as_of, date_col: str = "ingestion_date") -> DataFrame:
    return apply_retention(df, date_col, LAYER_RETENTION_DAYS[layer], as_of)
