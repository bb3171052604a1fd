"""Grouped aggregates used by the curated tables, as standalone operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import money


def count_distinct_by(df: DataFrame, keys, col: str, alias: str | None = None) -> DataFrame:
    """Exact distinct values of ``col`` per group, unaffected by join fan-out."""
    return df.groupBy(*keys).agg(F.count_distinct(col).cast("bigint").alias(alias or f"distinct_{col}"))


def sum_by(df: DataFrame, keys, col: str, alias: str | None = None) -> DataFrame:
    """Reproducible sum of ``col`` per group; a group with only NULLs gives NULL."""
    return df.groupBy(*keys).agg(money.money_sum(col).alias(alias or f"sum_{col}"))


def avg_by(df: DataFrame, keys, col: str, alias: str | None = None) -> DataFrame:
    """Mean of the non-NULL values of ``col`` per group; NULL when there are none."""
    return df.groupBy(*keys).agg(money.money_avg(col).alias(alias or f"avg_{col}"))
