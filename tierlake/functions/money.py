"""Reproducible sums and means of money columns.

A plain DOUBLE sum depends on the order in which partitions are combined, so
the same data can give totals that differ in the last bits between runs or
partition counts. Money is therefore summed as an exact decimal (to the
micro-unit) and converted to DOUBLE once at the end. Values that such a decimal
cannot hold (NaN, infinities, magnitudes of 1e18 and more) and what lies below a
micro-unit are summed as doubles on the side, so a NaN still turns the total into NaN as a DOUBLE sum
would.

The sum is split into partial columns that add up associatively. A per-order
partial can be rolled up per customer or per month and gives exactly the same
total as summing the raw rows, which lets the curated jobs aggregate before
they join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.columns import as_column

EXACT_TYPE = "decimal(38,6)"
_EXACT_LIMIT = 1e18


def _is_exact(c: Column) -> Column:
    return (~F.isnan(c)) & (F.abs(c) < F.lit(_EXACT_LIMIT))


def _rest(c: Column) -> Column:
    """What the exact part of a value leaves over; 0 for amounts of up to six decimals."""
    return F.when(c.isNull(), 0.0).when(_is_exact(c), c - c.cast(EXACT_TYPE).cast("double")).otherwise(c)


def partial_columns(col, prefix: str) -> list[Column]:
    """Aggregate expressions of one partial sum: exact part, inexact part and count."""
    c = as_column(col)
    exact = F.sum(F.when(_is_exact(c), c.cast(EXACT_TYPE))).alias(f"{prefix}_exact")
    inexact = F.sum(_rest(c)).alias(f"{prefix}_inexact")
    count = F.count(c).alias(f"{prefix}_n")
    return [exact, inexact, count]


def merge_partial_columns(prefix: str) -> list[Column]:
    """Aggregate expressions that combine partials made by ``partial_columns``."""
    return [
        F.sum(f"{prefix}_exact").alias(f"{prefix}_exact"),
        F.sum(f"{prefix}_inexact").alias(f"{prefix}_inexact"),
        F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
    ]


def total_of(prefix: str) -> Column:
    """DOUBLE total from partial columns; NULL when no value was summed."""
    exact = F.coalesce(F.col(f"{prefix}_exact").cast("double"), F.lit(0.0))
    inexact = F.coalesce(F.col(f"{prefix}_inexact"), F.lit(0.0))
    return F.when(F.coalesce(F.col(f"{prefix}_n"), F.lit(0)) > 0, exact + inexact)


def mean_of(prefix: str) -> Column:
    """Mean of the summed values; NULL when there were none."""
    n = F.col(f"{prefix}_n")
    return F.when(F.coalesce(n, F.lit(0)) > 0, total_of(prefix) / n.cast("double"))


def money_sum(col) -> Column:
    """One-step reproducible sum for use inside a single ``agg``."""
    c = as_column(col)
    exact = F.sum(F.when(_is_exact(c), c.cast(EXACT_TYPE)))
    inexact = F.sum(_rest(c))
    n = F.count(c)
    return F.when(n > 0, F.coalesce(exact.cast("double"), F.lit(0.0)) + inexact)


def money_avg(col) -> Column:
    """One-step reproducible mean: the reproducible sum over the non-NULL count."""
    c = as_column(col)
    n = F.count(c)
    return F.when(n > 0, money_sum(c) / n.cast("double"))
