"""Deterministic dedup: keep one whole row per key.

The survivor is the first row under an explicit total order, so the result
never depends on partitioning or input order. Spark plans
``row_number() == 1`` with a partial ``WindowGroupLimit`` before the shuffle,
so every task forwards at most one row per key and a hot key cannot pile up
in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.contracts import TableContract

BATCH_COLUMN = "ingestion_date"


def survivor_order(contract: TableContract, batch_col: str = BATCH_COLUMN) -> list[Column]:
    """Newest batch first, then every non-key column ascending, NULLs last."""
    order = [F.col(batch_col).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in contract.column_names if c not in contract.key]
    return order


def dedup_by_key(df: DataFrame, keys, order_by: list[Column] | None = None) -> DataFrame:
    """One row per key; NULL key parts compare equal.

    Without ``order_by`` the rows are ordered by all columns, which still makes
    the survivor deterministic.
    """
    keys = list(keys)
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return (
        df.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def dedup_by_composite_key(df: DataFrame, keys, order_by: list[Column] | None = None) -> DataFrame:
    """Alias of :func:`dedup_by_key` for keys with more than one column."""
    return dedup_by_key(df, keys, order_by)
