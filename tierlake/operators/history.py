"""Versions of rows that later batches re-send, with the dates between which each held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.contracts import TableContract
from tierlake.operators.cleaning import valid_typed_rows
from tierlake.operators.dedup import BATCH_COLUMN, dedup_by_key, survivor_order


def row_history(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Every version of each key's row: ``valid_from`` up to, but not on, ``valid_to`` (NULL: still valid).

    A batch replaces what earlier ones say of a key, so a key's row changes only on dates of its own batches,
    to the survivor among that date's rows. Consecutive equal rows are one version; a return to earlier
    values is a new one. A key that is repeated in one batch is cut down before the shuffle, which
    leaves no more rows per key than there are batch dates.
    """
    columns, key = contract.column_names, list(contract.key)
    daily = dedup_by_key(valid_typed_rows(raw, contract), [*key, BATCH_COLUMN], survivor_order(contract))
    order = Window.partitionBy(*key).orderBy(BATCH_COLUMN)
    values = F.struct(*columns)
    started = daily.withColumn("same", values.eqNullSafe(F.lag(values).over(order))).where(~F.col("same"))
    return started.select(*columns, F.col(BATCH_COLUMN).alias("valid_from"), F.lead(BATCH_COLUMN).over(order).alias("valid_to"))


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows that held on ``day``."""
    day = F.lit(day)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")
