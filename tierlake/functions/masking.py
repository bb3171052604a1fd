"""Masks for sensitive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.contracts import Mask
from tierlake.functions.columns import as_column


def mask_constant(df: DataFrame, column: str, token: str = "REDACTED") -> DataFrame:
    """Show ``token`` on every row, NULLs included; adds the column if absent."""
    return df.withColumn(column, F.lit(token).cast("string"))


def prefix_of(col, keep: int = 2) -> Column:
    """First ``keep`` characters of the text, unpadded; NULL stays NULL."""
    return F.substring(as_column(col), 1, keep)


def mask_prefix(df: DataFrame, column: str, keep: int = 2) -> DataFrame:
    return df.withColumn(column, prefix_of(column, keep))


def apply_masks(df: DataFrame, masks: tuple[Mask, ...]) -> DataFrame:
    for m in masks:
        if m.kind == "constant":
            df = mask_constant(df, m.column, m.token)
        elif m.kind == "prefix":
            df = mask_prefix(df, m.column, m.keep)
        else:
            raise ValueError(f"unknown mask kind {m.kind}")
    return df
