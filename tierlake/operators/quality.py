"""Row validation rules and data-quality profiles.

The rules are Column predicates so that cleaning, quarantining and the
validation summary share one definition of what a bad row is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.contracts import TableContract
from tierlake.functions.parsing import parse_number

MISSING_REQUIRED = "missing_required"
INVALID_AMOUNT = "invalid_amount"


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def has_required(cols) -> Column:
    """True when every listed column is non-NULL; white space is a value."""
    return _all([F.col(c).isNotNull() for c in cols])


def require_not_null(df: DataFrame, cols) -> DataFrame:
    return df.where(has_required(cols))


def is_non_negative_number(col) -> Column:
    """True when the value is a number >= 0; NaN and Infinity pass, NULL fails.

    Text is parsed with the lake's number rule first; typed numbers are used
    as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c >= F.lit(0.0), F.lit(False))


def require_non_negative(df: DataFrame, cols, parsed: bool = True) -> DataFrame:
    """Keep rows whose listed columns are all numbers >= 0.

    With ``parsed=False`` the columns are raw text and are parsed first.
    """
    conds = [
        is_non_negative_number(F.col(c) if parsed else parse_number(F.col(c)))
        for c in cols
    ]
    return df.where(_all(conds))


def rejection_reason(contract: TableContract, amounts_parsed: bool = False) -> Column:
    """The first rule a raw row breaks, or NULL for a valid row.

    A missing required column wins over an invalid amount, matching the order
    in which cleaning applies the rules.
    """
    missing = ~has_required(contract.required)
    if contract.non_negative:
        bad_amount = ~_all(
            [
                is_non_negative_number(F.col(c) if amounts_parsed else parse_number(F.col(c)))
                for c in contract.non_negative
            ]
        )
    else:
        bad_amount = F.lit(False)
    return (
        F.when(missing, F.lit(MISSING_REQUIRED))
        .when(bad_amount, F.lit(INVALID_AMOUNT))
        .otherwise(F.lit(None).cast("string"))
    )


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """Total, non-NULL and NULL counts per column in a single scan.

    Returns one row per column (``column_name, total_records, non_null,
    null_count``), also when the input is empty.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `__nn_{i}`" for i, c in enumerate(cols))
    long = wide.selectExpr(
        "__total AS total_records",
        f"stack({len(cols)}, {stack_args}) AS (column_name, non_null)",
    )
    return long.select(
        "column_name",
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("total_records") - F.col("non_null")).cast("bigint").alias("null_count"),
    )


def duplicate_keys(df: DataFrame, keys, batch_col: str = "ingestion_date") -> DataFrame:
    """Key values that occur in more than one row, with occurrences and batches.

    Rows whose first key part is NULL are left out; NULL in a later part is a
    value of its own. The aggregation is partial (map-side) first, so a hot key
    shrinks to one row per task before the shuffle.
    """
    keys = list(keys)
    grouped = (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.col(batch_col)).alias("batches"),
        )
    )
    return grouped.where(F.col("occurrences") > 1)
