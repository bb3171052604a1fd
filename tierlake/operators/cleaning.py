"""Raw to processed: one cleaning operator driven by a table contract.

The steps run in a fixed order: require, cast, validate, dedup, mask, derive,
stamp. Validation comes before dedup so that an invalid row can never win
over a valid row of the same key. The survivor keeps its raw batch date until
the end, which is what incremental merges need to pick the next survivor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.contracts import ORDERS, TableContract
from tierlake.functions.masking import apply_masks
from tierlake.functions.parsing import cast_declared, utc_month, utc_year
from tierlake.operators.dedup import BATCH_COLUMN, dedup_by_key, survivor_order
from tierlake.operators.quality import has_required, is_non_negative_number


class LayoutError(ValueError):
    """A raw table lacks a declared column or has them in another order."""


def check_layout(df: DataFrame, contract: TableContract, ordered: bool = True) -> None:
    """Fail when a declared column is missing or, if ``ordered``, out of order."""
    present = df.columns
    missing = [c for c in contract.column_names if c not in present]
    if missing:
        raise LayoutError(f"{contract.source_name} lacks declared columns {missing}")
    if ordered:
        positions = [present.index(c) for c in contract.column_names]
        if positions != sorted(positions):
            raise LayoutError(
                f"{contract.source_name} columns are in another order than declared: "
                f"{[c for c in present if c in contract.column_names]}"
            )


def run_date_column(run_date) -> Column:
    """The run date as a DATE literal, or today's date when none is given."""
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date).cast("date")


def conform_schema(df: DataFrame, contract: TableContract, keep=(BATCH_COLUMN,)) -> DataFrame:
    """Cast declared columns to their declared types and keep only those.

    Raw text that does not parse becomes NULL and the row stays. Columns in
    ``keep`` (the batch date by default) pass through when present.
    """
    check_layout(df, contract, ordered=False)
    cols = [cast_declared(F.col(c), t).alias(c) for c, t in contract.columns]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def typed_scan(df: DataFrame, contract: TableContract, ordered: bool = True) -> DataFrame:
    """Every raw row with declared types; nothing is dropped or deduplicated."""
    check_layout(df, contract, ordered=ordered)
    return conform_schema(df, contract)


def stamp_date(df: DataFrame, column: str = BATCH_COLUMN, run_date=None) -> DataFrame:
    """Add or overwrite ``column`` with the run date."""
    return df.withColumn(column, run_date_column(run_date))


def derive_year_month(df: DataFrame, ts_col: str) -> DataFrame:
    """Add integer ``order_year`` and ``order_month`` in UTC; NULL in, NULL out."""
    return df.withColumn("order_year", utc_year(ts_col).cast("int")).withColumn(
        "order_month", utc_month(ts_col).cast("int")
    )


def valid_typed_rows(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that pass the contract's rules, cast to declared types.

    Required columns are checked on the raw text, so white space counts as a
    value; amounts are checked after parsing.
    """
    typed = conform_schema(raw.where(has_required(contract.required)), contract)
    for c in contract.non_negative:
        typed = typed.where(is_non_negative_number(F.col(c)))
    return typed


def survivors(valid: DataFrame, contract: TableContract) -> DataFrame:
    """One row per key, chosen by the newest batch and then the typed values."""
    return dedup_by_key(valid, contract.key, survivor_order(contract))


def publish(survivor_rows: DataFrame, contract: TableContract, run_date=None) -> DataFrame:
    """Mask, derive and stamp survivors into the processed table's columns."""
    df = apply_masks(survivor_rows, contract.masks)
    if contract.stamp_run_date:
        df = stamp_date(df, BATCH_COLUMN, run_date)
    out = contract.column_names + [BATCH_COLUMN]
    if contract.derive_year_month_from:
        df = derive_year_month(df, contract.derive_year_month_from)
        out += ["order_year", "order_month"]
    return df.select(*out)


def clean_table(raw: DataFrame, contract: TableContract, run_date=None) -> DataFrame:
    """Raw batches to the processed table of ``contract``."""
    return publish(survivors(valid_typed_rows(raw, contract), contract), contract, run_date)


def normalize_timestamps(raw: DataFrame, contract: TableContract = ORDERS) -> DataFrame:
    """Every raw row with its timestamp columns parsed to UTC.

    ``bad_timestamps`` counts the non-NULL inputs of the row that did not parse.
    """
    ts_cols = [c for c, t in contract.columns if t == "TIMESTAMP"]
    parsed = {c: cast_declared(F.col(c), "TIMESTAMP") for c in ts_cols}
    bad = sum(
        (F.when(F.col(c).isNotNull() & parsed[c].isNull(), 1).otherwise(0) for c in ts_cols),
        F.lit(0),
    )
    cols = [parsed[c].alias(c) if c in parsed else F.col(c) for c in contract.column_names]
    return raw.select(*cols, F.col(BATCH_COLUMN), bad.cast("int").alias("bad_timestamps"))
