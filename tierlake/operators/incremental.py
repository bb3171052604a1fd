"""Incremental upserts: merge new raw batches into the survivors of earlier ones.

The survivor rule (newest raw batch date, then the typed values) is a total order. So comparing an
incoming survivor with the stored one of its key gives the same rows as a full rebuild over all
batches, whatever order the batches arrive in and however often a batch is replayed.

A merge needs the survivors with their raw batch date and unmasked values. Processed orders have
both and are their own store, partitioned by purchase month. The other tables stamp the run date and
mask values, so their survivors are kept beside them, partitioned by the year of the raw batch: few
folders with well-sized files. A merge rewrites only partitions in which a row changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.contracts import ORDERS, TableContract
from tierlake.functions.masking import prefix_of
from tierlake.operators.cleaning import derive_year_month, survivors, valid_typed_rows
from tierlake.operators.dedup import BATCH_COLUMN
from tierlake.sources.lake import Lake, overwrite_partitions, read_table, write_table

MONTH_COLUMNS = ("order_year", "order_month")
YEAR_COLUMN = "batch_year"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SurvivorStore:
    """Where the survivors of a table are stored, and by what they are partitioned."""

    contract: TableContract
    path: str
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.contract.column_names, BATCH_COLUMN, *self.partition_by]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Survivors with their partition columns."""
        if self.contract.derive_year_month_from:
            rows = derive_year_month(rows, self.contract.derive_year_month_from)
        else:
            rows = rows.withColumn(YEAR_COLUMN, F.year(BATCH_COLUMN))
        return rows.select(*self.columns)

    def read(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """The stored survivors, or those at another ``path`` of the same layout."""
        ddl = f"{self.contract.ddl()}, `{BATCH_COLUMN}` DATE, " + ", ".join(f"`{c}` INT" for c in self.partition_by)
        return read_table(spark, path or self.path, ddl).select(*self.columns)

    def write(self, rows: DataFrame) -> None:
        """Replace all stored survivors.

        Survivors come out of a shuffle by key. Years are few, so they are written from there; months are
        rebalanced first.
        """
        write_table(self.arrange(rows), self.path, self.partition_by, rebalance=self.partition_by == MONTH_COLUMNS)


def survivor_store(lake: Lake, contract: TableContract) -> SurvivorStore:
    if contract is ORDERS:
        return SurvivorStore(contract, lake.processed(contract.name), MONTH_COLUMNS)
    return SurvivorStore(contract, lake.state(contract.name), (YEAR_COLUMN,))


def batch_survivors(raw_batch: DataFrame, contract: TableContract) -> DataFrame:
    """Valid, typed survivors of one or more raw batches, with their raw batch date."""
    return survivors(valid_typed_rows(raw_batch, contract), contract)


def batch_dates(raw: DataFrame) -> set[dt.date]:
    """The batch dates of raw rows: as many as the calendar has, however many rows."""
    return {r[0] for r in raw.select(BATCH_COLUMN).distinct().collect()}


def of_batches(dates) -> Column:
    """Whether a raw row belongs to one of the batch dates; Spark reads no folders of others."""
    return F.expr(f"{BATCH_COLUMN} IN ({', '.join(f"DATE '{d.isoformat()}'" for d in sorted(dates))})") if dates else F.lit(False)


def same_values(a: str, b: str, columns) -> Column:
    """Whether two rows agree in all ``columns``; NULL equals NULL and NaN equals NaN."""
    return reduce(lambda x, c: x & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")), columns, F.lit(True))


def _beats(a: str, b: str, contract: TableContract) -> Column:
    """Whether row ``a`` survives over row ``b`` of the same key, by the order of ``survivor_order``."""
    rule = F.lit(False)
    for c in reversed([c for c in contract.column_names if c not in contract.key]):
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        rule = F.when(x.eqNullSafe(y), rule).otherwise(F.coalesce(x < y, y.isNull()))
    x, y = F.col(f"{a}.{BATCH_COLUMN}"), F.col(f"{b}.{BATCH_COLUMN}")
    return F.when(x.eqNullSafe(y), rule).otherwise(F.coalesce(x > y, y.isNull()))


def _shown(row: str, contract: TableContract) -> list[Column]:
    """The values of a stored row that can differ between rows of the published table."""
    masks = {m.column: m for m in contract.masks}
    values = [] if contract.stamp_run_date else [F.col(f"{row}.{BATCH_COLUMN}")]
    for c in contract.column_names:
        value = F.col(f"{row}.{c}")
        if c not in masks:
            values.append(value)
        elif masks[c].kind == "prefix":
            values.append(prefix_of(value, masks[c].keep))
    return values


def with_keys_of(rows: DataFrame, keys: DataFrame, key, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``keys``, or with ``left_anti`` the others."""
    return rows.alias("s").join(keys.select(*key).alias("k"), same_values("s", "k", key), how)


def find_changes(stored: DataFrame, incoming: DataFrame, store: SurvivorStore) -> DataFrame:
    """Incoming survivors that are new or replace the stored row of their key.

    Returns ``after``, the incoming row, ``origin``, the partition of the stored one or NULL, and ``shows``, whether
    the two differ in the published table. Of the stored rows only those with an incoming key matter.
    """
    key = list(store.contract.key)
    after = incoming.select(F.struct(*store.columns).alias("after"))
    before = stored.select(F.struct(*store.columns).alias("before"))
    pairs = after.join(before, same_values("after", "before", key), "left")
    shows = reduce(lambda x, ab: x | ~ab[0].eqNullSafe(ab[1]), zip(_shown("after", store.contract), _shown("before", store.contract)), F.lit(False))
    won = pairs.where(F.col("before").isNull() | _beats("after", "before", store.contract))
    origin = F.when(F.col("before").isNotNull(), F.struct(*(F.col(f"before.{c}").alias(c) for c in store.partition_by)))
    return won.select("after", origin.alias("origin"), shows.alias("shows"))


def in_partitions(columns, partitions: list[tuple]) -> Column:
    """Whether a row lies in one of the partitions; Spark reads no others."""
    each = [reduce(lambda x, cv: x & F.col(cv[0]).eqNullSafe(F.lit(cv[1])), zip(columns, p), F.lit(True)) for p in partitions]
    return reduce(lambda x, y: x | y, each, F.lit(False))


def touched_rows(stored: DataFrame, changes: DataFrame, replaced: DataFrame, store: SurvivorStore, partitions: list[tuple]) -> DataFrame:
    """What the given partitions hold once the changes are in; those must be all partitions they touch.

    ``replaced`` holds the keys of the stored rows that the changes replace.
    """
    there = stored.where(in_partitions(store.partition_by, partitions))
    kept = with_keys_of(there, replaced, store.contract.key, "left_anti")
    return kept.select(*store.columns).unionByName(changes.select("after.*"))


def replace_partitions(rows: DataFrame, path: str, partition_by, partitions: list[tuple]) -> None:
    """Make ``rows`` the content of the given partitions of a table; repeating it changes nothing.

    ``rows`` is a table stored elsewhere than at ``path``, with few files per partition. A partition without rows is
    overwritten with an empty table, which unlike a ``PARTITION`` clause also works for NULL values.
    """
    spark = rows.sparkSession
    overwrite_partitions(rows, path, partition_by, rebalance=False)
    filled = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    empty = spark.createDataFrame([], StructType([f for f in rows.schema.fields if f.name not in partition_by]))
    for p in partitions:
        if tuple(p) not in filled:
            folders = [f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(partition_by, p)]
            empty.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folders]))
