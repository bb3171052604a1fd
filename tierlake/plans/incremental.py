"""Incremental loads: land raw batches, merge them, refresh what they change.

A full refresh rereads every raw batch; these plans apply new batches to tables that already hold the
earlier ones and give the same tables a full refresh would.

Each processed table has a journal of the batches it holds. A merge writes the partitions it will replace to a
staging folder, notes that in the journal, replaces them, and then notes the batches as applied. A
run that dies in between leaves a note from which the next one finishes the replacement, so no batch is
lost and none is applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.contracts import CURATED_TABLES, ORDERS, PAYMENTS, REFRESH_ORDER, TableContract
from tierlake.functions.money import money_sum
from tierlake.operators import marts
from tierlake.operators.cleaning import check_layout, publish, valid_typed_rows
from tierlake.operators.dedup import BATCH_COLUMN
from tierlake.operators.incremental import (
    MONTH_COLUMNS,
    batch_dates,
    batch_survivors,
    find_changes,
    in_partitions,
    of_batches,
    replace_partitions,
    same_values,
    survivor_store,
    touched_rows,
    with_keys_of,
)
from tierlake.operators.quality import has_required, is_non_negative_number
from tierlake.plans import pipeline
from tierlake.session import JobRun
from tierlake.sources.catalog import recover_partitions
from tierlake.sources.journal import BatchJournal
from tierlake.sources.lake import path_exists, read_table, scratch_folder, write_table
from tierlake.sources.raw import RawLayer, csv_scan, land_batches


def latest_batch_on_or_before(raw: DataFrame, cutoff: dt.date):
    """The newest batch date not after ``cutoff`` (a single value)."""
    row = raw.where(F.col(BATCH_COLUMN) <= F.lit(cutoff)).agg(F.max(BATCH_COLUMN)).first()
    return row[0]


class MissingStateError(RuntimeError):
    """A processed table exists without the survivors that a merge has to start from."""


@dataclass(frozen=True)
class Merge:
    """What a merge did to a table: keys it added, keys whose published row changed, partitions it rewrote."""

    new_keys: int = 0
    changed_keys: int = 0
    partitions: tuple[tuple, ...] = ()


def merge_batches(job: JobRun, raw_batches: DataFrame, contract: TableContract, whole: bool = True) -> Merge:
    """Merge raw batches into the processed table of ``contract`` and its stored survivors.

    Only partitions in which a row changes are rewritten; tables that carry the run date on every row are also
    published anew. With ``whole`` the rows are all that their batch dates have, and these count as applied.
    """
    spark, store = job.spark, survivor_store(job.lake, contract)
    processed = job.lake.processed(contract.name)
    if path_exists(spark, processed) and not path_exists(spark, store.path):
        raise MissingStateError(f"{contract.name} has no merge state; rebuild it from all raw batches first")
    pipeline.ensure_databases(job, ("processed",))
    journal = BatchJournal(spark, job.lake.journal(contract.name))
    publishing = not pipeline.is_written(job, processed)
    if journal.open:
        staged = store.read(spark, journal.open["staged"])
        replace_partitions(staged, store.path, store.partition_by, [tuple(p) for p in journal.open["partitions"]])
        publishing = True
    if not path_exists(spark, store.path):
        store.write(spark.createDataFrame([], f"{contract.ddl()}, `{BATCH_COLUMN}` DATE"))
    with scratch_folder(spark, job.lake, f"merge-{contract.name}") as scratch:

        def kept(df: DataFrame, name: str) -> DataFrame:
            write_table(df, f"{scratch}/{name}")
            return read_table(spark, f"{scratch}/{name}", df.schema)

        # Parsed and deduplicated once, compared once; what follows reads the results. Batches mostly bring new
        # keys. So only keys are shuffled to find the stored rows that are sent again; these are few as a rule, and since
        # Spark knows the size of a stored table, it then takes them to the large tables rather than shuffle those.
        incoming = kept(store.arrange(batch_survivors(raw_batches, contract)), "incoming")
        again = kept(with_keys_of(store.read(spark).select(*contract.key), incoming, contract.key), "again")
        known = kept(with_keys_of(store.read(spark), again, contract.key), "known")
        changes = kept(find_changes(known, incoming, store), "changes")
        # At most one row for each pair of partitions between which rows move.
        moves = changes.groupBy(
            F.struct(*(f"after.{c}" for c in store.partition_by)).alias("to"),
            F.col("origin").alias("from"),
        ).agg(F.count_if(F.col("origin").isNull()).alias("new"), F.count_if(F.expr("origin IS NOT NULL AND shows")).alias("changed")).collect()
        partitions = list({tuple(p) for m in moves for p in (m["to"], m["from"]) if p is not None})
        if partitions:
            replaced = kept(changes.where("origin IS NOT NULL").select(*(f"after.{c}" for c in contract.key)), "replaced")
            write_table(touched_rows(store.read(spark), changes, replaced, store, partitions), f"{scratch}/rows", store.partition_by)
            journal.write(journal.applied, {"staged": f"{scratch}/rows", "partitions": partitions})
            replace_partitions(store.read(spark, f"{scratch}/rows"), store.path, store.partition_by, partitions)
        if contract is not ORDERS and (partitions or publishing):
            rows = publish(store.read(spark), contract, job.run_date)
            write_table(rows, processed, contract.partition_by, rebalance=False)
        journal.write(journal.applied | batch_dates(raw_batches) if whole else journal.applied)
    pipeline.register_processed(job, contract)
    return Merge(sum(m["new"] for m in moves), sum(m["changed"] for m in moves), tuple(partitions))


def merge_batch(job: JobRun, raw_batch: DataFrame, contract: TableContract) -> DataFrame:
    """Merge one raw batch into the processed table of ``contract``; returns the table."""
    merge_batches(job, raw_batch, contract)
    return pipeline.read_processed(job, contract)


def build_sales_metrics(job: JobRun) -> str:
    """Write sales_metrics from the processed orders and payments."""
    df = marts.sales_metrics(pipeline.read_processed(job, ORDERS), pipeline.read_processed(job, PAYMENTS))
    return pipeline.build_curated(job, "sales_metrics", df)


def replace_changed_months(job: JobRun, fresh: DataFrame, months: list[tuple] | None = None) -> list[tuple]:
    """Overwrite the stored months of sales_metrics that differ from ``fresh``; returns them.

    ``fresh`` holds all months, or the given ones. A month that it lacks is emptied.
    """
    spark = job.spark
    stored = pipeline.read_curated(job, "sales_metrics")
    if months is not None:
        stored = stored.where(in_partitions(MONTH_COLUMNS, months))
    with scratch_folder(spark, job.lake, "sales-metrics") as scratch:
        write_table(fresh.select(*stored.columns), scratch)
        fresh = read_table(spark, scratch, stored.schema)
        # One row per month on either side.
        changed = fresh.exceptAll(stored).union(stored.exceptAll(fresh)).select(*MONTH_COLUMNS).distinct()
        changed = [tuple(r) for r in changed.collect()]
        if changed:
            rows = fresh.where(in_partitions(MONTH_COLUMNS, changed))
            replace_partitions(rows, job.lake.curated("sales_metrics"), MONTH_COLUMNS, changed)
            recover_partitions(spark, job.table("curated", "sales_metrics"))
    return sorted(changed, key=lambda m: (m[0] is None, m))


def refresh_sales_metrics_months(job: JobRun, orders_batch: DataFrame, payments_batch: DataFrame) -> list[tuple]:
    """Merge an order and a payment batch, then recompute only the months they touch.

    A month is touched when an order enters, leaves or changes in it, or when an order of it is
    paid by the batch. Of these, the months whose figures change are written; returns those.
    """
    paid = batch_survivors(payments_batch, PAYMENTS).select("order_id").distinct()
    moved = merge_batches(job, orders_batch, ORDERS).partitions
    merge_batches(job, payments_batch, PAYMENTS)
    orders = pipeline.read_processed(job, ORDERS)
    # Months are as many as the calendar has.
    touched = {tuple(r) for r in orders.join(paid, "order_id", "left_semi").select(*MONTH_COLUMNS).distinct().collect()}
    touched = list(touched | set(moved))
    if not touched:
        return []
    fresh = marts.sales_metrics(orders.where(in_partitions(MONTH_COLUMNS, touched)), pipeline.read_processed(job, PAYMENTS))
    return replace_changed_months(job, fresh, touched)


# What the control total of a table adds up.
CONTROL_AMOUNT = {
    "order_items": "price", "payments": "payment_value", "customer_orders_summary": "total_spent",
    "order_details_enriched": "total_price", "sales_metrics": "total_revenue",
}


CATCH_UP_COLUMNS = (
    "layer STRING, table_name STRING, rows_before BIGINT, rows_after BIGINT, new_keys BIGINT, changed_keys BIGINT, control_total DOUBLE"
)


def table_totals(df: DataFrame, name: str) -> tuple[int, float | None]:
    """Rows of a table and the sum of its amount, leaving out NaN and infinite values."""
    amount = CONTROL_AMOUNT.get(name)
    total = F.lit(None).cast("double")
    if amount:
        total = money_sum(F.when(F.abs(F.col(amount)) < float("inf"), F.col(amount)))
    return tuple(df.agg(F.count(F.lit(1)), total).first())


def lake_rows(job: JobRun) -> dict[str, int]:
    """Row counts of the processed and curated tables that the lake has."""
    counts = {c.name: pipeline.read_processed(job, c).count() for c in REFRESH_ORDER if path_exists(job.spark, job.lake.processed(c.name))}
    return counts | {n: pipeline.read_curated(job, n).count() for n in CURATED_TABLES if path_exists(job.spark, job.lake.curated(n))}


def catch_up(job: JobRun, waiting: Mapping[str, DataFrame]) -> list[tuple]:
    """Land the waiting batches of every table, merge all that is landed, and update the curated tables.

    ``waiting`` holds raw rows by table name; rows of one table and batch date are one batch. Nothing is landed or
    merged if a table lacks a declared column. Tables are merged in refresh order and the first failure stops the
    run; the next run goes on from there. Batches that a table has taken in are left out, wherever they come from.
    Returns per processed and curated table: layer, name, rows before and after, new and changed keys
    (processed tables only) and control total.
    """
    spark = job.spark
    for contract in REFRESH_ORDER:
        if contract.name in waiting:
            check_layout(waiting[contract.name], contract, ordered=False)
    before = lake_rows(job)
    for contract in REFRESH_ORDER:
        if contract.name in waiting:
            applied = BatchJournal(spark, job.lake.journal(contract.name)).applied
            land_batches(not_applied(waiting[contract.name], applied), job.lake.raw(contract.name), contract)
    rows = []
    for contract in REFRESH_ORDER:
        merge = Merge()
        if path_exists(spark, job.lake.raw(contract.name)):
            journal = BatchJournal(spark, job.lake.journal(contract.name))
            landed = csv_scan(spark, job.lake.raw(contract.name), contract)
            merge = merge_batches(job, not_applied(landed, journal.applied), contract)
        after, total = table_totals(pipeline.read_processed(job, contract), contract.name)
        rows.append(("processed", contract.name, before.get(contract.name, 0), after, merge.new_keys, merge.changed_keys, total))
    for name, df in pipeline.curated_frames(job).items():
        if name == "sales_metrics" and name in before:
            replace_changed_months(job, df)
        else:
            pipeline.build_curated(job, name, df)
        after, total = table_totals(pipeline.read_curated(job, name), name)
        rows.append(("curated", name, before.get(name, 0), after, None, None, total))
    return rows


def not_applied(raw: DataFrame, applied: set[dt.date]) -> DataFrame:
    """Raw rows of batches that a table has not taken in yet."""
    return raw.where(~of_batches(applied))


class StoredTableError(ValueError):
    """A stored processed table breaks its contract."""


def check_stored(table: DataFrame, contract: TableContract) -> int:
    """Rows of a processed table; raises an error if it breaks its key, required-field or amount rule."""
    good = has_required(contract.required)
    for c in contract.non_negative:
        good = good & is_non_negative_number(c)
    # Counted by key first, so that one pass finds both bad rows and repeated keys.
    keys = table.groupBy(*contract.key).agg(F.count(F.lit(1)).alias("rows"), F.count_if(~good).alias("bad"))
    rows, bad, repeated = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0)), F.count_if(F.col("rows") > 1)).first()
    if bad or repeated:
        raise StoredTableError(f"processed {contract.name} has {bad} rows that break a rule and {repeated} repeated keys")
    return rows


LAKE_STATUS_COLUMNS = "table_name STRING, stored_rows BIGINT, last_batch DATE, pending_batches BIGINT, pending_rows BIGINT, outdated_rows BIGINT"


def lake_status(job: JobRun, raw: RawLayer) -> list[tuple]:
    """What each stored processed table holds, and which batches of the raw layer it lacks.

    Per table: its rows, the newest batch it has taken in, pending batches and their raw rows, and the stored
    rows whose key a valid pending row has too. Nothing is rebuilt or written.
    """
    rows = []
    for contract in REFRESH_ORDER:
        stored = pipeline.read_processed(job, contract)
        count = check_stored(stored, contract)
        landed = raw.read(contract.name)
        pending = ~of_batches(BatchJournal(job.spark, job.lake.journal(contract.name)).applied)
        last, batches, waiting = landed.agg(
            F.max(F.when(~pending, F.col(BATCH_COLUMN))), F.count_distinct(F.when(pending, F.col(BATCH_COLUMN))), F.count_if(pending)
        ).first()
        keys = valid_typed_rows(landed.where(pending), contract).select(*contract.key)
        outdated = stored.alias("s").join(keys.alias("k"), same_values("s", "k", contract.key), "left_semi").count()
        rows.append((contract.name, count, last, batches, waiting, outdated))
    return rows
