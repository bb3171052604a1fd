"""Refresh plans: raw to processed to curated, and the stored reports.

Each step is one Spark job that writes a whole table, so every step cuts the
lineage of the next one: curated tables read the processed files back rather
than recomputing the cleaning plans.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierlake.contracts import (
    CURATED_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFRESH_ORDER,
    TableContract,
)
from tierlake.operators import marts, reports
from tierlake.operators.cleaning import publish, survivors, valid_typed_rows
from tierlake.operators.dedup import BATCH_COLUMN
from tierlake.operators.incremental import batch_dates, survivor_store
from tierlake.session import JobRun
from tierlake.sources.catalog import (
    create_layer_database,
    recover_partitions,
    register_table,
    replace_report_table,
)
from tierlake.sources.journal import BatchJournal
from tierlake.sources.lake import path_exists, read_table, write_table
from tierlake.sources.raw import RawLayer

log = logging.getLogger(__name__)


def processed_columns(contract: TableContract) -> list[str]:
    cols = contract.column_names + [BATCH_COLUMN]
    if contract.derive_year_month_from:
        cols += ["order_year", "order_month"]
    return cols


def catalog_ddl(contract: TableContract) -> str:
    """The columns that the catalog shows of a processed table, and its partition columns."""
    comment = lambda c: f" COMMENT '{contract.protection[c]}'" if c in contract.protection else ""
    shown = [f"`{c}` {contract.type_of(c)}{comment(c)}" for c in contract.catalog_columns or contract.column_names]
    return ", ".join(shown + [f"`{c}` {'DATE' if c == BATCH_COLUMN else 'INT'}" for c in contract.partition_by])


def ensure_databases(job: JobRun, layers=("raw", "processed", "curated", "reporting")) -> None:
    for layer in layers:
        create_layer_database(job.spark, job.database(layer), job.lake.layer(layer) + "/_db", layer)


def register_processed(job: JobRun, contract: TableContract, recover: bool = True) -> str:
    name = register_table(
        job.spark,
        job.database("processed"),
        contract.name,
        job.lake.processed(contract.name),
        catalog_ddl(contract),
        partition_by=contract.partition_by,
        properties={"classification": contract.classification},
    )
    if recover and contract.partition_by:
        recover_partitions(job.spark, name)
    return name


def processed_schema(contract: TableContract) -> str:
    """DDL of a processed table in contract order."""
    types = dict(contract.columns)
    types[BATCH_COLUMN] = "DATE"
    types["order_year"] = "INT"
    types["order_month"] = "INT"
    return ", ".join(f"`{c}` {types[c]}" for c in processed_columns(contract))


def read_processed(job: JobRun, contract: TableContract) -> DataFrame:
    """A processed table read back from its files, columns in contract order."""
    return read_table(job.spark, job.lake.processed(contract.name), processed_schema(contract)).select(
        *processed_columns(contract)
    )


def build_processed(job: JobRun, raw: RawLayer, contract: TableContract, register: bool = True) -> str:
    """Clean one raw table, replace its processed table and register it."""
    return build_processed_from(job, raw.read(contract.name), contract, register)


def build_processed_from(job: JobRun, raw: DataFrame, contract: TableContract, register: bool = True) -> str:
    """Clean ``raw`` into the processed table, with the survivors that later merges start from.

    The survivors (see :mod:`tierlake.operators.incremental`) are replaced together with the processed table. Until both are
    written the table's journal names no batch, so what a failed build leaves is merged anew.
    """
    journal = BatchJournal(job.spark, job.lake.journal(contract.name))
    journal.write(set())
    store = survivor_store(job.lake, contract)
    store.write(survivors(valid_typed_rows(raw, contract), contract))
    if contract is not ORDERS:
        df = publish(store.read(job.spark), contract, job.run_date)
        write_table(df, job.lake.processed(contract.name), contract.partition_by, rebalance=False)
    journal.write(batch_dates(raw))
    if register:
        ensure_databases(job, ("processed",))
        return register_processed(job, contract)
    return job.lake.processed(contract.name)


def is_written(job: JobRun, path: str) -> bool:
    """Whether a table at ``path`` was written to its end."""
    return path_exists(job.spark, f"{path}/_SUCCESS")


def ensure_processed(job: JobRun, raw: RawLayer, contract: TableContract, register: bool = True) -> str:
    """Make a processed table ready to read: build it only where the lake has none yet."""
    path = job.lake.processed(contract.name)
    if not is_written(job, path):
        return build_processed(job, raw, contract, register)
    if not register:
        return path
    ensure_databases(job, ("processed",))
    return register_processed(job, contract)


def curated_columns(name: str) -> list[str]:
    return [c for c, _ in CURATED_TABLES[name]["columns"]]


def build_curated(job: JobRun, name: str, df: DataFrame, register: bool = True) -> str:
    """Replace one curated table and register the columns the catalog exposes."""
    spec = CURATED_TABLES[name]
    path = job.lake.curated(name)
    write_table(df, path, spec["partition_by"])
    if not register:
        return path
    ensure_databases(job, ("curated",))
    exposed = spec["catalog_columns"] or [c for c, _ in spec["columns"]]
    types = dict(spec["columns"])
    data_cols = [c for c in exposed if c not in spec["partition_by"]] + list(spec["partition_by"])
    ddl = ", ".join(f"`{c}` {types[c]}" for c in data_cols)
    qualified = register_table(
        job.spark, job.database("curated"), name, path, ddl, partition_by=spec["partition_by"],
        properties={"classification": "Public"},
    )
    if spec["partition_by"]:
        recover_partitions(job.spark, qualified)
    return qualified


def read_curated(job: JobRun, name: str) -> DataFrame:
    """A curated table read back from its files, in the order the job wrote it."""
    order = {
        "customer_orders_summary": ["customer_id", "total_orders", "total_spent", "avg_order_value", "customer_city"],
        "order_details_enriched": curated_columns("order_details_enriched"),
        "sales_metrics": ["order_year", "order_month", "total_revenue", "total_orders", "avg_order_value"],
    }[name]
    ddl = ", ".join(f"`{c}` {t}" for c, t in CURATED_TABLES[name]["columns"])
    return read_table(job.spark, job.lake.curated(name), ddl).select(*order)


def curated_frames(job: JobRun) -> dict[str, DataFrame]:
    """The three curated tables computed from the processed files."""
    customers = read_processed(job, CUSTOMERS)
    orders = read_processed(job, ORDERS)
    items = read_processed(job, ORDER_ITEMS)
    products = read_processed(job, PRODUCTS)
    payments = read_processed(job, PAYMENTS)
    return {
        "customer_orders_summary": marts.customer_orders_summary(customers, orders, payments),
        "order_details_enriched": marts.order_details_enriched(orders, items, products, payments),
        "sales_metrics": marts.sales_metrics(orders, payments),
    }


def refresh_curated(job: JobRun) -> list[tuple[str, int]]:
    """Rebuild the three curated tables from the processed layer; rows read back."""
    out = []
    for name, df in curated_frames(job).items():
        build_curated(job, name, df)
        out.append((name, read_curated(job, name).count()))
    return out


@dataclass(frozen=True)
class RetryPolicy:
    """How often a failed step is retried and how long to wait before each try."""

    attempts: int = 2
    waits: tuple[float, ...] = (0.0,)

    def wait_before(self, attempt: int) -> float:
        if attempt == 0:
            return 0.0
        return self.waits[min(attempt - 1, len(self.waits) - 1)]


# Per-step retries: every step is retried once; the customers step, the
# first of the run, up to twice, the first retry after 30 seconds.
DEFAULT_RETRY = RetryPolicy(attempts=2, waits=(0.0,))
STEP_RETRY = {"customers": RetryPolicy(attempts=3, waits=(30.0, 60.0))}


class StepFailed(RuntimeError):
    def __init__(self, step: int, table: str, cause: BaseException):
        super().__init__(f"step {step} ({table}) failed: {cause}")
        self.step = step
        self.table = table
        self.cause = cause


def run_step(fn, table: str, step: int, policy: RetryPolicy, sleep=time.sleep):
    last: BaseException | None = None
    for attempt in range(policy.attempts):
        wait = policy.wait_before(attempt)
        if wait:
            sleep(wait)
        try:
            return fn()
        except Exception as exc:
            last = exc
            log.warning("step %s (%s) attempt %s failed: %s", step, table, attempt + 1, exc)
    raise StepFailed(step, table, last)


def refresh_lake(
    job: JobRun,
    raw: RawLayer,
    include_curated: bool = True,
    retry: dict | None = None,
    sleep=time.sleep,
) -> list[tuple[str, str, int, int]]:
    """Rebuild the five processed tables in order, then the curated tables.

    Stops at the first step that still fails after its retries; tables written
    by earlier steps stay as written. Returns ``(layer, table, step, rows)``
    for the tables written, rows read back by name after partition recovery.
    """
    retry = {**STEP_RETRY, **(retry or {})}
    ensure_databases(job, ("processed", "curated"))
    results = []
    step = 0
    for contract in REFRESH_ORDER:
        step += 1
        policy = retry.get(contract.name, DEFAULT_RETRY)
        qualified = run_step(
            lambda c=contract: build_processed(job, raw, c), contract.name, step, policy, sleep
        )
        results.append(("processed", contract.name, step, job.spark.table(qualified).count()))
    if include_curated:
        frames = curated_frames(job)
        for name, df in frames.items():
            step += 1
            policy = retry.get(name, DEFAULT_RETRY)
            qualified = run_step(lambda n=name, d=df: build_curated(job, n, d), name, step, policy, sleep)
            rows = read_curated(job, name).count()
            results.append(("curated", name, step, rows))
    return results


def refresh_reports(job: JobRun) -> list[tuple[str, int]]:
    """Replace the three stored reports with fresh results; rows read back by name."""
    ensure_databases(job, ("reporting",))
    customers = read_processed(job, CUSTOMERS)
    orders = read_processed(job, ORDERS)
    frames = {
        "customer_data_quality": reports.customer_data_quality(customers, job.run_date),
        "data_freshness": reports.data_freshness(orders, job.run_date),
        "orders_volume": reports.orders_volume(orders),
    }
    out = []
    for name, df in frames.items():
        qualified = replace_report_table(
            job.spark, df, job.database("reporting"), name, job.lake.reporting(name)
        )
        out.append((name, job.spark.table(qualified).count()))
    return out


def rows_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small result table of per-table counts, built from a job's own outcome."""
    return spark.createDataFrame(rows, ddl)
