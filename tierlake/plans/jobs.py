"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables and returns its result as a DataFrame. The folder holds either
``<table>_raw.parquet`` exports or landed CSV batches under
``<table>/ingestion_date=YYYY-MM-DD/``; grant and event jobs read
``lake_grants.parquet``, ``job_runs.parquet`` and ``object_events.parquet``.

Jobs that only read processed or curated tables use those the lake has and build
what is absent. Jobs that write tables write them under the run's lake (see
:mod:`tierlake.session`) and return what they read back, so the returned
DataFrame is a cheap scan of the written files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.contracts import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFRESH_ORDER,
    TableContract,
)
from tierlake.operators import access, baskets, marts, reports, sales
from tierlake.operators.cleaning import clean_table, normalize_timestamps, typed_scan
from tierlake.operators.history import row_history
from tierlake.operators.retention import layer_retention
from tierlake.plans import incremental, pipeline
from tierlake.session import JobRun, start_job
from tierlake.sources.catalog import (
    create_report_table,
    recover_partitions,
    register_table,
    replace_report_table,
)
from tierlake.sources.lake import read_table, scratch_folder, write_table
from tierlake.sources.raw import RawLayer, read_table_file

ANALYST = "role/lake-analyst"


def _raw(spark: SparkSession, source_dir: str) -> RawLayer:
    """The raw tables under ``source_dir``: Parquet exports or landed CSV batches."""
    return RawLayer.open(spark, source_dir)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five raw business tables by their raw names."""
    raw = _raw(spark, source_dir)
    return {c.source_name: raw.read(c.name) for c in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS)}


def _clean(job: JobRun, source_dir: str, contract: TableContract) -> DataFrame:
    return clean_table(_raw(job.spark, source_dir).read(contract.name), contract, job.run_date)


def _processed_job(spark: SparkSession, source_dir: str, contract: TableContract) -> DataFrame:
    job = start_job(spark, f"clean_{contract.name}")
    pipeline.build_processed(job, _raw(spark, source_dir), contract)
    return pipeline.read_processed(job, contract)


# Raw to processed.


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed customers: required ids, one row per id, masked city and zip."""
    return _processed_job(spark, source_dir, CUSTOMERS)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders with UTC timestamps and purchase year and month."""
    return _processed_job(spark, source_dir, ORDERS)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed order items: required ids, non-negative amounts, one row per key."""
    return _processed_job(spark, source_dir, ORDER_ITEMS)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed payments: required order, non-negative value, one row per key."""
    return _processed_job(spark, source_dir, PAYMENTS)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed products, one typed row per product id."""
    return _processed_job(spark, source_dir, PRODUCTS)


def typed_order_items_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order item with declared types; bad values show as NULL."""
    start_job(spark, "typed_order_items_scan")
    return typed_scan(_raw(spark, source_dir).read("order_items"), ORDER_ITEMS, ordered=True)


def typed_payments_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw payment with declared types; bad values show as NULL."""
    start_job(spark, "typed_payments_scan")
    return typed_scan(_raw(spark, source_dir).read("payments"), PAYMENTS, ordered=True)


def typed_products_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product with integer measures; bad values show as NULL."""
    start_job(spark, "typed_products_scan")
    return typed_scan(_raw(spark, source_dir).read("products"), PRODUCTS, ordered=False)


def normalize_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order with its five timestamps in UTC and a count of bad ones."""
    start_job(spark, "normalize_order_timestamps")
    return normalize_timestamps(_raw(spark, source_dir).read("orders"), ORDERS)


# Curated tables.


def _curated_job(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    job = start_job(spark, name)
    df = build(job)
    pipeline.build_curated(job, name, df)
    return pipeline.read_curated(job, name)


def customer_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct orders, total and mean payment, masked city."""
    return _curated_job(
        spark,
        source_dir,
        "customer_orders_summary",
        lambda job: marts.customer_orders_summary(
            _clean(job, source_dir, CUSTOMERS), _clean(job, source_dir, ORDERS), _clean(job, source_dir, PAYMENTS)
        ),
    )


def order_details_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with order and product, repeated once per payment."""
    return _curated_job(
        spark,
        source_dir,
        "order_details_enriched",
        lambda job: marts.order_details_enriched(
            _clean(job, source_dir, ORDERS),
            _clean(job, source_dir, ORDER_ITEMS),
            _clean(job, source_dir, PRODUCTS),
            _clean(job, source_dir, PAYMENTS),
        ),
    )


def sales_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, paid orders and mean payment; raw to curated in one run."""
    return _curated_job(
        spark,
        source_dir,
        "sales_metrics",
        lambda job: marts.sales_metrics(_clean(job, source_dir, ORDERS), _clean(job, source_dir, PAYMENTS)),
    )


def order_details_item_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per processed item with a known order and product."""
    job = start_job(spark, "order_details_item_grain")
    return marts.order_details_item_grain(
        _clean(job, source_dir, ORDERS), _clean(job, source_dir, ORDER_ITEMS), _clean(job, source_dir, PRODUCTS)
    )


def customer_summary_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer summary regrouped by person."""
    job = start_job(spark, "customer_summary_by_person")
    return marts.customer_summary_by_person(
        _clean(job, source_dir, CUSTOMERS), _clean(job, source_dir, ORDERS), _clean(job, source_dir, PAYMENTS)
    )


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and counts per purchase month and product category."""
    return marts.monthly_category_revenue(order_details_item_grain(spark, source_dir))


def order_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: items, payments and rows in the enriched details table."""
    job = start_job(spark, "order_fanout_check")
    return marts.order_fanout_check(
        order_details_item_grain(spark, source_dir), _clean(job, source_dir, PAYMENTS)
    )


def approx_sales_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales metrics with a sketch-based count of paid orders."""
    job = start_job(spark, "approx_sales_metrics")
    return marts.approx_sales_metrics(_clean(job, source_dir, ORDERS), _clean(job, source_dir, PAYMENTS))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders, payment rows and revenue per purchase month and payment type."""
    job = start_job(spark, "payment_type_mix")
    return marts.payment_type_mix(_clean(job, source_dir, ORDERS), _clean(job, source_dir, PAYMENTS))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order: how many people order again in each later month."""
    job = start_job(spark, "customer_cohort_retention")
    return marts.customer_cohort_retention(_clean(job, source_dir, CUSTOMERS), _clean(job, source_dir, ORDERS))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, stored as a report table."""
    lines = order_details_item_grain(spark, source_dir)
    job = start_job(spark, "products_bought_together")
    with scratch_folder(spark, job.lake, "baskets") as scratch:
        write_table(baskets.basket_lines(lines), scratch)
        pairs = baskets.products_bought_together(read_table(spark, scratch, "order_id STRING, product_id STRING"))
        pipeline.ensure_databases(job, ("reporting",))
        path = job.lake.reporting("products_bought_together")
        return spark.table(replace_report_table(spark, pairs, job.database("reporting"), "products_bought_together", path))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: what its items cost against what was paid."""
    job = start_job(spark, "payment_reconciliation")
    return sales.payment_reconciliation(*(_clean(job, source_dir, c) for c in (ORDERS, ORDER_ITEMS, PAYMENTS)))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month and customer state: how many orders were delivered, how many late, and how long it took."""
    job = start_job(spark, "delivery_performance")
    return sales.delivery_performance(_clean(job, source_dir, ORDERS), _clean(job, source_dir, CUSTOMERS))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, items, revenue and items that reached the carrier too late."""
    job = start_job(spark, "seller_scorecard")
    return sales.seller_scorecard(_clean(job, source_dir, ORDER_ITEMS), _clean(job, source_dir, ORDERS))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every total and subtotal by month, customer state and product category, stored as a report table."""
    lines = order_details_item_grain(spark, source_dir)
    job = start_job(spark, "sales_cube")
    cube = sales.sales_cube(lines, _clean(job, source_dir, CUSTOMERS))
    pipeline.ensure_databases(job, ("reporting",))
    return spark.table(replace_report_table(spark, cube, job.database("reporting"), "sales_cube", job.lake.reporting("sales_cube")))


def orders_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order with the batch dates between which it held."""
    start_job(spark, "orders_history")
    return row_history(_raw(spark, source_dir).read("orders"), ORDERS)


def refresh_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the curated tables from the processed layer; rows of each, read back."""
    job = start_job(spark, "refresh_curated")
    raw = _raw(spark, source_dir)
    for contract in REFRESH_ORDER:
        pipeline.ensure_processed(job, raw, contract)
    rows = pipeline.refresh_curated(job)
    return pipeline.rows_frame(spark, rows, "table_name STRING, rows BIGINT")


def refresh_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild processed tables in fixed order from all raw batches, then curated."""
    job = start_job(spark, "refresh_lake")
    rows = pipeline.refresh_lake(job, _raw(spark, source_dir))
    return pipeline.rows_frame(spark, rows, "layer STRING, table_name STRING, step INT, rows BIGINT")


def catch_up_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all batches the session's lake lacks into it, and report what that changed."""
    job, raw = start_job(spark, "catch_up_lake"), _raw(spark, source_dir)
    rows = incremental.catch_up(job, {c.name: raw.read(c.name) for c in REFRESH_ORDER})
    return pipeline.rows_frame(spark, rows, incremental.CATCH_UP_COLUMNS)


def stored_lake_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the session's lake holds and which raw batches it still lacks."""
    rows = incremental.lake_status(start_job(spark, "stored_lake_status"), _raw(spark, source_dir))
    return pipeline.rows_frame(spark, rows, incremental.LAKE_STATUS_COLUMNS)


# Governance.


def _grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table_file(spark, source_dir, "lake_grants")


def effective_column_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per principal, database, table and readable column."""
    start_job(spark, "effective_column_grants")
    return access.effective_column_grants(_grants(spark, source_dir))


def _curated(spark: SparkSession, source_dir: str, build: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The curated table that ``build`` is named for: the lake's own, or a new one where it has none."""
    job = start_job(spark, f"read_{build.__name__}")
    if pipeline.is_written(job, job.lake.curated(build.__name__)):
        return pipeline.read_curated(job, build.__name__)
    return build(spark, source_dir)


def analyst_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analyst's view of the customer summary: only the granted columns."""
    summary = _curated(spark, source_dir, customer_orders_summary)
    grants = access.collect_grants(_grants(spark, source_dir))
    return access.role_view(summary, "curated", "customer_orders_summary", ANALYST, grants)


def analyst_sales_metrics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analyst's view of monthly sales metrics: every column."""
    metrics = _curated(spark, source_dir, sales_metrics)
    grants = access.collect_grants(_grants(spark, source_dir))
    return access.role_view(metrics, "curated", "sales_metrics", ANALYST, grants)


# A typical analyst question over the governed curated tables.
ANALYST_YEARLY_REVENUE_SQL = """
SELECT order_year,
       SUM(total_revenue) AS revenue,
       SUM(total_orders) AS paid_orders
FROM sales_metrics
GROUP BY order_year
"""


def _ensure_lake(job: JobRun, source_dir: str) -> None:
    """Make all processed and curated tables ready to read: build only what the lake has not got."""
    raw = _raw(job.spark, source_dir)
    for contract in REFRESH_ORDER:
        pipeline.ensure_processed(job, raw, contract)
    if not all(pipeline.is_written(job, job.lake.curated(name)) for name in pipeline.CURATED_TABLES):
        pipeline.refresh_curated(job)


def lake_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column that the catalog shows of the processed and curated tables, and how many roles may read it."""
    job = start_job(spark, "lake_data_dictionary")
    _ensure_lake(job, source_dir)
    names = [("processed", c.name) for c in REFRESH_ORDER] + [("curated", n) for n in pipeline.CURATED_TABLES]
    tables = {name: spark.catalog.listColumns(job.table(*name)) for name in names}
    frames = {name: spark.table(job.table(*name)) for name in names}
    return reports.data_dictionary(spark, tables, frames, access.effective_column_grants(_grants(spark, source_dir)))


def governed_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue asked by the analyst through the governed SQL entry point."""
    job = start_job(spark, "governed_sql_query")
    _ensure_lake(job, source_dir)
    tables = {("curated", name): pipeline.read_curated(job, name) for name in
              ("customer_orders_summary", "order_details_enriched", "sales_metrics")}
    tables.update({("processed", c.name): pipeline.read_processed(job, c) for c in REFRESH_ORDER})
    grants = access.collect_grants(_grants(spark, source_dir))
    return access.governed_sql(spark, ANALYST_YEARLY_REVENUE_SQL, ANALYST, grants, tables)


# Retention, catalog and layout.


def raw_retention_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders inside the raw layer's 30-day window, by batch date."""
    job = start_job(spark, "raw_retention_orders")
    return layer_retention(_raw(spark, source_dir).read("orders"), "raw", job.as_of)


def processed_retention_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders inside the processed layer's 90-day window."""
    job = start_job(spark, "processed_retention_orders")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS)
    return layer_retention(pipeline.read_processed(job, ORDERS), "processed", job.as_of)


def register_raw_table(job: JobRun, raw: RawLayer, contract: TableContract) -> str:
    """Register one raw table: every declared column as text plus the batch date.

    Landed CSV batches become a CSV table partitioned by batch date (header on,
    partitions recovered); a Parquet export is registered as it is.
    """
    ddl = ", ".join(f"`{c}` STRING" for c in contract.column_names) + ", `ingestion_date` DATE"
    if raw.layout == "csv":
        qualified = register_table(
            job.spark, job.database("raw"), contract.name, raw.path(contract.name), ddl,
            partition_by=("ingestion_date",), fmt="csv", options={"header": "true"},
            properties={"classification": "Confidential"},
        )
        recover_partitions(job.spark, qualified)
        return qualified
    return register_table(
        job.spark, job.database("raw"), contract.name, raw.path(contract.name), ddl,
        properties={"classification": "Confidential"},
    )


def register_lake_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake, register all thirteen tables and count them by name."""
    job = start_job(spark, "register_lake_tables")
    raw = _raw(spark, source_dir)
    pipeline.refresh_lake(job, raw)
    pipeline.ensure_databases(job, ("raw",))
    rows = []
    for contract in REFRESH_ORDER:
        qualified = register_raw_table(job, raw, contract)
        rows.append(("raw", contract.name, spark.table(qualified).count()))
    for contract in REFRESH_ORDER:
        rows.append(("processed", contract.name, spark.table(job.table("processed", contract.name)).count()))
    for name in ("customer_orders_summary", "order_details_enriched", "sales_metrics"):
        rows.append(("curated", name, spark.table(job.table("curated", name)).count()))
    return pipeline.rows_frame(spark, rows, "database_name STRING, table_name STRING, rows BIGINT")


def repair_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the stored processed orders, recover their month partitions and count each."""
    job = start_job(spark, "repair_partitions")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS, register=False)
    pipeline.ensure_databases(job, ("processed",))
    qualified = pipeline.register_processed(job, ORDERS, recover=False)
    before = spark.table(qualified).count()
    if before != 0:
        raise AssertionError(f"{qualified} should read empty before recovery, read {before}")
    recover_partitions(spark, qualified)
    recover_partitions(spark, qualified)
    return reports.count_by(spark.table(qualified), ["order_year", "order_month"], "rows")


def partition_pruned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders of November and December 2024, read from those partitions."""
    job = start_job(spark, "partition_pruned_orders")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS)
    months = (F.col("order_year") == 2024) & F.col("order_month").isin(11, 12)
    return pipeline.read_processed(job, ORDERS).where(months)


def preview_table(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of processed orders, to check the table after a load."""
    job = start_job(spark, "preview_table")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS)
    return reports.preview(pipeline.read_processed(job, ORDERS), n)


def refresh_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the three stored reports with fresh ones from the processed tables."""
    job = start_job(spark, "refresh_report_tables")
    raw = _raw(spark, source_dir)
    pipeline.ensure_processed(job, raw, CUSTOMERS)
    pipeline.ensure_processed(job, raw, ORDERS)
    rows = pipeline.refresh_reports(job)
    return pipeline.rows_frame(spark, rows, "table_name STRING, rows BIGINT")


# Reports.


def _stored_report(job: JobRun, name: str, df: DataFrame) -> DataFrame:
    pipeline.ensure_databases(job, ("reporting",))
    qualified = create_report_table(job.spark, df, job.database("reporting"), name, job.lake.reporting(name))
    return job.spark.table(qualified)


def customer_data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row quality report on processed customers, stored as a report table."""
    job = start_job(spark, "customer_data_quality_report")
    pipeline.ensure_processed(job, _raw(spark, source_dir), CUSTOMERS)
    df = reports.customer_data_quality(pipeline.read_processed(job, CUSTOMERS), job.run_date)
    return _stored_report(job, "customer_data_quality", df)


def data_freshness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row freshness report on processed orders, stored as a report table."""
    job = start_job(spark, "data_freshness_report")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS)
    df = reports.data_freshness(pipeline.read_processed(job, ORDERS), job.run_date)
    return _stored_report(job, "data_freshness", df)


def orders_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders per purchase month, stored as a report table."""
    job = start_job(spark, "orders_volume_report")
    pipeline.ensure_processed(job, _raw(spark, source_dir), ORDERS)
    df = reports.orders_volume(pipeline.read_processed(job, ORDERS))
    return _stored_report(job, "orders_volume", df)


def raw_customer_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer quality report over the raw batches."""
    job = start_job(spark, "raw_customer_data_quality")
    return reports.customer_data_quality(_raw(spark, source_dir).read("customers"), job.run_date)


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and column: total, non-NULL and NULL counts."""
    start_job(spark, "raw_null_profile")
    return reports.raw_null_profile(_raw_tables(spark, source_dir))


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys that occur more than once, per table."""
    start_job(spark, "duplicate_keys_report")
    raw = _raw(spark, source_dir)
    tables = {c.source_name: (raw.read(c.name), c.key) for c in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS)}
    return reports.duplicate_keys_report(tables)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order items that cleaning rejects, written beside the processed table."""
    job = start_job(spark, "quarantine_invalid_rows")
    rejected = reports.quarantine(_raw(spark, source_dir).read("order_items"), ORDER_ITEMS)
    path = job.lake.quarantine(ORDER_ITEMS.name)
    write_table(rejected, path, ("ingestion_date",))
    cols = ORDER_ITEMS.column_names + ["ingestion_date", "reason"]
    return read_table(spark, path, rejected.schema).select(*cols)


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows read, rejected per rule, duplicates removed and kept."""
    start_job(spark, "validation_summary")
    raw = _raw(spark, source_dir)
    return reports.union_all(
        [reports.validation_summary(c.source_name, raw.read(c.name), c) for c in
         (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS)]
    )


def resent_key_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders re-sent in a later batch with changed values."""
    start_job(spark, "resent_key_changes")
    return reports.resent_key_changes(_raw(spark, source_dir).read("orders"), ORDERS)


def late_order_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows per purchase month and how many landed over 30 days late."""
    start_job(spark, "late_order_batches")
    return reports.late_order_batches(normalize_timestamps(_raw(spark, source_dir).read("orders"), ORDERS))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed rows whose reference has no parent, per relation."""
    job = start_job(spark, "orphan_references")
    raw = _raw(spark, source_dir)
    for contract in REFRESH_ORDER:
        pipeline.ensure_processed(job, raw, contract, register=False)
    t = {c.name: pipeline.read_processed(job, c) for c in REFRESH_ORDER}
    return reports.orphan_references(
        [
            ("orders.customer_id", t["orders"], "customer_id", t["customers"], "customer_id"),
            ("order_items.order_id", t["order_items"], "order_id", t["orders"], "order_id"),
            ("order_items.product_id", t["order_items"], "product_id", t["products"], "product_id"),
            ("payments.order_id", t["payments"], "order_id", t["orders"], "order_id"),
        ]
    )


def ingestion_batch_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed per raw table per batch date."""
    start_job(spark, "ingestion_batch_volume")
    return reports.ingestion_batch_volume(_raw_tables(spark, source_dir))


def batch_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a raw table got no batch, or far fewer or more rows than usual."""
    start_job(spark, "batch_volume_anomalies")
    return reports.batch_volume_anomalies(_raw_tables(spark, source_dir))


def raw_table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: newest and oldest batch, batches and rows."""
    start_job(spark, "raw_table_freshness")
    return reports.raw_table_freshness(_raw_tables(spark, source_dir))


def approx_distinct_keys_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows and an estimate of distinct ids."""
    start_job(spark, "approx_distinct_keys_profile")
    return reports.approx_distinct_keys_profile(_raw_tables(spark, source_dir))
