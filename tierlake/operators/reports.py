"""Quality, freshness and volume reports over raw and processed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.contracts import TableContract
from tierlake.functions.parsing import cast_declared, utc_month, utc_year
from tierlake.operators.cleaning import conform_schema, run_date_column
from tierlake.operators.dedup import BATCH_COLUMN, survivor_order
from tierlake.operators.quality import (
    INVALID_AMOUNT,
    MISSING_REQUIRED,
    duplicate_keys,
    null_profile,
    rejection_reason,
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def customer_data_quality(customers: DataFrame, run_date=None) -> DataFrame:
    """One row: report date, total rows, non-NULL and NULL customer ids.

    An aggregate without grouping keys yields one row also for empty input.
    """
    return customers.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("customer_id").alias("non_null_customer_id"),
    ).select(
        run_date_column(run_date).alias("report_date"),
        F.col("total_records").cast("bigint"),
        F.col("non_null_customer_id").cast("bigint"),
        (F.col("total_records") - F.col("non_null_customer_id")).cast("bigint").alias("null_customer_id"),
    )


def latest_value(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Global maximum of ``col``; NULL for empty input."""
    return df.agg(F.max(col).alias(alias or f"latest_{col}"))


def data_freshness(orders: DataFrame, run_date=None) -> DataFrame:
    """One row: report date and the latest purchase time."""
    return latest_value(orders, "order_purchase_timestamp", "latest_order_time").select(
        run_date_column(run_date).alias("report_date"), "latest_order_time"
    )


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """``n`` rows to check a table after a load; ordered when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*([order_by] if isinstance(order_by, str) else order_by)).limit(n)
    return df.limit(n)


def count_by(df: DataFrame, keys, alias: str = "rows") -> DataFrame:
    """Row count per group; NULL keys form a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(alias))


def orders_volume(orders: DataFrame) -> DataFrame:
    """Orders per purchase year and month, paid or not."""
    return count_by(orders, ["order_year", "order_month"], "total_orders")


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: total, non-NULL and NULL counts, one scan per table."""
    frames = [
        null_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return union_all(frames)


def duplicate_keys_report(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Raw keys that occur more than once, per table, compared as raw text."""
    frames = []
    for name, (df, keys) in tables.items():
        d = duplicate_keys(df, keys)
        key_2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        frames.append(
            d.select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).alias("key_1"),
                key_2.alias("key_2"),
                F.col("occurrences").cast("bigint"),
                F.col("batches").cast("bigint"),
            )
        )
    return union_all(frames)


def quarantine(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Raw rows that cleaning rejects, unchanged, with the first rule they break."""
    return (
        raw.withColumn("reason", rejection_reason(contract))
        .where(F.col("reason").isNotNull())
    )


def validation_summary(name: str, raw: DataFrame, contract: TableContract) -> DataFrame:
    """Rows read, rejected per rule, removed as duplicates and kept, for one table.

    One aggregation: ``kept`` is the number of distinct typed keys among valid
    rows, which is exactly the row count of the cleaned table (NULL key parts
    compare equal inside a struct).
    """
    reason = rejection_reason(contract)
    typed_key = F.struct(*[cast_declared(F.col(k), contract.type_of(k)).alias(k) for k in contract.key])
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == F.lit(MISSING_REQUIRED)).alias("missing_required"),
        F.count_if(reason == F.lit(INVALID_AMOUNT)).alias("invalid_amount"),
        F.count_distinct(F.when(reason.isNull(), typed_key)).alias("kept"),
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        F.col("raw_rows").cast("bigint"),
        F.col("missing_required").cast("bigint"),
        F.col("invalid_amount").cast("bigint"),
        (F.col("raw_rows") - F.col("missing_required") - F.col("invalid_amount") - F.col("kept"))
        .cast("bigint")
        .alias("duplicates_removed"),
        F.col("kept").cast("bigint"),
    )


def ingestion_batch_volume(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table and batch date, with rows whose id is NULL."""
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        frames.append(
            df.groupBy(BATCH_COLUMN)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_if(F.col(first).isNull()).cast("bigint").alias("null_first_column"),
            )
            .select(F.lit(name).alias("table_name"), BATCH_COLUMN, "rows", "null_first_column")
        )
    return union_all(frames)


def raw_table_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest and oldest batch, number of batches and rows per raw table."""
    frames = [
        df.agg(
            F.max(BATCH_COLUMN).alias("latest_batch"),
            F.min(BATCH_COLUMN).alias("first_batch"),
            F.count_distinct(BATCH_COLUMN).cast("bigint").alias("batches"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return union_all(frames)


def approx_distinct_keys_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct first-column values."""
    frames = [
        df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct(df.columns[0], rsd).cast("bigint").alias("approx_distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return union_all(frames)


def resent_key_changes(raw_orders: DataFrame, contract: TableContract) -> DataFrame:
    """Orders re-sent in a later batch with changed values.

    For each order seen in two or more batches whose rows differ, the first and
    last batch and the status of each batch's survivor, picked with the same
    order as cleaning uses. Keys that were never re-sent are filtered out by
    the grouped summary before the survivor windows run.
    """
    key = contract.key[0]
    raw_cols = contract.column_names
    rows = raw_orders.where(F.col(key).isNotNull())
    summary = (
        rows.groupBy(key)
        .agg(
            F.count_distinct(BATCH_COLUMN).alias("batches"),
            F.count_distinct(F.struct(*[F.col(c) for c in raw_cols])).alias("variants"),
            F.min(BATCH_COLUMN).alias("first_ingestion_date"),
            F.max(BATCH_COLUMN).alias("last_ingestion_date"),
        )
        .where((F.col("batches") >= 2) & (F.col("variants") >= 2))
        .drop("variants")
    )
    typed = conform_schema(rows.join(summary.select(key), key, "left_semi"), contract).withColumn(
        "__status", F.col("order_status")
    )
    in_batch = survivor_order(contract)[1:]
    first_w = Window.partitionBy(key).orderBy(F.col(BATCH_COLUMN).asc(), *in_batch)
    last_w = Window.partitionBy(key).orderBy(F.col(BATCH_COLUMN).desc(), *in_batch)
    first = (
        typed.withColumn("__r", F.row_number().over(first_w))
        .where("__r = 1")
        .select(key, F.col("__status").alias("first_status"))
    )
    last = (
        typed.withColumn("__r", F.row_number().over(last_w))
        .where("__r = 1")
        .select(key, F.col("__status").alias("last_status"))
    )
    return (
        summary.join(first, key, "inner")
        .join(last, key, "inner")
        .select(
            key,
            F.col("batches").cast("bigint"),
            "first_ingestion_date",
            "last_ingestion_date",
            "first_status",
            "last_status",
        )
    )


def late_order_batches(typed_orders: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Raw order rows per purchase month (UTC) and how many landed late.

    ``typed_orders`` are raw rows with parsed timestamps. A row is late when
    its batch date is more than ``late_after_days`` after its purchase date;
    rows with an unparseable purchase time form the NULL month and count as
    neither late nor on time in ``max_lag_days``.
    """
    ts = F.col("order_purchase_timestamp")
    purchase_day = F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
    lag = F.datediff(F.col(BATCH_COLUMN), purchase_day)
    return (
        typed_orders.groupBy(utc_year(ts).cast("int").alias("order_year"), utc_month(ts).cast("int").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
            F.count_if(lag > late_after_days).cast("bigint").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def orphan_references(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child rows whose reference matches no parent id, per relation.

    ``relations`` holds ``(name, child, child_col, parent, parent_col)``. The
    parent ids are made distinct and tagged, so the left join never multiplies
    child rows.
    """
    frames = []
    for name, child, child_col, parent, parent_col in relations:
        ids = parent.select(F.col(parent_col).alias("__ref")).distinct().withColumn("__hit", F.lit(True))
        joined = child.select(F.col(child_col).alias("__ref")).join(ids, "__ref", "left")
        orphan = F.col("__hit").isNull()
        frames.append(
            joined.agg(
                F.count(F.lit(1)).cast("bigint").alias("child_rows"),
                F.count_if(orphan).cast("bigint").alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col("__ref"))).cast("bigint").alias("orphan_keys"),
            ).select(F.lit(name).alias("relation"), "*")
        )
    return union_all(frames)


# Days before a batch whose volume it is compared with.
USUAL_DAYS = 28


def batch_volume_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Days on which a raw table got no batch, under half or over twice the usual rows.

    Usual is the median of the 28 calendar days before; days without a batch count as 0. The first 28 days
    of a table, and days after 28 mostly empty ones, have nothing to be compared with. Batches are counted first, so the
    calendar of each table is all that is put in order.
    """
    rows = ingestion_batch_volume(tables).select("table_name", BATCH_COLUMN, "rows")
    span = rows.groupBy("table_name").agg(F.min(BATCH_COLUMN).alias("first"), F.max(BATCH_COLUMN).alias("last"))
    calendar = span.select("table_name", "first", F.explode(F.sequence("first", "last")).alias(BATCH_COLUMN))
    daily = calendar.join(rows, ["table_name", BATCH_COLUMN], "left").fillna(0, ["rows"])
    before = Window.partitionBy("table_name").orderBy(BATCH_COLUMN).rowsBetween(-USUAL_DAYS, -1)
    # All judged days have 28 days before them, so the median is the mean of the two middle ones.
    usual = daily.withColumn("usual", F.array_sort(F.collect_list("rows").over(before)))
    middle = [F.get("usual", F.lit(USUAL_DAYS // 2 - 1)), F.get("usual", F.lit(USUAL_DAYS // 2))]
    judged = usual.withColumn("typical_rows", (middle[0] + middle[1]) / 2).where(
        (F.col(BATCH_COLUMN) >= F.date_add("first", USUAL_DAYS)) & (F.col("typical_rows") > 0)
    )
    anomaly = (
        F.when(F.col("rows") == 0, "missing")
        .when(F.col("rows") < F.col("typical_rows") / 2, "low")
        .when(F.col("rows") > F.col("typical_rows") * 2, "high")
    )
    return judged.select("table_name", BATCH_COLUMN, "rows", "typical_rows", anomaly.alias("anomaly")).where("anomaly IS NOT NULL")


def data_dictionary(spark: SparkSession, columns: dict[tuple[str, str], list], tables: dict[tuple[str, str], DataFrame], grants: DataFrame) -> DataFrame:
    """One row per column of the catalog: type, protection, filled values and roles that may read it.

    ``columns`` is what the catalog lists for each (database, table), ``grants`` has one row per principal and
    readable column, ``*`` standing for all. Each table is scanned once for all its columns.
    """
    listed = {name: [c for c in cols if c.name != BATCH_COLUMN] for name, cols in columns.items()}
    rows = [(*name, c.name, c.dataType, c.description) for name, cols in listed.items() for c in cols]
    entries = spark.createDataFrame(rows, "database_name STRING, table_name STRING, column_name STRING, data_type STRING, protection STRING")
    filled = union_all([
        null_profile(tables[d, t], [c.name for c in cols]).select(F.lit(d).alias("database_name"), F.lit(t).alias("table_name"), "column_name", "non_null")
        for (d, t), cols in listed.items()
    ])
    may_read = (
        (F.col("g.database_name") == F.col("e.database_name"))
        & F.col("g.table_name").isin("*", F.col("e.table_name"))
        & F.col("g.column_name").isin("*", F.col("e.column_name"))
    )
    keys = ["database_name", "table_name", "column_name"]
    readers = entries.alias("e").join(grants.alias("g"), may_read).groupBy(*(f"e.{k}" for k in keys)).agg(F.count_distinct("g.principal").alias("readers"))
    return entries.join(filled, keys).join(readers, keys, "left").select(*keys, "data_type", "protection", "non_null", F.coalesce("readers", F.lit(0)).alias("readers"))
