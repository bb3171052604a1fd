"""Curated tables: joins and aggregates over the processed layer.

Plan shape, chosen for skewed keys at scale:

* Payments are first rolled up per order (exact partial sums and counts).
  The roll-up is hash-partitioned on ``order_id``, so the following join with
  orders reuses that partitioning instead of shuffling payments again.
* Aggregation happens before a join wherever the semantics allow it. The
  customer summary groups orders by customer (partial aggregation absorbs a
  customer with millions of orders) and only then joins the one-row-per-
  customer result with customers, so no join ever sees the hot key.
* Joins of order items with products, where one product holds a large share
  of the rows, are left to adaptive execution: a small products side is
  broadcast after its size is measured at run time; otherwise a sort-merge
  join runs and adaptive skew handling splits the hot partition.
* The payment fan-out of the details table repeats each item ``max(1, n)``
  times with a generator instead of joining the raw payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions import money
from tierlake.functions.parsing import utc_month, utc_year

PAY = "pay"


# Single joins, named after what they do.


def project_joined(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select alias-qualified columns after a join, e.g. ``{"o.order_id": "order_id"}``.

    Qualified names keep same-named columns of different inputs (such as the
    batch date every table carries) from clashing in the result.
    """
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner 1:N; customers without orders drop out."""
    return customers.join(orders, "customer_id", "inner")


def left_join_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Left 1:N; unpaid orders stay with NULL payment columns."""
    return df.join(payments, "order_id", "left")


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner 1:N; orders without items drop out."""
    return orders.join(items, "order_id", "inner")


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner N:1 lookup; items with an unknown product drop out."""
    return df.join(products, "product_id", "inner")


def payment_fanout(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeat each row once per payment row of its order, once if it has none."""
    counts = payment_counts(payments)
    return (
        df.join(counts, "order_id", "left")
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), _copies(F.col("payment_rows")))))
        .drop("__copy", "payment_rows")
    )


def join_paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner 1:N; unpaid orders drop out."""
    return orders.join(payments, "order_id", "inner")


def total_price(price="price", freight="freight_value"):
    """Item price plus freight as doubles, unrounded; NULL if either is NULL."""
    return F.col(price) + F.col(freight) if isinstance(price, str) else price + freight


def _copies(n):
    return F.greatest(F.lit(1), F.coalesce(n, F.lit(0))).cast("int")


# Roll-ups used by several curated tables.


def payment_counts(payments: DataFrame) -> DataFrame:
    """``order_id, payment_rows``: processed payment rows per order."""
    return payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Exact partial sums of ``payment_value`` per order."""
    return payments.groupBy("order_id").agg(*money.partial_columns("payment_value", PAY))


def orders_with_payments(orders: DataFrame, payments: DataFrame, how: str = "left") -> DataFrame:
    """Orders with their per-order payment partials (1:1 join on the order id)."""
    return orders.join(payments_per_order(payments), "order_id", how)


# Curated tables.


def customer_orders_summary(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer id: distinct orders, total and mean payment value, masked city.

    Same result as joining customers, orders and payments row by row and then
    aggregating: orders are unique per ``order_id`` and the payment partials
    add up exactly. The mean is over payment rows, so a split payment counts
    twice. Cancelled orders count too.
    """
    per_order = orders_with_payments(orders.select("order_id", "customer_id"), payments, "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), *money.merge_partial_columns(PAY)
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "inner")
        .select(
            "customer_id",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            money.total_of(PAY).alias("total_spent"),
            money.mean_of(PAY).alias("avg_order_value"),
            F.lit("REDACTED").alias("customer_city"),
        )
    )


def customer_summary_by_person(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The customer summary regrouped by ``customer_unique_id``."""
    per_order = orders_with_payments(orders.select("order_id", "customer_id"), payments, "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), *money.merge_partial_columns(PAY)
    )
    joined = customers.select("customer_id", "customer_unique_id").join(per_customer, "customer_id", "inner")
    per_person = joined.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.sum("orders").alias("total_orders"),
        *money.merge_partial_columns(PAY),
    )
    return per_person.select(
        "customer_unique_id",
        F.col("customer_ids").cast("bigint").alias("customer_ids"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money.total_of(PAY).alias("total_spent"),
        money.mean_of(PAY).alias("avg_order_value"),
    )


def sales_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly revenue, paid orders and mean payment by purchase year and month.

    Orders without payments drop out; an unparseable purchase time forms the
    NULL month. No status filter.
    """
    paid = orders_with_payments(orders.select("order_id", "order_year", "order_month"), payments, "inner")
    monthly = paid.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"), *money.merge_partial_columns(PAY)
    )
    return monthly.select(
        "order_year",
        "order_month",
        money.total_of(PAY).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money.mean_of(PAY).alias("avg_order_value"),
    )


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders, payment rows and revenue per purchase month and payment type.

    Payments are rolled up per order and type first, so the join with orders
    is on unique order ids and the monthly groups add up exact partials.
    """
    per_order_type = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"), *money.partial_columns("payment_value", PAY)
    )
    joined = orders.select("order_id", "order_year", "order_month").join(per_order_type, "order_id", "inner")
    monthly = joined.groupBy("order_year", "order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_rows").alias("payments"),
        *money.merge_partial_columns(PAY),
    )
    return monthly.select(
        "order_year",
        "order_month",
        "payment_type",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("payments").cast("bigint").alias("payments"),
        money.total_of(PAY).alias("revenue"),
    )


def _item_lines(orders: DataFrame, items: DataFrame, products: DataFrame, extra_order_cols=()) -> DataFrame:
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp", *extra_order_cols)
    i = items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    p = products.select("product_id", "product_category_name")
    # Products first: if they are too many to broadcast, the rows shuffled for them are still narrow.
    return join_products(i, p).join(o, "order_id", "inner")


def order_details_item_grain(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per processed item with a known order and product."""
    return _item_lines(orders, items, products).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "order_purchase_timestamp",
        "product_id",
        "price",
        "freight_value",
        "product_category_name",
        total_price("price", "freight_value").alias("total_price"),
    )


def order_details_enriched(
    orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Order lines with order, product and ``total_price``.

    With ``payments`` every line repeats once per payment row of its order (once
    if it has none), as the curated table does; summing ``total_price`` then
    overcounts split-payment orders. Without ``payments`` there is one row per
    item. Rows are never made distinct.
    """
    if payments is not None:
        counted = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
            payment_counts(payments), "order_id", "left"
        )
        lines = _item_lines(counted, items, products, extra_order_cols=("payment_rows",))
        lines = lines.withColumn(
            "__copy", F.explode(F.array_repeat(F.lit(0), _copies(F.col("payment_rows"))))
        )
    else:
        lines = _item_lines(orders, items, products)
    return lines.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "product_id",
        "price",
        "freight_value",
        "product_category_name",
        total_price("price", "freight_value").alias("total_price"),
    )


def monthly_category_revenue(item_grain: DataFrame) -> DataFrame:
    """Items and item revenue per purchase month (UTC) and product category."""
    return (
        item_grain.groupBy(
            utc_year("order_purchase_timestamp").cast("int").alias("order_year"),
            utc_month("order_purchase_timestamp").cast("int").alias("order_month"),
            F.col("product_category_name"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            money.money_sum("total_price").alias("item_revenue"),
        )
    )


def order_fanout_check(item_grain: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: items, payment rows and rows it gets in the enriched table."""
    items = item_grain.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return items.join(payment_counts(payments), "order_id", "left").select(
        "order_id",
        F.col("items").cast("bigint").alias("items"),
        F.coalesce(F.col("payment_rows"), F.lit(0)).cast("bigint").alias("payments"),
        (F.col("items") * _copies(F.col("payment_rows"))).cast("bigint").alias("detail_rows"),
    )


def approx_sales_metrics(orders: DataFrame, payments: DataFrame, log_entries: int = 14) -> DataFrame:
    """Monthly sales metrics with a sketch-based count of paid orders.

    Payments join orders row by row and are aggregated per month in one pass:
    exact money totals and a Theta sketch of the order ids. The sketch keeps up to
    ``2 ** log_entries`` hashes: a month with fewer orders is counted exactly, a
    larger one with a standard error of about one in the root of that number.
    """
    rows = orders.select("order_id", "order_year", "order_month").join(
        payments.select("order_id", "payment_value"), "order_id", "inner"
    )
    monthly = rows.groupBy("order_year", "order_month").agg(
        *money.partial_columns("payment_value", PAY),
        F.theta_sketch_agg("order_id", log_entries).alias("orders_sketch"),
    )
    return monthly.select(
        "order_year",
        "order_month",
        money.total_of(PAY).alias("total_revenue"),
        F.theta_sketch_estimate("orders_sketch").cast("bigint").alias("approx_orders"),
        money.mean_of(PAY).alias("avg_order_value"),
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those people order again, and how often.

    Orders are counted per customer id and month before customers are joined, and per person and month after
    it, so a customer with very many orders is a few rows by the time ids are put together.
    """
    month = F.trunc("order_purchase_timestamp", "month")
    placed = orders.where("order_purchase_timestamp IS NOT NULL").groupBy("customer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    people = placed.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    monthly = people.groupBy("customer_unique_id", "month").agg(F.sum("orders").alias("orders"))
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders")
    )
    # Everybody of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "orders",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
