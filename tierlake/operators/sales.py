"""Reports on payments, deliveries, sellers and sales over the processed tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import money
from tierlake.functions.parsing import utc_month, utc_year
from tierlake.operators.marts import total_price

# Totals closer than this are equal: half a cent.
TOLERANCE = 0.005
DIMENSIONS = {"by_month": "purchase_month", "by_state": "customer_state", "by_category": "product_category_name"}


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: what its items cost, what was paid, the difference and what to make of it.

    Items and payments are summed per order before they meet, so neither multiplies the other. ``outcome`` is
    the first that applies of ``unknown`` (a total is no finite number), ``no_items``, ``unpaid``, ``matched``, ``overpaid``
    and ``underpaid``. A missing total counts as 0 in ``difference``, which is NULL when a total is unknown.
    """
    cost = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), money.money_sum(total_price()).alias("items_total"))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), money.money_sum("payment_value").alias("paid_total"))
    due, got = F.coalesce("items_total", F.lit(0.0)), F.coalesce("paid_total", F.lit(0.0))
    finite = ~F.isnan(got - due) & (F.abs(got - due) < float("inf"))
    outcome = (
        F.when(~finite, "unknown")
        .when(F.col("items").isNull(), "no_items")
        .when(F.col("payments").isNull(), "unpaid")
        .when(F.abs(got - due) < TOLERANCE, "matched")
        .when(got > due, "overpaid")
        .otherwise("underpaid")
    )
    difference = F.when(F.col("outcome") == "matched", 0.0).when(F.col("outcome") != "unknown", got - due)
    return (
        orders.select("order_id", "order_status")
        .join(cost, "order_id", "left")
        .join(paid, "order_id", "left")
        .withColumn("outcome", outcome)
        .select("order_id", "order_status", "items_total", "paid_total", difference.alias("difference"), "outcome")
    )


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month and customer state: orders, those delivered, those late, and mean days to delivery.

    Orders are counted per customer and month before customers are joined, so a customer with very many orders is a few rows by then.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    micros = (F.unix_micros(delivered) - F.unix_micros(bought)).cast("decimal(38,0)")
    placed = orders.groupBy("customer_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(delivered).alias("delivered_orders"),
        F.count_if(delivered > F.col("order_estimated_delivery_date")).alias("late_orders"),
        F.sum(micros).alias("micros"),
        F.count(micros).alias("timed"),
    )
    sums = [F.sum(c).alias(c) for c in ("orders", "delivered_orders", "late_orders", "micros", "timed")]
    monthly = placed.join(customers.select("customer_id", "customer_state"), "customer_id", "left").groupBy("order_year", "order_month", "customer_state").agg(*sums)
    days = F.when(F.col("timed") > 0, F.col("micros").cast("double") / F.col("timed") / 86_400e6)
    return monthly.select("order_year", "order_month", "customer_state", "orders", "delivered_orders", "late_orders", days.alias("avg_delivery_days"))


def seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue without freight, items handed to the carrier and those handed over too late.

    Items of unknown orders count as sold but not as shipped. Sums per seller and order come first and make orders distinct.
    """
    handed, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    per_order = (
        items.select("seller_id", "order_id", "price", "shipping_limit_date")
        .join(orders.select("order_id", "order_delivered_carrier_date"), "order_id", "left")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(handed.isNotNull() & limit.isNotNull()).alias("shipped_items"),
            F.count_if(handed > limit).alias("late_items"),
            *money.partial_columns("price", "revenue"),
        )
    )
    return (
        per_order.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), *(F.sum(c).alias(c) for c in ("items", "shipped_items", "late_items")), *money.merge_partial_columns("revenue"))
        .select("seller_id", "orders", "items", money.total_of("revenue").alias("item_revenue"), "shipped_items", "late_items")
    )


def sales_cube(item_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """All totals and subtotals of item sales by purchase month (UTC), customer state and product category.

    One row per group of each subset of the three; ``by_month``, ``by_state`` and ``by_category`` tell which a row is
    grouped by. Distinct orders and customers cannot be added up from parts, so each subset is summed per order first, then per
    person, then per group. No group lands whole in one task that way, not even the grand total.
    """
    bought = F.col("order_purchase_timestamp")
    month = F.make_date(utc_year(bought), utc_month(bought), F.lit(1))
    lines = item_lines.groupBy("order_id", "customer_id", month.alias("purchase_month"), "product_category_name").agg(
        F.count(F.lit(1)).alias("items"), *money.partial_columns("total_price", "revenue")
    )
    sold = lines.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    dimensions, single = list(DIMENSIONS.values()), ["customer_unique_id", "order_id"]
    subsets = [[*chosen, *single] for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n)]
    sums = [F.sum("items").alias("items"), *money.merge_partial_columns("revenue")]
    per_order = sold.groupingSets(subsets, *dimensions, *single).agg(*((F.grouping(c) == 0).alias(flag) for flag, c in DIMENSIONS.items()), *sums)
    keys = [*DIMENSIONS, *dimensions]
    per_person = per_order.groupBy(*keys, "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"), *sums)
    return (
        per_person.groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), F.count("customer_unique_id").alias("customers"), *sums)
        .select(*keys, "orders", "customers", "items", money.total_of("revenue").alias("revenue"))
    )
