"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that one task pairs with each other.
BLOCK = 256


def basket_lines(item_lines: DataFrame) -> DataFrame:
    """Each product of an order once."""
    return item_lines.select("order_id", "product_id").distinct()


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products with the number of orders that hold both.

    The products of an order are dealt into parts of about ``block``, and every two parts meet in a cell of their own. So
    an order of any size is spread over many tasks, while the usual small one is a single cell.
    """
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    dealt = baskets.join(parts, "order_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    # Part p is on the left of cells (p, p) to (p, last), and on the right of cells (0, p) to (p, p).
    left = dealt.select("order_id", "product_id", F.col("part").alias("a"), F.explode(F.expr("sequence(part, parts - 1)")).alias("b"))
    right = dealt.select("order_id", F.col("product_id").alias("other"), F.explode(F.expr("sequence(0, part)")).alias("a"), F.col("part").alias("b"))
    pairs = left.join(right, ["order_id", "a", "b"]).where("a < b OR product_id < other")
    return pairs.groupBy(F.least("product_id", "other").alias("product_a"), F.greatest("product_id", "other").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders_together")
    )


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products with how many orders hold both, each, and how much more often than chance.

    ``lift`` is 1 for products that meet as often as independent ones would.
    """
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    a = each.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = each.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    joined = product_pairs(baskets).join(a, "product_a").join(b, "product_b")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
