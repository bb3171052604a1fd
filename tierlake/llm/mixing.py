"""Mix sources to target sizes by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.storage import settled

# Parts of equal probability that the random keys of a source are summed up in,
# so that only one part of it has to be put in exact order.
SLICES = 4096


def word_count(text) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: list[int], share: float, repeats: float) -> DataFrame:
    """Target size of each source: one row per source in and out, so few rows.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order, null
    last, take the ``weights`` in turn and divide ``share`` times all sizes by them. No
    target exceeds ``repeats`` times its source's size; what is cut off goes
    to the others by weight, which ends at one common size per unit of weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", turn).withColumn("most", repeats * F.col("source_size"))
    # Full sources, in the order in which they fill up, leave the rest to those after them.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    level = (budget - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    rows = rows.withColumn("level", level)
    target = F.least("most", F.col("weight") * F.max("level").over(Window.partitionBy()))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, repeats: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, so that sources reach their targets.

    Takes ``doc_id``, ``source``, ``size`` and ``quality`` (a positive weight; null counts as
    1) from ``docs``. A source is first taken whole as often as its target allows. The rest
    of the target is a sample: each document draws an exponential key divided by its quality, and
    documents are taken in key order until the target is met as nearly as whole documents can.

    Returns per row ``doc_id``, ``size``, ``source_size``, ``target`` (both of its source), ``copies``
    and ``taken`` (copies times size). Keys depend on ``doc_id`` and ``seed`` only, so reruns
    agree. Null sources are one source; sizes that are null or below 0 count as 0.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0)).cast("long")
    keyed = docs.select("doc_id", "source", size.alias("size"), (-F.log(uniform) / quality).alias("key"))
    part = F.floor((1 - F.exp(-F.col("key"))) * SLICES)
    keyed = settled(keyed.withColumn("slice", part))

    slices = settled(keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The slice in which a source's sample ends, and what lies before it.
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    reached = slices.withColumn("up_to", F.sum("slice_size").over(running))
    cut = (
        reached.alias("r").join(targets.alias("t"), same("r", "t"))
        .where("up_to > rest")
        .groupBy(F.col("t.source").alias("source"), "source_size", "target", "epochs", "rest")
        .agg(F.min("slice").alias("cut"), F.min(F.struct("slice", F.expr("up_to - slice_size").alias("before")))["before"].alias("before"))
    )
    # A source without any words is never cut.
    plan = settled(
        targets.alias("t").join(cut.alias("c"), same("t", "c"), "left").select("t.*", F.coalesce("cut", F.lit(-1)).alias("cut"), "before")
    )
    joined = keyed.alias("k").join(plan.alias("p"), same("k", "p")).drop(F.col("p.source"))
    before = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = joined.where("slice = cut").withColumn("extra", (before - F.col("size") / 2 <= F.col("rest")).cast("long"))
    rest = joined.where("slice <> cut").withColumn("extra", (F.col("slice") < F.col("cut")).cast("long"))
    copies = (F.col("epochs") + F.col("extra")).cast("long")
    return edge.unionByName(rest).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
