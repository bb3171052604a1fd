"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links(a, b)``: columns ``id, component``.

    Each round every id takes the smallest label among itself and its
    neighbours and then the label of that label, so chains shorten
    by a factor each round. A much linked id costs one pre-aggregated row per task.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    # Tie what an id is linked with to the smallest of it: many links between the same few ids become one each.
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    stars = links.join(least, "b").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    stars = stars.where("a <> b").distinct()
    both = settled(stars.union(stars.select("b", "a")).distinct())
    labels = settled(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("mid"), "component")
        far = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        moved = settled(
            lower.join(far, "mid", "left").select(
                "id", F.least("mid", "far").alias("component"), (F.least("mid", "far") < F.col("component")).alias("moved")
            )
        )
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
