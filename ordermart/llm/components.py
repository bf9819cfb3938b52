"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in rows (a, b): (node, component), where the
    component is named by its smallest node.

    Labels spread to neighbours and then jump to the label of their label, so
    the number of rounds grows with the logarithm of the longest path.
    """
    both = saved(links.select(F.col("a").alias("node"), F.col("b").alias("near"))
                      .union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy("node").agg(F.min("near").alias("near"))
                       .select("node", F.least("node", "near").alias("component")))
    while True:
        spread = (both.join(labels.select(F.col("node").alias("near"), "component"), "near").select("node", "component")
                      .union(labels).groupBy("node").agg(F.min("component").alias("component")))
        jumped = saved(spread.join(labels.select(F.col("node").alias("component"), F.col("component").alias("next")), "component")
                             .select("node", F.least("component", "next").alias("component")))
        moved = jumped.join(labels.withColumnRenamed("component", "before"), "node").where("component != before")
        labels = jumped
        if moved.isEmpty():
            return labels
