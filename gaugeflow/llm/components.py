"""Connected components of a link table, found with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links(a, b)``; root is the smallest node reachable from it.

    Each pass hangs every node and its neighbours below the smallest neighbour, first towards larger
    nodes and then towards smaller ones, until every component is a star around its root. No task
    holds a component: minima are combined before the shuffle, and joins can split a large star.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node > low").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("root")).withColumn("root", F.least("node", "root"))
        wide = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        lowest = wide.groupBy("node").agg(F.min("low").alias("root"))
        moved = wide.join(lowest, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        stars = moved.unionByName(lowest.withColumnRenamed("root", "low")).distinct().checkpoint()
    roots = stars.select("node", F.col("low").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
