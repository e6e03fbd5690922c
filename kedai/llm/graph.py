"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.frames import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root``: the least node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``.  Every pass takes the least label
    among neighbours and then the label of that label, so long chains shorten
    by half or more each time.  Labels stay in Spark; only a count of changes
    reaches the driver.  Nodes without links are not returned.
    """
    links = scratch.keep(links.where("a <> b").distinct())
    both = links.union(links.select("b", "a"))
    roots = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        over = step.select(F.col("node").alias("via"), F.col("root").alias("far"))
        new = scratch.keep(step.join(over, step.root == over.via).select("node", "was", F.least("root", "far").alias("root")))
        roots = new.select("node", "root")
        if new.where("root <> was").isEmpty():
            return roots
