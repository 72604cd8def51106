"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, root): the smallest node that each linked node reaches.

    Every round, a node takes the smallest root among its neighbours and then its root's
    root, so long chains shrink by half; each round's table is written, so a lost
    executor does not set it back.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = keep(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("root"), F.lit(True).alias("moved")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("near_node")).agg(F.min("root").alias("near_root")))
        hooked = (roots.join(near, F.col("node") == F.col("near_node"))
                  .select("node", F.col("root").alias("old"), F.least("root", "near_root").alias("next")))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        roots = keep(hooked.join(above, "next").select(
            "node", F.least("next", "above").alias("root"),
            (F.least("next", "above") < F.col("old")).alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("node", "root")
