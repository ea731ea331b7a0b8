"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.sources.workspace import written


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node but the roots.

    `edges` has two columns of one sortable type.  Alternates two steps until only stars are left:
    every node links its larger neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest of them.  Nodes with many links only ever meet as partial minima and
    in joins with one row per node, so a hub costs no single task.
    """
    a, b = edges.columns
    links = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), f"{folder}/links-0")
    turn = 0
    while not _only_stars(links):
        turn += 1
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("lowest"))
        large = both.join(lowest, "node").where(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("node", "lowest").alias("root")).distinct()
        large = written(large, f"{folder}/large-{turn}")
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = large.join(lowest, "node").where(F.col("root") != F.col("lowest")).select(
            F.col("root").alias("node"), F.col("lowest").alias("root"))
        links = written(small.unionByName(lowest.withColumnRenamed("lowest", "root")).distinct(),
                        f"{folder}/links-{turn}")
    return links


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has a root itself."""
    roles = links.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        links.select(F.col("root").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    uses = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return uses.where("below + above > 1").isEmpty()
