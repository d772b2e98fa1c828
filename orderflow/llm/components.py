"""Connected components of a graph kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (`root`) of every node but the roots themselves (`node`).

    `edges` has the columns `a` and `b`. Two steps alternate until nothing changes: every node
    hands its larger neighbours, then its smaller ones, over to its smallest neighbour. Only
    minima are gathered per node, so a node may have any number of edges.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(smaller.unionAll(least.select("node", F.col("least").alias("root"))).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
