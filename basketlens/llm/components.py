"""Connected components of a link table, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Returns ``node`` and ``root`` for every node but the roots themselves.
    Each round first hangs every node's larger neighbours, then its smaller
    ones, under its smallest neighbour, until the links form stars.  Rounds
    grow with the logarithm of the longest chain; a node with very many links
    only adds partial minima and a join that Spark can split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.select("a", "b", F.col("b").alias("under")).unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), allowMissingColumns=True)
        nodes = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"), F.min("under").alias("first"), F.max("under").alias("last"), F.max("b").alias("high"))
        # In a star, a node hangs under one other and has none below itself.
        done = F.col("first").isNull() | (F.col("first") == F.col("last")) & (F.col("high") < F.col("node"))
        lowest = checkpoint(nodes.select("node", F.least("node", "low").alias("low"), done.alias("done")))
        if lowest.where("not done").isEmpty():
            return lowest.where("low < node").select("node", F.col("low").alias("root"))
        lower = lowest.select("node", "low").join(lowest.select(F.col("node").alias("low"), F.col("low").alias("lower")), "low")
        hung = edges.join(lower, F.col("b") == F.col("node")).select("a", F.col("lower").alias("b")).repartition("a").distinct()
        low = F.min("b").over(Window.partitionBy("a"))
        stars = hung.select("a", "b", low.alias("low")).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = checkpoint(stars.distinct())
