"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``links`` has long columns ``a`` and ``b``; returns one row (``node``,
    ``root``) per node that has a link to another node.  Each round ties the
    neighbours of every node to the smallest of them, first the larger ones and
    then the smaller ones, until the links form stars.  The number of rounds
    grows with the logarithm of the longest path.  Rounds are written to the
    shared checkpoint folder, so a lost executor doesn't repeat earlier ones.
    """
    edges = saved(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        lowest = _tie(down)
        edges = saved(lowest.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(lowest.select("a", F.col("low").alias("b")))
                      .where("a <> b").distinct(), "links")


def _tie(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest node among ``a`` and its neighbours."""
    low = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return edges.join(low, "a")
