"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored


def _point_to_minimum(links: DataFrame, minima: DataFrame) -> DataFrame:
    """(a, b) becomes (b, smallest node that a knows)."""
    return links.join(stored(minima, "star-minima"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for the nodes in links.

    links has two columns of node numbers; direction, repeats and links of a node
    to itself don't matter. Nodes that are their own component's smallest are left
    out. Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows; the rounds end when nothing changes, usually after
    a few. Each step joins on a table read from storage, so that adaptive execution
    can split the links of a node that has very many.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = stored(_point_to_minimum(both.where("b > a"), low).distinct(), "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _point_to_minimum(large, low).where("a <> b")
        now = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "small-star")
