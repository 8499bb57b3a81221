"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicemart.llm.storage import stage


def _hang_below_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node among it and its neighbours.

    With ``larger_only`` every neighbour larger than the node moves, otherwise the node
    itself and its smaller neighbours do. Either keeps all components as they are.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, for each node with a link: root is its component's smallest node.

    ``links`` has two bigint columns; direction, repeats, self-links and NULLs do not
    matter. The number of rounds grows with the logarithm of the longest chain, and each
    round ends in a stored table.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = stage(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stage(_hang_below_smallest(_hang_below_smallest(links, True), False), "links")
    own = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(own)
