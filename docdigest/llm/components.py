"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docdigest.llm.common import stage


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the ``larger`` ones, or the others and the node."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    if larger:
        least = least.select("node", F.least("node", "least").alias("least"))
    joined = both.join(least, "node")
    if larger:
        out = joined.filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every node with a link to the smallest node that can be reached from it.

    ``links`` has columns ``a`` and ``b`` in any order, repeated or not; a node
    linked to itself only is left out.  Returns ``id`` and ``component``.
    Stars are merged again and again until each component is one star, which
    takes few rounds even for long chains.  No round gathers a node's
    neighbours: they are reduced to their minimum.
    """
    links = stage(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(state).first()[0]) != before:
        before = now
        links = stage(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
