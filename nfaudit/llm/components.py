"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nfaudit.storage import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node that ``u`` reaches in one step, itself included."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return links.join(smallest, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Large and small stars by turns: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node it knows.  The number of
    turns grows with the logarithm of the component's size.  The smallest
    neighbours are combined before the shuffle and joined back, so a node with
    very many links is never gathered in one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = checkpointed(links)
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _to_smallest(large)
        small = low.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(low.select("u", F.col("low").alias("v")))
        links = checkpointed(small.where("u <> v").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
