"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root): each linked node with the smallest node it can reach.

    `links` has two long columns. Large and small stars alternate until nothing changes; each turn
    is written to the checkpoint folder. Nodes without links, NULLs and self-links give no row.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs, before = pairs.distinct().checkpoint(), None
    while (state := _state(pairs)) != before:
        pairs, before = _small_star(_large_star(pairs)).checkpoint(), state
    return pairs


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbourhood."""
    both = pairs.union(pairs.select("root", "node"))
    lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("node").agg(F.min("root").alias("low"))
    moved = pairs.join(lowest, "node").where("root != low").select("root", "low")
    return moved.union(lowest).toDF("node", "root").distinct()
