"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starhouse.session import stage


def _star(links: DataFrame) -> DataFrame:
    """Point the neighbours ``v`` of each node ``u`` at the smallest node around it."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(lowest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``u`` and ``v``; NULLs and self-links are
    ignored.  Returns ``node`` and ``component`` for every node with a link, the
    smallest included.  Every round alternates a step over all neighbours with
    one over smaller neighbours, so the number of rounds grows with the
    logarithm of the longest path and no node's neighbours meet in one place.
    """
    links = stage(links.where("u != v").select(F.greatest("u", "v").alias("u"),
                                               F.least("u", "v").alias("v")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _star(large).union(large.groupBy("u").agg(F.min("v").alias("v")))
        links = stage(small.where("u != v").distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())
