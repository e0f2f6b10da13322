"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node that has a link to another node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and self-links
    don't matter, and a link with a null end is no link.  ``component`` is the smallest
    node that can be reached.

    Every round hangs each node's neighbours under the smallest node around it, first the
    larger neighbours and then the smaller ones, so that the number of rounds grows with
    the logarithm of the longest path.  Rounds end when the links no longer change, which
    is when each component is a star around its smallest node.  A round's links go to the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while (state := _signature(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _around(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        around = _around(edges)
        edges = (around.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(around.select("a", F.col("root").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _around(edges: DataFrame) -> DataFrame:
    """The links with ``root``, the smallest node among ``a`` and all its neighbours."""
    return edges.join(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")), "a")


def _signature(edges: DataFrame) -> tuple:
    """A count and an order-free hash of the links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
