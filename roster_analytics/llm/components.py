"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.session import ensure_checkpoint_dir


def are_stars(edges: DataFrame) -> bool:
    """Whether each node of the distinct edges (``a`` below ``b``) either hangs below a single other one or has nodes below it."""
    sides = edges.selectExpr("a node", "1 above", "0 below").union(edges.selectExpr("b node", "0 above", "1 below"))
    places = sides.groupBy("node").agg((F.sum("above") + F.max("below")).alias("places"))
    return places.where("places > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node of the links (``a``, ``b``); the smallest node names a component.

    Each round hangs all neighbours of a node below its smallest neighbour,
    first the larger ones, then the smaller ones.  Rounds end when every
    component is a star around its smallest node.  Neighbourhoods are only ever
    reduced to their minimum, so a node may have any number of links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct().checkpoint()
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = (hung.join(smallest, "a").where("b <> least").selectExpr("b a", "least b")
                 .union(smallest.select("a", "least")).distinct().checkpoint())
    return edges.selectExpr("a node", "b component").union(edges.selectExpr("b node", "b component")).distinct()
