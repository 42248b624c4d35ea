"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.sources.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _is_final(links: DataFrame) -> bool:
    """Whether every node points at one other node, which points at none."""
    ends = links.select(F.col("a").alias("node"), "b").unionByName(
        links.select(F.col("b").alias("node"), F.lit(None).cast(links.schema["b"].dataType).alias("b")))
    return (ends.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.count("b").alias("down"),
                                     F.count("*").alias("all"))
            .where("low <> high or (down > 0 and all > down)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach: ``(node, component)``.

    Alternating large-star and small-star steps: each points neighbours at the
    smallest node in view, until every link leads straight to the smallest
    node. The number of steps grows with the logarithm of the graph; each is a
    grouped minimum and a join of two-column rows, whatever a node's degree.
    Links with a null end or from a node to itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        wide = _both_ways(links)
        nearest = wide.groupBy("a").agg(F.min("b").alias("low"))
        links = wide.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        nearest = links.groupBy("a").agg(F.min("b").alias("low"))
        pointed = links.join(nearest, "a")
        links = stored(pointed.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(pointed.select("a", F.col("low").alias("b")))
                       .where("a <> b").distinct(), "links")
        if _is_final(links):
            break
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
