"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.session import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another one.

    ``component`` is the smallest node that links can reach.  Each round
    points larger neighbours, then smaller ones, at the smallest neighbour;
    links only ever shrink to stars, so a group of n nodes costs about n
    rows a round and needs a number of rounds that grows as its logarithm.
    Every round is a written table: a lost executor repeats one round.
    Links with a null end or from a node to itself are ignored; an empty
    table gives an empty result.
    """
    edges = staged(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "links")
    while not edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty() or \
            not edges.groupBy("u").count().where("count > 1").isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        large = staged(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = staged(small, "links")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())
