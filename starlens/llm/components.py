"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import pin


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `component` (the smallest node it reaches) for every node with a link.

    Alternates two steps until the links no longer change: each node passes its larger
    neighbours on to its smallest neighbour, then its smaller ones. Every step keeps the
    components as they are and never has more links than before, and what remains are stars
    around the smallest nodes after about log(nodes) rounds. A node's smallest neighbour is an
    aggregate that combines before the shuffle, so a node with very many links is no hot spot.
    NULL ends and links from a node to itself are ignored."""
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"),
                         (F.col(a) != F.col(b)).alias("proper")).where("proper").drop("proper")
    links, before = pin(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(least, "high").where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("low", "least"), F.struct(F.col("high").alias("low"), "least"))).alias("link"))
        links = pin(small.select(F.col("link.low").alias("high"), F.col("link.least").alias("low"))
                    .where("high != low").distinct())
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
