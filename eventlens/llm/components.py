"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.files import write_table


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``: long) with the smallest node it reaches.

    Returns ``node``, ``component`` for every node of an edge between different nodes;
    self-links and edges with a null end are ignored, repeated edges count once.

    Large-star and small-star steps alternate: every node hands its larger (then its
    smaller) neighbours to the smallest node it knows. Both keep components whole and
    turn each into a star around its smallest node after a number of steps that grows
    with the logarithm of its size. Nodes meet in grouped minima and joins only, so a hub
    is pre-aggregated and its rows can be split. Each step's edges are written, which
    cuts the lineage.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_table(links, spark, "components")
    before = None
    while True:
        links = write_table(_small_star(_large_star(links)), spark, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # a link (a, b) has a > b: a is the larger neighbour of b
    moved = links.join(least.withColumnRenamed("a", "b"), "b")
    return moved.select("a", F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
