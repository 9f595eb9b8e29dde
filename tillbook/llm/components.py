"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it can reach.

    Returns one row (node, component) per node that has an edge to another node. Each round
    hangs larger neighbours, then smaller ones, on the smallest neighbour, until every
    component is a star; rounds grow with the logarithm of the longest path. Each round is
    stored in the shared checkpoint folder, so a lost executor costs one round at most. No
    edges give no rows; loops, repeated edges and null ends are ignored.
    """
    stars = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    seen = _summary(stars)
    while True:
        stars = materialize(_hang_smaller(_hang_larger(stars)))
        now = _summary(stars)
        if now == seen:
            return stars.select("node", F.col("parent").alias("component")).unionByName(
                stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        seen = now


def _summary(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hang_larger(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("low")).select(
        "node", F.least("low", "node").alias("low"))
    return (both.where("parent > node").join(smallest, "node")
            .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct())


def _hang_smaller(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("parent").alias("low"))
    moved = stars.join(smallest, "node").where("parent != low").select(
        F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.unionByName(smallest.withColumnRenamed("low", "parent")).distinct()
