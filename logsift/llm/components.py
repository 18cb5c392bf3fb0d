"""Connected groups of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each node can reach: columns `node` and `component`, for every node with a link.

    `links` has two columns of ids, without nulls, in any order and number. Each
    pass hangs the neighbours of a node on the smallest of them, first the larger
    ones and then the smaller ones, until every group is a star around its
    smallest id. The number of links never grows, and passes grow with the
    logarithm of a group's extent.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    pairs, before = saved(pairs, "links"), None
    while (state := pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.greatest("b", "low").alias("x"), F.col("low").alias("y"))
        pairs = saved(smaller.union(lowest).where("x > y").distinct().toDF("a", "b"), "links")
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(pairs.select("b", "b").distinct())
