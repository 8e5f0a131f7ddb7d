"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): rows of node and component.

    Each pass links the neighbours of every node to the smallest of them, first the larger and then the smaller
    ones. The links become stars around each component's smallest node after about log(n) passes. Every pass is
    written to shared storage, so no pass depends on an earlier one's executors.
    """
    spark = links.sparkSession
    folder = work_path(spark, "components")
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def stored(edges: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{n}")
        kept = spark.read.schema("a long, b long").parquet(f"{folder}/{n}")
        return kept, tuple(kept.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = stored(ordered, 0)
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges, new = stored(smaller.select("e.a", "e.b").where("a != b").distinct(), turn)
        if new == state:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(edges.select("b", "b").distinct())
        state = new
