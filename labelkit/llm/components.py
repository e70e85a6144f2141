"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.session import run_folder


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: its larger ones, or the others."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    tied = joined.where(F.col("b") > F.col("a")) if larger else joined
    tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        tied = tied.unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Each round ties larger neighbours, then smaller ones, to the smallest node around them, until
    every component is a star. Rounds grow with the logarithm of the table; each is written out, so
    a lost executor repeats one round at most. Loops and repeated links do no harm; links with a null
    end are ignored. Nodes that occur in no link, or only in a loop, are not listed.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((F.col(a) != F.col(b))).distinct()
    before = None
    while True:
        path = run_folder(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = _hook(_hook(edges, True), False)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
