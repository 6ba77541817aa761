"""Connected components of a graph of links, found by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node in the links (a, b); the component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest node it
    knows. That keeps what is connected together and ends, after about log(nodes) rounds, with every
    node linked to the smallest of its component alone. Links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionAll(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("b"))
        smaller = larger.join(smallest.withColumnRenamed("b", "least"), "a").filter("b > least") \
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionAll(smallest).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(links.select("b", "b").distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
