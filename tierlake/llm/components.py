"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import new_work_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each (node, other) the least ``other`` of its node."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumnRenamed("node", "of")
    return links.join(least, links["node"] == least["of"]).select("node", "other", "least")


def _pairs(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.select(F.greatest(node, other).alias("node"), F.least(node, other).alias("other")).where("node != other")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    every, nodes = links.agg(F.count("*"), F.count_distinct("node")).first()
    inner = links.select(F.col("node").alias("inner"))
    return every == nodes and links.join(inner, F.col("other") == F.col("inner"), "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two long columns) with the least node it can reach.

    Returns node and component. Each round first links the larger neighbours of
    every node, then the smaller ones and itself, to the least node next to it.
    That never adds links, keeps all components, and ends with each node linked
    to its component after a number of rounds that grows with the logarithm of
    the longest path. Every round is written to the shared folder, so a lost
    executor costs one round at most. Repeated links do no harm; a node that is
    only linked with itself is left out.
    """
    spark = links.sparkSession
    folder, number = new_work_dir(spark, "components"), 0
    _pairs(links.toDF("a", "b"), "a", "b").distinct().write.parquet(f"{folder}/0")
    while True:
        links = spark.read.parquet(f"{folder}/{number}")
        if _are_stars(links):
            roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return links.withColumnRenamed("other", "component").unionByName(roots)
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _pairs(_with_least(both).where("other > node").select("other", F.least("least", "node").alias("to")),
                        "other", "to")
        smaller = _with_least(larger)
        smaller = _pairs(smaller, "other", "least").unionByName(_pairs(smaller, "node", "least"))
        number += 1
        smaller.distinct().write.parquet(f"{folder}/{number}")
