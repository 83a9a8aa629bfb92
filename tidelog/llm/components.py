"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.workspace import run_folder


def _point_to_least(edges: DataFrame, folder: str) -> DataFrame:
    """One round: neighbours point to the least node near them, first larger and then smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    small.where("a <> b").distinct().write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and least node reachable, for each node of `edges` (a, b: long) that has a smaller one in reach.

    Returns id and component.  The graph shrinks to stars in a few rounds; each
    round is a table in the shared folder, so no lineage builds up.
    """
    folder = run_folder(edges.sparkSession, "components")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    digest, rounds = None, 0
    while True:
        edges = _point_to_least(edges, f"{folder}/{rounds}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == digest or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        digest, rounds = now, rounds + 1
