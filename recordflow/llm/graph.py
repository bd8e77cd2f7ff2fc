"""Stored intermediate tables and connected components, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The lineage ends there, a lost executor costs no earlier step, and later joins
    know the table's size: Spark broadcasts it only below its own threshold and can
    split a hot key of a shuffled join, since both sides are then plain exchanges."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b); a component
    is named by its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest node it knows, which ends in one star per component after a number of rounds
    that grows with the logarithm of the path lengths. Edges stay distributed; only a
    count and a checksum reach the driver. Edges with a null end are left out; an empty
    input gives an empty result.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    for _ in range(max_rounds):
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .distinct())
        seen = mark
        both = links.union(links.select("b", "a"))
        # Stored, a node with very many links can be split in the join; an aggregate could not be.
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        larger = stored(both.join(lowest, "a").where("b > a")
                        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        links = stored(larger.join(lowest, "a")
                       .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                       .where("a <> b").distinct(), "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
