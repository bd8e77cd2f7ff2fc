"""Ranks of nodes by their links (PageRank), as a fixed-point iteration over Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_position
from recordflow.session import materialise

DAMPING = 0.85
STEPS = 4  # steps that one Spark job takes


def link_rank(links: DataFrame, name: str = "name", accuracy: float = 0.001, max_jobs: int = 60) -> DataFrame:
    """(name, rank) for every node of ``links`` (source, target), a row per link.

    With N nodes, rank(v) = 0.15 / N + 0.85 * (the ranks of the sources of all links into v,
    each divided by its links out, + D / N), where D is the rank of all nodes without links
    out. Every rank lies within ``accuracy`` of its exact value, relatively.

    D adds the same to every node, so ranks are proportional to the solution of
    y = 1 + 0.85 * (what links pass on of y), scaled to the sum 1; no step needs D. If a step
    changes no y by more than e, every y is within e of the solution, relatively: the error is
    what the links pass on of the changes, for ever, and the solution is what they pass on of 1.
    Before each job y is scaled so that its sum agrees with the equation, which leaves only
    differences between nodes to settle.

    Links are counted per pair of nodes once, and stay partitioned by source; a step shuffles
    only one partial sum per task and node. Links with a null end are left out.
    """
    links = links.select("source", "target").where("source is not null and target is not null")
    names = links.select(F.explode(F.array("source", "target")).alias("name")).distinct()
    nodes = with_position(names, ["name"], "node", "long")
    number = nodes.count()
    counted = links.groupBy("source", "target").agg(F.count("*").alias("links"))
    out = links.groupBy("source").agg(F.count("*").alias("out"))
    ids = lambda end: nodes.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (materialise(counted.join(out, "source").join(ids("source"), "source").join(ids("target"), "target")
                         .select(F.col("source_node").alias("node"), F.col("target_node").alias("target"),
                                 (DAMPING * F.col("links") / F.col("out")).alias("share")))
             .repartition(parts, "node").persist())
    passes = edges.select("node").distinct().withColumn("passes", F.lit(True))
    fixed = materialise(nodes.select("node").join(passes, "node", "left")
                        .select("node", F.coalesce("passes", F.lit(False)).alias("passes")))

    def step(ranks: DataFrame) -> DataFrame:
        passed = edges.join(ranks, "node").select(F.col("target").alias("node"), (F.col("share") * F.col("y")).alias("y"))
        return (fixed.select("node", F.lit(1.0).alias("y")).unionByName(passed)
                .groupBy("node").agg(F.sum("y").alias("y")))

    ranks, total, passing = fixed.withColumn("y", F.lit(1.0)), number, fixed.where("passes").count()
    for _ in range(max_jobs if number else 0):
        steps = [ranks.select("node", (F.col("y") * (number / (total - DAMPING * passing))).alias("y"))]
        for _ in range(STEPS):
            steps.append(step(steps[-1]))
        ranks = materialise(steps[-1].join(steps[-2].withColumnRenamed("y", "before"), "node").join(fixed, "node"))
        change, total, passing = ranks.agg(
            F.max(F.abs(F.col("y") - F.col("before"))), F.sum("y"),
            F.sum(F.when(F.col("passes"), F.col("y")).otherwise(0.0))).first()
        # Each y is then as close as that, relatively, and so is their sum.
        if change <= accuracy / 3:
            break
    else:
        if number:
            raise RuntimeError(f"ranks did not settle in {max_jobs * STEPS} steps")
    edges.unpersist()
    return ranks.join(nodes, "node").select(F.col("name").alias(name), (F.col("y") / total).alias("rank"))
