"""The groups whose members overlap most, found exactly without pairing all groups of an
active member.

A member of m groups makes m * m / 2 pairs of groups. Members of more than ``active`` groups
are kept out of the pairing, as they would make nearly all pairs. What they contribute:

* For two groups that share another member too, the active members of both are intersected.
* Two groups that share active members only have an overlap that depends on nothing but which
  active members each has, and their sizes. So among groups with the same active members, only
  the ``k`` + 1 smallest can be in anyone's top ``k``, and only these are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import top_k_per_group, with_position
from recordflow.session import materialise


def _active_links(active: DataFrame, k: int) -> DataFrame:
    """(a, b, common) for groups with common active members, counting only these. Each ``a`` gets all
    ``b`` that can be among its ``k`` best if they share no other member."""
    held = materialise(active.groupBy("group", "size").agg(F.sort_array(F.collect_set("member")).alias("held")))
    kinds = materialise(held.groupBy("held").agg(F.min("group").alias("kind")))
    smallest = materialise(top_k_per_group(held.join(kinds, "held"), ["kind"], ["size", "group"], k + 1)
                           .select("kind", F.col("group").alias("b"), F.col("size").alias("b_size")))
    members = kinds.select("kind", F.explode("held").alias("member"))
    shared = (members.join(members.withColumnRenamed("kind", "other"), "member")
              .groupBy("kind", "other").agg(F.count("*").alias("common")))
    # Of equal overlaps the smaller groups win as well, whatever kind they are of.
    offers = top_k_per_group(shared.join(smallest.withColumnRenamed("kind", "other"), "other"),
                             ["kind", "common"], ["b_size", "b"], k + 1)
    return (held.join(kinds, "held").select("kind", F.col("group").alias("a"))
            .join(materialise(offers.select("kind", "b", "common")), "kind").where("a <> b").select("a", "b", "common"))


def most_overlapping(rows: DataFrame, group: str, member: str, k: int = 10, active: int = 1000) -> DataFrame:
    """(group, position, other, common, similarity): for each ``group`` the ``k`` other groups with the
    greatest Jaccard similarity of their distinct members, ties by name in byte order.

    Only groups with a common member are compared. Repeated rows count once; rows with a null
    group or member are left out. ``active`` decides how the work is done, not the result.
    Similarities are compared as doubles, which tells all fractions of groups with up to 60
    million members apart.
    """
    pairs = rows.select(F.col(group).alias("name"), F.col(member).alias("member")).dropna().distinct()
    sizes = with_position(pairs.groupBy("name").agg(F.count("*").alias("size")), ["name"], "group", "long")
    held = materialise(pairs.join(sizes, "name").select("group", "size", "member"))
    busy = materialise(held.groupBy("member").agg(F.count("*").alias("groups")).where(F.col("groups") > active))
    usual, hot = held.join(busy, "member", "left_anti"), held.join(busy.select("member"), "member")

    side = lambda name: usual.select("member", F.col("group").alias(name))
    common = (side("a").join(side("b"), "member").where("a < b")
              .groupBy("a", "b").agg(F.count("*").alias("common")))
    if not busy.isEmpty():
        hot = materialise(hot)
        lists = hot.groupBy("group").agg(F.collect_set("member").alias("held"))
        both = F.size(F.array_intersect("a_held", "b_held"))
        common = (common.join(lists.select(F.col("group").alias("a"), F.col("held").alias("a_held")), "a", "left")
                  .join(lists.select(F.col("group").alias("b"), F.col("held").alias("b_held")), "b", "left")
                  .select("a", "b", (F.col("common") + F.coalesce(F.greatest(both, F.lit(0)), F.lit(0))).alias("common")))
    common = materialise(common)
    found = common.unionByName(common.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    if not busy.isEmpty():
        found = found.unionByName(_active_links(hot, k)).groupBy("a", "b").agg(F.max("common").alias("common"))

    sized = lambda end: sizes.select(F.col("group").alias(end), F.col("size").alias(f"{end}_size"))
    similarity = F.col("common") / (F.col("a_size") + F.col("b_size") - F.col("common"))
    best = top_k_per_group(found.join(sized("a"), "a").join(sized("b"), "b").withColumn("similarity", similarity),
                           ["a"], [F.desc("similarity"), "b"], k)
    named = lambda end, name: sizes.select(F.col("group").alias(end), F.col("name").alias(name))
    return (best.join(named("a", group), "a").join(named("b", "other"), "b")
            .select(group, "position", "other", "common", "similarity"))
