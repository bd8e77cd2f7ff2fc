"""Rankings by links and by overlap, and as-of joins, against plain versions on small rows."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from recordflow.operators.links import link_rank
from recordflow.operators.overlap import most_overlapping
from recordflow.plans.lines import name_rank


def exact_ranks(links):
    names = sorted({n for link in links for n in link})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passes = np.zeros((n, n))
    for source, target in links:
        passes[at[target], at[source]] += 1
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("links", [
    [("a", "b")], [("a", "b"), ("b", "c"), ("c", "a")], [("a", "a"), ("a", "b"), ("a", "b"), ("b", "a")],
    [(str(i), str(i + 1)) for i in range(40)],
    [(str(random.Random(i).randrange(60)), str(random.Random(-i).randrange(9))) for i in range(1, 400)]])
def test_ranks_equal_the_solved_equations(spark, links):
    got = {r["name"]: r["rank"] for r in link_rank(spark.createDataFrame(links, "source string, target string")).collect()}
    want = exact_ranks(links)
    assert got.keys() == want.keys()
    assert all(abs(got[n] - want[n]) <= 0.001 * want[n] for n in want)


def test_no_links_give_no_ranks(spark):
    assert link_rank(spark.createDataFrame([(None, "a")], "source string, target string")).count() == 0


def test_names_equal_the_solved_equations(spark, sf_tiny):
    pairs = spark.read.parquet(f"{sf_tiny}/name_pairs.parquet").select("source", "target").collect()
    want = exact_ranks([(r[0].lower(), r[1].lower()) for r in pairs])
    got = {r["name"]: r["rank"] for r in name_rank(spark, sf_tiny).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[n] / want[n] - 1) for n in want) <= 0.001


@pytest.mark.parametrize("active", [0, 3, 1000])
def test_overlaps_do_not_depend_on_how_active_members_are(spark, active):
    rng = random.Random(5)
    rows = [(f"g{int(rng.triangular(0, 30, 0))}", int(rng.triangular(0, 40, 0))) for _ in range(220)]
    rows += [(f"h{i}", 0) for i in range(15)] + [(None, 1), ("g1", None)]
    members = {}
    for group, member in rows:
        if group is not None and member is not None:
            members.setdefault(group, set()).add(member)
    want = []
    for group, own in members.items():
        others = sorted((-len(own & their) / len(own | their), other, len(own & their))
                        for other, their in members.items() if other != group and own & their)
        want += [(group, i + 1, other, common, -less) for i, (less, other, common) in enumerate(others[:4])]
    got = most_overlapping(spark.createDataFrame(rows, "grp string, who int"), "grp", "who", k=4, active=active)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
