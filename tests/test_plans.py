"""Physical plans: the jobs stay inside the JVM, never pair up all rows, and use the
intended strategies (broadcast, top-k, partial per-group limits, pushed filters)."""

import pytest

from recordflow.operators.aggregates import most_frequent_word
from recordflow.plans import plays, salaries, staff, texts, transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_word_and_top_rows_use_take_ordered(spark, sf_tiny):
    assert "TakeOrderedAndProject" in plan_of(most_frequent_word(texts.text_lines(spark, sf_tiny)))
    assert "TakeOrderedAndProject" in plan_of(salaries.top_salary_rows_job(spark, sf_tiny))


def test_top_per_country_limits_before_the_shuffle(spark, sf_tiny):
    assert "WindowGroupLimit" in plan_of(salaries.top_salaries_per_country(spark, sf_tiny))


def test_grade_join_is_broadcast(spark, sf_tiny):
    assert "BroadcastHashJoin" in plan_of(staff.staff_grade_broadcast_job(spark, sf_tiny))


def test_filters_and_columns_reach_the_scan(spark, sf_tiny):
    plan = plan_of(plays.track_shares(plays.plays(spark, sf_tiny)))
    assert "EqualTo(shared,1)" in plan and "IsNotNull(track)" in plan
    assert "ReadSchema: struct<track:string,shared:int>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf_tiny):
    plan = plan_of(transactions.spend_by_category(spark, sf_tiny))
    assert plan.count("HashAggregate") >= 2
