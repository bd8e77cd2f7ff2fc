"""Ledgers, histories and balances loaded in portions, late and again, against plain versions.

All rows are made up for the tests."""

import datetime as dt
import random

from recordflow.operators.ordering import with_neighbour
from recordflow.operators.stats import column_profile
from recordflow.plans.plays import PLAYS_SCHEMA, weekly_charts
from recordflow.plans.staff import STAFF_SCHEMA, staff_history_job
from recordflow.plans.texts import collocations
from recordflow.plans.transactions import TXN_SCHEMA
from recordflow.streaming.balances import CustomerBalances, streaming_customer_balance

DAY = dt.datetime(2020, 1, 1)


def purchases(spark, rows):
    """Rows of (txn_id, txn_date, cust_id, amount, days until it arrived)."""
    return spark.createDataFrame([(*r[:4], *[None] * 5, DAY + dt.timedelta(days=r[4])) for r in rows], TXN_SCHEMA)


def random_purchases(n, seed):
    rng = random.Random(seed)
    return [(f"t{rng.randrange(n // 3)}", rng.choice(["01-02-2020", "02-30-2020", "03-01-2020", None]),
             rng.choice(["1", "2", "03", None]), rng.choice(["5", "-2.50", "7.1", "x", "9" * 31, "9" * 30, None]),
             rng.randrange(6)) for _ in range(n)]


def cents(text):
    """Exact, unlike decimals of Python's default precision."""
    whole, _, part = text.partition(".")
    return int(whole + part.ljust(2, "0"))


def plain_balances(rows):
    text = lambda v: (v is not None, v or "")
    latest = {}
    for t, date, cust, amount, day in rows:
        version = (day, text(amount), text(cust), text(date))
        latest[t] = max(latest.get(t, version), version)
    found = {}
    for _, (_, amount), (known, cust), (_, date) in latest.values():
        if known and date in ("01-02-2020", "03-01-2020") and amount not in ("", "x", "9" * 31):
            count, total = found.get(cust, (0, 0))
            found[cust] = (count + 1, total + cents(amount))
    return found


def held(df):
    return {r["cust_id"]: (r["txn_count"], cents(str(r["balance"]))) for r in df.collect()}


def test_balances_follow_corrections_over_stops_and_restarts(spark, scratch):
    rows = random_purchases(120, 1)
    folder = f"{scratch}/data/txn_details.parquet"
    for part in (rows[:50], rows[50:90], rows[40:60]):
        purchases(spark, part).coalesce(1).write.mode("append").parquet(folder)
    first = streaming_customer_balance(spark, f"{scratch}/data", f"{scratch}/state", max_files=1, compact_every=2)
    assert held(first) == plain_balances(rows[:90])
    purchases(spark, rows[90:]).coalesce(1).write.mode("append").parquet(folder)
    again = streaming_customer_balance(spark, f"{scratch}/data", f"{scratch}/state", max_files=1, compact_every=2)
    assert held(again) == plain_balances(rows)


def test_a_batch_that_stopped_half_way_or_came_twice_counts_once(spark, scratch):
    rows = random_purchases(80, 2)
    balances = CustomerBalances(spark, scratch)
    balances.merge(purchases(spark, rows[:40]), 0)
    later = purchases(spark, rows[40:])
    balances.changes.merge(balances._changes(later.select("txn_id", *balances.purchases.values)), 1)
    balances.merge(later, 1)
    balances.merge(later, 1)
    assert held(balances.read()) == plain_balances(rows)


def test_late_staff_records_split_periods_and_repeated_ones_change_nothing(spark, scratch):
    day = lambda n: DAY + dt.timedelta(days=n)

    def load(part, *rows):
        spark.createDataFrame(rows, STAFF_SCHEMA).write.parquet(f"{scratch}/{part}/staff.parquet")
        got = staff_history_job(spark, f"{scratch}/{part}", table=f"{scratch}/table", output=f"{scratch}/{part}/out")
        return sorted((tuple(r) for r in got.select("emp_id", "role", "valid_from", "valid_to").collect()), key=repr)

    rows = [("a", "n", "clerk", day(0)), ("a", "n", "clerk", day(40)), ("a", "n", "clerk", day(80)), ("b", None, None, day(3))]
    whole = [("a", "clerk", day(0), None), ("b", None, day(3), None)]
    assert load("first", *rows) == whole
    assert load("again", *rows[1:]) == whole
    assert load("late", ("a", "n", "boss", day(50))) == [
        ("a", "boss", day(50), day(80)), ("a", "clerk", day(0), day(50)), ("a", "clerk", day(80), None), whole[1]]


def test_neighbours_across_units(spark):
    rng = random.Random(4)
    rows = [(k, DAY + dt.timedelta(days=d), rng.randrange(99)) for k in "ab" for d in rng.sample(range(900), 40)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    for following in (False, True):
        got = {(r["k"], r["t"]): r["near"] and r["near"]["v"] for r in with_neighbour(df, "k", "t", ["v"], "near", following).collect()}
        for k in "ab":
            own = sorted((r for r in rows if r[0] == k), reverse=following)
            assert [got[r[:2]] for r in own] == [None, *[r[2] for r in own[:-1]]]


def test_charts_keep_breaks_and_ties_apart(spark):
    plays = [(1, t, 0, 0, DAY + dt.timedelta(weeks=w), None) for w, ts in enumerate(["aab", "b", "ba", ""]) for t in ts] + [
        (1, None, 1, 0, DAY, None)]
    got = [tuple(r)[1:] for r in weekly_charts(spark.createDataFrame(plays, PLAYS_SCHEMA)).orderBy("week", "position").collect()]
    assert got == [(1, "a", 2, None, 1, 1), (2, "b", 1, None, 2, 1), (1, "b", 1, 2, 1, 2), (1, "a", 1, None, 1, 2), (2, "b", 1, 1, 1, 3)]


def test_collocations_of_repeated_single_and_no_words(spark):
    lines = spark.createDataFrame([("a a a b",), ("b",), ("",), (None,), ("a b",)], "value string")
    got = {tuple(r)[:3]: r["lift"] for r in collocations(lines).collect()}
    assert got == {("a", "a", 2): 2 * 4 / (4 * 2), ("a", "b", 2): 2 * 4 / (4 * 2)}
    assert collocations(lines.where("false")).count() == 0


def test_profile_of_empty_null_and_tied_columns(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("", None), ("a", None), ("b", None)], "x string, y string")
    assert {tuple(r) for r in column_profile(df).collect()} == {("x", 5, 0, 3, "", "b", "a", 2), ("y", 5, 5, 0, None, None, None, 0)}
    assert {tuple(r) for r in column_profile(df.where("false")).collect()} == {(c, 0, 0, 0, None, None, None, 0) for c in "xy"}


def test_profile_never_sorts_the_values(spark):
    df = spark.createDataFrame([("b", "x"), (None, "y")], "x string, y string")
    plan = column_profile(df)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "Expand" not in plan
