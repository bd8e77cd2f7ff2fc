"""Operators on small rows built by the tests, including empty inputs and NULLs."""

import pytest
from pyspark.sql import functions as F

from recordflow.operators import (
    conditional_counters,
    count_by_route,
    count_flagged_by_key,
    delimited_token_count,
    drop_empty_lines,
    drop_malformed,
    filter_by_age,
    filter_key_ignore_case,
    filter_with_counters,
    last_value_per_key,
    latest_per_key,
    most_frequent_word,
    ordered_groups,
    route_by_range,
    secondary_sort,
    sort_dedup_by_key,
    top_k_distinct,
    top_k_per_group,
    top_k_rows,
    total_word_count,
    union_inputs,
    union_tagged,
    with_position,
    word_count,
)
from recordflow.operators.positions import batch_rows, running_offsets


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_filter_key_ignore_case(spark):
    df = spark.createDataFrame([("Oak",), ("OAK",), ("oaks",), (" oak",), (None,)], "key string")
    assert sorted(rows(filter_key_ignore_case(df, "oak"))) == [("OAK",), ("Oak",)]


def test_filter_by_age(spark):
    df = spark.createDataFrame([("a", 1987), ("b", 1988), ("c", None)], "name string, y int")
    assert rows(filter_by_age(df, "y", 2018, 30)) == [("a", 1987)]


def test_drop_empty_lines(spark):
    df = spark.createDataFrame([("",), (" ",), ("\r",)], "value string")
    assert rows(drop_empty_lines(df)) == [(" ",), ("\r",)]


def test_drop_malformed(spark):
    df = spark.createDataFrame([("a b c",), ("a b",), ("a b ",), ("a  b",)], "value string")
    assert rows(drop_malformed(df, "value", " ", 3), "fields") == [(["a", "b", "c"],), (["a", "", "b"],)]


def test_word_count_total_and_top(spark):
    df = spark.createDataFrame([("b a B b a B",), ("",), ("  \t",)], "value string")
    assert sorted(rows(word_count(df))) == [("B", 2), ("a", 2), ("b", 2)]
    assert rows(most_frequent_word(df)) == [("B", 2)]
    assert rows(total_word_count(df)) == [(6,)]


def test_word_jobs_on_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    assert rows(word_count(df)) == []
    assert rows(most_frequent_word(df)) == []
    assert rows(total_word_count(df)) == [(0,)]


def test_delimited_token_count(spark):
    df = spark.createDataFrame([("a, A,,b,,",), (",,",), ("",), ("ß\t",)], "value string")
    assert sorted(rows(delimited_token_count(df))) == [("", 2), ("A", 2), ("B", 1), ("SS", 1)]


def test_count_flagged_by_key(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 0), ("x", 1), ("z", None)], "k string, f int")
    assert rows(count_flagged_by_key(df, "k", "f")) == [("x", 2)]


def test_count_by_route(spark):
    df = spark.createDataFrame([("Cricket", "India"), ("Cricket", "India"), ("Cricket", "Kenya"),
                                ("Golf", "India")], "game string, country string")
    cricket = F.col("game") == "Cricket"
    rules = [(cricket & (F.col("country") != "India"), 0), (cricket & (F.col("country") == "India"), 1)]
    got = sorted(rows(count_by_route(df, "game", rules, 2)))
    assert got == [(0, "Cricket", 1), (1, "Cricket", 2), (2, "Golf", 1)]


def test_conditional_counters_count_bytes(spark):
    df = spark.createDataFrame([("Österreich", 0.0), ("Kenya", None), (None, 0.0)], "c string, e double")
    got = rows(conditional_counters(df, long=F.octet_length("c") > 10, zero=F.col("e") == 0))
    assert got == [(1, 2)]


def test_filter_with_counters(spark):
    df = spark.createDataFrame([(1987,), (1988,), (1950,), (None,)], "y int")
    kept, obs = filter_with_counters(df, F.col("y") < 1988, total=F.lit(True), old=F.col("y") < 1988)
    assert kept.count() == 2
    assert obs.get == {"total": 4, "old": 2}


def test_latest_per_key_breaks_ties_with_nulls_smallest(spark):
    df = spark.createDataFrame([("e", 1, None, "x"), ("e", 1, "a", "y"), ("e", 0, "z", "z"), ("f", None, None, "w")],
                               "k string, t int, r string, n string")
    got = sorted(rows(latest_per_key(df, ["k"], ["t", "r"], ["n"])), key=repr)
    assert got == [("e", 1, "a", "y"), ("f", None, None, "w")]


def test_last_value_per_key(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("a", "z", 2)], "k string, v string, o int")
    assert rows(last_value_per_key(df, "k", "v", "o")) == [("a", "y")]


def test_top_k_distinct_and_rows(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 7), (4, 5)], "position int, score int")
    distinct = top_k_distinct(df, "score", ["position"], k=2)
    assert rows(distinct, "position", "score") == [(3, 7), (1, 9)]
    top = top_k_rows(df, [F.desc("score"), F.asc("position")], 2)
    assert rows(top) == [(1, 9), (2, 9)]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_sort_dedup_by_key(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("b", 3)], "name string, seq int")
    assert rows(sort_dedup_by_key(df, "name", ["seq"], [])) == [("a", 2), ("b", 3)]


def test_secondary_sort_and_ordered_groups(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("w", "a"), ("x", "b")], "c string, p string")
    assert rows(secondary_sort(df, "c", "p")) == [("w", "a"), ("x", "b"), ("x", "b"), ("x", "a")]
    got = sorted(rows(ordered_groups(df, "c", "p", name="places")))
    assert got == [("w", ["a"]), ("x", ["b", "b", "a"])]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("a", 5), ("b", 1)], "g string, v int")
    got = sorted(rows(top_k_per_group(df, ["g"], [F.desc("v")], 2), "g", "v", "position"))
    assert got == [("a", 3, 2), ("a", 5, 1), ("b", 1, 1)]


def test_with_position_is_a_global_rank(spark):
    df = spark.createDataFrame([(f"k{i:03d}", i % 7) for i in range(200)], "k string, n int")
    got = rows(with_position(df, [F.desc("n"), F.asc("k")]).orderBy("position"), "k", "n", "position")
    want = sorted(((r[0], r[1]) for r in df.collect()), key=lambda r: (-r[1], r[0]))
    assert [(k, n) for k, n, _ in got] == want
    assert [p for _, _, p in got] == list(range(1, 201))


def test_route_by_range(spark):
    df = spark.createDataFrame([(29999,), (30000,), (49999,), (50000,), (None,)], "s int")
    assert [r["bucket"] for r in route_by_range(df, "s").collect()] == [0, 1, 1, 2, None]


def test_batches_and_offsets(spark):
    df = spark.createDataFrame([("f", i, "é" if i == 1 else "x") for i in range(1, 8)] + [("g", 5, "y")],
                               "file string, line_no bigint, value string")
    got = sorted(rows(batch_rows(df, 3, "file", "line_no"), "file", "line_no", "batch"))
    assert [b for f, _, b in got if f == "f"] == [0, 0, 0, 1, 1, 1, 2]
    assert [b for f, _, b in got if f == "g"] == [0]
    sized = df.withColumn("b", F.octet_length("value") + 1)
    offsets = running_offsets(sized, "file", "line_no", "b", chunk_rows=2)
    got = sorted(rows(offsets, "file", "line_no", "offset", "position"))
    assert [o for f, _, o, _ in got if f == "f"] == [0, 3, 5, 7, 9, 11, 13]
    assert [p for f, _, _, p in got if f == "f"] == list(range(7))


def test_unions_keep_every_row(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "key string, value string")
    b = spark.createDataFrame([("2", None)], "key string, value string")
    assert union_inputs(a, b).count() == 3
    tagged = union_tagged(left=a, right=b)
    assert sorted(rows(tagged, "source")) == [("left",), ("left",), ("right",)]


def test_null_lines_add_nothing(spark):
    df = spark.createDataFrame([(None,), ("a b",), (None,)], "value string")
    assert sorted(rows(word_count(df))) == [("a", 1), ("b", 1)]
    assert rows(total_word_count(df)) == [(2,)]
    assert sorted(rows(delimited_token_count(df))) == [("A B", 1)]
    assert rows(drop_empty_lines(df)) == [("a b",)]
