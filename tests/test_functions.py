"""Scalar expressions on rows built by the tests."""

from pyspark.sql import functions as F

from recordflow.functions import (
    amount_value,
    is_valid_amount,
    java_split,
    java_trim,
    purchase_date,
    split_first,
    words,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_words_keep_vertical_tab_and_punctuation(spark):
    assert one(spark, words("v"), "a\x0bb  c.\tD\r\n\fe") == ["a\x0bb", "c.", "D", "e"]
    assert one(spark, words("v"), "   ") == []
    assert one(spark, words("v"), "") == []


def test_split_first(spark):
    head, tail = split_first("v", ",")
    rows = spark.createDataFrame([("k, v,w",), ("solo",), ("",), (",x",), ("y,",)], "v string")
    got = [tuple(r) for r in rows.select(head, tail).collect()]
    assert got == [("k", " v,w"), ("solo", ""), ("", ""), ("", "x"), ("y", "")]


def test_java_split_drops_only_trailing_empty_fields(spark):
    rows = spark.createDataFrame([("a b c",), ("a b ",), ("",), ("   ",), (" a  b",)], "v string")
    got = [r[0] for r in rows.select(java_split("v", " ")).collect()]
    assert got == [["a", "b", "c"], ["a", "b"], [""], [], ["", "a", "", "b"]]


def test_java_split_escapes_regex_characters(spark):
    assert one(spark, java_split("v", "."), "a.b..") == ["a", "b"]
    assert one(spark, java_split("v", "|"), "a|b") == ["a", "b"]


def test_java_trim_removes_control_characters(spark):
    assert one(spark, java_trim("v"), "\t\x01 a b\r\n") == "a b"
    assert one(spark, java_trim("v"), " a") == " a"


def test_amounts(spark):
    # Made-up amount texts, most of them deliberately malformed.
    rows = spark.createDataFrame(
        [("040.33",), ("-5",), ("1.5",), ("n/a",), ("12,50",), ("$45.00",), (" 33.10",),
         ("NaN",), ("",), (None,), ("1.234",), ("+1",), ("7.",)], "v string")
    got = [(r[0], r[1]) for r in rows.select(is_valid_amount("v"), amount_value("v").cast("string")).collect()]
    assert got == [(True, "40.33"), (True, "-5.00"), (True, "1.50")] + [(False, None)] * 10


def test_purchase_dates(spark):
    # Made-up date texts, some deliberately malformed or naming no real day.
    rows = spark.createDataFrame(
        [("06-26-2011",), ("2011/06/26",), ("13-01-2012",), ("02-30-2012",), ("02-29-2012",),
         ("6-26-2011",), ("",), (None,)], "v string")
    got = [r[0] for r in rows.select(purchase_date("v").cast("string")).collect()]
    assert got == ["2011-06-26", None, None, None, "2012-02-29", None, None, None]


def test_upper_uses_full_mapping(spark):
    assert one(spark, F.upper("v"), "straße") == "STRASSE"


def test_rules_hold_before_a_final_line_terminator(spark):
    # Made-up values ending in a line terminator, which must not be taken as the end.
    assert one(spark, java_split("v", ","), ",\r") == ["", "\r"]
    assert one(spark, java_split("v", " "), "a b \r") == ["a", "b", "\r"]
    assert one(spark, java_split("v", " "), "a b \n") == ["a", "b", "\n"]
    assert one(spark, java_trim("v"), "a \u2028") == "a \u2028"
    rows = spark.createDataFrame([("12.50\n",), ("12.50\r",), ("-3\r\n",)], "v string")
    assert [r[0] for r in rows.select(is_valid_amount("v")).collect()] == [False, False, False]
    assert one(spark, purchase_date("v"), "06-26-2011\n") is None


def test_validation_rejects_ids_with_a_trailing_line_end(spark):
    from recordflow.plans.transactions import validation_reason
    df = spark.createDataFrame([("t", "06-26-2011", "123\n", "1.00"), ("t", "06-26-2011", "123", "1.00")],
                               "txn_id string, txn_date string, cust_id string, amount string")
    assert [r[0] for r in df.select(validation_reason()).collect()] == ["bad_customer", None]
