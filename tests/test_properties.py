"""The string rules checked against plain-Python versions of the same rules, on
generated lines full of separators, control characters and non-ASCII letters."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import java_split, java_trim, split_first, words
from recordflow.operators.aggregates import delimited_tokens

ALPHABET = st.sampled_from(list("ab, \t\x0b\r\f\x01éßﬁ,,  ") + ["İ", "Ö", "x"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
CONTROL = "".join(chr(c) for c in range(0x21))


def py_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_words(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", s)


def py_split_first(s: str, sep: str) -> tuple[str, str]:
    head, found, tail = s.partition(sep)
    return (head, tail) if found else (s, "")


def frame(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")


@SETTINGS
@given(lines=LINES)
def test_split_words_and_first_split(spark, lines):
    head, tail = split_first("v", ",")
    got = frame(spark, lines).select("i", java_split("v", ",").alias("c"), java_split("v", " ").alias("s"),
                                     words("v").alias("w"), head.alias("h"), tail.alias("t")).collect()
    for row in sorted(got, key=lambda r: r["i"]):
        s = lines[row["i"]]
        assert row["c"] == py_split(s, ","), repr(s)
        assert row["s"] == py_split(s, " "), repr(s)
        assert row["w"] == py_words(s), repr(s)
        assert (row["h"], row["t"]) == py_split_first(s, ","), repr(s)


@SETTINGS
@given(lines=LINES)
def test_trim_and_tokens(spark, lines):
    got = frame(spark, lines).select("i", java_trim("v").alias("t"), delimited_tokens("v").alias("k")).collect()
    for row in sorted(got, key=lambda r: r["i"]):
        s = lines[row["i"]]
        assert row["t"] == s.strip(CONTROL), repr(s)
        assert row["k"] == [t.upper().strip(CONTROL) for t in py_split(s, ",")], repr(s)


def test_upper_case_mapping_of_special_letters(spark):
    got = spark.createDataFrame([("ßﬁé",)], "v string").select(F.upper("v")).first()[0]
    assert got == "ßﬁé".upper() == "SSFIÉ"


GROUPED = st.lists(st.tuples(st.sampled_from(["f", "g", "h"]), st.integers(0, 30), st.integers(0, 9)),
                   min_size=1, max_size=60)


@SETTINGS
@given(rows=GROUPED, chunk=st.integers(1, 8))
def test_chunked_offsets_equal_a_plain_running_sum(spark, rows, chunk):
    from recordflow.operators.positions import running_offsets
    df = spark.createDataFrame(rows, "g string, o long, size long")
    got = running_offsets(df, "g", "o", "size", chunk_rows=chunk).collect()
    for r in got:
        earlier = [x for x in rows if x[0] == r["g"] and x[1] < r["o"]]
        assert r["position"] == len(earlier)
        assert r["offset"] == sum(x[2] for x in earlier)
    assert len(got) == len(rows)


@SETTINGS
@given(values=st.lists(st.integers(0, 5), min_size=1, max_size=80, unique=False))
def test_positions_are_a_global_rank(spark, values):
    from recordflow.operators.ordering import with_position
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    got = with_position(spark.createDataFrame(rows, "k string, n long"), [F.desc("n"), F.asc("k")]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["position"], r["k"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]
