"""Counting and grouping operators.

All of them are ``groupBy().agg()`` plans with built-in aggregate functions, so Spark
aggregates partially before the shuffle (a map-side combine): a key that holds a large
share of the rows costs one partial row per task, not one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, java_trim, words
from recordflow.operators.routing import rule_bucket


def word_count(df: DataFrame, col: str = "value", word: str = "word",
               count: str = "count") -> DataFrame:
    """(word, count) over every line; words as in :func:`recordflow.functions.words`."""
    return (df.select(F.explode(words(col)).alias(word))
              .groupBy(word).agg(F.count(F.lit(1)).alias(count)))


def most_frequent_word(df: DataFrame, col: str = "value") -> DataFrame:
    """The single most frequent word with its count; a tie goes to the word that is
    smallest in byte order. No row when the input has no word. Planned as a
    partial/final aggregate followed by a top-1 (``TakeOrderedAndProject``)."""
    return word_count(df, col).orderBy(F.desc("count"), F.asc("word")).limit(1)


def total_word_count(df: DataFrame, col: str = "value", name: str = "total") -> DataFrame:
    """Number of word occurrences in the whole input (0 when there is none)."""
    return df.agg(F.coalesce(F.sum(F.size(words(col))), F.lit(0)).cast("long").alias(name))


def delimited_tokens(col: Column | str, sep: str = ",") -> Column:
    """Fields of a line split at ``sep`` with trailing empty fields dropped, each
    upper-cased (full Unicode mapping) and then trimmed of code points up to U+0020."""
    return F.transform(java_split(col, sep), lambda t: java_trim(F.upper(t)))


def delimited_token_count(df: DataFrame, col: str = "value", sep: str = ",",
                          token: str = "token", count: str = "count") -> DataFrame:
    return (df.select(F.explode(delimited_tokens(col, sep)).alias(token))
              .groupBy(token).agg(F.count(F.lit(1)).alias(count)))


def count_by_field(df: DataFrame, *keys: str, count: str = "count") -> DataFrame:
    """Rows per key value, compared exactly; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))


def count_flagged_by_key(df: DataFrame, key: str, flag: str, count: str = "count") -> DataFrame:
    """Rows with ``flag == 1`` counted per key; a key never flagged is absent."""
    return count_by_field(df.filter(F.col(flag) == 1), key, count=count)


def count_by_route(df: DataFrame, key: str, rules: Sequence[tuple[Column, int]],
                   default: int, bucket: str = "bucket", count: str = "count") -> DataFrame:
    """Rows per (bucket, key) where the bucket comes from first-match rules."""
    return count_by_field(df.withColumn(bucket, rule_bucket(rules, default)),
                          bucket, key, count=count)


def conditional_counters(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row of independent named counts over all rows, in one pass. A row counts
    where its condition is true; NULL does not count."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                    for name, cond in conditions.items()])


def counters_observation(df: DataFrame, name: str,
                         **conditions: Column) -> tuple[DataFrame, Observation]:
    """Attach named counts to ``df``; they are filled by the first action over the
    returned DataFrame, in the same pass as that action. The counts are exact only when
    that action reads every row once (a write, a count), not after a limit."""
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                 for n, c in conditions.items()])
    return observed, obs


def filter_with_counters(df: DataFrame, keep: Column, name: str = "counters",
                         **conditions: Column) -> tuple[DataFrame, Observation]:
    """Filtered rows plus counters over the unfiltered input, both from one pass."""
    observed, obs = counters_observation(df, name, **conditions)
    return observed.filter(F.coalesce(keep, F.lit(False))), obs


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (compared in turn,
    NULL smallest), carrying ``values``. Remaining ties go to the greatest ``values``,
    so the result is deterministic. A partial/final ``max`` over a struct: no sort and
    no window, and a hot key costs one partial row per task."""
    carried = [c for c in values if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *carried]])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *carried]]))


def last_value_per_key(df: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """The value of the row with the greatest ``order_by`` per key."""
    return df.groupBy(key).agg(F.max_by(value, order_by).alias(value))
