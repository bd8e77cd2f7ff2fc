"""Projections and row filters.

Every predicate is a plain Column expression, so Catalyst pushes it into the Parquet
scan where it can and prunes the columns the job does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, text_line


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_fields(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Pick, reorder, rename and cast fields: ``project_fields(df, a="x", b=F.col("y"))``.
    Duplicate rows stay."""
    return df.select(*[_col(e).alias(name) for name, e in exprs.items()])


def project_concat(df: DataFrame, key: str, cols: list[Column | str], sep: str,
                   name: str = "value") -> DataFrame:
    """(key, fields joined by ``sep``); a NULL part is written as '' so fields keep
    their places."""
    return df.select(_col(key).alias(key), text_line(*cols, sep=sep).alias(name))


def equals_ignore_case(c: Column | str, wanted: str) -> Column:
    """Whole-value equality after lower-casing both sides; NULL never matches."""
    return F.coalesce(F.lower(_col(c)) == F.lower(F.lit(wanted)), F.lit(False))


def filter_key_ignore_case(df: DataFrame, wanted: str, key: str = "key") -> DataFrame:
    """Keep rows whose whole key equals ``wanted``, ignoring case ('rammy' is not 'ram')."""
    return df.filter(equals_ignore_case(key, wanted))


def filter_by_parameter(df: DataFrame, col: str, wanted: str) -> DataFrame:
    """Keep whole records whose ``col`` equals a run-time argument, ignoring case."""
    return filter_key_ignore_case(df, wanted, key=col)


def filter_above_threshold(df: DataFrame, col: str, threshold) -> DataFrame:
    """Keep rows with ``col`` strictly above ``threshold``; NULL is left out."""
    return df.filter(F.col(col) > F.lit(threshold))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows where ``col`` equals ``value``; NULL is left out."""
    return df.filter(F.col(col) == F.lit(value))


def filter_by_age(df: DataFrame, year_col: str, as_of_year: int = 2018,
                  over: int = 30) -> DataFrame:
    """Keep rows with ``as_of_year - year_col > over``; day and month are not used."""
    return df.filter(F.col(year_col) < as_of_year - over)


def drop_empty_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop zero-length lines only; lines of spaces or control characters stay."""
    return df.filter(F.length(col) > 0)


def drop_malformed(df: DataFrame, col: str, sep: str, min_fields: int,
                   fields: str = "fields") -> DataFrame:
    """Split ``col`` at ``sep`` (trailing empty fields dropped) and keep lines with at
    least ``min_fields`` fields, instead of failing on them. Adds ``fields``."""
    parts = java_split(col, sep)
    return df.withColumn(fields, parts).filter(F.size(fields) >= min_fields)
