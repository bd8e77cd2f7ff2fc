"""Unions of differently shaped inputs (UNION ALL: every row is kept)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; each input must already be projected to one shape."""
    if not dfs:
        raise ValueError("union_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_tagged(source_col: str = "source", **dfs: DataFrame) -> DataFrame:
    """UNION ALL that records each row's source: ``union_tagged(cust=a, txn=b)``.
    Columns missing from an input are NULL."""
    tagged = [df.withColumn(source_col, F.lit(tag)) for tag, df in dfs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
