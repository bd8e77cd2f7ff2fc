"""Rule-based routing: a ``bucket`` column chosen per row, written one output per bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bucket(col: Column | str, bounds: Sequence[float]) -> Column:
    """0 below bounds[0], i for bounds[i-1] <= x < bounds[i], len(bounds) from the last
    bound on; NULL stays NULL. The bounds are fixed, not sampled from the data."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, bound in enumerate(bounds):
        expr = (F.when(c < F.lit(bound), F.lit(i)) if expr is None
                else expr.when(c < F.lit(bound), F.lit(i)))
    if expr is None:
        return F.when(c.isNotNull(), F.lit(0))
    return expr.when(c.isNotNull(), F.lit(len(bounds)))


def route_by_range(df: DataFrame, col: str, bounds: Sequence[float] = (30000, 50000),
                   name: str = "bucket") -> DataFrame:
    """Add the range bucket of ``col``."""
    return df.withColumn(name, range_bucket(col, bounds))


def rule_bucket(rules: Sequence[tuple[Column, int]], default: int) -> Column:
    """First matching rule wins; a NULL condition does not match."""
    expr = None
    for cond, bucket in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route_by_rules(df: DataFrame, rules: Sequence[tuple[Column, int]], default: int,
                   name: str = "bucket") -> DataFrame:
    return df.withColumn(name, rule_bucket(rules, default))
