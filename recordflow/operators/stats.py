"""Per-group least-squares line fits from mergeable moments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit y = intercept + slope * x per group by ordinary least squares.

    Uses population covariance and variance, which Spark aggregates with numerically
    stable partial moments (no second pass, no per-group collection). Groups whose x
    takes a single value have no unique fit and are left out.
    """
    moments = (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
                 .groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.covar_pop(x, y).alias("_cxy"),
                      F.var_pop(x).alias("_vx"),
                      F.avg(x).alias("_mx"),
                      F.avg(y).alias("_my"),
                      F.min(x).alias("_lo"),
                      F.max(x).alias("_hi")))
    slope = F.col("_cxy") / F.col("_vx")
    return (moments.filter(F.col("_lo") < F.col("_hi"))
                   .select(*keys, "n", slope.alias("slope"),
                           (F.col("_my") - slope * F.col("_mx")).alias("intercept")))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per text column of ``df``: column_name, row_count, null_count, distinct_count,
    min_value, max_value, and top_value with its top_count (ties: the smallest value).

    Each column is counted on its own, so a task holds different values of one column at a time
    and never sorts them. Values are counted before anything else, so a value on most rows costs
    one row per task. An empty table gives counts of 0."""
    def profile(name: str) -> DataFrame:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
        present = F.col("value").isNotNull()
        top = F.min(F.when(present, F.struct((-F.col("n")).alias("less"), "value")))
        zero = F.lit(0).cast("long")
        return values.agg(
            F.coalesce(F.sum("n"), zero).alias("row_count"),
            F.coalesce(F.sum(F.when(~present, F.col("n"))), zero).alias("null_count"),
            F.count("value").alias("distinct_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            top.alias("top")).select(
            F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count", "min_value", "max_value",
            F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), zero).alias("top_count"))

    return reduce(DataFrame.unionByName, map(profile, df.columns))
