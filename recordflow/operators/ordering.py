"""Sorting, top-k and ordered groups.

Global sorts are range-partitioned by Spark; a top-k over a whole input is a
``TakeOrderedAndProject`` (each task keeps its own k best rows, then one merge of
k rows per task); a top-k per group is a row_number filter, which Spark turns into a
partial ``WindowGroupLimit`` before the shuffle, so a hot group ships only k rows per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import ensure_checkpoint_dir

_Order = Sequence[Column | str]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort by keys in byte order; ties keep no particular order."""
    return df.orderBy(*keys)


def secondary_sort(df: DataFrame, group: str, by: str, descending: bool = True) -> DataFrame:
    """Group ascending, then ``by`` descending (or ascending); duplicates stay."""
    second = F.desc(by) if descending else F.asc(by)
    return df.orderBy(F.asc(group), second)


def top_k_rows(df: DataFrame, order: _Order, k: int = 10) -> DataFrame:
    """The first k rows of a total order; rows tied on the sort key all compete, so
    ties are not lost before the cut."""
    return df.orderBy(*order).limit(k)


def top_k_distinct(df: DataFrame, by: str, values: Sequence[str], k: int = 10,
                   ascending_output: bool = True) -> DataFrame:
    """One whole row for each of the k greatest distinct ``by`` values.

    The k values are found first (a hash aggregate of the distinct values, then a
    top-k); only rows holding one of them - k values, broadcast - are then reduced to
    one row per value, the smallest ``values`` struct, so the choice is deterministic.
    The output is in ascending (or descending) ``by`` order.
    """
    present = df.filter(F.col(by).isNotNull())
    top_values = present.select(by).distinct().orderBy(F.desc(by)).limit(k)
    rows = present.join(F.broadcast(top_values), by, "left_semi")
    one_per_value = rows.groupBy(by).agg(F.min(F.struct(*values)).alias("_row"))
    out = one_per_value.select(by, *[F.col(f"_row.{c}").alias(c) for c in values])
    return out.orderBy(F.asc(by) if ascending_output else F.desc(by))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: _Order, k: int,
                    position: str = "position") -> DataFrame:
    """The first k rows of every group, numbered 1..k in ``order``."""
    w = Window.partitionBy(*group).orderBy(*[_col(c) for c in order])
    return (df.withColumn(position, F.row_number().over(w))
              .filter(F.col(position) <= k))


def sort_dedup_by_key(df: DataFrame, key: str, order_by: Sequence[str],
                      values: Sequence[str]) -> DataFrame:
    """Whole records sorted by key, keeping per key the record with the greatest
    ``order_by`` (the last version)."""
    from recordflow.operators.aggregates import latest_per_key
    return latest_per_key(df, [key], order_by, values).orderBy(key)


def with_neighbour(df: DataFrame, key: str, at: str, values: Sequence[str], name: str,
                   following: bool = False, unit: str = "month") -> DataFrame:
    """Add ``name``: a struct of ``values`` from the row before each row in its key's order of
    the time ``at`` (with ``following``: the row after it), null where there is none.

    Rows are compared within a ``unit`` of time ('week', 'month', 'year'), and only the last
    row of each unit is carried over to the next, so a key with a large share of the rows is
    spread over tasks. A key must not hold the same time twice."""
    later = (lambda c: F.desc(c)) if following else (lambda c: F.asc(c))
    last = F.min_by if following else F.max_by
    rows = df.withColumn("_unit", F.trunc(F.to_date(at), unit))
    carried = (rows.groupBy(key, "_unit").agg(last(F.struct(*values), at).alias("_last"))
               .withColumn("_carried", F.lag("_last").over(Window.partitionBy(key).orderBy(later("_unit"))))
               .select(key, "_unit", "_carried"))
    near = F.lag(F.struct(*values)).over(Window.partitionBy(key, "_unit").orderBy(later(at)))
    return (rows.join(carried, [key, "_unit"]).withColumn(name, F.coalesce(near, "_carried"))
            .select(*df.columns, name))


def ordered_groups(df: DataFrame, group: str, by: str, name: str | None = None,
                   descending: bool = True) -> DataFrame:
    """Each group's ``by`` values as one array, sorted (descending by default), one
    entry per input row.

    Rows are first counted per (group, value) with a partial aggregate, so repeated
    values travel as one (value, count) pair; the array is expanded from the sorted
    pairs at the end. The largest group still becomes one row, which is what the
    result is: point callers with very large groups to :func:`secondary_sort`.
    """
    name = name or by
    pairs = df.groupBy(group, by).agg(F.count(F.lit(1)).alias("_n"))
    collected = pairs.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(by).alias("v"), F.col("_n").alias("n"))),
                     asc=not descending).alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return collected.select(group, expanded.alias(name))


def with_position(df: DataFrame, order: _Order, name: str = "position", kind: str = "int") -> DataFrame:
    """Number all rows 1, 2, ... in a total ``order`` without a single-task window. ``kind``
    is the type of the numbers; more than two billion rows need 'long'.

    Rows are range-partitioned and sorted; each gets its partition and its place in
    the partition from ``monotonically_increasing_id``. The numbered rows are
    checkpointed to the shared folder so that the per-partition counts (one row per
    partition, broadcast) and the rows come from the same materialisation. ``order``
    must be total (no ties) for positions to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [_col(c) for c in order]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_rid", 33))
                .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), 33)
    return (ranged.join(F.broadcast(bases), "_part")
                  .withColumn(name, (F.col("_base") + local + 1).cast(kind))
                  .drop("_rid", "_part", "_base"))
