"""Positions inside ordered groups: row numbers, running byte offsets and batches.

A window partitioned only by the group (a file) puts the whole group in one task, and a
window with no partition puts the whole input in one task. Both break on a file that
holds a large share of all rows. Here every group is cut into chunks of bounded size:

1. count rows and bytes per (group, chunk) - a small table, one row per chunk;
2. prefix-sum those totals over the chunks of each group;
3. finish with a window per (group, chunk), whose size is bounded by the chunk size.

The result equals a plain window over the group while no task holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk when the chunk is derived from a line number.
DEFAULT_CHUNK_ROWS = 1 << 16


def chunk_of(order: str, rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk id from a numeric order column: consecutive ranges of ``rows`` values."""
    return F.floor(F.col(order) / F.lit(rows)).cast("long")


def running_offsets(df: DataFrame, group: str, order: str, size: str | None = None,
                    chunk: str | None = None, offset: str | None = "offset",
                    position: str | None = "position",
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add, per row, the number of rows (``position``, from 0) and the sum of ``size``
    (``offset``) over the rows of its group with a smaller ``order`` value.

    ``order`` must be numeric. Rows with equal ``order`` share their position and offset.
    ``chunk`` names a column that already cuts groups into ordered pieces (such as an
    input split start); otherwise the chunk is a range of ``chunk_rows`` order values.
    """
    chunk_col = "_chunk"
    data = df.withColumn(chunk_col, F.col(chunk) if chunk else chunk_of(order, chunk_rows))
    size_col = F.col(size) if size else F.lit(0)

    totals = data.groupBy(group, chunk_col).agg(
        F.count(F.lit(1)).alias("_chunk_rows"),
        F.sum(size_col).alias("_chunk_bytes"),
    )
    earlier = (Window.partitionBy(group).orderBy(chunk_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select(
        group, chunk_col,
        F.coalesce(F.sum("_chunk_rows").over(earlier), F.lit(0)).alias("_base_rows"),
        F.coalesce(F.sum("_chunk_bytes").over(earlier), F.lit(0)).alias("_base_bytes"),
    )

    before = (Window.partitionBy(group, chunk_col).orderBy(F.col(order))
              .rangeBetween(Window.unboundedPreceding, -1))
    joined = data.join(bases, [group, chunk_col], "inner")
    out = joined
    if position:
        out = out.withColumn(
            position,
            (F.col("_base_rows") + F.count(F.lit(1)).over(before)).cast("long"))
    if offset:
        out = out.withColumn(
            offset,
            (F.col("_base_bytes") + F.coalesce(F.sum(size_col).over(before), F.lit(0)))
            .cast("long"))
    return out.drop(chunk_col, "_base_rows", "_base_bytes")


def batch_rows(df: DataFrame, n: int, group: str, order: str, name: str = "batch",
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cut each group, in ``order``, into consecutive batches of ``n`` rows; the last
    batch of a group may be shorter. ``batch`` = floor(position / n), from 0."""
    if n < 1:
        raise ValueError("batch size must be at least 1")
    with_pos = running_offsets(df, group=group, order=order, offset=None,
                               position="_position", chunk_rows=chunk_rows)
    return (with_pos.withColumn(name, F.floor(F.col("_position") / F.lit(n)).cast("long"))
            .drop("_position"))
