"""Text outputs: tab-separated key/value lines, CRLF delimited files, one output per key.

Lines are built with :func:`recordflow.functions.text.text_line` and written with the
text sink: no header, no quoting, no escaping, NULL as an empty field. (The CSV writer
would trim spaces, escape quotes and write "" for empty strings.)
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import text_line

_Cols = Sequence[Column | str]


def write_text(df: DataFrame, path: str, cols: _Cols, sep: str = "\t",
               sort_by: _Cols | None = None, mode: str = "errorifexists",
               line_sep: str = "\n") -> None:
    """Write one line per row, fields joined by ``sep``.

    With ``sort_by`` the rows are range-partitioned and sorted, so the part files, in
    name order, hold the lines in sorted order. The default mode fails when the output
    folder already exists.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    (df.select(text_line(*cols, sep=sep).alias("value"))
       .write.mode(mode).option("lineSep", line_sep).text(path))


def overwrite_output(df: DataFrame, path: str, cols: _Cols, sep: str = "\t",
                     sort_by: _Cols | None = None) -> None:
    """Like :func:`write_text`, replacing any earlier output at ``path``."""
    write_text(df, path, cols, sep=sep, sort_by=sort_by, mode="overwrite")


def write_delimited(df: DataFrame, path: str, cols: _Cols, sep: str = ",",
                    line_sep: str = "\r\n", mode: str = "errorifexists") -> None:
    """Headerless delimited text, NULL as an empty field, each line ended by ``line_sep``."""
    (df.select(text_line(*cols, sep=sep).alias("value"))
       .write.mode(mode).option("lineSep", line_sep).text(path))


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain path if it lies on a disk or mount, which every executor shares, else None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return whole.getPath() if whole.getScheme() == "file" else None


def _folder(key: str, value: str | None) -> str:
    """The folder of a key's value, named as Spark names it."""
    value = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{key}={value or '__HIVE_DEFAULT_PARTITION__'}"


def _write_groups(lines: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write each group of ``keys`` in the sorted ``lines`` as one file in a folder of its own. Spark's
    writer starts a process for every file and folder on a disk, which takes longer than all
    else. Everything is written beside ``path``, which appears when it is complete."""
    if os.path.exists(path):
        raise FileExistsError(f"{path} already exists")
    unfinished = os.path.join(os.path.dirname(path), f"_{uuid.uuid4().hex}")
    os.makedirs(unfinished)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        written = 0
        for values, group in groupby(rows, key=lambda row: row[1:]):
            folder = os.path.join(unfinished, *map(_folder, keys, values))
            os.makedirs(folder, exist_ok=True)
            # A task that runs twice replaces whole files by equal ones.
            part = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(part, "wb") as out:
                out.writelines(f"{row[0]}\n".encode() for row in group)
            # Numbered, because a null and an empty text share a folder.
            os.replace(part, os.path.join(folder, f"part-{TaskContext.get().partitionId():05d}-{written}.txt"))
            written += 1
        yield pa.record_batch({"written": pa.array([written], pa.int64())})

    lines.select("value", *[F.col(k).cast("string").alias(k) for k in keys]).mapInArrow(run, "written long").agg(
        F.sum("written")).first()
    open(os.path.join(unfinished, "_SUCCESS"), "wb").close()
    os.rename(unfinished, path)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str], cols: _Cols,
                      sort_by: _Cols = (), sep: str = "\t",
                      mode: str = "errorifexists", partitions: int | None = None,
                      free_text: Sequence[str] = (), small_groups: bool = False) -> None:
    """One output folder per value of ``by`` (``<by>=<value>/``), lines sorted inside it.

    Keys listed in ``free_text`` can be longer than a folder name, so their folders are
    named by the SHA-256 digest of the value (a NULL has Spark's default folder). Rows are
    range-partitioned on (*by, *sort_by), so a key that holds a large share of the rows is
    spread over several tasks; its folder then holds several part files whose name order is
    the sorted order. With ``small_groups`` they are partitioned on ``by`` alone and each
    folder holds one file, which is quick also for millions of folders. There are as many tasks as the session has shuffle partitions,
    unless ``partitions`` is given.
    """
    keys = [by] if isinstance(by, str) else list(by)
    inner = [F.col(c) if isinstance(c, str) else c for c in sort_by]
    order = [*[F.col(k) for k in keys], *inner]
    tasks = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders = [(F.sha2(F.col(k).cast("string"), 256) if k in free_text else F.col(k)).alias(k) for k in keys]
    dealt = [F.col(k) for k in keys] if small_groups else order
    # Sorted by folder last of all, as the writer wants it, so that it doesn't sort again.
    lines = (df.repartitionByRange(tasks, *dealt)
               .sortWithinPartitions(*[F.sha2(F.col(k).cast("string"), 256) if k in free_text else F.col(k)
                                       for k in keys], *inner)
               .select(text_line(*cols, sep=sep).alias("value"), *folders))
    mounted = _mounted(df.sparkSession, path) if small_groups and mode == "errorifexists" else None
    if mounted:
        _write_groups(lines, keys, mounted)
    else:
        lines.write.mode(mode).partitionBy(*keys).text(path)
