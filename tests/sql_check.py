"""Compare a Spark result with result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.{float_digits}g}"))
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, float_digits) for x in v))
    return ("s", str(v))


def normalise(rows, float_digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, float_digits) for v in r) for r in rows), key=repr)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered: bool = False,
                       float_digits: int = 9) -> int:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duck_rows(data_dir, sql)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        exp = [tuple(_norm(v, float_digits) for v in r) for r in expected]
        got = [tuple(_norm(v, float_digits) for v in r) for r in got_rows]
    else:
        exp = normalise(expected, float_digits)
        got = normalise(got_rows, float_digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for i, (g, e) in enumerate(zip(got, exp)):
        assert g == e, f"row {i}: {g} != {e}"
    return len(got)
