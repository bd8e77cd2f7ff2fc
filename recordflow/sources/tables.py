"""Parquet tables: one table per ``<name>.parquet`` path below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read one table. A declared schema makes the reader skip inference and fail
    early when the stored columns do not fit it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
