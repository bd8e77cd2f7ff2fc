"""Binary sequence files of text key/value pairs.

Spark has no DataFrame source for this format, so these two functions go through the
RDD API, the one place in the package that does. Rows cross into Python only to be
handed to the Hadoop writer and reader; every other step stays in the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, path: str, key: str = "key",
                        value: str = "value") -> None:
    """Write two string columns as a sequence file of Text keys and Text values.
    A NULL cannot be stored as Text and is written as ''."""
    pairs = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"),
                      F.coalesce(F.col(value).cast("string"), F.lit("")).alias("v"))
    pairs.rdd.map(tuple).saveAsSequenceFile(path)


def scan_sequence_file(spark: SparkSession, path: str, key: str = "key",
                       value: str = "value") -> DataFrame:
    """Read a sequence file of Text pairs as (key, value) strings."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT, _TEXT)
    return spark.createDataFrame(rdd, f"{key} string, {value} string")
