"""Text inputs read line by line, as fields, as key/value pairs or as whole files.

The text source is used instead of the CSV reader on purpose: line-oriented record jobs
split on a separator with no quote handling, no trimming and no dropped empty lines,
and the CSV reader does all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from recordflow.functions.text import java_split, split_first
from recordflow.operators.positions import running_offsets

_Paths = str | Sequence[str]


def _as_list(paths: _Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _reader(spark: SparkSession, recursive: bool):
    reader = spark.read
    return reader.option("recursiveFileLookup", "true") if recursive else reader


def scan_lines(spark: SparkSession, paths: _Paths, recursive: bool = False) -> DataFrame:
    """One row (``value``) per line. LF, CR LF and lone CR end a line and are removed;
    empty lines and an unterminated last line are kept. ``recursive`` reads every file
    below the given folders (without reading folder names as columns)."""
    return _reader(spark, recursive).text(_as_list(paths))


def _typed_field(fields, i: int, name: str, data_type, empty_as_null: bool) -> Column:
    raw = F.get(fields, i)
    if empty_as_null:
        raw = F.nullif(raw, F.lit(""))
    typed = raw if isinstance(data_type, StringType) else raw.try_cast(data_type)
    missing = (F.lit(None).cast(data_type) if empty_as_null
               else F.raise_error(F.lit(f"line has no field {i} ({name})")))
    return (F.when(raw.isNull(), missing)
             .when(typed.isNull(),
                   F.raise_error(F.concat(F.lit(f"field {i} ({name}) is not a {data_type.simpleString()}: "),
                                          raw)))
             .otherwise(typed))


def parse_delimited(df: DataFrame, schema: StructType, sep: str = ",",
                    col: str = "value", empty_as_null: bool = False) -> DataFrame:
    """Split each line at ``sep`` (trailing empty fields dropped) and type the fields
    by position. With ``empty_as_null`` an empty or missing field is NULL. A missing or unparsable field fails the job when it is used, whatever
    the session's ANSI setting; fields the job never reads are not checked."""
    fields = java_split(col, sep)
    return df.select(*[
        _typed_field(fields, i, field.name, field.dataType, empty_as_null).alias(field.name)
        for i, field in enumerate(schema.fields)
    ])


def scan_delimited(spark: SparkSession, paths: _Paths, schema: StructType,
                   sep: str = ",", recursive: bool = False,
                   empty_as_null: bool = False) -> DataFrame:
    """Headerless delimited text files with fields typed by position."""
    return parse_delimited(scan_lines(spark, paths, recursive), schema, sep, empty_as_null=empty_as_null)


def parse_key_value(df: DataFrame, sep: str = "\t", col: str = "value",
                    key: str = "key", value: str = "value") -> DataFrame:
    """Split each line at its first ``sep`` into key and value; without a separator the
    key is the whole line and the value is ''."""
    head, tail = split_first(col, sep)
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, head.alias(key), tail.alias(value))


def scan_key_value(spark: SparkSession, paths: _Paths, sep: str = "\t",
                   recursive: bool = False) -> DataFrame:
    """(key, value) lines split at the first ``sep``."""
    return parse_key_value(scan_lines(spark, paths, recursive), sep)


def scan_whole_files(spark: SparkSession, paths: _Paths, recursive: bool = False) -> DataFrame:
    """Each file as one undivided record: (file, content). A file must fit in one row;
    use :func:`scan_lines` for large files."""
    return (_reader(spark, recursive).text(_as_list(paths), wholetext=True)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("value").alias("content")))


def scan_lines_with_offsets(spark: SparkSession, paths: _Paths,
                            recursive: bool = False) -> DataFrame:
    """Each line with the byte offset where it starts in its file, as line readers
    report positions: (file, line_no, offset, value).

    Lines are split at LF only, so a CR before the LF stays in the byte count; it is
    removed from ``value`` afterwards. Rows keep their order inside each input split
    (``monotonically_increasing_id`` taken at the scan), and a file's splits are ordered
    by their start. Offsets are then running sums per split plus the totals of the
    file's earlier splits, so no task ever holds a whole file.
    """
    raw = (_reader(spark, recursive).option("lineSep", "\n").text(_as_list(paths))
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("_raw")))
    sized = raw.withColumn("_bytes", F.octet_length("_raw") + 1)
    with_pos = running_offsets(sized, group="file", chunk="_split", order="_seq",
                               size="_bytes", offset="offset", position="_pos")
    return with_pos.select(
        "file",
        (F.col("_pos") + 1).alias("line_no"),
        "offset",
        F.regexp_replace("_raw", r"\r\z", "").alias("value"),
    )
