"""Jobs over contact files kept line by line (``contact_lines``: file, line_no, value).

A contact line reads 'name,address,phone'; jobs split it at the first comma into a
name and the rest of the line, with nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import count_by_field
from recordflow.operators.filters import filter_key_ignore_case
from recordflow.operators.positions import running_offsets
from recordflow.plans.common import output_dir
from recordflow.sources.sequence import scan_sequence_file, write_sequence_file
from recordflow.sources.sinks import overwrite_output, write_partitioned, write_text
from recordflow.sources.tables import read_table
from recordflow.sources.text import parse_key_value

CONTACT_SCHEMA = "file string, line_no bigint, value string"
WANTED_NAME = "ram"

_PAIRS = """
SELECT file, line_no,
       CASE WHEN position(',' IN value) > 0 THEN substr(value, 1, position(',' IN value) - 1)
            ELSE value END AS name,
       CASE WHEN position(',' IN value) > 0 THEN substr(value, position(',' IN value) + 1)
            ELSE '' END AS rest
FROM contact_lines
"""


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_lines", CONTACT_SCHEMA)


def contact_pairs(lines: DataFrame) -> DataFrame:
    """(file, line_no, name, rest): each line split at its first comma."""
    return parse_key_value(lines, sep=",", key="name", value="rest") \
        .select("file", "line_no", "name", "rest")


CONTACT_PAIRS_SCAN_SQL = _PAIRS


def contact_pairs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact line as (file, line_no, name, rest), split at its first comma."""
    return contact_pairs(contact_lines(spark, data_dir))


CONTACT_FILTER_SQL = f"SELECT * FROM ({_PAIRS}) WHERE lower(name) = 'ram'"


def wanted_pairs(lines: DataFrame, wanted: str = WANTED_NAME) -> DataFrame:
    return filter_key_ignore_case(contact_pairs(lines), wanted, key="name")


def contact_filter_job(spark: SparkSession, data_dir: str, output: str | None = None,
                       wanted: str = WANTED_NAME) -> DataFrame:
    """Pairs whose whole name equals ``wanted`` ignoring case, written as
    'name<TAB>rest' lines sorted by name."""
    kept = wanted_pairs(contact_lines(spark, data_dir), wanted)
    write_text(kept, output_dir(spark, "contact_filter", output), ["name", "rest"],
               sort_by=["name"])
    return kept


CONTACT_NAME_COUNTS_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS count FROM ({_PAIRS}) GROUP BY name
"""


def contact_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per name, compared exactly ('ram', 'Ram' and ' ram' are three names)."""
    return count_by_field(contact_pairs(contact_lines(spark, data_dir)).select("name"), "name")


CONTACT_BATCH_SQL = """
SELECT file, line_no,
       CAST((row_number() OVER (PARTITION BY file ORDER BY line_no) - 1) // 3 AS BIGINT) AS batch,
       CAST(coalesce(sum(strlen(value) + 1) OVER (PARTITION BY file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       value
FROM contact_lines
"""


def contact_batches(lines: DataFrame, n: int = 3) -> DataFrame:
    """(file, line_no, batch, offset, value): consecutive batches of n lines per file
    with each line's byte offset in its file."""
    sized = lines.withColumn("_bytes", F.octet_length("value") + 1)
    positioned = running_offsets(sized, group="file", order="line_no", size="_bytes",
                                 offset="offset", position="_position")
    return positioned.select(
        "file", "line_no",
        F.floor(F.col("_position") / F.lit(n)).cast("long").alias("batch"),
        "offset", "value")


def contact_batch_job(spark: SparkSession, data_dir: str, n: int = 3,
                      output: str | None = None) -> DataFrame:
    """Batches of ``n`` lines per contact file, one output per (file, batch) holding
    'offset<TAB>value' lines in order."""
    batches = contact_batches(contact_lines(spark, data_dir), n)
    write_partitioned(batches, output_dir(spark, "contact_batch", output), ["file", "batch"],
                      ["offset", "value"], sort_by=["offset"], free_text=["file"], small_groups=True)
    return batches


CONTACT_SEQUENCE_SQL = f"SELECT name, rest FROM ({_PAIRS}) WHERE lower(name) = 'ram'"


def contact_sequence_job(spark: SparkSession, data_dir: str, output: str | None = None,
                         wanted: str = WANTED_NAME) -> DataFrame:
    """Store every contact pair in a sequence file of text pairs, read it back and keep
    the pairs whose name equals ``wanted`` ignoring case."""
    path = output_dir(spark, "contact_sequence", output) + "/pairs.seq"
    write_sequence_file(contact_pairs(contact_lines(spark, data_dir)), path, "name", "rest")
    pairs = scan_sequence_file(spark, path, "name", "rest")
    return filter_key_ignore_case(pairs, wanted, key="name")


CONTACT_TEXT_EXPORT_SQL = f"SELECT name || chr(9) || rest AS line FROM ({_PAIRS})"


def contact_text_export(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Write every pair as a 'name<TAB>rest' line, replacing earlier output, and return
    the lines read back from the output folder."""
    out = output_dir(spark, "contact_text_export", output)
    pairs = contact_pairs(contact_lines(spark, data_dir))
    overwrite_output(pairs, out, ["name", "rest"])
    # Line feed only: a carriage return at the end of a line is part of its data.
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))
