"""Jobs over text files kept line by line (``text_lines``: file, line_no, value).

A (file, line_no) pair names one line. Word jobs tokenise with
:func:`recordflow.functions.words`; position jobs use the chunked running sums of
:mod:`recordflow.operators.positions`, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import words
from recordflow.operators.aggregates import (
    delimited_token_count,
    most_frequent_word,
    total_word_count,
    word_count,
)
from recordflow.operators.filters import drop_empty_lines
from recordflow.operators.positions import running_offsets
from recordflow.operators.sketches import approx_distinct_by, heavy_hitters
from recordflow.plans.common import materialise, output_dir
from recordflow.sources.sinks import write_text
from recordflow.sources.tables import read_table
from recordflow.sources.text import scan_lines

TEXT_SCHEMA = "file string, line_no bigint, value string"

# DuckDB spelling of the word rule.
_WORDS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", TEXT_SCHEMA)


WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """(word, count) over all lines, written as 'word<TAB>count' lines sorted by word.
    Fails if the output folder already exists."""
    counts = materialise(word_count(text_lines(spark, data_dir)))
    write_text(counts, output_dir(spark, "word_count", output), ["word", "count"],
               sort_by=["word"])
    return counts


TOP_WORD_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines)
GROUP BY word ORDER BY count(*) DESC, word LIMIT 1
"""


def top_word_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The most frequent word and its count (ties: smallest word in byte order)."""
    top = materialise(most_frequent_word(text_lines(spark, data_dir)))
    write_text(top, output_dir(spark, "top_word", output), ["word", "count"])
    return top


TOTAL_WORDS_SQL = f"""
SELECT CAST(coalesce(sum(len({_WORDS})), 0) AS BIGINT) AS total FROM text_lines
"""


def total_words_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The number of word occurrences in all lines, also written as one text line."""
    total = materialise(total_word_count(text_lines(spark, data_dir)))
    write_text(total, output_dir(spark, "total_words", output), ["total"])
    return total


TOKEN_COUNT_SQL = r"""
WITH f AS (
  SELECT value, regexp_replace(value, ',+$', '') AS stripped FROM text_lines),
t AS (
  SELECT unnest(CASE WHEN stripped = '' AND value <> '' THEN []::VARCHAR[]
                     ELSE string_split(stripped, ',') END) AS raw FROM f)
SELECT regexp_replace(upper({special}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         AS token,
       CAST(count(*) AS BIGINT) AS count
FROM t GROUP BY 1
"""
# Letters whose upper case is two or three letters, which DuckDB's upper keeps as they are.
_SPECIAL_UPPER = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"),
                  ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST")]


def _expand_special_letters(expr: str) -> str:
    for low, up in _SPECIAL_UPPER:
        expr = f"replace({expr}, '{low}', '{up}')"
    return expr


TOKEN_COUNT_SQL = TOKEN_COUNT_SQL.replace("{special}", _expand_special_letters("raw"))


def token_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Comma-separated tokens, upper-cased then trimmed, counted; written as
    'token<TAB>count' lines sorted by token."""
    counts = materialise(delimited_token_count(text_lines(spark, data_dir)))
    write_text(counts, output_dir(spark, "token_count", output), ["token", "count"],
               sort_by=["token"])
    return counts


WORD_COUNT_BY_FILE_SQL = f"""
WITH c AS (SELECT file, word, count(*) AS count
           FROM (SELECT file, unnest({_WORDS}) AS word FROM text_lines) GROUP BY 1, 2)
SELECT file, word, CAST(count AS BIGINT) AS count,
       CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS files_with_word
FROM c
"""


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, word, count, files_with_word).

    The per-word file count is an aggregate joined back on word rather than a window:
    a word found in every file is then a skewed join key, which adaptive execution
    splits, where a window would hold all of that word's rows in one task."""
    per_file = (text_lines(spark, data_dir)
                .select("file", F.explode(words("value")).alias("word"))
                .groupBy("file", "word").agg(F.count(F.lit(1)).alias("count")))
    per_file = materialise(per_file)  # the text is split once for both uses
    # Stored too: Spark splits a hot word only where neither side of the join is an aggregate.
    files = materialise(per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files_with_word")))
    return per_file.join(files, "word").select("file", "word", "count", "files_with_word")


WORD_COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT {_WORDS} AS w FROM text_lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM lines WHERE len(w) > 1),
counts AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT first_word, second_word, CAST(n AS BIGINT) AS pair_count,
       CAST(n AS DOUBLE) * sum(n) OVER () / (CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE)
                                             * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM counts
"""


def collocations(lines: DataFrame, col: str = "value") -> DataFrame:
    """(first_word, second_word, pair_count, lift) for words that follow each other in a line.
    ``lift`` compares the pair's count with what chance gives: above 1 they attract each other.

    The text is read once; all totals come from the counts per pair. A very common word is a
    hot key of its join, which adaptive execution splits."""
    neighbours = F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.size("w")),
                            lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = materialise(lines.select(words(col).alias("w")).select(F.explode(neighbours).alias("p"))
                        .where("p.second_word is not null")
                        .groupBy("p.first_word", "p.second_word").agg(F.count("*").alias("pair_count")))
    total = pairs.agg(F.sum("pair_count")).first()[0] or 0
    first = materialise(pairs.groupBy("first_word").agg(F.sum("pair_count").alias("as_first")))
    second = materialise(pairs.groupBy("second_word").agg(F.sum("pair_count").alias("as_second")))
    by_chance = F.col("as_first").cast("double") * F.col("as_second")
    return (pairs.join(first, "first_word").join(second, "second_word")
            .select("first_word", "second_word", "pair_count",
                    (F.col("pair_count").cast("double") * F.lit(total) / by_chance).alias("lift")))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that follow each other in a line, and how much more often than chance."""
    return collocations(text_lines(spark, data_dir))


LINE_OFFSETS_SQL = """
SELECT file, line_no,
       CAST(coalesce(sum(strlen(value) + 1) OVER (PARTITION BY file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       value
FROM text_lines
"""


def line_offsets(lines: DataFrame) -> DataFrame:
    """Add ``offset``: bytes before the line in its file, each earlier line counted as
    its UTF-8 length plus one line feed."""
    sized = lines.withColumn("_bytes", F.octet_length("value") + 1)
    return (running_offsets(sized, group="file", order="line_no", size="_bytes",
                            offset="offset", position=None)
            .select("file", "line_no", "offset", "value"))


def line_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line with the byte offset at which it starts in its file."""
    return line_offsets(text_lines(spark, data_dir))


WHOLE_FILE_SQL = """
SELECT file, string_agg(value || chr(10), '' ORDER BY line_no) AS content,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(strlen(value) + 1) AS BIGINT) AS n_bytes
FROM text_lines GROUP BY file
"""


def whole_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file as one record: its lines in order, each followed by a line feed.
    The record is the result, so a file must fit in one row."""
    lines = text_lines(spark, data_dir)
    return (lines.groupBy("file")
            .agg(F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_lines"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.octet_length("value") + 1).cast("long").alias("n_bytes"))
            .select("file",
                    F.concat(F.array_join(F.transform("_lines", lambda x: x["value"]), "\n"),
                             F.lit("\n")).alias("content"),
                    "n_lines", "n_bytes"))


DROP_EMPTY_LINES_SQL = "SELECT file, line_no, value FROM text_lines WHERE length(value) > 0"


def drop_empty_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines with at least one character; blank lines of spaces or CR stay."""
    return drop_empty_lines(text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HLL++, 1% standard error)."""
    tokens = text_lines(spark, data_dir).select(F.explode(words("value")).alias("word"))
    return approx_distinct_by(tokens, [], "word", "distinct_words", rsd=0.01)


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001,
                     error: float = 0.0005) -> DataFrame:
    """Words above ``support`` of all occurrences, with counts within ``error`` * N,
    from summaries of bounded size."""
    tokens = text_lines(spark, data_dir).select(F.explode(words("value")).alias("word"))
    return heavy_hitters(tokens, "word", support=support, error=error)


def text_folder_word_count(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """(word, count) over all text files below ``folder``, written to the folder ``output`` as
    'word<TAB>count' lines sorted by word. Fails if ``output`` already exists."""
    counts = materialise(word_count(scan_lines(spark, folder, recursive=True)))
    write_text(counts, output, ["word", "count"], sort_by=["word"])
    return counts
