"""String expressions that follow the rules of line-oriented record jobs.

All of them compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, line feed, carriage
# return and form feed (the default delimiters of a string tokenizer). A vertical tab
# belongs to the word, so the pattern must not use \s.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Characters removed at both ends by a classic string trim: every code point up to U+0020.
# Patterns end in \z, not $: in Java regular expressions $ also matches just before a
# final line terminator, which would let a trailing CR or LF escape the rule.
_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """Array of the words of a line, in order; an empty or blank line gives []."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def split_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before it, text after it).

    Without a separator the first part is the whole value and the second is ''.
    Nothing is trimmed; later separators stay in the second part.
    """
    value = _col(c)
    at = F.instr(value, sep)
    head = F.when(at > 0, F.substring_index(value, sep, 1)).otherwise(value)
    tail = F.when(at > 0, value.substr(at + len(sep), F.length(value))).otherwise(F.lit(""))
    return head, tail


def java_split(c: Column | str, sep: str) -> Column:
    """Split at every ``sep`` (a literal), dropping empty fields at the end.

    This is the classic ``String.split`` rule: interior and leading empty fields stay,
    trailing ones are removed, an empty string gives one empty field and a string made
    only of separators gives no field at all.
    """
    value = _col(c)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(value, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (
        F.when((stripped == "") & (value != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def java_trim(c: Column | str) -> Column:
    """Remove every character up to U+0020 at both ends (not only spaces)."""
    return F.regexp_replace(_col(c), F.lit(_TRIM_PATTERN), F.lit(""))


def text_line(*cols: Column | str, sep: str = "\t") -> Column:
    """One output text line from fields: NULL is written as an empty field."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)
