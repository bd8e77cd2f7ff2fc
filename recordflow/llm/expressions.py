"""Column helpers shared by the operators that stay in built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_words(text: Column) -> Column:
    """All runs of characters other than space, tab, LF, VT, FF and CR; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")
