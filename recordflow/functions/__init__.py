"""Scalar Column expressions shared by the operators and jobs."""

from recordflow.functions.text import (
    WORD_PATTERN,
    java_split,
    java_trim,
    split_first,
    text_line,
    words,
)
from recordflow.functions.values import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    amount_value,
    is_valid_amount,
    is_valid_date,
    purchase_date,
)

__all__ = [
    "AMOUNT_PATTERN",
    "DATE_PATTERN",
    "WORD_PATTERN",
    "amount_value",
    "is_valid_amount",
    "is_valid_date",
    "java_split",
    "java_trim",
    "purchase_date",
    "split_first",
    "text_line",
    "words",
]
