"""Parsing of money and date text found in raw transaction records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid amount: an optional minus sign, one or more digits, and optionally a point with
# one or two digits, nothing else (no spaces, plus signs, currency signs or letters).
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# A valid purchase date has the shape MM-dd-yyyy; it must also name a real calendar day.
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DATE_FORMAT = "MM-dd-yyyy"

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_amount(c: Column | str) -> Column:
    """True when the text is a valid amount; NULL text is not valid (never NULL)."""
    return F.coalesce(_col(c).rlike(AMOUNT_PATTERN), F.lit(False))


def amount_value(c: Column | str) -> Column:
    """The decimal(18,2) value of a valid amount, else NULL ('040.33' is 40.33)."""
    return F.when(is_valid_amount(c), _col(c).try_cast(MONEY))


def exact_amount(c: Column | str) -> Column:
    """The decimal(38,2) value of a valid amount with at most 30 digits before the point,
    else NULL. Some hundred million of them can be added up exactly."""
    return F.when(is_valid_amount(c) & ~_col(c).rlike("^-?[0-9]{31}"), _col(c).try_cast("decimal(38,2)"))


def purchase_date(c: Column | str) -> Column:
    """The date named by MM-dd-yyyy text, or NULL when the text is malformed."""
    value = _col(c)
    return F.when(F.coalesce(value.rlike(DATE_PATTERN), F.lit(False)),
                  F.try_to_date(value, DATE_FORMAT))


def is_valid_date(c: Column | str) -> Column:
    return purchase_date(c).isNotNull()
