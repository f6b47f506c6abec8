"""Numeric coercion and rounding as Spark column expressions.

Spark's casts accept forms such as ``1d`` or ``0x1p3`` that a plain decimal
reader rejects, so text must first fully match a decimal pattern.  Values
that overflow to infinity become NULL, so NaN and infinities never reach a
rule.  Rounding follows the exact binary value of a double with ties to even,
which neither ``round`` nor ``bround`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._col import as_col
from landfall.functions.text import clean_text

# An ASCII decimal with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def read_decimal(c: Column | str) -> Column:
    """Already-trimmed decimal text to the nearest double (may overflow to infinity)."""
    v = as_col(c)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def finite(d: Column) -> Column:
    """The double itself when finite, else NULL."""
    return F.when(F.abs(d) < F.lit(_INF), d)


def parse_number_text(c: Column | str) -> Column:
    """Already-trimmed text to a finite double, or NULL."""
    return finite(read_decimal(c))


def coerce_number(c: Column | str) -> Column:
    """Trim, then read as a finite double; anything unparseable is NULL."""
    return parse_number_text(clean_text(c))


def truncate_to_long(d: Column) -> Column:
    """Truncate a double toward zero; NULL outside the 64-bit range.

    2**63 itself is checked because the cast turns it into 2**63 - 1.
    """
    return F.when(d < F.lit(2.0**63), d.try_cast("bigint"))


def coerce_integer(c: Column | str) -> Column:
    """Trim, read as a double, truncate toward zero (``2.7`` gives 2)."""
    return truncate_to_long(coerce_number(c))


def round_half_even(d: Column, scale: int = 2) -> Column:
    """Round the exact binary value of a double to ``scale`` places.

    ``format_number`` rounds the double's exact expansion with ties to even;
    the grouping commas are removed before reading the text back.  Adding
    0.0 turns a negative zero into zero.  Non-finite input gives NULL.
    """
    text = F.regexp_replace(F.format_number(d, scale), ",", "")
    return text.try_cast("double") + F.lit(0.0)
