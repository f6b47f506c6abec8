"""Text form of a cleansed value, as reported in the exception log.

NULL is the text ``None``; doubles use the shortest decimal that reads back
equal, in plain notation with at least one fractional digit (``-5000.0``,
``10000000.0``); integers are plain; dates are ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

# DecimalFormat pattern: plain notation, at least one fractional digit and
# as many as the smallest double needs.
_PLAIN_DOUBLE = "0.0" + "#" * 339


def double_text(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit(_PLAIN_DOUBLE))


def value_text(c: Column, dtype: DataType) -> Column:
    """Render a typed value as text; NULL becomes ``'None'``."""
    if isinstance(dtype, (DoubleType, FloatType)):
        txt = double_text(c)
    elif isinstance(dtype, (LongType, IntegerType)):
        txt = c.cast("string")
    elif isinstance(dtype, DateType):
        txt = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, StringType):
        txt = c
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit("None"))
