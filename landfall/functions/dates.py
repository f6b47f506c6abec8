"""Parsing of free-text dates in the four legacy layouts.

Each layout is guarded by a full-match pattern, so that only a four-digit
year with a one- or two-digit month and day can reach the parser; the parser
then rejects impossible calendar days.  The first layout that fits wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._col import as_col
from landfall.functions.text import clean_text

# (full-match guard, Spark datetime pattern) in the order they are tried:
# year-month-day with dashes, year/month/day with slashes,
# month/day/year with slashes, day-month-year with dashes.  Years are four
# digits from 0001; year 0000 is refused by the guard.
DATE_LAYOUTS = (
    (r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}$", "d-M-yyyy"),
)


def parse_date_text(c: Column | str) -> Column:
    """Parse already-trimmed text into a DateType value, or NULL."""
    v = as_col(c)
    return F.coalesce(
        *[F.when(v.rlike(guard), F.try_to_date(v, fmt)) for guard, fmt in DATE_LAYOUTS]
    )


def standardize_date(c: Column | str) -> Column:
    """Trim, then parse with the legacy layouts."""
    return parse_date_text(clean_text(c))
