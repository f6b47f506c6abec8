"""Code-set standardisation: literal lookup maps applied by Spark.

Lookups are on the trimmed, lower-cased value.  What happens to a value that
is not in the map depends on the code set: country and segment spellings pass
through unchanged (the segment rule flags them later), while an unknown order
status becomes NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._col import as_col
from landfall.functions.text import clean_text

# Country spellings (lower case) and the standard name each maps to.
COUNTRY_CODES = {
    "usa": "USA",
    "us": "USA",
    "united states": "USA",
    "uk": "UK",
    "united kingdom": "UK",
    "spain": "Spain",
    "china": "China",
    "india": "India",
    "brazil": "Brazil",
    "mexico": "Mexico",
    "canada": "Canada",
}

# Customer segment spellings (lower case) and the standard segment.
SEGMENT_CODES = {
    "enterprise": "Enterprise",
    "smb": "SMB",
    "consumer": "Consumer",
}

# Order status spellings (lower case) and the standard status code.
STATUS_CODES = {
    "completed": "COMPLETED",
    "shipped": "SHIPPED",
    "cancelled": "CANCELLED",
    "pending": "PENDING",
    "returned": "RETURNED",
}

# The allowed values after standardisation.
SEGMENTS = ("Enterprise", "SMB", "Consumer")
STATUSES = ("COMPLETED", "SHIPPED", "CANCELLED", "PENDING", "RETURNED")
CURRENCIES = ("USD", "EUR", "GBP")

# Spellings of a true active flag (lower case); anything else is false.
TRUE_FLAGS = ("y", "yes", "1", "true")


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, key)


def lookup_codes(v: Column, mapping: dict[str, str], keep_unknown: bool) -> Column:
    """Look up trimmed text case-insensitively; unknown values pass or become NULL."""
    hit = _lookup(mapping, F.lower(v))
    return F.coalesce(hit, v) if keep_unknown else hit


def map_codes(c: Column | str, mapping: dict[str, str], keep_unknown: bool) -> Column:
    """Trim and look up case-insensitively; unknown values pass or become NULL."""
    return lookup_codes(clean_text(c), mapping, keep_unknown)


def country_of(v: Column) -> Column:
    return lookup_codes(v, COUNTRY_CODES, keep_unknown=True)


def segment_of(v: Column) -> Column:
    return lookup_codes(v, SEGMENT_CODES, keep_unknown=True)


def status_of(v: Column) -> Column:
    return lookup_codes(v, STATUS_CODES, keep_unknown=False)


def flag_of(v: Column) -> Column:
    """1 for a true spelling of trimmed text in any case, else 0."""
    return F.when(F.lower(v).isin(*TRUE_FLAGS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def standardize_country(c: Column | str) -> Column:
    return map_codes(c, COUNTRY_CODES, keep_unknown=True)


def standardize_segment(c: Column | str) -> Column:
    return map_codes(c, SEGMENT_CODES, keep_unknown=True)


def standardize_status(c: Column | str) -> Column:
    return map_codes(c, STATUS_CODES, keep_unknown=False)


def standardize_flag(c: Column | str) -> Column:
    """1 for a true spelling in any case, else 0 (NULL included)."""
    return flag_of(clean_text(as_col(c)))
