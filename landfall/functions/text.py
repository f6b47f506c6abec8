"""Whitespace trimming and case standardisation as Spark column expressions.

Legacy extracts pad values with tabs, carriage returns, no-break spaces and
other Unicode blanks that Spark's own ``trim`` leaves in place.  Every
cleanser in the library starts from :func:`clean_text`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._col import as_col

# The code points that count as whitespace around a value: the characters for
# which str.isspace() is true, in code-point order.
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character-class body, for patterns that must
# treat exactly these characters as whitespace.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def clean_text(c: Column | str) -> Column:
    """Strip surrounding whitespace; an empty result becomes NULL.

    Inner whitespace, case and Unicode normalisation are left alone.
    """
    return F.nullif(F.btrim(as_col(c), F.lit(WHITESPACE)), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    """Trimmed value in lower case (used for e-mail addresses)."""
    return F.lower(clean_text(c))


def clean_upper(c: Column | str) -> Column:
    """Trimmed value in upper case (used for currency codes)."""
    return F.upper(clean_text(c))
