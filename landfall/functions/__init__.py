"""Column-level cleansers, parsers and renderers built from Spark expressions."""

from landfall.functions.codes import (
    CURRENCIES,
    SEGMENTS,
    STATUSES,
    standardize_country,
    standardize_flag,
    standardize_segment,
    standardize_status,
)
from landfall.functions.dates import parse_date_text, standardize_date
from landfall.functions.numbers import (
    coerce_integer,
    coerce_number,
    parse_number_text,
    round_half_even,
    truncate_to_long,
)
from landfall.functions.render import value_text
from landfall.functions.text import WHITESPACE, clean_lower, clean_text, clean_upper

__all__ = [
    "CURRENCIES",
    "SEGMENTS",
    "STATUSES",
    "WHITESPACE",
    "clean_lower",
    "clean_text",
    "clean_upper",
    "coerce_integer",
    "coerce_number",
    "parse_date_text",
    "parse_number_text",
    "round_half_even",
    "standardize_date",
    "truncate_to_long",
    "value_text",
]
