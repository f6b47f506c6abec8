"""Column functions against Python's own readers, edge case by edge case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from landfall.catalog import EMAIL_PATTERN
from landfall.functions import (
    clean_lower,
    clean_text,
    clean_upper,
    coerce_integer,
    coerce_number,
    round_half_even,
    standardize_country,
    standardize_date,
    standardize_flag,
    standardize_segment,
    standardize_status,
    value_text,
)
from landfall.functions.text import WHITESPACE

from .conftest import one_col


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_whitespace_set_is_str_isspace():
    import sys

    expected = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())
    assert WHITESPACE == expected


def test_clean_text(spark):
    vals = ["  a b ", "\tx\r\n", "\u00a0y\u3000", "   ", "", None, "\u2028\u2029z\u205f"]
    assert apply(spark, clean_text, vals) == ["a b", "x", "y", None, None, None, "z"]


def test_clean_text_matches_python_strip(spark):
    vals = [f"{ws}v{ws}" for ws in WHITESPACE] + ["\x1c\x1dk\x1e\x1f"]
    expected = [v.strip() or None for v in vals]
    assert apply(spark, clean_text, vals) == expected


def test_case(spark):
    assert apply(spark, clean_lower, [" A@B.COM ", None]) == ["a@b.com", None]
    assert apply(spark, clean_upper, ["Usd ", "xyz"]) == ["USD", "XYZ"]


def test_dates_accepted(spark):
    vals = ["2022-1-5", "1/5/2022", "05-01-2022", "2022/01/05", " 2022-01-05\t"]
    assert apply(spark, standardize_date, vals) == [dt.date(2022, 1, 5)] * 5


def test_dates_rejected(spark):
    vals = [
        "2022-02-30", "22-01-05", "13/01/2022", "2022-01-05 10:00", "0000-01-01",
        "+12022-01-05", "yesterday", "31/12/2024", "", None, "2022-001-05",
    ]
    assert apply(spark, standardize_date, vals) == [None] * len(vals)


def test_dates_match_python_strptime(spark):
    formats = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d-%m-%Y")

    def py(v):
        for f in formats:
            try:
                return dt.datetime.strptime(v, f).date()
            except ValueError:
                pass
        return None

    vals = ["2024-2-29", "2023-2-29", "12/31/2024", "31-12-2024", "1-1-2000", "2000/12/1"]
    assert apply(spark, standardize_date, vals) == [py(v) for v in vals]


def test_numbers(spark):
    vals = ["1e3", ".5", "5.", "-12.00", "+3", " 7 "]
    assert apply(spark, coerce_number, vals) == [1000.0, 0.5, 5.0, -12.0, 3.0, 7.0]


def test_numbers_rejected(spark):
    vals = ["1,000", "1d", "0x1p3", "nan", "inf", "Infinity", "1e999", "$5", "10%", "abc", "", None]
    assert apply(spark, coerce_number, vals) == [None] * len(vals)


def test_integers_truncate(spark):
    vals = ["2.7", "-2.7", "0.5", "1e3", " 3 ", "1e19", "abc"]
    assert apply(spark, coerce_integer, vals) == [2, -2, 0, 1000, 3, None, None]


def test_rounding_examples(spark):
    vals = [2.675, 0.125, 1.115, -2.675, -0.001, 1e7 + 0.005]
    got = apply(spark, lambda c: round_half_even(c), vals, "double")
    assert got == [round(v, 2) + 0.0 for v in vals]
    assert math.copysign(1.0, got[4]) == 1.0
    assert apply(spark, lambda c: round_half_even(c, 1), [6.25, 6.35], "double") == [6.2, 6.3]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_rounding_matches_python(spark, cents):
    vals = [c / 1000.0 for c in cents] + [c * 1.005 for c in cents]
    got = apply(spark, lambda c: round_half_even(c), vals, "double")
    assert got == [round(v, 2) + 0.0 for v in vals]


def test_code_sets(spark):
    assert apply(spark, standardize_country, ["usa", " United States ", "Atlantis", "UK", None]) == [
        "USA", "USA", "Atlantis", "UK", None,
    ]
    assert apply(spark, standardize_segment, ["smb", "Partner", "CONSUMER", ""]) == [
        "SMB", "Partner", "Consumer", None,
    ]
    assert apply(spark, standardize_status, ["completed ", "Lost", "Canceled", "RETURNED"]) == [
        "COMPLETED", None, None, "RETURNED",
    ]
    assert apply(spark, standardize_flag, ["Y", "yes", "1", "TRUE", "N", "Active", None, ""]) == [
        1, 1, 1, 1, 0, 0, 0, 0,
    ]


def test_value_text(spark):
    df = spark.createDataFrame(
        [(-12345678.5, 3, dt.date(2050, 4, 1), "x"), (1e7, -1, None, None), (None, None, None, None)],
        "d double, i long, t date, s string",
    )
    got = df.select(
        value_text(F.col("d"), DoubleType()),
        value_text(F.col("i"), LongType()),
        value_text(F.col("t"), DateType()),
        value_text(F.col("s"), StringType()),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("-12345678.5", "3", "2050-04-01", "x"),
        ("10000000.0", "-1", "None", "None"),
        ("None", "None", "None", "None"),
    ]


@pytest.mark.parametrize(
    "email,ok",
    [
        ("a.b@example.com", True),
        ("carlos@@example.com", False),
        ("noah.wilson@example", False),
        ("a b@example.com", False),
        ("a\u00a0b@example.com", False),
        ("a\x1cb@example.com", False),
        ("x@y.z", True),
        ("@example.com", False),
    ],
)
def test_email_pattern_matches_python(spark, email, ok):
    import re

    py = re.match(r"^[^@\s]+@[^@\s]+\.[^@\s]+$", email) is not None
    got = one_col(spark, [email]).select(F.col("v").rlike(EMAIL_PATTERN)).first()[0]
    assert got == py == ok
