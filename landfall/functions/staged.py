"""Staged cleansing: trim once, parse once, finish once.

Each stage is its own projection.  A later stage refers to an earlier
stage's column several times (a date is tried against four layouts, a
number is checked for overflow), and Catalyst keeps such non-trivial
columns in their own projection instead of copying the expression into
every reference, so each raw value is trimmed and parsed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.text import clean_text


@dataclass(frozen=True)
class Output:
    """One cleansed output column: source text, parse step, optional finish step."""

    name: str
    source: str
    parse: Callable[[Column], Column]
    finish: Callable[[Column], Column] | None = None
    dtype: DataType | None = None


def staged_select(
    df: DataFrame, keep: Sequence[str], outputs: Sequence[Output], prefix: str = ""
) -> DataFrame:
    """``keep`` columns plus every output, each raw source trimmed once."""
    sources = list(dict.fromkeys(o.source for o in outputs))
    trimmed = df.select(
        *keep, *[clean_text(F.col(prefix + s)).alias(f"_t_{s}") for s in sources]
    )
    parsed = trimmed.select(
        *keep, *[o.parse(F.col(f"_t_{o.source}")).alias(f"_p_{o.name}") for o in outputs]
    )

    def done(o: Output) -> Column:
        c = F.col(f"_p_{o.name}")
        c = o.finish(c) if o.finish else c
        return (c.cast(o.dtype) if o.dtype is not None else c).alias(o.name)

    return parsed.select(*keep, *[done(o) for o in outputs])
