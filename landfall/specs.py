"""Specifications that configure the generic operators.

An :class:`Entity` ties together a raw extract, its natural key, the fields of
its conformed table and the rules checked on it.  Operators read these specs,
so a new extract needs configuration, not code.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.types import DataType

# Lineage columns every raw extract carries.
SOURCE_FILE = "source_file"
RECORD_NO = "record_no"
EXTRACTED_AT = "extracted_at"
LINEAGE = (SOURCE_FILE, RECORD_NO, EXTRACTED_AT)


@dataclass(frozen=True)
class Field:
    """One column of a conformed table: where it comes from and how it is cleansed.

    Cleansing runs in stages, each a separate projection, so that every raw
    value is trimmed once and every parse runs once: ``parse`` reads the
    trimmed text of the source column; ``finish`` (optional) post-processes
    the parsed value (finite checks, truncation, defaults).  A derived
    field (``derived=True``) is computed by ``parse(None)`` from the other,
    finished columns of the same row.
    """

    name: str
    dtype: DataType
    parse: Callable[[Column | None], Column]
    source: str | None = None
    finish: Callable[[Column], Column] | None = None
    derived: bool = False

    @property
    def source_column(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Rule:
    """A business rule on conformed rows.

    ``fires`` returns a boolean Column that is true exactly when the row
    breaks the rule; it must never be NULL, so each rule states its own NULL
    policy.  ``value`` is the column whose cleansed value is reported.
    """

    rule_id: str
    severity: str
    field: str
    message: str
    fires: Callable[["RuleScope"], Column]
    value: str


@dataclass(frozen=True)
class KeyRule:
    """The rule that rejects records with missing key fields before loading."""

    rule_id: str
    severity: str
    field: str
    message: str


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a column of one entity to the key of another."""

    column: str
    entity: str
    ref_column: str


@dataclass(frozen=True)
class RuleScope:
    """What a rule predicate may refer to besides the row's own columns."""

    as_of: Column
    known: Callable[[str], Column]


@dataclass(frozen=True)
class Entity:
    """A source extract and the conformed table built from it."""

    name: str
    raw_table: str
    target_table: str
    staging_table: str
    key: str
    surrogate_key: str
    required: tuple[str, ...]
    source_columns: tuple[str, ...]
    fields: tuple[Field, ...]
    key_rule: KeyRule
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    ordinal: int = 0
    # All columns of a key that has more than one; ``key`` is the first of them.
    key_columns: tuple[str, ...] = ()
    # False if the source has no record order, so that contents decide which of several records is loaded.
    ordered: bool = True

    @property
    def keys(self) -> tuple[str, ...]:
        return self.key_columns or (self.key,)

    def only(self, *names: str) -> "Entity":
        """The entity cut down to these fields, its keys and required columns, so that nothing else is read.

        Derived fields need those that they are computed from.
        """
        wanted = {*names, *self.keys, *self.required}
        fields = tuple(f for f in self.fields if f.name in wanted)
        sources = {f.source_column for f in fields if not f.derived} | {*self.keys, *self.required}
        return replace(
            self, fields=fields, source_columns=tuple(c for c in self.source_columns if c in sources),
            rules=tuple(r for r in self.rules if r.value in wanted),
        )

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def target_columns(self) -> tuple[str, ...]:
        return (self.surrogate_key, *[f.name for f in self.fields], "_loaded_at")


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one run, fixed up front so that results repeat.

    ``as_of`` is the day against which future dates are judged.
    """

    run_id: str
    run_ts: _dt.datetime
    as_of: _dt.date = field(default=_dt.date(2026, 6, 20))

    @staticmethod
    def create(as_of: _dt.date | str | None = None, run_id: str | None = None) -> "RunContext":
        now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        rid = run_id or f"RUN-{now:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
        return RunContext(run_id=rid, run_ts=now, as_of=as_of or _dt.date(2026, 6, 20))
