"""Reject, deduplicate, cleanse and number: raw extract to conformed table.

Steps, all driven by an :class:`~landfall.specs.Entity`:

1. **Reject** records whose required key fields are blank after trimming.
   Rejection happens before deduplication, so a rejected later record never
   displaces an earlier valid one.
2. **Keep last**: per trimmed, case-sensitive natural key, the record that
   comes last in record order wins whole (its NULLs included).  This is one
   aggregation: the maximum of a struct led by (``source_file``,
   ``record_no``) is the last record, and the minimum of that pair is where
   the key first appeared.  Partial aggregation before the shuffle collapses
   a hot key within each map task, and identical landed copies need no
   separate pass because they share a key.
3. **Cleanse** the winning record's fields with the entity's cleansers.
4. **Number** keys 1..n in order of first appearance (surrogate keys), with
   the bucketed numbering of :mod:`landfall.operators.keys`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import clean_text
from landfall.functions.staged import Output, staged_select
from landfall.operators.keys import join_unique, number_densely, range_bucket
from landfall.sources.extracts import distinct_records
from landfall.sources.store import materialize
from landfall.specs import RECORD_NO, SOURCE_FILE, Entity

# Hidden lineage columns carried next to a conformed row.
WIN_FILE, WIN_ROW = "_win_file", "_win_row"
FIRST_FILE, FIRST_ROW = "_first_file", "_first_row"


def keys_present(entity: Entity) -> Column:
    """True when every required key field is non-blank after trimming."""
    cond = F.lit(True)
    for c in entity.required:
        cond = cond & clean_text(c).isNotNull()
    return cond


def split_rejects(records: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected records).  Rejects are de-copied records."""
    ok = keys_present(entity)
    return records.where(ok), distinct_records(records.where(~ok))


def latest_per_key(loadable: DataFrame, entity: Entity, *by: str) -> DataFrame:
    """One row per natural key (and value of ``by``): the last record whole, and the first position.

    Output columns: ``_key``, those of ``by``, ``_last`` (struct of lineage and raw source
    columns), ``_first`` (struct of ``source_file``, ``record_no``).
    """
    place, contents = [F.col(SOURCE_FILE), F.col(RECORD_NO)], [F.col(c) for c in entity.source_columns]
    last = F.struct(*place, *contents) if entity.ordered else F.struct(*contents, *place)
    first = F.struct(F.col(SOURCE_FILE), F.col(RECORD_NO))
    parts = [clean_text(k) for k in entity.keys]
    key = parts[0] if len(parts) == 1 else F.struct(*[p.alias(k) for p, k in zip(parts, entity.keys)])
    # Rows are sorted to be grouped, and keys that begin alike are slow to tell apart without the hash.
    return loadable.groupBy(F.hash(key).alias("_hash"), key.alias("_key"), *by).agg(
        F.max(last).alias("_last"), F.min(first).alias("_first")
    ).drop("_hash")


def cleanse_fields(df: DataFrame, entity: Entity, prefix: str = "") -> DataFrame:
    """Apply the entity's cleansers to raw columns (optionally inside a struct).

    Keeps any columns starting with ``_`` that are not the struct itself.
    Raw values are trimmed once and parsed once (see
    :mod:`landfall.functions.staged`); derived fields follow.
    """
    keep = [c for c in df.columns if c.startswith("_") and c != prefix.rstrip(".")]
    outputs = [
        Output(f.name, f.source_column, f.parse, f.finish, f.dtype)
        for f in entity.fields
        if not f.derived
    ]
    out = staged_select(df, keep, outputs, prefix)
    derived = [f for f in entity.fields if f.derived]
    if derived:
        out = out.select("*", *[f.parse(None).cast(f.dtype).alias(f.name) for f in derived])
    return out


def assign_surrogate_keys(df: DataFrame, name: str) -> DataFrame:
    """Number rows 1..n by first appearance (``_first_file``, ``_first_row``)."""
    return number_densely(
        df,
        name,
        order_cols=[F.col(FIRST_FILE), F.col(FIRST_ROW)],
        bucket_cols=[F.col(FIRST_FILE), range_bucket(FIRST_ROW)],
    )


def winning_rows(loadable: DataFrame, entity: Entity) -> DataFrame:
    """The cleansed last record of each key, with the places of that and of its first record."""
    latest = latest_per_key(loadable, entity)
    flat = latest.select(
        F.col("_last"),
        F.col("_last.source_file").alias(WIN_FILE),
        F.col("_last.record_no").alias(WIN_ROW),
        F.col("_first.source_file").alias(FIRST_FILE),
        F.col("_first.record_no").alias(FIRST_ROW),
    )
    return cleanse_fields(flat, entity, prefix="_last.")


def current_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """The rows of the conformed table without surrogate keys.

    Nothing is stored or numbered, so one aggregation gives them.  With
    :meth:`Entity.only` just the columns in use are read and shuffled.
    """
    return winning_rows(records.where(keys_present(entity)), entity)


@dataclass(frozen=True)
class Conformed:
    """A conformed table and what was set aside while building it.

    ``rows`` has the target columns plus hidden lineage of the winning
    record (``_win_file``, ``_win_row``) and of the key's first appearance.
    """

    entity: Entity
    rows: DataFrame
    rejects: DataFrame

    @property
    def target(self) -> DataFrame:
        return self.rows.select(*self.entity.target_columns)


def conform(
    records: DataFrame, entity: Entity, loaded_at: object, checkpoint: bool = True
) -> Conformed:
    """Build the conformed table of an entity from its raw or staged records.

    ``records`` carries ``source_file``, ``record_no`` and the entity's
    source columns; identical copies may be present.  With ``checkpoint``
    the one-row-per-key result of deduplication is stored before numbering,
    because numbering reads it twice (bucket counts and rows); otherwise the
    deduplication would run twice.
    """
    loadable, rejects = split_rejects(records, entity)
    cleansed = winning_rows(loadable, entity)
    if checkpoint:
        cleansed = materialize(cleansed)
    numbered = assign_surrogate_keys(cleansed, entity.surrogate_key)
    rows = numbered.select(
        entity.surrogate_key,
        *[f.name for f in entity.fields],
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        WIN_FILE, WIN_ROW, FIRST_FILE, FIRST_ROW,
    )
    return Conformed(entity, rows, rejects)


def dropped_duplicates(records: DataFrame, entity: Entity) -> DataFrame:
    """Loadable records that lost to a later record of the same key.

    Columns: ``natural_key``, ``source_file``, ``record_no``,
    ``winner_file``, ``winner_record_no``.
    """
    loadable, _ = split_rejects(records, entity)
    latest = latest_per_key(loadable, entity).select(
        F.col("_key").alias("_wk"),
        F.col("_last.source_file").alias("winner_file"),
        F.col("_last.record_no").alias("winner_record_no"),
    )
    recs = distinct_records(loadable).select(
        clean_text(entity.key).alias("natural_key"), SOURCE_FILE, RECORD_NO
    )
    joined = join_unique(recs, "natural_key", latest, "_wk").drop("_wk")
    return joined.where(
        (F.col(SOURCE_FILE) != F.col("winner_file"))
        | (F.col(RECORD_NO) != F.col("winner_record_no"))
    )
