"""Business rules and the exception log.

All rules of an entity are evaluated in one pass over its conformed table:
each row yields an array holding one struct per rule it breaks, which is
then exploded, so a row breaking several rules yields several exceptions
and failing a rule never removes the row.  Foreign-key rules see boolean
membership flags computed by :func:`landfall.operators.keys.mark_known`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import clean_text
from landfall.functions.render import value_text
from landfall.operators.keys import mark_known, number_densely, range_bucket
from landfall.sources.store import materialize
from landfall.specs import RECORD_NO, SOURCE_FILE, Entity, RuleScope

EXCEPTION_COLUMNS = (
    "entity",
    "natural_key",
    "source_row",
    "rule_id",
    "severity",
    "field",
    "bad_value",
    "message",
)

LOG_COLUMNS = (
    "exception_id",
    "run_id",
    *EXCEPTION_COLUMNS,
    "detected_at",
)


def known_flag(column: str) -> str:
    return f"_known_{column}"


def with_reference_flags(
    rows: DataFrame, entity: Entity, dims: dict[str, DataFrame]
) -> DataFrame:
    """Add one membership flag per foreign key of the entity."""
    out = rows
    for fk in entity.foreign_keys:
        out = mark_known(
            out, fk.column, dims[fk.entity], fk.ref_column, known_flag(fk.column),
            salt_col=entity.key,
        )
    return out


def rule_scope(as_of: _dt.date | str) -> RuleScope:
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return RuleScope(as_of=F.lit(d), known=lambda c: F.col(known_flag(c)))


def natural_key(entity: Entity) -> Column:
    """The key of a conformed row as text; the parts of a longer key are joined by ``/``."""
    if len(entity.keys) == 1:
        return F.col(entity.key)
    return F.concat(*[p for k in entity.keys for p in (F.lit("/"), F.col(k).cast("string"))][1:])


def broken_rules(entity: Entity, scope: RuleScope, severity: str) -> Column:
    """The ids of all rules of a severity that a conformed row breaks, ascending."""
    hits = [F.when(r.fires(scope), F.lit(r.rule_id)) for r in entity.rules if r.severity == severity]
    return F.array_sort(F.array_compact(F.array(*hits))) if hits else F.array().cast("array<string>")


def violations(
    rows: DataFrame,
    entity: Entity,
    scope: RuleScope,
    rule_ids: list[str] | None = None,
) -> DataFrame:
    """One row per (conformed row, broken rule).

    Columns: the exception columns plus ``rule_seq`` (the rule's position in
    the entity's list, from 1), the surrogate key as ``_sk`` (null where rows
    have none yet) and any hidden
    lineage columns of ``rows``.
    """
    rules = [r for r in entity.rules if rule_ids is None or r.rule_id in rule_ids]
    hits = []
    for seq, r in enumerate(entity.rules, start=1):
        if r not in rules:
            continue
        dtype = entity.field(r.value).dtype
        hits.append(
            F.when(
                r.fires(scope),
                F.struct(
                    F.lit(r.rule_id).alias("rule_id"),
                    F.lit(r.severity).alias("severity"),
                    F.lit(r.field).alias("field"),
                    value_text(F.col(r.value), dtype).alias("bad_value"),
                    F.lit(r.message).alias("message"),
                    F.lit(seq).alias("rule_seq"),
                ),
            )
        )
    hidden = [c for c in rows.columns if c.startswith("_") and not c.startswith("_known_")]
    exploded = rows.select(
        (F.col(entity.surrogate_key) if entity.surrogate_key in rows.columns else F.lit(None).cast("long")).alias("_sk"),
        natural_key(entity).alias("natural_key"),
        *[c for c in hidden if c != "_loaded_at"],
        F.explode(F.array_compact(F.array(*hits))).alias("_v"),
    )
    return exploded.select(
        F.lit(entity.name).alias("entity"),
        "natural_key",
        F.lit(None).cast("long").alias("source_row"),
        "_v.rule_id",
        "_v.severity",
        "_v.field",
        "_v.bad_value",
        "_v.message",
        F.col("_v.rule_seq").cast("int").alias("rule_seq"),
        "_sk",
        *[c for c in hidden if c != "_loaded_at"],
    )


def key_rejections(rejects: DataFrame, entity: Entity) -> DataFrame:
    """Exceptions for records rejected for missing key fields.

    Single-key entities report the raw key untrimmed (empty text for NULL)
    and no natural key.  Multi-key entities report the trimmed natural key
    and all key fields joined by ``/``, a missing one written ``None``.
    """
    kr = entity.key_rule
    if len(entity.required) == 1:
        natural = F.lit(None).cast("string")
        bad = F.coalesce(F.col(entity.key), F.lit(""))
    else:
        parts = [clean_text(k) for k in entity.keys]
        natural = F.concat(*[p for part in parts for p in (F.lit("/"), part)][1:])
        bad = F.concat_ws(
            "/", *[F.coalesce(clean_text(c), F.lit("None")) for c in entity.required]
        )
    return rejects.select(
        F.lit(entity.name).alias("entity"),
        natural.alias("natural_key"),
        F.col(RECORD_NO).cast("long").alias("source_row"),
        F.lit(kr.rule_id).alias("rule_id"),
        F.lit(kr.severity).alias("severity"),
        F.lit(kr.field).alias("field"),
        bad.alias("bad_value"),
        F.lit(kr.message).alias("message"),
        F.col(SOURCE_FILE).alias("_src_file"),
    )


def exception_log(
    rejections: list[tuple[Entity, DataFrame]],
    row_violations: list[tuple[Entity, DataFrame]],
    run_id: str,
    detected_at: object,
) -> DataFrame:
    """Number all exceptions 1..n and stamp them with the run.

    Order: every key rejection first (entities in load order, records in
    record order), then every rule violation (entities in load order, rows
    by surrogate key, then rule order).  The hidden ``_src_file`` column is
    the file of the record behind each exception.
    """
    parts = []
    for ent, df in rejections:
        parts.append(
            df.select(
                *EXCEPTION_COLUMNS,
                F.lit(0).alias("_ph"),
                F.lit(ent.ordinal).alias("_en"),
                F.col("_src_file").alias("_o1"),
                F.col("source_row").alias("_o2"),
                F.lit(0).alias("_o3"),
                "_src_file",
            )
        )
    for ent, df in row_violations:
        parts.append(
            df.select(
                *EXCEPTION_COLUMNS,
                F.lit(1).alias("_ph"),
                F.lit(ent.ordinal).alias("_en"),
                F.lit("").alias("_o1"),
                F.col("_sk").alias("_o2"),
                F.col("rule_seq").alias("_o3"),
                F.col("_win_file").alias("_src_file"),
            )
        )
    allx = parts[0]
    for p in parts[1:]:
        allx = allx.unionByName(p)
    # Numbering reads its input twice; store it so the rule joins run once.
    allx = materialize(allx)
    numbered = number_densely(
        allx,
        "exception_id",
        order_cols=[F.col("_ph"), F.col("_en"), F.col("_o1"), F.col("_o2"), F.col("_o3")],
        bucket_cols=[F.col("_ph"), F.col("_en"), F.col("_o1"), range_bucket("_o2")],
    )
    return numbered.select(
        "exception_id",
        F.lit(run_id).alias("run_id"),
        *EXCEPTION_COLUMNS,
        F.lit(detected_at).cast("timestamp").alias("detected_at"),
        "_src_file",
    )


def severity_counts(log: DataFrame) -> DataFrame:
    """ERROR and WARN counts, each present even when zero."""
    agg = log.agg(
        F.count_if(F.col("severity") == "ERROR").alias("ERROR"),
        F.count_if(F.col("severity") == "WARN").alias("WARN"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("ERROR").alias("severity"), F.col("ERROR").alias("exceptions")),
                F.struct(F.lit("WARN").alias("severity"), F.col("WARN").alias("exceptions")),
            )
        )
    )


def rule_counts(log: DataFrame) -> DataFrame:
    """Hits per (rule, severity, entity), largest first, then by rule id."""
    return (
        log.groupBy("rule_id", "severity", "entity")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("hits"), F.asc("rule_id"))
    )


def entity_counts(log: DataFrame, entities: tuple[Entity, ...]) -> DataFrame:
    """Violations per entity without key rejects, plus a grand total with them."""
    key_rules = [e.key_rule.rule_id for e in entities]
    per = log.agg(
        *[
            F.count_if((F.col("entity") == e.name) & ~F.col("rule_id").isin(*key_rules)).alias(
                e.name
            )
            for e in entities
        ],
        F.count(F.lit(1)).alias("_total"),
    )
    rows = [
        F.struct(F.lit(e.name).alias("entity"), F.col(e.name).alias("violations"))
        for e in entities
    ] + [
        F.struct(F.lit(None).cast("string").alias("entity"), F.col("_total").alias("violations"))
    ]
    return per.select(F.inline(F.array(*rows)))


def verdict(log: DataFrame) -> DataFrame:
    """GO exactly when the log holds no ERROR."""
    agg = log.agg(
        F.count_if(F.col("severity") == "ERROR").alias("errors"),
        F.count_if(F.col("severity") == "WARN").alias("warnings"),
    )
    return agg.select(
        "errors",
        "warnings",
        F.when(F.col("errors") == 0, F.lit("GO")).otherwise(F.lit("NO-GO")).alias("verdict"),
    )

