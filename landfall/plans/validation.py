"""Validation jobs: single rules, the order rule pass and exception summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, entity
from landfall.operators import rules as rl
from landfall.operators.conform import conform, split_rejects
from landfall.plans.loading import now_utc
from landfall.plans.migration import exception_log_of_run
from landfall.sources.extracts import read_extract
from landfall.functions.text import WHITESPACE
from landfall.specs import Entity

from landfall.plans import sql_common as q

DEFAULT_AS_OF = "2026-06-20"


def _dims(spark: SparkSession, base_dir: str, names: set[str]) -> dict[str, DataFrame]:
    return {
        n: conform(read_extract(spark, base_dir, entity(n)), entity(n), now_utc()).rows
        for n in names
    }


def entity_violations(
    spark: SparkSession,
    base_dir: str,
    ent: Entity,
    rule_ids: list[str] | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Exceptions of the chosen rules on a freshly conformed entity."""
    rows = conform(read_extract(spark, base_dir, ent), ent, now_utc()).rows
    wanted = [r for r in ent.rules if rule_ids is None or r.rule_id in rule_ids]
    fk_cols = {r.value for r in wanted if r.rule_id.startswith(("O-FK",))}
    fks = [fk for fk in ent.foreign_keys if fk.column in fk_cols]
    if fks:
        dims = _dims(spark, base_dir, {fk.entity for fk in fks})
        for fk in fks:
            rows = rl.mark_known(
                rows, fk.column, dims[fk.entity], fk.ref_column, rl.known_flag(fk.column),
                salt_col=ent.key,
            )
    return rl.violations(rows, ent, rl.rule_scope(as_of), [r.rule_id for r in wanted])


def rule_violations(
    spark: SparkSession, base_dir: str, rule_id: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Rows breaking one rule, in the exception columns (no ids)."""
    for e in ENTITIES:
        if e.key_rule.rule_id == rule_id:
            _, rejects = conform_rejects(spark, base_dir, e)
            return rl.key_rejections(rejects, e).select(*rl.EXCEPTION_COLUMNS)
        if any(r.rule_id == rule_id for r in e.rules):
            v = entity_violations(spark, base_dir, e, [rule_id], as_of)
            return v.select(*rl.EXCEPTION_COLUMNS)
    raise KeyError(rule_id)


def conform_rejects(spark: SparkSession, base_dir: str, e: Entity) -> tuple[DataFrame, DataFrame]:
    return split_rejects(read_extract(spark, base_dir, e), e)


def validate_orders_table(
    spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """All eight order rules in one pass, with each rule's position."""
    v = entity_violations(spark, base_dir, ORDERS, None, as_of)
    return v.select(*rl.EXCEPTION_COLUMNS, "rule_seq")


def validate_and_log_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return exception_log_of_run(spark, base_dir)


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return exception_log_of_run(spark, base_dir)


def exceptions_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.severity_counts(_log(spark, base_dir))


def exceptions_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.rule_counts(_log(spark, base_dir))


def exceptions_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.entity_counts(_log(spark, base_dir), ENTITIES)


def cutover_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.verdict(_log(spark, base_dir))


def exceptions_by_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exceptions per (file, rule), each attributed to the record behind it."""
    from landfall.plans.migration import Migration
    from landfall.sources.store import workspace

    m = Migration(spark, base_dir, workspace(spark, "exceptions_by_source_file"))
    log = m.validate()
    return log.groupBy(F.col("_src_file").alias("source_file"), "rule_id").agg(
        F.first("entity").alias("entity"),
        F.first("severity").alias("severity"),
        F.count(F.lit(1)).alias("exceptions"),
    )


def rule_customer_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records rejected for a blank customer id."""
    return rule_violations(spark, base_dir, "C-PK-01")

def rule_customer_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a missing or malformed e-mail."""
    return rule_violations(spark, base_dir, "C-EMAIL-01")

def rule_customer_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose segment is not in the code set."""
    return rule_violations(spark, base_dir, "C-SEG-01")

def rule_credit_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose credit limit is missing or not numeric."""
    return rule_violations(spark, base_dir, "C-CREDIT-01")

def rule_credit_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a negative credit limit."""
    return rule_violations(spark, base_dir, "C-CREDIT-02")

def rule_signup_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a missing or unparseable signup date."""
    return rule_violations(spark, base_dir, "C-DATE-01")

def rule_signup_future(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose signup date lies after the as-of date."""
    return rule_violations(spark, base_dir, "C-DATE-02")

def rule_product_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product records rejected for a blank product id."""
    return rule_violations(spark, base_dir, "P-PK-01")

def rule_product_price_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products without a unit price."""
    return rule_violations(spark, base_dir, "P-PRICE-01")

def rule_product_price_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with a negative unit price."""
    return rule_violations(spark, base_dir, "P-PRICE-02")

def rule_product_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose currency is not USD, EUR or GBP."""
    return rule_violations(spark, base_dir, "P-CCY-01")

def rule_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records rejected for a blank order, customer or product id."""
    return rule_violations(spark, base_dir, "O-PK-01")

def rule_order_customer_fk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose customer is not in the customer dimension."""
    return rule_violations(spark, base_dir, "O-FK-01")

def rule_order_product_fk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose product is not in the product dimension."""
    return rule_violations(spark, base_dir, "O-FK-02")

def rule_quantity_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a missing or non-positive quantity."""
    return rule_violations(spark, base_dir, "O-QTY-01")

def rule_quantity_outlier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a quantity above the sane threshold."""
    return rule_violations(spark, base_dir, "O-QTY-02")

def rule_order_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a missing or non-positive unit price."""
    return rule_violations(spark, base_dir, "O-PRICE-01")

def rule_discount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose discount lies outside 0 to 100 percent."""
    return rule_violations(spark, base_dir, "O-DISC-01")

def rule_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status is not one of the five codes."""
    return rule_violations(spark, base_dir, "O-STATUS-01")

def rule_order_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a missing or unparseable order date."""
    return rule_violations(spark, base_dir, "O-DATE-01")


def exceptions_by_extract_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect trend: exceptions per extract date (from the file name) and severity.

    Each exception is dated by the file of the record behind it, so data
    owners can see whether a feed's quality improves from one extract to
    the next.
    """
    from landfall.plans.migration import Migration
    from landfall.sources.extracts import file_date
    from landfall.sources.store import workspace

    m = Migration(spark, base_dir, workspace(spark, "exceptions_by_extract_date"))
    log = m.validate()
    return log.groupBy(
        file_date(F.col("_src_file")).alias("extract_date"), "entity", "severity"
    ).agg(F.count(F.lit(1)).alias("exceptions"))


# -- reference SQL ---------------------------------------------------------


def _txt_double(x: str) -> str:
    """Plain-notation text of a double, as the exception log writes it."""
    return (
        f"coalesce(CASE WHEN {x} = trunc({x}) AND abs({x}) < 1e15 "
        f"THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({x} AS VARCHAR) END, 'None')"
    )


def _txt(x: str, kind: str) -> str:
    if kind == "double":
        return _txt_double(x)
    if kind == "date":
        return f"coalesce(strftime({x}, '%Y-%m-%d'), 'None')"
    return f"coalesce(CAST({x} AS VARCHAR), 'None')"


# The e-mail shape with the whitespace set spelled out (RE2's \\s is ASCII only).
_NOT_AT_OR_SPACE = "[^@" + WHITESPACE + "]+"
_EMAIL_RE2 = f"{_NOT_AT_OR_SPACE}@{_NOT_AT_OR_SPACE}\\.{_NOT_AT_OR_SPACE}"

# (rule, table, natural key, predicate, value expression, value kind, seq)
_ROW_RULES = [
    ("C-EMAIL-01", "dim_customers", "customer_id",
     f"email IS NULL OR NOT regexp_full_match(email, '{_EMAIL_RE2}')",
     "email", "str", 1),
    ("C-SEG-01", "dim_customers", "customer_id",
     "segment IS NULL OR segment NOT IN ('Enterprise','SMB','Consumer')", "segment", "str", 2),
    ("C-CREDIT-01", "dim_customers", "customer_id", "credit_limit IS NULL", "credit_limit",
     "double", 3),
    ("C-CREDIT-02", "dim_customers", "customer_id", "credit_limit < 0", "credit_limit",
     "double", 4),
    ("C-DATE-01", "dim_customers", "customer_id", "signup_date IS NULL", "signup_date", "date", 5),
    ("C-DATE-02", "dim_customers", "customer_id", "signup_date > DATE '2026-06-20'",
     "signup_date", "date", 6),
    ("P-PRICE-01", "dim_products", "product_id", "unit_price IS NULL", "unit_price", "double", 1),
    ("P-PRICE-02", "dim_products", "product_id", "unit_price < 0", "unit_price", "double", 2),
    ("P-CCY-01", "dim_products", "product_id",
     "currency IS NULL OR currency NOT IN ('USD','EUR','GBP')", "currency", "str", 3),
    ("O-FK-01", "fact_orders", "order_id",
     "customer_id NOT IN (SELECT customer_id FROM dim_customers)", "customer_id", "str", 1),
    ("O-FK-02", "fact_orders", "order_id",
     "product_id NOT IN (SELECT product_id FROM dim_products)", "product_id", "str", 2),
    ("O-QTY-01", "fact_orders", "order_id", "quantity IS NULL OR quantity <= 0", "quantity",
     "int", 3),
    ("O-QTY-02", "fact_orders", "order_id", "quantity > 10000", "quantity", "int", 4),
    ("O-PRICE-01", "fact_orders", "order_id", "unit_price IS NULL OR unit_price <= 0",
     "unit_price", "double", 5),
    ("O-DISC-01", "fact_orders", "order_id", "discount_pct < 0 OR discount_pct > 100",
     "discount_pct", "double", 6),
    ("O-STATUS-01", "fact_orders", "order_id",
     "status IS NULL OR status NOT IN ('COMPLETED','SHIPPED','CANCELLED','PENDING','RETURNED')",
     "status", "str", 7),
    ("O-DATE-01", "fact_orders", "order_id", "order_date IS NULL", "order_date", "date", 8),
]


def _rule_select(rule_id: str, seq_col: bool = False) -> str:
    for rid, table, key, pred, val, kind, seq in _ROW_RULES:
        if rid == rule_id:
            ent = {"dim_customers": CUSTOMERS, "dim_products": PRODUCTS, "fact_orders": ORDERS}[
                table
            ]
            r = next(x for x in ent.rules if x.rule_id == rid)
            msg = r.message.replace("'", "''")
            extra = f", {seq} AS rule_seq" if seq_col else ""
            return (
                f"SELECT '{ent.name}' AS entity, {key} AS natural_key, "
                f"CAST(NULL AS BIGINT) AS source_row, '{rid}' AS rule_id, "
                f"'{r.severity}' AS severity, '{r.field}' AS field, "
                f"{_txt(val, kind)} AS bad_value, '{msg}' AS message{extra} "
                f"FROM {table} WHERE {pred}"
            )
    raise KeyError(rule_id)


def _key_rule_select(e: Entity) -> str:
    kr = e.key_rule
    if len(e.required) == 1:
        return (
            f"SELECT '{e.name}' AS entity, CAST(NULL AS VARCHAR) AS natural_key, "
            f"record_no AS source_row, '{kr.rule_id}' AS rule_id, '{kr.severity}' AS severity, "
            f"'{kr.field}' AS field, coalesce({e.key}, '') AS bad_value, "
            f"'{kr.message}' AS message "
            f"FROM (SELECT DISTINCT * FROM {e.raw_table}) WHERE {q.clean(e.key)} IS NULL"
        )
    parts = " || '/' || ".join(f"coalesce({q.clean(c)}, 'None')" for c in e.required)
    cond = " OR ".join(f"{q.clean(c)} IS NULL" for c in e.required)
    msg = kr.message.replace("'", "''")
    return (
        f"SELECT '{e.name}' AS entity, {q.clean(e.key)} AS natural_key, "
        f"record_no AS source_row, '{kr.rule_id}' AS rule_id, '{kr.severity}' AS severity, "
        f"'{kr.field}' AS field, {parts} AS bad_value, '{msg}' AS message "
        f"FROM (SELECT DISTINCT * FROM {e.raw_table}) WHERE {cond}"
    )


RULE_SQL = {rid: q.with_ctes(_rule_select(rid)) for rid, *_ in _ROW_RULES}
RULE_SQL.update({e.key_rule.rule_id: _key_rule_select(e) for e in ENTITIES})

VALIDATE_ORDERS_TABLE_SQL = q.with_ctes(
    " UNION ALL ".join(_rule_select(rid, True) for rid, t, *_ in _ROW_RULES if t == "fact_orders")
)

_ALL_EXCEPTIONS = " UNION ALL ".join(
    [_key_rule_select(e) for e in ENTITIES] + [_rule_select(rid) for rid, *_ in _ROW_RULES]
)

EXCEPTIONS_BY_SEVERITY_SQL = q.with_ctes(
    f"""SELECT s.severity, count(x.severity) AS exceptions
FROM (VALUES ('ERROR'), ('WARN')) s(severity) LEFT JOIN ({_ALL_EXCEPTIONS}) x
  ON x.severity = s.severity GROUP BY s.severity"""
)

EXCEPTIONS_BY_RULE_SQL = q.with_ctes(
    f"""SELECT rule_id, severity, entity, count(*) AS hits FROM ({_ALL_EXCEPTIONS})
GROUP BY rule_id, severity, entity"""
)

EXCEPTIONS_BY_ENTITY_SQL = q.with_ctes(
    f"""SELECT e.entity, count(x.entity) AS violations
FROM (VALUES ('customers'), ('products'), ('orders')) e(entity)
LEFT JOIN ({_ALL_EXCEPTIONS}) x
  ON x.entity = e.entity AND x.rule_id NOT IN ('C-PK-01','P-PK-01','O-PK-01')
GROUP BY e.entity
UNION ALL SELECT NULL, count(*) FROM ({_ALL_EXCEPTIONS})"""
)

CUTOVER_VERDICT_SQL = q.with_ctes(
    f"""SELECT count(*) FILTER (WHERE severity = 'ERROR') AS errors,
  count(*) FILTER (WHERE severity = 'WARN') AS warnings,
  CASE WHEN count(*) FILTER (WHERE severity = 'ERROR') = 0 THEN 'GO' ELSE 'NO-GO' END AS verdict
FROM ({_ALL_EXCEPTIONS})"""
)


def order_stream_exceptions_sql(rule_ids: list[str]) -> str:
    """Key rejects of orders plus the given order rules, as one query."""
    parts = [_key_rule_select(ORDERS)] + [_rule_select(r) for r in rule_ids]
    return q.with_ctes(" UNION ALL ".join(parts))


_SURROGATE = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_orders": "order_key"}
_ORDINAL = {e.name: e.ordinal for e in ENTITIES}


def _ordered_rule_select(rule_id: str) -> str:
    """A rule's exceptions with the columns that order the log."""
    for rid, table, *_rest, seq in _ROW_RULES:
        if rid == rule_id:
            body = _rule_select(rule_id)
            ent = {"dim_customers": "customers", "dim_products": "products", "fact_orders": "orders"}[table]
            return body.replace(
                " FROM ",
                f", 1 AS _ph, {_ORDINAL[ent]} AS _en, '' AS _o1, {_SURROGATE[table]} AS _o2, "
                f"{seq} AS _o3, _win_file AS _src_file FROM ",
                1,
            )
    raise KeyError(rule_id)


def _ordered_key_rule_select(e: Entity) -> str:
    return _key_rule_select(e).replace(
        " FROM (SELECT DISTINCT",
        f", 0 AS _ph, {e.ordinal} AS _en, source_file AS _o1, record_no AS _o2, 0 AS _o3, "
        f"source_file AS _src_file FROM (SELECT DISTINCT",
        1,
    )


_ORDERED_EXCEPTIONS = " UNION ALL ".join(
    [_ordered_key_rule_select(e) for e in ENTITIES]
    + [_ordered_rule_select(rid) for rid, *_ in _ROW_RULES]
)

EXCEPTION_LOG_SQL = q.with_ctes(
    f"""SELECT row_number() OVER (ORDER BY _ph, _en, _o1, _o2, _o3) AS exception_id,
  entity, natural_key, source_row, rule_id, severity, field, bad_value, message
FROM ({_ORDERED_EXCEPTIONS})"""
)

EXCEPTIONS_BY_SOURCE_FILE_SQL = q.with_ctes(
    f"""SELECT _src_file AS source_file, rule_id, any_value(entity) AS entity,
  any_value(severity) AS severity, count(*) AS exceptions
FROM ({_ORDERED_EXCEPTIONS}) GROUP BY _src_file, rule_id"""
)

EXPORT_EXCEPTION_REPORT_SQL = q.with_ctes(
    f"""SELECT entity, natural_key, source_row, rule_id, severity, field, bad_value, message
FROM ({_ORDERED_EXCEPTIONS})"""
)

_COUNTS = """
  SELECT 'customers' AS entity, (SELECT count(*) FROM c_rec) AS staged,
    (SELECT count(*) FROM dim_customers) AS target,
    (SELECT count(*) FROM c_rec WHERE {c} IS NULL) AS skipped
  UNION ALL SELECT 'products', (SELECT count(*) FROM p_rec), (SELECT count(*) FROM dim_products),
    (SELECT count(*) FROM p_rec WHERE {p} IS NULL)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM o_rec), (SELECT count(*) FROM fact_orders),
    (SELECT count(*) FROM o_rec WHERE NOT ({o}))"""

_COUNTS_SQL = _COUNTS.format(
    c=q.clean("customer_id"),
    p=q.clean("product_id"),
    o=f"{q.clean('order_id')} IS NOT NULL AND {q.clean('customer_id')} IS NOT NULL "
    f"AND {q.clean('product_id')} IS NOT NULL",
)

RUN_AUDIT_LOG_SQL = q.with_more_ctes(
    f"""n AS ({_COUNTS_SQL}),
x AS ({_ALL_EXCEPTIONS}),
v AS (SELECT entity, count(*) AS k FROM x
      WHERE rule_id NOT IN ('C-PK-01','P-PK-01','O-PK-01') GROUP BY entity)""",
    """SELECT 'profile' AS step, n.entity, 'source_rows' AS metric, CAST(staged AS DOUBLE) AS value FROM n
UNION ALL SELECT 'load_staging', n.entity, 'rows_loaded', CAST(staged AS DOUBLE) FROM n
UNION ALL SELECT 'transform', n.entity, 'target_rows', CAST(target AS DOUBLE) FROM n
UNION ALL SELECT 'transform', n.entity, 'skipped_rows', CAST(skipped AS DOUBLE) FROM n
UNION ALL SELECT 'validate', n.entity, 'exceptions', CAST(coalesce(v.k, 0) AS DOUBLE)
  FROM n LEFT JOIN v USING (entity)""",
)

MIGRATION_CUTOVER_RUN_SQL = q.with_more_ctes(
    f"""n AS ({_COUNTS_SQL}),
x AS ({_ALL_EXCEPTIONS})""",
    """SELECT 'verdict' AS section, 'cutover' AS item, 'verdict' AS metric,
  CASE WHEN count(*) FILTER (WHERE severity = 'ERROR') = 0 THEN 'GO' ELSE 'NO-GO' END AS value FROM x
UNION ALL SELECT 'severity', 'ERROR', 'count', CAST(count(*) FILTER (WHERE severity = 'ERROR') AS VARCHAR) FROM x
UNION ALL SELECT 'severity', 'WARN', 'count', CAST(count(*) FILTER (WHERE severity = 'WARN') AS VARCHAR) FROM x
UNION ALL SELECT 'row_counts', entity, 'staging_rows', CAST(staged AS VARCHAR) FROM n
UNION ALL SELECT 'row_counts', entity, 'target_rows', CAST(target AS VARCHAR) FROM n
UNION ALL SELECT 'row_counts', entity, 'delta', CAST(staged - target AS VARCHAR) FROM n
UNION ALL SELECT 'row_counts', entity, 'note',
  CASE WHEN staged = target THEN 'balanced' ELSE 'dedup + rejected records' END FROM n
UNION ALL SELECT 'control_total', 'orders', 'completed_net_revenue',
  CAST(coalesce(sum(CAST(net_amount AS DECIMAL(20,2))), 0)::DECIMAL(20,2) AS VARCHAR)
  FROM fact_orders WHERE status = 'COMPLETED'
UNION ALL SELECT 'orphans', 'orders', 'orphan_orders', CAST(count(*) AS VARCHAR)
  FROM fact_orders WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL SELECT 'rules', rule_id, 'hits', CAST(count(*) AS VARCHAR) FROM x GROUP BY rule_id""",
)

EXCEPTIONS_BY_EXTRACT_DATE_SQL = q.with_ctes(
    f"""SELECT try_strptime(regexp_extract(_src_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS extract_date,
  entity, severity, count(*) AS exceptions
FROM ({_ORDERED_EXCEPTIONS}) GROUP BY 1, 2, 3"""
)
