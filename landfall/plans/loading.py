"""Loading jobs: conformed tables and what deduplication and key checks set aside."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from landfall.functions import clean_text
from landfall.operators import rules as rl
from landfall.operators.keys import range_bucket
from landfall.operators.conform import (
    FIRST_FILE,
    FIRST_ROW,
    Conformed,
    assign_surrogate_keys,
    cleanse_fields,
    conform,
    current_rows,
    dropped_duplicates,
    latest_per_key,
    split_rejects,
)
from landfall.sources.extracts import (
    distinct_records,
    file_date,
    read_extract,
    records_until,
    seconds_after_midnight,
)
from landfall.sources.store import LayerStore, workspace
from landfall.specs import EXTRACTED_AT, RECORD_NO, SOURCE_FILE, Entity

from landfall.plans import sql_common as q


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def conformed(spark: SparkSession, base_dir: str, entity: Entity) -> Conformed:
    """The conformed table of an entity built from its raw extract (not written)."""
    return conform(read_extract(spark, base_dir, entity), entity, now_utc())


def load_entity(
    spark: SparkSession, base_dir: str, entity: Entity, out_dir: str | None = None, until: _dt.date | None = None
) -> DataFrame:
    """Build, write (replacing) and read back one conformed table.

    ``until`` leaves out files dated later than that day.

    Also writes the entity's key rejects as exceptions and its
    ``target_rows`` / ``skipped_rows`` run-log lines.
    """
    store = LayerStore(spark, out_dir or workspace(spark, f"load_{entity.target_table}"))
    run_ts = now_utc()
    records = read_extract(spark, base_dir, entity)
    c = conform(records_until(records, until) if until else records, entity, run_ts)
    target = store.write(entity.target_table, c.rows)
    rejects = store.write(f"rejects_{entity.name}", rl.key_rejections(c.rejects, entity))
    run_id = f"LOAD-{run_ts:%Y%m%d-%H%M%S}"
    counts = target.agg(F.count(F.lit(1)).alias("t")).crossJoin(
        rejects.agg(F.count(F.lit(1)).alias("s"))
    )
    log = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("target_rows").alias("metric"), F.col("t").cast("double").alias("value")),
                F.struct(F.lit("skipped_rows").alias("metric"), F.col("s").cast("double").alias("value")),
            )
        )
    ).select(
        F.lit(run_id).alias("run_id"),
        F.lit("transform").alias("step"),
        F.lit(entity.name).alias("entity"),
        "metric",
        "value",
        F.lit(run_ts).cast("timestamp").alias("logged_at"),
    )
    store.write("run_log", log)
    return target.select(*entity.target_columns)


def load_dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_entity(spark, base_dir, CUSTOMERS)


def load_dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_entity(spark, base_dir, PRODUCTS)


def load_fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_entity(spark, base_dir, ORDERS)


def dedupe_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last customer record per trimmed id, whole and uncleansed."""
    loadable, _ = split_rejects(read_extract(spark, base_dir, CUSTOMERS), CUSTOMERS)
    latest = latest_per_key(loadable, CUSTOMERS)
    return latest.select(
        F.col("_key").alias("customer_id"),
        F.col("_last.source_file").alias("source_file"),
        F.col("_last.record_no").alias("record_no"),
        F.col("_last.customer_id").alias("raw_customer_id"),
        *[F.col(f"_last.{c}").alias(c) for c in CUSTOMERS.source_columns[1:]],
    )


def assign_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense order keys 1..n by each loadable order id's first appearance."""
    loadable, _ = split_rejects(read_extract(spark, base_dir, ORDERS), ORDERS)
    first = loadable.groupBy(clean_text("order_id").alias("order_id")).agg(
        F.min(F.struct(SOURCE_FILE, RECORD_NO)).alias("_f")
    )
    flat = first.select(
        "order_id",
        F.col("_f.source_file").alias(FIRST_FILE),
        F.col("_f.record_no").alias(FIRST_ROW),
    )
    return assign_surrogate_keys(flat, "order_key").select("order_id", "order_key")


def _trimmed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(entity, natural_key, source_file, record_no) for every record of all extracts."""
    parts = []
    for e in ENTITIES:
        recs = distinct_records(read_extract(spark, base_dir, e))
        parts.append(
            recs.select(
                F.lit(e.name).alias("entity"),
                clean_text(e.key).alias("natural_key"),
                SOURCE_FILE,
                RECORD_NO,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_key_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that would break NOT NULL or UNIQUE on the target, before loading."""
    counts = _trimmed_keys(spark, base_dir).groupBy("entity", "natural_key").agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.where(F.col("natural_key").isNull() | (F.col("records") > 1))


def duplicate_records_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loadable records that lost to a later record of the same key."""
    parts = []
    for e in ENTITIES:
        d = dropped_duplicates(read_extract(spark, base_dir, e), e)
        parts.append(
            d.select(
                F.lit(e.name).alias("entity"),
                "natural_key",
                SOURCE_FILE,
                RECORD_NO,
                "winner_file",
                "winner_record_no",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rejected_records(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every key-rejected record, unchanged, as JSON, with the rule that rejected it.

    The quarantine table is written (replacing the previous run's) so that
    records can be fixed and resent.
    """
    parts = []
    for e in ENTITIES:
        _, rejects = split_rejects(read_extract(spark, base_dir, e), e)
        parts.append(
            rejects.select(
                F.lit(e.name).alias("entity"),
                SOURCE_FILE,
                RECORD_NO,
                F.lit(e.key_rule.rule_id).alias("rule_id"),
                F.to_json(
                    F.struct(*[F.col(c) for c in e.source_columns]),
                    {"ignoreNullFields": "false"},
                ).alias("raw_record"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    store = LayerStore(spark, out_dir or workspace(spark, "quarantine"))
    return store.write("quarantine", out)


def key_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that differ only in letter case and so load as separate rows."""
    keys = _trimmed_keys(spark, base_dir).where(F.col("natural_key").isNotNull())
    per_key = keys.groupBy("entity", "natural_key").agg(F.count(F.lit(1)).alias("_n"))
    folded = per_key.groupBy("entity", F.lower("natural_key").alias("folded_key")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("records")
    )
    return folded.where(F.col("variants") >= 2).select(
        "entity", "folded_key", "variants", F.col("records").cast("long")
    )


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of each customer across extract files as numbered versions."""
    return version_history(read_extract(spark, base_dir, CUSTOMERS), CUSTOMERS)


def version_history(records: DataFrame, e: Entity) -> DataFrame:
    """Every change of each key across extract files as numbered versions.

    A record opens a version when it is the key's first or when any
    cleansed attribute differs from the previous record's (NULL equals
    NULL).  The walk never puts all records of one key in one task:
    records are grouped by (key, file, block of 2**20 record numbers);
    each record is compared with its predecessor inside its block, and the
    first record of a block with the last record of the key's previous
    block, found on a one-row-per-block summary.  Versions are numbered the
    same way: counts per block, running sums per key on the summary,
    then row numbers within each block.
    """
    key = e.key
    loadable, _ = split_rejects(records, e)
    recs = distinct_records(loadable).select(SOURCE_FILE, RECORD_NO, *e.source_columns)
    cleansed = cleanse_fields(
        recs.withColumnRenamed(SOURCE_FILE, "_sf").withColumnRenamed(RECORD_NO, "_rn"), e
    )
    attrs = [f.name for f in e.fields if f.name != key]
    block = [key, "_sf", "_rb"]
    x = cleansed.select(
        key, "_sf", "_rn", range_bucket("_rn").alias("_rb"),
        F.struct(*[F.col(a) for a in attrs]).alias("_cur"),
    )
    in_block = Window.partitionBy(*block).orderBy("_rn")
    x = x.withColumn("_lag", F.lag("_cur").over(in_block))
    blocks = x.groupBy(*block).agg(F.max_by("_cur", "_rn").alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_sf", "_rb")
    bounds = blocks.select(*block, F.lag("_last").over(per_key).alias("_prev_block"))
    walked = x.join(bounds, block)
    prev = F.coalesce(F.col("_lag"), F.col("_prev_block"))
    diff = F.array_compact(
        F.array(*[F.when(~F.col("_cur")[a].eqNullSafe(prev[a]), F.lit(a)) for a in attrs])
    )
    opens = walked.select(
        *block,
        "_rn",
        F.when(prev.isNull(), F.array().cast("array<string>")).otherwise(diff).alias(
            "changed_columns"
        ),
        prev.isNull().alias("_first"),
    ).where(F.col("_first") | (F.size("changed_columns") > 0))
    counts = opens.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *block,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
    )
    numbered = opens.join(offsets, block).withColumn(
        "version",
        (F.col("_off") + F.row_number().over(Window.partitionBy(*block).orderBy("_rn"))).cast("int"),
    )
    return numbered.select(
        key,
        "version",
        F.col("_sf").alias("source_file"),
        F.col("_rn").alias("record_no"),
        "changed_columns",
        (F.col("version") == F.col("_total")).alias("is_current"),
    )


def late_extract_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files landed more than a day after the extract date in their name."""
    parts = []
    for e in ENTITIES:
        raw = read_extract(spark, base_dir, e)
        per_file = raw.groupBy(SOURCE_FILE).agg(
            F.max(EXTRACTED_AT).alias("extracted_at"),
            F.count_distinct(RECORD_NO).alias("records"),
        )
        parts.append(per_file.select(F.lit(e.name).alias("entity"), "*"))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    d = file_date()
    delay_s = seconds_after_midnight(F.col("extracted_at"), d)
    out = files.select(
        "entity",
        SOURCE_FILE,
        d.alias("extract_date"),
        "extracted_at",
        F.floor(delay_s / F.lit(3600)).cast("long").alias("delay_hours"),
        F.col("records").cast("long"),
        delay_s.alias("_delay_s"),
    )
    return out.where(F.col("extract_date").isNotNull() & (F.col("_delay_s") > 86400)).drop(
        "_delay_s"
    )


def late_arriving_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded orders first seen more than 7 days after their order date."""
    c = conformed(spark, base_dir, ORDERS)
    rows = c.rows.where(F.col("order_date").isNotNull())
    ext = file_date(F.col(FIRST_FILE))
    lag = F.datediff(ext, F.col("order_date"))
    return rows.select(
        "order_id",
        "order_date",
        ext.alias("extract_date"),
        F.col(FIRST_FILE).alias("first_file"),
        lag.cast("int").alias("lag_days"),
    ).where(F.col("lag_days") > 7)


def rehearsal_delta_counts(
    spark: SparkSession,
    base_dir: str,
    cut1: str = "2024-06-30",
    cut2: str = "2024-12-31",
) -> DataFrame:
    """Keys gained, changed, kept and lost between two rehearsal cut dates.

    Each rehearsal conforms only the files dated on or before its cut; the
    two conformed tables are compared key by key with a full outer join on
    the (unique) natural key.  Surrogate keys have no part in that, so the
    rows are neither numbered nor stored.
    """
    c1, c2 = _dt.date.fromisoformat(cut1), _dt.date.fromisoformat(cut2)
    parts = []
    for e in ENTITIES:
        raw = read_extract(spark, base_dir, e)
        cols = [f.name for f in e.fields]
        r1 = current_rows(records_until(raw, c1), e).select(*cols)
        r2 = current_rows(records_until(raw, c2), e).select(*cols)
        a = r1.select(F.col(e.key).alias("_k"), F.struct(*cols).alias("_a"))
        b = r2.select(F.col(e.key).alias("_k"), F.struct(*cols).alias("_b"))
        j = a.join(b, "_k", "full_outer")
        parts.append(
            j.agg(
                F.count_if(F.col("_a").isNull()).alias("inserted"),
                F.count_if(
                    F.col("_a").isNotNull() & F.col("_b").isNotNull()
                    & ~F.col("_a").eqNullSafe(F.col("_b"))
                ).alias("updated"),
                F.count_if(F.col("_a").eqNullSafe(F.col("_b"))).alias("unchanged"),
                F.count_if(F.col("_b").isNull()).alias("removed"),
            ).select(F.lit(e.name).alias("entity"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_KEYS_SQL_PARTS = " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, {q.clean(e.key)} AS natural_key FROM "
    f"(SELECT DISTINCT source_file, record_no, {e.key} FROM {e.raw_table})"
    for e in ENTITIES
)

CHECK_KEY_CONSTRAINTS_SQL = f"""
SELECT entity, natural_key, count(*) AS records FROM ({_KEYS_SQL_PARTS})
GROUP BY entity, natural_key HAVING natural_key IS NULL OR count(*) > 1
"""

KEY_CASE_COLLISIONS_SQL = f"""
SELECT entity, lower(natural_key) AS folded_key, count(DISTINCT natural_key) AS variants,
  count(*) AS records
FROM ({_KEYS_SQL_PARTS}) WHERE natural_key IS NOT NULL
GROUP BY entity, lower(natural_key) HAVING count(DISTINCT natural_key) >= 2
"""

DEDUPE_KEEP_LAST_SQL = q.with_ctes(
    "SELECT _key AS customer_id, source_file, record_no, customer_id AS raw_customer_id, "
    + ", ".join(CUSTOMERS.source_columns[1:])
    + " FROM c_win"
)

ASSIGN_SURROGATE_KEYS_SQL = q.with_ctes("SELECT order_id, order_key FROM fact_orders")

LOAD_DIM_CUSTOMERS_SQL = q.with_ctes(
    "SELECT customer_key, customer_id, first_name, last_name, email, phone, country, "
    "signup_date, segment, credit_limit FROM dim_customers"
)
LOAD_DIM_PRODUCTS_SQL = q.with_ctes(
    "SELECT product_key, product_id, product_name, category, unit_price, currency, active, "
    "launch_date FROM dim_products"
)
LOAD_FACT_ORDERS_SQL = q.with_ctes(
    "SELECT order_key, order_id, customer_id, product_id, order_date, quantity, unit_price, "
    "discount_pct, gross_amount, net_amount, status FROM fact_orders"
)

DUPLICATE_RECORDS_DROPPED_SQL = q.with_ctes(
    " UNION ALL ".join(
        f"SELECT '{e.name}' AS entity, p._key AS natural_key, p.source_file, p.record_no, "
        f"w.source_file AS winner_file, w.record_no AS winner_record_no "
        f"FROM {n}_pos p JOIN {n}_win w USING (_key) WHERE p._rn > 1"
        for e, n in zip(ENTITIES, "cpo")
    )
)

LATE_ARRIVING_ORDERS_SQL = q.with_ctes(
    """SELECT f.order_id, f.order_date,
  strptime(regexp_extract(w._ff, '([0-9]{8})', 1), '%Y%m%d')::DATE AS extract_date,
  w._ff AS first_file,
  CAST(date_diff('day', f.order_date,
    strptime(regexp_extract(w._ff, '([0-9]{8})', 1), '%Y%m%d')::DATE) AS INTEGER)
    AS lag_days
FROM fact_orders f JOIN o_win w ON w._key = f.order_id
WHERE f.order_date IS NOT NULL
  AND date_diff('day', f.order_date,
    strptime(regexp_extract(w._ff, '([0-9]{8})', 1), '%Y%m%d')::DATE) > 7"""
)


def _cut(table: str, cut: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE try_strptime(regexp_extract(source_file, "
        f"'([0-9]{{8}})', 1), '%Y%m%d')::DATE <= DATE '{cut}')"
    )


def _delta_select(entity: str, t1: str, t2: str, key: str, cols: list[str]) -> str:
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in cols)
    return f"""SELECT '{entity}' AS entity,
  count(*) FILTER (WHERE a.{key} IS NULL) AS inserted,
  count(*) FILTER (WHERE a.{key} IS NOT NULL AND b.{key} IS NOT NULL AND ({differs})) AS updated,
  count(*) FILTER (WHERE a.{key} IS NOT NULL AND b.{key} IS NOT NULL AND NOT ({differs})) AS unchanged,
  count(*) FILTER (WHERE b.{key} IS NULL) AS removed
FROM {t1} a FULL OUTER JOIN {t2} b ON a.{key} = b.{key}"""


REHEARSAL_DELTA_COUNTS_SQL = "WITH " + ",".join(
    [
        q.customers_cte("c1", _cut("raw_customers", "2024-06-30"), "r1_customers"),
        q.customers_cte("c2", _cut("raw_customers", "2024-12-31"), "r2_customers"),
        q.products_cte("p1", _cut("raw_products", "2024-06-30"), "r1_products"),
        q.products_cte("p2", _cut("raw_products", "2024-12-31"), "r2_products"),
        q.orders_cte("o1", _cut("raw_orders", "2024-06-30"), "r1_orders"),
        q.orders_cte("o2", _cut("raw_orders", "2024-12-31"), "r2_orders"),
    ]
) + "\n" + " UNION ALL ".join(
    _delta_select(e.name, f"r1_{e.name}", f"r2_{e.name}", e.key, [f.name for f in e.fields])
    for e in ENTITIES
)
