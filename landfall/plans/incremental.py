"""Incremental jobs: merge newly landed files into the stored conformed tables.

Files are applied in landing order (``extracted_at``, then ``source_file``),
cut into batches of whole files.  Each batch is merged into a
:class:`~landfall.operators.incremental.CurrentTable`, its key rejects are
written to the exception log partition of the batch, and its files are
recorded as merged.  A batch whose files are all recorded is skipped, and
re-merging a batch changes nothing, so the job can be rerun at any point.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ORDERS, PRODUCTS
from landfall.operators import rules as rl
from landfall.operators.conform import conform
from landfall.operators.incremental import CurrentTable, append_partition, conformed_candidates
from landfall.sources.extracts import read_extract
from landfall.sources.store import LayerStore, materialize, workspace
from landfall.specs import EXTRACTED_AT, SOURCE_FILE, Entity

from landfall.plans import sql_common as q

DEFAULT_BATCHES = 8

# The log of merged files.
MERGED_FILES = f"{SOURCE_FILE} string, merged_at timestamp, batch int"


def landing_batches(raw: DataFrame, batches: int) -> DataFrame:
    """(source_file, batch): files cut into ``batches`` runs of landing order.

    The file table has one row per file, so ordering it in one task is cheap.
    """
    files = raw.groupBy(SOURCE_FILE).agg(F.max(EXTRACTED_AT).alias("_landed"))
    order = Window.orderBy("_landed", SOURCE_FILE)
    ranked = files.select(
        SOURCE_FILE,
        "_landed",
        (F.row_number().over(order) - 1).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    return ranked.select(
        SOURCE_FILE,
        "_landed",
        F.floor(F.col("_r") * F.lit(batches) / F.col("_n")).cast("int").alias("batch"),
    )


def merge_incrementally(
    spark: SparkSession,
    base_dir: str,
    entity: Entity,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply the entity's files batch by batch; return the table after the last."""
    store = LayerStore(
        spark, out_dir or workspace(spark, f"incremental_{entity.target_table}", base_dir)
    )
    table = CurrentTable(spark, store, entity)
    raw = read_extract(spark, base_dir, entity)
    merged_log = store.path("merged_files")
    waiting, first = raw, 0
    if store.exists("merged_files"):
        done = spark.read.schema(MERGED_FILES).parquet(merged_log)
        first = (done.agg(F.max("batch")).first()[0] or 0) + 1
        waiting = raw.join(done.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti")
    # Only files that no earlier run has merged are planned.
    plan = materialize(landing_batches(waiting, batches))
    planned = [r[0] for r in plan.select("batch").distinct().orderBy("batch").collect()]
    # The records are dealt to their batches once, so that a batch doesn't read those of all others.
    batch_of = F.broadcast(plan.select(SOURCE_FILE, "batch"))
    dealt = materialize(waiting.join(batch_of, SOURCE_FILE), "batch") if planned else None
    for b in [first + x for x in planned]:
        files = plan.where(F.col("batch") == b - first).select(SOURCE_FILE)
        records = dealt.where(F.col("batch") == b - first).drop("batch")
        candidates, rejects = conformed_candidates(records, entity)
        now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        table.merge(candidates, now)
        append_partition(
            rl.key_rejections(rejects, entity).withColumn("batch", F.lit(b)),
            store.path("exceptions"),
            "batch",
        )
        append_partition(
            files.select(SOURCE_FILE, F.lit(now).cast("timestamp").alias("merged_at"))
            .withColumn("batch", F.lit(b)),
            merged_log,
            "batch",
        )
    if not table.exists():
        # Nothing has ever landed: the table is empty, with its usual columns.
        return conform(raw.limit(0), entity, _dt.datetime.now(_dt.timezone.utc)).rows.select(*entity.target_columns)
    return table.target()


def upsert_dim_customers_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_incrementally(spark, base_dir, CUSTOMERS)


def upsert_dim_products_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_incrementally(spark, base_dir, PRODUCTS)


def merge_fact_orders_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_incrementally(spark, base_dir, ORDERS)


# Reference SQL: every column but the surrogate key equals the full load.
UPSERT_DIM_CUSTOMERS_SQL = q.with_ctes(
    "SELECT customer_id, first_name, last_name, email, phone, country, signup_date, segment, "
    "credit_limit FROM dim_customers"
)
UPSERT_DIM_PRODUCTS_SQL = q.with_ctes(
    "SELECT product_id, product_name, category, unit_price, currency, active, launch_date "
    "FROM dim_products"
)
MERGE_FACT_ORDERS_SQL = q.with_ctes(
    "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, "
    "gross_amount, net_amount, status FROM fact_orders"
)
