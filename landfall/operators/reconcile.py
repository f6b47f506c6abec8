"""Reconciliation of source and target, and the cutover summary.

Every figure here is an aggregate over a loaded table, so each step is a
partially aggregated count or sum; joins only ever pair one-row results or
unique keys.  Money is summed as ``decimal(20,2)`` so that totals do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.keys import keys_missing_from, mark_known
from landfall.specs import RECORD_NO, SOURCE_FILE

MONEY = "decimal(20,2)"


def money_sum(c: str, dtype: str = MONEY) -> Column:
    """Exact total of an amount; 0 without amounts, NULL if it doesn't fit ``dtype``.

    Amounts are added in the widest decimal, so one absurd value neither
    stops the job nor goes missing from the total.
    """
    wide = F.col(c).try_cast("decimal(38,2)")
    lost = F.count_if(F.col(c).isNotNull() & wide.isNull()) > 0
    total = F.when(F.count(c) == 0, F.lit(0).cast("decimal(38,2)")).otherwise(F.try_sum(wide))
    return F.when(~lost, total).try_cast(dtype)


def money_part(c: str) -> Column:
    """The total of a part of the amounts, for :func:`money_of_parts`: ``total`` is null if it is too large."""
    wide = "decimal(38,2)"
    return F.struct(money_sum(c, wide).alias("total"), (F.count(c) > 0).alias("any"))


def money_of_parts(c: str, dtype: str = MONEY) -> Column:
    """The total of all parts, exactly as if their amounts had been added at once.

    A part that is too large makes the whole too large; it doesn't go missing.
    """
    lost = F.count_if(F.col(c)["any"] & F.col(c)["total"].isNull()) > 0
    total = F.coalesce(F.try_sum(F.col(c)["total"]), F.when(F.count_if(F.col(c)["any"]) == 0, F.lit(0)))
    return F.when(~lost, total).try_cast(dtype)


def merged_money(c: str) -> Column:
    """Parts of a total added up to a larger part."""
    return F.struct(money_of_parts(c, "decimal(38,2)").alias("total"), F.coalesce(F.max(F.col(c)["any"]), F.lit(False)).alias("any"))


def totals_by_file(records: DataFrame) -> DataFrame:
    """What became of each file's order records, in records and in exact net amount.

    ``records`` has one row per record: ``source_file``, ``record_no``,
    ``net_amount``, its order's ``key`` and whether it is ``loadable``.  The
    last loadable record of a key is the loaded one; only one row per key is
    shuffled for it, and superseded ones are what is left of the file.
    """
    wide = "decimal(38,2)"
    rejected = records.withColumn("rejected_net", F.when(~F.col("loadable"), F.col("net_amount")))
    files = rejected.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("staged_records"),
        money_sum("net_amount", wide).alias("staged_net"),
        F.count_if(~F.col("loadable")).alias("rejected_records"),
        money_sum("rejected_net", wide).alias("rejected_net"),
    )
    last = records.where("loadable").groupBy("key").agg(
        F.max(F.struct(SOURCE_FILE, RECORD_NO, "net_amount")).alias("last")
    )
    loaded = last.select("last.*").groupBy(F.col(SOURCE_FILE).alias("_file")).agg(
        F.count(F.lit(1)).alias("loaded"), money_sum("net_amount", wide).alias("net")
    )
    joined = files.join(loaded, F.col(SOURCE_FILE).eqNullSafe(F.col("_file")), "left").select(
        files["*"],
        F.coalesce("loaded", F.lit(0)).alias("loaded_records"),
        F.when(F.col("loaded").isNull(), F.lit(0)).otherwise(F.col("net")).cast(wide).alias("loaded_net"),
    )
    rest = F.try_subtract(F.try_subtract("staged_net", "rejected_net"), F.col("loaded_net"))
    return joined.select(
        SOURCE_FILE, "staged_records", "staged_net", "rejected_records", "rejected_net",
        (F.col("staged_records") - F.col("rejected_records") - F.col("loaded_records")).alias("superseded_records"),
        rest.try_cast(wide).alias("superseded_net"),
        "loaded_records", "loaded_net",
    )


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_records(df: DataFrame, alias: str) -> DataFrame:
    """Distinct (source_file, record_no) records of a raw or staged table."""
    return df.select(SOURCE_FILE, RECORD_NO).distinct().agg(F.count(F.lit(1)).alias(alias))


def row_count_line(entity: str, staging: DataFrame, target: DataFrame) -> DataFrame:
    """One reconciliation line: staged records against target rows."""
    s = count_records(staging, "staging_rows")
    t = count_rows(target, "target_rows")
    delta = F.col("staging_rows") - F.col("target_rows")
    return s.join(t, how="cross").select(
        F.lit(entity).alias("entity"),
        "staging_rows",
        "target_rows",
        delta.alias("delta"),
        F.when(delta == 0, F.lit("balanced")).otherwise(F.lit("dedup + rejected records")).alias(
            "note"
        ),
    )


def control_total(fact: DataFrame) -> DataFrame:
    """Completed orders and their exact net revenue; 0.00 when none."""
    done = fact.where(F.col("status") == "COMPLETED")
    return done.agg(
        F.count(F.lit(1)).alias("completed_orders"),
        money_sum("net_amount").alias("completed_net_revenue"),
    )


def totals_by_status(fact: DataFrame) -> DataFrame:
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("gross_amount").alias("gross_total"),
        money_sum("net_amount").alias("net_total"),
    )


def orphan_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer is not in the customer dimension."""
    return keys_missing_from(
        fact.select("order_id", "customer_id"), "customer_id", customers, "customer_id"
    )


def orphan_count(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_orders(fact, customers).agg(F.count(F.lit(1)).alias("orphan_orders"))


def orphan_product_orders(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    missing = keys_missing_from(
        fact.select("order_id", "product_id", "customer_id"), "product_id", products, "product_id"
    )
    flagged = mark_known(missing, "customer_id", customers, "customer_id", "_cust_known")
    return flagged.select(
        "order_id", "product_id", (~F.col("_cust_known")).alias("also_customer_orphan")
    )


def completed_by_customer(fact: DataFrame) -> DataFrame:
    """Completed orders and net revenue (``net``, a part of the total) per fact customer id.

    The aggregation is partial before the shuffle, so an account holding a
    large share of the orders costs one row per map task.
    """
    return (
        fact.where(F.col("status") == "COMPLETED")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), money_part("net_amount").alias("net"))
    )


def summary_rows(section: str, item: Column | str, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        (F.lit(item) if isinstance(item, str) else item).alias("item"),
        F.lit(metric).alias("metric"),
        value.cast("string").alias("value"),
    )


def cutover_summary(
    log: DataFrame,
    row_counts: DataFrame,
    fact: DataFrame | None = None,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """The GO / NO-GO summary as (section, item, metric, value) text rows.

    ``fact`` adds the control total of orders, and ``orphans``, a one-row
    frame with column ``orphan_orders``, their orphans.
    """
    sev = log.agg(
        F.count_if(F.col("severity") == "ERROR").alias("e"),
        F.count_if(F.col("severity") == "WARN").alias("w"),
    )
    verdict_part = sev.select(
        F.inline(
            F.array(
                summary_rows(
                    "verdict", "cutover", "verdict",
                    F.when(F.col("e") == 0, F.lit("GO")).otherwise(F.lit("NO-GO")),
                ),
                summary_rows("severity", "ERROR", "count", F.col("e")),
                summary_rows("severity", "WARN", "count", F.col("w")),
            )
        )
    )
    counts_part = row_counts.select(
        F.inline(
            F.array(
                summary_rows("row_counts", F.col("entity"), "staging_rows", F.col("staging_rows")),
                summary_rows("row_counts", F.col("entity"), "target_rows", F.col("target_rows")),
                summary_rows("row_counts", F.col("entity"), "delta", F.col("delta")),
                summary_rows("row_counts", F.col("entity"), "note", F.col("note")),
            )
        )
    )
    rules_part = log.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits")).select(
        F.inline(F.array(summary_rows("rules", F.col("rule_id"), "hits", F.col("hits"))))
    )
    common = verdict_part.unionByName(counts_part).unionByName(rules_part)
    if fact is None or orphans is None:
        return common
    total_part = control_total(fact).select(
        F.inline(
            F.array(
                summary_rows(
                    "control_total", "orders", "completed_net_revenue",
                    F.col("completed_net_revenue"),
                )
            )
        )
    )
    orphan_part = orphans.select(
        F.inline(F.array(summary_rows("orphans", "orders", "orphan_orders", F.col("orphan_orders"))))
    )
    return common.unionByName(total_part).unionByName(orphan_part)
