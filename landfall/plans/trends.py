"""Developments over time: revenue of signup cohorts, and how often attributes change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, PRODUCTS
from landfall.operators import reconcile as rec
from landfall.operators.conform import current_rows
from landfall.plans.loading import version_history
from landfall.plans.reconciliation import priced_orders
from landfall.sources.extracts import file_date, read_extract


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month").cast("date")


def signup_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue of the customers who signed up in a month, by months since then.

    Orders are added up for each customer and month before they meet the
    customers, so an account with many orders is one row a month.  Orders of
    unknown customers, and customers without a signup date, form the cohort
    without a month, so that the revenue adds up to the control total.
    """
    customers = current_rows(read_extract(spark, base_dir, CUSTOMERS), CUSTOMERS.only("signup_date")).select(
        F.col("customer_id").alias("_id"), _month("signup_date").alias("signup_month")
    )
    done = priced_orders(spark, base_dir, "order_date").where("status = 'COMPLETED'")
    monthly = done.groupBy("customer_id", _month("order_date").alias("month")).agg(rec.money_part("net_amount").alias("net"))
    joined = monthly.join(customers, F.col("customer_id") == F.col("_id"), "left")
    months = [12 * F.year(c) + F.month(c) for c in ("month", "signup_month")]
    cohort = ["signup_month", "months_since_signup"]
    # Orders without a known distance in months may come from several months of one customer.
    each = joined.withColumn("months_since_signup", months[0] - months[1]).groupBy(*cohort, "customer_id").agg(
        rec.merged_money("net").alias("net")
    )
    revenue = each.groupBy(*cohort).agg(
        F.count(F.lit(1)).alias("active_customers"), rec.money_of_parts("net", "decimal(38,2)").alias("net_revenue")
    )
    sizes = customers.groupBy(F.col("signup_month").alias("_m")).agg(F.count(F.lit(1)).alias("n"))
    return revenue.join(sizes, F.col("signup_month").eqNullSafe(F.col("_m")), "left").select(
        *cohort, F.coalesce("n", F.lit(0)).cast("long").alias("cohort_customers"), "active_customers", "net_revenue"
    )


def dimension_change_rate_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each customer and product attribute changes between versions, by extract month.

    First versions change nothing and don't count.  Differences that
    cleansing removes open no version.
    """
    parts = []
    for e in (CUSTOMERS, PRODUCTS):
        later = version_history(read_extract(spark, base_dir, e), e).where("version > 1")
        attributes = [f.name for f in e.fields if f.name != e.key]
        per_month = later.groupBy(_month(file_date()).alias("extract_month")).agg(
            F.count(F.lit(1)).alias("versions"),
            *[F.count_if(F.array_contains("changed_columns", a)).alias(a) for a in attributes],
        )
        lines = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("changed")) for a in attributes])
        parts.append(
            per_month.select("extract_month", "versions", F.inline(lines)).select(
                F.lit(e.name).alias("entity"), "extract_month", "attribute", "versions", "changed",
                (F.col("changed") / F.col("versions")).alias("change_rate"),
            )
        )
    return parts[0].unionByName(parts[1])
