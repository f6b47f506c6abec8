"""Column profiling of raw extracts.

All profile figures derive from one base: records are unpivoted to
(entity, column, value) with values trimmed, then counted per distinct
value.  That count is partially aggregated before the shuffle, so a column
with few values costs a handful of rows per map task.  From the value
counts come completeness, distinct counts, lengths and the five smallest
values; the five smallest are picked with a window limit that Spark applies
before the shuffle as well, so no column ever sends all its values to one
task.  Every configured column gets a row, even when its table is empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.functions import clean_text, round_half_even
from landfall.sources.extracts import distinct_records
from landfall.specs import Entity

PROFILE_COLUMNS = (
    "entity",
    "column",
    "total_rows",
    "populated",
    "null_blank",
    "populated_pct",
    "distinct",
    "min_len",
    "max_len",
    "sample_values",
)

SAMPLE_SIZE = 5


def column_list(spark: SparkSession, entities: Iterable[Entity]) -> DataFrame:
    """(entity, column, entity_ord, column_ord) for every profiled column."""
    rows = [
        (e.name, c, e.ordinal, i)
        for e in entities
        for i, c in enumerate(e.source_columns)
    ]
    schema = StructType(
        [
            StructField("entity", StringType(), False),
            StructField("column", StringType(), False),
            StructField("_eo", LongType(), False),
            StructField("_co", LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def long_values(records: DataFrame, entity: Entity) -> DataFrame:
    """(entity, column, value) for every record and profiled column, trimmed."""
    pairs = [
        F.struct(F.lit(c).alias("column"), clean_text(F.col(c)).alias("value"))
        for c in entity.source_columns
    ]
    return records.select(F.inline(F.array(*pairs))).select(
        F.lit(entity.name).alias("entity"), "column", "value"
    )


def value_counts(
    extracts: list[tuple[Entity, DataFrame]], distinct: bool = False
) -> DataFrame:
    """(entity, column, value, n): records per trimmed value, NULL included.

    ``extracts`` holds raw tables, whose identical landed copies count once;
    with ``distinct=True`` the tables already hold one row per record (as
    staging does) and are not de-copied again.
    """
    parts = [long_values(df if distinct else distinct_records(df), e) for e, df in extracts]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy("entity", "column", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_from_counts(counts: DataFrame, columns: DataFrame) -> DataFrame:
    """The ten-column profile, in entity order and then column order."""
    stats = counts.groupBy("entity", "column").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias(
            "populated"
        ),
        F.count("value").alias("distinct"),
        F.min(F.length("value")).alias("min_len"),
        F.max(F.length("value")).alias("max_len"),
    )
    smallest = Window.partitionBy("entity", "column").orderBy(F.asc_nulls_last("value"))
    samples = (
        counts.select("entity", "column", "value", "n", F.row_number().over(smallest).alias("_r"))
        # Missing values sort last.  Dropping them, or the counts, any earlier would count all values twice.
        .where((F.col("_r") <= SAMPLE_SIZE) & F.col("value").isNotNull() & (F.col("n") > 0))
        .groupBy("entity", "column")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("_r", "value"))), lambda s: s["value"]
                ),
                ", ",
            ).alias("sample_values")
        )
    )
    joined = columns.join(stats, ["entity", "column"], "left").join(
        samples, ["entity", "column"], "left"
    )
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    populated = F.coalesce(F.col("populated"), F.lit(0)).cast("long")
    pct = F.when(total > 0, round_half_even(populated * F.lit(100.0) / total, 1)).otherwise(
        F.lit(0.0)
    )
    return joined.select(
        "entity",
        "column",
        total.alias("total_rows"),
        populated.alias("populated"),
        (total - populated).alias("null_blank"),
        pct.alias("populated_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        F.coalesce(F.col("min_len"), F.lit(0)).cast("long").alias("min_len"),
        F.coalesce(F.col("max_len"), F.lit(0)).cast("long").alias("max_len"),
        F.coalesce(F.col("sample_values"), F.lit("")).alias("sample_values"),
        "_eo",
        "_co",
    )


def profile(
    spark: SparkSession, extracts: list[tuple[Entity, DataFrame]], distinct: bool = False
) -> DataFrame:
    """Profile raw extracts; the result keeps hidden ordering columns ``_eo``, ``_co``."""
    return profile_from_counts(
        value_counts(extracts, distinct), column_list(spark, [e for e, _ in extracts])
    )


def ordered_profile(prof: DataFrame) -> DataFrame:
    return prof.orderBy("_eo", "_co").select(*PROFILE_COLUMNS)


def incomplete_columns(prof: DataFrame) -> DataFrame:
    """Columns with at least one missing value, however small its share."""
    return prof.where(F.col("null_blank") > 0).select(
        "entity", "column", "null_blank", "populated_pct"
    )
