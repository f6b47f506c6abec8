"""Reading landed extracts.

A landed extract is a Parquet table of text columns plus lineage
(``source_file``, ``record_no``, ``extracted_at``).  A *record* is one
(``source_file``, ``record_no``); a file that landed twice leaves identical
copies, which count once.  Record order is ``source_file`` in code-point
order, then ``record_no``: where a natural key repeats, the last record in
that order is the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.store import materialize
from landfall.specs import EXTRACTED_AT, RECORD_NO, SOURCE_FILE, Entity

# Largest number of repeated records known to every task: eight bytes each, and some more to find them.
REPEATED_LIMIT = 4_000_000


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """The raw extract of an entity, every source column as text."""
    df = spark.read.parquet(table_path(base_dir, entity.raw_table))
    cols = [SOURCE_FILE, RECORD_NO, EXTRACTED_AT, *entity.source_columns]
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in cols]
    )


def read_table(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """A table of any types as text, every row a record of its own.

    Such a table has no record order.  The numbers only tell its rows apart,
    and become lasting when they are staged.
    """
    df = spark.read.parquet(table_path(base_dir, entity.raw_table))
    return df.select(
        F.lit(entity.raw_table).alias(SOURCE_FILE),
        F.monotonically_increasing_id().alias(RECORD_NO),
        *[F.col(c).cast("string").alias(c) for c in entity.source_columns],
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: identical landed copies collapse."""
    return df.dropDuplicates([SOURCE_FILE, RECORD_NO])


def distinct_large(df: DataFrame, limit: int = REPEATED_LIMIT) -> DataFrame:
    """:func:`distinct_records` of a large stored table, most of whose records landed once.

    Only the records that may have copies are shuffled.  They are found by a
    hash of their place: where two places share one, both are just looked at
    more closely.  If more than ``limit`` have copies, all records are shuffled.
    """
    place = F.xxhash64(SOURCE_FILE, RECORD_NO)
    counts = df.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(counts.where("_n > 1").select("_place"))
    if repeated.count() > limit:
        return distinct_records(df)
    again = F.broadcast(repeated)
    once = df.join(again, place == F.col("_place"), "left_anti")
    return once.unionByName(distinct_records(df.join(again, place == F.col("_place"), "left_semi")))


def record_count() -> Column:
    """Aggregate expression: the number of distinct records."""
    return F.count_distinct(F.col(SOURCE_FILE), F.col(RECORD_NO))


# The eight-digit yyyymmdd extract date inside a file name.
FILE_DATE_PATTERN = r"(?<![0-9])([0-9]{8})(?![0-9])"


def file_date(c: Column | None = None) -> Column:
    """The extract date named in a file name, or NULL if none parses."""
    digits = F.regexp_extract(F.col(SOURCE_FILE) if c is None else c, FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def records_until(df: DataFrame, cut: object) -> DataFrame:
    """Records from files whose name date is on or before ``cut``."""
    return df.where(file_date() <= F.lit(cut))



def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_after_midnight(ts: Column, day: Column) -> Column:
    """Seconds from 00:00 UTC of ``day`` to the instant ``ts``."""
    return F.unix_micros(ts) / F.lit(1_000_000) - F.unix_date(day).cast("long") * F.lit(86400)
