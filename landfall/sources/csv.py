"""CSV extracts in, CSV reports out.

Reading binds columns by each file's own header, so files whose columns are
reordered, missing or extra still land correctly.  Spark's CSV reader binds
by position, so each file is read positionally as an array of fields; the
first record of each file is its header, and a per-file header table maps
names to positions.  Record numbers come from the same scan: the row's id
within its split, plus the rows of the file's earlier splits (a prefix sum
over the small split table), so they are exact even when a file is read in
several splits.  ``multi_line`` keeps a quoted value with a line break in
one record at the price of reading each file as one split.

Writing sets the options that make a report read back unchanged: a header,
doubled inner quotes, NULL as an empty field and no trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.sources.store import widest_header

_BOM = "\ufeff"


def _read_options(multi_line: bool) -> dict[str, str]:
    return {
        "header": "false",
        "multiLine": "true" if multi_line else "false",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def scan_fields(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Every CSV line as (``_path``, ``_line``, ``_fields``).

    ``_line`` counts records within a file from 1 (the header); empty lines
    are skipped by the reader and not counted.  Fields beyond the widest
    header have no name and are left out.
    """
    max_fields = widest_header(spark, path)
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(max_fields)])
    reader = spark.read.schema(schema).options(**_read_options(multi_line))
    raw = reader.csv(path).select(
        F.array(*[F.col(f"_c{i}") for i in range(max_fields)]).alias("_fields"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_min_id")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        F.col("_path").alias("_sp"),
        F.col("_block").alias("_sb"),
        "_min_id",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    # One row for each split: sent to the records, which then stay where they are read.
    joined = raw.join(
        F.broadcast(offsets), (raw["_path"] == offsets["_sp"]) & (raw["_block"] == offsets["_sb"]), "inner"
    )
    return joined.select(
        "_path",
        (F.col("_off") + (F.col("_id") - F.col("_min_id")) + F.lit(1)).alias("_line"),
        "_fields",
    )


def bind_by_header(fields: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Records as named text columns, bound by each file's header line.

    Output: ``columns`` (NULL where the file lacks the column or the field is
    empty), then ``_path`` and ``_line``.
    """
    header = F.transform(
        "_fields",
        lambda x, i: F.when(i == 0, F.regexp_replace(x, "^" + _BOM, "")).otherwise(x),
    )
    # Where each column stands is looked up once for a file, not for every record.
    headers = fields.where(F.col("_line") == 1).select(F.col("_path").alias("_hp"), header.alias("_header")).select(
        "_hp", F.array(*[F.array_position("_header", F.lit(c)).cast("int") - 1 for c in columns]).alias("_at")
    )
    data = fields.where(F.col("_line") > 1)
    joined = data.join(F.broadcast(headers), data["_path"] == headers["_hp"], "inner")
    bound = [
        F.nullif(F.get(F.col("_fields"), F.get("_at", F.lit(i))), F.lit("")).alias(c)
        for i, c in enumerate(columns)
    ]
    return joined.select(*bound, "_path", "_line")


def read_extract_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: tuple[str, ...] | list[str],
    multi_line: bool = True,
) -> DataFrame:
    """CSV extract files as text columns with their lineage.

    Output: ``columns``, ``_source_file`` (base name), ``_source_row`` (the
    record's line, the header being 1).
    """
    bound = bind_by_header(scan_fields(spark, path, multi_line), columns)
    return bound.select(
        *columns,
        F.regexp_extract(F.col("_path"), r"([^/]*)$", 1).alias("_source_file"),
        F.col("_line").cast("long").alias("_source_row"),
    )


def file_names_repeat(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether CSV files in different folders share a name, as when a file landed twice."""
    names = [f.rsplit("/", 1)[-1] for f in spark.read.text(path).inputFiles()]
    return len(set(names)) < len(names)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, keeping the row order of ``df``.

    NULL is an empty field, an empty string is ``""``, inner quotes are
    doubled and nothing is trimmed.  A sorted ``df`` keeps its order across
    part files, whose names sort in that order.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Read-side marker for NULL: the parser substitutes it for an unquoted empty
# field only, so a quoted empty field stays an empty string.
_UNQUOTED_EMPTY = "\u0001"


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv`, in written order."""
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    ordered = df.select(
        "*",
        F.col("_metadata.file_name").alias("_rf"),
        F.monotonically_increasing_id().alias("_ri"),
    )
    return ordered.orderBy("_rf", "_ri").drop("_rf", "_ri")
