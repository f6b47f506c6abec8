"""Cut a corpus into contiguous shards of nearly equal bytes.

Rows are put in the order of their ids over many partitions.  Each
partition's bytes are summed, running sums over these few totals say how many
bytes lie before each partition, and a row's shard follows from the bytes
before it.  No task sorts more than one partition.

Defined results: a null text has no bytes; rows without an id come first;
rows with the same id are ordered by their content; an empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.store import materialize


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row.

    ``size`` is the text's bytes in UTF-8 and one for its end.  A row goes to
    the shard in which the middle of its bytes falls; slots count from 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    order = ["id", "text_crc32", "size"]
    placed = materialize(narrow.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    # One row for each partition: few, whatever the number of documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes")).select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(1))).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    twice_middle = 2 * (F.col("before") + F.sum("size").over(within)) - F.col("size")
    cut = materialize(
        placed.join(F.broadcast(totals), "part")
        .withColumn("_middle", twice_middle)
        .withColumn("row", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
        .withColumn("shard", F.expr(f"cast(least({shards - 1}, (_middle * {shards}) div (2 * total)) as int)"))
        .select("id", "size", "text_crc32", "part", "row", "shard")
    )
    # At most one row for each partition and shard boundary.
    starts = cut.groupBy("part", "shard").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "part", "shard", "first",
        F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    slot = (F.col("earlier") + F.col("row") - F.col("first")).cast("long")
    return cut.join(F.broadcast(starts), ["part", "shard"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return balanced_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
