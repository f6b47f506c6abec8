"""Structured Streaming jobs over order extract files as they land.

The input is a folder that landed extract files (Parquet, raw text columns
plus lineage) arrive in; Spark's file source picks them up in landing order,
a bounded size per micro-batch, and keeps its progress in a checkpoint, so
a stopped job resumes without losing or repeating files.

* :func:`stream_stage_orders` is a pure streaming pipeline: re-landed copies
  are dropped, however late they or their originals land, and records are
  appended to the staging table through the exactly-once file sink.  The
  stream remembers the key of every record, on disk (RocksDB), so neither
  memory nor the time of a micro-batch grows with what has landed before.
* The other jobs keep tables current with ``foreachBatch``: each micro-batch
  appends its changes to a :class:`~landfall.operators.incremental.CurrentTable`
  (a replayed micro-batch changes nothing).  Exceptions and totals are taken
  from that table when they are read; volumes are recomputed only for the
  landing days that a micro-batch touched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.catalog import ORDERS
from landfall.operators import rules as rl
from landfall.operators.conform import keys_present
from landfall.operators.incremental import (
    CurrentTable,
    append_partition,
    conformed_candidates,
)
from landfall.operators.reconcile import control_total
from landfall.sources.extracts import file_date, seconds_after_midnight, utc_day
from landfall.sources.store import LayerStore, workspace
from landfall.specs import EXTRACTED_AT, RECORD_NO, SOURCE_FILE

# Bytes of landed files taken per micro-batch.  Extract files are small and
# many: a bound on their number alone would cut a large feed into hundreds of
# micro-batches that do little but start and commit.
BYTES_PER_TRIGGER = 128 * 2**20

_STATE = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    # The keys that a stream remembers stay on disk, with a bounded cache for
    # each executor, and a micro-batch saves only what it changed.
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    # Tasks that look up the files of a micro-batch; Spark would start one for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# The order rules that need no other table.
STREAM_ORDER_RULES = ["O-QTY-01", "O-QTY-02", "O-PRICE-01", "O-DISC-01", "O-STATUS-01", "O-DATE-01"]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def landed_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Landed files in landing order, ``BYTES_PER_TRIGGER`` or a number of files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams started within."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    with _settings(spark, STREAM_SETTINGS):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()


def stream_stage_orders(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each landed order record once to the staging table."""
    out = out_dir or workspace(spark, "stream_stage_orders", landing_dir)
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger)
    staged = (
        stream.dropDuplicates([SOURCE_FILE, RECORD_NO])
        .select(
            *ORDERS.source_columns,
            F.col(SOURCE_FILE).alias("_source_file"),
            F.col(RECORD_NO).cast("long").alias("_source_row"),
            F.current_timestamp().alias("_loaded_at"),
        )
    )
    _run(spark, staged.writeStream.format("parquet").option("path", f"{out}/stg_orders"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/stg_orders")


class _OrderFactStream:
    """Keeps the order fact current from micro-batches.

    What depends on the current orders alone, such as their exceptions and
    totals, is taken from the fact whenever it is asked for, so it can't
    differ from it, also after a stop.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.store = LayerStore(spark, out)
        self.fact = CurrentTable(spark, self.store, ORDERS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        candidates, rejects = conformed_candidates(batch, ORDERS)
        self.fact.merge(candidates, _now())
        append_partition(
            rl.key_rejections(rejects, ORDERS).withColumn("batch", F.lit(batch_id)),
            self.store.path("rejects"),
            "batch",
        )

    def rejects(self, schema: StructType) -> DataFrame:
        """Key rejects of all micro-batches; ``schema`` is that of the landed files.

        A feed without rejects has an empty folder or none, so the columns
        come from the rule and not from the files.
        """
        none = self.spark.createDataFrame([], schema)
        columns = rl.key_rejections(conformed_candidates(none, ORDERS)[1], ORDERS)
        if not self.store.exists("rejects"):
            return columns
        r = self.spark.read.schema(columns.schema).parquet(self.store.path("rejects"))
        return r.dropDuplicates(["_src_file", "source_row"])


def _fact_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    job: str,
    out_dir: str | None,
    files_per_trigger: int | None,
) -> _OrderFactStream:
    out = out_dir or workspace(spark, job, landing_dir)
    sink = _OrderFactStream(spark, out)
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger)
    _run(spark, stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return sink


def stream_conform_orders(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The order fact, kept current as files land; rejects logged per micro-batch."""
    sink = _fact_stream(
        spark, landing_dir, schema, "stream_conform_orders", out_dir, files_per_trigger
    )
    return sink.fact.target()


def stream_order_exceptions(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Order exceptions of the current order versions, plus key rejects.

    An exception of a replaced version disappears with it.
    """
    sink = _fact_stream(
        spark, landing_dir, schema, "stream_order_exceptions", out_dir, files_per_trigger
    )
    rejected = sink.rejects(schema).select(*rl.EXCEPTION_COLUMNS)
    rows = rl.violations(sink.fact.current(), ORDERS, rl.rule_scope("2026-06-20"), STREAM_ORDER_RULES)
    return rejected.unionByName(rows.select(*rl.EXCEPTION_COLUMNS))


def stream_completed_revenue(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running control total: completed orders and their net revenue."""
    sink = _fact_stream(
        spark, landing_dir, schema, "stream_completed_revenue", out_dir, files_per_trigger
    )
    return control_total(sink.fact.current())


class _VolumeSink:
    """Per-landing-day volume, recomputed for the days a micro-batch touches."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.store = LayerStore(spark, out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_day(F.col(EXTRACTED_AT)).alias("landing_day"),
            SOURCE_FILE,
            RECORD_NO,
            EXTRACTED_AT,
            (~keys_present(ORDERS)).alias("rejected"),
            F.lit(batch_id).alias("batch"),
        )
        days = [r[0] for r in rows.select("landing_day").distinct().collect()]
        if not days:
            return
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landing_day", "batch")
            .parquet(self.store.path("landed"))
        )
        landed = self.spark.read.parquet(self.store.path("landed")).where(
            F.col("landing_day").isin(days)
        )
        append_partition(volume_by_day(landed), self.store.path("volume"), "landing_day")


def volume_by_day(landed: DataFrame) -> DataFrame:
    """Files, records, copies, rejects and late files per landing day."""
    per_record = landed.groupBy("landing_day", SOURCE_FILE, RECORD_NO).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("rejected").cast("int")).alias("_rej"),
        F.max(EXTRACTED_AT).alias("_at"),
    )
    per_file = per_record.groupBy("landing_day", SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum("_rows").alias("_rows"),
        F.sum("_rej").alias("_rej"),
        F.max("_at").alias("_at"),
    )
    late = seconds_after_midnight(F.col("_at"), file_date(F.col(SOURCE_FILE))) > 86400
    return per_file.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_records").cast("long").alias("records"),
        (F.sum("_rows") - F.sum("_records")).cast("long").alias("copies"),
        F.sum("_rej").cast("long").alias("rejected"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_files"),
    )


def stream_landing_volume_by_day(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    out = out_dir or workspace(spark, "stream_landing_volume_by_day", landing_dir)
    sink = _VolumeSink(spark, out)
    stream = landed_stream(spark, landing_dir, schema, files_per_trigger)
    _run(spark, stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return spark.read.parquet(sink.store.path("volume")).select(
        "landing_day", "files", "records", "copies", "rejected", "late_files"
    )

