"""The migration job: raw extracts to a GO / NO-GO cutover summary.

Steps, each writing one or more layers under the job's output folder:

1. **profile** the raw extracts and write the profile as a CSV report;
2. **stage** each extract's distinct records with lineage (``stg_*``);
3. **conform** staging into ``dim_customers``, ``dim_products`` and
   ``fact_orders``, setting aside key rejects (``rejects_*``);
4. **validate** the conformed tables against all rules into ``exceptions``;
5. write the **run log** of counts and the sorted **exception report**;
6. return the **summary** computed from the written layers.

Layers are replaced, never appended.  With ``resume=True`` a run that was
stopped goes on: layers that it has completely written are read back instead
of being rebuilt, so it ends exactly as one uninterrupted run.  A finished
run, other parameters or changed input files start a new one.  Downstream
steps always read the written layers, which also cuts the plan lineage
between steps.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.accounts import ACCOUNT_ENTITIES
from landfall.catalog import ENTITIES, ORDERS
from landfall.operators import profile as prof
from landfall.operators import reconcile as rec
from landfall.operators import rules as rl
from landfall.operators.conform import Conformed, conform
from landfall.sources.csv import file_names_repeat, read_extract_csv, read_report_csv, write_report_csv
from landfall.sources.extracts import distinct_large, distinct_records, read_extract, read_table, table_path
from landfall.sources.store import LayerStore, workspace
from landfall.specs import RECORD_NO, SOURCE_FILE, Entity, RunContext

REPORT_COLUMNS = (
    "entity",
    "natural_key",
    "source_row",
    "rule_id",
    "severity",
    "field",
    "bad_value",
    "message",
    "detected_at",
)

REPORT_SCHEMA = StructType(
    [
        StructField("entity", StringType()),
        StructField("natural_key", StringType()),
        StructField("source_row", LongType()),
        StructField("rule_id", StringType()),
        StructField("severity", StringType()),
        StructField("field", StringType()),
        StructField("bad_value", StringType()),
        StructField("message", StringType()),
        StructField("detected_at", TimestampType()),
    ]
)

PROFILE_SCHEMA = StructType(
    [
        StructField("entity", StringType()),
        StructField("column", StringType()),
        StructField("total_rows", LongType()),
        StructField("populated", LongType()),
        StructField("null_blank", LongType()),
        StructField("populated_pct", DoubleType()),
        StructField("distinct", LongType()),
        StructField("min_len", LongType()),
        StructField("max_len", LongType()),
        StructField("sample_values", StringType()),
    ]
)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("step", StringType()),
        StructField("entity", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
        StructField("logged_at", TimestampType()),
    ]
)


def staged_records(staging: DataFrame) -> DataFrame:
    """Staging rows under the raw lineage names the operators expect."""
    return staging.withColumnRenamed("_source_file", SOURCE_FILE).withColumnRenamed(
        "_source_row", RECORD_NO
    )


def stage_records(records: DataFrame, entity: Entity, loaded_at: object) -> DataFrame:
    """Staging rows: the entity's text columns plus file lineage."""
    return records.select(
        *entity.source_columns,
        F.col(SOURCE_FILE).alias("_source_file"),
        F.col(RECORD_NO).cast("long").alias("_source_row"),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
    )


class Migration:
    """One migration run over the raw extracts in ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        out_dir: str | None = None,
        as_of: _dt.date | str = "2026-06-20",
        resume: bool = False,
        csv_dirs: dict[str, str] | None = None,
        entities: tuple[Entity, ...] = ENTITIES,
    ):
        """Migrate ``entities``, listed so that each comes after those that it refers to.

        ``csv_dirs`` names a folder of CSV files for each entity, to be read instead of ``base_dir``.
        """
        self.entities = entities
        self.spark = spark
        self.base_dir = base_dir
        self.csv_dirs = csv_dirs
        self.store = LayerStore(spark, out_dir or workspace(spark, "migration"))
        as_of_d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        self.resume = resume
        self._written: dict[str, DataFrame] = {}
        self.ctx = self._context(as_of_d)

    def _context(self, as_of: _dt.date) -> RunContext:
        """The stopped run to go on with, if its parameters and input files are the same; else a new one."""
        inputs = self._inputs(as_of) if self.resume else None
        last = self.store.marker("run") or {}
        if self.resume and last.get("inputs") == inputs and last.get("state") == "running":
            self._run = last
            return RunContext(
                run_id=last["run_id"], run_ts=_dt.datetime.fromisoformat(last["run_ts"]), as_of=as_of
            )
        fresh = RunContext.create(as_of=as_of)
        self._run = {
            "token": uuid.uuid4().hex,
            "inputs": inputs,
            "run_id": fresh.run_id,
            "run_ts": fresh.run_ts.isoformat(),
            "state": "running",
        }
        self.store.set_marker("run", self._run)
        return fresh

    @property
    def token(self) -> str:
        """Marks the layers of this run."""
        return self._run["token"]

    def _inputs(self, as_of: _dt.date) -> str:
        """Digest of the run's parameters and of name, size and time of its input files."""
        seen = [as_of.isoformat()]
        for e in self.entities:
            if self.csv_dirs:
                rows = self.spark.read.text(self.csv_dirs[e.name])
            else:
                rows = self.spark.read.parquet(table_path(self.base_dir, e.raw_table))
            files = rows.select(
                "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
            ).distinct()
            state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
            seen.append(list(state))
        return hashlib.sha256(json.dumps(seen).encode()).hexdigest()

    def _layer(self, name: str, build) -> DataFrame:
        """Layer ``name``, written at most once per run."""
        if name not in self._written:
            if self.resume and self.store.is_complete(name, self.token):
                self._written[name] = self.store.read(name)
            else:
                self._written[name] = self.store.write(name, build(), self.token)
        return self._written[name]

    def _report_done(self, name: str) -> bool:
        return self.resume and self.store.is_complete(name, self.token)

    def _write_report(self, name: str, report: DataFrame) -> None:
        self.store.replace(name, lambda path: write_report_csv(report, path), self.token)

    # -- steps -------------------------------------------------------------

    def raw(self, entity: Entity) -> DataFrame:
        if self.csv_dirs:
            return staged_records(
                read_extract_csv(self.spark, self.csv_dirs[entity.name], entity.source_columns)
            )
        if not entity.ordered:
            return read_table(self.spark, self.base_dir, entity)
        return read_extract(self.spark, self.base_dir, entity)

    def stage(self, entity: Entity) -> DataFrame:
        return self._layer(
            entity.staging_table,
            lambda: stage_records(self._records(entity), entity, self.ctx.run_ts),
        )

    def _records(self, entity: Entity) -> DataFrame:
        """Every record of the extract once."""
        raw = self.raw(entity)
        if self.csv_dirs:
            # A file holds each of its records once, so only another file of its name can repeat them.
            return distinct_records(raw) if file_names_repeat(self.spark, self.csv_dirs[entity.name]) else raw
        return distinct_large(raw) if entity.ordered else raw

    def conform(self, entity: Entity) -> DataFrame:
        """Write the conformed table and its rejects; return the table."""
        staged = staged_records(self.stage(entity))
        built: dict[str, Conformed] = {}

        def conformed() -> Conformed:
            if "c" not in built:
                built["c"] = conform(staged, entity, self.ctx.run_ts)
            return built["c"]

        self._layer(f"rejects_{entity.name}", lambda: rl.key_rejections(conformed().rejects, entity))
        return self._layer(entity.target_table, lambda: conformed().rows)

    def rejects(self, entity: Entity) -> DataFrame:
        return self.store.read(f"rejects_{entity.name}")

    def validate(self) -> DataFrame:
        dims = {e.name: self.conform(e) for e in self.entities}

        def build() -> DataFrame:
            scope = rl.rule_scope(self.ctx.as_of)
            viol = []
            for e in self.entities:
                flagged = rl.with_reference_flags(dims[e.name], e, dims)
                viol.append((e, rl.violations(flagged, e, scope)))
            rej = [(e, self.rejects(e)) for e in self.entities]
            return rl.exception_log(rej, viol, self.ctx.run_id, self.ctx.run_ts)

        return self._layer("exceptions", build)

    def run_log(self) -> DataFrame:
        log = self.validate()

        def build() -> DataFrame:
            rows = []
            key_rules = [e.key_rule.rule_id for e in self.entities]
            per_entity = {
                r["entity"]: r["n"]
                for r in log.where(~F.col("rule_id").isin(*key_rules))
                .groupBy("entity")
                .agg(F.count(F.lit(1)).alias("n"))
                .collect()
            }
            layer_counts = None
            for e in self.entities:
                for kind, df in (
                    ("staged", self.stage(e)),
                    ("target", self.conform(e)),
                    ("skipped", self.rejects(e)),
                ):
                    c = df.agg(F.count(F.lit(1)).alias("n")).select(
                        F.lit(f"{e.name}/{kind}").alias("k"), "n"
                    )
                    layer_counts = c if layer_counts is None else layer_counts.unionByName(c)
            counts = {r["k"]: r["n"] for r in layer_counts.collect()}
            for e in self.entities:
                staged = counts[f"{e.name}/staged"]
                target = counts[f"{e.name}/target"]
                skipped = counts[f"{e.name}/skipped"]
                rows += [
                    ("profile", e.name, "source_rows", float(staged)),
                    ("load_staging", e.name, "rows_loaded", float(staged)),
                    ("transform", e.name, "target_rows", float(target)),
                    ("transform", e.name, "skipped_rows", float(skipped)),
                    ("validate", e.name, "exceptions", float(per_entity.get(e.name, 0))),
                ]
            data = [(self.ctx.run_id, s, en, m, v, self.ctx.run_ts) for s, en, m, v in rows]
            return self.spark.createDataFrame(data, RUN_LOG_SCHEMA)

        return self._layer("run_log", build)

    def profile_report(self, from_staging: bool = True) -> DataFrame:
        """Profile the extracts; write the CSV report and the incomplete columns.

        Within a run the profile reads the staging layers: they hold every
        record once, untouched, so no second de-copying pass over the raw
        tables is needed.  On its own (``from_staging=False``) it reads the
        raw tables and de-copies them itself, writing nothing but the report.
        """
        if not self._report_done("reports/incomplete_columns"):
            if from_staging:
                extracts = [(e, self.stage(e)) for e in self.entities]
            else:
                extracts = [(e, self.raw(e)) for e in self.entities]
            p = prof.ordered_profile(prof.profile(self.spark, extracts, distinct=from_staging))
            self._write_report("reports/profile", p.coalesce(1))
            written = read_report_csv(self.spark, self.store.path("reports/profile"), PROFILE_SCHEMA)
            self._write_report("reports/incomplete_columns", prof.incomplete_columns(written).coalesce(1))
        return read_report_csv(self.spark, self.store.path("reports/profile"), PROFILE_SCHEMA)

    def exception_report(self) -> DataFrame:
        """Write the sorted exception report as CSV and read it back in order."""
        if not self._report_done("reports/exceptions"):
            log = self.validate()
            report = log.orderBy("severity", "entity", "rule_id", "exception_id").select(
                *REPORT_COLUMNS
            )
            self._write_report("reports/exceptions", report)
        return read_report_csv(self.spark, self.store.path("reports/exceptions"), REPORT_SCHEMA)

    def row_counts(self) -> DataFrame:
        runlog = self.run_log()
        pivot = runlog.groupBy("entity").agg(
            F.max(F.when(F.col("metric") == "rows_loaded", F.col("value"))).cast("long").alias(
                "staging_rows"
            ),
            F.max(F.when(F.col("metric") == "target_rows", F.col("value"))).cast("long").alias(
                "target_rows"
            ),
        )
        delta = F.col("staging_rows") - F.col("target_rows")
        return pivot.select(
            "entity",
            "staging_rows",
            "target_rows",
            delta.alias("delta"),
            F.when(delta == 0, F.lit("balanced"))
            .otherwise(F.lit("dedup + rejected records"))
            .alias("note"),
        )

    def summary(self) -> DataFrame:
        """The cutover summary from the written layers.

        The control total and the orphans are those of orders, if they are
        migrated.  Orphan orders are the O-FK-01 exceptions of the log, which
        flag exactly the fact rows whose customer is missing from the dimension.
        """
        log = self.validate()
        if ORDERS not in self.entities:
            return rec.cutover_summary(log, self.row_counts())
        orphans = log.agg(F.count_if(F.col("rule_id") == "O-FK-01").alias("orphan_orders"))
        return rec.cutover_summary(log, self.row_counts(), self.conform(ORDERS), orphans)

    def run(self) -> DataFrame:
        """Every step in order; returns the cutover summary."""
        for e in self.entities:
            self.stage(e)
        self.profile_report()
        for e in self.entities:
            self.conform(e)
        self.validate()
        self.run_log()
        self.exception_report()
        self._run = self._run | {"state": "done"}
        self.store.set_marker("run", self._run)
        return self.summary()


def migration_cutover_run(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    """Full migration, every layer replaced; returns the cutover summary."""
    return Migration(spark, base_dir, out_dir, as_of, resume=False).run()


def resume_migration(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    """Migration that resumes from the first layer not completely written."""
    out = out_dir or workspace(spark, "migration_resumable")
    return Migration(spark, base_dir, out, as_of, resume=True).run()


def migrate_csv_extracts(
    spark: SparkSession, csv_dirs: dict[str, str], out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    """Full migration from folders of headered CSV files, one for each entity by name."""
    out = out_dir or workspace(spark, "migrate_csv_extracts")
    return Migration(spark, "", out, as_of, csv_dirs=csv_dirs).run()


def run_audit_log(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    """The fifteen run-log rows of a full migration run."""
    out = out_dir or workspace(spark, "run_audit_log")
    m = Migration(spark, base_dir, out, as_of)
    m.run()
    return m.run_log()


def exception_log_of_run(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    """Validate a fresh conform of the extracts and return the written log."""
    out = out_dir or workspace(spark, "validate_and_log_exceptions")
    m = Migration(spark, base_dir, out, as_of)
    log = m.validate()
    m.run_log()
    return log.select(*rl.LOG_COLUMNS)


def export_exception_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = "2026-06-20"
) -> DataFrame:
    out = out_dir or workspace(spark, "export_exception_report")
    return Migration(spark, base_dir, out, as_of).exception_report()


def profile_source_extracts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile all three raw extracts; write and return the CSV report."""
    out = out_dir or workspace(spark, "profile_source_extracts")
    return Migration(spark, base_dir, out).profile_report(from_staging=False)



def migrate_entities(
    spark: SparkSession,
    base_dir: str,
    entities: tuple[Entity, ...] = ACCOUNT_ENTITIES,
    out_dir: str | None = None,
    as_of: str = "2026-06-20",
) -> DataFrame:
    """Migrate any entities from their configuration to the GO / NO-GO summary.

    Writes one target table for each and the exception log.
    """
    out = out_dir or workspace(spark, "migrate_entities")
    return Migration(spark, base_dir, out, as_of, entities=entities).summary()
