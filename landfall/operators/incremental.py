"""Incremental maintenance of a conformed table: append records, keep keys stable.

A :class:`CurrentTable` is a list of changes.  Merging a batch appends the
last record of each of its keys as one new folder of Parquet files.  It reads
and writes nothing else, so a batch costs the same however large the table
is.  What is current follows from the changes when they are read:

* per key, the row built from the last record in record order, so a
  late-landing older file never overwrites newer data and re-merging a batch
  changes nothing;
* surrogate keys 1..n in the order in which the keys came: by the batch that
  brought a key first, then by first appearance within it.  Later batches only
  add keys after these, so a key never changes once given.

The table's marker lists the folders that count.  It is switched in one step
once a folder is complete, so a stop at any point loses nothing: the table is
as it was before the batch or as it is after it, and the batch can be merged
again.  When there are many folders, those of single batches are made one;
older folders stay for those who still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.conform import (
    FIRST_FILE,
    FIRST_ROW,
    WIN_FILE,
    WIN_ROW,
    split_rejects,
    winning_rows,
)
from landfall.operators.keys import number_densely, range_bucket
from landfall.sources.store import LayerStore
from landfall.specs import RECORD_NO, SOURCE_FILE, Entity

# The change that a row comes from, and the one that brought its key first.
CHANGE, FIRST_CHANGE = "_change", "_first_change"

#: Folders of one kind that are read together before they are made one.
COMPACT_AFTER = 50


def conformed_candidates(records: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """(cleansed last record per key with lineage, rejected records) of a batch."""
    loadable, rejects = split_rejects(records, entity)
    return winning_rows(loadable, entity), rejects


class CurrentTable:
    """The current row of every key of an entity, stored as a list of changes."""

    def __init__(self, spark: SparkSession, store: LayerStore, entity: Entity, name: str | None = None):
        self.spark = spark
        self.store = store
        self.entity = entity
        self.name = name or entity.target_table

    def _state(self) -> dict:
        return self.store.marker(self.name) or {"folders": [], "changes": 0}

    def _folder(self, name: str) -> str:
        return f"{self.store.root}/{self.name}/{name}"

    def exists(self) -> bool:
        return bool(self._state()["folders"])

    def _nothing(self) -> DataFrame:
        """Changes without rows, with all columns."""
        texts = ", ".join(f"{c} string" for c in self.entity.source_columns)
        none = self.spark.createDataFrame([], f"{SOURCE_FILE} string, {RECORD_NO} long, {texts}")
        return self._change(winning_rows(none, self.entity), None, 0)

    def _change(self, candidates: DataFrame, loaded_at: object, number: int) -> DataFrame:
        return candidates.select(
            *[f.name for f in self.entity.fields], F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
            WIN_FILE, WIN_ROW, FIRST_FILE, FIRST_ROW,
            *[F.lit(number).cast("long").alias(c) for c in (CHANGE, FIRST_CHANGE)],
        )

    def changes(self, folders: list[str] | None = None) -> DataFrame:
        """All stored changes, current or not, or those of some folders."""
        folders = self._state()["folders"] if folders is None else folders
        return self.spark.read.parquet(*[self._folder(f) for f in folders]) if folders else self._nothing()

    def _newest(self, changes: DataFrame) -> DataFrame:
        """One row per key: its last record, as merged first, and where the key appeared first."""
        key = self.entity.key
        others = [f.name for f in self.entity.fields if f.name != key]
        last = F.struct(WIN_FILE, WIN_ROW, (-F.col(CHANGE)).alias("_age"), "_loaded_at", *others)
        # Rows are sorted to be grouped, and keys that begin alike are slow to tell apart without the hash.
        rows = changes.groupBy(F.hash(key).alias("_hash"), key).agg(
            F.max(last).alias("_last"), F.min(F.struct(FIRST_CHANGE, FIRST_FILE, FIRST_ROW)).alias("_first")
        )
        return rows.select(
            *[F.col(f.name) if f.name == key else F.col(f"_last.{f.name}") for f in self.entity.fields],
            "_last._loaded_at", f"_last.{WIN_FILE}", f"_last.{WIN_ROW}", f"_first.{FIRST_FILE}", f"_first.{FIRST_ROW}",
            (-F.col("_last._age")).alias(CHANGE), f"_first.{FIRST_CHANGE}",
        )

    def current(self) -> DataFrame:
        """The current row of each key, without surrogate keys."""
        return self._newest(self.changes())

    def read(self) -> DataFrame:
        """The current row of each key."""
        return number_densely(
            self.current(),
            self.entity.surrogate_key,
            order_cols=[F.col(FIRST_CHANGE), F.col(FIRST_FILE), F.col(FIRST_ROW)],
            bucket_cols=[F.col(FIRST_CHANGE), F.col(FIRST_FILE), range_bucket(FIRST_ROW)],
        )

    def merge(self, candidates: DataFrame, loaded_at: object) -> None:
        """Merge cleansed candidates (one per key, with lineage)."""
        state = self._state()
        number, folder = state["changes"] + 1, f"changes-{uuid.uuid4().hex}"
        self._change(candidates, loaded_at, number).write.parquet(self._folder(folder))
        if self.changes([folder]).isEmpty():
            return
        self._switch([*state["folders"], folder], number)
        for kind in ("changes-", "compact-"):
            many = [f for f in self._state()["folders"] if f.startswith(kind)]
            if len(many) > COMPACT_AFTER:
                self.compact(many)

    def _switch(self, folders: list[str], changes: int) -> None:
        self.store.set_marker(self.name, {"folders": folders, "changes": changes})

    def compact(self, folders: list[str] | None = None) -> None:
        """Write the newest changes of all folders, or of some, as one folder and switch to it."""
        state, folder = self._state(), f"compact-{uuid.uuid4().hex}"
        old = state["folders"] if folders is None else folders
        if old:
            self._newest(self.changes(old)).write.parquet(self._folder(folder))
            self._switch([*[f for f in state["folders"] if f not in old], folder], state["changes"])

    def target(self) -> DataFrame:
        return self.read().select(*self.entity.target_columns)


def append_partition(
    df: DataFrame, path: str, partition_col: str
) -> None:
    """Replace the partitions present in ``df`` (rerunning a batch replaces its own rows)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
