"""Turn a document table into a packed training corpus, stage by stage.

Each stage takes the documents that its predecessor kept and is written out
as Parquet before the next one reads it, so a stopped run has lost one stage
at most.  ``base_dir`` holds the side tables: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from landfall.sources.store import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; those without text stay."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = toxicity.learn(docs.select("doc_id", "text"), labels, toxicity.fold() != 1)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.toxicity(rows, model, ["row"]).where("predicted = 0").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, at 80% shared shingles."""
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"), percent=80)
    dropped = classes.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")
    return decontamination.benchmark_passages(rows, benchmark, ["row"]).where("not contaminated").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files written."""
    return token_files.encoded_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/landfall/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
