"""Find near-duplicate documents with min-max hashing.

A document is its set of five-word shingles.  Under each of a number of hash
functions the signature keeps the smallest and the largest value, so each
evaluation gives two samples.  Documents that agree in all values of a band
become candidates: each is tied to the smallest document of its bucket, and
the documents tied together, directly or through others, form a family.  Two
documents at the threshold share no band with a probability of about 1e-5, as
the number of bands follows from the threshold; those that do are in one
family, so no further link can be lost.

Within a family all pairs are compared on their full shingle sets, but only
links that join groups come out, so a family gives no more links than it has
documents.  Large families are cut into blocks and each pair of blocks is a
task of its own.  Documents with equal sets are collapsed before all of this
and get their class back at the end.

Defined results: a document without words has no shingles and is linked with
nothing, and so is a row without an id; rows that repeat an id count as one
document; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.llm.words import SPACED, hash_words, mix, shingles, utf8
from landfall.operators.graph import connected_components
from landfall.sources.store import materialize

SHINGLE_WORDS = 5

# Values in a band, and how likely two documents at the threshold may share no band.
BAND_VALUES, MISSED = 6, 1.2e-5

# A block of a family holds about so many shingles and documents.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 400_000, 1024

# Up to so many members of families are broadcast to find their texts (about 40 bytes each).
BROADCAST_MEMBERS = 1_000_000


def bands_for(percent: int) -> int:
    """Bands that find all but ``MISSED`` of the pairs that share ``percent`` of their union."""
    agree = (percent / 100) ** BAND_VALUES
    return 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def hash_factors(bands: int) -> np.ndarray:
    """One factor for each hash function; each function gives two values."""
    return mix(np.arange(1, bands * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def min_max_signature(shingle_set: np.ndarray, factors: np.ndarray, step: int = 4096) -> np.ndarray:
    """Smallest and largest value of the set under each hash function, alternating."""
    out = np.empty((len(factors), 2), np.uint64)
    out[:, 0], out[:, 1] = np.uint64(2**64 - 1), np.uint64(0)
    for i in range(0, len(shingle_set), step):
        values = factors[:, None] * shingle_set[None, i : i + step]
        np.minimum(out[:, 0], values.min(axis=1), out=out[:, 0])
        np.maximum(out[:, 1], values.max(axis=1), out=out[:, 1])
    return out.ravel()


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band; the band's number is part of it."""
    bands = signature.reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys ^ column) + np.uint64(1)
    return keys


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    _, _, words, owner = hash_words(data, offsets, SPACED)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [shingles(words[a:b], length) for a, b in zip(bounds[:-1], bounds[1:])]


def _signatures(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands): the set's 128-bit digest and its band keys."""

    def begin():
        factors = hash_factors(bands_for(percent))

        def compute(texts: pa.Array) -> list[list]:
            sets = shingle_sets(texts)
            a = [int(mix(s).sum().astype(np.int64)) for s in sets]
            b = [int(mix(~s).sum().astype(np.int64)) for s in sets]
            bands = [band_keys(min_max_signature(s, factors)).astype(np.int64) if len(s) else None for s in sets]
            return [[len(s) for s in sets], a, b, bands]

        return compute

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(named, "text", ["id"], "n_shingles long, set_a long, set_b long, bands array<long>", begin)


def _overlaps(sets: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """Size of the intersection of each two sets.

    Shingles held by the same sets count as one column with a weight, which
    keeps the matrix small for documents that share whole passages.
    """
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    held = np.diff(np.append(first, len(values)))
    tags = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), first)
    _, pick, weight = np.unique(tags[held > 1], return_index=True, return_counts=True)
    first, held = first[held > 1][pick], held[held > 1][pick]
    out = np.zeros((n, n), np.float32)
    for i in range(0, len(first), columns):
        f, h = first[i : i + columns], held[i : i + columns]
        matrix = np.zeros((n, len(f)), np.float32)
        at = np.repeat(f - np.concatenate([[0], np.cumsum(h)[:-1]]), h) + np.arange(h.sum())
        matrix[owner[at], np.repeat(np.arange(len(f)), h)] = 1
        out += (matrix * weight[i : i + columns].astype(np.float32)) @ matrix.T
    return out


def joining_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (member, smallest member) of the groups that similar sets form.

    Two sets are similar if their intersection has ``percent`` of their
    union or more.  With ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    common = _overlaps(sets).astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if side is not None:
        similar &= side[:, None] != side[None, :]
    np.fill_diagonal(similar, True)
    group = np.arange(len(sets))
    while True:
        nearest = np.where(similar, group[None, :], len(sets)).min(axis=1)
        nearest = nearest[nearest]
        if np.array_equal(nearest, group):
            return [(i, int(g)) for i, g in enumerate(group) if i != g]
        group = nearest


def _links_in_families(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """(src, dst) links that join the similar documents of each family.

    ``docs`` is (id, text); ``families`` is (id, family, n_shingles).
    """
    totals = families.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_DOCUMENTS)).cast("int")
    placed = families.join(totals.select("family", blocks.alias("blocks")), "family").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    # A block meets itself and every other block of its family once.
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = placed.select("id", "family", "block", met).select(
        F.col("id").alias("member"), "family", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    # Few documents have candidates; while their ids are few, the texts of the others needn't move.
    members = materialize(members)
    if members.limit(BROADCAST_MEMBERS + 1).count() <= BROADCAST_MEMBERS:
        members = F.broadcast(members)
    texts = docs.join(members, F.col("id") == F.col("member")).select("family", "low", "high", "block", "id", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        ids = group["id"].to_numpy()
        side = None if group["low"].iloc[0] == group["high"].iloc[0] else group["block"].to_numpy()
        links = joining_links(shingle_sets(pa.array(group["text"])), percent, side)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["src", "dst"], dtype="int64")

    return texts.groupBy("family", "low", "high").applyInPandas(compare, "src long, dst long")


def near_duplicate_classes(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents whose shingle sets share ``percent`` of their union are linked;
    ``component_id`` is the smallest id reachable by links, and the document
    that has it is kept.  Lower percentages take more bands.
    """
    signed = materialize(_signatures(docs, percent, id_col, text_col))
    usable = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    first = materialize(usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    distinct = usable.join(first.select(F.col("first").alias("_f"), F.col("set_a").alias("_a"), F.col("set_b").alias("_b")),
                           (F.col("id") == F.col("_f")) & (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")))
    banded = materialize(distinct.select("id", "n_shingles", F.explode("bands").alias("band")))
    buckets = banded.groupBy("band").agg(F.min("id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    ties = materialize(banded.join(buckets, "band").where("id != dst").select(F.col("id").alias("src"), "dst").distinct())
    tied = ties.select(F.col("src").alias("id")).unionByName(ties.select(F.col("dst").alias("id"))).distinct()
    sizes = banded.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    families = materialize(
        connected_components(tied, "id", ties).withColumnRenamed("component", "family").join(sizes, "id")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = materialize(_links_in_families(texts, families, percent))
    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    classes = connected_components(linked, "id", links)
    of_set = first.join(classes, F.col("first") == F.col("id"), "left").select(
        F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("component", "first").alias("component_id")
    )
    # Sets that nothing else shares need no join; Spark splits the partitions of common ones.
    same = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    return signed.join(of_set, same, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, at 85% shared shingles."""
    return near_duplicate_classes(spark.read.parquet(f"{base_dir}/documents.parquet"), percent=85)
