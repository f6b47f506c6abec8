"""Find near-duplicate vectors by an exact range join in metric space.

Unit vectors whose cosine is at least a threshold lie within a fixed
distance of each other.  Pivots partition the vectors of each label: a vector
belongs to the cell of its nearest pivot.  If another vector lies within the
range, the triangle inequality bounds how much farther than its nearest pivot
it can be from any other, so each vector is also sent to every cell whose
pivot is near enough.  A cell then holds all partners of its own vectors and
is joined on its own.

A cell with many vectors is cut into blocks, of its own vectors and of those
sent to it, and each pair of blocks is compared on its own, so that a task
holds two blocks at a time however many vectors a label or a cell has.  Equal
vectors are collapsed before the join and counted, and a pair of blocks
returns the number of links of its vectors and one link to join each group,
never all pairs.

Defined results: vectors that are null, zero, or hold nulls or values that
are not finite, and vectors without a label, link with nothing; rows with a
null id are left out; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.graph import connected_components
from landfall.sources.store import materialize

# Vectors in a block, on average; a task compares two blocks at a time.
BLOCK_ROWS = 2048

# Vectors per pivot, and the most pivots of all labels together (they are broadcast).
PIVOT_ROWS, MAX_PIVOTS = 8192, 4096

# Room for rounding in the bound on distances.
SLACK = 1e-9

def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(vectors), -1)
    scale = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / scale
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def usable(vector: str):
    """Whether a vector has a direction: finite components, not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )


def _pivots(distinct: DataFrame) -> dict:
    """Pivots of the labels that need more than one cell, chosen by a hash of the ids."""
    kinds = distinct.groupBy("label", "size").agg(F.count("*").alias("n"))
    total = kinds.agg(F.sum("n")).first()[0] or 0
    rows = max(PIVOT_ROWS, -(-total // MAX_PIVOTS))
    drawn = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(rows)) == 0
    chosen = distinct.where(drawn).join(kinds.where(F.col("n") > rows), ["label", "size"])
    found: dict = {}
    # About one row in ``rows``; fewer pivots than that are right too.
    for row in chosen.select("label", "size", "vector").limit(2 * MAX_PIVOTS).collect():
        found.setdefault((row.label, row.size), []).append(row.vector)
    return {k: _units(pa.array(v, pa.list_(pa.float64()))) for k, v in found.items() if len(v) > 1}


def _cells(distinct: DataFrame, reach: float) -> DataFrame:
    """Each vector in all pairs of blocks, ``low`` and ``high``, that it is compared in.

    ``own`` is true in the cell that the vector belongs to.  A cell's own
    vectors fill its first blocks and those sent to it the others, which
    needn't meet each other.  ``reach`` is the largest distance of two linked
    unit vectors.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(_pivots(distinct))

    def place(batches):
        for batch in batches:
            home, cells = np.zeros(len(batch), np.int32), [[0]] * len(batch)
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            for key in set(keys) & shared.value.keys():
                mine = np.flatnonzero([k == key for k in keys])
                pivots, units = shared.value[key], _units(batch["vector"].take(pa.array(mine)))
                squares = np.maximum(2 - 2 * units @ pivots.T, 0)
                near = squares.argmin(axis=1)
                # A partner that belongs to pivot p is no nearer to this vector's own pivot q than to p, so
                # this vector lies at most ``reach`` beyond the plane halfway between p and q.
                apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[near]
                needs = squares - squares.min(axis=1, keepdims=True) <= 2 * reach * apart + SLACK
                home[mine] = near
                for i, row in zip(mine, needs):
                    cells[i] = np.flatnonzero(row).tolist()
            added = [pa.array(home), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(batch.columns + added, batch.schema.names + ["home", "cells"])

    fields = "label int, size int, id long, tag long, copies long, vector array<double>"
    placed = materialize(distinct.select("label", "size", "id", "tag", "copies", "vector").mapInArrow(place, f"{fields}, home int, cells array<int>"))
    in_cells = placed.withColumn("cell", F.explode("cells")).withColumn("own", F.col("home") == F.col("cell"))
    blocks = in_cells.groupBy("label", "size", "cell").agg(
        F.ceil(F.count_if("own") / BLOCK_ROWS).cast("int").alias("own_blocks"),
        F.ceil(F.count_if(~F.col("own")) / BLOCK_ROWS).cast("int").alias("sent_blocks"),
    ).where("own_blocks > 0")
    spread = F.xxhash64("id", "tag")
    block = F.when(F.col("own"), F.pmod(spread, "own_blocks")).otherwise(F.col("own_blocks") + F.pmod(spread, "sent_blocks"))
    met = F.col("own_blocks") + F.when(F.col("own"), F.col("sent_blocks")).otherwise(0)
    return (
        in_cells.join(blocks, ["label", "size", "cell"])
        .withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )


def _joined(linked: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest id) that join the groups of a table of links."""
    a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, own, other = linked[np.ix_(a, b)], own[a], other[b]
    low, least = own.copy(), other.copy()
    far = np.iinfo(np.int64).max
    while len(a):
        least = np.minimum(least, np.where(linked, low[:, None], far).min(axis=0))
        new = np.minimum(low, np.where(linked, least[None, :], far).min(axis=1))
        if np.array_equal(new, low):
            break
        low = new
    return np.concatenate([own, other]), np.concatenate([low, least])


def _join_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the two blocks of a pair, or within a block that meets itself.

    Rows with ``mates`` count links of the cell's own vectors; rows with
    ``root`` tie vectors of one group together.
    """
    first = pc.equal(table["block"], table["low"])
    low = table.filter(first)
    high = low if table["low"][0] == table["high"][0] else table.filter(pc.invert(first))
    ids, tags, mates = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    tied = root = np.empty(0, np.int64)
    if len(low) and len(high):
        a, b = low["id"].to_numpy(), high["id"].to_numpy()
        linked = _units(low["vector"].combine_chunks()) @ _units(high["vector"].combine_chunks()).T >= cosine
        linked &= (a[:, None] != b) | (low["tag"].to_numpy()[:, None] != high["tag"].to_numpy())
        tied, root = _joined(linked, a, b)
        for side, other, links in ((low, high, linked), (high, low, linked.T))[: 1 if high is low else 2]:
            n = links @ other["copies"].to_numpy()
            counted = (n > 0) & side["own"].to_numpy()
            ids.append(side["id"].to_numpy()[counted])
            tags.append(side["tag"].to_numpy()[counted])
            mates.append(n[counted])
    n = sum(map(len, mates))
    return pa.table(
        {
            "id": np.concatenate([*ids, tied]),
            "tag": np.concatenate([*tags, tied]),
            "mates": pa.concat_arrays([pa.array(np.concatenate(mates)), pa.nulls(len(tied), pa.int64())]),
            "root": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(root)]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row with an id.

    Vectors with the same label and a cosine of at least ``cosine`` are
    linked; ``component_id`` is the smallest id reachable by links.
    """
    tag = [F.xxhash64(F.lit(seed), vector_col) for seed in (1, 2)]
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.when(usable(vector_col), F.col(label_col)).cast("int").alias("label"),
        tag[0].alias("tag"), tag[1].alias("tag_b"), F.col(vector_col).alias("vector"),
    )
    same = ["label", "tag", "tag_b"]
    once = rows.where("label is not null").groupBy("id", *same).agg(F.any_value("vector").alias("vector"))
    distinct = materialize(
        once.groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").cast("array<double>").alias("vector"))
        .withColumn("size", F.size("vector"))
    )
    reach = math.sqrt(2 - 2 * cosine)
    found = materialize(
        _cells(distinct, reach).select("label", "size", "cell", "low", "high", "block", "own", "id", "tag", "copies", "vector")
        .groupBy("label", "size", "cell", "low", "high")
        .applyInArrow(lambda table: _join_block(table, cosine), "id long, tag long, mates long, root long")
    )
    links = found.where("root is not null and root != id").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    classes = connected_components(ends, "id", links)
    counts = found.where("mates is not null").groupBy("id", "tag").agg(F.sum("mates").alias("mates"))
    known = distinct.join(counts, ["id", "tag"], "left").join(classes, "id", "left").select(
        *same, (F.coalesce("mates", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    # Spark splits the partitions of vectors with very many copies.
    return rows.select("id", *same).join(known, same, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and classes of all embeddings at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), cosine=0.98)
