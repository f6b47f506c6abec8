"""Whiten vectors: uncorrelated components of variance 1, largest variance first.

The centred vectors are the rows of a tall matrix, which is split into an
orthonormal part and a small triangular factor by shifted Cholesky QR.  Each
pass over the data sums one Gram matrix, whose Cholesky factor makes the rows
more nearly orthonormal; a small shift lets the first pass succeed however
close to singular the data are.  Later passes solve the triangular systems of
all factors so far, so errors don't add up.  The singular values and vectors
of the composed factor give variances and components.  Forming the covariance
matrix and splitting it directly would lose half of the digits of the small
ones.

Tasks keep one matrix of the size of a vector squared; rows are never shuffled.

Defined results: null vectors, those with a null or non-finite entry and empty
ones are left out, as are those whose length isn't the most frequent one (of
equally frequent lengths, the largest is taken); repeated rows all count;
components without variance beyond rounding errors aren't returned, so a single vector has none;
extra columns are ignored, and those in ``carry`` may not be called
``component`` or ``whitened``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Passes over the data at most; three make any vectors orthonormal that have variance in all directions.
PASSES = 6

# Largest entry by which the Gram matrix of orthonormal rows may differ from the identity.
CLOSE = 1e-12

# Deviation for each dimension, in parts of the largest component's, that rounding can bring about.
ROUNDING = 1e-14


@dataclass
class Whitening:
    """What ``whiten`` needs to know of the vectors that it was fitted on.

    ``sums`` are the totals of each dimension, ``factors`` the triangular
    factors in the order of their passes and ``turn`` turns orthonormal rows
    into components.  ``explained`` is each component's share of the variance
    and ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    turn: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def orthonormal(self, rows: np.ndarray) -> np.ndarray:
        rows = rows - self.sums / self.n
        for factor in self.factors:
            rows = solved(rows, factor)
        return rows


def usable(vector: Column) -> Column:
    """Whether a vector isn't null and all of its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != infinite))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _sum_of(vectors: DataFrame, size: int, part) -> np.ndarray:
    """The sum over all batches of the ``size`` numbers that ``part`` makes of each one's rows."""

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size)
    for row in sums.toLocalIterator():
        out[row.place] = row.value
    return out


def fit(vectors: DataFrame, vector_col: str, components: int) -> Whitening:
    """Fit on all usable vectors, keeping the ``components`` with the largest variance."""
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n")).where("d > 0")
    most = sizes.orderBy(F.desc("n"), F.desc("d")).first()
    if most is None:
        return Whitening(0, np.zeros(0))
    n, d = most.n, most.d
    rows = rows.where(F.size("vector") == d)
    model = Whitening(n, _sum_of(rows, d, lambda m: m.sum(axis=0)))

    def gram() -> np.ndarray:
        known = model  # as it stands at this pass

        def part(matrix: np.ndarray) -> np.ndarray:
            q = known.orthonormal(matrix)
            return (q.T @ q).ravel()

        total = _sum_of(rows, d * d, part).reshape(d, d)
        return (total + total.T) / 2

    found = gram()
    variance = float(np.trace(found)) / n
    if variance <= 0:
        return model
    composed = np.eye(d)
    for number in range(PASSES):
        shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * float(np.linalg.norm(found, 2))
        try:
            factor = np.linalg.cholesky(found + (shift if number == 0 else 0.0) * np.eye(d)).T
        except np.linalg.LinAlgError:  # directions without variance
            factor = np.linalg.cholesky(found + shift * np.eye(d)).T
        model.factors.append(factor)
        composed = factor @ composed
        found = gram()
        if np.abs(found - np.eye(d)).max() <= CLOSE * d:
            break

    turn, singular, _ = np.linalg.svd(composed)
    # Directions without variance have no length among the orthonormal rows, or only what rounding left there.
    lengths = np.einsum("ij,ik,kj->j", turn, found, turn)
    real = np.flatnonzero((lengths > 0.5) & (singular > ROUNDING * d * singular[0]))[:components]
    covariance = turn[:, real].T @ found @ turn[:, real]
    model.turn = turn[:, real] * np.sqrt(n)
    model.explained = singular[real] ** 2 / n / variance
    model.identity_error = float(np.abs(covariance - np.eye(len(real))).max(initial=0.0))
    return model


def whiten(vectors: DataFrame, vector_col: str, model: Whitening, carry: list[str]) -> DataFrame:
    """The columns ``carry`` with ``component`` (from 1) and ``whitened``: a row for each usable vector and component."""
    held = [f"_c{i}" for i in range(len(carry))]
    usable_rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == len(model.sums)))
    source = usable_rows.select(
        *[F.col(c).alias(n) for c, n in zip(carry, held)], F.col(vector_col).cast("array<double>").alias("_vector")
    )
    added = StructType([StructField("component", IntegerType()), StructField("whitened", DoubleType())])
    schema = StructType(source.schema.fields[:-1] + added.fields)
    types = to_arrow_schema(added).types
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def turned(batches):
        known = shared.value
        k = known.turn.shape[1]
        for batch in batches:
            if not len(batch) or not k:
                continue
            values = known.orthonormal(_matrix(batch.column(len(held)))) @ known.turn
            again = pa.array(np.repeat(np.arange(len(batch)), k))
            numbers = np.tile(np.arange(1, k + 1), len(batch))
            columns = [c.take(again) for c in batch.columns[:-1]]
            columns += [pa.array(numbers, types[0]), pa.array(values.ravel(), types[1])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(turned, schema).toDF(*carry, *added.names)


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 32) -> DataFrame:
    """Every embedding, rounded down to 64ths, on the components with the largest variance.

    ``deviation`` is the exact squared distance of a vector from the mean, in
    units of 1 / n; it is null beyond the range of a long.
    """
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000)))
    rounded = vectors.select("vec_id", steps.alias("x"))
    model = fit(rounded, "x", components)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: F.try_add(a, F.try_multiply(b, b)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whiten(rounded.withColumn("deviation", deviation), "x", model, ["vec_id", "deviation"]).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
