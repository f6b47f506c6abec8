"""Whitening against the eigenvectors of the covariance matrix, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, label int"


def made_up_vectors(n: int = 500, d: int = 12) -> list[tuple]:
    r = np.random.default_rng(3)
    mixed = r.normal(size=(n, d)) @ r.normal(size=(d, d)) * 0.3
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(mixed.astype(np.float32))]
    odd = [None, [], [None] * d, [float("nan")] + [0.0] * (d - 1), [float("inf")] * d, [0.5] * (d - 1)]
    return rows + [(n + i, v, None, None) for i, v in enumerate(odd)] + [rows[4], rows[4], (None, rows[5][1], "x", 1)]


def test_embeddings_equal_a_direct_solution(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = [(i, v) for i, v, *_ in rows if v and len(v) == 12 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in kept], np.float32).astype(float)) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = centred @ vectors / np.sqrt(values)

    got = whitening.whitened_embeddings(spark, str(tmp_path), components=8).collect()
    assert len(got) == 8 * n
    by_id: dict = {}
    for r in got:
        by_id.setdefault((r.vec_id, r.component), []).append(r)
    signs = np.sign([by_id[0, k + 1][0].whitened * want[0, k] for k in range(8)])
    for (i, _), row, exact in zip(kept, want, (n * x - sums) ** 2):
        for k in range(8):
            for r in by_id[i, k + 1]:
                assert r.whitened == pytest.approx(signs[k] * row[k], abs=1e-8)
                assert r.deviation == int(exact.sum()) and r.n == n
                assert r.explained == pytest.approx(values[k] / np.trace(centred.T @ centred / n))
                assert r.identity_error < 1e-9


def test_nearly_dependent_and_constant_dimensions(spark):
    r = np.random.default_rng(5)
    a = r.normal(size=(300, 3))
    rows = np.column_stack([a, a[:, 0] + 1e-5 * r.normal(size=300), np.full(300, 7.0), 1e4 * a[:, 1] + a[:, 2]])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, v array<double>")
    model = whitening.fit(table, "v", 6)
    assert len(model.explained) == 4
    assert model.identity_error < 1e-6
    back = whitening.whiten(table, "v", model, ["id"]).groupBy("component").agg(
        F.avg("whitened").alias("mean"), F.avg(F.col("whitened") ** 2).alias("square")
    )
    for row in back.collect():
        assert row["mean"] == pytest.approx(0, abs=1e-6) and row["square"] == pytest.approx(1, abs=1e-6)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        table = spark.createDataFrame(rows, "id long, v array<double>")
        assert whitening.whiten(table, "v", whitening.fit(table, "v", 2), ["id"]).collect() == []
