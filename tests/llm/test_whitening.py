"""Whitened embeddings against a plain computation over exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, white string"


def plain_covariance(rows: list[list[int]]) -> list[list[Fraction]]:
    n, size = len(rows), len(rows[0])
    mean = [Fraction(sum(r[i] for r in rows), n) for i in range(size)]
    return [[sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in rows) / n for j in range(size)] for i in range(size)]


def vectors(count: int, size: int = 6) -> list[list[float]]:
    draw = random.Random(5)
    mix = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(size)]
    return [[sum(a * b for a, b in zip(m, g)) for m in mix]
            for g in ([draw.gauss(0.2, 1) for _ in range(size)] for _ in range(count))]


def test_matches_exact_fractions(spark, tmp_path):
    good = vectors(300)
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0] * 3, [1e30] * 6]
    rows = [(i, v, "clash") for i, v in enumerate(good + good[:40] + odd)] + [(None, good[0], None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 4 * 341 and {r.component for r in got} == {1, 2, 3, 4}

    whole = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in enumerate(good)}
    fit = [list(x) for x in {tuple(x) for x in whole.values()}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    exact = plain_covariance(fit)
    matrix = np.array(exact, dtype=float)
    variances, directions = np.linalg.eigh(matrix)
    strongest = np.argsort(-variances)[:4]
    for r in got:
        if r.vec_id is None or r.vec_id >= 300:
            continue
        x, k = whole[r.vec_id], strongest[r.component - 1]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        centred = [float(Fraction(n * c - s, n)) for c, s in zip(x, sums)]
        assert abs(r.whitened) == pytest.approx(abs(float(directions[:, k] @ centred) / math.sqrt(variances[k])), abs=1e-9)
        assert r.explained == pytest.approx(variances[k] / np.trace(matrix), rel=1e-9)
        assert r.identity_error < 1e-9


def test_covariance_is_exact_for_large_entries(spark):
    rows = [[2 ** 30 + i * i, 2 ** 30 - 3 * i, i % 7] for i in range(50)]
    frame = spark.createDataFrame([(0, [c / 256 for c in r], "") for r in rows], "vec_id long, embedding array<double>, white string")
    model = whitening.fit(frame, "embedding", components=3)
    variances = np.linalg.eigvalsh(np.array(plain_covariance(rows), dtype=float))[::-1]
    assert model.n == 50 and model.variances == pytest.approx(variances, rel=1e-9)


def test_few_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.fit(empty, "embedding") is None
    same = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], SCHEMA)
    model = whitening.fit(same, "embedding")
    assert model.n == 1 and len(model.variances) == 0
    assert [r.w.whitened for r in same.select(whitening.whiten(F.col("embedding"), model).alias("w")).collect()] == [[], []]
    two = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA)
    model = whitening.fit(two, "embedding")
    assert sorted(r.w.whitened[0] for r in two.select(whitening.whiten(F.col("embedding"), model).alias("w")).collect()) == [-1, 1]


def test_no_usable_vector_gives_no_row(spark, tmp_path):
    spark.createDataFrame([(1, None, "")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0
