"""The randomised decomposition against the exact one."""

from __future__ import annotations

import numpy as np
import pytest

from mlworks.operators.linalg import randomised_svd


@pytest.mark.parametrize("centre,partitions", [(False, 7), (True, 1)])
def test_randomised_equals_exact(spark, centre, partitions):
    rng = np.random.default_rng(2)
    matrix = np.abs(rng.normal(size=(60, 5)) @ rng.normal(size=(5, 200)) * 10 + rng.normal(size=(60, 200)))
    matrix[matrix < 6] = 0
    matrix[17] = 0
    cells = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))] + [(17, 3, 0.0)]
    entries = spark.createDataFrame(cells, "row long, column long, value double").repartition(partitions)
    found = randomised_svd(entries, 4, centre)
    whole = matrix - matrix.mean(axis=0) if centre else matrix
    left, values, right = np.linalg.svd(whole, full_matrices=False)
    assert np.allclose(found.values, values[:4], rtol=1e-5)
    weights = np.zeros((200, 4))
    for r in found.directions.collect():
        weights[r.column] = r.v
    assert np.allclose(np.abs(np.sum(weights * right[:4].T, axis=0)), 1, atol=1e-4)
    scores = np.array([r.v for r in sorted(found.scores.collect())])
    assert scores.shape == (60, 4) and np.allclose(scores, whole @ weights, atol=1e-6)


def test_rank_below_k_and_nothing(spark):
    entries = spark.createDataFrame([(i, j, float(i + 1)) for i in range(4) for j in range(3)], "row long, column long, value double")
    found = randomised_svd(entries, 3)
    assert np.allclose(found.values, [np.sqrt(3 * 30)])
    for empty in (entries.limit(0), entries.selectExpr("row", "column", "0D AS value")):
        found = randomised_svd(empty, 3)
        assert len(found.values) == 0 and found.scores.count() == empty.select("row").distinct().count()
