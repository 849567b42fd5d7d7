"""Detected categories against the distinct values of every dimension."""

from __future__ import annotations

import numpy as np

from mlworks.operators.features import detect_categories, renumber_categories


def test_only_dimensions_with_few_values_are_renumbered(spark):
    rng = np.random.default_rng(3)
    data = np.column_stack([rng.choice([3.0, -1.0, 0.0], 500), rng.choice([5.0, 2.0, 9.0, 7.0], 500), rng.integers(0, 5, 500),
                            rng.normal(size=500), np.full(500, -0.0), np.arange(500) == 499])
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)], "id long, v array<double>").repartition(7)
    found = detect_categories(frame, "v")
    assert sorted(map(tuple, found.collect())) == [
        (0, True, [0.0, -1.0, 3.0]), (1, True, [2.0, 5.0, 7.0, 9.0]), (2, False, []), (3, False, []), (4, True, [0.0]), (5, True, [0.0, 1.0])]
    got = np.array([r.v for r in renumber_categories(frame, "v", found).orderBy("id").collect()])
    assert (got[:, 2:] == data[:, 2:]).all()
    assert (np.array([0.0, -1.0, 3.0])[got[:, 0].astype(int)] == data[:, 0]).all()
    assert (np.array([2.0, 5.0, 7.0, 9.0])[got[:, 1].astype(int)] == data[:, 1]).all()
