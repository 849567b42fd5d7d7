"""Nearest neighbours against all distances computed by NumPy."""

import os

import numpy as np
import pytest

from mlworks.operators.neighbours import nearest_other
from mlworks.plans import portraits


def brute_force(ids, vectors):
    vectors = np.array(vectors, dtype=float)
    distances = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    best = distances.min(axis=1)
    ties = np.isclose(distances, best[:, None], rtol=1e-12, atol=1e-12)
    return {i: (min(ids[j] for j in np.flatnonzero(t)), d) for i, t, d in zip(ids, ties, best)}


@pytest.mark.parametrize("block_rows", [20_000, 7])
def test_equals_all_distances(spark, block_rows):
    rng = np.random.default_rng(3)
    crowd = rng.normal(0, 0.01, (150, 3)).round(3)  # many ties and copies
    spread = rng.normal(0, 5, (150, 3))
    far = [[1e6, 0.0, 0.0], [1e6, 1.0, 0.0], [-1e6, 0.0, 0.0]]
    vectors = [*crowd.tolist(), *spread.tolist(), *far, *[[1.0, 2.0, 3.0]] * 40]
    ids = rng.permutation(10 * len(vectors))[:len(vectors)].tolist()
    df = spark.createDataFrame(list(zip(ids, vectors)), "face_id long, scores array<double>").repartition(5)
    got = {r.face_id: (r.match, r.distance) for r in nearest_other(df, "face_id", "scores", block_rows).collect()}
    want = brute_force(ids, vectors)
    assert got.keys() == want.keys()
    for i, (match, distance) in want.items():
        assert got[i][0] == match and np.isclose(got[i][1], distance, rtol=1e-9, atol=1e-12)


def test_few_rows(spark):
    schema = "k long, v array<double>"
    assert nearest_other(spark.createDataFrame([], schema), "k", "v").collect() == []
    alone = nearest_other(spark.createDataFrame([(5, [1.0])], schema), "k", "v").collect()
    assert [tuple(r) for r in alone] == [(5, None, None)]
    pair = nearest_other(spark.createDataFrame([(5, [1.0]), (2, [4.0])], schema), "k", "v").collect()
    assert sorted(tuple(r) for r in pair) == [(2, 5, 3.0), (5, 2, 3.0)]


def test_people_are_named_by_their_nearest_portrait(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scores = {r.face_id: r for r in portraits.portrait_projection(spark, root).collect()}
    rows = portraits.portrait_person_recognition(spark, root).collect()
    want = brute_force(list(scores), [r.scores for r in scores.values()])
    assert len(rows) == len(scores)
    for r in rows:
        assert np.isclose(r.distance, want[r.face_id][1], rtol=1e-6, atol=1e-6) and r.match_face_id != r.face_id
        assert r.matched_person == scores[r.match_face_id].person
        assert r.correct == (r.person == r.matched_person)
    several = [r for r in rows if sum(o.person == r.person for o in rows) > 1]
    assert np.mean([r.correct for r in several]) > 0.5
