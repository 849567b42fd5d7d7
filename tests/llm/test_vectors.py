"""Near-duplicate vectors and exact search against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mlworks.llm import metric_tree, near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, copies string"


def invented_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16), i % 3) for i in range(300)]
    base = rng.normal(size=16)
    rows += [(300 + i, base + rng.normal(size=16) * 0.15, 1) for i in range(200)]
    rows += [(600 + i, rows[i % 5][1] * (1 + i), i % 3) for i in range(60)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [], [1.0, 2.0], [1.0, 2.0]]
    return ([(i, [float(np.float32(x)) for x in v], label, None) for i, v, label in rows]
            + [(800 + i, v, 1, None) for i, v in enumerate(odd)] + [(900, [1.0] * 16, None, None), (901, [1.0] * 16, None, None)])


def plain_links(rows, limit):
    links = {i: set() for i, *_ in rows}
    usable = [(i, np.array(v, float), label) for i, v, label, _ in rows
              if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for i, v, a in usable:
        for j, w, b in usable:
            if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= limit:
                links[i].add(j)
                links[j].add(i)
    return links


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_links_equal_all_pairs(spark, monkeypatch, block_rows):
    rows = invented_vectors()
    whole = near_vectors._cells
    monkeypatch.setattr(near_vectors, "_cells", lambda d, shared, _: whole(d, shared, block_rows))
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), pivots=32).collect()}
    links = plain_links(rows, 0.98)
    assert set(got) == set(links)
    found, there = sum(r.n_links for r in got.values()), sum(map(len, links.values()))
    assert there > 5000 and 0.99 * there <= found <= there
    assert all(r.n_links <= len(links[i]) for i, r in got.items())
    for i, r in got.items():
        reached, border = {i}, [i]
        while border:
            border = [j for b in border for j in links[b] if j not in reached and not reached.add(j)]
        assert r.component_id == min(reached)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    data = rng.integers(-9, 9, (700, 6))
    data[300:500] = data[7]
    data[600] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = metric_tree.top_inner_products(frame, F.col("vec_id") % 7 == 0, 5, tree_rows=300).collect()
    want = []
    for q in range(0, 700, 7):
        scores = data @ data[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_quantised_and_empty(spark):
    rows = [(1, [0.5, -0.001], 0, ""), (2, [float("nan"), 1.0], 0, ""), (3, None, 0, "")]
    frame = spark.createDataFrame(rows, VECTORS)
    assert [r[0] for r in frame.select(metric_tree.quantised(F.col("embedding"))).collect()] == [[128, -1], None, None]
    empty = frame.limit(0)
    assert near_vectors.near_duplicate_vectors(empty).collect() == []
    assert metric_tree.top_inner_products(empty.withColumn("vector", F.col("embedding")), F.lit(True)).collect() == []
