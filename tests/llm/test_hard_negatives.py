"""Mined negatives against all products, and the recursive product against plain integers."""

from __future__ import annotations

import numpy as np
import pytest

from mlworks.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, anchor boolean, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 34), (70, 64, 200), (129, 33, 47)])
@pytest.mark.parametrize("size", [300, 2**28])
def test_strassen_is_exact(shape, size):
    rng = np.random.default_rng(3)
    left = rng.integers(-size, size, shape[:2])
    right = rng.integers(-size, size, shape[1:])
    assert (hard_negatives.strassen(left, right) == left @ right).all()


def plain(rows, positives=5, negatives=3):
    known = [(i, label, v) for i, label, v, *_ in rows if label is not None and v and None not in v]
    asks = {i for i, _, _, anchor, _ in rows if anchor}
    out = []
    for a, label, v in known:
        if a not in asks:
            continue
        scores = sorted((-int(np.dot(v, w)), i, other) for i, other, w in known if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [(s, i) for s, i, other in scores if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(window[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [8192, 50])
def test_negatives_equal_all_products(spark, tile_rows):
    rng = np.random.default_rng(8)
    data = rng.integers(-5, 9, (500, 5))
    data[200:300] = data[3]
    rows = [(i, int(min(i % 11, 4)), v.tolist(), i % 9 == 0, "x") for i, v in enumerate(data)]
    rows += [(900, None, [1] * 5, True, None), (909, 1, None, True, None), (918, 1, [1, None, 1, 1, 1], True, None),
             (927, 1, [], True, None), (936, 1, [3, 4], True, None), (937, 1, [3, 4], None, None), (938, 2, [3, 3], False, None),
             (945, 77, [1] * 5, True, None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows)
    want = plain(rows)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
