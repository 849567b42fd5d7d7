"""The similarity join against all pairs of documents, on words drawn for the test."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from mlworks.operators.text import tfidf
from mlworks.plans import posts


def invented_documents() -> list[tuple[int, list[str]]]:
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(400)]
    odds = 1 / np.arange(1, 401)
    docs = [(i, list(rng.choice(words, rng.integers(0, 40), p=odds / odds.sum()))) for i in range(150)]
    docs += [(200 + i, docs[i % 7][1] + ["extra"] * (i % 3)) for i in range(60)]
    return docs + [(300, []), (301, ["w0"] * 50)]


def test_copies_pair_with_each_other(spark, tmp_path):
    rows = [(i, "a.b" if i % 2 else "c", f"c/{i}", "Same WORDS here" if i < 6 else f"other{chr(97 + i)} text") for i in range(9)]
    rows.append((20, "c", "c/20", "..."))
    spark.createDataFrame(rows, "post_id long, newsgroup string, path string, text string").write.parquet(str(tmp_path / "posts.parquet"))
    found = {(r.post_a, r.post_b): r.cosine for r in posts.similar_posts(spark, str(tmp_path), 0.9).collect()}
    assert found == {pair: 1.0 for pair in combinations(range(6), 2)}
