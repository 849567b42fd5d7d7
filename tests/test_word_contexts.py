"""Word vectors from contexts against the full matrix, and on planted synonyms."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np

from mlworks.plans import posts


def plain_matrix(texts, min_count=5):
    known = Counter(w for words in texts for w in words)
    texts = [[w for w in words if known[w] >= min_count] for words in texts]
    near = Counter((words[i], words[j]) for words in texts for i in range(len(words))
                   for j in range(max(0, i - 5), min(len(words), i + 6)) if i != j)
    words = sorted((w for w, n in known.items() if n >= min_count), key=lambda w: w.encode())
    at = {w: i for i, w in enumerate(words)}
    counts = np.zeros((len(words), len(words)))
    for (a, b), n in near.items():
        counts[at[a], at[b]] = n
    sums = counts.sum(axis=1)
    with np.errstate(all="ignore"):
        matrix = np.log(counts * counts.sum() / np.outer(sums, sums))
    return words, known, np.where(np.isfinite(matrix) & (matrix > 0), matrix, 0)


def test_vectors_keep_the_matrix(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    words, known, matrix = plain_matrix([r.tokens for r in posts.post_tokens(spark, root).collect()])
    got = {r.word: r for r in posts.word_context_vectors(spark, root).collect()}
    assert list(got) and set(got) == set(words) and all(r.occurrences == known[w] for w, r in got.items())
    vectors = np.array([got[w].vector for w in words])
    best = np.sort(np.linalg.eigvalsh(matrix) ** 2)[::-1][:100].sum()
    assert 0.99 * best <= (vectors ** 2).sum() <= best * (1 + 1e-9)
    products = vectors.T @ matrix @ np.linalg.pinv(matrix) @ vectors  # perpendicular directions: a diagonal remains
    assert np.allclose(products - np.diag(np.diag(products)), 0, atol=1e-6 * products.max())
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -9)
    for i in range(0, len(words), 97):
        if vectors[i].any():
            near = [cosines[i, words.index(w)] for w in got[words[i]].neighbours]
            assert np.allclose(near, np.sort(cosines[i])[::-1][:20], atol=1e-9)


def test_synonyms_come_first_on_any_partitions(spark, tmp_path):
    rng = np.random.default_rng(5)
    topics = [[f"{chr(97 + t)}word{chr(97 + i)}" for i in range(12)] for t in range(6)]
    rows = []
    for i in range(400):
        words = list(rng.choice(topics[i % 6], 30))
        if i % 6 == 0:
            words[10:13] = ["party", ("glad", "happy")[i // 6 % 2], "cake"]
        rows.append((i, "g", f"g/{i}", " ".join(words)))
    frame = spark.createDataFrame(rows, "post_id long, newsgroup string, path string, text string")
    found = []
    for n in (1, 8):
        folder = str(tmp_path / f"{n}")
        frame.repartition(n).write.parquet(f"{folder}/posts.parquet")
        found.append({r.word: r for r in posts.word_context_vectors(spark, folder).collect()})
    one, eight = found
    assert one["happy"].neighbours[0] == "glad" and one["glad"].neighbours[0] == "happy"
    assert one.keys() == eight.keys()
    for word, r in one.items():
        assert len(r.vector) == 100 and len(r.neighbours) == 20 and word not in r.neighbours
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(r.vector, eight[word].vector))
