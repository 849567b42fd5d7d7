"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from mlworks.llm import simhash
from mlworks.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "Ä b c d", "x " * 30_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(5):
            edited = list(base)
            edited[rng.randrange(400)] = "edited"
            texts.append("\n".join(edited))
    return texts


def test_groups_equal_all_pairs(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(7 * i + 3, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {7 * i + 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    groups = plain_groups(prints, 2)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(texts) - 20
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(groups.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).columns == ["doc_id", "text", "source"]


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_bit_sliced_distances(distance, size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 2**64, size, dtype="u8")
    values[size // 2:] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, size - size // 2, dtype="u8"))
    left, right = simhash.within_distance(values, simhash.bit_planes(values), size, distance)
    want = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
    assert np.array_equal(left, want[0]) and np.array_equal(right, want[1])


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(50, 60)] + [(55, 55), (None, 3)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 1 for i in range(50, 60)}}
