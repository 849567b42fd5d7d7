"""Distinct values, seeded samples and splits.

Keyed variants draw from a 64-bit hash of the seed and the key columns, so a
row's fate depends only on its key: the same rows come out however the table
is partitioned, ordered or re-read after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def unit_hash(seed: int, key: Sequence[str | Column]) -> Column:
    """A value in [0, 1) from the hash of ``seed`` and ``key``; stable across runs."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) if isinstance(k, str) else k for k in key])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(_TWO_63)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, replace: bool = False,
                key: Sequence[str] | None = None) -> DataFrame:
    """Seeded sample; with ``key`` each row is kept by a Bernoulli draw of its key hash."""
    if key:
        if replace:
            raise ValueError("keyed sampling is without replacement")
        return df.where(unit_hash(seed, key) < F.lit(fraction))
    return df.sample(withReplacement=replace, fraction=fraction, seed=seed)


def assign_parts(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
                 key: Sequence[str], part: str = "part") -> DataFrame:
    """Label each row with a part chosen by the hash of its key and the weights."""
    total = float(sum(weights))
    u = unit_hash(seed, key)
    edge = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = (F.when(u < F.lit(edge), F.lit(name)) if expr is None
                else expr.when(u < F.lit(edge), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part, expr)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 12345,
                 key: Sequence[str] | None = None) -> list[DataFrame]:
    """Disjoint parts with the given weights; keyed splits are stable under repartitioning."""
    if not key:
        return df.randomSplit(list(weights), seed=seed)
    names = [f"p{i}" for i in range(len(weights))]
    labelled = assign_parts(df, weights, names, seed, key, "__part")
    return [labelled.where(F.col("__part") == n).drop("__part") for n in names]


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42
                  ) -> tuple[DataFrame, DataFrame]:
    """A test sample by key and, as training, every other row by anti-join on the key."""
    test = df.where(unit_hash(seed, [key]) < F.lit(fraction))
    train = df.join(test.select(key).distinct(), key, "left_anti")
    return train, test
