"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.batches import whole_groups
from mlworks.llm.near_vectors import usable
from mlworks.operators.ranking import top_k_per_group
from mlworks.session import ship_package, table_path

TREE_ROWS = 8192
PAGE_ROWS = 128
FAN_OUT = 12


@dataclass
class Page:
    """A node: its entries with their distance to the page's centre and, for inner pages, their radius."""

    points: np.ndarray
    to_centre: np.ndarray
    radius: np.ndarray
    children: list[Page] | None
    rows: np.ndarray


class MetricTree:
    """An M-tree over integer vectors, searched best-first for the largest inner products.

    With an added coordinate that brings all vectors to the same length, the
    largest inner product is the smallest Euclidean distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS):
        self._ids, self._vectors, self._page_rows = ids, vectors.astype(np.float64), page_rows
        squares = (self._vectors ** 2).sum(axis=1)
        self._length = float(squares.max())
        self._points = np.column_stack([self._vectors, np.sqrt(self._length - squares)])
        self._root = self._build(np.arange(len(ids)), self._points.mean(axis=0))

    def _build(self, rows: np.ndarray, centre: np.ndarray) -> Page:
        points = self._points[rows]
        if len(rows) <= self._page_rows:
            return Page(points, _distance(points, centre), np.zeros(len(rows)), None, rows)
        # Centres far from each other: each next one is the farthest point so far.
        chosen, nearest = [int(_distance(points, centre).argmax())], np.zeros(len(rows), dtype=np.int64)
        least = _distance(points, points[chosen[0]])
        while len(chosen) < FAN_OUT and least.max() > 0:
            chosen.append(int(least.argmax()))
            found = _distance(points, points[chosen[-1]])
            nearest[found < least] = len(chosen) - 1
            least = np.minimum(least, found)
        groups = [(points[c], rows[nearest == i]) for i, c in enumerate(chosen)]
        if len(chosen) == 1:  # copies of one point
            groups = [(points[0], part) for part in np.array_split(rows, -(-len(rows) // self._page_rows))]
        centres = np.array([c for c, _ in groups])
        radius = np.array([_distance(self._points[part], c).max() for c, part in groups])
        return Page(centres, _distance(centres, centre), radius, [self._build(part, c) for c, part in groups], rows)

    def search(self, own_id: int, vector: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` besides ``own_id``; ties go to the smaller id.

        Pages are opened in order of the least distance they can hold. An
        entry whose stored distance to its page's centre already places it
        too far, by the triangle inequality, is never compared.
        """
        query = np.append(vector.astype(np.float64), 0.0)
        base = float(query @ query) + self._length
        slack = 1e-9 * (base + 1)
        best: list[tuple[float, int]] = []
        limit = np.inf
        waiting = [(0.0, 0, self._root, None)]
        opened = 0
        while waiting and waiting[0][0] <= limit:
            _, _, page, to_centre = heapq.heappop(waiting)
            left = np.arange(len(page.points))
            if to_centre is not None and limit < np.inf:
                left = np.flatnonzero(np.abs(to_centre - page.to_centre) - page.radius <= limit)
            if page.children is None:
                rows = page.rows[left]
                scores = self._vectors[rows] @ query[:-1]
                if len(best) == k:
                    good = scores >= best[0][0]
                    rows, scores = rows[good], scores[good]
                for score, i in zip(scores.tolist(), self._ids[rows].tolist()):
                    if i != own_id:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -i))
                if len(best) == k:
                    limit = np.sqrt(max(base - 2 * best[0][0], 0) + slack)
            else:
                found = _distance(page.points[left], query)
                for i, d in zip(left.tolist(), found.tolist()):
                    least = d - page.radius[i] - slack ** 0.5 * 1e-3
                    if least <= limit:
                        opened += 1
                        heapq.heappush(waiting, (max(least, 0.0), opened, page.children[i], d))
        return [(int(score), -i) for score, i in sorted(best, reverse=True)]


def _distance(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, tree_rows: int = TREE_ROWS) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest integer inner product.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of integers below
    2^31 whose inner products stay below 2^53; ``is_query`` selects the
    queries, and all rows are candidates. Returns ``(query_id, rank, vec_id,
    score)``, ties to the smaller ``vec_id``; fewer than ``k`` rows where
    there are no more. Rows with a null vector take no part, and vectors of
    different length are not compared.

    Candidates are dealt into trees of about ``tree_rows`` rows. Every query
    visits every tree, streaming past it, and the trees' answers are merged.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where("vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<int>").alias("vector"), is_query.alias("asks"))
    trees = -(-rows.count() // tree_rows) or 1
    members = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(trees)).alias("tree"), F.lit(0).alias("asks"),
                          "vec_id", "vector")
    queries = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree"),
                                        F.lit(1).alias("asks"), "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: MetricTree | None = None
        for table, bounds in whole_groups(batches, ["key", "asks"], 1):
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = table.slice(start, end - start)
                ids = part.column("vec_id").to_numpy()
                values = part.column("vector").combine_chunks()
                data = values.flatten().to_numpy().reshape(len(ids), -1)
                if not part.column("asks")[0].as_py():
                    tree, key = MetricTree(ids, data), part.column("key")[0].as_py()
                elif tree is not None and key == part.column("key")[0].as_py():
                    found = [(q, i, s) for q, v in zip(ids.tolist(), data) for s, i in tree.search(q, v, k)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                                     [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])

    found = (members.unionByName(queries).withColumn("key", F.xxhash64("tree", F.size("vector")))
             .repartition("key").sortWithinPartitions("key", "asks")
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def quantised(vector: Column, scale: int = 256) -> Column:
    """Integers ``floor(scale * x)``; null for a vector with a null or non-finite component."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_inner_products(vectors.select("vec_id", quantised(F.col("embedding")).alias("vector")),
                              F.col("vec_id") % 50 == 0)
