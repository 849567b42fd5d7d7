"""Hard negatives for contrastive training, from exact integer products of anchors and candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.llm.batches import bounded_groups
from mlworks.llm.scratch import SavedTable
from mlworks.llm.skew import join_facts
from mlworks.operators.ranking import top_k_per_group
from mlworks.session import ship_package

TILE_ROWS = 8192
ANCHORS_AT_ONCE = 256
LEAF = 32
NONE = np.iinfo(np.int64).min

#: Rows of a tile's heaps: row of the anchor, place of the question among the anchor's, row of the candidate, score.
Heaps = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices with seven half-size products in place of eight.

    Odd sides are padded with zeros. All sums are integer additions, which
    stay right modulo 2^64, so the result is exact if its entries fit in 64
    bits.
    """
    (rows, inner), columns = left.shape, right.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _small_product(left, right)
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    r, k, c = left.shape[0] // 2, left.shape[1] // 2, right.shape[1] // 2
    a, b, d, e = left[:r, :k], left[:r, k:], left[r:, :k], left[r:, k:]
    f, g, h, i = right[:k, :c], right[:k, c:], right[k:, :c], right[k:, c:]
    p1, p2, p3 = strassen(a + e, f + i), strassen(d + e, f), strassen(a, g - i)
    p4, p5 = strassen(e, h - f), strassen(a + b, i)
    p6, p7 = strassen(d - a, f + g), strassen(b - e, h + i)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c] = p1 + p4 - p5 + p7
    product[:r, c:] = p3 + p5
    product[r:, :c] = p2 + p4
    product[r:, c:] = p1 - p2 + p3 + p6
    return product[:rows, :columns]


def _small_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In floating point where no sum can reach 2^53, so that every one is exact; else in integers."""
    largest = [float(np.abs(side.astype(np.float64)).max(initial=0)) for side in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2.0 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest allowed scores; ties go to the first column."""
    left = np.where(allowed, scores, NONE)
    rows, columns = [], []
    for _ in range(min(k, scores.shape[1])):
        best = left.argmax(axis=1)
        some = np.flatnonzero(np.take_along_axis(left, best[:, None], axis=1)[:, 0] != NONE)
        rows.append(some)
        columns.append(best[some])
        left[some, best[some]] = NONE
    return np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), np.concatenate(
        [*columns, np.empty(0, np.int64)]).astype(np.int64)


def _tiles(candidates: DataFrame, anchors: DataFrame, heaps: Callable[[np.ndarray, pa.Table, pa.Table], Iterator[Heaps]],
           question: str) -> DataFrame:
    """Multiply the anchors and candidates of each ``tile`` and keep what ``heaps`` selects.

    A tile's candidates are held; its anchors stream past in parts, so a task
    needs the same memory however many anchors there are.
    """
    ship_package(candidates.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        matrix = tile = None
        for table, bounds, _ in bounded_groups(batches, ["tile", "asks"], ANCHORS_AT_ONCE, TILE_ROWS):
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = table.slice(start, end - start)
                key = part.column("tile")[0].as_py()
                if key != tile:
                    tile, held, matrix = key, [], None
                if not part.column("asks")[0].as_py():
                    held.append(part)
                    continue
                if matrix is None and held:
                    rows = pa.concat_tables(held).sort_by("vec_id").combine_chunks()
                    held, matrix = [rows], np.ascontiguousarray(_matrix(rows).T)
                if matrix is None:
                    continue
                for at in range(0, part.num_rows, ANCHORS_AT_ONCE):
                    asking = part.slice(at, ANCHORS_AT_ONCE).combine_chunks()
                    scores = strassen(_matrix(asking), matrix)
                    ids, others = asking.column("vec_id").to_numpy(), held[0].column("vec_id").to_numpy()
                    for row, which, column, score in heaps(scores, asking, held[0]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, pa.int64()) for x in (ids[row], which, others[column], score)],
                            names=["anchor_id", question, "vec_id", "score"])

    columns = ["tile", "asks", "vec_id", "label", "vector", "positive_ids", "positive_scores"]
    none = F.array().cast("array<long>")
    rows = (candidates.withColumns({"asks": F.lit(0), "positive_ids": none, "positive_scores": none}).select(columns)
            .unionByName(anchors.withColumn("asks", F.lit(1)).select(columns)))
    return (rows.repartition("tile").sortWithinPartitions("tile", "asks")
            .mapInArrow(run, f"anchor_id long, {question} long, vec_id long, score long"))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(table.num_rows, -1)


def _positives(rows: DataFrame, k: int, tile_rows: int) -> DataFrame:
    """``(anchor_id, vec_id, score)``: each anchor's best other rows of its label, searched label by label."""
    kinds = ["label", F.size("vector")]
    grouped = rows.withColumn("kind", F.xxhash64(*kinds))
    sizes = SavedTable(grouped.groupBy("kind").agg(F.count(F.lit(1)).alias("copies")), "label-sizes")
    counted = join_facts(grouped, sizes.df, "kind", F.col("vec_id")).withColumn("tiles", F.ceil(F.col("copies") / tile_rows))
    candidates = counted.withColumn("tile", F.xxhash64("kind", F.pmod(F.xxhash64("vec_id"), F.col("tiles"))))
    none = F.array().cast("array<long>")
    anchors = (counted.where("anchor").withColumns({"positive_ids": none, "positive_scores": none})
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
               .withColumn("tile", F.xxhash64("kind", "part")))

    def heaps(scores: np.ndarray, asking: pa.Table, held: pa.Table) -> Iterator[Heaps]:
        others = asking.column("vec_id").to_numpy()[:, None] != held.column("vec_id").to_numpy()
        others &= asking.column("label").to_numpy()[:, None] == held.column("label").to_numpy()
        row, column = best_columns(scores, others, k)
        yield row, np.zeros(len(row), np.int64), column, scores[row, column]

    found = _tiles(candidates, anchors, heaps, "question")
    return top_k_per_group(found, ["anchor_id"], [F.desc("score"), F.asc("vec_id")], k)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   tile_rows: int = TILE_ROWS) -> DataFrame:
    """For every anchor and positive, the best rows of other labels whose score lies in the positive's window.

    ``vectors`` needs ``vec_id``, ``label``, ``vector`` (an array of longs)
    and ``anchor`` (whether the row is one); other columns are ignored. A
    row's score is its inner product with the anchor. An anchor's positives
    are its best ``positives`` other rows of the same label; a window reaches
    from ``least`` to ``most`` percent of the positive's score. Ties go to
    the smaller ``vec_id``, which tells rows apart: a repeated one is not
    another row. Returns ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``; anchors or windows without rows give
    none. Rows with a null label or vector, or a null component, take no
    part, and vectors of different length are not compared. Scores must stay
    below 2^63 and those of positives below 2^56.

    Candidates lie in tiles, which anchors visit in blocks. Each tile keeps a
    heap of the best rows for every positive or window; heaps are merged
    before and after the shuffle.
    """
    rows = (vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", F.isnotnull))
            .select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "vector",
                    F.coalesce("anchor", F.lit(False)).alias("anchor"))
            .where(F.size("vector") > 0))
    best = SavedTable(_positives(rows, positives, tile_rows), "positives").df
    known = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    tiles = -(-rows.count() // tile_rows) or 1
    candidates = rows.withColumn("tile", F.xxhash64(F.size("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(tiles))))
    anchors = (rows.where("anchor").join(known, F.col("vec_id") == F.col("anchor_id"))
               .withColumns({"positive_ids": F.col("best.vec_id"), "positive_scores": F.col("best.score")})
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
               .withColumn("tile", F.xxhash64(F.size("vector"), F.col("part"))))

    def heaps(scores: np.ndarray, asking: pa.Table, held: pa.Table) -> Iterator[Heaps]:
        differ = asking.column("label").to_numpy()[:, None] != held.column("label").to_numpy()
        ids, bounds = asking.column("positive_ids").to_pylist(), asking.column("positive_scores").to_pylist()
        for n in range(max(map(len, ids))):
            having = np.array([i for i, known in enumerate(ids) if len(known) > n])
            of = np.array([bounds[i][n] for i in having])
            low, high = -(-least * of // 100), most * of // 100
            found = scores[having]
            row, column = best_columns(
                found, differ[having] & (found >= low[:, None]) & (found <= high[:, None]), negatives)
            yield having[row], np.array([ids[i][n] for i in having])[row], column, found[row, column]

    found = _tiles(candidates, anchors, heaps, "positive_id")
    chosen = top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("vec_id")], negatives)
    scored = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (chosen.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(scored, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
