"""Exact nearest neighbours of all rows, found without comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.session import ship_package, written_once

BLOCK_ROWS = 20_000
CELLS_AT_ONCE = 1 << 22  # distances that a task holds at a time
FOUND = "id long, match long, distance double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``; exactly 0 between equal rows."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += np.square(x[:, None] - y[None, :])
    return np.sqrt(total)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)


def _slices(rows: int, width: int) -> Iterator[slice]:
    step = max(CELLS_AT_ONCE // max(width, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest target of every query; each block's targets come first, by id, and its queries stream past."""
    place, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("cell", "block", "part", "query")], axis=1)
        starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1 if len(keys) else []
        for start, end in zip([0, *starts], [*starts, len(keys)]):
            if start == end:
                continue
            *here, query = keys[start].tolist()
            if here != place:
                place, held = here, []
            part = batch.slice(start, end - start)
            ids, vectors = part.column("id").to_numpy(), _vectors(part)
            if not query:
                held.append((ids, vectors))
                continue
            if len(held) > 1:
                held = [tuple(np.concatenate(column) for column in zip(*held))]
            for rows in _slices(len(ids), len(held[0][0])) if held else ():
                distances = _distances(vectors[rows], held[0][1])
                distances[ids[rows][:, None] == held[0][0][None, :]] = np.inf
                best = distances.argmin(axis=1)
                nearest = distances[np.arange(len(best)), best]
                known = np.isfinite(nearest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows][known]), pa.array(held[0][0][best[known]]), pa.array(nearest[known])],
                    names=["id", "match", "distance"])


def _nearest_in_cells(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Nearest target in the cell that each query asks. Crowded cells are cut into blocks on both sides."""
    def dealt(df: DataFrame, own: str, other: str, query: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.col("blocks")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("cell", "block", "part", F.lit(query).alias("query"), "id", "v"))

    order = ["cell", "block", "part", "query", "id"]
    return (dealt(targets, "block", "part", 0).unionByName(dealt(queries, "part", "block", 1))
            .repartition("cell", "block", "part").sortWithinPartitions(*order).mapInArrow(_search, FOUND))


def _nearest_distinct(points: DataFrame, asked, block_rows: int) -> DataFrame:
    """``(id, match, distance)`` for the points where ``asked`` holds; no two points have the same ``v``.

    Every point belongs to the cell of its nearest pivot, one of about as many
    points as the square root of their number. The nearest point in the own
    cell bounds the distance; other cells are searched only if the triangle
    inequality lets them hold a nearer one.
    """
    ship_package(points.sparkSession)
    n = points.count()
    if n < 2:
        return points.sparkSession.createDataFrame([], FOUND)
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(math.isqrt(n) + 1).select("v").collect()
    pivots = np.array([r["v"] for r in chosen], dtype=float).reshape(len(chosen), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch)
            for rows in _slices(len(vectors), len(pivots)):
                distances = _distances(vectors[rows], pivots)
                cells = distances.argmin(axis=1)
                part = batch.slice(rows.start, len(cells))
                yield (part.append_column("cell", pa.array(cells.astype(np.int64)))
                       .append_column("away", pa.array(distances[np.arange(len(cells)), cells])))

    placed = written_once(points.withColumn("asked", asked).select("id", "v", "asked").mapInArrow(
        place, "id long, v array<double>, asked boolean, cell long, away double"), "neighbours", "cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"), F.max("away").alias("radius"))
    targets = placed.join(F.broadcast(sizes), "cell")  # at most one row a pivot
    queries = targets.where("asked")
    near = written_once(_nearest_in_cells(queries, targets).groupBy("id").agg(F.min(F.struct("distance", "match")).alias("best")),
                        "neighbours", "own-cell")
    radius = np.full(len(pivots), -np.inf)
    for row in sizes.collect():
        radius[row["cell"]] = row["radius"]

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = _vectors(batch), batch.column("cell").to_numpy()
            bound, away = batch.column("bound").to_numpy(), batch.column("away").to_numpy()
            for rows in _slices(len(vectors), len(pivots)):
                distances = _distances(vectors[rows], pivots)
                apart = np.maximum(_distances(pivots[own[rows]], pivots), 1e-300)
                least = np.maximum(distances - radius, (distances - away[rows, None]) * (distances + away[rows, None]) / (2 * apart))
                slack = 1e-9 * (1 + distances)  # for rounding
                asks = (least <= bound[rows, None] + slack) & np.isfinite(radius)
                asks[np.arange(len(asks)), own[rows]] = False
                row, cell = np.nonzero(asks)
                part = batch.select(["id", "v"]).slice(rows.start, len(asks)).take(pa.array(row))
                yield part.append_column("cell", pa.array(cell.astype(np.int64)))

    bounded = queries.join(near, "id", "left").select(
        "id", "v", "cell", "away", F.coalesce("best.distance", F.lit(math.inf)).alias("bound"))
    wider = bounded.mapInArrow(widen, "id long, v array<double>, cell long").join(F.broadcast(sizes), "cell")
    found = near.select("id", "best.match", "best.distance").unionByName(_nearest_in_cells(wider, targets))
    return (found.groupBy("id").agg(F.min(F.struct("distance", "match")).alias("best"))
            .select("id", "best.match", "best.distance"))


def nearest_other(df: DataFrame, key: str, vec: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(key, match, distance)``: each row's nearest other row by Euclidean distance, ties to the smaller key.

    ``key`` is a unique integer and ``vec`` an ``array<double>`` of one length
    without NULLs. Rows with equal vectors match each other at distance 0 and
    count as one point in the search, so large groups of copies cost little. A
    row without any other has NULLs.
    """
    rows = written_once(df.select(F.col(key).cast("long").alias("id"), F.col(vec).alias("v")), "neighbours", "rows")
    points = written_once(rows.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "neighbours", "points")
    copied = points.where("copies > 1").select("v", F.col("id").alias("first"))
    copies = rows.join(copied, "v").select("id", "first")
    seconds = copies.where("id != first").groupBy("first").agg(F.min("id").alias("second"))
    same = (copies.join(seconds, "first")
            .select("id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("match"),
                    F.lit(0.0).alias("distance")))
    found = same.unionByName(_nearest_distinct(points, F.col("copies") == 1, block_rows))
    return rows.select("id").join(found, "id", "left").withColumnRenamed("id", key)
