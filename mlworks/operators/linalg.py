"""Distributed linear algebra: Gram-based SVD, principal components, projections.

The tall matrix stays distributed. The d x d Gram matrix is summed from
per-task partials by Spark's ``RowMatrix`` and decomposed on the driver, which bounds the
width d, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlworks.functions.arrays import list_column, row_slices, vector_rows
from mlworks.session import ship_package, written_once


def row_matrix(df: DataFrame, vec: str) -> RowMatrix:
    """A ``RowMatrix`` over an ``array<double>`` column, built inside the JVM."""
    rows = df.select(array_to_vector(F.col(vec)).alias("v"))
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "v"))


def gram_matrix(df: DataFrame, vec: str) -> np.ndarray:
    """X'X of an ``array<double>`` column: per-task sums, merged in a tree; only d x d numbers reach the driver."""
    return row_matrix(df, vec).computeGramianMatrix().toArray()


def singular_values(df: DataFrame, vec: str, k: int) -> np.ndarray:
    """The ``k`` largest singular values of the (uncentred) row matrix, descending.

    One tree-aggregated pass builds the Gram matrix, whose eigenvalues are
    the squared singular values.
    """
    n_cols = df.select(F.max(F.size(vec))).first()[0] or 0
    k = max(0, min(k, n_cols))
    if k == 0:
        return np.array([])
    eig = np.clip(np.linalg.eigvalsh(gram_matrix(df, vec)), 0.0, None)
    return np.sqrt(np.sort(eig)[::-1][:k])


def singular_spectrum(df: DataFrame, vec: str, k: int = 10) -> DataFrame:
    """Rank, singular value and running sum of the leading ``k`` singular values."""
    spark = df.sparkSession
    n_rows = df.count()
    values = singular_values(df, vec, min(k, n_rows)) if n_rows else np.array([])
    rows = [(i + 1, float(v)) for i, v in enumerate(values)]
    out = spark.createDataFrame(rows, "rank int, singular_value double")
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative", F.sum("singular_value").over(running))


def fix_signs(components: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest absolute value is positive."""
    comps = components.copy()
    for j in range(comps.shape[1]):
        col = comps[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            comps[:, j] = -col
    return comps


def principal_components(df: DataFrame, vec: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` principal components (d x k, fixed signs) and their eigenvalues.

    Spark's PCA centres internally and reports each component's share of the
    total variance; multiplying by the total sample variance (the trace of the
    covariance, a per-dimension aggregate) gives the eigenvalues.
    """
    vdf = df.select(array_to_vector(F.col(vec)).alias("__v"))
    model = PCA(k=k, inputCol="__v").fit(vdf)
    comps = fix_signs(model.pc.toArray())
    cells = df.select(F.posexplode(vec).alias("i", "x"))
    total_var = cells.groupBy("i").agg(F.var_samp("x").alias("v")).agg(F.sum("v")).first()[0] or 0.0
    eig = np.asarray(model.explainedVariance.toArray()) * total_var
    return comps, eig


def project(df: DataFrame, vec: str, matrix: np.ndarray, out: str = "projected") -> DataFrame:
    """Multiply each row vector by a small d x k matrix held as literals."""
    cols = []
    for j in range(matrix.shape[1]):
        weights = F.array(*[F.lit(float(w)) for w in matrix[:, j]])
        cols.append(F.aggregate(F.zip_with(F.col(vec), weights, lambda x, w: x * w),
                                F.lit(0.0).cast("double"), lambda a, b: a + b))
    return df.withColumn(out, F.array(*cols))


def svd(df: DataFrame, vec: str, key: str, k: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Truncated SVD of a keyed row matrix: rows of U (with the key), s, and V (d x k, fixed signs).

    V and s come from the Gram matrix (one tree-aggregated pass). U is computed per row as
    x V / s, a projection by a small literal matrix, so row ids are carried
    and nothing is paired by position.
    """
    n_cols = df.select(F.max(F.size(vec))).first()[0] or 0
    k = max(0, min(k, n_cols))
    if k == 0:
        return df.select(key).limit(0), np.array([]), np.zeros((n_cols, 0))
    eig, vecs = np.linalg.eigh(gram_matrix(df, vec))
    order = np.argsort(eig)[::-1][:k]
    values = np.sqrt(np.clip(eig[order], 0.0, None))
    v = fix_signs(vecs[:, order])
    scaled = v / np.where(values > 0, values, 1.0)
    u = project(df.select(key, vec), vec, scaled, "u").select(key, "u")
    return u, values, v


def compare_projections(a: DataFrame, b: DataFrame, key: str, vec: str, tol: float = 1e-6) -> DataFrame:
    """Rows whose two vectors agree element-wise within ``tol`` up to sign, and the total compared."""
    joined = a.select(key, F.col(vec).alias("va")).join(b.select(key, F.col(vec).alias("vb")), key)
    same = F.forall(F.zip_with("va", "vb", lambda x, y: F.abs(x - y) <= tol), lambda t: t)
    flipped = F.forall(F.zip_with("va", "vb", lambda x, y: F.abs(x + y) <= tol), lambda t: t)
    return joined.agg(F.count(F.lit(1)).alias("compared"), F.count_if(same | flipped).alias("agreeing"))


SUMS_HELD = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SUMS_BYTES = 64 << 20
NUMBERS_AT_ONCE = 1 << 20  # of the vectors that a task maps


class Decomposition(NamedTuple):
    """Singular values; ``(row, scores)`` on the directions; ``(column, weights)`` of the directions."""

    values: np.ndarray
    scores: DataFrame
    directions: DataFrame


def _times(entries: DataFrame, vectors: DataFrame, by: str, to: str, width: int) -> DataFrame:
    """``(to, v)``: sums of the vectors of ``by``, weighted with the matrix entries; written once.

    Tasks may hold ``SUMS_BYTES`` of sums before they sort their rows instead,
    which for Spark's usual limit of 128 sums would be nearly always.
    """
    spark = entries.sparkSession
    before = spark.conf.get(SUMS_HELD)
    spark.conf.set(SUMS_HELD, str(max(128, SUMS_BYTES // (16 * width))))
    try:
        return written_once(entries.join(vectors.withColumn("v", array_to_vector("v")), by).groupBy(to)
                            .agg(vector_to_array(Summarizer.sum(F.col("v"), F.col("value"))).alias("v")), "randomised_svd", to)
    finally:
        spark.conf.set(SUMS_HELD, before)


def map_rows(vectors: DataFrame, vec: str, shift: np.ndarray, matrix: np.ndarray) -> DataFrame:
    """Replace every vector ``v`` by ``(v - shift) @ matrix``."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, len(shift), NUMBERS_AT_ONCE):
            out = (vector_rows(part.column(vec)) - shift) @ matrix
            yield part.set_column(part.schema.get_field_index(vec), vec, list_column(out))

    return vectors.mapInArrow(run, vectors.schema)


def _orthonormal(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The columns made perpendicular and of length 1, and their number; those that depend on others are dropped."""
    values, turned = np.linalg.eigh(gram_matrix(vectors, "v"))
    kept = values > 1e-13 * max(values[-1], 1e-300)
    turned = turned[:, kept] / np.sqrt(values[kept])
    return written_once(map_rows(vectors, "v", np.zeros(len(values)), turned), "randomised_svd", name), int(kept.sum())


def randomised_svd(entries: DataFrame, k: int, centre: bool = False, extra: int = 10, passes: int = 4) -> Decomposition:
    """The ``k`` leading singular values and directions of a matrix too wide for a Gram matrix.

    ``entries`` holds ``row``, ``column`` and ``value`` (0 or more), each cell
    at most once; missing cells are 0. ``centre`` takes the mean off every
    column without filling the matrix. Random signs, drawn from a hash of the
    column, give ``k + extra`` starting directions, which every pass
    multiplies by the matrix and its transpose. The result is the best that
    the directions of all passes together can express (a block Krylov
    space), so it doesn't depend on partitions. Both sides stay distributed;
    only matrices of ``(k + extra) * (passes + 1)`` rows reach the driver.
    Rows without entries are not known and count as absent; a row of zeros
    needs one entry.
    """
    cells = entries.where("value != 0")
    rows = entries.select("row").distinct()
    n = rows.count()
    sign = F.transform(F.sequence(F.lit(1), F.lit(k + extra)),
                       lambda i: F.when(F.pmod(F.xxhash64("column", i), F.lit(2)) == 0, 1.0).otherwise(-1.0))
    start = written_once(cells.select("column").distinct().withColumn("v", sign), "randomised_svd", "signs")
    if start.isEmpty():
        nothing = F.array().cast("array<double>")
        return Decomposition(np.zeros(0), rows.withColumn("v", nothing), start)

    def forward(basis: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
        """Product with the matrix, and what centring takes off each of its rows."""
        found = _times(cells, basis, "column", "row", width)
        if not centre:
            return found, np.zeros(width)
        return found, found.select(Summarizer.sum(array_to_vector("v"))).first()[0].toArray() / n

    basis, width = _orthonormal(start, "basis")
    space = basis
    for _ in range(passes):
        found, mean = forward(basis, width)
        centred = map_rows(found, "v", mean, np.eye(width)) if centre else found
        basis, width = _orthonormal(_times(cells, centred, "row", "column", width), "basis")
        space = space.join(basis.withColumnRenamed("v", "w"), "column").select("column", F.concat("v", "w").alias("v"))
    space, width = _orthonormal(written_once(space, "randomised_svd", "space"), "space")
    # A part of the space at a time, so that joined rows stay as short as in the passes.
    part = k + extra
    parts = [forward(space.select("column", F.slice("v", at + 1, part).alias("v")), min(part, width - at))
             for at in range(0, width, part)]
    mean = np.concatenate([m for _, m in parts])
    found = parts[0][0]
    for more, _ in parts[1:]:
        found = found.join(more.withColumnRenamed("v", "w"), "row").select("row", F.concat("v", "w").alias("v"))
    whole = rows.join(found, "row", "left").withColumn("v", F.coalesce("v", F.array_repeat(F.lit(0.0), width)))
    squares, turned = np.linalg.eigh(gram_matrix(map_rows(whole, "v", mean, np.eye(width)) if centre else whole, "v"))
    order = np.argsort(-squares)[:k]
    order = order[squares[order] > 1e-12 * max(squares.max(), 1e-300)]
    turned, none = turned[:, order], np.zeros(width)
    # A direction's sign is free: its sum over all columns, under fixed positive weights, is made positive.
    fixed = (F.pmod(F.xxhash64("column"), F.lit(1 << 20)) + 1).cast("double")
    sums = map_rows(space, "v", none, turned).select(Summarizer.sum(array_to_vector("v"), fixed)).first()[0].toArray()
    turned = turned * np.where(sums < 0, -1.0, 1.0)
    return Decomposition(np.sqrt(squares[order]), map_rows(whole, "v", mean, turned), map_rows(space, "v", none, turned))
