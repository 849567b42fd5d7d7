"""Feature engineering: category indexes, one-of-k blocks, design matrices, images.

Category levels are fitted in one aggregate (a distinct set per column,
bounded by the number of categories) and then applied as literals, so
encoding a row is a plain projection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlworks.functions.arrays import list_column, row_slices
from mlworks.functions.vectors import vsum
from mlworks.session import ship_package


def level_values(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-NULL values of each column, gathered in one pass."""
    if not cols:
        return {}
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def one_hot_entries(col: str, levels: Sequence, drop_last: bool = False) -> list[Column]:
    """0/1 entries, one per level (all k, or k-1 with ``drop_last``)."""
    kept = list(levels)[:-1] if drop_last else list(levels)
    return [F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0) for v in kept]


def one_hot(df: DataFrame, col: str, out: str | None = None, drop_last: bool = False,
            levels: Sequence | None = None) -> DataFrame:
    """A 1-of-k ``array<double>`` for a categorical column."""
    levels = levels if levels is not None else level_values(df, [col])[col]
    return df.withColumn(out or f"{col}_onehot",
                         F.array(*one_hot_entries(col, levels, drop_last)).cast("array<double>"))


def design_matrix(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str | None,
                  key: str | None = None, levels: dict[str, list] | None = None) -> DataFrame:
    """One-of-k blocks for every categorical column (all values, ascending) then the numerics.

    Returns ``key``, ``features`` and ``label`` (as double) when given.
    """
    levels = levels if levels is not None else level_values(df, categorical)
    entries = [e for c in categorical for e in one_hot_entries(c, levels[c])]
    entries += [F.col(c).cast("double") for c in numeric]
    cols = ([key] if key else []) + [F.array(*entries).cast("array<double>").alias("features")]
    if label:
        cols.append(F.col(label).cast("double").alias("label"))
    return df.select(*cols)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to one ``array<double>`` vector."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def index_categories(df: DataFrame, col: str, out: str | None = None, order: str = "frequencyDesc",
                     handle_invalid: str = "keep"):
    """Dense 0-based index by frequency (ties alphabetical) or alphabet; returns (rows, model)."""
    model = StringIndexer(inputCol=col, outputCol=out or f"{col}_index", stringOrderType=order,
                          handleInvalid=handle_invalid).fit(df)
    return model.transform(df), model


def index_to_string(df: DataFrame, col: str, labels: Sequence[str], out: str) -> DataFrame:
    """Map indices back to their category names."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def summary_features(df: DataFrame, vec: str, groups: Sequence[tuple[int, int]], how: str = "sum",
                     out: str = "summary") -> DataFrame:
    """Collapse slices ``[start, end)`` of a vector into one scalar each (sum or mean)."""
    vals = []
    for start, end in groups:
        part = F.slice(F.col(vec), start + 1, end - start)
        total = vsum(part)
        vals.append(total / F.lit(end - start) if how == "mean" else total)
    return df.withColumn(out, F.array(*vals))


def detect_categories(df: DataFrame, vec: str, max_values: int = 4) -> DataFrame:
    """``(feature, category, values)``: which dimensions of a vector hold at most ``max_values`` different values.

    ``values`` lists a category's values in the order of their new numbers: 0
    first, then the others ascending; it is empty for other dimensions. One
    pass over the rows: every task keeps a set of values per dimension, which
    stops growing once it has more than ``max_values``, and only these sets
    are merged. Null and NaN are no values; -0 counts as 0.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, set[float]] = {}
        for batch in batches:
            rows = [row for row in batch.column(0).to_pylist() if row]
            for feature in range(max(map(len, rows), default=0)):
                known = found.setdefault(feature, set())
                if len(known) <= max_values:
                    column = np.array([row[feature] for row in rows if len(row) > feature], dtype=float)
                    known.update((np.unique(column[~np.isnan(column)]) + 0.0).tolist()[:max_values + 1])
        cells = [(feature, value) for feature, known in found.items() for value in known or [None]]
        if cells:
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in cells], pa.int32()),
                                              pa.array([v for _, v in cells], pa.float64())], ["feature", "value"])

    values = df.select(vec).mapInArrow(run, "feature int, value double").distinct()
    category = F.size("values") <= max_values
    in_order = F.transform(F.array_sort(F.transform("values", lambda v: F.struct((v != 0).alias("late"), v.alias("v")))),
                           lambda s: s["v"])
    return (values.groupBy("feature").agg(F.collect_list("value").alias("values"))
            .select("feature", category.alias("category"),
                    F.when(category, in_order).otherwise(F.array().cast("array<double>")).alias("values")))


def renumber_categories(df: DataFrame, vec: str, categories: DataFrame) -> DataFrame:
    """Replace the values of detected categories by their numbers from 0; other dimensions stay as they are.

    A value that was not there when the categories were detected becomes null.
    """
    known = {r.feature: r["values"] for r in categories.where("category").collect()}  # a few values a dimension

    def renumbered(value: Column, place: Column) -> Column:
        number = value
        for feature, values in known.items():
            at = F.array_position(F.array(*map(F.lit, values)).cast("array<double>"), value + F.lit(0.0))
            number = F.when(place == feature, F.when(at > 0, (at - 1).cast("double"))).otherwise(number)
        return number

    return df.withColumn(vec, F.transform(vec, renumbered))


# ------------------------------------------------------------------ images

GREY_WEIGHTS = (0.114, 0.587, 0.299)  # luma weights for B, G, R channels
PIXELS_AT_ONCE = 1 << 20  # that a task holds at a time


def _to_grey_resized(height: int, width: int, channels: int, data: bytes, out_h: int, out_w: int,
                     resize: str = "area") -> np.ndarray:
    """Grey pixels, row-major, resized by ``area`` averaging or to the ``nearest`` pixel centre.

    Area averaging takes the nearest sample when enlarging.
    """
    img = np.frombuffer(data, dtype=np.uint8).astype(np.float64).reshape(height, width, channels)
    grey = img[:, :, 0] if channels == 1 else img[:, :, :3] @ np.array(GREY_WEIGHTS)
    if resize == "nearest":
        return grey[np.ix_((2 * np.arange(out_h) + 1) * height // (2 * out_h),
                           (2 * np.arange(out_w) + 1) * width // (2 * out_w))].reshape(-1)
    top, left = np.arange(out_h) * height // out_h, np.arange(out_w) * width // out_w
    bottom = np.maximum(np.arange(1, out_h + 1) * height // out_h, top + 1)
    right = np.maximum(np.arange(1, out_w + 1) * width // out_w, left + 1)
    sums = np.pad(grey.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0)))
    boxes = sums[bottom][:, right] - sums[top][:, right] - sums[bottom][:, left] + sums[top][:, left]
    return (boxes / np.outer(bottom - top, right - left)).reshape(-1)


def _pixel_batches(batches: Iterator[pa.RecordBatch], keep: list[str], out: str, height: int, width: int,
                   resize: str) -> Iterator[pa.RecordBatch]:
    """The pixels of the images in each batch; a result holds up to ``PIXELS_AT_ONCE`` of them, or one image."""
    for part in row_slices(batches, height * width, PIXELS_AT_ONCE):
        pixels = np.empty((part.num_rows, height * width))
        for row, (h, w, c, d) in enumerate(zip(*(part.column(name) for name in "hwcd"))):
            pixels[row] = _to_grey_resized(h.as_py(), w.as_py(), c.as_py(), d.as_py(), height, width, resize)
        yield pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), list_column(pixels)], [*keep, out])


def image_features(df: DataFrame, image: str = "image", width: int = 50, height: int = 50,
                   key: str | None = None, out: str = "pixels", resize: str = "area") -> DataFrame:
    """Grey, resize and flatten decoded images row by row into ``array<double>``.

    Runs as Arrow batches in Python (NumPy per image); images that failed to
    decode (no data) are dropped.
    """
    keep = [key] if key else []
    src = df.where(F.col(f"{image}.data").isNotNull() & (F.col(f"{image}.height") > 0)).select(
        *keep, F.col(f"{image}.height").alias("h"), F.col(f"{image}.width").alias("w"),
        F.col(f"{image}.nChannels").alias("c"), F.col(f"{image}.data").alias("d"))
    fields = [df.schema[key]] if key else []
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    ship_package(df.sparkSession)
    return src.mapInArrow(lambda batches: _pixel_batches(batches, keep, out, height, width, resize), schema)
