"""Table operators on vector columns: parsing, scaling, selection, centres.

Vectors are ``array<double>`` columns. Per-dimension statistics are grouped
aggregates over ``(index, value)`` cells; the fitted result (d numbers, or k
centres) is model-sized and travels into the plan as literals, the way a
fitted ``pyspark.ml`` model broadcasts its parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlworks.functions.columns import NUMBER_PATTERN, trim_space
from mlworks.functions.vectors import l2_norm, squared_distance
from mlworks.operators.profiling import feature_stddev


def _finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < F.lit(float("inf")))


def _number(text: Column) -> Column:
    t = trim_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_labeled_lines(df: DataFrame, line: str = "line", dim: int | None = 100
                        ) -> tuple[DataFrame, DataFrame]:
    """Split ``label<TAB>x1,x2,...`` lines into valid rows and a quarantine with a reason.

    Valid lines hold one tab, a finite label and exactly ``dim`` finite
    comma-separated numbers (any count when ``dim`` is None). White space
    around each field is ignored. Other columns of ``df`` are kept.
    """
    parts = F.split(F.coalesce(F.col(line), F.lit("")), "\t", -1)
    nums = F.transform(F.split(F.try_element_at(parts, F.lit(2)), ",", -1), _number)
    label = _number(F.element_at(parts, 1))
    ok_feats = F.forall(nums, _finite)
    size_ok = F.lit(True) if dim is None else (F.size(nums) == dim)
    reason = (F.when(F.size(parts) != 2, "not one tab")
              .when(~_finite(label), "label is not a finite number")
              .when(~size_ok, F.lit(f"not {dim} numbers"))
              .when(~ok_feats, "a feature is not a finite number"))
    keep = [c for c in df.columns if c != line]
    tagged = df.select(*keep, F.col(line), label.alias("label"), nums.alias("features"),
                       reason.alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).select(*keep, "label", "features")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*keep, line, "reason")
    return valid, quarantine


def dimension_stats(df: DataFrame, vec: str) -> list[dict]:
    """Mean, sample and population standard deviation of every dimension, collected.

    One grouped aggregate over exploded cells; the result has one entry per
    dimension, which is model-sized.
    """
    cells = df.select(F.posexplode(vec).alias("i", "v"))
    rows = (cells.groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
                                   F.stddev_pop("v").alias("sd_pop"), F.count(F.lit(1)).alias("n"))
            .orderBy("i").collect())
    return [r.asDict() for r in rows]


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def standardize(df: DataFrame, vec: str, out: str = "scaled", with_mean: bool = True,
                with_std: bool = True, stats: list[dict] | None = None) -> DataFrame:
    """Centre by the mean and divide by the sample standard deviation, per dimension.

    Dimensions with standard deviation 0 (or undefined) become 0. ``stats``
    from :func:`dimension_stats` can be reused, e.g. training statistics on
    test rows.
    """
    stats = stats if stats is not None else dimension_stats(df, vec)
    means = _lit_array([s["mean"] if with_mean else 0.0 for s in stats])
    sds = _lit_array([(s["sd"] or 0.0) if with_std else 1.0 for s in stats])
    scaled = F.zip_with(F.zip_with(F.col(vec), means, lambda x, m: x - m), sds,
                        lambda c, s: F.when(s == 0, F.lit(0.0)).otherwise(c / s))
    return df.withColumn(out, scaled)


def normalize(df: DataFrame, vec: str, out: str = "unit", norm_col: str | None = "norm") -> DataFrame:
    """Divide each vector by its Euclidean norm; a zero vector is left unchanged."""
    n = l2_norm(vec)
    unit = F.when(n == 0, F.col(vec)).otherwise(F.transform(F.col(vec), lambda x: x / n))
    out_df = df.withColumn(out, unit)
    return out_df.withColumn(norm_col, n) if norm_col else out_df


def top_variance_indices(df: DataFrame, vec: str, k: int = 2) -> list[int]:
    """The ``k`` dimensions with the largest population standard deviation, ascending.

    Ties go to the smaller index; deviations are compared to 12 places.
    """
    sd = feature_stddev(df, vec)
    best = sd.orderBy(F.round("stddev", 12).desc_nulls_last(), F.col("feature_index")).limit(k).collect()
    return sorted(int(r.feature_index) for r in best)


def select_by_variance(df: DataFrame, vec: str, k: int = 2, out: str = "kept") -> tuple[DataFrame, list[int]]:
    """Keep the ``k`` most variable dimensions of each vector (a fitted slicer)."""
    idx = top_variance_indices(df, vec, k)
    kept = F.array(*[F.element_at(F.col(vec), i + 1) for i in idx]).cast("array<double>")
    return df.withColumn(out, kept), idx


def assign_clusters(df: DataFrame, vec: str, centers: Sequence[Sequence[float]],
                    cluster: str = "cluster", distance: str = "distance") -> DataFrame:
    """Nearest centre by squared Euclidean distance (ties to the lower number) and the distance.

    The k centres are literals in the plan; each row takes the minimum of
    ``(distance, cluster)`` pairs, so no join or shuffle is needed.
    """
    pairs = [F.struct(squared_distance(F.col(vec), _lit_array(c)).alias("d"), F.lit(i).alias("c"))
             for i, c in enumerate(centers)]
    best = F.array_min(F.array(*pairs))
    return df.withColumn("__best", best).withColumn(cluster, F.col("__best.c").cast("int")) \
        .withColumn(distance, F.col("__best.d")).drop("__best")


def to_ml_vector(df: DataFrame, arr: str, out: str) -> DataFrame:
    """Array column to a dense ``pyspark.ml`` vector column."""
    return df.withColumn(out, array_to_vector(F.col(arr)))


def to_array(df: DataFrame, vec: str, out: str) -> DataFrame:
    """``pyspark.ml`` vector column to ``array<double>``."""
    return df.withColumn(out, vector_to_array(F.col(vec)))


def matrix_shape(df: DataFrame, vec: str, row_index: str | None = None) -> DataFrame:
    """Rows and columns of a row matrix; indexed layouts count largest index + 1 rows."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(F.size(vec)).cast("int").alias("cols")]
    if row_index:
        aggs.append((F.max(row_index) + 1).cast("bigint").alias("indexed_rows"))
    return df.agg(*aggs)
