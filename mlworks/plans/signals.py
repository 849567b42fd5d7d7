"""Jobs over the regression feed (``signal_lines``): parsing and vector analytics.

Each line is ``target<TAB>x1,...,x100``. Malformed lines go to a quarantine;
the analytics below work on the valid rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.functions.vectors import fold_2d, row_stats
from mlworks.operators.clustering import cluster_exemplars
from mlworks.operators.evaluation import clustering_cost
from mlworks.operators.linalg import singular_spectrum
from mlworks.operators.profiling import vector_summary
from mlworks.operators.ranking import top_k_per_group
from mlworks.operators.sampling import assign_parts
from mlworks.operators.vectors import (assign_clusters, matrix_shape, normalize, parse_labeled_lines,
                                       select_by_variance, standardize)
from mlworks.session import shared_path, written_once
from mlworks.sources.tables import read_table, stream_table
from mlworks.streaming.signals import final_weights_frame, model_errors, run_online_regression, run_parse

FEED_WIDTH = 100


def parsed_signals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Valid feed rows (line_id, received_at, label, features) and the quarantine."""
    return parse_labeled_lines(read_table(spark, root, "signal_lines"), "line", FEED_WIDTH)


def valid_signals(spark: SparkSession, root: str) -> DataFrame:
    return parsed_signals(spark, root)[0]


# Valid feed rows in DuckDB SQL: one tab, a finite label, exactly 100 finite numbers.
NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
VALID_SIGNALS_CTE = f"""
WITH p AS (SELECT line_id, received_at, string_split(coalesce(line, ''), chr(9)) AS parts FROM signal_lines),
q AS (
  SELECT line_id, received_at,
         CASE WHEN regexp_matches(trim(parts[1]), '{NUM_RE}') THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS label,
         list_transform(string_split(parts[2], ','),
           lambda x: CASE WHEN regexp_matches(trim(x), '{NUM_RE}') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS features
  FROM p WHERE len(parts) = 2
),
v AS (
  SELECT line_id, received_at, label, features FROM q
  WHERE label IS NOT NULL AND isfinite(label) AND len(features) = {FEED_WIDTH}
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
)
"""

SIGNAL_STREAM_PARSE_SQL = VALID_SIGNALS_CTE + "SELECT * FROM v"


def signal_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, extremes, sample variance, population deviation and non-zeros per dimension."""
    return vector_summary(valid_signals(spark, root), "features")


SIGNAL_FEATURE_SUMMARY_SQL = VALID_SIGNALS_CTE + """,
cells AS (SELECT (generate_subscripts(features, 1) - 1) AS feature_index, unnest(features) AS x FROM v)
SELECT feature_index::INT AS feature_index, avg(x) AS mean, min(x) AS min, max(x) AS max,
       var_samp(x) AS variance, stddev_pop(x) AS stddev_pop, count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros
FROM cells GROUP BY 1
"""


def signal_feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Each feature centred by its mean and divided by its sample deviation (0 if none)."""
    return standardize(valid_signals(spark, root), "features", "scaled").select("line_id", "scaled")


SIGNAL_FEATURE_STANDARDIZE_SQL = VALID_SIGNALS_CTE + """,
cells AS (SELECT line_id, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM v),
st AS (SELECT i, avg(x) AS m, stddev_samp(x) AS s FROM cells GROUP BY i)
SELECT c.line_id, list(CASE WHEN coalesce(st.s, 0) = 0 THEN 0.0 ELSE (c.x - st.m) / st.s END ORDER BY c.i) AS scaled
FROM cells c JOIN st USING (i) GROUP BY c.line_id
"""


def signal_feature_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each feature vector scaled to unit Euclidean length, with its norm."""
    return normalize(valid_signals(spark, root), "features", "unit", "norm").select("line_id", "norm", "unit")


SIGNAL_FEATURE_NORMALIZE_SQL = VALID_SIGNALS_CTE + """,
n AS (SELECT line_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM v)
SELECT line_id, norm,
       CASE WHEN norm = 0 THEN features ELSE list_transform(features, lambda x: x / norm) END AS unit
FROM n
"""


def signal_top_variance_features(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` feature values with the largest population deviation, and their indices."""
    kept, idx = select_by_variance(valid_signals(spark, root), "features", k, "kept")
    indices = F.array(*[F.lit(i) for i in idx]).cast("array<int>")
    return kept.select("line_id", indices.alias("kept_indices"), "kept")


SIGNAL_TOP_VARIANCE_FEATURES_SQL = VALID_SIGNALS_CTE + """,
cells AS (SELECT (generate_subscripts(features, 1) - 1) AS i, unnest(features) AS x FROM v),
sd AS (SELECT i, stddev_pop(x) AS s FROM cells GROUP BY i),
top AS (SELECT list_sort(list(i)) AS ix FROM (SELECT i FROM sd ORDER BY round(s, 12) DESC, i LIMIT 2))
SELECT v.line_id, top.ix::INT[] AS kept_indices, list_transform(top.ix, lambda j: v.features[j + 1]) AS kept
FROM v CROSS JOIN top
"""


def signal_vector_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size, non-zeros, sum, mean, extremes and their positions, l1 and l2 of each vector."""
    stats = row_stats("features")
    return valid_signals(spark, root).select("line_id", *[c.alias(n) for n, c in stats.items()])


SIGNAL_VECTOR_ROW_STATS_SQL = VALID_SIGNALS_CTE + """
SELECT line_id, len(features)::INT AS size,
       len(list_filter(features, lambda x: x <> 0))::INT AS nonzeros,
       list_sum(features) AS sum, list_sum(features) / len(features) AS mean,
       list_min(features) AS min, list_max(features) AS max,
       (list_position(features, list_min(features)) - 1)::INT AS argmin,
       (list_position(features, list_max(features)) - 1)::INT AS argmax,
       list_sum(list_transform(features, lambda x: abs(x))) AS l1,
       sqrt(list_sum(list_transform(features, lambda x: x * x))) AS l2
FROM v
"""


def signal_vector_fold_2d(spark: SparkSession, root: str) -> DataFrame:
    """Each vector folded to (sum of its first half, sum of the rest)."""
    x, y = fold_2d("features")
    return valid_signals(spark, root).select("line_id", x.alias("x"), y.alias("y"))


SIGNAL_VECTOR_FOLD_2D_SQL = VALID_SIGNALS_CTE + """
SELECT line_id, list_sum(features[1:ceil(len(features) / 2)::INT]) AS x,
       coalesce(list_sum(features[ceil(len(features) / 2)::INT + 1:]), 0.0) AS y
FROM v
"""


def signal_matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns as a row matrix, and rows as an indexed-row matrix keyed by line_id."""
    return matrix_shape(valid_signals(spark, root), "features", "line_id")


SIGNAL_MATRIX_SHAPE_SQL = VALID_SIGNALS_CTE + """
SELECT count(*)::BIGINT AS rows, max(len(features))::INT AS cols, (max(line_id) + 1)::BIGINT AS indexed_rows FROM v
"""


def signal_singular_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Leading singular values of the uncentred feature matrix and their running sum."""
    return singular_spectrum(valid_signals(spark, root), "features", k)


def first_rows_as_centers(df: DataFrame, vec: str, key: str, k: int) -> list[list[float]]:
    """Vectors of the ``k`` rows with the smallest key, in key order (k small)."""
    return [list(r[vec]) for r in df.orderBy(key).limit(k).select(vec).collect()]


def centroid_assignment(df: DataFrame, centers: list[list[float]], key: str = "line_id",
                        exemplars: int = 20) -> DataFrame:
    """Cluster, distance and exemplar flag (the nearest ``exemplars`` per cluster) of every row.

    The exemplars come from a ranking filter, which Spark pre-limits in every
    task, and are joined back by key, so a cluster holding most rows is never
    sorted in one task.
    """
    assigned = assign_clusters(df, "features", centers)
    flagged = cluster_exemplars(assigned, key, exemplars)
    return flagged.select(key, "cluster", "distance", F.col("central").alias("exemplar"))


def signal_centroid_assignment(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Assign valid lines to the vectors of the first ``k`` lines as fixed centres."""
    valid = valid_signals(spark, root)
    centers = first_rows_as_centers(valid, "features", "line_id", k)
    return centroid_assignment(valid, centers)


def signal_centroid_cost(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Total squared distance of the assignment of :func:`signal_centroid_assignment`."""
    return clustering_cost(signal_centroid_assignment(spark, root, k))


SIGNAL_CENTROID_ASSIGNMENT_SQL = VALID_SIGNALS_CTE + """,
c AS (SELECT (row_number() OVER (ORDER BY line_id) - 1)::INT AS cluster, features AS cf
      FROM v ORDER BY line_id LIMIT 5),
d AS (
  SELECT v.line_id, c.cluster,
         list_sum(list_transform(range(1, len(v.features) + 1),
                                 lambda i: (v.features[i] - c.cf[i]) * (v.features[i] - c.cf[i]))) AS distance
  FROM v CROSS JOIN c
),
best AS (
  SELECT line_id, cluster, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, cluster) AS rn FROM d) WHERE rn = 1
)
SELECT line_id, cluster, distance,
       row_number() OVER (PARTITION BY cluster ORDER BY distance, line_id) <= 20 AS exemplar
FROM best
"""


def kmeans_cost_sweep(train: DataFrame, test: DataFrame, vec: str, settings: list[tuple[int, int]],
                      seed: int = 1) -> DataFrame:
    """Training and held-out k-means cost for each (k, max_iter) setting."""
    spark = train.sparkSession
    tv = train.select(array_to_vector(F.col(vec)).alias("v"), F.col(vec)).cache()
    rows = []
    for k, iters in settings:
        model = KMeans(k=k, maxIter=iters, seed=seed, featuresCol="v").fit(tv)
        centers = [c.tolist() for c in model.clusterCenters()]
        costs = []
        for part in (train, test):
            costs.append(assign_clusters(part, vec, centers).agg(F.sum("distance")).first()[0])
        rows.append((k, iters, float(costs[0] or 0.0), float(costs[1] or 0.0)))
    tv.unpersist()
    return spark.createDataFrame(rows, "k int, max_iter int, train_cost double, test_cost double")


def signal_kmeans_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """K-means cost on training and held-out feed vectors for k 2-20 and iterations up to 100."""
    valid = valid_signals(spark, root)
    split = written_once(assign_parts(valid, [0.8, 0.2], ["train", "test"], 42, ["line_id"]), "signal_kmeans_k_sweep")
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    settings = [(k, 20) for k in (2, 3, 4, 5, 10, 15, 20)] + [(5, it) for it in (1, 5, 10, 50, 100)]
    return kmeans_cost_sweep(train, test, "features", settings)


def exemplars_per_cluster(assigned: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` members nearest each centre."""
    return top_k_per_group(assigned, ["cluster"], [F.col("distance"), F.col(key)], n)


# ------------------------------------------------------------------ streams

def streamed_signals(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Valid feed rows produced by the parsing stream (quarantine written alongside)."""
    stream = stream_table(spark, root, "signal_lines")
    return run_parse(stream, f"{base}/parsed", f"{base}/checkpoint", FEED_WIDTH)


def signal_stream_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse the feed as a stream; the valid rows are the final result."""
    base = shared_path(spark, "signal_stream_parse", fresh=True)
    return streamed_signals(spark, root, base).select("line_id", "received_at", "label", "features")


def _online(spark: SparkSession, root: str, name: str, steps) -> tuple[DataFrame, dict]:
    base = shared_path(spark, name, fresh=True)
    return run_online_regression(stream_table(spark, root, "signal_lines"), base, steps, FEED_WIDTH)


def signal_stream_online_regression(spark: SparkSession, root: str, step: float = 0.01) -> DataFrame:
    """Weights of the online least-squares model after the last 10-second window."""
    _, final = _online(spark, root, "signal_stream_online_regression", [step])
    return final_weights_frame(spark, final, step)


def signal_stream_model_comparison(spark: SparkSession, root: str, steps=(0.01, 1.0)) -> DataFrame:
    """Per window error of two online models, each scored before it learns from the window."""
    replay, _ = _online(spark, root, "signal_stream_model_comparison", steps)
    return model_errors(replay)


def signal_stream_predict(spark: SparkSession, root: str, step: float = 0.01) -> DataFrame:
    """Every valid line scored with the online model as it stood before the line's window."""
    replay, _ = _online(spark, root, "signal_stream_predict", [step])
    return replay.where(F.col("kind") == "row").select("line_id", "label", "prediction")


SIGNAL_CENTROID_COST_SQL = "SELECT sum(distance) AS cost FROM (" + SIGNAL_CENTROID_ASSIGNMENT_SQL + ")"


def signal_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed feed lines with the reason, as left by the parsing stream."""
    base = shared_path(spark, "signal_stream_quarantine", fresh=True)
    streamed_signals(spark, root, base)
    bad = spark.read.parquet(f"{base}/parsed/quarantine")
    return bad.select("line_id", "received_at", "line", "reason")


SIGNAL_STREAM_QUARANTINE_SQL = f"""
WITH p AS (SELECT line_id, received_at, line, string_split(coalesce(line, ''), chr(9)) AS parts FROM signal_lines),
q AS (
  SELECT line_id, received_at, line, len(parts) AS n_parts,
         CASE WHEN regexp_matches(trim(parts[1]), '{{NUM_RE}}') THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS label,
         CASE WHEN len(parts) >= 2 THEN list_transform(string_split(parts[2], ','),
           lambda x: CASE WHEN regexp_matches(trim(x), '{{NUM_RE}}') THEN TRY_CAST(trim(x) AS DOUBLE) END) END
           AS features
  FROM p
),
r AS (
  SELECT line_id, received_at, line,
         CASE WHEN n_parts <> 2 THEN 'not one tab'
              WHEN label IS NULL OR NOT isfinite(label) THEN 'label is not a finite number'
              WHEN len(features) <> {FEED_WIDTH} THEN 'not {FEED_WIDTH} numbers'
              WHEN NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
                THEN 'a feature is not a finite number' END AS reason
  FROM q
)
SELECT * FROM r WHERE reason IS NOT NULL
""".replace("{NUM_RE}", NUM_RE)
