import numpy as np
import pytest
from pyspark.sql import functions as F

from mlworks.plans import signals
from oracle import assert_same, duck_rows

EXACT = [
    (signals.valid_signals, signals.SIGNAL_STREAM_PARSE_SQL),
    (signals.signal_feature_summary, signals.SIGNAL_FEATURE_SUMMARY_SQL),
    (signals.signal_feature_standardize, signals.SIGNAL_FEATURE_STANDARDIZE_SQL),
    (signals.signal_feature_normalize, signals.SIGNAL_FEATURE_NORMALIZE_SQL),
    (signals.signal_top_variance_features, signals.SIGNAL_TOP_VARIANCE_FEATURES_SQL),
    (signals.signal_vector_row_stats, signals.SIGNAL_VECTOR_ROW_STATS_SQL),
    (signals.signal_vector_fold_2d, signals.SIGNAL_VECTOR_FOLD_2D_SQL),
    (signals.signal_matrix_shape, signals.SIGNAL_MATRIX_SHAPE_SQL),
    (signals.signal_centroid_assignment, signals.SIGNAL_CENTROID_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def test_parse_partitions_every_line(spark, tables):
    valid, bad = signals.parsed_signals(spark, tables)
    total = spark.read.parquet(f"{tables}/signal_lines.parquet").count()
    assert valid.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_parse_rejects_malformed_lines(spark):
    from mlworks.operators.vectors import parse_labeled_lines
    good = "1.5\t" + ",".join(["0.5"] * 3)
    rows = [(1, good), (2, good.replace("\t", " ")), (3, "NaN\t1,2,3"), (4, ""), (5, "2\t1,2"),
            (6, " 2 \t 1 , 2 ,3 "), (7, None), (8, "1\t1,inf,3")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    valid, bad = parse_labeled_lines(df, "line", 3)
    assert sorted(r.line_id for r in valid.collect()) == [1, 6]
    assert valid.where("line_id = 6").first().features == [1.0, 2.0, 3.0]
    assert bad.count() == 6


def test_singular_values_match_numpy(spark, tables):
    got = signals.signal_singular_values(spark, tables).orderBy("rank").collect()
    _, rows = duck_rows(signals.SIGNAL_STREAM_PARSE_SQL, tables)
    x = np.array([r[3] for r in rows])
    want = np.linalg.svd(x, compute_uv=False)[:10]
    assert len(got) == len(want)
    assert np.allclose([r.singular_value for r in got], want, rtol=1e-6)
    assert np.allclose([r.cumulative for r in got], np.cumsum(want), rtol=1e-6)


def test_kmeans_sweep_costs_fall_with_k(spark, data_root):
    root = data_root + "/sf0.001"
    out = signals.signal_kmeans_k_sweep(spark, root).where("max_iter = 20").orderBy("k").collect()
    assert out[0].train_cost >= out[-1].train_cost
    assert all(r.train_cost >= 0 and r.test_cost >= 0 for r in out)


def test_centroid_cost_matches_sql(spark, tables):
    assert_same(signals.signal_centroid_cost(spark, tables), signals.SIGNAL_CENTROID_COST_SQL, tables)
