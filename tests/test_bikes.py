import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mlworks.operators.forecasting import fit_each_period
from mlworks.plans import bikes
from oracle import assert_same, duck_rows

EXACT = [
    (bikes.bike_design_matrix, bikes.BIKE_DESIGN_MATRIX_SQL),
    (bikes.bike_category_detection, bikes.BIKE_CATEGORY_DETECTION_SQL),
    (bikes.bike_target_transforms, bikes.BIKE_TARGET_TRANSFORMS_SQL),
    (bikes.bike_count_histogram, bikes.BIKE_COUNT_HISTOGRAM_SQL),
    (bikes.bike_baseline_regression_metrics, bikes.BIKE_BASELINE_REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def _hours(root):
    cols, rows = duck_rows(bikes.BIKE_HOURS_CTE + "SELECT * FROM b", root)
    return [dict(zip(cols, r)) for r in rows]


def test_holdout_split_is_disjoint_and_complete(spark, tables):
    out = bikes.bike_holdout_split(spark, tables)
    n = len(_hours(tables))
    assert out.count() == n
    assert out.select("instant").distinct().count() == n
    test = out.where("part = 'test'").count()
    assert abs(test / n - 0.2) <= 4 * np.sqrt(0.16 / n) + 1 / n


def _pav(x, y):
    """Brute-force pool-adjacent-violators over distinct x (equal weights)."""
    order = sorted(set(x))
    blocks = [[sum(yy for xx, yy in zip(x, y) if xx == v), sum(1 for xx in x if xx == v), [v]] for v in order]
    merged = []
    for b in blocks:
        merged.append(b)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            s, c, xs = merged.pop()
            merged[-1][0] += s
            merged[-1][1] += c
            merged[-1][2] += xs
    return {v: s / c for s, c, xs in merged for v in xs}


def test_isotonic_fit_equals_pool_adjacent_violators(spark, tables):
    got = {r.temp: r.fitted for r in bikes.bike_isotonic_fit(spark, tables).collect()}
    hours = _hours(tables)
    want = _pav([h["temp"] for h in hours], [h["cnt"] for h in hours])
    assert set(got) == set(want)
    for t in want:
        assert abs(got[t] - want[t]) < 1e-6 * max(1.0, abs(want[t]))


def test_least_squares_matches_numpy(spark, tables):
    got = {r.term: r for r in bikes.bike_least_squares_summary(spark, tables).collect()}
    hours = _hours(tables)
    x = np.array([[1.0] + [float(h[t]) for t in bikes.SUMMARY_TERMS] for h in hours])
    y = np.array([float(h["cnt"]) for h in hours])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for term, b in zip(["intercept"] + bikes.SUMMARY_TERMS, beta):
        assert abs(got[term].coefficient - b) < 1e-4 * max(1.0, abs(b))
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(got["intercept"].r2 - r2) < 1e-6


def test_gd_sweep_equals_row_by_row_descent(spark, data_root):
    root = data_root + "/sf0.001"
    out = bikes.bike_linear_gd_sweep(spark, root, steps=(0.01, 1.0), iterations=(1, 5))
    design = bikes.bike_design(spark, root).where(F.pmod("instant", F.lit(5)) != 0).collect()
    test = bikes.bike_design(spark, root).where(F.pmod("instant", F.lit(5)) == 0).collect()
    x = np.array([r.features for r in design])
    y = np.array([r.label for r in design])
    xt = np.array([r.features for r in test])
    yt = np.array([r.label for r in test])
    for r in out.collect():
        w = np.zeros(x.shape[1])
        for t in range(1, r.iterations + 1):
            w = w - r.step / np.sqrt(t) * ((x @ w - y) @ x) / len(y)
        if not np.all(np.isfinite(w)):
            assert r.diverged
            continue
        p = xt @ w
        ok = p > -1
        want = np.sqrt(np.mean((np.log1p(p[ok]) - np.log1p(yt[ok])) ** 2))
        assert abs(r.rmsle - want) < 1e-6 * max(1, want)
        assert r.out_of_domain == int((~ok).sum())


def test_demand_models_beat_the_mean(spark, data_root):
    root = data_root + "/sf0.01"
    out = {r.model: r for r in bikes.bike_demand_regression(spark, root).collect()}
    design = bikes.bike_design(spark, root)
    train, test = bikes._hash_split(design)
    mean = train.agg(F.avg("label")).first()[0]
    base = test.select(((F.log1p(F.lit(mean)) - F.log1p("label")) ** 2).alias("e")).agg(F.sqrt(F.avg("e"))).first()[0]
    assert out["tree"].rmsle < base and out["gbt"].rmsle < base


def test_station_profile_matches_sql(spark, tables):
    assert_same(bikes.bike_station_demand_profile(spark, tables), bikes.BIKE_STATION_DEMAND_PROFILE_SQL, tables)


def test_glm_summary_has_every_figure(spark, data_root):
    rows = bikes.bike_glm_fit(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows[-1].term == "intercept" and all(v is not None for r in rows for v in r)
    assert all(r.std_error > 0 and abs(r.t_value - r.coefficient / r.std_error) < 1e-6 * abs(r.t_value) + 1e-9 for r in rows)
    assert 0 < rows[0].deviance < rows[0].null_deviance


def test_penalty_sweep_equals_row_by_row_descent(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = bikes.bike_design(spark, root).collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    held_out = np.array([r.instant % 5 == 0 for r in rows])
    got = bikes.bike_penalty_sweep(spark, root).collect()
    assert len(got) == len({(r.penalty, r.strength, r.intercept) for r in got}) == 15
    for r in got:
        data = np.column_stack([x, np.ones(len(x))]) if r.intercept else x
        w = np.zeros(data.shape[1])
        for t in range(1, 11):
            s = 0.1 / np.sqrt(t)
            g = data[~held_out].T @ (data[~held_out] @ w - y[~held_out]) / (~held_out).sum()
            if r.penalty == "l2":
                w = (1 - s * r.strength) * w - s * g
            else:
                w = w - s * g
                w = np.sign(w) * np.maximum(0, np.abs(w) - s * r.strength)
        p, truth = data[held_out] @ w, y[held_out]
        inside = p > -1
        assert r.out_of_domain == (~inside).sum()
        if inside.any():
            assert np.isclose(r.rmsle, np.sqrt(np.mean((np.log1p(p[inside]) - np.log1p(truth[inside])) ** 2)))


def test_categorical_tree_predicts_leaf_means_and_beats_the_mean(spark, tables):
    rows = bikes.bike_categorical_tree(spark, tables).collect()
    assert len(rows) == len(_hours(tables)) and all(r.prediction is not None for r in rows)
    leaves = {}
    for r in rows:
        leaves.setdefault(r.prediction, []).append(r)
    assert len(leaves) <= 32
    for prediction, members in leaves.items():
        trained = [r.cnt for r in members if r.part == "train"]
        assert not trained or np.isclose(np.mean(trained), prediction)
    mean = np.mean([r.cnt for r in rows if r.part == "train"])
    test = [r for r in rows if r.part == "test"]
    truth = np.log1p([r.cnt for r in test])
    error = np.mean((np.log1p([r.prediction for r in test]) - truth) ** 2)
    assert error < np.mean((np.log1p(mean) - truth) ** 2)


def test_categorical_tree_ignores_how_categories_are_coded(spark):
    from mlworks.operators.learners import fit_categorical_tree
    hours = [(i, i % 7, float(i % 3), float((i % 7) * 37 % 11 + i % 3)) for i in range(300)]
    frame = spark.createDataFrame(hours, "id int, day int, wind double, cnt double")
    recoded = frame.withColumn("day", (F.col("day") * 5 + 3) % 7)
    first, second = (fit_categorical_tree(f, ["day"], ["wind"], "cnt").transform(f).orderBy("id").collect()
                     for f in (frame, recoded))
    assert np.allclose([r.prediction for r in first], [r.prediction for r in second])
    unseen = spark.createDataFrame([(1, 99, 0.0), (2, None, 1.0)], "id int, day int, wind double")
    model = fit_categorical_tree(frame, ["day"], ["wind"], "cnt")
    assert model.transform(unseen).where("prediction IS NOT NULL").count() == 2


def test_log_target_regression_matches_numpy(spark, tables):
    got = bikes.bike_log_target_regression(spark, tables).first()
    hours = [h for h in _hours(tables) if h["cnt"] > 0]
    x = np.array([[1.0] + [float(h[t]) for t in bikes.SUMMARY_TERMS] for h in hours])
    y = np.array([float(h["cnt"]) for h in hours])
    test = np.array([h["instant"] % 5 == 0 for h in hours])
    beta, *_ = np.linalg.lstsq(x[~test], np.log(y[~test]), rcond=None)
    restored = np.exp(x[test] @ beta)
    assert got.test_rows == test.sum()
    assert np.isclose(got.rmse, np.sqrt(np.mean((restored - y[test]) ** 2)), rtol=1e-5)
    assert np.isclose(got.rmsle, np.sqrt(np.mean((np.log1p(restored) - np.log1p(y[test])) ** 2)), rtol=1e-5)


def test_penalties_shrink_coefficients(spark, data_root):
    rows = {r.model: r for r in bikes.bike_ridge_and_lasso(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert set(rows) == {"ridge", "lasso", "elastic_net"}
    assert rows["lasso"].nonzero_coefficients <= rows["ridge"].nonzero_coefficients
    assert rows["lasso"].l1_norm <= rows["ridge"].l1_norm


def test_described_trees_have_the_stated_size(spark, data_root):
    rows = {r.model: r for r in bikes.bike_tree_description(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert [rows[m].num_trees for m in ("tree", "forest", "gbt")] == [1, 20, 10]
    for r in rows.values():
        splits, leaves = r.rules.count("  If "), r.rules.count("Predict:")
        assert r.max_depth <= 5 and leaves == splits + r.num_trees and r.num_nodes == splits + leaves


def test_deeper_trees_and_more_rounds_predict_better(spark, data_root):
    rows = {(r.model, r.max_depth, r.max_bins, r.iterations): r.rmsle
            for r in bikes.bike_tree_sweep(spark, data_root + "/sf0.001").collect()}
    assert len(rows) == 18 and all(v > 0 for v in rows.values())
    assert rows["tree", 5, 32, 1] < rows["tree", 2, 32, 1] < rows["tree", 1, 32, 1]
    assert rows["gbt", 5, 32, 10] < rows["gbt", 5, 32, 1]


def test_monthly_backtest_uses_earlier_months_only(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    rows = {r.instant: r for r in bikes.bike_monthly_backtest(spark, root).collect()}
    hours = bikes.bike_hours(spark, root).collect()
    first = min((h.yr, h.mnth) for h in hours)
    assert rows.keys() == {h.instant for h in hours if (h.yr, h.mnth) > first}
    for month in {(r.yr, r.mnth) for r in rows.values()}:
        mean = np.mean([h.cnt for h in hours if (h.yr, h.mnth) < month])
        assert all(np.isclose(r.baseline, mean) and r.prediction >= 0 for r in rows.values() if (r.yr, r.mnth) == month)
    y, p, b = (np.log1p([getattr(r, c) for r in rows.values()]) for c in ("cnt", "prediction", "baseline"))
    assert np.sqrt(np.mean((p - y) ** 2)) < 0.6 * np.sqrt(np.mean((b - y) ** 2))

    changed = spark.read.parquet(f"{root}/bike_hours.parquet").withColumn(
        "cnt", F.when(F.expr("yr = 1 AND mnth = 3"), F.col("cnt") * 7 + 5).otherwise(F.col("cnt")))
    changed.write.parquet(str(tmp_path / "bike_hours.parquet"))
    later = 0
    for r in bikes.bike_monthly_backtest(spark, str(tmp_path)).collect():
        same = np.isclose(r.prediction, rows[r.instant].prediction, rtol=1e-6)
        assert same or (r.yr, r.mnth) > (1, 3)
        later += not same
    assert later


def test_each_period_is_fitted_on_the_earlier_ones(spark):
    rng = np.random.default_rng(5)
    x, period = rng.normal(size=(90, 2)), np.repeat([3, 5, 9], 30)
    y = x @ [2.0, -1.0] + period + rng.normal(size=90)
    rows = [(int(p), [1.0, *map(float, v)], float(t)) for p, v, t in zip(period, x, y)]
    df = spark.createDataFrame(rows, "p int, x array<double>, y double").repartition(4)
    got = {r.p: r.weights for r in fit_each_period(df, "p", "x", "y", penalty=2.0).collect()}
    assert set(got) == {5, 9}
    for p, weights in got.items():
        known = period < p
        a = np.column_stack([np.ones(known.sum()), x[known]])
        assert np.allclose(weights, np.linalg.solve(a.T @ a + np.diag([0.0, 2.0, 2.0]), a.T @ y[known]))
