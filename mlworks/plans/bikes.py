"""Jobs over the bike-hire operator's hourly counts (``bike_hours``).

Some hours are exported twice under the same ``instant``; every job counts
them once. The target is ``cnt``; ``casual`` and ``registered`` add up to it
and would leak it, so they are never features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.functions.columns import inverse_target, transform_target
from mlworks.operators.evaluation import regression_metrics, regression_metrics_by
from mlworks.operators.features import design_matrix, detect_categories, renumber_categories
from mlworks.operators.forecasting import earlier_totals, fit_each_period
from mlworks.operators.learners import (fit_categorical_tree, fit_gbt_regressor, fit_glm, fit_isotonic, fit_least_squares,
                                        fit_linear, fit_forest_regressor, fit_tree_regressor,
                                        gradient_descent_sufficient, linear_prediction, predict,
                                        sufficient_statistics)
from mlworks.operators.profiling import histogram
from mlworks.operators.sampling import assign_parts, holdout_split
from mlworks.session import shared_path, written_once
from mlworks.sources.files import write_predictions
from mlworks.sources.tables import read_table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
WEATHER = ["temp", "atemp", "hum", "windspeed"]
SUMMARY_TERMS = ["temp", "atemp", "hum", "windspeed", "hr", "workingday"]
LEAKS = ["instant", "station_id", "dteday", "casual", "registered"]


def bike_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts with hours exported twice counted once."""
    return read_table(spark, root, "bike_hours").dropDuplicates(["instant"])


BIKE_HOURS_CTE = """
WITH b AS (SELECT DISTINCT ON (instant) * FROM bike_hours ORDER BY instant)
"""


def bike_design(spark: SparkSession, root: str) -> DataFrame:
    """instant, features (one-of-k calendar and weather blocks, then weather numbers), label."""
    hours = bike_hours(spark, root)
    return design_matrix(hours, CATEGORICAL, WEATHER, "cnt", key="instant")


def bike_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return bike_design(spark, root)


BIKE_DESIGN_MATRIX_SQL = BIKE_HOURS_CTE + """,
lv AS (SELECT """ + ", ".join(f"list_sort(list(DISTINCT {c})) AS l_{c}" for c in CATEGORICAL) + """ FROM b)
SELECT instant,
       """ + " || ".join(
    f"list_transform(lv.l_{c}, lambda v: CASE WHEN v = b.{c} THEN 1.0 ELSE 0.0 END)::DOUBLE[]"
    for c in CATEGORICAL) + """ || [temp, atemp, hum, windspeed]::DOUBLE[] AS features,
       cnt::DOUBLE AS label
FROM b CROSS JOIN lv
"""


def bike_category_detection(spark: SparkSession, root: str, max_values: int = 4) -> DataFrame:
    """Each hour's features with those of at most ``max_values`` different values renumbered as categories.

    What was found for each feature is written next to the result.
    """
    hours = bike_hours(spark, root).select(
        "instant", F.array(*[F.col(c).cast("double") for c in [*CATEGORICAL, *WEATHER]]).alias("features"),
        F.col("cnt").cast("double").alias("label"))
    found = written_once(detect_categories(hours, "features", max_values), "bike_category_detection", "categories")
    return renumber_categories(hours, "features", found)


_CATEGORY_NUMBER_SQL = ", ".join(
    f"""CASE WHEN (SELECT count(DISTINCT {c}) FROM b) <= 4
        THEN (SELECT count(DISTINCT o.{c}) FROM b o WHERE (o.{c} = 0 AND b.{c} <> 0) OR (o.{c} < b.{c} AND o.{c} <> 0 AND b.{c} <> 0))
        ELSE {c} END::DOUBLE""" for c in [*CATEGORICAL, *WEATHER])
BIKE_CATEGORY_DETECTION_SQL = BIKE_HOURS_CTE + f"SELECT instant, [{_CATEGORY_NUMBER_SQL}] AS features, cnt::DOUBLE AS label FROM b"


def bike_target_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Hire count with its log and square root and the inverse of each."""
    h = bike_hours(spark, root)
    log_cnt = transform_target("cnt", "log")
    sqrt_cnt = transform_target("cnt", "sqrt")
    return h.select("instant", "cnt", log_cnt.alias("log_cnt"), sqrt_cnt.alias("sqrt_cnt"),
                    inverse_target(log_cnt, "log").alias("back_from_log"),
                    inverse_target(sqrt_cnt, "sqrt").alias("back_from_sqrt"))


BIKE_TARGET_TRANSFORMS_SQL = BIKE_HOURS_CTE + """
SELECT instant, cnt, CASE WHEN cnt > 0 THEN ln(cnt) END AS log_cnt, sqrt(cnt) AS sqrt_cnt,
       exp(CASE WHEN cnt > 0 THEN ln(cnt) END) AS back_from_log, sqrt(cnt) * sqrt(cnt) AS back_from_sqrt
FROM b
"""


def bike_count_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of cnt, of its square root and of its log (cnt > 0)."""
    h = bike_hours(spark, root)
    values = (h.select(F.lit("raw").alias("transform"), F.col("cnt").cast("double").alias("x"))
              .unionByName(h.select(F.lit("sqrt").alias("transform"), transform_target("cnt", "sqrt").alias("x")))
              .unionByName(h.where(F.col("cnt") > 0)
                           .select(F.lit("log").alias("transform"), transform_target("cnt", "log").alias("x"))))
    return histogram(values, "x", bins, by="transform")


BIKE_COUNT_HISTOGRAM_SQL = BIKE_HOURS_CTE + """,
v AS (SELECT 'raw' AS t, cnt::DOUBLE AS x FROM b
      UNION ALL SELECT 'sqrt', sqrt(cnt) FROM b
      UNION ALL SELECT 'log', ln(cnt) FROM b WHERE cnt > 0),
st AS (SELECT t, min(x) AS lo, (max(x) - min(x)) / 20 AS w FROM v GROUP BY t),
binned AS (SELECT v.t, (CASE WHEN st.w = 0 THEN 0 ELSE least(floor((v.x - st.lo) / st.w), 19) END)::INT AS bin
           FROM v JOIN st USING (t)),
grid AS (SELECT t, lo, w, unnest(range(20)) AS bin FROM st)
SELECT g.t AS transform, g.bin::INT AS bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       count(bn.bin)::BIGINT AS rows
FROM grid g LEFT JOIN binned bn ON bn.t = g.t AND bn.bin = g.bin
GROUP BY g.t, g.bin, g.lo, g.w
"""


def bike_baseline_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting each hour by the mean count of its hour and day type."""
    h = bike_hours(spark, root)
    means = h.groupBy("hr", "workingday").agg(F.avg("cnt").alias("prediction"))
    scored = h.join(means, ["hr", "workingday"])
    m = regression_metrics(scored, "cnt", "prediction")
    return m.select("rows", "mse", "rmse", "mae", "r2", "explained_variance", "rmsle")


BIKE_BASELINE_REGRESSION_METRICS_SQL = BIKE_HOURS_CTE + """,
m AS (SELECT hr, workingday, avg(cnt) AS p FROM b GROUP BY hr, workingday),
s AS (SELECT b.cnt::DOUBLE AS y, m.p FROM b JOIN m USING (hr, workingday)),
mu AS (SELECT avg(y) AS my FROM s)
SELECT count(*)::BIGINT AS rows, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae, 1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) AS r2,
       avg((p - my) * (p - my)) AS explained_variance,
       sqrt(avg((ln(p + 1) - ln(y + 1)) * (ln(p + 1) - ln(y + 1)))) AS rmsle
FROM s CROSS JOIN mu
"""


def bike_holdout_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """About a fifth of the hours drawn as test; training is every other hour (anti-join by key)."""
    h = bike_hours(spark, root).select("instant", "cnt")
    train, test = holdout_split(h, "instant", fraction, seed)
    return (train.withColumn("part", F.lit("train"))
            .unionByName(test.withColumn("part", F.lit("test")))
            .select("instant", "part", "cnt"))


def bike_isotonic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Monotone increasing least-squares fit of cnt on temp, one row per distinct temperature."""
    h = bike_hours(spark, root).select("temp", F.col("cnt").cast("double").alias("cnt"))
    model = fit_isotonic(h, "temp", "cnt", increasing=True)
    temps = h.groupBy("temp").agg(F.count(F.lit(1)).alias("rows"))
    fitted = model.transform(temps.withColumn("features", F.col("temp")))
    return fitted.select("temp", "rows", F.col("prediction").alias("fitted"))


def _numeric_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in cols]))


def bike_least_squares_summary(spark: SparkSession, root: str) -> DataFrame:
    """OLS of cnt on weather and time columns with an intercept; r2 and rmse on all rows."""
    h = _numeric_features(bike_hours(spark, root), SUMMARY_TERMS).withColumn("label", F.col("cnt").cast("double"))
    model = fit_least_squares(h, "features", "label")
    summary = model.summary
    rows = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(SUMMARY_TERMS, model.coefficients.toArray())]
    out = spark.createDataFrame(rows, "term string, coefficient double")
    return out.withColumn("r2", F.lit(float(summary.r2))).withColumn("rmse", F.lit(float(summary.rootMeanSquaredError)))


def _mod5_parts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.pmod(F.col("instant"), F.lit(5)) == 0
    return df.where(~test), df.where(test)


def bike_log_target_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS on ln(cnt), predictions restored with exp, scored on held-out hours."""
    h = bike_hours(spark, root).where(F.col("cnt") > 0)
    h = _numeric_features(h, SUMMARY_TERMS).withColumn("label", F.ln("cnt"))
    train, test = _mod5_parts(h)
    model = fit_least_squares(train, "features", "label")
    scored = predict(model, test, "features").withColumn("restored", F.exp("prediction"))
    m = regression_metrics(scored, "cnt", "restored")
    return m.select(F.col("rows").alias("test_rows"), "rmse", "rmsle")


def bike_linear_gd_sweep(spark: SparkSession, root: str,
                         steps=(0.01, 0.025, 0.05, 0.1, 0.5, 1.0),
                         iterations=(1, 5, 10, 20, 50, 100)) -> DataFrame:
    """Held-out RMSLE of least squares by gradient descent for each step size and iteration count.

    The squared loss only needs the sufficient statistics X'X, X'y and n of the
    training rows, gathered in one distributed pass; every step of every run
    then happens on the d x d matrix, exactly as full-batch descent would.
    """
    design = bike_design(spark, root)
    train, test = _mod5_parts(design)
    stats = sufficient_statistics(train, "features", "label")
    runs, diverged = {}, []
    for s in steps:
        for w, bad, t in gradient_descent_sufficient(stats, s, sorted(iterations)):
            if bad:
                diverged.append((float(s), t))
            else:
                runs[f"{s}|{t}"] = w
    preds = F.array(*[F.struct(F.lit(k).alias("run"), linear_prediction("features", w).alias("prediction"))
                      for k, w in runs.items()])
    scored = test.select("label", F.inline(preds)) if runs else None
    metrics = {r.run: r for r in regression_metrics_by(scored, "run", "label", "prediction").collect()} \
        if scored is not None else {}
    rows = [(float(s), t, None, None, True) for s, t in diverged]
    for key, m in metrics.items():
        s, t = key.split("|")
        rows.append((float(s), int(t), m.rmsle, int(m.out_of_domain), False))
    return spark.createDataFrame(
        rows, "step double, iterations int, rmsle double, out_of_domain bigint, diverged boolean")


def bike_penalty_sweep(spark: SparkSession, root: str, step: float = 0.1, iterations: int = 10) -> DataFrame:
    """Held-out RMSLE of least squares by descent under L1 and L2 penalties, with and without an intercept.

    All settings start from the same sufficient statistics; the intercept is
    a feature that is always 1 and is penalised like the others.
    """
    design = bike_design(spark, root).withColumn("features", F.concat("features", F.array(F.lit(1.0))))
    train, test = _mod5_parts(design)
    with_one = sufficient_statistics(train, "features", "label")
    without = {**with_one, "xtx": with_one["xtx"][:-1, :-1], "xty": with_one["xty"][:-1]}
    settings = ([("l1", r, False) for r in (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)]
                + [("l2", r, False) for r in (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)] + [("l2", 1.0, True)])
    runs, rows = [], []
    for penalty, strength, intercept in settings:
        (w, diverged, _), = gradient_descent_sufficient(with_one if intercept else without, step, [iterations],
                                                        penalty=penalty, reg=strength)
        if diverged:
            rows.append((penalty, strength, intercept, None, None))
        else:
            weights = w if intercept else np.append(w, 0.0)
            runs.append(F.struct(F.lit(len(runs)).alias("run"), F.lit(penalty).alias("penalty"),
                                 F.lit(strength).alias("strength"), F.lit(intercept).alias("intercept"),
                                 linear_prediction("features", weights).alias("prediction")))
    if runs:
        scored = test.select("label", F.inline(F.array(*runs)))
        names = scored.select("run", "penalty", "strength", "intercept").distinct()
        found = regression_metrics_by(scored, "run", "label", "prediction").join(names, "run")
        rows += [(m.penalty, m.strength, m.intercept, m.rmsle, m.out_of_domain) for m in found.collect()]
    return spark.createDataFrame(
        rows, "penalty string, strength double, intercept boolean, rmsle double, out_of_domain bigint")


def bike_categorical_tree(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hires predicted by a depth-5 tree that treats calendar and weather codes as categories.

    Every hour is scored; every fifth is held out. The held-out errors and
    the tree's size are written next to the result.
    """
    hours = bike_hours(spark, root).select("instant", "cnt", *CATEGORICAL, *WEATHER)
    train, _ = _mod5_parts(hours)
    model = fit_categorical_tree(train, CATEGORICAL, WEATHER, "cnt")
    tree = model.stages[-1]
    part = F.when(F.pmod("instant", F.lit(5)) == 0, "test").otherwise("train")
    scored = written_once(model.transform(hours).select("instant", part.alias("part"), "cnt", "prediction"),
                          "bike_categorical_tree", "predictions")
    report = (regression_metrics(scored.where("part = 'test'"), "cnt", "prediction").select("mse", "mae", "rmsle")
              .withColumn("depth", F.lit(tree.depth)).withColumn("nodes", F.lit(tree.numNodes)))
    report.write.parquet(shared_path(spark, "bike_categorical_tree", "report", fresh=True))
    return scored


def _demand_features(hours: DataFrame) -> DataFrame:
    """Hours with ``month`` (in order of time), ``features`` and ``log_cnt``.

    The hour of day counts apart for working days and others. A station's
    level is how far its log hires of earlier months lie from those of all
    stations, drawn to 0 while it is new.
    """
    hours = (hours.withColumn("month", F.col("yr").cast("long") * 100 + F.col("mnth"))
             .withColumn("log_cnt", F.log1p(F.col("cnt").cast("double"))))
    overall = earlier_totals(hours, "month", F.col("log_cnt")).select("month", (F.col("total") / F.col("rows")).alias("mean"))
    levels = (earlier_totals(hours, "month", F.col("log_cnt"), ["station_id"]).join(F.broadcast(overall), "month")
              .select("month", F.col("station_id").alias("station"),
                      ((F.col("total") - F.col("rows") * F.col("mean")) / (F.col("rows") + 20)).alias("level")))

    def one_of(values: range, value):
        return F.transform(F.sequence(F.lit(values[0]), F.lit(values[-1])), lambda v: F.coalesce((v == value).cast("double"), F.lit(0.0)))

    numbers = [F.coalesce(n.cast("double"), F.lit(0.0)) for n in (
        F.col("level"), F.col("temp"), F.col("temp") * F.col("temp"), F.col("hum"), F.col("windspeed"), F.col("holiday"))]
    return (hours.join(levels, (hours["month"] == levels["month"]) & hours["station_id"].eqNullSafe(levels["station"]), "left")
            .drop(levels["month"])
            .withColumn("features", F.concat(F.array(F.lit(1.0), *numbers), one_of(range(48), F.col("hr") + 24 * F.col("workingday")),
                                             one_of(range(7), F.col("weekday")), one_of(range(1, 5), F.col("weathersit")))))


def bike_monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hires of every month as forecast from the earlier months alone, beside their plain mean.

    A forecast lies between 0 and the most hires of one hour so far. Each
    month's errors are written next to the result.
    """
    hours = written_once(_demand_features(bike_hours(spark, root)), "bike_monthly_backtest", "features")
    models = fit_each_period(hours, "month", "features", "log_cnt", penalty=3.0)
    means = (earlier_totals(hours, "month", F.col("cnt")).where("rows > 0")
             .select("month", (F.col("total") / F.col("rows")).alias("baseline"), "highest"))
    forecast = F.expm1(F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x))
    scored = written_once(
        hours.join(F.broadcast(models.join(means, "month")), "month")
        .select("instant", "yr", "mnth", "cnt", F.greatest(F.least(forecast, F.col("highest").cast("double")), F.lit(0.0)).alias("prediction"),
                "baseline"), "bike_monthly_backtest", "predictions")
    month = scored.withColumn("month", F.struct("yr", "mnth"))
    errors, plain = (regression_metrics_by(month, "month", "cnt", name) for name in ("prediction", "baseline"))
    (errors.select("month", "rows", "rmsle", "mae")
     .join(plain.select("month", F.col("rmsle").alias("baseline_rmsle"), F.col("mae").alias("baseline_mae")), "month")
     .select("month.*", "rows", "rmsle", "baseline_rmsle", "mae", "baseline_mae")
     .write.parquet(shared_path(spark, "bike_monthly_backtest", "report", fresh=True)))
    return scored


def _hash_split(df: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    parts = written_once(assign_parts(df, [0.8, 0.2], ["train", "test"], seed, ["instant"]), "bike_split")
    return parts.where(F.col("part") == "train").drop("part"), parts.where(F.col("part") == "test").drop("part")


def _score(name: str, model, test: DataFrame) -> tuple[DataFrame, tuple]:
    scored = written_once(predict(model, test, "features").select("instant", "label", "prediction"), "bike_scores", name)
    m = regression_metrics(scored, "label", "prediction").first()
    return scored.withColumn("model", F.lit(name)), (name, m.mse, m.mae, m.rmsle, int(m.out_of_domain))


def bike_demand_regression(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of least squares, a depth-5 tree and 10-round boosted trees on the design matrix."""
    design = bike_design(spark, root)
    train, test = _hash_split(design)
    train = train.cache()
    models = {
        "linear": fit_least_squares(train),
        "tree": fit_tree_regressor(train, max_depth=5, max_bins=32),
        "gbt": fit_gbt_regressor(train, max_iter=10),
    }
    scored, rows = [], []
    for name, model in models.items():
        s, r = _score(name, model, test)
        scored.append(s)
        rows.append(r)
    out_path = shared_path(spark, "bike_demand_regression", "predictions", fresh=True)
    all_scored = scored[0]
    for s in scored[1:]:
        all_scored = all_scored.unionByName(s)
    write_predictions(all_scored, out_path, fmt="parquet")
    train.unpersist()
    return spark.createDataFrame(rows, "model string, mse double, mae double, rmsle double, out_of_domain bigint")


def bike_tree_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSLE of trees by depth and bins, and of boosted trees by rounds and depth."""
    design = bike_design(spark, root)
    train, test = _hash_split(design)
    train = train.cache()
    settings = ([("tree", d, 32, 1) for d in (1, 2, 5, 10, 20)]
                + [("tree", 5, b, 1) for b in (2, 4, 8, 16, 64, 100)]
                + [("gbt", 5, 32, it) for it in (1, 5, 10, 20)]
                + [("gbt", d, 32, 10) for d in (1, 3, 10)])
    rows = []
    for kind, depth, bins, rounds in settings:
        if kind == "tree":
            model = fit_tree_regressor(train, max_depth=depth, max_bins=bins)
        else:
            model = fit_gbt_regressor(train, max_iter=rounds, max_depth=depth, max_bins=bins)
        _, r = _score(kind, model, test)
        rows.append((kind, depth, bins, rounds, r[3], r[4]))
    train.unpersist()
    return spark.createDataFrame(
        rows, "model string, max_depth int, max_bins int, iterations int, rmsle double, out_of_domain bigint")


def bike_glm_fit(spark: SparkSession, root: str, reg: float = 0.3) -> DataFrame:
    """Gaussian identity GLM with regularisation: coefficients, standard errors, deviance, AIC."""
    h = _numeric_features(bike_hours(spark, root), SUMMARY_TERMS).withColumn("label", F.col("cnt").cast("double"))
    model = fit_glm(h, reg=reg)
    s = model.summary
    coefs = [float(c) for c in model.coefficients.toArray()] + [float(model.intercept)]
    terms = SUMMARY_TERMS + ["intercept"]
    rows = [(t, c, float(e), float(tv), float(pv)) for t, c, e, tv, pv in
            zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    out = spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, "
                                      "p_value double")
    return out.select("*", F.lit(float(s.deviance)).alias("deviance"),
                      F.lit(float(s.nullDeviance)).alias("null_deviance"),
                      F.lit(float(s.aic)).alias("aic"), F.lit(float(s.dispersion)).alias("dispersion"),
                      F.lit(int(s.residualDegreeOfFreedom)).cast("bigint").alias("residual_dof"))


def bike_ridge_and_lasso(spark: SparkSession, root: str) -> DataFrame:
    """L2 (0.01), L1 and elastic-net least squares on the design matrix, with held-out error."""
    design = bike_design(spark, root)
    train, test = _hash_split(design)
    train = train.cache()
    configs = [("ridge", 0.01, 0.0), ("lasso", 0.1, 1.0), ("elastic_net", 0.1, 0.5)]
    rows = []
    for name, reg, mix in configs:
        model = fit_linear(train, reg=reg, elastic_net=mix, max_iter=100)
        _, r = _score(name, model, test)
        coefs = model.coefficients.toArray()
        rows.append((name, reg, mix, float(model.intercept), int(np.count_nonzero(coefs)),
                     float(np.abs(coefs).sum()), r[1], r[3]))
    train.unpersist()
    return spark.createDataFrame(rows, "model string, reg double, elastic_net double, intercept double, "
                                       "nonzero_coefficients int, l1_norm double, mse double, rmsle double")


def bike_tree_description(spark: SparkSession, root: str) -> DataFrame:
    """Depth, node count, tree count and rules of the fitted tree, forest and boosted trees."""
    design = bike_design(spark, root)
    models = {
        "tree": fit_tree_regressor(design, max_depth=5),
        "forest": fit_forest_regressor(design, num_trees=20, max_depth=5),
        "gbt": fit_gbt_regressor(design, max_iter=10),
    }
    rows = []
    for name, m in models.items():
        trees = getattr(m, "trees", None) or [m]
        rows.append((name, len(trees), max(t.depth for t in trees), sum(t.numNodes for t in trees),
                     m.toDebugString))
    return spark.createDataFrame(rows, "model string, num_trees int, max_depth int, num_nodes int, rules string")


def bike_station_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and range of hourly hires per station and hour of day."""
    h = bike_hours(spark, root)
    return h.groupBy("station_id", "hr").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("cnt").alias("mean_cnt"),
        F.stddev_pop("cnt").alias("stddev_cnt"), F.min("cnt").alias("min_cnt"), F.max("cnt").alias("max_cnt"))


BIKE_STATION_DEMAND_PROFILE_SQL = BIKE_HOURS_CTE + """
SELECT station_id, hr, count(*)::BIGINT AS hours, avg(cnt) AS mean_cnt, stddev_pop(cnt) AS stddev_cnt,
       min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM b GROUP BY station_id, hr
"""
