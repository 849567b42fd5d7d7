"""Model fitting: ``pyspark.ml`` estimators behind one signature each, plus
gradient descent with an explicit step size.

Features are ``array<double>`` columns in the rest of the library; learners
convert them to ``pyspark.ml`` vectors with the JVM-side ``array_to_vector``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression,
                                   IsotonicRegression, LinearRegression, RandomForestRegressor)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlworks.operators.linalg import gram_matrix
from mlworks.session import ship_package

VEC = "__features_vec"


def with_vector(df: DataFrame, features: str) -> DataFrame:
    """Add the ``pyspark.ml`` vector form of an array column."""
    return df.withColumn(VEC, array_to_vector(F.col(features)))


def _fit(estimator, df: DataFrame, features: str, label: str):
    estimator = estimator.setFeaturesCol(VEC).setLabelCol(label)
    return estimator.fit(with_vector(df, features))


def predict(model, df: DataFrame, features: str) -> DataFrame:
    """Apply a fitted model to rows with an array feature column."""
    return model.transform(with_vector(df, features)).drop(VEC)


def positive_score(col: str = "probability") -> Column:
    """Score of class 1 from a probability or raw-prediction vector."""
    return vector_to_array(F.col(col))[1]


# ------------------------------------------------------------------ classification

def fit_logistic(df, features="features", label="label", reg=0.3, elastic_net=0.8, max_iter=10,
                 fit_intercept=True, threshold=0.5):
    return _fit(LogisticRegression(regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter,
                                   fitIntercept=fit_intercept, threshold=threshold), df, features, label)


def fit_linear_svm(df, features="features", label="label", max_iter=10, reg=0.0):
    return _fit(LinearSVC(maxIter=max_iter, regParam=reg), df, features, label)


def fit_naive_bayes(df, features="features", label="label", smoothing=1.0):
    return _fit(NaiveBayes(smoothing=smoothing, modelType="multinomial"), df, features, label)


def fit_tree_classifier(df, features="features", label="label", max_depth=5, max_bins=32,
                        impurity="gini", seed=42):
    return _fit(DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed),
                df, features, label)


def fit_forest_classifier(df, features="features", label="label", num_trees=20, max_depth=5, seed=42):
    return _fit(RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed), df, features, label)


def fit_gbt_classifier(df, features="features", label="label", max_iter=10, max_depth=5, seed=42):
    return _fit(GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=seed), df, features, label)


def fit_mlp(df, layers: Sequence[int], features="features", label="label", max_iter=100,
            block_size=128, seed=1234):
    return _fit(MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, blockSize=block_size,
                                               seed=seed), df, features, label)


# ------------------------------------------------------------------ regression

def fit_linear(df, features="features", label="label", reg=0.1, elastic_net=1.0, max_iter=10,
               fit_intercept=True, solver="auto", standardize=True):
    return _fit(LinearRegression(regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter,
                                 fitIntercept=fit_intercept, solver=solver, standardization=standardize),
                df, features, label)


def fit_least_squares(df, features="features", label="label", fit_intercept=True):
    """Ordinary least squares through the normal equations (exact, one pass)."""
    return fit_linear(df, features, label, reg=0.0, elastic_net=0.0, max_iter=100,
                      fit_intercept=fit_intercept, solver="normal")


def fit_ridge(df, features="features", label="label", reg=0.01):
    return fit_linear(df, features, label, reg=reg, elastic_net=0.0, max_iter=100)


def fit_glm(df, features="features", label="label", family="gaussian", link="identity", reg=0.3,
            max_iter=25):
    return _fit(GeneralizedLinearRegression(family=family, link=link, regParam=reg, maxIter=max_iter),
                df, features, label)


def fit_tree_regressor(df, features="features", label="label", max_depth=5, max_bins=32, seed=42):
    return _fit(DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, seed=seed), df, features, label)


def fit_categorical_tree(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
                         max_depth: int = 5, max_bins: int = 32, seed: int = 42):
    """A regression tree that may send any set of a category's values to one side of a split.

    Returns a pipeline model over the original columns. Values that training
    rows lack, and NULLs, count as one further category.
    """
    indexed = [f"{c}__index" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[*indexed, *numeric], outputCol=VEC, handleInvalid="keep"),
        DecisionTreeRegressor(featuresCol=VEC, labelCol=label, maxDepth=max_depth, maxBins=max_bins, seed=seed),
    ]).fit(df)


def fit_forest_regressor(df, features="features", label="label", num_trees=20, max_depth=5, seed=42):
    return _fit(RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed), df, features, label)


def fit_gbt_regressor(df, features="features", label="label", max_iter=10, max_depth=5, max_bins=32,
                      step=0.1, seed=42):
    return _fit(GBTRegressor(maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, stepSize=step, seed=seed),
                df, features, label)


def fit_isotonic(df, feature: str, label: str, increasing=True, weight: str | None = None):
    est = IsotonicRegression(isotonic=increasing, featuresCol=feature, labelCol=label)
    if weight:
        est = est.setWeightCol(weight)
    return est.fit(df)


# ------------------------------------------------------------------ gradient descent

def _lit_weights(w: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in w]).cast("array<double>")


def linear_prediction(features: str, weights: np.ndarray, intercept: float = 0.0) -> Column:
    """``w . x + b`` as a column expression (the weights are literals in the plan)."""
    w = np.asarray(weights, dtype=float)
    dot = F.aggregate(F.zip_with(F.col(features), _lit_weights(w), lambda x, v: x * v),
                      F.lit(0.0).cast("double"), lambda a, b: a + b)
    return dot + F.lit(float(intercept))


def _sigmoid(m: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * m))


def mean_gradients(df: DataFrame, features: str, label: str, weights: np.ndarray, intercepts: np.ndarray,
                   loss: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Mean gradients (d x C), intercept gradients and mean losses (C) of C weight vectors.

    Each task multiplies its Arrow batches by the d x C weight matrix with
    NumPy and emits one partial sum; the partials are added by a grouped
    aggregate over their cells, so only the d x C result reaches the driver.
    """
    d, c = weights.shape
    w_list, b_list = weights.tolist(), intercepts.tolist()

    def partials(batches):
        import pandas as pd
        w = np.asarray(w_list, dtype=float)
        b = np.asarray(b_list, dtype=float)
        g = np.zeros((d, c))
        gb = np.zeros(c)
        lo = np.zeros(c)
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)[:, None]
            with np.errstate(over="ignore", invalid="ignore"):
                m = x @ w + b
                if loss == "logistic":
                    r = _sigmoid(m) - y
                    lo += (np.logaddexp(0.0, m) - y * m).sum(axis=0)
                else:
                    r = m - y
                    lo += (0.5 * r * r).sum(axis=0)
                g += x.T @ r
                gb += r.sum(axis=0)
            n += len(y)
        yield pd.DataFrame({"v": [np.concatenate([g.reshape(-1), gb, lo, [n]]).tolist()]})

    ship_package(df.sparkSession)
    rows = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    cells = (rows.mapInPandas(partials, "v array<double>")
             .select(F.posexplode("v").alias("i", "v"))
             .groupBy("i").agg(F.sum("v").alias("v"))
             .collect())
    flat = np.zeros(d * c + 2 * c + 1)
    for r in cells:
        flat[r.i] = r.v
    n = int(flat[-1])
    if n == 0:
        return np.zeros((d, c)), np.zeros(c), np.zeros(c), 0
    g = flat[: d * c].reshape(d, c) / n
    gb = flat[d * c: d * c + c] / n
    lo = flat[d * c + c: d * c + 2 * c] / n
    return g, gb, lo, n


def gradient_descent_many(df: DataFrame, features: str, label: str, configs: Sequence[dict],
                          loss: str = "logistic", iterations: int = 10,
                          record_at: Sequence[int] | None = None, intercept: bool = False) -> list[dict]:
    """Full-batch gradient descent for several settings side by side, one data pass per step.

    Each config holds ``step`` and optionally ``penalty`` ("l1"/"l2") and
    ``reg``. At step t, ``eta = step / sqrt(t)``; no penalty: ``w -= eta*g``;
    L2: ``w = w*(1 - eta*reg) - eta*g``; L1: a plain step, then
    soft-thresholding by ``eta*reg``. All start at zero. Returns per config
    ``weights`` and ``intercepts`` by recorded step, the loss history and
    ``diverged`` (a weight stopped being finite; the run stops there).
    """
    dim = df.select(F.max(F.size(features))).first()[0] or 0
    record = set(record_at or [iterations])
    c = len(configs)
    w = np.zeros((dim, c))
    b = np.zeros(c)
    out = [{"weights": {}, "intercepts": {}, "loss_history": [], "diverged": False} for _ in configs]
    for t in range(1, iterations + 1):
        live = [i for i in range(c) if not out[i]["diverged"]]
        if not live:
            break
        g, gb, lo, n = mean_gradients(df, features, label, w[:, live], b[live], loss)
        if n == 0:
            break
        for k, i in enumerate(live):
            cfg = configs[i]
            out[i]["loss_history"].append(float(lo[k]))
            eta = cfg["step"] / math.sqrt(t)
            reg = cfg.get("reg", 0.0)
            with np.errstate(over="ignore", invalid="ignore"):
                if cfg.get("penalty") == "l2":
                    w[:, i] = w[:, i] * (1.0 - eta * reg) - eta * g[:, k]
                else:
                    w[:, i] = w[:, i] - eta * g[:, k]
                    if cfg.get("penalty") == "l1":
                        w[:, i] = np.sign(w[:, i]) * np.maximum(np.abs(w[:, i]) - eta * reg, 0.0)
                if intercept:
                    b[i] = b[i] - eta * gb[k]
            if not (np.all(np.isfinite(w[:, i])) and np.isfinite(b[i])):
                out[i]["diverged"] = True
            elif t in record:
                out[i]["weights"][t] = w[:, i].copy()
                out[i]["intercepts"][t] = float(b[i])
    return out


def gradient_descent(df: DataFrame, features: str, label: str, loss: str = "squared",
                     iterations: int = 10, step: float = 0.01, penalty: str | None = None,
                     reg: float = 0.0, intercept: bool = False) -> dict:
    """One gradient-descent run; returns final weights, intercept, loss history and ``diverged``."""
    run = gradient_descent_many(df, features, label, [{"step": step, "penalty": penalty, "reg": reg}],
                                loss, iterations, list(range(1, iterations + 1)), intercept)[0]
    last = max(run["weights"]) if run["weights"] else None
    dim = df.select(F.max(F.size(features))).first()[0] or 0
    return {"weights": run["weights"][last] if last else np.zeros(dim),
            "intercept": run["intercepts"][last] if last else 0.0,
            "loss_history": run["loss_history"], "diverged": run["diverged"]}


def fit_linear_gd(df, features="features", label="label", iterations=10, step=0.025, penalty=None,
                  reg=0.0, intercept=False) -> dict:
    return gradient_descent(df, features, label, "squared", iterations, step, penalty, reg, intercept)


def fit_logistic_gd(df, features="features", label="label", iterations=10, step=1.0, penalty=None,
                    reg=0.0, intercept=False) -> dict:
    return gradient_descent(df, features, label, "logistic", iterations, step, penalty, reg, intercept)


# ------------------------------------------------------------------ sufficient statistics

def sufficient_statistics(df: DataFrame, features: str, label: str) -> dict:
    """X'X, X'y, y'y and n of the rows, in one distributed pass.

    The rows ``[x..., y]`` form one matrix whose Gram matrix is summed from
    per-task partials; only the (d+1) x (d+1) result reaches the driver.
    """
    rows = df.select(F.concat(F.col(features), F.array(F.col(label).cast("double"))).alias("r"))
    n = rows.count()
    if n == 0:
        raise ValueError("no rows")
    gram = gram_matrix(rows, "r")
    d = gram.shape[0] - 1
    return {"xtx": gram[:d, :d], "xty": gram[:d, d], "yty": gram[d, d], "n": n}


def gradient_descent_sufficient(stats: dict, step: float, record_at: Sequence[int], decay: bool = True,
                                penalty: str | None = None, reg: float = 0.0):
    """Full-batch least-squares descent from zero weights, no intercept, on sufficient statistics.

    The mean gradient is ``(X'X w - X'y) / n``, identical to a pass over the
    rows. ``penalty`` "l2" shrinks the weights before each step, "l1"
    soft-thresholds them after it. Yields ``(weights, diverged, t)`` after
    each iteration in ``record_at``.
    """
    xtx, xty, n = stats["xtx"], stats["xty"], stats["n"]
    w = np.zeros(len(xty))
    diverged = False
    wanted = set(record_at)
    for t in range(1, max(record_at) + 1):
        if not diverged:
            grad = (xtx @ w - xty) / n
            eta = step / math.sqrt(t) if decay else step
            with np.errstate(over="ignore", invalid="ignore"):
                w = (w * (1.0 - eta * reg) if penalty == "l2" else w) - eta * grad
                if penalty == "l1":
                    w = np.sign(w) * np.maximum(np.abs(w) - eta * reg, 0.0)
            diverged = not np.all(np.isfinite(w))
        if t in wanted:
            yield w.copy(), diverged, t




# ------------------------------------------------------------------ wrappers and summaries

def fit_log_target(df: DataFrame, fit, features: str = "features", label: str = "label"):
    """Fit any regressor on ``ln(label)`` (positive labels only); returns a scorer on the count scale.

    The returned function adds ``prediction`` = exp of the model's output, so
    truth and prediction are compared on the same scale.
    """
    logged = df.where(F.col(label) > 0).withColumn("__log_label", F.ln(F.col(label)))
    model = fit(logged, features, "__log_label")

    def score(rows: DataFrame) -> DataFrame:
        out = predict(model, rows, features)
        return out.withColumn("prediction", F.exp("prediction"))

    return model, score


def training_summary(model) -> dict:
    """Coefficients, intercept, iterations, objective history, RMSE and R² of a linear fit."""
    s = model.summary
    out = {"coefficients": [float(c) for c in model.coefficients.toArray()],
           "intercept": float(model.intercept)}
    for name in ("totalIterations", "objectiveHistory", "rootMeanSquaredError", "r2", "meanAbsoluteError"):
        try:
            value = getattr(s, name)
            out[name] = list(value) if isinstance(value, list) else value
        except Exception:
            out[name] = None
    return out


def build_pipeline(algorithm: str, categorical: Sequence[str] = (), numeric: Sequence[str] = (),
                   label: str = "label", **params):
    """Indexers and one-of-k encoders for categorical columns, an assembler, and a learner by name."""
    learners = {
        "logistic": LogisticRegression, "svm": LinearSVC, "naive_bayes": NaiveBayes,
        "tree_classifier": DecisionTreeClassifier, "forest_classifier": RandomForestClassifier,
        "gbt_classifier": GBTClassifier, "linear": LinearRegression, "glm": GeneralizedLinearRegression,
        "tree_regressor": DecisionTreeRegressor, "forest_regressor": RandomForestRegressor,
        "gbt_regressor": GBTRegressor,
    }
    stages = []
    encoded = []
    if categorical:
        idx = [f"{c}__idx" for c in categorical]
        encoded = [f"{c}__vec" for c in categorical]
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=encoded, dropLast=False, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features", handleInvalid="keep"))
    stages.append(learners[algorithm](featuresCol="features", labelCol=label, **params))
    return Pipeline(stages=stages)
