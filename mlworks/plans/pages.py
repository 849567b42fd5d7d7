"""Jobs over the crawled page table (``web_pages``) and its evergreen label.

The crawl delivers numbers as text with "?" for missing values and some
values wrapped in quotes. Everything here starts from
:func:`coerced_pages`, which parses them once in a single projection.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from mlworks.operators.cleaning import coerce_numeric, fill_missing
from mlworks.operators.evaluation import best_threshold, binary_auc, binary_auc_by, multiclass_metrics, roc_curve
from mlworks.operators.learners import (VEC, fit_forest_classifier, fit_gbt_classifier, fit_linear_svm, fit_logistic,
                                        fit_mlp, fit_naive_bayes, fit_tree_classifier, gradient_descent_many, linear_prediction, positive_score,
                                        predict, with_vector)
from mlworks.operators.sampling import assign_parts
from mlworks.operators.stages import TextNumbers
from mlworks.operators.text import filter_tokens, split_tokens
from mlworks.operators.vectors import dimension_stats, standardize
from mlworks.operators.linalg import fix_signs, principal_components
from mlworks.session import shared_path, written_once
from mlworks.sources.files import libsvm_lines
from mlworks.sources.tables import PAGE_NUMERIC_COLUMNS, read_table

PARSED_COLUMNS = ["alchemy_category_score", *PAGE_NUMERIC_COLUMNS]
SCORE_COLUMN = "linkwordscore"
# A page is predicted evergreen by the fixed rule when its link-word score is at least this.
RULE_THRESHOLD = 50.0


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def coerced_pages(spark: SparkSession, root: str) -> DataFrame:
    """urlid, label, category and the 22 parsed numbers (NULL where missing) plus missing_count."""
    p = pages(spark, root).select("urlid", "label", "alchemy_category", *PARSED_COLUMNS)
    return coerce_numeric(p, PARSED_COLUMNS, missing_count="missing_count")


def filled_pages(spark: SparkSession, root: str) -> DataFrame:
    """The parsed pages with 0 in place of every missing number."""
    return fill_missing(coerced_pages(spark, root), PARSED_COLUMNS, 0.0).drop("missing_count")


def page_numeric_coercion(spark: SparkSession, root: str, write_filled: bool = True) -> DataFrame:
    """Parsed page numbers with NULL for missing, and a zero-filled copy written alongside."""
    if write_filled:
        filled = filled_pages(spark, root).select("urlid", "label", *PARSED_COLUMNS)
        filled.write.mode("overwrite").parquet(shared_path(spark, "page_numeric_coercion", "filled",
                                                           fresh=True))
    return coerced_pages(spark, root).select("urlid", "label", *PARSED_COLUMNS, "missing_count")


NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parsed_sql(col: str) -> str:
    """DuckDB expression: the finite double in text column ``col``, or NULL."""
    t = f"""trim(regexp_replace(trim("{col}"), '^"(.*)"$', '\\1'))"""
    v = f"CASE WHEN regexp_matches({t}, '{NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


PAGE_NUMERIC_COERCION_SQL = (
    "SELECT urlid, label, "
    + ", ".join(f'{parsed_sql(c)} AS "{c}"' for c in PARSED_COLUMNS)
    + ", (" + " + ".join(f"({parsed_sql(c)} IS NULL)::INT" for c in PARSED_COLUMNS)
    + ")::INT AS missing_count FROM web_pages")


# ------------------------------------------------------------------ feature vectors

def category_levels(df: DataFrame, col: str = "alchemy_category") -> list[str]:
    """Distinct category values sorted in binary order (a fitted one-of-k encoder)."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def page_features(df: DataFrame, levels: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """urlid, features (21 numbers then a 0/1 category block), label as double."""
    levels = levels if levels is not None else category_levels(df)
    numbers = [F.col(c).cast("double") for c in PAGE_NUMERIC_COLUMNS]
    block = [F.when(F.col("alchemy_category") == F.lit(v), 1.0).otherwise(0.0) for v in levels]
    out = df.select("urlid", F.array(*numbers, *block).alias("features"),
                    F.col("label").cast("double").alias("label"))
    return out, levels


def page_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One feature vector per page: zero-filled numbers and a one-of-k category block."""
    return page_features(filled_pages(spark, root))[0]


FILLED_SQL = ", ".join(f"coalesce({parsed_sql(c)}, 0.0)" for c in PAGE_NUMERIC_COLUMNS)
PAGE_FEATURE_VECTORS_SQL = f"""
WITH cats AS (SELECT list_sort(list(DISTINCT alchemy_category)) AS c FROM web_pages)
SELECT urlid,
       list_concat([{FILLED_SQL}],
                   list_transform(cats.c, lambda x: CASE WHEN x = alchemy_category THEN 1.0 ELSE 0.0 END)::DOUBLE[])
         AS features,
       label::DOUBLE AS label
FROM web_pages CROSS JOIN cats
"""


def page_libsvm_export(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Pages as LIBSVM lines (integer label, 1-based non-zero ``index:value`` pairs)."""
    vectors = page_feature_vectors(spark, root)
    lines = vectors.select("urlid", libsvm_lines("label", "features").alias("line"))
    if write:
        lines.select("line").write.mode("overwrite").text(shared_path(spark, "page_libsvm_export",
                                                                      fresh=True))
    return lines


# ------------------------------------------------------------------ score metrics

def page_scores(spark: SparkSession, root: str) -> DataFrame:
    """The zero-filled link-word score of every page next to its label."""
    return filled_pages(spark, root).select(F.col(SCORE_COLUMN).alias("score"), "label")


def page_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the link-word score."""
    return binary_auc(page_scores(spark, root), "label", "score")


def page_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False- and true-positive rates and precision at each distinct score."""
    return roc_curve(page_scores(spark, root), "label", "score")


def page_best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """F1 at every threshold of the score, flagging the best."""
    return best_threshold(page_scores(spark, root), "label", "score")


SCORE_SQL = f"coalesce({parsed_sql(SCORE_COLUMN)}, 0.0)"
CURVE_CTE = f"""
WITH s AS (SELECT {SCORE_SQL} AS score, label FROM web_pages),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             (SELECT sum(pos) FROM g) AS P, (SELECT sum(neg) FROM g) AS N FROM g),
pts AS (SELECT score, P, N,
               CASE WHEN N > 0 THEN fp / N END AS x, CASE WHEN P > 0 THEN tp / P END AS y,
               tp / (tp + fp) AS prec FROM c)
"""

PAGE_ROC_CURVE_SQL = CURVE_CTE + "SELECT score AS threshold, x AS fpr, y AS tpr, prec AS precision FROM pts"

PAGE_SCORE_AUC_SQL = CURVE_CTE + """,
seg AS (SELECT x, y, prec,
               lag(x, 1, 0.0) OVER (ORDER BY score DESC) AS x0, lag(y, 1, 0.0) OVER (ORDER BY score DESC) AS y0,
               coalesce(lag(prec) OVER (ORDER BY score DESC), prec) AS p0, P, N FROM pts)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((x - x0) * (y + y0) / 2) END AS auc_roc,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((y - y0) * (prec + p0) / 2) END AS auc_pr
FROM seg
"""

PAGE_BEST_THRESHOLD_SQL = CURVE_CTE + """,
f AS (SELECT score AS threshold,
             CASE WHEN coalesce(prec, 0) + coalesce(y, 0) > 0
                  THEN 2 * coalesce(prec, 0) * coalesce(y, 0) / (coalesce(prec, 0) + coalesce(y, 0))
                  ELSE 0.0 END AS f1 FROM pts)
SELECT threshold, f1,
       threshold = (SELECT threshold FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1) AS best
FROM f
"""


def page_rule_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 and FPR of the rule score >= 50."""
    s = page_scores(spark, root).select(
        "label", F.when(F.col("score") >= RULE_THRESHOLD, 1).otherwise(0).alias("prediction"))
    return multiclass_metrics(s, "label", "prediction")


PAGE_RULE_CLASSIFICATION_METRICS_SQL = f"""
WITH s AS (SELECT label AS y, CASE WHEN {SCORE_SQL} >= {RULE_THRESHOLD} THEN 1 ELSE 0 END AS p FROM web_pages),
t AS (SELECT count(*)::DOUBLE AS n FROM s),
cls AS (SELECT y AS c, count(*) AS sup FROM s GROUP BY y),
m AS (SELECT c, sup,
             (SELECT count(*) FROM s WHERE s.p = cls.c AND s.y = cls.c) AS tp,
             (SELECT count(*) FROM s WHERE s.p = cls.c) AS pred FROM cls),
r AS (SELECT sup / (SELECT n FROM t) AS w,
             CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS pr,
             CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS rc,
             CASE WHEN (SELECT n FROM t) - sup > 0 THEN (pred - tp) / ((SELECT n FROM t) - sup) ELSE 0.0 END AS fpr
      FROM m)
SELECT (SELECT count(*) FILTER (WHERE y = p) FROM s) / (SELECT n FROM t) AS accuracy,
       sum(w * pr) AS weighted_precision, sum(w * rc) AS weighted_recall,
       sum(w * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END) AS weighted_f1,
       sum(w * fpr) AS weighted_fpr
FROM r
"""


# ------------------------------------------------------------------ naive Bayes, closed form

def naive_bayes_parameters(df: DataFrame, features: str, label: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes in closed form, one grouped pass over exploded cells.

    prior = ln(n_c / n); log_prob = ln((S_cj + a) / (S_c + a*d)) where S_cj
    sums feature j over class c and d is the feature count. Negative values
    count as 0.
    """
    cells = df.select(F.col(label).cast("int").alias("label"),
                      F.posexplode(F.transform(features, lambda x: F.greatest(x, F.lit(0.0))))
                      .alias("feature_index", "x"))
    sums = cells.groupBy("label", "feature_index").agg(F.sum("x").alias("s"))
    classes = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_c"))
    n = df.agg(F.count(F.lit(1))).scalar()
    d = df.agg(F.max(F.size(features))).scalar()
    totals = sums.groupBy("label").agg(F.sum("s").alias("s_c"))
    return (sums.join(totals, "label").join(classes, "label")
            .select("label", F.col("feature_index").cast("int"),
                    F.ln(F.col("n_c") / n).alias("prior"),
                    F.ln((F.col("s") + smoothing) / (F.col("s_c") + smoothing * d)).alias("log_prob")))


def page_naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form naive Bayes parameters of the evergreen label over page features."""
    return naive_bayes_parameters(page_feature_vectors(spark, root), "features", "label", 1.0)


PAGE_NAIVE_BAYES_MODEL_SQL = f"""
WITH fv AS ({PAGE_FEATURE_VECTORS_SQL}),
cells AS (SELECT label::INT AS label, (generate_subscripts(features, 1) - 1) AS j,
                 greatest(unnest(features), 0.0) AS x FROM fv),
s AS (SELECT label, j, sum(x) AS s FROM cells GROUP BY label, j),
tot AS (SELECT label, sum(s) AS s_c FROM s GROUP BY label),
cls AS (SELECT label::INT AS label, count(*) AS n_c FROM fv GROUP BY 1),
d AS (SELECT max(len(features)) AS d, count(*) AS n FROM fv)
SELECT s.label, s.j::INT AS feature_index, ln(cls.n_c / d.n) AS prior, ln((s.s + 1.0) / (tot.s_c + d.d)) AS log_prob
FROM s JOIN tot USING (label) JOIN cls USING (label) CROSS JOIN d
"""


# ------------------------------------------------------------------ principal components

def page_principal_components(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k principal components of the centred zero-filled page numbers and their variances."""
    filled = filled_pages(spark, root)
    vectors = filled.select(F.array(*[F.col(c) for c in PAGE_NUMERIC_COLUMNS]).alias("x"))
    comps, eig = principal_components(vectors, "x", k)
    rows = [(i + 1, float(eig[i]), [float(v) for v in comps[:, i]]) for i in range(comps.shape[1])]
    return spark.createDataFrame(rows, "component int, variance double, loadings array<double>")


def numpy_principal_components(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigen-decomposition of the sample covariance in NumPy, for checks on small data."""
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    return fix_signs(vecs[:, order]), vals[order]


# ------------------------------------------------------------------ classifiers

def page_scorer(name: str) -> Pipeline:
    """An untrained evergreen scorer by name, which takes raw rows of the page table."""
    learner = {
        "LR": lambda: LogisticRegression(maxIter=50, regParam=0.01),
        "DT": lambda: DecisionTreeClassifier(maxDepth=5, seed=42),
        "RF": lambda: RandomForestClassifier(numTrees=50, maxDepth=6, seed=42),
        "GBT": lambda: GBTClassifier(maxIter=20, maxDepth=3, seed=42),
        "NB": lambda: NaiveBayes(),
    }[name]()
    least = 0.0 if name == "NB" else None
    return Pipeline(stages=[TextNumbers(inputCols=PAGE_NUMERIC_COLUMNS, outputCol="features", least=least), learner])


def saved_page_scorers(spark: SparkSession, root: str, names: tuple[str, ...] = ("LR", "DT", "RF", "GBT", "NB")) -> DataFrame:
    """Train scorers on four fifths of the raw pages, save them, and score the rest with the reloaded copies."""
    held_out = F.col("urlid") % 5 == 0
    raw = pages(spark, root).select("urlid", "label", *PAGE_NUMERIC_COLUMNS)
    scored = []
    for name in names:
        path = shared_path(spark, "saved_page_scorers", name, fresh=True)
        page_scorer(name).fit(raw.where(~held_out)).save(path)
        probability = positive_score("probability")
        scored.append(PipelineModel.load(path).transform(raw.where(held_out)).select(
            "urlid", F.lit(name).alias("model"), "label", probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction")))
    return reduce(DataFrame.unionByName, scored)


def page_split(spark: SparkSession, root: str, seed: int = 42) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Train and test rows (80/20 by a hash of urlid) in three feature sets.

    ``raw``: the 21 zero-filled numbers; ``scaled``: those standardised with
    training statistics; ``full``: scaled numbers plus the category block,
    whose levels come from training rows. The vectors are written once, so
    that no fit or score parses the pages again.
    """
    parts = assign_parts(filled_pages(spark, root), [0.8, 0.2], ["train", "test"], seed, ["urlid"])
    pages_read = written_once(parts.select(
        "urlid", "part", "alchemy_category", F.col("label").cast("double").alias("label"),
        F.array(*[F.col(c) for c in PAGE_NUMERIC_COLUMNS]).alias("raw")), "page_split", "pages")
    train = pages_read.where("part = 'train'")
    block = F.array(*[F.when(F.col("alchemy_category") == F.lit(v), 1.0).otherwise(0.0) for v in category_levels(train)])
    scaled = standardize(pages_read, "raw", "scaled", stats=dimension_stats(train, "raw"))
    vectors = written_once(scaled.select("urlid", "part", "label", "raw", "scaled", F.concat("scaled", block).alias("full")),
                           "page_split", "vectors")
    return {name: tuple(vectors.where(F.col("part") == part).select("urlid", F.col(name).alias("features"), "label")
                        for part in ("train", "test"))
            for name in ("raw", "scaled", "full")}


def clip_features(df: DataFrame) -> DataFrame:
    """Negative feature values set to 0, as multinomial naive Bayes requires."""
    return df.withColumn("features", F.transform("features", lambda x: F.greatest(x, F.lit(0.0))))


def _scored(model, df: DataFrame, score_col: str) -> DataFrame:
    out = predict(model, df, "features")
    return out.select("urlid", "label", F.col("prediction").cast("double").alias("prediction"),
                      positive_score(score_col).alias("score"))


def _binary_metrics(scored: DataFrame, group: str) -> DataFrame:
    acc = scored.groupBy(group).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.join(binary_auc_by(scored, group, "label", "score"), group)


# Model name -> (feature set, fit, score column, clip negatives to 0).
PAGE_MODELS = {
    "logistic": ("full", lambda d: fit_logistic(d, reg=0.0, elastic_net=0.0, max_iter=100), "probability", False),
    "svm": ("full", lambda d: fit_linear_svm(d, max_iter=50, reg=0.01), "rawPrediction", False),
    "naive_bayes": ("full", lambda d: fit_naive_bayes(d, smoothing=1.0), "probability", True),
    "tree": ("full", lambda d: fit_tree_classifier(d, max_depth=5, max_bins=32), "probability", False),
}


def _prepared(sets: dict, fs: str, clip: bool) -> tuple[DataFrame, DataFrame]:
    train, test = sets[fs]
    return (clip_features(train), clip_features(test)) if clip else (train, test)


def page_evergreen_classification(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and ROC/PR areas of logistic, SVM, naive Bayes and tree classifiers."""
    sets = page_split(spark, root)
    scored = None
    for name, (fs, fit, score_col, clip) in PAGE_MODELS.items():
        train, test = _prepared(sets, fs, clip)
        s = _scored(fit(train), test, score_col).withColumn("model", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.cache()
    scored.write.mode("overwrite").parquet(shared_path(spark, "page_evergreen_classification", "predictions",
                                                       fresh=True))
    return _binary_metrics(scored, "model").select("model", "accuracy", "auc_roc", "auc_pr")


def page_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out metrics of every algorithm on raw, scaled and category-extended features."""
    sets = page_split(spark, root)
    runs = []
    for name, (_, fit, score_col, clip) in PAGE_MODELS.items():
        for fs in ("raw", "scaled", "full"):
            train, test = _prepared(sets, fs, clip)
            runs.append(_scored(fit(train), test, score_col).withColumn("run", F.lit(f"{name}|{fs}")))
    scored = runs[0]
    for r in runs[1:]:
        scored = scored.unionByName(r)
    m = _binary_metrics(scored.cache(), "run")
    return m.select(F.split("run", r"\|")[0].alias("model"), F.split("run", r"\|")[1].alias("features"),
                    "accuracy", "auc_roc", "auc_pr")


def _gd_scores(df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    names = list(weights)
    scores = F.array(*[F.struct(F.lit(n).alias("run"), linear_prediction("features", weights[n]).alias("score"))
                       for n in names])
    return df.select("label", F.inline(scores)).withColumn(
        "score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score"))))


def page_logistic_gd_sweep(spark: SparkSession, root: str, steps=(0.01, 0.1, 1.0, 10.0),
                           regs=(0.0, 0.001, 0.01, 0.1, 1.0), iterations: int = 10) -> DataFrame:
    """Held-out ROC area of logistic regression by full-batch gradient descent, by step and L2 weight."""
    train, test = page_split(spark, root)["scaled"]
    train = train.cache()
    configs = [{"step": s, "penalty": "l2" if r else None, "reg": r} for s in steps for r in regs]
    runs = gradient_descent_many(train, "features", "label", configs, "logistic", iterations)
    weights = {f"{c['step']}|{c['reg']}": r["weights"][iterations]
               for c, r in zip(configs, runs) if iterations in r["weights"]}
    aucs = {}
    for part, df in (("train", train), ("test", test)):
        for row in binary_auc_by(_gd_scores(df, weights), "run", "label", "score").collect():
            aucs[(row.run, part)] = row.auc_roc
    rows = [(float(c["step"]), float(c["reg"]), iterations, r["diverged"],
             aucs.get((f"{c['step']}|{c['reg']}", "train")), aucs.get((f"{c['step']}|{c['reg']}", "test")))
            for c, r in zip(configs, runs)]
    train.unpersist()
    return spark.createDataFrame(rows, "step double, l2 double, iterations int, diverged boolean, "
                                       "train_auc double, test_auc double")


def page_classifier_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Train and test ROC area across iterations, step, L2, smoothing and tree depth settings."""
    sets = page_split(spark, root)
    train, test = sets["scaled"]
    train = train.cache()
    grid = ([("logistic_gd", "iterations", float(t), {"step": 1.0}) for t in (1, 5, 10, 20, 50)]
            + [("logistic_gd", "step", s, {"step": s}) for s in (0.001, 0.01, 0.1, 1.0, 10.0)]
            + [("logistic_gd", "l2", r, {"step": 1.0, "penalty": "l2", "reg": r}) for r in (0.001, 0.01, 0.1, 1.0, 10.0)])
    configs = [g[3] for g in grid]
    runs = gradient_descent_many(train, "features", "label", configs, "logistic", 50, record_at=[1, 5, 10, 20, 50])
    weights = {}
    for (model, param, value, _), r in zip(grid, runs):
        t = int(value) if param == "iterations" else 10
        if t in r["weights"]:
            weights[f"{model}|{param}|{value}"] = r["weights"][t]
    scored = {"train": _gd_scores(train, weights), "test": _gd_scores(test, weights)}
    nb_train, nb_test = _prepared(sets, "full", True)
    ml_runs = []
    for sm in (0.001, 0.01, 0.1, 1.0, 10.0):
        ml_runs.append((f"naive_bayes|smoothing|{sm}", fit_naive_bayes(nb_train, smoothing=sm), nb_train, nb_test,
                        "probability"))
    full_train, full_test = sets["full"]
    for imp in ("gini", "entropy"):
        for d in (1, 2, 3, 5, 10, 20):
            ml_runs.append((f"tree_{imp}|depth|{float(d)}", fit_tree_classifier(full_train, max_depth=d, impurity=imp),
                            full_train, full_test, "probability"))
    for part in ("train", "test"):
        extra = [_scored(m, tr if part == "train" else te, sc).select("label", "score").withColumn("run", F.lit(name))
                 for name, m, tr, te, sc in ml_runs]
        for e in extra:
            scored[part] = scored[part].unionByName(e.select("run", "label", "score"))
    aucs = {}
    for part, df in scored.items():
        for row in binary_auc_by(df, "run", "label", "score").collect():
            aucs[(row.run, part)] = row.auc_roc
    names = sorted({k[0] for k in aucs} | {f"{g[0]}|{g[1]}|{g[2]}" for g in grid})
    rows = []
    for n in names:
        model, param, value = n.split("|")
        rows.append((model, param, float(value), aucs.get((n, "train")), aucs.get((n, "test"))))
    train.unpersist()
    return spark.createDataFrame(rows, "model string, param string, value double, train_auc double, test_auc double")


def page_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Choose penalty, intercept and elastic-net mix (2x2x5) on a train-validation split, then refit."""
    train, test = page_split(spark, root)["full"]
    vec_train = with_vector(train, "features")
    lr = LogisticRegression(featuresCol=VEC, labelCol="label", maxIter=50)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.25, 0.5, 0.75, 1.0]).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=42)
    model = tvs.fit(vec_train)
    best_i = int(np.argmax(model.validationMetrics))
    test_scored = _scored(model.bestModel, test, "probability")
    test_auc = binary_auc(test_scored, "label", "score").first().auc_roc
    rows = [(float(p[lr.regParam]), bool(p[lr.fitIntercept]), float(p[lr.elasticNetParam]), float(m), i == best_i)
            for i, (p, m) in enumerate(zip(grid, model.validationMetrics))]
    out = spark.createDataFrame(rows, "reg double, fit_intercept boolean, elastic_net double, "
                                      "validation_auc double, best boolean")
    return out.withColumn("best_test_auc", F.when(F.col("best"), F.lit(test_auc).cast("double")))


def page_mlp_classifier(spark: SparkSession, root: str, hidden=(5, 4), seed: int = 1234) -> DataFrame:
    """Feed-forward network (block size 128) on scaled page features: held-out accuracy and areas."""
    train, test = page_split(spark, root)["full"]
    dim = len(train.first().features)
    layers = [dim, *hidden, 2]
    model = fit_mlp(train, layers, max_iter=100, block_size=128, seed=seed)
    scored = _scored(model, test, "probability").withColumn("model", F.lit("mlp"))
    m = _binary_metrics(scored, "model").first()
    rows = [("-".join(map(str, layers)), scored.count(), m.accuracy, m.auc_roc, m.auc_pr)]
    return spark.createDataFrame(rows, "layers string, test_rows bigint, accuracy double, auc_roc double, "
                                       "auc_pr double")


def page_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Pages, evergreen pages and evergreen share per category ("?" is its own category)."""
    p = pages(spark, root)
    return (p.groupBy("alchemy_category")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("label").cast("bigint").alias("evergreen"))
            .withColumn("evergreen_share", F.col("evergreen") / F.col("pages")))


PAGE_CATEGORY_SHARES_SQL = """
SELECT alchemy_category, count(*)::BIGINT AS pages, sum(label)::BIGINT AS evergreen,
       sum(label) / count(*) AS evergreen_share
FROM web_pages GROUP BY alchemy_category
"""


def page_tree_ensembles(spark: SparkSession, root: str) -> DataFrame:
    """Forest and boosted-tree scores of the held-out pages (urlid divisible by 10).

    The held-out accuracy of both models is written to the shared folder.
    """
    vectors = page_feature_vectors(spark, root).dropDuplicates(["urlid"]).cache()
    train, test = vectors.where(F.col("urlid") % 10 != 0), vectors.where(F.col("urlid") % 10 == 0)
    forest = _scored(fit_forest_classifier(train), test, "probability")
    boosted = _scored(fit_gbt_classifier(train), test, "probability")
    both = (forest.select("urlid", F.col("label").cast("int"), F.col("score").alias("forest_score"))
            .join(boosted.select("urlid", F.col("score").alias("boosted_score")), "urlid"))
    accuracy = [F.avg(((F.col(f"{name}_score") > 0.5) == (F.col("label") == 1)).cast("double")).alias(name)
                for name in ("forest", "boosted")]
    both.agg(*accuracy).write.parquet(shared_path(spark, "page_tree_ensembles", "accuracy", fresh=True))
    return both


def page_words(boilerplate: str = "boilerplate"):
    """Tokens of a page's title and then of its body; none where they lack or the JSON text isn't valid."""
    # As the only entry of a list, so that text after the object makes it invalid.
    parsed = F.from_json(F.concat(F.lit("["), F.col(boilerplate), F.lit("]")), "array<struct<title: string, body: string>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    page = F.when(F.size(parsed) == 1, F.element_at(parsed, 1))
    return F.concat(*[filter_tokens(split_tokens(page[part])) for part in ("title", "body")])


def page_text_scores(spark: SparkSession, root: str, buckets: int = 1 << 16) -> DataFrame:
    """Evergreen scores of held-out pages (urlid divisible by 5) from the words of their title and body.

    Logistic regression on which words a page has, rare ones weighing more.
    A held-out page's address never trains, under whatever urlid. Without any
    labelled page to learn from, all scores are 0.5.
    """
    words = written_once(pages(spark, root).dropDuplicates(["urlid"]).select("urlid", "url", "label", page_words().alias("words")),
                         "page_text_scores", "words")
    held_out = words.where("urlid % 5 = 0")
    train = words.where("urlid % 5 != 0 AND label IS NOT NULL").join(held_out.select("url"), "url", "left_anti")
    result = held_out.select("urlid", "label", F.size("words").alias("num_words"), "words")
    if train.isEmpty():
        return result.drop("words").withColumn("score", F.lit(0.5))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="__counts", numFeatures=buckets, binary=True),
        IDF(inputCol="__counts", outputCol="__weights", minDocFreq=2), Normalizer(inputCol="__weights", outputCol=VEC),
        LogisticRegression(featuresCol=VEC, labelCol="label", regParam=0.01, standardization=False, family="multinomial"),
    ]).fit(train.withColumn("label", F.col("label").cast("double")))
    scores = model.transform(result).withColumn("score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
    return scores.select("urlid", "label", "num_words", "score")
