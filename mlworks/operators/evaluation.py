"""Metrics over tables of labels and predictions or scores.

Metrics take plain columns, so they can be checked exactly without training
anything. Curve metrics reduce the rows to one row per distinct score first,
then compute running totals in a global order without a one-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlworks.functions.vectors import squared_distance
from mlworks.session import written_once

_UNBOUNDED = Window.unboundedPreceding


def cumulative_sums(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                    index: str | None = None) -> DataFrame:
    """Running totals of ``cols`` (named ``<col>_cum``) in a total ``order``.

    Rows are range-partitioned by ``order``; every partition sums locally and
    adds the totals of all earlier partitions, which are the only rows ranked
    together. The sorted rows are written once, so that both see the same
    partitions. With ``index`` a 0-based row number in that order is added too.
    """
    cols = list(cols)
    work = df.withColumn("__one", F.lit(1)) if index else df
    sums = cols + (["__one"] if index else [])
    ranked = written_once(work.orderBy(*order).withColumn("__pid", F.spark_partition_id()), "running-totals")
    local_w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    local = ranked.withColumns({f"{c}__local": F.sum(c).over(local_w) for c in sums})
    totals = ranked.groupBy("__pid").agg(*[F.sum(c).alias(f"{c}__part") for c in sums])
    before = Window.orderBy("__pid").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"{c}__part").over(before), F.lit(0)).alias(f"{c}__off")
                                       for c in sums])
    out = local.join(F.broadcast(offsets), "__pid")
    out = out.withColumns({f"{c}_cum": F.col(f"{c}__local") + F.col(f"{c}__off") for c in cols})
    if index:
        out = out.withColumn(index, (F.col("__one__local") + F.col("__one__off") - 1).cast("bigint"))
    drop = ["__pid", "__one"] + [f"{c}__local" for c in sums] + [f"{c}__off" for c in sums]
    return out.drop(*[d for d in drop if d in out.columns])


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, MSE, RMSE, MAE, R², explained variance and RMSLE in one aggregate.

    RMSLE = sqrt(mean((ln(p+1) - ln(y+1))²)) over rows where both are above
    -1; the others are counted in ``out_of_domain``.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    mean_y = df.agg(F.avg(y)).scalar()
    in_domain = (p > -1) & (y > -1)
    log_err = F.when(in_domain, F.pow(F.log1p(p) - F.log1p(y), 2))
    mse = F.avg(F.pow(p - y, 2))
    sst = F.sum(F.pow(y - mean_y, 2))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        mse.alias("mse"), F.sqrt(mse).alias("rmse"), F.avg(F.abs(p - y)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(F.pow(p - y, 2)), sst)).alias("r2"),
        F.avg(F.pow(p - mean_y, 2)).alias("explained_variance"),
        F.sqrt(F.avg(log_err)).alias("rmsle"),
        F.count_if(~in_domain).alias("out_of_domain"))


def regression_metrics_by(df: DataFrame, group: str, label: str, prediction: str) -> DataFrame:
    """:func:`regression_metrics` (without R² and explained variance) per value of ``group``."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    in_domain = (p > -1) & (y > -1)
    sq = F.pow(p - y, 2)
    finite = F.abs(sq) < F.lit(float("inf"))
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(sq).alias("mse"), F.avg(F.abs(p - y)).alias("mae"),
        F.sqrt(F.avg(F.when(in_domain, F.pow(F.log1p(p) - F.log1p(y), 2)))).alias("rmsle"),
        F.count_if(~in_domain).alias("out_of_domain"), F.bool_and(finite).alias("finite"))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def multiclass_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 and false-positive rate.

    Each class of the truth is taken as positive in turn (undefined ratios are
    0) and weighted by its share of the truth. Only the confusion counts, one
    row per (label, prediction) pair, are ever combined.
    """
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    total = pairs.agg(F.sum("n")).scalar()
    support = pairs.groupBy("y").agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("y") == F.col("p")).select("y", F.col("n").alias("tp"))
    per_class = (support.join(predicted, "y", "left").join(hits, "y", "left")
                 .fillna(0, ["predicted", "tp"]))
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    precision = F.coalesce(F.try_divide(tp, pred), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, sup), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    fpr = F.coalesce(F.try_divide(pred - tp, total - sup), F.lit(0.0))
    weight = sup / total
    scored = per_class.select(weight.alias("w"), tp.alias("tp"), precision.alias("pr"),
                              recall.alias("rc"), f1.alias("f1"), fpr.alias("fpr"))
    return scored.agg(
        (F.sum("tp") / F.lit(total)).cast("double").alias("accuracy"),
        F.sum(F.col("w") * F.col("pr")).cast("double").alias("weighted_precision"),
        F.sum(F.col("w") * F.col("rc")).cast("double").alias("weighted_recall"),
        F.sum(F.col("w") * F.col("f1")).cast("double").alias("weighted_f1"),
        F.sum(F.col("w") * F.col("fpr")).cast("double").alias("weighted_fpr"))


def threshold_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score, highest first, with running true/false positives.

    Rows scoring at or above a threshold are predicted positive, so tied
    scores move together. Adds ``tp``, ``fp``, ``P``, ``N`` and ``idx``
    (0 for the highest score).
    """
    per_score = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = cumulative_sums(per_score, [F.col("threshold").desc()], ["pos", "neg"], index="idx")
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    t = totals.select(F.struct("P", "N")).scalar()
    return cum.select("threshold", "idx", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                      t["P"].alias("P"), t["N"].alias("N"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """False- and true-positive rate and precision at each distinct score."""
    t = threshold_counts(df, label, score)
    return t.select(
        "threshold",
        F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("fpr"),
        F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("tpr"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"))


def best_threshold(df: DataFrame, label: str, score: str) -> DataFrame:
    """F1 at each threshold and a flag on the best one (ties to the larger threshold)."""
    curve = roc_curve(df, label, score)
    p, r = F.coalesce(F.col("precision"), F.lit(0.0)), F.coalesce(F.col("tpr"), F.lit(0.0))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    scored = curve.select("threshold", f1.alias("f1"))
    best = scored.agg(F.max(F.struct("f1", "threshold")).alias("b")).scalar()
    return scored.withColumn("best", F.col("threshold") == best["threshold"])


def binary_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Trapezoid areas under the ROC and precision-recall curves; NULL if a class is empty.

    ROC points run from (0,0) through every threshold; PR points start at
    (0, precision of the highest threshold).
    """
    t = threshold_counts(df, label, score)
    pts = t.select("idx", "P", "N",
                   F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("x"),
                   F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("y"),
                   F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("prec"))
    prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("x").alias("x0"),
                      F.col("y").alias("y0"), F.col("prec").alias("prec0"))
    seg = pts.join(prev, "idx", "left")
    return seg.agg(*_trapezoids())


def binary_auc_by(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """:func:`binary_auc` for every value of ``group`` (e.g. every model of a sweep) at once.

    Rows are reduced to one per (group, distinct score); running totals come
    from one global ordering by (group, score desc), from which each group's
    starting totals are subtracted. Each point meets the previous one through
    an equi-join on (group, index), so no window has to hold a whole group.
    """
    per_score = df.groupBy(group, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = cumulative_sums(per_score, [F.col(group).asc(), F.col("threshold").desc()], ["pos", "neg"], index="idx")
    base = cum.groupBy(group).agg(
        F.min(F.col("pos_cum") - F.col("pos")).alias("pb"), F.min(F.col("neg_cum") - F.col("neg")).alias("nb"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.min("idx").alias("i0"))
    pts = (cum.join(F.broadcast(base), group)
           .select(group, (F.col("idx") - F.col("i0")).alias("k"), "P", "N",
                   F.try_divide(F.col("neg_cum") - F.col("nb"), F.col("N")).cast("double").alias("x"),
                   F.try_divide(F.col("pos_cum") - F.col("pb"), F.col("P")).cast("double").alias("y"),
                   F.try_divide(F.col("pos_cum") - F.col("pb"),
                                F.col("pos_cum") - F.col("pb") + F.col("neg_cum") - F.col("nb"))
                   .cast("double").alias("prec")))
    prev = pts.select(group, (F.col("k") + 1).alias("k"), F.col("x").alias("x0"),
                      F.col("y").alias("y0"), F.col("prec").alias("prec0"))
    seg = pts.join(prev, [group, "k"], "left")
    return seg.groupBy(group).agg(*_trapezoids())


def _trapezoids() -> list[Column]:
    """ROC and PR trapezoid sums over (point, previous point) rows; NULL if a class is empty."""
    x0 = F.coalesce("x0", F.lit(0.0))
    y0 = F.coalesce("y0", F.lit(0.0))
    prec0 = F.coalesce("prec0", F.col("prec"))
    roc = (F.col("x") - x0) * (F.col("y") + y0) / 2
    pr = (F.col("y") - y0) * (F.col("prec") + prec0) / 2
    valid = (F.first("P") > 0) & (F.first("N") > 0)
    return [F.when(valid, F.sum(roc)).alias("auc_roc"), F.when(valid, F.sum(pr)).alias("auc_pr")]


def average_precision_at_k_fixed(interactions: DataFrame, ranked: DataFrame, user: str, item: str,
                                 rank: str, k: int = 10) -> DataFrame:
    """Per user, AP@k of one ranked list shared by all users against each user's items.

    AP@k = sum over hit positions i of (hits in the first i)/i, divided by
    min(|actual|, k). The list (at most ``k`` rows) is broadcast, so only
    hits are materialised; users without hits score 0.
    """
    actual = interactions.select(user, item).distinct()
    top = ranked.where(F.col(rank) <= k).select(item, F.col(rank).alias("__pos"))
    hits = actual.join(F.broadcast(top), item)
    w = Window.partitionBy(user).orderBy("__pos").rowsBetween(_UNBOUNDED, 0)
    prec = hits.withColumn("__p", F.count(F.lit(1)).over(w) / F.col("__pos"))
    sums = prec.groupBy(user).agg(F.sum("__p").alias("__s"))
    sizes = actual.groupBy(user).agg(F.count(F.lit(1)).alias("__n"))
    return (sizes.join(sums, user, "left")
            .select(user, (F.coalesce("__s", F.lit(0.0)) / F.least(F.col("__n"), F.lit(k))).alias("ap")))


def average_precision_at_k_lists(interactions: DataFrame, ranked: DataFrame, user: str, item: str,
                                 rank: str, k: int = 10) -> DataFrame:
    """Per user, AP@k of each user's own ranked list against the items they chose.

    Hits are found by joining the ranked rows with the chosen items on
    (user, item), a key without skew; each user then holds at most ``k``
    hit rows, and users without hits score 0.
    """
    actual = interactions.select(user, item).distinct()
    top = ranked.where(F.col(rank) <= k).select(user, item, F.col(rank).alias("__pos"))
    hits = top.join(actual, [user, item])
    w = Window.partitionBy(user).orderBy("__pos").rowsBetween(_UNBOUNDED, 0)
    sums = (hits.withColumn("__p", F.count(F.lit(1)).over(w) / F.col("__pos"))
            .groupBy(user).agg(F.sum("__p").alias("__s")))
    sizes = actual.groupBy(user).agg(F.count(F.lit(1)).alias("__n"))
    return (sizes.join(sums, user, "left")
            .select(user, (F.coalesce("__s", F.lit(0.0)) / F.least(F.col("__n"), F.lit(k))).alias("ap")))


def average_precision_at_k(df: DataFrame, actual: str, predicted: str, k: int | None = 10) -> Column:
    """AP@k of a per-row ranked array against a per-row array of relevant items.

    Returns 1.0 for an empty ``actual`` as the classic definition does.
    """
    pred = F.slice(F.col(predicted), 1, k) if k else F.col(predicted)
    act = F.col(actual)
    flags = F.transform(pred, lambda x: F.array_contains(act, x).cast("int"))
    idx = F.sequence(F.lit(1), F.size(flags))
    precisions = F.transform(idx, lambda i: F.when(
        F.element_at(flags, i) == 1,
        F.aggregate(F.slice(flags, 1, i), F.lit(0), lambda a, b: a + b) / i).otherwise(F.lit(0.0)))
    total = F.aggregate(precisions, F.lit(0.0).cast("double"), lambda a, b: a + b)
    denom = F.least(F.size(act), F.lit(k)) if k else F.size(act)
    return F.when(F.size(act) == 0, F.lit(1.0)).otherwise(
        F.when(F.size(flags) == 0, F.lit(0.0)).otherwise(total / denom))


def implicit_rmse(df: DataFrame, rating: str, prediction: str, alpha: float = 1.0) -> DataFrame:
    """RMSE against preference (rating > 0), weighted by 1 + alpha*|rating|."""
    c = F.lit(1.0) + F.lit(alpha) * F.abs(F.col(rating))
    pref = F.when(F.col(rating) > 0, 1.0).otherwise(0.0)
    return df.agg(F.sqrt(F.sum(c * F.pow(pref - F.col(prediction), 2)) / F.sum(c)).alias("rmse"))


def clustering_cost(assigned: DataFrame, distance: str = "distance") -> DataFrame:
    """Within-cluster sum of squared distances."""
    return assigned.agg(F.sum(distance).alias("cost"))


def squared_error_to(features: str, center: str) -> Column:
    """Squared distance between a row and a centre column."""
    return squared_distance(features, center)
