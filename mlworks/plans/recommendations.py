"""Jobs that put the rating factorisation to use: choosing its settings, films new to a viewer, user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.operators.clustering import centers_of, cluster_with_centers, fit_kmeans
from mlworks.operators.ranking import top_k, top_k_per_group
from mlworks.operators.recommend import fit_als, fit_offset_als, rating_rows
from mlworks.plans.films import films, latest_ratings, user_top_rated_films, viewers
from mlworks.session import shared_path, written_once


def film_factorisation_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the factorisation for each rank and penalty, against each film's mean; the best is marked.

    Every fifth pair by the sum of its ids is held out. Only pairs whose user
    and film also have training pairs can be scored.
    """
    clean = latest_ratings(spark, root)
    pairs = written_once(clean, "film_factorisation_tuning", "pairs")
    held_out = (F.col("user_id") + F.col("film_id")) % 5 == 0
    train = pairs.where(~held_out)
    means = train.groupBy("film_id").agg(F.avg("rating").alias("mean"))
    test = written_once(pairs.where(held_out).join(train.select("user_id"), "user_id", "left_semi").join(means, "film_id"),
                        "film_factorisation_tuning", "held_out")
    test_rows, baseline = test.agg(F.count(F.lit(1)), F.sqrt(F.avg((F.col("mean") - F.col("rating")) ** 2))).first()
    rows, known = [], rating_rows(train) if test_rows else None
    for rank in (10, 50):
        for reg in (0.01, 0.1):
            error = None
            if test_rows:
                scored = fit_als(known, rank=rank, max_iter=10, reg=reg).predict(test)
                error = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
            rows.append((rank, reg, test_rows, error, baseline))
    best = min((r for r in rows if r[3] is not None), key=lambda r: (r[3], r[0], -r[1]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "rank int, regularisation double, test_rows bigint, "
                                 "test_rmse double, baseline_rmse double, chosen boolean")


def viewer_unseen_film_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten films for every registered user that they have not rated.

    Users with ratings get the films with the highest predicted rating, all
    others the most-rated films without a score.
    """
    clean = written_once(latest_ratings(spark, root),
                         "viewer_unseen_film_recommendations", "ratings")
    registered = viewers(spark, root).select("user_id").where("user_id IS NOT NULL").distinct()
    model = fit_offset_als(clean)
    personal = model.recommend_unseen(registered, clean, k)
    counts = clean.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    popular = top_k(counts, [F.desc("n"), F.asc("film_id")], k).agg(
        F.collect_list(F.struct("rank", "film_id"))).scalar()
    general = (registered.join(clean, "user_id", "left_anti").select("user_id", F.inline(popular))
               .withColumn("score", F.lit(None).cast("double")))
    return (personal.unionByName(general).join(films(spark, root).select("film_id", "title"), "film_id", "left")
            .select("user_id", "rank", "film_id", "title", "score"))


def user_cluster_favourites(spark: SparkSession, root: str, k: int = 5, users: int = 5, best: int = 3) -> DataFrame:
    """The favourite films of the most central users of each segment of learned user factors.

    Every user's cluster and distance, and the total of all distances, are
    written next to the result.
    """
    clean = latest_ratings(spark, root)
    factors = written_once(fit_als(clean, rank=50, max_iter=10, reg=0.1).user_factors(),
                           "user_cluster_favourites", "factors")
    model = fit_kmeans(factors, "features", k=k, max_iter=10)
    assigned = written_once(cluster_with_centers(factors, "features", centers_of(model))
                            .select("user_id", "cluster", "distance"), "user_cluster_favourites", "assignments")
    assigned.agg(F.sum("distance").alias("cost")).write.parquet(
        shared_path(spark, "user_cluster_favourites", "cost", fresh=True))
    central = top_k_per_group(assigned, ["cluster"], [F.asc("distance"), F.asc("user_id")], users, "user_rank")
    favourites = user_top_rated_films(spark, root).where(F.col("rank") <= best).withColumnRenamed("rank", "film_rank")
    return central.join(favourites, "user_id").select(
        "cluster", "user_rank", "user_id", "distance", "film_rank", "film_id", "title", "rating")
