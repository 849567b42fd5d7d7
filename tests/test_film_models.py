import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from mlworks.plans import films
from oracle import assert_same


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_clean_load_matches_sql(spark, tables):
    assert_same(films.ratings_clean_load(spark, tables), films.CLEAN_RATINGS_SQL, tables)


def test_clean_load_rerun_and_batches(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = films.raw_ratings(spark, root)
    catalog = films.films(spark, root)
    store = tempfile.mkdtemp(prefix="store-")
    first = raw.where(F.pmod(F.col("rated_at"), F.lit(3)) == 0)
    rest = raw.where(F.pmod(F.col("rated_at"), F.lit(3)) != 0)
    films.merge_rating_batch(spark, rest, catalog, store)
    films.merge_rating_batch(spark, first, catalog, store)
    out = films.merge_rating_batch(spark, raw, catalog, store)
    assert_same(out, films.CLEAN_RATINGS_SQL, root)
    quarantined = spark.read.parquet(f"{store}/quarantine")
    assert quarantined.count() == quarantined.distinct().count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    films.compact_rating_store(spark, store, f"{store}-compact")
    assert_same(films.stored_ratings(spark, f"{store}-compact"), films.CLEAN_RATINGS_SQL, root)
    assert spark.read.parquet(f"{store}-compact/quarantine").count() == quarantined.count()


def test_a_later_batch_leaves_stored_files_alone(spark, small):
    store = tempfile.mkdtemp(prefix="store-")
    raw, catalog = films.raw_ratings(spark, small), films.films(spark, small)

    def stored():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, files in os.walk(store) for f in files if f.endswith(".parquet")}

    films.merge_rating_batch(spark, raw.where("user_id % 10 != 0"), catalog, store)
    before = stored()
    merged = films.merge_rating_batch(spark, raw.where("user_id % 10 = 0"), catalog, store)
    assert before.items() < stored().items()
    assert_same(merged, films.CLEAN_RATINGS_SQL, small)


def test_recommendations_laws(spark, small):
    recs = films.film_recommendations(spark, small)
    clean = films.clean_rating_table(spark, small)
    n_films = clean.select("film_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("mx"),
                                           F.count_distinct("film_id").alias("d"))
    assert per_user.count() == clean.select("user_id").distinct().count()
    assert per_user.where((F.col("n") != min(10, n_films)) | (F.col("mx") != F.col("n"))
                          | (F.col("d") != F.col("n"))).count() == 0
    rows = recs.orderBy("user_id", "rank").collect()
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id:
            assert a.score >= b.score - 1e-6


def test_film_segments_laws(spark, small):
    out = films.film_factor_segments(spark, small)
    rows = out.collect()
    assert {r.cluster for r in rows} <= set(range(5))
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r)
    for members in by_cluster.values():
        assert sum(m.central for m in members) == min(20, len(members))


def test_graph_and_mixture_clusters_cover_films(spark, small):
    rated = films.clean_rating_table(spark, small).select("film_id").distinct().count()
    graph = films.film_graph_clusters(spark, small)
    assert graph.count() == rated and graph.where("cluster IS NOT NULL").select("cluster").distinct().count() == 5
    mix = films.film_factor_mixture_clusters(spark, small)
    assert mix.count() == rated
    assert mix.where((F.col("mixture_probability") < 0) | (F.col("mixture_probability") > 1 + 1e-9)).count() == 0


def test_implicit_recommendations(spark, small):
    recs = films.implicit_feedback_recommendations(spark, small)
    assert recs.count() > 0
    assert recs.where((F.col("rank") < 1) | (F.col("rank") > 10)).count() == 0


def test_rating_trend_matches_sql(spark, tables):
    assert_same(films.film_rating_trend(spark, tables), films.FILM_RATING_TREND_SQL, tables)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recommendations_beat_the_film_mean(spark, data_root, size):
    report = films.film_recommendation_report(spark, os.path.join(data_root, size)).first()
    assert report.heldout_rmse < report.film_mean_rmse and 0 <= report.map_at_10 <= 1


def test_similar_films_equal_all_cosines(spark, small):
    rows = films.similar_films_by_factors(spark, small).collect()
    factors = {r.film_id: np.array(r.factor) for r in rows}
    ids = np.array(sorted(factors))
    unit = np.array([factors[i] / np.linalg.norm(factors[i]) for i in ids])
    by_film = {i: sorted((r for r in rows if r.film_id == i), key=lambda r: r.rank) for i in ids[::20]}
    for i, found in by_film.items():
        cosines = unit @ unit[np.searchsorted(ids, i)]
        cosines[ids == i] = -2
        assert [r.rank for r in found] == list(range(1, 11)) and all(r.similar_film_id != i for r in found)
        assert np.allclose([r.cosine for r in found], np.sort(cosines)[::-1][:10])


def test_genre_taste(spark, tables):
    assert_same(films.genre_taste_by_occupation(spark, tables), films.GENRE_TASTE_BY_OCCUPATION_SQL, tables)
    rows = films.genre_taste_by_occupation(spark, tables).collect()
    shares: dict = {}
    for r in rows:
        shares[r.occupation] = shares.get(r.occupation, 0.0) + r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
