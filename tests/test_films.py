import pytest

from mlworks.plans import films
from oracle import assert_same

EXACT = [
    (films.occupation_shares, films.OCCUPATION_SHARES_SQL),
    (films.occupation_index, films.OCCUPATION_INDEX_SQL),
    (films.viewer_age_histogram, films.VIEWER_AGE_HISTOGRAM_SQL),
    (films.viewer_column_cardinalities, films.VIEWER_COLUMN_CARDINALITIES_SQL),
    (films.viewer_segments, films.VIEWER_SEGMENTS_SQL),
    (films.viewer_data_profile, films.VIEWER_DATA_PROFILE_SQL),
    (films.film_data_profile, films.FILM_DATA_PROFILE_SQL),
    (films.release_year_imputation, films.RELEASE_YEAR_IMPUTATION_SQL),
    (films.film_age_distribution, films.FILM_AGE_DISTRIBUTION_SQL),
    (films.film_title_cleanup, films.FILM_TITLE_CLEANUP_SQL),
    (films.film_genre_names, films.FILM_GENRE_NAMES_SQL),
    (films.rating_data_profile, films.RATING_DATA_PROFILE_SQL),
    (films.rating_value_counts, films.RATING_VALUE_COUNTS_SQL),
    (films.ratings_per_user_counts, films.RATINGS_PER_USER_COUNTS_SQL),
    (films.rating_hour_of_day, films.RATING_HOUR_OF_DAY_SQL),
    (films.rating_time_of_day, films.RATING_TIME_OF_DAY_SQL),
    (films.top_films_by_rating_count, films.TOP_FILMS_BY_RATING_COUNT_SQL),
    (films.registered_sql_transforms, films.REGISTERED_SQL_TRANSFORMS_SQL),
    (films.clean_rating_table, films.CLEAN_RATINGS_SQL),
    (films.user_top_rated_films, films.USER_TOP_RATED_FILMS_SQL),
    (films.user_film_baskets, films.USER_FILM_BASKETS_SQL),
    (films.popularity_map_at_10, films.POPULARITY_MAP_AT_10_SQL),
    (films.implicit_weighted_rmse, films.IMPLICIT_WEIGHTED_RMSE_SQL),
    (films.similar_films_by_rating_profile, films.SIMILAR_FILMS_BY_RATING_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


REPORTS = [
    (films.rating_quarantine, films.RATING_QUARANTINE_SQL),
    (films.popularity_map_summary, films.POPULARITY_MAP_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_reports_match_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def test_sample_and_split_laws(spark, tables):
    clean = films.clean_rating_table(spark, tables)
    n = clean.count()
    sample = films.ratings_sample(spark, tables)
    k = sample.count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert sample.select("user_id", "film_id").distinct().count() == k
    assert sample.join(clean, ["user_id", "film_id", "rating", "rated_at"], "left_anti").count() == 0
    assert sorted(sample.collect()) == sorted(films.ratings_sample(spark, tables).collect())
    split = films.ratings_keyed_split(spark, tables)
    assert split.count() == n
    test = split.where("part = 'test'").count()
    assert abs(test / n - 0.2) <= 4 * (0.16 / n) ** 0.5 + 1 / n


def test_frequent_film_sets_equal_brute_force(spark, data_root):
    from itertools import combinations
    root = data_root + "/sf0.001"
    baskets = [set(r.basket) for r in films.user_film_baskets(spark, root).collect()]
    got = {tuple(r.items): r.freq for r in films.frequent_film_sets(spark, root).collect()}
    need = -(-len(baskets) // 10)
    items = sorted({i for b in baskets for i in b})
    want = {}
    for size in (1, 2, 3):
        for combo in combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f >= need:
                want[combo] = f
    assert {k: v for k, v in got.items() if len(k) <= 3} == want


def test_activity_by_occupation_matches_sql(spark, tables):
    assert_same(films.viewer_activity_by_occupation(spark, tables), films.VIEWER_ACTIVITY_BY_OCCUPATION_SQL, tables)
