"""Physical-plan checks: exact jobs stay inside the JVM and read only the columns they use."""

import os

import pytest

from mlworks.plans import bikes, films, pages, posts, shop, signals

JVM_ONLY = [
    shop.purchase_kpis, films.rating_data_profile, films.user_top_rated_films,
    films.similar_films_by_rating_profile, films.popularity_map_at_10, films.registered_sql_transforms,
    pages.page_feature_vectors, pages.page_score_auc, pages.page_naive_bayes_model,
    bikes.bike_design_matrix, bikes.bike_count_histogram, signals.signal_feature_summary,
    signals.signal_vector_row_stats, posts.post_tokens, posts.newsgroup_tfidf_weights,
    posts.post_rare_term_removal,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_evaluation(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scans_are_pruned(spark, data_root):
    df = shop.purchase_kpis(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    top = films.user_top_rated_films(spark, os.path.join(data_root, "sf0.001"))
    text = top._jdf.queryExecution().executedPlan().toString()
    assert "release_date" not in text and "genre_flags" not in text
