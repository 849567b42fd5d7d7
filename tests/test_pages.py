import numpy as np
import pytest

from mlworks.plans import pages
from oracle import assert_same, duck_rows

EXACT = [
    (lambda s, r: pages.page_numeric_coercion(s, r, write_filled=False), pages.PAGE_NUMERIC_COERCION_SQL),
    (pages.page_feature_vectors, pages.PAGE_FEATURE_VECTORS_SQL),
    (pages.page_score_auc, pages.PAGE_SCORE_AUC_SQL),
    (pages.page_roc_curve, pages.PAGE_ROC_CURVE_SQL),
    (pages.page_best_threshold, pages.PAGE_BEST_THRESHOLD_SQL),
    (pages.page_rule_classification_metrics, pages.PAGE_RULE_CLASSIFICATION_METRICS_SQL),
    (pages.page_naive_bayes_model, pages.PAGE_NAIVE_BAYES_MODEL_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[str(i) for i in range(len(EXACT))])
def test_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def test_principal_components_match_numpy(spark, tables):
    got = pages.page_principal_components(spark, tables).orderBy("component").collect()
    _, rows = duck_rows(pages.PAGE_FEATURE_VECTORS_SQL, tables)
    x = np.array([r[1][:21] for r in rows])
    comps, vals = pages.numpy_principal_components(x, 5)
    assert np.allclose([r.variance for r in got], vals, rtol=1e-6)
    for i, r in enumerate(got):
        assert np.allclose(r.loadings, comps[:, i], atol=1e-6)


def test_category_shares_match_sql(spark, tables):
    assert_same(pages.page_category_shares(spark, tables), pages.PAGE_CATEGORY_SHARES_SQL, tables)
