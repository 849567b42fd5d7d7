import pytest
from pyspark.sql import functions as F

from mlworks.plans import posts
from oracle import assert_same

EXACT = [
    (posts.post_tokens, posts.POST_TOKENS_SQL),
    (posts.post_length_stats, posts.POST_LENGTH_STATS_SQL),
    (posts.post_term_counts, posts.POST_TERM_COUNTS_SQL),
    (posts.post_rare_term_removal, posts.POST_RARE_TERM_REMOVAL_SQL),
    (posts.post_vocabulary_funnel, posts.POST_VOCABULARY_FUNNEL_SQL),
    (posts.post_vocabulary_index, posts.POST_VOCABULARY_INDEX_SQL),
    (posts.post_bag_of_words, posts.POST_BAG_OF_WORDS_SQL),
    (posts.newsgroup_tfidf_weights, posts.NEWSGROUP_TFIDF_WEIGHTS_SQL),
    (posts.tfidf_weight_range, posts.TFIDF_WEIGHT_RANGE_SQL),
    (posts.newsgroup_pair_similarity, posts.NEWSGROUP_PAIR_SIMILARITY_SQL),
    (posts.similar_posts, posts.SIMILAR_POSTS_SQL),
    (posts.newsgroup_archive_exchange, posts.NEWSGROUP_ARCHIVE_EXCHANGE_SQL),
    (posts.newsgroup_training_file, posts.NEWSGROUP_TRAINING_FILE_SQL),
    (posts.newsgroup_word_count_baseline, posts.NEWSGROUP_WORD_COUNT_BASELINE_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def test_tokenizer_keeps_accented_words_whole(spark):
    from mlworks.operators.text import tokenize
    df = spark.createDataFrame([(1, "Café déjà-vu: the x2 naïve AB_c a 42 Ünïcode")], "id long, text string")
    toks = tokenize(df, "text").first().tokens
    assert toks == ["café", "déjà", "vu", "naïve", "ab_c", "ünïcode"]


def test_hashed_counts_sum_to_token_count(spark, data_root):
    root = data_root + "/sf0.001"
    hashed = posts.post_hashed_term_counts(spark, root)
    toks = posts.post_tokens(spark, root)
    joined = hashed.join(toks, "post_id").select(
        F.aggregate("counts", F.lit(0.0), lambda a, b: a + b).alias("s"), "num_tokens", "num_features")
    assert joined.where(F.col("s") != F.col("num_tokens")).count() == 0
    assert joined.where(F.col("num_features") != 1 << 18).count() == 0


def test_newsgroup_classification_quality(spark, data_root):
    out = posts.newsgroup_classification(spark, data_root + "/sf0.01").first()
    assert out.accuracy >= 0.7
    for v in (out.accuracy, out.weighted_precision, out.weighted_recall, out.weighted_f1):
        assert 0.0 <= v <= 1.0


def test_reloaded_text_model_scores_consistently(spark, data_root):
    out = posts.text_classifier_persist_reload(spark, data_root + "/sf0.001")
    rows = out.collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)


def test_group_term_leaders_match_sql(spark, tables):
    assert_same(posts.post_group_term_leaders(spark, tables), posts.POST_GROUP_TERM_LEADERS_SQL, tables)


def test_synonyms_are_ranked_by_cosine(spark, data_root):
    rows = posts.word_embeddings_synonyms(spark, data_root + "/sf0.001").collect()
    known = {r.term for r in posts.post_term_counts(spark, data_root + "/sf0.001").collect()}
    assert {r.word for r in rows} | {r.synonym for r in rows} <= known and len({r.word for r in rows}) == 5
    for word in {r.word for r in rows}:
        found = sorted((r["rank"], r.similarity, r.synonym) for r in rows if r.word == word)
        assert [rank for rank, _, _ in found] == list(range(1, 21)) and word not in {s for _, _, s in found}
        assert all(1 + 1e-6 >= a[1] >= b[1] for a, b in zip(found, found[1:]))


def test_document_vectors_cover_all_posts(spark, data_root):
    rows = posts.post_document_vectors(spark, data_root + "/sf0.001").collect()
    assert len(rows) == posts.posts(spark, data_root + "/sf0.001").count()
    assert all(len(r.vector) == 100 for r in rows) and any(any(r.vector) for r in rows)


def test_topics_name_ten_words_each(spark, data_root):
    root = data_root + "/sf0.001"
    rows = posts.post_topics(spark, root, max_iter=3).collect()
    common = {r.term for r in posts.post_term_counts(spark, root).orderBy(F.desc("occurrences"), "term").limit(20).collect()}
    assert not common & {r.term for r in rows}
    for topic in range(10):
        found = sorted((r["rank"], r.weight) for r in rows if r.topic == topic)
        assert [rank for rank, _ in found] == list(range(1, 11))
        assert all(a[1] >= b[1] > 0 for a, b in zip(found, found[1:])) and sum(w for _, w in found) < 1


def test_last_parameter_value_wins(spark, data_root):
    rows = {r.param: r for r in posts.param_map_override_fit(spark, data_root + "/sf0.001").collect()}
    assert rows["maxIter"].value == "30" and rows["maxIter"].overridden
    assert rows["threshold"].value == "0.55" and rows["threshold"].overridden
    assert rows["probabilityCol"].value == "my_probability" and not rows["tol"].overridden


def test_topic_models_beat_word_shares(spark, data_root):
    rows = posts.post_topic_count_choice(spark, data_root + "/sf0.1").orderBy("topics").collect()
    known = posts.post_bag_of_words(spark, data_root + "/sf0.1")
    held_out = known.where("post_id % 5 = 0").agg(F.sum("count")).first()[0]
    assert [r.topics for r in rows] == [5, 10, 20] and {r.test_tokens for r in rows} == {held_out}
    best = min(rows, key=lambda r: r.perplexity)
    assert [r.chosen for r in rows] == [r is best for r in rows]
    assert best.perplexity < best.baseline_perplexity


def test_topic_choice_without_held_out_posts(spark, tmp_path):
    rows = [(i, "g", "g/1", "some words here") for i in (1, 2, 3)]
    spark.createDataFrame(rows, "post_id long, newsgroup string, path string, text string").write.parquet(str(tmp_path / "posts.parquet"))
    for r in posts.post_topic_count_choice(spark, str(tmp_path)).collect():
        assert (r.test_tokens, r.log_likelihood, r.perplexity, r.chosen) == (0, None, None, False)
