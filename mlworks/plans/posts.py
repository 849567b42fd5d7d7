"""Jobs over the discussion-group archive (``posts``): tokens, term statistics,
TF-IDF, group similarity, topic and embedding models and text classifiers.

Tokens come from the whole text, headers included: split on runs that are
not letters, digits or underscore, lower-cased, without tokens holding a
digit, stop words and one-letter tokens.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.operators.evaluation import multiclass_metrics
from mlworks.operators.learners import positive_score
from mlworks.operators.linalg import randomised_svd
from mlworks.operators.profiling import text_length_stats
from mlworks.operators.ranking import number_rows, top_k_per_group
from mlworks.operators.recommend import top_scores
from mlworks.operators.sampling import assign_parts
from mlworks.operators.similarity import similar_documents
from mlworks.operators.text import (STOP_WORDS, TERM_BUCKETS, bag_of_words, bucket_names, bucket_of,
                                    build_vocabulary, context_weights, drop_rare_terms,
                                    find_synonyms, group_cosines, hashing_tf, sparse_entries, term_counts,
                                    tfidf, tfidf_range, tokenize, vocabulary_funnel, word_vectors)
from mlworks.operators.topics import fit_topics, topic_likelihood
from mlworks.session import shared_path, written_once
from mlworks.sources.files import read_corpus, read_libsvm, write_corpus
from mlworks.sources.tables import read_table

# Number of the commonest terms the topic job leaves out of its vocabulary.
TOPIC_VOCAB_DROP = 20


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def tokenized_posts(spark: SparkSession, root: str) -> DataFrame:
    """post_id, newsgroup and tokens of every post."""
    return tokenize(posts(spark, root).select("post_id", "newsgroup", "text"), "text").drop("text")


STOP_SQL = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
TOKENS_CTE = rf"""
WITH toks AS (
  SELECT post_id, newsgroup,
         list_filter(list_transform(regexp_split_to_array(text, '[^\p{{L}}\p{{N}}_]+'), lambda s: lower(s)),
                     lambda s: s <> '' AND NOT regexp_matches(s, '\p{{Nd}}') AND length(s) >= 2
                               AND NOT list_contains({STOP_SQL}, s)) AS tokens
  FROM posts
),
cells AS (SELECT post_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM toks),
tc AS (SELECT term, count(*)::BIGINT AS occurrences, count(DISTINCT post_id)::BIGINT AS posts
       FROM cells GROUP BY term)
"""


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each post in text order with their count."""
    return tokenized_posts(spark, root).select("post_id", "tokens",
                                               F.size("tokens").cast("int").alias("num_tokens"))


POST_TOKENS_SQL = TOKENS_CTE + "SELECT post_id, tokens, len(tokens)::INT AS num_tokens FROM toks"


def post_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, total, mean and longest length of post texts in code points."""
    return text_length_stats(posts(spark, root), "text").withColumnRenamed("count", "posts")


POST_LENGTH_STATS_SQL = """
SELECT count(*)::BIGINT AS posts, coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
       avg(length(text)) AS mean_chars, max(length(text))::BIGINT AS max_chars FROM posts
"""


def post_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Collection and document frequency of every term."""
    return term_counts(tokenized_posts(spark, root), "post_id", "tokens")


POST_TERM_COUNTS_SQL = TOKENS_CTE + "SELECT * FROM tc"


def post_rare_term_removal(spark: SparkSession, root: str) -> DataFrame:
    """Post tokens without terms that occur only once in the whole collection."""
    return drop_rare_terms(tokenized_posts(spark, root), "post_id", "tokens", 2)


POST_RARE_TERM_REMOVAL_SQL = TOKENS_CTE + """,
kept AS (SELECT c.post_id, list(c.term ORDER BY c.pos) AS tokens
         FROM cells c JOIN tc USING (term) WHERE tc.occurrences >= 2 GROUP BY c.post_id)
SELECT t.post_id, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM toks t LEFT JOIN kept k USING (post_id)
"""


def post_vocabulary_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary size after each cleaning step of the post tokens."""
    return vocabulary_funnel(posts(spark, root), "text")


POST_VOCABULARY_FUNNEL_SQL = rf"""
WITH raw AS (SELECT DISTINCT unnest(regexp_split_to_array(text, '\s+')) AS t FROM posts),
w AS (SELECT lower(unnest(regexp_split_to_array(text, '[^\p{{L}}\p{{N}}_]+'))) AS t FROM posts),
wc AS (SELECT t, count(*) AS n FROM w WHERE t <> '' GROUP BY t),
f AS (SELECT t, n, NOT regexp_matches(t, '\p{{Nd}}') AS d,
             NOT list_contains({STOP_SQL}, t) AS s, length(t) >= 2 AS l FROM wc)
SELECT 1 AS step, 'split' AS step_name, (SELECT count(*) FROM raw WHERE t <> '')::BIGINT AS distinct_terms
UNION ALL SELECT 2, 'nonword', count(*)::BIGINT FROM f
UNION ALL SELECT 3, 'no_digits', count(*) FILTER (WHERE d)::BIGINT FROM f
UNION ALL SELECT 4, 'no_stopwords', count(*) FILTER (WHERE d AND s)::BIGINT FROM f
UNION ALL SELECT 5, 'min_length', count(*) FILTER (WHERE d AND s AND l)::BIGINT FROM f
UNION ALL SELECT 6, 'no_rare', count(*) FILTER (WHERE d AND s AND l AND n >= 2)::BIGINT FROM f
"""


def topic_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    counts = post_term_counts(spark, root)
    return build_vocabulary(counts, drop_top=TOPIC_VOCAB_DROP)


def post_vocabulary_index(spark: SparkSession, root: str) -> DataFrame:
    """Terms numbered by collection count, the 20 commonest dropped."""
    return topic_vocabulary(spark, root)


VOCAB_CTE = TOKENS_CTE + f""",
vocab AS (
  SELECT term, (rn - {TOPIC_VOCAB_DROP + 1})::INT AS term_index, occurrences
  FROM (SELECT term, occurrences, row_number() OVER (ORDER BY occurrences DESC, term) AS rn FROM tc)
  WHERE rn > {TOPIC_VOCAB_DROP}
)
"""

POST_VOCABULARY_INDEX_SQL = VOCAB_CTE + "SELECT * FROM vocab"


def post_bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """(post, term index) counts over the numbered vocabulary; unknown terms ignored."""
    return bag_of_words(tokenized_posts(spark, root), "post_id", "tokens", topic_vocabulary(spark, root))


POST_BAG_OF_WORDS_SQL = VOCAB_CTE + """
SELECT c.post_id, v.term_index, count(*)::BIGINT AS count, 1 AS presence
FROM cells c JOIN vocab v USING (term) GROUP BY c.post_id, v.term_index
"""


def post_hashed_term_counts(spark: SparkSession, root: str, num_features: int = 1 << 18) -> DataFrame:
    """Hashed term counts of each post as sparse entries (bucket indices and counts)."""
    hashed = hashing_tf(tokenized_posts(spark, root), "tokens", num_features, "tf")
    size, idx, vals = sparse_entries("tf")
    return hashed.select("post_id", size.alias("num_features"), idx.alias("buckets"), vals.alias("counts"))


def post_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf(tokenized_posts(spark, root), "post_id", "tokens")


def newsgroup_tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """tf, idf and weight of every (post, term) over the whole collection."""
    return post_tfidf(spark, root)


TFIDF_CTE = TOKENS_CTE + """,
tf AS (SELECT post_id, term, count(*) AS tf FROM cells GROUP BY post_id, term),
dfq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM posts),
weights AS (SELECT post_id, term, tf::BIGINT AS tf, ln((n.n + 1) / (dfq.df + 1)) AS idf,
                   tf * ln((n.n + 1) / (dfq.df + 1)) AS weight
            FROM tf JOIN dfq USING (term) CROSS JOIN n)
"""

NEWSGROUP_TFIDF_WEIGHTS_SQL = TFIDF_CTE + "SELECT * FROM weights"


def tfidf_weight_range(spark: SparkSession, root: str) -> DataFrame:
    """Number of (post, term) weights and their smallest and largest value."""
    return tfidf_range(post_tfidf(spark, root))


TFIDF_WEIGHT_RANGE_SQL = TFIDF_CTE + """
SELECT count(*)::BIGINT AS pairs, min(weight) AS min_weight, max(weight) AS max_weight FROM weights
"""


def newsgroup_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF cosine between the summed weight vectors of every pair of groups."""
    p = posts(spark, root)
    return group_cosines(post_tfidf(spark, root), "post_id", p.select("post_id", "newsgroup"), "newsgroup")


NEWSGROUP_PAIR_SIMILARITY_SQL = TFIDF_CTE + """,
gv AS (SELECT p.newsgroup AS g, w.term, sum(w.weight) AS v FROM weights w JOIN posts p USING (post_id)
       GROUP BY p.newsgroup, w.term),
gs AS (SELECT DISTINCT newsgroup AS g FROM posts),
dots AS (SELECT a.g AS ga, b.g AS gb, sum(a.v * b.v) AS d FROM gv a JOIN gv b ON a.term = b.term AND a.g <= b.g
         GROUP BY a.g, b.g),
norms AS (SELECT g, sqrt(sum(v * v)) AS nm FROM gv GROUP BY g)
SELECT x.g AS group_a, y.g AS group_b,
       CASE WHEN coalesce(na.nm, 0) > 0 AND coalesce(nb.nm, 0) > 0 THEN coalesce(d.d, 0) / (na.nm * nb.nm) END
         AS cosine
FROM gs x JOIN gs y ON x.g <= y.g
LEFT JOIN dots d ON d.ga = x.g AND d.gb = y.g
LEFT JOIN norms na ON na.g = x.g LEFT JOIN norms nb ON nb.g = y.g
"""


def similar_posts(spark: SparkSession, root: str, min_cosine: float = 0.3) -> DataFrame:
    """All pairs of posts with a TF-IDF cosine of at least ``min_cosine``, with their groups.

    Copies of a text are compared once, in the name of the smallest
    ``post_id``, and put back in afterwards.
    """
    toks = tokenized_posts(spark, root)
    text = F.sha2(F.concat_ws(" ", "tokens"), 256).alias("text")
    firsts = toks.groupBy(text).agg(F.min("post_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = written_once(toks.select("post_id", "newsgroup", text).join(firsts, "text")
                           .select("post_id", "newsgroup", "first", "copies"), "similar_posts", "members")
    originals = members.where("post_id = first")
    weights = written_once(tfidf(toks, "post_id", "tokens").where("weight != 0")
                           .join(originals.select("post_id"), "post_id", "left_semi"), "similar_posts", "weights")
    copied = originals.where("copies > 1").join(weights.select("post_id"), "post_id", "left_semi")
    pairs = similar_documents(weights, min_cosine).unionByName(
        copied.select(F.col("post_id").alias("doc_a"), F.col("post_id").alias("doc_b"), F.lit(1.0).alias("cosine")))
    a, b = (members.select(F.col("first").alias(f"doc_{side}"), F.struct("post_id", "newsgroup").alias(side)) for side in "ab")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return (pairs.join(a, "doc_a").join(b, "doc_b").where("doc_a != doc_b OR a.post_id < b.post_id")
            .select(low["post_id"].alias("post_a"), high["post_id"].alias("post_b"),
                    low["newsgroup"].alias("newsgroup_a"), high["newsgroup"].alias("newsgroup_b"), "cosine"))


SIMILAR_POSTS_SQL = TFIDF_CTE + """,
norms AS (SELECT post_id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY post_id),
dots AS (SELECT a.post_id AS post_a, b.post_id AS post_b, sum(a.weight * b.weight) AS dot
         FROM weights a JOIN weights b ON a.term = b.term AND a.post_id < b.post_id GROUP BY ALL)
SELECT post_a, post_b, p.newsgroup AS newsgroup_a, q.newsgroup AS newsgroup_b, dot / (m.norm * n.norm) AS cosine
FROM dots JOIN norms m ON m.post_id = post_a JOIN norms n ON n.post_id = post_b
JOIN posts p ON p.post_id = post_a JOIN posts q ON q.post_id = post_b
WHERE m.norm > 0 AND n.norm > 0 AND dot / (m.norm * n.norm) >= 0.3
"""


def newsgroup_archive_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive as text files in one folder per group and load it back with its labels."""
    folder = shared_path(spark, "newsgroup_archive_exchange", fresh=True)
    write_corpus(posts(spark, root), folder, "post_id", "newsgroup", "text")
    return read_corpus(spark, folder, "post_id", "newsgroup", "text").withColumn("post_id", F.col("post_id").cast("long"))


NEWSGROUP_ARCHIVE_EXCHANGE_SQL = "SELECT post_id, newsgroup, text FROM posts"


def newsgroup_training_file(spark: SparkSession, root: str) -> DataFrame:
    """Export weighted posts as ``label index:weight`` lines and load them back as sparse vectors.

    Terms and groups are numbered in binary order. Terms count from 1 in the
    files and from 0 in the vectors.
    """
    weights = written_once(post_tfidf(spark, root).select("post_id", "term", "weight"), "newsgroup_training_file", "weights")
    terms = written_once(number_rows(weights.select("term").distinct(), [F.col("term")], "place"), "newsgroup_training_file", "terms")
    groups = number_rows(posts(spark, root).select("newsgroup").distinct(), [F.col("newsgroup")], "label")
    cell = F.struct((F.col("place") + 1).alias("place"), "weight")
    cells = weights.where("weight != 0").join(terms, "term").groupBy("post_id").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    features = F.transform("cells", lambda c: F.concat_ws(":", c["place"].cast("string"), c["weight"].cast("string")))
    folder = shared_path(spark, "newsgroup_training_file", "lines", fresh=True)
    (posts(spark, root).select("post_id", "newsgroup").join(groups, "newsgroup").join(cells, "post_id", "left")
     .select(F.concat_ws(" ", F.col("label").cast("string"), features)).write.text(folder))
    n = terms.count()
    size, indices, values = sparse_entries("features")
    return read_libsvm(spark, folder, max(n, 1)).select(
        "label", F.lit(n).alias("size"), indices.alias("indices"), values.alias("weights"))


NEWSGROUP_TRAINING_FILE_SQL = TFIDF_CTE + """,
terms AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS i FROM dfq),
groups AS (SELECT newsgroup, (row_number() OVER (ORDER BY newsgroup) - 1)::DOUBLE AS label
           FROM (SELECT DISTINCT newsgroup FROM posts)),
listed AS (SELECT post_id, list(i ORDER BY i) AS indices, list(weight ORDER BY i) AS weights
          FROM weights JOIN terms USING (term) WHERE weight <> 0 GROUP BY post_id)
SELECT label, (SELECT count(*) FROM terms)::INT AS size, coalesce(indices, []) AS indices, coalesce(weights, []) AS weights
FROM posts JOIN groups USING (newsgroup) LEFT JOIN listed USING (post_id)
"""


# ------------------------------------------------------------------ models

def _split_posts(df: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    parts = assign_parts(df, [0.8, 0.2], ["train", "test"], seed, ["post_id"])
    return parts.where(F.col("part") == "train").drop("part"), parts.where(F.col("part") == "test").drop("part")


def classify_documents(train: DataFrame, test: DataFrame, tokens: str, label: str, smoothing: float = 0.1,
                       num_features: int = 1 << 18, use_idf: bool = True) -> DataFrame:
    """Hashed TF (optionally IDF fitted on training rows) and multinomial naive Bayes.

    Returns the test rows with ``predicted`` mapped back to the label value.
    """
    indexer = StringIndexer(inputCol=label, outputCol="__y", handleInvalid="keep")
    stages = [indexer, HashingTF(inputCol=tokens, outputCol="__tf", numFeatures=num_features)]
    feats = "__tf"
    if use_idf:
        stages.append(IDF(inputCol="__tf", outputCol="__tfidf"))
        feats = "__tfidf"
    stages.append(NaiveBayes(featuresCol=feats, labelCol="__y", smoothing=smoothing, modelType="multinomial"))
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    names = F.array(*[F.lit(v) for v in labels])
    scored = model.transform(test)
    return scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1)) \
        .drop("__y", "__tf", "__tfidf", "rawPrediction", "probability", "prediction")


def newsgroup_classification(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and weighted scores of TF-IDF naive Bayes over post groups."""
    train, test = _split_posts(tokenized_posts(spark, root))
    scored = classify_documents(train, test, "tokens", "newsgroup", smoothing=0.1).cache()
    scored.select("post_id", "newsgroup", "predicted").write.mode("overwrite").parquet(
        shared_path(spark, "newsgroup_classification", "predictions", fresh=True))
    metrics = multiclass_metrics(scored, "newsgroup", "predicted")
    test_rows = scored.count()
    out = metrics.select(F.lit(test_rows).cast("bigint").alias("test_rows"), "accuracy", "weighted_precision",
                         "weighted_recall", "weighted_f1")
    return out


def text_logistic_pipeline(num_features: int = 1000, reg: float = 0.001, max_iter: int = 10) -> Pipeline:
    """Tokenizer (lower-case, white space), hashed TF and logistic regression."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="__words"),
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=num_features),
        LogisticRegression(featuresCol="__tf", labelCol="label", maxIter=max_iter, regParam=reg),
    ])


def persist_pipeline(model, path: str) -> str:
    """Save a fitted or unfitted pipeline, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _comp_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.when(F.col("newsgroup").startswith("comp."), 1.0).otherwise(0.0))


def text_classifier_persist_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit a tokenise-hash-logistic model for "comp." posts, save, reload and score every post."""
    data = _comp_label(posts(spark, root).select("post_id", "newsgroup", "text"))
    model = text_logistic_pipeline().fit(data)
    path = persist_pipeline(model, shared_path(spark, "text_classifier", "model", fresh=True))
    reloaded = load_pipeline(path)
    scored = reloaded.transform(data)
    return scored.select("post_id", positive_score("probability").alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


def fit_with_params(estimator, df: DataFrame, *overrides: dict):
    """Fit with parameter maps merged left to right (the last value wins)."""
    merged: dict = {}
    for m in overrides:
        merged.update(m)
    return estimator.fit(df, merged), merged


def param_map_override_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit a logistic text pipeline with merged parameter maps and list the effective values."""
    data = _comp_label(posts(spark, root).select("post_id", "newsgroup", "text"))
    words = Tokenizer(inputCol="text", outputCol="words").transform(data)
    feats = HashingTF(inputCol="words", outputCol="features", numFeatures=1000).transform(words)
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    base = {lr.maxIter: 10, lr.regParam: 0.01}
    override = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55, lr.probabilityCol: "my_probability"}
    model, merged = fit_with_params(lr, feats, base, override)
    scored = model.transform(feats)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    effective = model.extractParamMap()
    rows = [(p.name, str(v), p in merged) for p, v in sorted(effective.items(), key=lambda kv: kv[0].name)]
    out = spark.createDataFrame(rows, "param string, value string, overridden boolean")
    return out.withColumn("training_accuracy", F.lit(float(acc)))


def _bucketed_posts(spark: SparkSession, root: str) -> DataFrame:
    """post_id and tokens, each token by its hash bucket."""
    return tokenized_posts(spark, root).select("post_id", F.transform("tokens", lambda t: bucket_of(t)).alias("tokens"))


def post_document_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Mean word vector of each post from skip-gram embeddings trained on the posts."""
    toks = _bucketed_posts(spark, root)
    model = word_vectors(toks, "tokens", size=100, min_count=5, seed=42)
    return model.transform(toks).select("post_id", vector_to_array("doc_vector").alias("vector"))


def word_embeddings_synonyms(spark: SparkSession, root: str, n_words: int = 5, k: int = 20) -> DataFrame:
    """The 20 nearest words of the collection's most frequent terms by embedding cosine."""
    model = word_vectors(_bucketed_posts(spark, root), "tokens", size=100, min_count=5, seed=42)
    counts = term_counts(tokenized_posts(spark, root), "post_id", "tokens")
    names = bucket_names(counts)
    chosen = counts.orderBy(F.desc("occurrences"), "term").limit(n_words).select(bucket_of(F.col("term")).alias("b"))
    near = find_synonyms(model, [r.b for r in chosen.collect()], k)
    words = names.select(F.col("bucket").alias("word"), F.col("term").alias("__word"))
    others = names.select(F.col("bucket").alias("synonym"), F.col("term").alias("__synonym"))
    return near.join(words, "word").join(others, "synonym").select(
        F.col("__word").alias("word"), "rank", F.col("__synonym").alias("synonym"), "similarity")


def word_context_vectors(spark: SparkSession, root: str, min_count: int = 5, size: int = 100, k: int = 20) -> DataFrame:
    """Vectors of all words with ``min_count`` occurrences from the words around them, and their ``k`` nearest words.

    The association of every two words is a wide symmetric matrix. A word's
    vector is its row's coordinates on the ``size`` leading directions, which
    don't depend on the order or the partitions of the posts.
    """
    toks = tokenized_posts(spark, root)
    counts = term_counts(toks, "post_id", "tokens")
    words = written_once(number_rows(counts.where(F.col("occurrences") >= min_count).select("term", "occurrences"),
                                     [F.col("term")], "word_id").withColumn("word_id", F.col("word_id").cast("long")),
                         "word_context_vectors", "words")
    kept = drop_rare_terms(toks, "post_id", "tokens", min_count, counts)
    entries = written_once(context_weights(kept, "tokens"), "word_context_vectors", "associations")
    found = randomised_svd(entries, size)
    padded = F.slice(F.concat(F.coalesce("v", F.array().cast("array<double>")), F.array_repeat(F.lit(0.0), size)), 1, size)
    vectors = written_once(words.join(found.scores.withColumnRenamed("row", "term"), "term", "left")
                           .select("word_id", "term", "occurrences", padded.alias("vector")), "word_context_vectors", "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = vectors.withColumn("length", length).where("length > 0").select(
        "word_id", F.transform("vector", lambda x: x / F.col("length")).alias("features"))
    near = (top_scores(unit, unit.withColumnRenamed("word_id", "other_id"), "word_id", "other_id", k + 1)
            .where("word_id != other_id").join(words.select(F.col("word_id").alias("other_id"), F.col("term").alias("other")), "other_id")
            .groupBy("word_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other"))).alias("near")))
    return (vectors.join(near, "word_id", "left")
            .select(F.col("term").alias("word"), "occurrences", "vector",
                    F.slice(F.coalesce(F.col("near.other"), F.array().cast("array<string>")), 1, k).alias("neighbours")))


def post_topics(spark: SparkSession, root: str, k: int = 10, max_iter: int = 10, top_words: int = 10) -> DataFrame:
    """Fit a k-topic LDA on term counts without the 20 commonest terms; return each topic's top words.

    Terms are counted by hash bucket and shown by the commonest term of their
    bucket. Each post's topic mixture is written next to the topic table.
    """
    toks = tokenized_posts(spark, root)
    counts = term_counts(toks, "post_id", "tokens")
    common = [r.term for r in counts.orderBy(F.desc("occurrences"), "term").limit(TOPIC_VOCAB_DROP).collect()]
    names = written_once(bucket_names(counts.where(~F.col("term").isin(common))), "post_topics", "names")
    known = sorted(r.bucket for r in names.select("bucket").collect())  # at most TERM_BUCKETS
    kept = toks.select("post_id", F.transform(F.filter("tokens", lambda t: ~t.isin(common)),
                                              lambda t: bucket_of(t)).alias("tokens"))
    hashed = (CountVectorizerModel.from_vocabulary(known, inputCol="tokens", outputCol="counts").transform(kept)
              .select("post_id", "counts"))
    model = LDA(k=k, maxIter=max_iter, seed=42, featuresCol="counts", optimizer="online").fit(hashed)
    mixtures = model.transform(hashed).select("post_id", vector_to_array("topicDistribution").alias("mixture"))
    mixtures.write.parquet(shared_path(spark, "post_topics", "mixtures", fresh=True))
    rows = [(r.topic, rank, known[i], float(w)) for r in model.describeTopics(top_words).collect()
            for rank, (i, w) in enumerate(zip(r.termIndices, r.termWeights), start=1)]
    return (spark.createDataFrame(rows, "topic int, rank int, bucket string, weight double").join(names, "bucket")
            .select("topic", "rank", "term", "weight"))


def post_topic_count_choice(spark: SparkSession, root: str, counts: tuple[int, ...] = (5, 10, 20),
                            max_iter: int = 10) -> DataFrame:
    """How well topic models of several sizes predict the words of every fifth post, and which does best.

    The models learn from the other posts. ``baseline_perplexity`` predicts
    every word by its share of their words. As in all of Spark's topic
    models, the vocabulary is held on the driver.
    """
    toks = tokenized_posts(spark, root)
    vocabulary = written_once(topic_vocabulary(spark, root), "post_topic_count_choice", "vocabulary")
    terms = [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]
    held_out = F.col("post_id") % 5 == 0
    known = bag_of_words(toks, "post_id", "tokens", vocabulary)
    seen = known.where(~held_out).groupBy("term_index").agg(F.sum("count").alias("n"))
    total = seen.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    chance = F.ln((F.coalesce("n", F.lit(0)) + 1) / (total + len(terms)))
    tokens, baseline = (known.where(held_out).join(seen, "term_index", "left")
                        .agg(F.coalesce(F.sum("count"), F.lit(0)), F.sum(F.col("count") * chance)).first())
    rows = [(k, tokens, None, None, None) for k in counts]
    if total and tokens:
        vectors = written_once(CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts").transform(toks)
                               .select("post_id", "counts"), "post_topic_count_choice", "vectors")
        rows = []
        for k in counts:
            model = fit_topics(vectors.where(~held_out), "counts", k, max_iter)
            bound = topic_likelihood(model, vectors.where(held_out), "counts")
            rows.append((k, tokens, bound, math.exp(-bound / tokens), math.exp(-baseline / tokens)))
    best = min((row[3], row[0]) for row in rows)[1] if total and tokens else None
    return spark.createDataFrame([(*row, row[0] == best) for row in rows],
                                 "topics int, test_tokens long, log_likelihood double, perplexity double, "
                                 "baseline_perplexity double, chosen boolean")


def word_count_classes(train: DataFrame, test: DataFrame, smoothing: float = 0.1,
                       words_known: int = TERM_BUCKETS) -> DataFrame:
    """``(post_id, newsgroup, predicted)`` of test posts by multinomial naive Bayes on their ``words``.

    A word adds the same to a class's score wherever the class lacks it, so
    only (word, class) pairs that occur are joined; words of a test post meet
    one row per word.
    """
    cells = train.select("newsgroup", F.explode("words").alias("word"))
    gains = (cells.groupBy("word", "newsgroup").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("word").agg(F.collect_list(F.struct(
                 F.col("newsgroup").alias("class"), F.ln((F.col("n") + smoothing) / smoothing).alias("gain"))).alias("gains")))
    total = train.agg(F.count(F.lit(1))).scalar()
    classes = train.groupBy("newsgroup").agg(F.count(F.lit(1)).alias("posts"), F.sum(F.size("words")).alias("words"))
    base = classes.agg(F.collect_list(F.struct(
        F.col("newsgroup").alias("class"), F.ln(F.col("posts") / total).alias("prior"),
        F.ln(smoothing / (F.col("words") + smoothing * words_known)).alias("absent")))).scalar()
    starts = (test.select("post_id", "newsgroup", F.size("words").alias("length"), F.inline(base))
              .select("post_id", "newsgroup", "class", (F.col("prior") + F.col("length") * F.col("absent")).alias("score")))
    found = (test.select("post_id", "newsgroup", F.explode("words").alias("word"))
             .groupBy("post_id", "newsgroup", "word").agg(F.count(F.lit(1)).alias("tf")).join(gains, "word")
             .select("post_id", "newsgroup", "tf", F.inline("gains"))
             .select("post_id", "newsgroup", "class", (F.col("tf") * F.col("gain")).alias("score")))
    scores = starts.unionByName(found).groupBy("post_id", "newsgroup", "class").agg(F.sum("score").alias("score"))
    return scores.groupBy("post_id", "newsgroup").agg(F.max_by("class", "score").alias("predicted"))


def newsgroup_word_count_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The group of every fifth post by naive Bayes on its words as they stand, learned from the others.

    Accuracy and weighted F1 are written next to the result, beside those of
    TF-IDF weights of cleaned terms on the same posts.
    """
    held_out = F.col("post_id") % 5 == 0
    words = F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")
    split = posts(spark, root).select("post_id", "newsgroup", words.alias("words"))
    scored = written_once(word_count_classes(split.where(~held_out), split.where(held_out)),
                          "newsgroup_word_count_baseline", "predictions")
    toks = tokenized_posts(spark, root)
    weighted = classify_documents(toks.where(~held_out), toks.where(held_out), "tokens", "newsgroup")
    reports = [multiclass_metrics(written_once(df.select("newsgroup", "predicted"), "newsgroup_word_count_baseline", name),
                                  "newsgroup", "predicted").select(F.lit(name).alias("features"), "accuracy", "weighted_f1")
               for name, df in (("word_counts", scored), ("tfidf", weighted))]
    reports[0].unionByName(reports[1]).write.parquet(
        shared_path(spark, "newsgroup_word_count_baseline", "report", fresh=True))
    return scored


NEWSGROUP_WORD_COUNT_BASELINE_SQL = """
WITH p AS (SELECT post_id, newsgroup, list_filter(string_split(coalesce(text, ''), ' '), lambda w: w <> '') AS words
           FROM posts),
train AS (SELECT * FROM p WHERE post_id % 5 <> 0),
test AS (SELECT post_id, newsgroup, unnest(words) AS word FROM p WHERE post_id % 5 = 0),
classes AS (SELECT newsgroup AS class, ln(count(*) / (SELECT count(*) FROM train)) AS prior, sum(len(words)) AS total
            FROM train GROUP BY newsgroup),
n AS (SELECT newsgroup AS class, word, count(*) AS n
      FROM (SELECT newsgroup, unnest(words) AS word FROM train) GROUP BY ALL),
sums AS (SELECT t.post_id, c.class, sum(ln((coalesce(n.n, 0) + 0.1) / (c.total + 0.1 * 262144))) AS s
         FROM test t CROSS JOIN classes c LEFT JOIN n ON n.class = c.class AND n.word = t.word GROUP BY ALL)
SELECT p.post_id, p.newsgroup, arg_max(c.class, c.prior + coalesce(s.s, 0)) AS predicted
FROM p CROSS JOIN classes c LEFT JOIN sums s ON s.post_id = p.post_id AND s.class = c.class
WHERE p.post_id % 5 = 0 GROUP BY p.post_id, p.newsgroup
"""


def post_group_term_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` terms with the largest summed TF-IDF weight in every discussion group."""
    weights = post_tfidf(spark, root)
    groups = posts(spark, root).select("post_id", "newsgroup")
    summed = (weights.join(groups, "post_id").groupBy("newsgroup", "term")
              .agg(F.sum("weight").alias("weight")))
    best = top_k_per_group(summed, ["newsgroup"], [F.round("weight", 9).desc(), F.col("term").asc()], k)
    return best.select("newsgroup", "rank", "term", "weight")


POST_GROUP_TERM_LEADERS_SQL = TFIDF_CTE + """,
gw AS (SELECT p.newsgroup, w.term, sum(w.weight) AS weight FROM weights w JOIN posts p USING (post_id)
       GROUP BY p.newsgroup, w.term)
SELECT newsgroup, rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY newsgroup ORDER BY round(weight, 9) DESC, term)::INT AS rank FROM gw)
WHERE rank <= 10
"""
