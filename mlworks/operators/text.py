"""Text analytics: tokens, term statistics, vocabularies, bags of words and TF-IDF.

Token arrays are plain ``array<string>`` columns. Corpus-wide statistics are
grouped aggregates over ``(doc, term)`` rows, which Spark combines on the map
side, so very common terms do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, Word2Vec
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlworks.operators.ranking import number_rows
from mlworks.session import written_once

# English stop words dropped from post tokens, as the document jobs use them.
STOP_WORDS = ("the a an of or in for by on but is not with as was if they are this and it have "
              "from at my be that to").split()

# Most different words that trained models know; terms share buckets by hash.
TERM_BUCKETS = 1 << 18

# Runs of characters that are not Unicode letters, digits or underscore.
NON_WORD = r"[^\p{L}\p{N}_]+"
DIGIT = r"\p{Nd}"


def split_tokens(text, mode: str = "nonword", lower: bool = True) -> Column:
    """Split text on non-word runs (accented words stay whole), on white space, or into letter-only words.

    Empty tokens are dropped; ``lower`` lower-cases the tokens.
    """
    t = F.col(text) if isinstance(text, str) else text
    pattern = {"nonword": NON_WORD, "space": r"\s+", "letters": r"[^\p{L}]+"}[mode]
    parts = F.split(F.coalesce(t, F.lit("")), pattern, -1)
    if lower:
        parts = F.transform(parts, lambda s: F.lower(s))
    return F.filter(parts, lambda s: s != "")


def filter_tokens(tokens, stopwords: Sequence[str] = STOP_WORDS, min_length: int = 2,
                  drop_digits: bool = True) -> Column:
    """Drop tokens containing a digit, stop words and tokens shorter than ``min_length``."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    stops = F.array(*[F.lit(w) for w in stopwords]) if stopwords else None

    def keep(s):
        cond = F.char_length(s) >= min_length
        if drop_digits:
            cond = cond & ~s.rlike(DIGIT)
        if stops is not None:
            cond = cond & ~F.array_contains(stops, s)
        return cond

    return F.filter(t, keep)


def tokenize(df: DataFrame, text: str, out: str = "tokens", stopwords: Sequence[str] = STOP_WORDS,
             min_length: int = 2) -> DataFrame:
    """Non-word split, lower-case, and the standard token filter."""
    return df.withColumn(out, filter_tokens(split_tokens(text), stopwords, min_length))


def doc_terms(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """``(doc, term, tf)``: occurrences of each term in each document."""
    return (df.select(doc, F.explode(tokens).alias("term"))
            .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf")))


def term_counts(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """Collection frequency (``occurrences``) and document frequency (``posts``) per term."""
    return (doc_terms(df, doc, tokens).groupBy("term")
            .agg(F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("posts")))


def drop_rare_terms(df: DataFrame, doc: str, tokens: str, min_count: int = 2,
                    counts: DataFrame | None = None) -> DataFrame:
    """Remove tokens whose collection count is below ``min_count``; order and repeats kept.

    Up to a ``min_count`` of 3, a rare term is in its first and last document
    and no other. So one grouped pass finds every document's rare terms, and
    its array is filtered in place. Otherwise tokens are exploded with their
    positions, matched against the frequent terms by a join (skewed common
    terms are split by adaptive execution), and regrouped per document in
    position order. Documents that end up empty keep an empty array.
    """
    if min_count <= 3 and counts is None:
        found = (df.select(doc, F.explode(tokens).alias("term")).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("n"), F.array_distinct(F.array(F.min(doc), F.max(doc))).alias("docs")))
        rare = (found.where(F.col("n") < min_count).select(F.explode("docs").alias(doc), "term")
                .groupBy(doc).agg(F.collect_list("term").alias("__rare")))
        kept = F.filter(tokens, lambda t: ~F.array_contains("__rare", t))
        return (df.select(doc, tokens).join(rare, doc, "left")
                .select(doc, F.when(F.col("__rare").isNull(), F.col(tokens)).otherwise(kept).alias(tokens)))
    counts = counts if counts is not None else term_counts(df, doc, tokens)
    frequent = counts.where(F.col("occurrences") >= min_count).select("term")
    cells = df.select(doc, F.posexplode(tokens).alias("pos", "term"))
    kept = cells.join(frequent, "term", "left_semi")
    regrouped = kept.groupBy(doc).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda s: s["term"]).alias(tokens))
    return (df.select(doc).join(regrouped, doc, "left")
            .withColumn(tokens, F.coalesce(F.col(tokens), F.array().cast("array<string>"))))


def vocabulary_funnel(df: DataFrame, text: str, stopwords: Sequence[str] = STOP_WORDS,
                      min_length: int = 2, min_count: int = 2) -> DataFrame:
    """Vocabulary size after each cleaning step.

    Every filter after the non-word split is a property of the term itself, so
    one grouped pass per split gives all counts: the terms and their
    collection counts are computed once and the steps are conditional counts.
    """
    raw = df.select(F.explode(split_tokens(text, "space", lower=False)).alias("term")).distinct()
    words = (df.select(F.explode(split_tokens(text, "nonword")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    stops = F.array(*[F.lit(w) for w in stopwords])
    no_digit = ~F.col("term").rlike(DIGIT)
    no_stop = no_digit & ~F.array_contains(stops, F.col("term"))
    long_enough = no_stop & (F.char_length("term") >= min_length)
    frequent = long_enough & (F.col("n") >= min_count)
    distinct_raw = raw.agg(F.count(F.lit(1))).scalar()
    counts = words.agg(F.count(F.lit(1)).alias("s2"), F.count_if(no_digit).alias("s3"),
                       F.count_if(no_stop).alias("s4"), F.count_if(long_enough).alias("s5"),
                       F.count_if(frequent).alias("s6")).withColumn("s1", distinct_raw)
    names = ["split", "nonword", "no_digits", "no_stopwords", "min_length", "no_rare"]
    steps = [F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("step_name"),
                      F.col(f"s{i + 1}").cast("bigint").alias("distinct_terms"))
             for i, n in enumerate(names)]
    return counts.select(F.inline(F.array(*steps)))


def build_vocabulary(counts: DataFrame, drop_top: int = 0, count_col: str = "occurrences") -> DataFrame:
    """Number terms by collection count (descending, ties by term), skipping the first ``drop_top``."""
    ordered = number_rows(counts, [F.col(count_col).desc(), F.col("term").asc()], "__rank")
    return (ordered.where(F.col("__rank") >= drop_top)
            .select("term", (F.col("__rank") - drop_top).cast("int").alias("term_index"), count_col))


def bag_of_words(df: DataFrame, doc: str, tokens: str, vocab: DataFrame) -> DataFrame:
    """``(doc, term_index, count, presence)`` rows for known terms with a non-zero count."""
    tf = doc_terms(df, doc, tokens)
    return (tf.join(vocab.select("term", "term_index"), "term")
            .select(doc, "term_index", F.col("tf").alias("count"), F.lit(1).alias("presence")))


def hashing_tf(df: DataFrame, tokens: str, num_features: int = 1 << 18, out: str = "tf",
               binary: bool = False) -> DataFrame:
    """Hashed term counts as a sparse vector (never densified)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features, binary=binary).transform(df)


def bucket_of(term: Column, buckets: int = TERM_BUCKETS) -> Column:
    """A term's number among ``buckets``, as text: a vocabulary whose size doesn't grow with the collection."""
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("string")


def bucket_names(counts: DataFrame, buckets: int = TERM_BUCKETS) -> DataFrame:
    """``(bucket, term)``: the commonest term of every bucket, for tables of :func:`term_counts`."""
    return (counts.groupBy(bucket_of(F.col("term"), buckets).alias("bucket"))
            .agg(F.max_by("term", F.struct("occurrences", "term")).alias("term")))


def sparse_entries(vec: str) -> tuple[Column, Column, Column]:
    """Size, indices and values of a sparse or dense ``pyspark.ml`` vector column."""
    u = F.unwrap_udt(F.col(vec))
    dense = u["type"] == 1
    indices = F.when(dense, F.sequence(F.lit(0), F.size(u["values"]) - 1)).otherwise(u["indices"])
    size = F.when(dense, F.size(u["values"])).otherwise(u["size"])
    return size, indices, u["values"]


def tfidf(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """``(doc, term, tf, idf, weight)`` with ``idf = ln((N+1)/(df+1))`` over all ``N`` documents."""
    n_docs = df.agg(F.count(F.lit(1))).scalar()
    tf = doc_terms(df, doc, tokens)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.ln((n_docs + 1) / (F.col("df") + 1))
    return (tf.join(dfreq, "term")
            .select(doc, "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("weight")))


def tfidf_range(weights: DataFrame, weight: str = "weight") -> DataFrame:
    """Number of weights and their smallest and largest value."""
    return weights.agg(F.count(F.lit(1)).alias("pairs"), F.min(weight).alias("min_weight"),
                       F.max(weight).alias("max_weight"))


def group_cosines(weights: DataFrame, doc: str, groups: DataFrame, group: str) -> DataFrame:
    """Cosine between group vectors (sums of member weight vectors) for every pair g1 <= g2.

    Group vectors are pivoted to one row per term with a column per group, so
    all pairwise dot products are sums in a single aggregate: no join that
    pairs groups and no row per pair of groups.
    """
    names = sorted(r[0] for r in groups.select(group).distinct().collect())
    by_group = (weights.join(groups.select(doc, group), doc)
                .groupBy("term").pivot(group, names).agg(F.sum("weight")).fillna(0.0))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = by_group.agg(*[F.sum(F.col(f"`{a}`") * F.col(f"`{b}`")).alias(f"{i}")
                          for i, (a, b) in enumerate(pairs)]).first()
    dots = {p: float(sums[str(i)] or 0.0) for i, p in enumerate(pairs)}
    rows = []
    for a, b in pairs:
        na, nb = dots[(a, a)] ** 0.5, dots[(b, b)] ** 0.5
        # Rounding could lift a group's cosine with itself, or with its copy, above 1.
        cosine = None if not na * nb else 1.0 if a == b else min(dots[(a, b)] / (na * nb), 1.0)
        rows.append((a, b, cosine))
    spark = weights.sparkSession
    return spark.createDataFrame(rows, "group_a string, group_b string, cosine double")


def word_vectors(df: DataFrame, tokens: str, size: int = 100, min_count: int = 5, seed: int = 42,
                 max_iter: int = 1, window: int = 5):
    """Train skip-gram embeddings; returns the fitted model (``getVectors`` is the word table).

    Each of the input's partitions trains on its own documents, and their
    vectors are averaged after every iteration.
    """
    return Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol=tokens,
                    outputCol="doc_vector", maxIter=max_iter, windowSize=window,
                    numPartitions=df.rdd.getNumPartitions()).fit(df)


def context_weights(df: DataFrame, tokens: str, window: int = 5) -> DataFrame:
    """``(row, column, value)``: how much more often two words stand near each other than by chance.

    The value is the positive pointwise mutual information of the ordered
    pairs of positions at most ``window`` apart in one document. Pairs are
    counted in one direction and mirrored.
    """
    t = F.col(tokens)
    near = [F.arrays_zip(F.slice(t, 1, F.greatest(F.size(t) - d, F.lit(0))).alias("a"), F.slice(t, d + 1, F.size(t)).alias("b"))
            for d in range(1, window + 1)]
    halves = (df.select(F.explode(F.array(*near)).alias("pairs")).select(F.inline("pairs"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    both = F.array(F.struct(F.col("a").alias("row"), F.col("b").alias("column")), F.struct(F.col("b").alias("row"), F.col("a").alias("column")))
    counts = written_once(halves.select(F.inline(both), "n").groupBy("row", "column").agg(F.sum("n").alias("n")),
                          "context_weights", "counts")
    sums = counts.groupBy("row").agg(F.sum("n").alias("s"))
    total = counts.agg(F.sum("n")).scalar()
    value = F.ln(F.col("n") * total / (F.col("s") * F.col("t")))
    return (counts.join(sums, "row").join(sums.select(F.col("row").alias("column"), F.col("s").alias("t")), "column")
            .select("row", "column", value.alias("value")).where("value > 0"))


def find_synonyms(model, words: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` nearest words by cosine for each known word in ``words``."""
    spark = model.getVectors().sparkSession
    known = {r.word for r in model.getVectors().where(F.col("word").isin(list(words))).select("word").collect()}
    rows = []
    for w in words:
        if w not in known:
            continue
        for rank, (other, sim) in enumerate(model.findSynonymsArray(w, k), start=1):
            rows.append((w, rank, other, float(sim)))
    return spark.createDataFrame(rows, "word string, rank int, synonym string, similarity double")


def idf_table(df: DataFrame, doc: str, tokens: str) -> DataFrame:
    """Fitted inverse document frequencies ``(term, idf)`` with ``idf = ln((N+1)/(df+1))``."""
    n_docs = df.agg(F.count(F.lit(1))).scalar()
    dfreq = doc_terms(df, doc, tokens).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfreq.select("term", F.ln((n_docs + 1) / (F.col("df") + 1)).alias("idf"))


def apply_idf(df: DataFrame, doc: str, tokens: str, idf: DataFrame) -> DataFrame:
    """Weight the terms of new documents with fitted IDF; terms unseen in fitting are dropped."""
    return (doc_terms(df, doc, tokens).join(idf, "term")
            .select(doc, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")))


def document_similarity(weights: DataFrame, pairs: DataFrame, doc: str = "post_id") -> DataFrame:
    """TF-IDF cosine of chosen document pairs ``(doc_a, doc_b)``.

    Only the terms of the paired documents are joined: weights meet each
    pair on (document, term), and norms come from one grouped pass.
    """
    w = weights.select(doc, "term", "weight")
    norms = w.groupBy(doc).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    left = pairs.select("doc_a", "doc_b").join(w.withColumnRenamed(doc, "doc_a"), "doc_a")
    dots = (left.join(w.select(F.col(doc).alias("doc_b"), "term", F.col("weight").alias("wb")), ["doc_b", "term"])
            .groupBy("doc_a", "doc_b").agg(F.sum(F.col("weight") * F.col("wb")).alias("dot")))
    na = norms.select(F.col(doc).alias("doc_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col(doc).alias("doc_b"), F.col("norm").alias("nb"))
    return (pairs.select("doc_a", "doc_b").join(dots, ["doc_a", "doc_b"], "left").join(na, "doc_a", "left")
            .join(nb, "doc_b", "left")
            .select("doc_a", "doc_b", F.when((F.col("na") > 0) & (F.col("nb") > 0),
                                              F.coalesce("dot", F.lit(0.0)) / (F.col("na") * F.col("nb")))
                    .alias("cosine")))
