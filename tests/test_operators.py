"""Checks of library operators on small rows built here, with odd rows included."""

import time

import numpy as np
from pyspark.sql import functions as F

from mlworks.functions.columns import clean_title, extract_year, hour_of_day, parse_double, time_of_day
from mlworks.operators import linalg, text
from mlworks.operators.learners import fit_least_squares, fit_log_target, training_summary
from mlworks.operators.ranking import number_rows, top_k_per_group
from mlworks.session import written_once


def test_column_rules(spark):
    rows = [(" 01-Jan-1995 ", "Name, The (1995)", 3600 * 23, ' "1.5" '), ("", "A (Alt Title) (2001)", 0, "?"),
            (None, "No year", 3600 * 7, "1d"), ("x1995", "  Padded (x) tail ", -3600, "1e400")]
    df = spark.createDataFrame(rows, "d string, t string, s long, n string")
    out = df.select(extract_year("d").alias("y"), clean_title("t").alias("c"),
                    hour_of_day("s").alias("h"), time_of_day(hour_of_day("s")).alias("p"),
                    parse_double("n").alias("v")).collect()
    assert [r.y for r in out] == [1995, None, None, 1995]
    assert [r.c for r in out] == ["Name, The", "A (Alt Title)", "No year", "Padded"]
    assert [r.h for r in out] == [23, 0, 7, 23]
    assert [r.p for r in out] == ["night", "night", "morning", "night"]
    assert [r.v for r in out] == [1.5, None, None, None]


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return disk.getAllFiles().mkString(" ").count("shuffle_")

    before = shuffled()
    rows = written_once(spark.range(1000).repartition(5, "id"), "test")
    until = time.time() + 10  # files go a moment later
    while shuffled() > before and time.time() < until:
        time.sleep(0.1)
    assert shuffled() <= before and rows.count() == 1000


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(7)
    out = number_rows(df, [F.col("v").desc()], "i").collect()
    assert sorted(r.i for r in out) == list(range(1000))
    assert all(r.i == 999 - r.v for r in out)


def test_number_rows_keeps_every_row_of_a_large_table(spark):
    df = spark.range(2_000_000).select(F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    out = number_rows(df, [F.col("v")], "i").agg(F.count("text"), F.count_distinct("i"), F.min("i"), F.max("i"))
    assert tuple(out.first()) == (2_000_000, 2_000_000, 0, 1_999_999)


def test_top_k_per_group_with_hot_group(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(8)
    out = top_k_per_group(df, ["g"], [F.col("v").desc()], 4).collect()
    assert sorted((r.g, r.v) for r in out) == sorted([("hot", v) for v in (4999, 4998, 4997, 4996)]
                                                     + [("cold", v) for v in (2, 1, 0)])


def test_document_similarity_and_new_text_idf(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["a", "c"]), (3, ["d"])], "post_id long, tokens array<string>")
    weights = text.tfidf(docs, "post_id", "tokens")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 1)], "doc_a long, doc_b long")
    sims = {(r.doc_a, r.doc_b): r.cosine for r in text.document_similarity(weights, pairs).collect()}
    assert abs(sims[(1, 1)] - 1.0) < 1e-12 and sims[(1, 3)] == 0.0
    w = {(r.post_id, r.term): r.weight for r in weights.collect()}
    dot = w[(1, "a")] * w[(2, "a")]
    n1 = np.sqrt(w[(1, "a")] ** 2 + w[(1, "b")] ** 2)
    n2 = np.sqrt(w[(2, "a")] ** 2 + w[(2, "c")] ** 2)
    assert abs(sims[(1, 2)] - dot / (n1 * n2)) < 1e-12
    idf = text.idf_table(docs, "post_id", "tokens")
    new = spark.createDataFrame([(9, ["a", "zzz"])], "post_id long, tokens array<string>")
    scored = text.apply_idf(new, "post_id", "tokens", idf).collect()
    assert [r.term for r in scored] == ["a"]
    assert abs(scored[0].idf - np.log(4 / 3)) < 1e-12


def test_letter_tokens(spark):
    df = spark.createDataFrame([("ab1cd e_f",)], "t string")
    assert df.select(text.split_tokens("t", "letters")).first()[0] == ["ab", "cd", "e", "f"]


def test_svd_and_projection_agree_with_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 6))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, v array<double>")
    u, s, v = linalg.svd(df, "v", "id", 3)
    assert np.allclose(s, np.linalg.svd(x, compute_uv=False)[:3])
    urows = np.array([r.u for r in u.orderBy("id").collect()])
    assert np.allclose(urows * s @ v.T, x @ v @ v.T, atol=1e-8)
    again = u.select("id", F.transform("u", lambda t: -t).alias("u"))
    cmp = linalg.compare_projections(u, again, "id", "u").first()
    assert cmp.compared == 40 and cmp.agreeing == 40


def test_log_target_and_summary(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, size=(200, 2))
    y = np.exp(1.0 + 2.0 * x[:, 0] - x[:, 1])
    df = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "features array<double>, label double")
    model, score = fit_log_target(df, lambda d, f, l: fit_least_squares(d, f, l))
    assert np.allclose(model.coefficients.toArray(), [2.0, -1.0], atol=1e-6)
    pred = score(df).select("label", "prediction").collect()
    assert all(abs(r.prediction - r.label) < 1e-6 * r.label for r in pred)
    summary = training_summary(fit_least_squares(df))
    assert summary["r2"] is not None and len(summary["coefficients"]) == 2


def test_numbers_are_read_with_any_white_space(spark):
    rows = [("\t1.5\r\n",), (' " 2 "\n',), ("1 5",)]
    out = spark.createDataFrame(rows, "t string").select(parse_double("t")).collect()
    assert [r[0] for r in out] == [1.5, 2.0, None]
