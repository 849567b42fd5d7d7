import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mlworks.operators.evaluation import binary_auc, binary_auc_by
from mlworks.plans import pages
from mlworks.sources.tables import PAGE_NUMERIC_COLUMNS


def test_grouped_auc_equals_single(spark):
    rows = [(g, float(i % 2), float((i * 7919) % 13)) for g in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    grouped = {r.g: r for r in binary_auc_by(df, "g", "label", "score").collect()}
    for g in ("a", "b"):
        single = binary_auc(df.where(F.col("g") == g), "label", "score").first()
        assert abs(grouped[g].auc_roc - single.auc_roc) < 1e-12
        assert abs(grouped[g].auc_pr - single.auc_pr) < 1e-12


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_evergreen_quality(spark, mid):
    out = {r.model: r for r in pages.page_evergreen_classification(spark, mid).collect()}
    assert set(out) == {"logistic", "svm", "naive_bayes", "tree"}
    sets = pages.page_split(spark, mid)
    test = sets["raw"][1]
    share = test.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    assert out["logistic"].auc_roc >= 0.65
    for r in out.values():
        assert r.accuracy > majority - 0.02


def test_sweeps_run(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    sweep = pages.page_logistic_gd_sweep(spark, small, steps=(0.1, 1.0), regs=(0.0, 0.1), iterations=5)
    assert sweep.count() == 4
    grid = pages.page_grid_search(spark, small)
    assert grid.count() == 20 and grid.where("best").count() == 1


def test_tree_ensembles_rank_held_out_pages(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = pages.page_tree_ensembles(spark, root).cache()
    held_out = pages.page_feature_vectors(spark, root).where("urlid % 10 = 0").select("urlid").distinct().count()
    assert scored.count() == scored.select("urlid").distinct().count() == held_out
    for name in ("forest_score", "boosted_score"):
        assert scored.where(~F.col(name).between(0, 1)).count() == 0
        assert binary_auc(scored, "label", name).first().auc_roc > 0.6


def test_classifier_sweep_fits_better_with_depth(spark, mid):
    rows = {(r.model, r.param, r.value): r for r in pages.page_classifier_sweep(spark, mid).collect()}
    assert len(rows) == 32 and all(0 <= a <= 1 for r in rows.values() for a in (r.train_auc, r.test_auc) if a is not None)
    for impurity in ("gini", "entropy"):
        areas = [rows[f"tree_{impurity}", "depth", float(d)].train_auc for d in (1, 3, 10)]
        assert areas == sorted(areas) and areas[0] > 0.5
    same = [rows["logistic_gd", p, v] for p, v in (("iterations", 10.0), ("step", 1.0))]
    assert abs(same[0].test_auc - same[1].test_auc) < 1e-9


def test_network_scores_all_held_out_pages(spark, mid):
    row = pages.page_mlp_classifier(spark, mid).first()
    held_out = pages.page_split(spark, mid)["full"][1].count()
    assert row.test_rows == held_out and row.layers.endswith("-5-4-2") and row.auc_roc > 0.5


def test_saved_scorers_take_raw_pages(spark, data_root, tmp_path):
    root = data_root + "/sf0.1"
    scored = pages.saved_page_scorers(spark, root).toPandas()
    held_out = pages.pages(spark, root).where("urlid % 5 = 0").count()
    for name, own in scored.groupby("model"):
        assert len(own) == held_out and ((own.probability > 0.5) == (own.prediction == 1)).all()
        ranks, n = own.probability.rank(), (own.label == 1).sum()
        area = (ranks[own.label == 1].sum() - n * (n + 1) / 2) / (n * (len(own) - n))
        assert area >= (0.65 if name in ("LR", "RF", "GBT") else 0.5), (name, area)
    raw = pages.pages(spark, data_root + "/sf0.001")
    model = pages.page_scorer("NB").fit(raw)
    model.save(str(tmp_path / "model"))
    quoted = raw.withColumns({c: F.when(F.col(c).contains('"'), F.col(c)).otherwise(F.concat(F.lit('"'), c, F.lit('"')))
                              for c in PAGE_NUMERIC_COLUMNS})
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    want = {r.urlid: r.probability for r in model.transform(raw).collect()}
    assert want == {r.urlid: r.probability for r in reloaded.transform(quoted.drop("label")).collect()}
    alone = raw.where(F.col("urlid") == min(want))
    assert {r.urlid: r.probability for r in reloaded.transform(alone).collect()} == {min(want): want[min(want)]}


def test_model_comparison_laws(spark, data_root):
    rows = {(r.model, r.features): r for r in pages.page_model_comparison(spark, data_root + "/sf0.01").collect()}
    assert set(rows) == {(m, f) for m in pages.PAGE_MODELS for f in ("raw", "scaled", "full")}
    assert all(0 <= v <= 1 for r in rows.values() for v in (r.accuracy, r.auc_roc, r.auc_pr))
    # Neither splits nor unpenalised weights depend on the unit of a number.
    for model in ("tree", "logistic"):
        assert abs(rows[model, "raw"].auc_roc - rows[model, "scaled"].auc_roc) < 0.03
    assert rows["logistic", "full"].auc_roc > 0.55


def test_text_scores_rank_held_out_pages(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.1")
    scored = {r.urlid: r for r in pages.page_text_scores(spark, root).collect()}
    raw = spark.read.parquet(f"{root}/web_pages.parquet")
    assert scored.keys() == {r.urlid for r in raw.where("urlid % 5 = 0").select("urlid").collect()}
    assert all(0 <= r.score <= 1 for r in scored.values())
    ranked = spark.createDataFrame([(float(r.label), r.score) for r in scored.values()], "label double, score double")
    assert binary_auc(ranked, "label", "score").first().auc_roc >= 0.58
    # Neither the case of the text nor the labels of held-out pages matter.
    (raw.withColumn("label", F.when(F.expr("urlid % 5 = 0"), 1 - F.col("label")).otherwise(F.col("label")).cast("int"))
     .withColumn("boilerplate", F.regexp_replace("boilerplate", '^\\{"title":"A', '{"title":"a'))
     .write.parquet(str(tmp_path / "web_pages.parquet")))
    for r in pages.page_text_scores(spark, str(tmp_path)).collect():
        assert abs(r.score - scored[r.urlid].score) < 1e-4 and r.num_words == scored[r.urlid].num_words


def test_page_words_of_odd_text(spark):
    cases = {'{"title":"Big Cats","body":"the cats ROAR"}': ["big", "cats", "cats", "roar"], '{"body":"loud"}': ["loud"],
             '{"title":null,"body":"loud"}': ["loud"], '{"title":"Big Cats","bo': [], '{"title":"cats"} more': [],
             "{'title':'cats'}": [], '{"title":"one"},{"title":"two"}': [], "[1]": [], "": [], None: []}
    rows = spark.createDataFrame([(text,) for text in cases], "boilerplate string")
    got = {r.boilerplate: r.words for r in rows.select("boilerplate", pages.page_words().alias("words")).collect()}
    assert got == cases


def test_text_scores_without_training_pages(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "web_pages.parquet"))
    raw.where("urlid % 5 = 0").write.parquet(str(tmp_path / "web_pages.parquet"))
    assert {r.score for r in pages.page_text_scores(spark, str(tmp_path)).collect()} == {0.5}
