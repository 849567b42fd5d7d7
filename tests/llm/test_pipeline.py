"""The whole corpus pipeline on documents with odd ids, made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)]
    return " ".join(words) + "."


def stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(folder))
        yield docs


def written(spark, folder, rows, labels):
    spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_odd_ids_cost_no_row(spark, tmp_path):
    rng = random.Random(4)
    shared = prose(rng, 70)
    texts = [prose(rng, rng.randrange(60, 200)) for _ in range(40)]
    rows = [(None if i % 4 == 0 else 7 if i % 4 == 1 else i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(texts)]
    rows += [(7, texts[0], "a"), (None, texts[1], "b"), (None, texts[2], None)]  # copies
    around = [(prose(rng, 30), prose(rng, 40)), (prose(rng, 40), "end")]
    rows += [(7, f"{before} {shared} {after}", "a") for before, after in around]
    rows += [(None, "", "b"), (8, None, "b")]
    written(spark, tmp_path, rows, [])
    kept, once, cut, mixed, packed = (df.collect() for df in stages(spark, tmp_path))
    assert Counter(r.text for r in kept) == Counter(text for _, text, _ in rows)
    left = {text or "" for _, text, _ in rows}
    assert sorted(r.text or "" for r in once) == sorted(left)
    assert sorted(r.text or "" for r in cut) in [  # either one keeps the passage
        sorted(left - {f"{before} {shared} {after}"} | {f"{before} {after}"}) for before, after in around]
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter((r.doc_id, r.text) for r in cut)
    assert len(packed) == len(mixed)


def test_empty_tables(spark, tmp_path):
    written(spark, tmp_path, [], [])
    assert all(df.count() == 0 for df in stages(spark, tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
