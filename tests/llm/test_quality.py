"""The quality model on held-out labels, on odd rows and on rows without labels."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np

from mlworks.llm import quality
from mlworks.session import table_path

DOCS = "doc_id long, text string, score double, good boolean"


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(table_path(folder, "labels")).collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [(r.predicted, labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [[t for t in tested if t[1] == q] for q in (1, 0)]
    assert np.mean([p for p, _, _ in good]) > 0.96
    assert np.mean([p for p, _, _ in bad]) < 0.25
    assert np.mean([g > b for _, _, g in good for _, _, b in bad]) > 0.97


def test_odd_rows_are_scored(spark):
    texts = [None, "", "\n", "word", "§$%& " * 50_000, "a plain line of text.\n" * 3]
    docs = spark.createDataFrame([(i, t, 5.0, None) for i, t in enumerate(texts * 20)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 6 == 5) if i % 7 else None) for i in range(100)], "doc_id long, quality int")
    got = quality.score_documents(docs, quality.train_quality_model(docs, labels)).collect()
    assert sorted(r.doc_id for r in got) == list(range(120)) and all(0 <= r.score <= 1 for r in got)
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id % 6 for r in kept.collect()} >= {5}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "x", 0.0, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_low_quality(docs, labels).collect() == docs.collect()
    assert quality.drop_low_quality(docs.limit(0), labels).collect() == []
