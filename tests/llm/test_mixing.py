"""Mixing: the schedule's promise, and whole and exact placement of rows."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mlworks.llm import mixing


def deviation(weights, blocks):
    """The most that any source is off its exact weight while all of them last, in blocks."""
    taken = list(mixing.schedule((str(n), w, blocks) for n, w in enumerate(weights)))
    assert len({slot for _, _, slot in taken}) == len(taken) == blocks * len(weights)
    exact = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    own: dict[str, list[int]] = {}
    for source, block, slot in taken:
        own.setdefault(source, []).append(slot)
        assert block == len(own[source]) - 1
    return max(max(abs(n - exact[int(s)] * at), abs(n + 1 - exact[int(s)] * (at + 1)))
               for s, slots in own.items() for n, at in enumerate(slots))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(0.01, 40), min_size=1, max_size=12))
def test_no_source_is_a_block_off(weights):
    assert deviation(weights, 30) < 1


def test_no_source_is_a_block_off_after_many_slots():
    assert deviation([9.5, *[1.0] * 19], 5000) < 1


def test_weights_must_be_positive(spark):
    with pytest.raises(ValueError):
        list(mixing.schedule([("a", 0.0, 1)]))
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, source string")
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double"))


def test_rows_stay_whole_and_on_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_AT_ONCE", 100)
    rows = [(i, "hot" if i % 3 else f"s{i % 4}" if i % 5 else None, "t" * (i % 7), i) for i in range(3000)]
    rows += [(7, "hot", None, 0), (7, "hot", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot long").repartition(7)
    weights = {"hot": 6.0, "s0": 0.5, "s1": 1.0, "s2": 0.7, "s3": 0.1, None: 3.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mixing.mix_sources(docs, table, block_size=10, bucket_rows=100).collect()
    assert sorted((r.doc_id, r.source or "", r.text or "") for r in got) == sorted((a, b or "", c or "") for a, b, c, _ in rows)
    sizes = {name: sum(r[1] == name for r in rows) for name in weights}
    taken = {}
    for name, _, slot in mixing.schedule((f"={n}" if n else "", weights[n], -(-sizes[n] // 10))
                                         for n in sorted(weights, key=lambda n: n or "")):
        taken.setdefault(name[1:] or None, []).append(slot)
    for name in weights:
        own = sorted((r.slot, r.place) for r in got if r.source == name)
        assert own == [(taken[name][i // 10], i % 10) for i in range(sizes[name])]


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("source"))
    weights = mixing.tempered_weights(docs, F.lit(1))
    assert weights.count() == 300 and weights.select("weight").distinct().count() == 1
    got = mixing.mix_sources(docs, weights, block_size=1)
    rounds = got.groupBy(F.floor(F.col("slot") / 300).alias("round")).agg(F.countDistinct("source").alias("n")).collect()
    assert [r.n for r in rounds] == [300] * 10


def test_empty_table_and_order(spark):
    schema = "doc_id long, text string, source string"
    empty = spark.createDataFrame([], schema)
    assert mixing.mixed_documents(empty).collect() == []
    docs = spark.createDataFrame([(i, "some text " * i, None if i % 4 else "a") for i in range(50)], schema)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(docs.collect())
    plan = mixing.placed_documents(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
