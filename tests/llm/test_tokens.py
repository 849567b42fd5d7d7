"""Token ids, token files and packing against the tokenizer itself and against exact rules."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mlworks.llm import packing, token_files, tokens

DOCS = "doc_id long, text string, ids string, shard string"


@pytest.fixture(scope="module")
def definition():
    return tokens.tokenizer_definition()


@pytest.fixture(scope="module")
def whole_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ODD_TEXTS = [None, "", "  \n", "It's WE'LL 'S 's.' don't...'re", "a.b,c!! x%%% ABC123 4th $$$é é!", "İΣΣ. ΑΣ'  x y\x1cz",
             "<|endoftext|> a <|ENDOFTEXT|> <|startoftext|>b", "naïve, façade; Übung: ß. ñandú!", "word " * 9000, "x" * 70_000, "日本語 テスト。🙂👍🏽", "a\x00b <| c|>"]


def test_encoder_equals_tokenizer(definition, whole_ids):
    got = [np.frombuffer(ids, dtype="<u4").tolist()
           for ids in tokens.encoder(definition).encode([(t or "").encode() for t in ODD_TEXTS * 2])]
    assert got == [whole_ids(t) for t in ODD_TEXTS * 2]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abcXYZéÉßİΣσ'<|>.,!9 \n\t́ "), st.characters(codec="utf-8")), max_size=40))
def test_encoder_equals_tokenizer_on_any_text(text):
    definition = tokens.tokenizer_definition()
    tokenizer = tokens.encoder(definition)._tokenizer
    got = next(tokens.encoder(definition).encode([text.encode()]))
    assert np.frombuffer(got, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_planes_round_trip():
    for size in (0, 1, 7, 8, 30):
        ids = np.random.default_rng(size).integers(0, 2**32, size, dtype="<u4").tobytes()
        assert token_files.unpack_ids(token_files.pack_ids(ids, 8)) == ids


def test_files_give_back_every_document(spark, tmp_path, definition, whole_ids):
    rows = [(5 * i - 20, t, "x", None) for i, t in enumerate(ODD_TEXTS)] + [(5, "again", "x", None), (5, "again", "x", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition, chunk_ids=50)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    assert sorted((r.doc_id, r.ids) for r in got) == sorted(
        (r[0], np.array(whole_ids(r[1]) + [1], dtype="<u4").tobytes()) for r in rows)
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    assert all(r.ids_crc32 == crc32(r.ids) and 4 * r.n_tokens == len(r.ids) for r in got)


def test_files_of_an_empty_table(spark, tmp_path, definition):
    token_files.write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "none"), definition)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    best = len(lengths)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= lengths[i]}.values():
            place(i + 1, (*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]))
        place(i + 1, (*rooms, capacity - lengths[i]))

    place(0, ())
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_dominance_keeps_an_optimum(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    fixed, rest = packing.reduce_by_dominance(counts, 20)
    left = sorted((n for n, c in rest.items() for _ in range(c)), reverse=True)
    assert sum(c for c, _ in fixed) + fewest_sequences(left, 20) == fewest_sequences(sorted(lengths, reverse=True), 20)
    planned = packing.plan_sequences(counts, 20)
    used = {n: sum(c * each for c, fill in planned for m, each in fill if m == n) for n in counts}
    assert used == counts and all(sum(n * each for n, each in fill) <= 20 for _, fill in planned)


def test_packing_is_whole_and_tight(spark, definition, whole_ids):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(["of"] * rng.randrange(1, 90)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(6)
    got = packing.pack_documents(docs, definition, 100).withColumn("crc", F.crc32("ids")).collect()
    ids = {i: np.array(whole_ids(t) + [1], dtype="<u4") for i, t in enumerate(texts)}
    assert sorted((r.doc_id, r.piece, r.start, r.ids) for r in got) == [
        (i, k, 100 * k, a[100 * k:100 * k + 100].tobytes()) for i, a in sorted(ids.items()) for k in range(-(-len(a) // 100))]
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 100


def test_placing_pieces_moves_no_ids(spark, definition):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, "word " * i, "x", None) for i in range(20)], DOCS)
        packed = packing.pack_documents(docs, definition, 100)
        plan = packed._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" not in plan and "SortMergeJoin" not in packed._jdf.queryExecution().executedPlan().toString()
        assert packed.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_packing_an_empty_table(spark, definition):
    assert packing.pack_documents(spark.createDataFrame([], DOCS), definition).collect() == []


def test_sequences_follow_the_order_of_the_documents(spark, definition):
    rows = [(i, "word " * (60 + i % 3 * 10), i * 37 % 400) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").repartition(9)
    got = packing.packed_in_order(docs, definition, ["slot"], 100).collect()
    at = {r.sequence_id: r.doc_id * 37 % 400 for r in got if r.offset == 0}
    assert sorted(at) == list(range(400)) and [at[n] for n in range(400)] == list(range(400))
    assert packing.packed_in_order(docs.limit(0), definition, ["slot"], 100).collect() == []


def test_packed_ranges_keep_the_mix_and_all_ids(spark, definition, whole_ids):
    rng = random.Random(8)
    texts = [" ".join(["word"] * rng.choice([0, 3, 20, 45, 70, 95, 250])) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot long").repartition(7)
    got = packing.packed_in_order(docs, definition, ["slot"], 100, range_tokens=10_000).collect()
    ids = {i: np.array(whole_ids(t) + [1], dtype="<u4") for i, t in enumerate(texts)}
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == [
        (i, k, 100 * k, len(part), zlib.crc32(part.tobytes())) for i, a in sorted(ids.items())
        for k, part in enumerate(np.split(a, range(100, len(a), 100)))]
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        assert sum(r.length for r in rows) <= 100
        assert max(r.doc_id for r in rows) - min(r.doc_id for r in rows) < 400  # one range
    total = sum(map(len, ids.values()))
    assert len(sequences) <= 1.05 * total / 100
    places = [r.doc_id for n in sorted(sequences) for r in sequences[n]]
    assert np.corrcoef(places, range(len(places)))[0, 1] > 0.99
