"""Repeated passages against a search for every run of 50 words."""

from __future__ import annotations

import random

import pytest

from mlworks.llm import passages

DOCS = "doc_id long, text string, n_chars long, start string"


def plain_spans(docs: dict[int, str | None]) -> set[tuple[int, int, int, bool]]:
    holders: dict[tuple, set[int]] = {}
    split = {i: (t or "").encode().split() for i, t in docs.items()}
    for i, words in split.items():
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at:at + 50]), set()).add(i)
    found = set()
    for i, words in split.items():
        for original in (True, False):
            covered: set[int] = set()
            for at in range(len(words) - 49):
                held = holders[tuple(words[at:at + 50])]
                if len(held) > 1 and (min(held) == i) == original:
                    covered.update(range(at, at + 50))
            for w in covered:
                if w - 1 not in covered:
                    end = next(e for e in range(w, len(words) + 1) if e not in covered)
                    found.add((i, w, end, original))
    return found


def invented_docs() -> dict[int, str | None]:
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 60, 75, 130, 400)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: "few words", 3: "same " * 3000, 4: text(50)}
    for i in range(5, 90):
        parts = [text(rng.randrange(0, 120)) for _ in range(3)]
        for _ in range(2):
            parts.insert(rng.randrange(4), rng.choice(shared))
        docs[i] = "\n".join(parts)
    docs[90] = docs[10] + " and more"
    docs[91] = docs[10]
    edited = docs[10].split()
    edited[40:41] = ["edited"]
    docs[92] = "\t".join(edited)
    docs[93] = (text(80) + " ") * 3
    return docs


@pytest.mark.parametrize("group_rows", [200_000, 6])
def test_spans_equal_all_windows(spark, monkeypatch, group_rows):
    docs = invented_docs()
    rows = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs.items()], DOCS).repartition(5)
    if group_rows < 100:  # tiny parts, as if a prefix were very frequent
        whole = passages.bounded_groups
        monkeypatch.setattr(passages, "bounded_groups", lambda b, k, least, most: whole(b, k, 1, 6))
        got = list(passages._span_batches(_sorted_suffixes(docs)))
        frame = spark.createDataFrame([tuple(r.values()) for b in got for r in b.to_pylist()], passages.SPAN_SCHEMA)
        monkeypatch.setattr(passages, "SavedTable", lambda df, name: type("Saved", (), {"df": frame}))
    got = passages.repeated_passages(rows).collect()
    assert {(r.doc_id, r.start, r.end, r.doc_id == r.first_doc_id) for r in got} == plain_spans(docs)
    assert all(r.first_doc_id <= r.doc_id for r in got) and len(got) > 100


def test_passages_of_a_repeated_phrase(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    docs = {}
    for n in range(40):
        phrase = text(rng.choice((1, 2, 3, 7, 20))).split()
        passage = " ".join((phrase * 60)[:rng.randrange(50, 62)])
        for copy in (0, 1):
            docs[2 * n + copy] = f"{text(rng.randrange(40))} {passage} {text(rng.randrange(40))}"
    rows = spark.createDataFrame([(i, t, len(t), "x") for i, t in docs.items()], DOCS)
    got = {(r.doc_id, r.start, r.end, r.doc_id == r.first_doc_id) for r in passages.repeated_passages(rows).collect()}
    assert got == plain_spans(docs) and len(got) == 80


def _sorted_suffixes(docs):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": list(docs), "text": list(docs.values())})
    table = pa.Table.from_batches(list(passages._suffix_batches([batch])))
    return table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("at", "ascending")]).to_batches(max_chunksize=4)


def test_each_passage_is_kept_once(spark):
    docs = invented_docs()
    frame = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs.items()], DOCS)
    kept = passages.drop_repeated_passages(frame)
    assert kept.columns == frame.columns
    got = {r.doc_id: r for r in kept.collect()}
    assert not [s for s in plain_spans({i: r.text for i, r in got.items()}) if s[1] > 0 and not s[3]][5:]
    assert 91 not in got and got[5].start == "x"
    copies = {i for i, _, _, original in plain_spans(docs) if not original}
    assert all(got[i].text == docs[i] for i in docs if i not in copies)
    assert all(r.n_chars == len(r.text or "") for r in got.values())


def test_a_copy_after_a_line_break_goes_too(spark):
    passage = " ".join(f"w{i}" for i in range(60))  # made up for the test
    rows = [(1, passage, 0, "x"), (2, f"\n\t{passage}\n", 0, "x"), (3, "\n", 0, "x"), (4, None, 0, "x")]
    kept = passages.drop_repeated_passages(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: passage, 3: "\n", 4: None}


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert passages.repeated_passages(empty).collect() == []
    assert passages.drop_repeated_passages(empty).collect() == []
