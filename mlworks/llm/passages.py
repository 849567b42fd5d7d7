"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlworks.llm.batches import binary_rows, bounded_groups, text_bytes
from mlworks.llm.scratch import SavedTable, with_own_ids, with_row_ids
from mlworks.session import ship_package, table_path

PASSAGE_WORDS = 50
PREFIX_WORDS = 26  # of a suffix, compared by one 64-bit hash
SIDE_WORDS = PASSAGE_WORDS - PREFIX_WORDS  # kept on either side, to extend a match
GROUP_ROWS = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SUFFIX_SCHEMA = "key long, doc_id long, at int, sides binary"
SPAN_SCHEMA = "doc_id long, start int, end int, first_doc_id long, window long"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sparse_suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Suffixes kept for a text: hash of their first words, position, and words around those.

    Of any 25 neighbouring suffixes, the one with the smallest prefix hash is
    kept, the leftmost if a phrase repeats and hashes tie, so texts that share a passage of 50 words keep the same suffix in
    it. The 24 words on either side are kept as 16-bit hashes; 0 stands where
    the text ends or a smaller suffix takes over. Shorter texts keep none.
    """
    words = text.split()
    if len(words) < PASSAGE_WORDS:
        return None
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    powers = np.full(len(words) + 1, _ODD)
    inverse = np.full(len(words) + 1, _ODD_INVERSE)
    powers[0] = inverse[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(powers)[:-1], out=sums[1:])
    size = len(words) - PREFIX_WORDS + 1
    prefixes = _mix((sums[PREFIX_WORDS:] - sums[:-PREFIX_WORDS]) * np.cumprod(inverse)[:size])
    order = np.maximum(prefixes, 1)
    windows = np.lib.stride_tricks.sliding_window_view(order, SIDE_WORDS + 1)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    short = np.zeros(len(words) + 2 * SIDE_WORDS, np.uint16)
    short[SIDE_WORDS:-SIDE_WORDS] = np.maximum(hashes >> np.uint64(48), 1)
    around = np.arange(SIDE_WORDS)
    left, right = at[:, None] + around, at[:, None] + SIDE_WORDS + PREFIX_WORDS + around
    # A passage is compared at its own smallest suffix only, which every text that holds it has kept.
    near = np.zeros(size + 2 * SIDE_WORDS, np.uint64)
    near[SIDE_WORDS:-SIDE_WORDS] = order
    own = order[at][:, None]
    larger = np.concatenate([near[left[:, ::-1]] > own, near[left + SIDE_WORDS + 1] >= own], axis=1)
    larger = np.logical_and.accumulate(larger.reshape(len(at), 2, SIDE_WORDS), axis=2)
    sides = short[np.concatenate([left, right], axis=1)]
    sides *= np.concatenate([larger[:, 0, ::-1], larger[:, 1]], axis=1)
    return prefixes[at], at, sides


def _suffix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, s) for i, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")))
                 if i is not None and (s := sparse_suffixes(text))]
        if found:
            sides = np.concatenate([s[2] for _, s in found])
            width = 2 * sides.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([s[0] for _, s in found]).view(np.int64)),
                 pa.array(np.repeat([i for i, _ in found], [len(s[1]) for _, s in found])),
                 pa.array(np.concatenate([s[1] for _, s in found]).astype(np.int32)),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(sides), [None, pa.py_buffer(sides)])
                 .cast(pa.binary())],
                names=["key", "doc_id", "at", "sides"])


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds, part in bounded_groups(batches, ["key"], 50_000, GROUP_ROWS):
        sizes = np.diff(bounds)
        rows = np.flatnonzero(np.repeat(sizes > 1, sizes) | part)
        if len(rows):
            yield from _matches(table.take(pa.array(rows)), part)


def _matches(table: pa.Table, part: bool) -> Iterator[pa.RecordBatch]:
    """Sort the passages around equal prefixes, compare neighbours, and join what matches.

    A passage of 50 words can start 0 to 24 words before the prefix. For each
    such extension to the left, and the rest to the right, the suffixes are
    sorted by the whole passage, so that equal ones become neighbours. Rows
    come in by ``doc_id``: the first of equal passages is the original.
    """
    sides = binary_rows(table.column("sides").combine_chunks(), "<u2").astype(np.uint64)
    doc_ids, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
    key = table.column("key").to_numpy().view(np.uint64)
    right, right_whole = [np.zeros_like(key)], [np.ones(len(key), dtype=bool)]
    for word in sides.T[SIDE_WORDS:]:
        right.append(_mix(right[-1] * _ODD + word))
        right_whole.append(right_whole[-1] & (word > 0))
    left, left_whole = key, np.ones(len(key), dtype=bool)
    spans = {first: [np.full(len(key), 1 << 30), np.zeros(len(key), dtype=np.int64)] for first in (True, False)}
    originals = doc_ids.copy()
    for back in range(SIDE_WORDS + 1):
        if back:
            word = sides[:, SIDE_WORDS - back]
            left, left_whole = _mix(left * _ODD + word), left_whole & (word > 0)
        rows = np.flatnonzero(left_whole & right_whole[SIDE_WORDS - back])
        if not len(rows):
            continue
        passage = _mix(left[rows] * _ODD + right[SIDE_WORDS - back][rows] + np.uint64(back))
        order = np.argsort(passage, kind="stable")
        rows, passage = rows[order], passage[order]
        if part:  # equal passages may lie in other parts
            start = at[rows] - back
            yield _span_batch(doc_ids[rows], start, start + PASSAGE_WORDS, doc_ids[rows], passage.view(np.int64))
            continue
        starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        sizes = np.diff(np.append(starts, len(rows)))
        first = np.repeat(doc_ids[rows[starts]], sizes)
        last = np.repeat(doc_ids[rows[starts + sizes - 1]], sizes)
        own = first == doc_ids[rows]
        for original in (True, False):
            hit = rows[(first != last) & (own == original)]
            low, high = spans[original]
            low[hit] = np.minimum(low[hit], at[hit] - back)
            high[hit] = np.maximum(high[hit], at[hit] - back + PASSAGE_WORDS)
        copies = ~own
        originals[rows[copies]] = np.minimum(originals[rows[copies]], first[copies])
    for original, (low, high) in spans.items():
        hit = np.flatnonzero(high)
        if len(hit):
            yield _span_batch(doc_ids[hit], low[hit], high[hit], doc_ids[hit] if original else originals[hit], None)


def _span_batch(doc_ids, start, end, first_doc_ids, window) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
         pa.array(first_doc_ids), pa.nulls(len(doc_ids), pa.int64()) if window is None else pa.array(window)],
        names=["doc_id", "start", "end", "first_doc_id", "window"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every span of words that lies in passages of 50 or more words found in several documents.

    Returns ``(doc_id, start, end, first_doc_id)``: words ``start`` to
    ``end`` (exclusive, counted between white space) are repeated, and
    ``first_doc_id`` is the smallest document that holds a passage of the
    span. Where it is the document itself, the span is the original, else a
    copy; the two kinds are separate rows. ``docs`` needs ``doc_id`` and
    ``text``. Null ids, and texts under 50 words, have no passages; what
    repeats within one document only doesn't count.

    The passages around a prefix that more than ``GROUP_ROWS`` suffixes share
    are compared by an aggregation instead, so memory stays bounded and no
    frequent passage can overload a task.
    """
    ship_package(docs.sparkSession)
    spans = SavedTable(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_suffix_batches, SUFFIX_SCHEMA)
        .repartition("key").sortWithinPartitions("key", "doc_id", "at")
        .mapInArrow(_span_batches, SPAN_SCHEMA), "spans").df
    unsettled = spans.where("window IS NOT NULL")
    across = (unsettled.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first != last"))
    settled = (unsettled.join(across, "window")
               .select("doc_id", "start", "end", F.col("first").alias("first_doc_id")))
    return _joined_spans(spans.where("window IS NULL").drop("window").unionByName(settled))


def _joined_spans(spans: DataFrame) -> DataFrame:
    """Unite overlapping spans of a document, originals and copies apart."""
    kind = [F.col("doc_id"), F.col("doc_id") == F.col("first_doc_id")]
    ordered = Window.partitionBy(*kind).orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("reach", reach).withColumn("island", island)
            .groupBy(*[k.alias(n) for k, n in zip(kind, ("doc_id", "original"))], "island")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start", "end", "first_doc_id"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and the white space after each of them."""
    starts = [m.start() for m in re.finditer(r"[^ \t\n\r\v\f]+", text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:starts[start]])
        at = max(at, starts[end])
    return "".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document holds.

    The document that comes first in the table's files keeps a passage; null and
    repeated values of ``doc_id`` make no difference. All other text and all
    columns stay; ``n_chars``, where there is one, follows the text.
    Documents of which nothing but white space is left go.
    """
    columns = docs.columns
    docs = with_row_ids(docs)
    copies = (repeated_passages(docs).where("doc_id != first_doc_id")
              .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list(F.struct("start", "end")).alias("__spans")))
    joined = docs.join(copies, docs["doc_id"] == F.col("__id"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(text, [(s["start"], s["end"]) for s in spans]) if spans else text
                     for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist())]
            names = batch.schema.names
            batch = batch.set_column(names.index("text"), "text", pa.array(texts, batch.schema.field("text").type))
            yield batch.drop_columns(["__id"])

    cut = joined.mapInArrow(run, joined.drop("__id").schema).where(F.col("__spans").isNull() | F.col("text").rlike(r"[^ \t\n\r\x0B\f]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return with_own_ids(cut).select(*columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All spans of 50 or more words that several documents share."""
    return repeated_passages(spark.read.parquet(table_path(folder, "documents")))
