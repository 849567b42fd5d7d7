"""Near-duplicate documents by SimHash, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.batches import merge_labels, text_bytes, whole_groups
from mlworks.llm.components import connected_components
from mlworks.llm.scratch import SavedTable, with_own_ids, with_row_ids
from mlworks.session import ship_package, table_path

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
QUERIES_AT_ONCE = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes set it.

    Words are runs without ASCII white space, lower-cased in A-Z only. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        count = 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the 64 bits held as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, dtype="<u8").view("<i8"))],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of 64 fingerprints a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_distance(queries: np.ndarray, planes: np.ndarray, size: int,
                    max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, row)`` whose fingerprints differ in at most ``max_distance`` bits.

    Each plane is compared with one bit of every query and added to bitwise
    counters by carry-save steps, 64 distances a machine word. A counter that
    passes the radius sets its ``over`` bit for good, and the block is given
    up once every distance in it is over.
    """
    width = planes.shape[1]
    counters = [np.zeros((len(queries), width), dtype="<u8") for _ in range(max_distance.bit_length())]
    over = np.zeros((len(queries), width), dtype="<u8")
    over[:, -1] |= ~np.uint64(0) << np.uint64(size % 64) if size % 64 else np.uint64(0)
    full = ~np.uint64(0)
    for bit in range(BITS):
        asked = np.where((queries >> np.uint64(bit)) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][None, :] ^ asked[:, None]
        for k, counter in enumerate(counters):
            carry, counters[k] = counter & carry, counter ^ carry
        over |= carry | _above(counters, max_distance)
        if bit % 4 == 3 and (over == full).all():
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    near = np.unpackbits((~over).view(np.uint8).reshape(len(queries), -1), axis=1, bitorder="little")
    return np.nonzero(near)


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Bits set where the number in the counters exceeds ``limit``."""
    greater = np.zeros_like(counters[0])
    equal = ~greater
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            equal = equal & counters[k]
        else:
            greater |= equal & counters[k]
            equal = equal & ~counters[k]
    return greater


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds one row per distinct ``fingerprint`` and a ``doc_id``.
    The 64 bits are cut into ``max_distance + 2`` bands; two fingerprints in
    range agree on at least two of them, so each pair of bands is a key under
    which they meet. Within a key, all rows are compared bit-sliced, and the
    links found are reduced to one per row, which connect the same rows.
    """
    ship_package(prints.sparkSession)
    bands = max_distance + 2
    edges = [BITS * i // bands for i in range(bands + 1)]

    def band(i: int):
        shifted = F.shiftrightunsigned("fingerprint", edges[i])
        return shifted.bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))

    keys = [F.xxhash64(F.lit(n), band(i), band(j))
            for n, (i, j) in enumerate(combinations(range(bands), 2))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["key"], 50_000):
            values = table.column("fingerprint").to_numpy().view("<u8")
            ids = table.column("doc_id").to_numpy()
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    yield from _links(values[start:end], ids[start:end], max_distance)

    return (prints.select("doc_id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "doc_id long, linked_id long"))


def _links(values: np.ndarray, ids: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    labels = np.arange(len(values))
    if len(values) == 2:
        if int(values[0] ^ values[1]).bit_count() <= max_distance:
            labels[1] = 0
    else:
        planes = bit_planes(values)
        for start in range(0, len(values), QUERIES_AT_ONCE):
            left, right = within_distance(values[start:start + QUERIES_AT_ONCE], planes, len(values), max_distance)
            labels = merge_labels(labels, left + start, right)
    linked = np.flatnonzero(labels != np.arange(len(values)))
    if len(linked):
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])],
                                         names=["doc_id", "linked_id"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: near copies share a component.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Equal
    fingerprints are merged before any comparison, so thousands of copies
    cost one row; documents without words share fingerprint 0 and one
    component. ``component_id`` is the smallest ``doc_id`` reachable over
    links of at most ``max_distance`` bits. A repeated ``doc_id`` keeps its
    rows; an empty table gives an empty result.
    """
    prints = SavedTable(fingerprints(docs, shingle_words), "fingerprints").df
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_links(distinct.select(F.col("first_id").alias("doc_id"), "fingerprint"), max_distance)
    classes = connected_components(links, "doc_id", "linked_id")
    labelled = (distinct.join(classes, F.col("first_id") == F.col("id"), "left")
                .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first row of each near-copy group in the table's files, all columns kept.

    Rows are told apart by their place in the table, so null and repeated
    values of ``doc_id`` neither save nor cost a row.
    """
    rows = with_row_ids(docs)
    kept = near_duplicates(rows).where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    return with_own_ids(rows.join(kept, rows["doc_id"] == F.col("__kept"), "left_semi"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-copy group of every document."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
