"""Near-duplicate embeddings through an index of nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.batches import merge_labels, whole_groups
from mlworks.llm.components import connected_components
from mlworks.llm.scratch import SavedTable
from mlworks.session import ship_package, table_path

MIN_COSINE = 0.98
PIVOTS = 256
PIVOTS_APART = 0.8
NEAREST = 8
MIN_SHARED = 3
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null, no NaN, no infinity."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def select_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """At most ``count`` unit vectors of a table of distinct ones that are not close to each other.

    They come from the ``4 * count`` vectors with the smallest hashes. Two
    close pivots would rank at random for the vectors around them.
    """
    rows = vectors.orderBy(F.xxhash64("vector"), "vector").limit(4 * count).select("vector").collect()
    width = max((len(r["vector"]) for r in rows), default=1)
    kept = np.empty((0, width))
    for row in rows:
        vector = _fit(np.array([row["vector"]], dtype=np.float64), width)[0]
        if len(kept) < count and np.linalg.norm(vector):
            vector = vector / np.linalg.norm(vector)
            if not (np.abs(kept @ vector) > PIVOTS_APART).any():
                kept = np.vstack([kept, vector])
    return kept


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Cut or zero-fill vectors, so that other widths can be set against the pivots too."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _unit(values: list[bytes], dtype: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(values), dtype=dtype).reshape(len(values), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pivot_permutations(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """Add ``near``, the ids of each vector's ``nearest`` pivots in ascending order."""
    ship_package(vectors.sparkSession)
    double = vectors.schema["vector"].dataType.elementType.typeName() == "double"
    dtype = "<f8" if double else "<f4"
    nearest = min(nearest, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.asarray(v, dtype=dtype).tobytes() for v in batch.column("vector").to_pylist()]
            sizes = np.fromiter(map(len, data), np.int64, len(data))
            near = np.zeros((len(data), nearest), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                close = _fit(_unit([data[i] for i in rows], dtype), pivots.shape[1]) @ pivots.T
                near[rows] = np.sort(np.argsort(-close, axis=1, kind="stable")[:, :nearest], axis=1)
            yield (batch.drop_columns(["vector"]).append_column("vector", pa.array(data, pa.binary()))
                   .append_column("near", pa.array(list(near), pa.list_(pa.int32()))))

    return vectors.select("kind", "first_id", "copies", "vector").mapInArrow(
        run, "kind long, first_id long, copies long, vector binary, near array<int>")


def _cells(described: DataFrame, min_shared: int, block_rows: int) -> DataFrame:
    """Put each vector into the inverted lists of its pivots; cut long lists into pairs of blocks.

    Two sets that share ``min_shared`` pivots have their smallest common
    pivot among the first ``size - min_shared + 1`` of both, so only those
    lists are needed. In a list of several blocks, each vector goes to the
    cells that pair its block with every block.
    """
    listed = F.slice("near", 1, F.greatest(F.size("near") - (min_shared - 1), F.lit(1)))
    postings = described.withColumn("pivot", F.explode(listed))
    long = (postings.groupBy("kind", "pivot").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
            .where("blocks > 1"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    return (postings.join(long, ["kind", "pivot"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64("kind", "pivot", F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int"))
            .select("cell", "pivot", "side", "first_id", "copies", "vector", "near"))


def vector_links(described: DataFrame, dtype: str, min_cosine: float = MIN_COSINE,
                 min_shared: int = MIN_SHARED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(first_id, n_links, linked_id)``: counts of links by cell, and links that connect the linked rows.

    Candidates share ``min_shared`` pivots, counted with bit sets; the cosine
    then decides. A pair is counted in the list of its smallest common pivot
    only.
    """
    ship_package(described.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["cell"], 10_000):
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    yield from _cell_links(table.slice(start, end - start), dtype, min_cosine, min_shared)

    return (_cells(described, min_shared, block_rows).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "first_id long, n_links long, linked_id long"))


def _cell_links(cell: pa.Table, dtype: str, min_cosine: float, min_shared: int) -> Iterator[pa.RecordBatch]:
    ids, copies = cell.column("first_id").to_numpy(), cell.column("copies").to_numpy()
    side, pivot = cell.column("side").to_numpy(), cell.column("pivot")[0].as_py()
    vectors = _unit(cell.column("vector").to_pylist(), dtype)
    near = np.array(cell.column("near").to_pylist())
    sets = np.zeros((len(ids), int(near.max()) // 64 + 1), np.uint64)
    for column in near.T:
        sets[np.arange(len(ids)), column // 64] |= np.uint64(1) << (column % 64).astype(np.uint64)
    below = np.array([min(max(pivot - 64 * w, 0), 64) for w in range(sets.shape[1])])
    smaller = np.array([(1 << int(b)) - 1 for b in below], np.uint64)
    needed = min(min_shared, near.shape[1])
    n_links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        shared, earlier = 0, False
        for w in range(sets.shape[1]):
            common = sets[rows, w][:, None] & sets[:, w][None, :]
            shared = shared + np.bitwise_count(common)
            earlier = earlier | ((common & smaller[w]) != 0)
        linked = (shared >= needed) & ~earlier
        linked &= ids[rows][:, None] != ids[None, :]
        if side.any():  # two blocks: pairs within one are left to that block's own cell
            linked &= side[rows][:, None] != side[None, :]
        if linked.any():
            linked &= vectors[rows] @ vectors.T >= min_cosine
            n_links[rows] = linked @ copies
            left, right = np.nonzero(linked)
            labels = merge_labels(labels, left + start, right)
    hit = np.flatnonzero(n_links)
    if len(hit):
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(n_links[hit]), pa.array(ids[labels[hit]])],
                                         names=["first_id", "n_links", "linked_id"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS) -> DataFrame:
    """Links and groups among vectors of the same label with a cosine of at least ``min_cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Returns one
    row per input row: ``vec_id``, ``n_links`` (other rows linked directly)
    and ``component_id`` (smallest ``vec_id`` reachable). Rows with a null
    label, a null or zero vector, or a null or non-finite component link with
    nothing, nor do vectors of different length. Equal vectors are merged
    before the search and count with their number.

    The index finds nearly all links at 0.98; a lower limit needs more
    ``NEAREST`` pivots. For billions of vectors, raise ``pivots``: lists
    shorten in proportion.
    """
    valid = (vectors.where(F.col("label").isNotNull() & usable(F.col("embedding")))
             .where(F.exists("embedding", lambda x: x != 0))
             .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"),
                     F.xxhash64("label", F.size("embedding")).alias("kind")))
    distinct = valid.groupBy("kind", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    reference = select_pivots(distinct, pivots)
    dtype = "<f8" if dict(valid.dtypes)["vector"] == "array<double>" else "<f4"
    described = SavedTable(pivot_permutations(distinct, reference), "pivot-permutations").df
    links = SavedTable(vector_links(described, dtype, min_cosine), "vector-links").df
    counts = links.groupBy("first_id").agg(F.sum("n_links").alias("found"))
    classes = connected_components(links, "first_id", "linked_id").withColumnRenamed("id", "first_id")
    copied = distinct.where("copies > 1").withColumnRenamed("first_id", "original")
    members = (valid.join(copied, ["kind", "vector"], "left")
               .select("vec_id", F.coalesce("original", "vec_id").alias("first_id"),
                       F.coalesce("copies", F.lit(1)).alias("copies")))
    linked = (members.join(counts, "first_id", "left").join(classes, "first_id", "left")
              .select("vec_id", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "first_id").alias("component_id")))
    others = vectors.where(~F.coalesce(F.col("label").isNotNull() & usable(F.col("embedding"))
                                       & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return linked.unionByName(others.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").cast("long").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one its group keeps."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
