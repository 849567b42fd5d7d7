"""Interleave sources at target weights with a Pfair schedule."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlworks.llm.scratch import SavedTable
from mlworks.session import table_path

BLOCK_CHARS = 50_000
BUCKET_ROWS = 2_000
SLOTS_AT_ONCE = 1 << 20


def schedule(sources: Iterable[tuple[str, float, int]]) -> Iterator[tuple[str, int, int]]:
    """``(source, block, slot)`` for every block, by earliest deadline first.

    ``sources`` gives each source's target weight and number of blocks. With
    a share ``w`` of all weights, taken exactly, a source's i-th block is
    released at ``floor(i / w)`` and due by ``ceil((i + 1) / w)``. All
    deadlines can be met, so however long the schedule, no source is ever a
    whole block ahead of or behind its share until it runs out; its slots
    then stay empty. One entry a source is held.
    """
    known = [(source, Fraction(weight), blocks) for source, weight, blocks in sources]
    if any(weight <= 0 for _, weight, _ in known):
        raise ValueError("every source needs a positive weight")
    unit = max((weight.denominator for _, weight, _ in known), default=1)  # of floats: all are powers of two
    shares = [int(weight * unit) for _, weight, _ in known]
    total = sum(shares)
    waiting = [(0, n, 0) for n, (_, _, blocks) in enumerate(known) if blocks]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, n, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[n]), n, block))
        _, n, block = heapq.heappop(ready)
        yield known[n][0], block, slot
        slot += 1
        if block + 1 < known[n][2]:
            heapq.heappush(waiting, ((block + 1) * total // shares[n], n, block + 1))


def tempered_weights(docs: DataFrame, size: Column, exponent: float = 0.7) -> DataFrame:
    """``(source, weight)``: each source's total size to the power ``exponent``, which lifts small sources."""
    return docs.groupBy("source").agg(
        F.pow(F.sum(F.greatest(F.coalesce(size, F.lit(1)), F.lit(1))).cast("double"), F.lit(exponent)).alias("weight"))


def _named(source: Column) -> Column:
    """A source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _slots(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The schedule as a table, written in parts so that the driver never holds all of it."""
    planned = schedule((r["__of"], r["weight"] or 0.0, r["blocks"]) for r in sources.orderBy("__of").collect())
    kinds = pa.schema([("__of", pa.string()), ("__block", pa.int64()), ("__slot", pa.int64())])
    parts = []
    while (rows := list(islice(planned, SLOTS_AT_ONCE))) or not parts:
        columns = zip(*rows) if rows else ((), (), ())
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)
        parts.append(SavedTable(spark.createDataFrame(table), "mix-slots").df)
    return reduce(DataFrame.unionByName, parts)


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column | None = None,
                block_size: int = BLOCK_CHARS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Give every row its ``slot`` in the mixed order and its ``place`` within the slot.

    ``docs`` needs ``doc_id`` and ``source``; other columns stay, except that
    older ``slot`` and ``place`` columns are replaced. ``weights`` holds one
    positive ``weight`` for every ``source``; a null source is one of its own.
    A source's rows are shuffled by a hash of ``doc_id`` and cut into blocks
    of ``block_size`` (in units of ``size``; each row counts 1 by default, and
    never less). A row belongs to the block it starts in. Each block takes its
    slot of :func:`schedule`, so up to any slot each source is less than one
    block from its target. Nothing is dropped or repeated: when a source runs
    out, its slots stay empty and the others go on in their own proportions.

    Rows are numbered in buckets of about ``bucket_rows``, so that a source
    holding a third of the table is spread over many tasks. Blocks are
    scheduled one after the other on the driver, a few microseconds each.
    """
    spark = docs.sparkSession
    buckets = -(-docs.count() // bucket_rows) or 1
    sized = (docs.drop("slot", "place")
             .withColumn("__of", _named(F.col("source")))
             .withColumn("__size", F.greatest(F.coalesce(size if size is not None else F.lit(1), F.lit(1)),
                                              F.lit(1)).cast("long"))
             .withColumn("__order", F.xxhash64("doc_id"))
             .withColumn("__bucket", F.pmod("__order", F.lit(buckets))))
    before = Window.partitionBy("__of").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = SavedTable(sized.groupBy("__of", "__bucket").agg(F.sum("__size").alias("__total"))
                       .withColumn("__base", F.coalesce(F.sum("__total").over(before), F.lit(0))), "mix-buckets").df
    ends = F.col("__base") + F.col("__total") - 1
    sources = (bases.groupBy("__of").agg((F.floor(F.max(ends) / block_size) + 1).alias("blocks"))
               .join(weights.select(_named(F.col("source")).alias("__of"), "weight"), "__of", "left"))
    # The slots of all blocks that begin or go on in a bucket, in order.
    placed = (bases.withColumn("__first", F.floor(F.col("__base") / block_size))
              .withColumn("__block", F.explode(F.sequence("__first", F.floor(ends / block_size))))
              .join(_slots(spark, sources), ["__of", "__block"])
              .groupBy("__of", "__bucket", "__base", "__first").agg(F.sort_array(F.collect_list("__slot")).alias("__slots")))
    within = Window.partitionBy("__of", "__bucket").orderBy("__order", "doc_id")
    start = F.col("__base") + F.sum("__size").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__size")
    block = F.floor(F.col("__start") / block_size)
    return (sized.join(placed, ["__of", "__bucket"])
            .withColumn("__start", start)
            .withColumn("slot", F.element_at("__slots", (block - F.col("__first") + 1).cast("int")))
            .withColumn("place", F.col("__start") - block * block_size)
            .select(*[docs[c] for c in docs.columns if c not in ("slot", "place")], "slot", "place"))


def placed_documents(docs: DataFrame) -> DataFrame:
    """Documents with their ``slot`` and ``place`` in a mix at tempered weights, sizes measured in characters."""
    size = F.length("text")
    return mix_sources(docs, tempered_weights(docs, size), size)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents in mixed order at tempered weights."""
    return placed_documents(docs).orderBy("slot", "place").select(*docs.columns)


def document_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources at tempered weights."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return placed_documents(docs).select("doc_id", "source", "slot", "place")
