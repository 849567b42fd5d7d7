"""Token ids of a corpus in a compact columnar file format, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlworks.llm.batches import text_bytes
from mlworks.llm.tokens import END_ID, encoder, end_mark, tokenizer_definition
from mlworks.session import shared_path, ship_package, table_path

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
ID_BYTES = 4
LEVEL = 3

CHUNK_SCHEMA = ("shard int, chunk int, start long, n_ids long, doc_ids array<bigint>, "
                "lengths array<bigint>, planes array<binary>")


def pack_ids(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Byte planes of fixed-size blocks of ids, each compressed on its own.

    A block of 32-bit ids is transposed, so that all lowest bytes come first,
    then all second bytes, and so on; the high planes of a small vocabulary
    are constant and shrink to almost nothing. The last block may be shorter.
    """
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    values = np.frombuffer(ids, dtype=np.uint8).reshape(-1, ID_BYTES)
    return [pack(np.ascontiguousarray(plane).tobytes())
            for start in range(0, len(values), block_ids)
            for plane in values[start:start + block_ids].T]


def unpack_ids(planes: list[bytes]) -> bytes:
    """The ids that :func:`pack_ids` stored."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[i:i + ID_BYTES]], axis=1)
              for i in range(0, len(planes), ID_BYTES)]
    return b"".join(block.tobytes() for block in blocks)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID,
                      chunk_ids: int = CHUNK_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids in ``doc_id`` order under ``path``.

    A null text has no ids of its own; every document ends in ``end_id``.
    Each task writes one shard, a range of ``doc_id``, as chunks of whole
    documents with at least ``chunk_ids`` ids. A chunk's row is also its
    entry in the index: its place in the shard, its documents and their
    lengths. Spark commits the files, so that a repeated task leaves no
    double chunk. An empty table gives no chunk.
    """
    ship_package(docs.sparkSession)
    end = end_mark(end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "chunk": chunk, "start": start, "n_ids": size, "doc_ids": doc_ids,
                  "lengths": [len(ids) // ID_BYTES for ids in held], "planes": pack_ids(b"".join(held))}],
                schema=pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()),
                                  ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            encoded = encoder(definition).encode(text_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // ID_BYTES
                if size >= chunk_ids:
                    yield flush()
                    chunk, start, size = chunk + 1, start + size, 0
                    doc_ids, held = [], []
        if held:
            yield flush()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers. Chunks are decoded independently.
    """
    ship_package(spark)
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row per writing task
              .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["planes"])
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[ID_BYTES * a:ID_BYTES * b] for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(parts), row["shard"], dtype=np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(parts, pa.binary())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"])

    return (chunks.select("shard", "start", "doc_ids", "lengths", "planes")
            .mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids binary")
            .withColumn("ids_crc32", F.crc32("ids"))
            .join(shards, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens",
                    "ids_crc32", "ids"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and list each document's place and checksum."""
    path = shared_path(spark, "llm", "token-files", fresh=True)
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path, tokenizer_definition())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
