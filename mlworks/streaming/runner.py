"""Starting and finishing streaming queries with checkpoints in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has consumed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def batch_folder(base: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it makes a replayed batch idempotent."""
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def start(df: DataFrame, checkpoint: str, *, sink=None, fmt: str | None = None, path: str | None = None,
          mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query into a ``foreachBatch`` function or a file sink."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if sink is not None:
        writer = writer.foreachBatch(sink)
        return writer.start()
    return writer.format(fmt or "parquet").option("path", path).start()
