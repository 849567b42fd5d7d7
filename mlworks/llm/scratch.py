"""Intermediate tables in the shared folder, so that long jobs survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.session import shared_path


class SavedTable:
    """A frame written once to the shared folder and read back from there.

    It cuts lineage: a lost executor costs a re-read, not a recomputation.
    ``drop`` removes the folder this object made, once nothing reads it.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = shared_path(self._spark, "llm", name, fresh=True)
        df.write.option("compression", "zstd").parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


OWN_ID = "__own_doc_id"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` that no two rows share, written once so that it stays the same.

    :func:`with_own_ids` puts back the original ids, which may be null or repeated.
    """
    numbered = docs.withColumn(OWN_ID, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())
    return SavedTable(numbered, "numbered-documents").df


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Undo :func:`with_row_ids` on what is left of its rows."""
    return docs.withColumn("doc_id", F.col(OWN_ID)).drop(OWN_ID)
