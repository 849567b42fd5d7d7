"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlworks.llm.mixing import placed_documents
from mlworks.llm.packing import packed_in_order
from mlworks.llm.passages import drop_repeated_passages
from mlworks.llm.quality import drop_low_quality
from mlworks.llm.scratch import SavedTable
from mlworks.llm.simhash import drop_near_duplicates
from mlworks.llm.tokens import tokenizer_definition
from mlworks.session import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(table_path(folder, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds."""
    return drop_repeated_passages(docs)


def mix_at_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their slot and place in an order that keeps every source at its target weight."""
    return placed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens, which follow the mixed order."""
    return packed_in_order(docs, tokenizer_definition(), ["slot", "place"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_copy),
    ("repeated-passage removal", keep_passages_once),
    ("mixing at target weights", mix_at_target_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each one reads what the one before wrote."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = SavedTable(stage(spark, docs, folder), f"stage-{number}").df
    return docs
