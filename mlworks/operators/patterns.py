"""Frequent itemset mining over basket columns."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.3,
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset contained in at least ``ceil(min_support * B)`` of the ``B`` baskets.

    Parallel FP-growth splits the baskets into item-conditional groups, so no
    single task sees the whole basket table. Baskets must hold distinct items;
    duplicates are removed first. Returns ``items`` sorted ascending, ``size``,
    ``freq`` and ``support = freq / B``.
    """
    clean = baskets.select(F.array_distinct(F.col(items)).alias("items")).where(F.col("items").isNotNull())
    total = clean.count()
    if total == 0:
        schema = baskets.select(F.col(items).alias("items")).schema["items"].dataType
        spark = baskets.sparkSession
        return spark.createDataFrame([], f"items {schema.simpleString()}, size int, freq bigint, support double")
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(clean)
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(total)).alias("support"))
