"""Sorting, top-k and dense numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlworks.session import written_once


def sort_rows(df: DataFrame, by: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Total order, optionally only the first ``limit`` rows (a top-n, not a full sort)."""
    out = df.orderBy(*by)
    return out.limit(limit) if limit is not None else out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` plus a 1-based ``rank`` column.

    ``order`` must break every tie. Spark plans this as a take-ordered
    operator: each task keeps its own best ``k`` and only those are merged.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Best ``k`` rows of every group under ``order`` with a 1-based rank.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding a third of the table sends at
    most ``k`` rows per task to the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """Dense 0-based numbering of all rows in a total order, without one-task windows.

    The rows are range-partitioned and sorted; each partition numbers its rows
    locally and adds the number of rows in all earlier partitions. Only the
    per-partition counts (one row per partition) are ranked together. The
    sorted rows are written once, so that both see the same partitions.
    """
    ranked = written_once(df.orderBy(*order)
                          .withColumn("__pid", F.spark_partition_id())
                          .withColumn("__local", F.monotonically_increasing_id()), "numbered")
    per_part = ranked.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__local").alias("__first"))
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ranked.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__local") - F.col("__first")).cast("int"))
            .drop("__pid", "__local", "__offset", "__first"))
