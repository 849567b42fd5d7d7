"""Projections, filters and cleaning of dirty columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.functions.columns import parse_double


def select_features(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns, or drop ids and columns that leak the target."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching a column predicate or a SQL condition."""
    return df.where(predicate)


def sql_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` stands for the DataFrame passed as ``name``.

    The frames are bound to this one statement only; no session-wide view is
    created, so concurrent jobs cannot see or replace each other's tables.
    """
    return spark.sql(sql, **tables)


def coerce_numeric(df: DataFrame, cols: Sequence[str], missing_count: str | None = None) -> DataFrame:
    """Parse text columns to doubles in one projection; "?" and bad text become NULL.

    With ``missing_count`` a column counting the NULLs among ``cols`` is added.
    """
    parsed = {c: parse_double(c) for c in cols}
    out = df.withColumns(parsed)
    if missing_count:
        nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
        out = out.withColumn(missing_count, nulls.cast("int"))
    return out


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Constant fill of NULLs."""
    return df.na.fill(value, subset=list(cols))


def impute(df: DataFrame, col: str, strategy: str = "median", bad: Column | None = None,
           out: str | None = None, round_to_int: bool = False) -> DataFrame:
    """Replace NULL (and ``bad``) values by the mean or interpolated median of the good ones.

    The statistic is a scalar subquery over the good values; Spark's exact
    percentile keeps one counter per distinct value, not every row.
    """
    c = F.col(col)
    good = c.isNotNull() if bad is None else (c.isNotNull() & ~bad)
    values = df.where(good).select(c.cast("double").alias("v"))
    stat = F.median("v") if strategy == "median" else F.avg("v")
    fill = values.agg(stat.cast("double")).scalar()
    if round_to_int:
        fill = F.round(fill, 0).cast("int")
    return df.withColumn(out or col, F.when(good, c).otherwise(fill))


def clip_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})
