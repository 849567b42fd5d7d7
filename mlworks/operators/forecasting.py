"""Backtests: every period is predicted by a model of the periods before it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlworks.session import ship_package


def earlier_totals(df: DataFrame, period: str, value, by: Sequence[str] = ()) -> DataFrame:
    """Per period (and ``by``): ``total``, ``rows`` and ``highest`` of ``value`` over all earlier periods.

    The first period has NULLs and 0 rows. Only one row a period and group is ever ordered.
    """
    sums = df.groupBy(*by, period).agg(F.sum(value).alias("s"), F.count(value).alias("n"), F.max(value).alias("m"))
    before = Window.partitionBy(*by).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*by, period, F.sum("s").over(before).alias("total"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows"), F.max("m").over(before).alias("highest"))


def _period_products(rows: DataFrame) -> DataFrame:
    """``(period, place, value)``: the cells of X'X of each period's rows ``x``, summed in every task first."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                periods = batch.column("period").to_numpy()
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                for period in np.unique(periods):
                    part = x[periods == period]
                    sums[period] = sums.get(period, 0.0) + part.T @ part
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))],
                names=["period", "cells"])

    return (rows.mapInArrow(run, "period long, cells array<double>")
            .select("period", F.posexplode("cells").alias("place", "value"))
            .groupBy("period", "place").agg(F.sum("value").alias("value")))


def fit_each_period(df: DataFrame, period: str, features: str, label: str, penalty: float = 1.0) -> DataFrame:
    """``(period, weights)``: ridge regression on all rows of all earlier periods, for each period but the first.

    One pass sums the products of features and label by period. Running sums
    of these give every model at once, so the rows aren't read again for each
    period. What reaches the driver is one matrix a period, as wide as the
    features. The first feature is the constant, which isn't penalised.
    """
    spark = df.sparkSession
    rows = df.select(F.col(period).cast("long").alias("period"),
                     F.concat(F.col(features), F.array(F.col(label).cast("double"))).alias("x"))
    cells = _period_products(rows).groupBy("period").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda c: c["value"]).alias("cells"))
    models, known = [], None
    for row in cells.orderBy("period").toLocalIterator():
        products = np.array(row["cells"])
        products = products.reshape(round(len(products) ** 0.5), -1)
        if known is not None:
            shrink = penalty * np.eye(len(known) - 1)
            shrink[0, 0] = 0.0
            weights = np.linalg.lstsq(known[:-1, :-1] + shrink, known[:-1, -1], rcond=None)[0]
            models.append((row["period"], weights.tolist()))
        known = products if known is None else known + products
    return spark.createDataFrame(models, "period long, weights array<double>").withColumnRenamed("period", period)
