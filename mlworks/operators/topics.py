"""Topic models and how well they predict documents they haven't seen."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.operators.text import sparse_entries
from mlworks.session import ship_package


def fit_topics(df: DataFrame, counts: str, k: int, max_iter: int = 10, seed: int = 42) -> LDAModel:
    """Latent Dirichlet topics of term-count vectors; every iteration reads all documents."""
    return LDA(k=k, maxIter=max_iter, seed=seed, featuresCol=counts, optimizer="online", subsamplingRate=1.0).fit(df)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ``lgamma``: the recurrence up to 6, then the asymptotic series."""
    total = np.zeros_like(x)
    while (small := x < 6).any():
        total -= np.where(small, 1 / x, 0)
        x = np.where(small, x + 1, x)
    return total + np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6)


def topic_likelihood(model: LDAModel, df: DataFrame, counts: str) -> float:
    """A lower bound on the log probability of all words in ``df``, given the model's topics.

    It is the variational bound of each document's topic mixture, summed up.
    Unlike the model's own ``logLikelihood``, it takes the topics as they are
    and doesn't charge for their uncertainty.
    """
    ship_package(df.sparkSession)
    topics = model.topicsMatrix().toArray()
    topics = topics / topics.sum(axis=0)
    prior = model.estimatedDocConcentration().toArray()
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = 0.0
            for indices, values, mixture in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.array(values)
                if not values.any():
                    continue
                weights = np.maximum(np.array(mixture) * (prior.sum() + values.sum()), 1e-12)
                expected = _digamma(weights) - _digamma(weights.sum(keepdims=True))
                words = values @ np.log(topics[indices] @ np.exp(expected))
                before = math.lgamma(prior.sum()) - log_gamma(prior).sum() + (prior - 1) @ expected
                after = math.lgamma(weights.sum()) - log_gamma(weights).sum() + (weights - 1) @ expected
                total += words + before - after
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["bound"])

    _, indices, values = sparse_entries(counts)
    mixtures = model.transform(df).select(indices.alias("indices"), values.alias("values"),
                                          vector_to_array("topicDistribution").alias("mixture"))
    return mixtures.mapInArrow(run, "bound double").agg(F.coalesce(F.sum("bound"), F.lit(0.0))).first()[0]
