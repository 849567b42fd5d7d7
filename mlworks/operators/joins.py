"""Joins: lookups, truth against prediction, relevance lists, cluster details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """Attach dimension columns to facts; Spark broadcasts the dimension if its bytes allow it."""
    return facts.join(dim, key, how)


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair truth with prediction by a composite key (never by position)."""
    return actual.join(predicted, list(keys), "inner")


def join_relevant(recs: DataFrame, interactions: DataFrame, user: str, item: str) -> DataFrame:
    """Ranked lists next to the set of items each user really chose."""
    chosen = interactions.groupBy(user).agg(F.collect_set(item).alias("actual"))
    return recs.join(chosen, user, "left")


def join_clusters(assigned: DataFrame, entities: DataFrame, key: str,
                  cluster: int | None = None, cluster_col: str = "cluster") -> DataFrame:
    """Entity details for cluster assignments, joined on the clustered entity's own key."""
    rows = assigned if cluster is None else assigned.where(F.col(cluster_col) == cluster)
    return rows.join(entities, key, "inner")
