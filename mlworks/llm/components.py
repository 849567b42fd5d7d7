"""Connected components of a link table, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.llm.scratch import SavedTable


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component_id)``.

    Ids that are their own smallest id are left out, as are ids without
    links; null ends and self-links are ignored. In each round every id hooks
    onto its smallest lower neighbour, the resulting trees are flattened by
    pointer jumping, and links are rewritten between tree roots until none is
    left. All tables stay distributed and each round is written to the shared
    folder.
    """
    edges = SavedTable(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("id"), F.least(left, right).alias("low"))
        .distinct(), "links")
    labels: SavedTable | None = None
    while not edges.df.isEmpty():
        roots = _flatten(SavedTable(edges.df.groupBy("id").agg(F.min("low").alias("root")), "roots"))
        if labels is None:
            known = roots.df.select("id", F.col("root").alias("component_id"))
        else:
            known = (_to_root(labels.df, "component_id", roots.df)
                     .unionByName(roots.df.select("id", F.col("root").alias("component_id"))))
        merged = SavedTable(known, "labels")
        ends = _to_root(_to_root(edges.df, "id", roots.df), "low", roots.df)
        rest = SavedTable(
            ends.where("id != low")
            .select(F.greatest("id", "low").alias("id"), F.least("id", "low").alias("low"))
            .distinct(), "links")
        for old in (labels, edges, roots):
            if old is not None:
                old.drop()
        labels, edges = merged, rest
    if labels is None:
        return edges.df.select("id", F.col("low").alias("component_id"))
    edges.drop()
    return labels.df


def _to_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` by their roots; roots themselves stay."""
    found = roots.select(F.col("id").alias("__id"), F.col("root").alias("__root"))
    return (df.join(found, df[column] == found["__id"], "left")
            .withColumn(column, F.coalesce("__root", column)).drop("__id", "__root"))


def _flatten(parents: SavedTable) -> SavedTable:
    """Point every id at the root of its tree, halving the depth in each pass."""
    while True:
        above = parents.df.select(F.col("id").alias("__id"), F.col("root").alias("__root"))
        deep = parents.df.join(above, F.col("root") == F.col("__id"), "left_semi")
        if deep.isEmpty():
            return parents
        jumped = SavedTable(_to_root(parents.df, "root", parents.df), "roots")
        parents.drop()
        parents = jumped
