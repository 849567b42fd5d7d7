"""A join that does not send a frequent key to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread: Column, parts: int = PARTS) -> DataFrame:
    """Left-join ``rows`` with the one row of ``facts`` of their ``key``.

    ``facts`` tells in ``copies`` how many rows share its key. Only keys with
    more than a ``parts``-th of all rows are broadcast, so there are at most
    ``2 * parts`` of them at any size. Their rows are dealt over several
    tasks by a hash of ``spread``, and their facts are repeated there.
    """
    total = facts.agg(F.sum("copies")).first()[0] or 0
    share = max(total // parts, 1)
    tasks = F.ceil(F.col("copies") / share)
    heavy = facts.where(F.col("copies") > share).select(key, tasks.alias("__tasks"))
    dealt = (rows.join(F.broadcast(heavy), key, "left")
             .withColumn("__task", F.pmod(F.xxhash64(spread), F.coalesce("__tasks", F.lit(1)))).drop("__tasks"))
    repeated = facts.withColumn("__task", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(tasks, F.lit(1)) - 1)))
    return dealt.join(repeated, [key, "__task"], "left").drop("__task")
