"""Matrix factorisation, scoring and top-k recommendation.

Keys stay 64-bit; factors are joined to them by key, never by array position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.functions.arrays import list_column, vector_rows
from mlworks.operators.ranking import number_rows, top_k_per_group
from mlworks.operators.sampling import assign_parts
from mlworks.session import ship_package, written_once

# Ratings that a task solves at a time.
RATINGS_PER_BLOCK = 4_000_000
LEAST_RATINGS_PER_BLOCK = 20_000
BLOCKS = 12  # up to which smaller ones are made
SOLVED_AT_ONCE = 1000
NUMBERS_KEPT = 1 << 24  # of the other side's equations, which a task adds up before it sends them
NON_NEGATIVE_SWEEPS = 100
# Items up to which their factors are sent to every task instead of dealing out the pairs by item.
ITEMS_SENT = 100_000
# Rows of either side that meet in one cell, and the number of user cells up to which smaller ones are made.
ROWS_PER_CELL = 100_000
LEAST_USERS_PER_CELL = 5_000
USER_CELLS = 24
SCORES_AT_ONCE = 1 << 22
USER_SHRINKAGES = (10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0)


def id_index(df: DataFrame, col: str, index: str) -> DataFrame:
    """Dense 0-based int index of the distinct values of ``col``."""
    return number_rows(df.select(col).distinct(), [F.col(col)], index)


def _score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, user: str, item: str, out: str) -> DataFrame:
    """Dot product of both factors of every pair; pairs with an unknown user or item are dropped."""
    dot = F.aggregate(F.zip_with("__p", "__q", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    offered = items.withColumnRenamed("features", "__q")
    if items.count() <= ITEMS_SENT:
        offered = F.broadcast(offered)
    return (pairs.join(users.withColumnRenamed("features", "__p"), user).join(offered, item)
            .withColumn(out, dot).drop("__p", "__q"))


@dataclass
class Factorisation:
    """The learned factors of all users and items, ``features`` by id."""

    users: DataFrame
    items: DataFrame
    user: str
    item: str

    def user_factors(self) -> DataFrame:
        return self.users

    def item_factors(self) -> DataFrame:
        return self.items

    def predict(self, pairs: DataFrame, out: str = "prediction") -> DataFrame:
        """Dot product of user and item factors; pairs with unknown ids are dropped."""
        return _score_pairs(pairs, self.users, self.items, self.user, self.item, out)

    def recommend_all(self, k: int = 10) -> DataFrame:
        """Top ``k`` items of every user (already seen items included), rank 1..k."""
        return top_scores(self.users, self.items, self.user, self.item, k)

    def recommend_for(self, users: DataFrame, k: int = 10) -> DataFrame:
        """Top ``k`` items for a chosen set of users."""
        return top_scores(self.users.join(users.select(self.user), self.user, "left_semi"), self.items, self.user, self.item, k)


@cache
def _triangle(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a symmetric matrix's upper triangle, and where in it each cell of the matrix is found."""
    row, column = np.triu_indices(rank)
    back = np.empty((rank, rank), dtype=int)
    back[row, column] = back[column, row] = np.arange(len(row))
    return row * rank + column, back.ravel()


@dataclass
class _LeastSquares:
    """The regularised least squares that give one side's factors, with the other side's held fixed."""

    rank: int
    reg: float
    implicit: bool
    alpha: float
    nonnegative: bool

    def weights(self, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and weighted target of each rating. Implicit ratings are the confidence that 1 (or 0) is right."""
        if not self.implicit:
            return np.ones(len(ratings)), ratings
        extra = self.alpha * np.abs(ratings)
        return extra, np.where(ratings > 0, 1 + extra, 0.0)

    def sums(self, factors: np.ndarray, weight: np.ndarray, target: np.ndarray) -> np.ndarray:
        """What some ratings add to the equations of one id: upper triangle of the matrix, right side, number of ratings."""
        matrix = factors.T @ (factors * weight[:, None] if self.implicit else factors)
        counted = np.count_nonzero(target) if self.implicit else len(target)
        return np.concatenate([matrix.ravel()[_triangle(self.rank)[0]], target @ factors, [counted]])

    def packed(self, factors: np.ndarray, weight: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The sums, or the rows that they are made of where those are shorter."""
        if len(factors) * (self.rank + 2) < self.rank * (self.rank + 3) // 2 + 1:
            return np.column_stack([factors, weight, target]).ravel()
        return self.sums(factors, weight, target)

    def unpacked(self, part: np.ndarray) -> np.ndarray:
        if len(part) == self.rank * (self.rank + 3) // 2 + 1:
            return part.astype(float)
        rows = part.astype(float).reshape(-1, self.rank + 2)
        return self.sums(rows[:, :-2], rows[:, -2], rows[:, -1])

    def solve(self, sums: np.ndarray, base: np.ndarray | float = 0.0) -> np.ndarray:
        """The factors for many ids at once; ``base`` is added to every matrix."""
        matrix = np.take(sums, _triangle(self.rank)[1], axis=1).reshape(-1, self.rank, self.rank) + base
        right, counted = sums[:, -1 - self.rank:-1], np.maximum(sums[:, -1], 1)
        each = np.arange(self.rank)
        matrix[:, each, each] += self.reg * counted[:, None] + 1e-12
        if not self.nonnegative:
            return np.linalg.solve(matrix, right[:, :, None])[:, :, 0]
        found = np.zeros_like(right)
        for _ in range(NON_NEGATIVE_SWEEPS):
            before = found.copy()
            for j in each:
                rest = right[:, j] - np.einsum("ij,ij->i", matrix[:, j], found)
                found[:, j] = np.maximum(found[:, j] + rest / matrix[:, j, j], 0)
            if np.allclose(found, before, rtol=1e-6, atol=1e-9):
                break
        return found


def _half_step(squares: _LeastSquares, others: int, last: bool, sent: np.ndarray | None):
    """Solve the factors of a task's rows; pass them on if ``last``, else what they add to the other side's equations.

    The rows hold an id's ratings each. The other side's factors are ``sent``, or come first among the rows.
    """
    def equations(factors: np.ndarray, starts: np.ndarray, places: np.ndarray, ratings: np.ndarray, add) -> Iterator[np.ndarray]:
        weight, target = squares.weights(ratings)
        for start, end in zip(starts[:-1], starts[1:]):
            yield add(factors[places[start:end]], weight[start:end], target[start:end])

    def solved(known: np.ndarray, held: list[tuple], kept: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, lengths, places, ratings = (np.concatenate(x) for x in zip(*held))
        starts, found = np.concatenate([[0], np.cumsum(lengths)]), np.empty((len(ids), squares.rank))
        base = known.T @ known if squares.implicit else 0.0
        for at in range(0, len(ids), SOLVED_AT_ONCE):
            part = starts[at:at + SOLVED_AT_ONCE + 1]
            sums = np.array(list(equations(known, part - part[0], places[part[0]:part[-1]], ratings[part[0]:part[-1]], squares.sums)))
            found[at:at + SOLVED_AT_ONCE] = squares.solve(sums, base)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array(ids), list_column(found.astype(np.float32))], ["id", "v"])
            return
        size, order = sum(map(len, kept.values())), np.argsort(places, kind="stable")
        rows, ratings = np.repeat(np.arange(len(ids)), lengths)[order], ratings[order]
        if squares.implicit:  # every id counts for every other one, rated or not
            met, starts = np.arange(others), np.searchsorted(places[order], np.arange(others + 1))
            whole = np.pad((found.T @ found).ravel()[_triangle(squares.rank)[0]], (0, squares.rank + 1))
            sums = (whole + x for x in equations(found, starts, rows, ratings, squares.sums))
        else:
            met, starts = np.unique(places[order], return_index=True)
            sums = equations(found, np.append(starts, len(rows)), rows, ratings, squares.packed)
        for key in met.tolist():
            part, before = next(sums), kept.get(key)
            kept[key] = (part if before is None else squares.unpacked(before) + squares.unpacked(part)).astype(np.float32)
            size += len(kept[key]) - (0 if before is None else len(before))
            if size >= NUMBERS_KEPT:
                yield from added_up(kept)
                size = 0

    def added_up(kept: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Empty ``kept`` into batches."""
        while kept:
            ids, parts = zip(*[kept.popitem() for _ in range(min(len(kept), SOLVED_AT_ONCE))])
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))], ["id", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = np.zeros((others, squares.rank)) if sent is None else sent.astype(float), [], 0
        kept: dict[int, np.ndarray] = {}
        for batch in batches:
            factors = batch.filter(pc.is_null(batch.column("places")))
            if factors.num_rows:
                known[factors.column("id").to_numpy()] = vector_rows(factors.column("v"))
            rated = batch.filter(pc.is_valid(batch.column("places")))
            if rated.num_rows:
                places = rated.column("places")
                held.append((rated.column("id").to_numpy(), pc.list_value_length(places).to_numpy(),
                             places.flatten().to_numpy(), rated.column("v").flatten().to_numpy().astype(float)))
                size += len(held[-1][2])
            if size >= RATINGS_PER_BLOCK:
                yield from solved(known, held, kept)
                held, size = [], 0
        if held:
            yield from solved(known, held, kept)
        yield from added_up(kept)

    return run


def _other_half(squares: _LeastSquares):
    """Add up each id's equations, which come one after the other, and solve them."""
    def solved(ids: list[int], sums: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), list_column(squares.solve(np.array(sums)).astype(np.float32))], ["id", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = [], []
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("v")).to_numpy())
            parts = np.split(batch.column("v").flatten().to_numpy(), ends[:-1])
            for key, part in zip(batch.column("id").to_pylist(), parts):
                if ids and ids[-1] == key:
                    sums[-1] += squares.unpacked(part)
                    continue
                if len(ids) == SOLVED_AT_ONCE:
                    yield solved(ids, sums)
                    ids, sums = [], []
                ids.append(key)
                sums.append(squares.unpacked(part))
        if ids:
            yield solved(ids, sums)

    return run


@dataclass
class RatingRows:
    """Ratings as a factorisation reads them: ``many`` is the side with more ids, ``few`` the one whose ids ``index`` numbers."""

    rows: DataFrame
    index: DataFrame
    many: str
    few: str
    others: int
    blocks: int


def rating_rows(ratings: DataFrame, user: str = "user_id", item: str = "film_id", rating: str = "rating") -> RatingRows:
    """Write ratings once for any number of factorisations, one row for each id of the side that has more of them."""
    usable = written_once(ratings.select(user, item, F.col(rating).cast("float").alias("__r")).dropna(), "factorised_ratings")
    n, users, items = usable.agg(F.count(F.lit(1)), F.approx_count_distinct(user), F.approx_count_distinct(item)).first()
    many, few = (user, item) if users >= items else (item, user)
    index = written_once(id_index(usable, few, "__i"), "factorised_ids")
    blocks = max(-(-n // RATINGS_PER_BLOCK), min(-(-n // LEAST_RATINGS_PER_BLOCK), BLOCKS), 1)
    pairs = F.collect_list(F.struct("__i", "__r"))
    rows = written_once(usable.join(index, few).groupBy(F.col(many).cast("long").alias("id")).agg(pairs.alias("p")).select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id",
        F.col("p.__i").alias("places"), F.col("p.__r").alias("v")), "factorised_rows")
    return RatingRows(rows, index, many, few, index.count(), blocks)


def fit_als(ratings: DataFrame | RatingRows, user: str = "user_id", item: str = "film_id", rating: str = "rating",
            rank: int = 10, max_iter: int = 5, reg: float = 0.01, implicit: bool = False,
            alpha: float = 1.0, nonnegative: bool = False, seed: int = 42) -> Factorisation:
    """Explicit or implicit-feedback factorisation by alternating least squares; the penalty grows with an id's ratings.

    The ratings are written by :func:`rating_rows`, unless they come from there;
    the side with more ids is here called users. Every iteration sends the items' factors to
    all tasks, which read the ratings where they lie. A task solves its users'
    factors and sends on only the sums that the items' equations need. With
    more than ``ITEMS_SENT`` items, factors and ratings are dealt out by
    blocks of users instead. Start values depend on the ids alone.
    """
    known = ratings if isinstance(ratings, RatingRows) else rating_rows(ratings, user, item, rating)
    rows, index, many, others, blocks = known.rows, known.index, known.many, known.others, known.blocks
    ship_package(rows.sparkSession)
    squares = _LeastSquares(rank, reg, implicit, alpha, nonnegative)

    def dealt(factors: DataFrame, last: bool) -> DataFrame:
        if others <= ITEMS_SENT:
            sent, table = np.zeros((others, rank), np.float32), factors.toArrow()
            sent[table["id"].to_numpy()] = vector_rows(table["v"].combine_chunks())
            return rows.select("id", "places", "v").mapInArrow(_half_step(squares, others, last, sent), "id long, v array<float>")
        sent = factors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id",
                              F.lit(None).cast("array<int>").alias("places"), "v")
        return (sent.unionByName(rows).repartitionById(blocks, F.col("block")).sortWithinPartitions(F.col("places").isNotNull())
                .select("id", "places", "v").mapInArrow(_half_step(squares, others, last, None), "id long, v array<float>"))

    start = F.transform(F.sequence(F.lit(1), F.lit(rank)),
                        lambda i: (F.pmod(F.xxhash64("__i", i, F.lit(seed)), F.lit(2001)) / 1000 - 1) * (3 / rank) ** 0.5)
    factors = index.select(F.col("__i").cast("long").alias("id"),
                           (F.transform(start, F.abs) if nonnegative else start).cast("array<float>").alias("v"))
    for _ in range(max_iter):
        factors = written_once(dealt(factors, False).repartition("id").sortWithinPartitions("id")
                               .mapInArrow(_other_half(squares), "id long, v array<float>"), "factors")
    found = written_once(dealt(factors, True), "factors").select(F.col("id").alias(many), F.col("v").alias("features"))
    other = index.join(factors, F.col("__i") == F.col("id")).select(known.few, F.col("v").alias("features"))
    return Factorisation(*((found, other) if many == user else (other, found)), user, item)


@dataclass
class OffsetModel:
    """Factors that include rating offsets: the predicted rating is their dot product."""

    users: DataFrame
    items: DataFrame
    user: str
    item: str
    weight: float
    user_shrink: float

    def predict(self, pairs: DataFrame, out: str = "prediction") -> DataFrame:
        """Predicted ratings; pairs with an unknown user or item are dropped."""
        return _score_pairs(pairs, self.users, self.items, self.user, self.item, out)

    def recommend_all(self, k: int = 10) -> DataFrame:
        """Top ``k`` items of every user, rank 1..k, ties to the smaller item id."""
        return top_scores(self.users, self.items, self.user, self.item, k)

    def recommend_unseen(self, chosen: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
        """Top ``k`` items of each user in ``chosen``, without their pairs in ``seen``."""
        asking = self.users.join(chosen.select(self.user), self.user, "left_semi")
        return top_scores(asking, self.items, self.user, self.item, k, seen)


def top_scores(users: DataFrame, items: DataFrame, user: str, item: str, k: int,
               seen: DataFrame | None = None) -> DataFrame:
    """The ``k`` items with the largest dot product for every user.

    Users and items are dealt into cells of bounded size that together meet
    once each; a cell passes on its best ``k`` per user only. Pairs in
    ``seen`` are left out; each cell gets those of its own items.
    """
    asking = users.count()
    salts = max(-(-asking // ROWS_PER_CELL), min(-(-asking // LEAST_USERS_PER_CELL), USER_CELLS), 1)
    blocks = -(-items.count() // ROWS_PER_CELL) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = users.withColumn("__salt", F.pmod(F.xxhash64(user), F.lit(salts))).withColumn("__block", every(blocks))
    block = F.pmod(F.xxhash64(item), F.lit(blocks))
    right = items.withColumn("__block", block).withColumn("__salt", every(salts))
    if seen is None:
        left = left.withColumn("__seen", F.array().cast("array<long>"))
    else:
        known = seen.groupBy(user, block.alias("__block")).agg(F.collect_set(item).alias("__seen"))
        left = left.join(known, [user, "__block"], "left")

    def best(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        offered = offered.sort_values(item)
        ids = offered[item].to_numpy()
        n, found = min(k, len(ids)), []
        factors = np.array(offered.pop("features").tolist(), dtype=float).T
        step = max(SCORES_AT_ONCE // max(len(ids), 1), 1)
        for start in range(0, len(asking) if n else 0, step):
            part = asking.iloc[start:start + step]
            scores = np.array(part["features"].tolist(), dtype=float) @ factors
            for row, known in enumerate(part["__seen"]):
                if known is not None and len(known):
                    place = np.minimum(np.searchsorted(ids, known), len(ids) - 1)
                    scores[row, place[ids[place] == known]] = -np.inf
            # All items that reach a user's n-th best score, ties included, then the first n of them in order.
            least = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
            row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            score = scores[row, place]
            order = np.lexsort((place, -score, row))
            row, place, score = row[order], place[order], score[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < n
            found.append(pd.DataFrame({user: part[user].to_numpy()[row[first]], item: ids[place[first]], "score": score[first]}))
        return pd.concat(found) if found else pd.DataFrame({user: [], item: [], "score": []})

    scored = (left.groupBy("__salt", "__block").cogroup(right.groupBy("__salt", "__block"))
              .applyInPandas(best, f"{user} long, {item} long, score double"))
    return top_k_per_group(scored, [user], [F.desc("score"), F.asc(item)], k).select(user, "rank", item, "score")


def _item_offsets(ratings: DataFrame, item: str, rating: str, mean: float, shrink: float) -> DataFrame:
    return ratings.groupBy(item).agg((F.sum(F.col(rating) - mean) / (F.count(rating) + shrink)).alias("__b"))


def _user_rests(ratings: DataFrame, items: DataFrame, user: str, item: str, rating: str, mean: float) -> DataFrame:
    """Sum and number of what the item offsets leave unexplained of each user's ratings."""
    return (ratings.join(items, item).groupBy(user)
            .agg(F.sum(F.col(rating) - mean - F.col("__b")).alias("__sum"), F.count(rating).alias("__n")))


def fit_offset_als(ratings: DataFrame, user: str = "user_id", item: str = "film_id", rating: str = "rating",
                   rank: int = 50, max_iter: int = 10, reg: float = 0.01, shrink: float = 10.0,
                   user_shrink: float | None = None, weight: float | None = None) -> OffsetModel:
    """Explicit ALS on what item and user offsets leave unexplained.

    An offset is the mean difference from the overall mean rating, shrunk as
    if ``shrink`` further ratings (``user_shrink`` for users) had none. The
    factors' part of the score is scaled by ``weight``. Unless both
    ``user_shrink`` and ``weight`` are given, a tenth of the pairs is kept
    from the fit, and the values with the least squared error on them are
    taken; the offsets are then taken anew from all pairs. Both factor tables
    are written to the shared folder.
    """
    mean = ratings.agg(F.avg(rating)).first()[0] or 0.0
    known, chosen = ratings, None
    if weight is None or user_shrink is None:
        parts = assign_parts(ratings, [0.9, 0.1], ["fit", "choose"], 271, [user, item])
        known, chosen = (parts.where(F.col("part") == p).drop("part") for p in ("fit", "choose"))
    items = _item_offsets(known, item, rating, mean, shrink)
    users = _user_rests(known, items, user, item, rating, mean)
    if chosen is not None:
        open_part = F.col(rating) - mean - F.col("__b")
        errors = chosen.join(items, item).join(users, user).agg(*[
            F.sum(F.pow(open_part - F.col("__sum") / (F.col("__n") + s), 2)) for s in USER_SHRINKAGES]).first()
        user_shrink = min(zip(errors, USER_SHRINKAGES))[1] if errors[0] is not None else USER_SHRINKAGES[-1]
    offset = (F.col("__sum") / (F.col("__n") + user_shrink)).alias("__c")
    rest = known.join(items, item).join(users.select(user, offset), user).select(
        user, item, (F.col(rating) - mean - F.col("__b") - F.col("__c")).alias("__rest"))
    fitted = fit_als(rest, user, item, "__rest", rank, max_iter, reg)
    if chosen is not None:
        seen = (fitted.predict(chosen, "__x").join(items, item).join(users.select(user, offset), user)
                .withColumn("__rest", F.col(rating) - mean - F.col("__b") - F.col("__c")))
        cross, square = seen.agg(F.sum(F.col("__x") * F.col("__rest")), F.sum(F.col("__x") * F.col("__x"))).first()
        weight = min(max(cross / square, 0.0), 1.0) if square else 0.0
        items = _item_offsets(ratings, item, rating, mean, shrink)
        users = _user_rests(ratings, items, user, item, rating, mean)
    none = F.array_repeat(F.lit(0.0), rank)

    def extended(factors: DataFrame, offsets: DataFrame, key: str, scale: float, *more) -> DataFrame:
        scaled = F.transform(F.coalesce("features", none), lambda x: x.cast("double") * scale)
        return written_once(offsets.join(factors.select(key, F.col("features").cast("array<double>")), key, "left").select(
            key, F.concat(scaled, F.array(*more)).alias("features")), f"{key}_factors")

    one = F.lit(1.0)
    return OffsetModel(extended(fitted.user_factors(), users.select(user, offset), user, weight, F.col("__c") + mean, one),
                       extended(fitted.item_factors(), items, item, 1.0, one, F.col("__b")), user, item, weight, user_shrink)
