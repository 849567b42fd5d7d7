import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mlworks.operators import recommend
from mlworks.plans import films, recommendations


def _clean(spark, root):
    return films.clean_rating_table(spark, root)


def test_unseen_films_are_new_to_every_viewer(spark, tables):
    rows = recommendations.viewer_unseen_film_recommendations(spark, tables).collect()
    seen = {}
    for r in _clean(spark, tables).collect():
        seen.setdefault(r.user_id, set()).add(r.film_id)
    rated = set().union(*seen.values())
    shown = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        shown.setdefault(r.user_id, []).append(r)
    registered = {r.user_id for r in films.viewers(spark, tables).collect()} - {None}
    assert set(shown) == {u for u in registered if rated - seen.get(u, set())}
    general = set()
    for user, found in shown.items():
        ids, known = [r.film_id for r in found], seen.get(user, set())
        assert [r["rank"] for r in found] == list(range(1, min(10, len(rated - known)) + 1))
        assert len(set(ids)) == len(ids) and not known & set(ids)
        if known:
            assert all(a.score >= b.score for a, b in zip(found, found[1:]))
        else:
            assert all(r.score is None for r in found)
            general.add(tuple(ids))
    assert len(general) <= 1


def test_tuning_marks_the_smallest_error(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = recommendations.film_factorisation_tuning(spark, root).collect()
    assert len(rows) == 4 and len({(r.test_rows, r.baseline_rmse) for r in rows}) == 1
    assert [r.test_rmse for r in rows if r.chosen] == [min(r.test_rmse for r in rows)]
    pairs = [(r.user_id, r.film_id, r.rating) for r in _clean(spark, root).collect()]
    train = [p for p in pairs if (p[0] + p[1]) % 5]
    means = {}
    for _, film, rating in train:
        means.setdefault(film, []).append(rating)
    users = {p[0] for p in train}
    test = [p for p in pairs if (p[0] + p[1]) % 5 == 0 and p[0] in users and p[1] in means]
    assert rows[0].test_rows == len(test)
    assert np.isclose(rows[0].baseline_rmse, np.sqrt(np.mean([(np.mean(means[f]) - r) ** 2 for _, f, r in test])))


def test_segments_show_their_most_central_users(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = recommendations.user_cluster_favourites(spark, root).collect()
    best = {(r.user_id, r["rank"]): r.film_id for r in films.user_top_rated_films(spark, root).collect()}
    assert all(best[r.user_id, r.film_rank] == r.film_id and r.film_rank <= 3 for r in rows)
    assert len(rows) == sum((u, n) in best for u in {r.user_id for r in rows} for n in (1, 2, 3))
    for cluster in {r.cluster for r in rows}:
        central = sorted({(r.user_rank, r.distance) for r in rows if r.cluster == cluster})
        assert [rank for rank, _ in central] == list(range(1, len(central) + 1)) and len(central) <= 5
        assert all(a[1] <= b[1] for a, b in zip(central, central[1:]))


def test_top_scores_are_exact_across_cells(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ROWS_PER_CELL", 40)
    monkeypatch.setattr(recommend, "SCORES_AT_ONCE", 200)
    rng = np.random.default_rng(5)
    users, items = rng.integers(-2, 3, (90, 3)).astype(float), rng.integers(-2, 3, (130, 3)).astype(float)
    seen = {(u, int(i)) for u in range(0, 90, 2) for i in rng.integers(0, 135, 20)} | {(7, i) for i in range(127)}
    left = spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], "user_id long, features array<double>")
    right = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "film_id long, features array<double>")
    known = spark.createDataFrame(sorted(seen), "user_id long, film_id long")
    for pairs, left_out in ((None, set()), (known, seen)):
        want = set()
        for u in range(90):
            order = sorted((-float(users[u] @ items[i]), i) for i in range(130) if (u, i) not in left_out)
            want |= {(u, rank, i, -score) for rank, (score, i) in enumerate(order[:5], 1)}
        found = recommend.top_scores(left, right, "user_id", "film_id", 5, pairs).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_factorisation_computes_its_ratings_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    ratings = spark.range(600).selectExpr("id % 30 AS user_id", "id % 37 AS film_id", "int(id % 5 + 1) AS rating")
    model = recommend.fit_als(ratings.mapInPandas(counted, ratings.schema), rank=2, max_iter=3)
    assert model.user_factors().count() == 30 and model.item_factors().count() == 37
    assert computed.value == 600


def test_several_factorisations_share_their_ratings(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(recommend, "id_index", lambda *args, index=recommend.id_index: numbered.append(args) or index(*args))
    ratings = spark.range(600).selectExpr("id % 30 AS user_id", "id % 37 AS film_id", "int(id % 5 + 1) AS rating")
    known = recommend.rating_rows(ratings)
    for rank in (1, 2):
        model = recommend.fit_als(known, rank=rank, max_iter=1)
        assert {len(r.features) for r in model.user_factors().collect()} == {rank} and model.item_factors().count() == 37
    assert len(numbered) == 1


def _plain_factors(ratings, start, rank, reg, steps, implicit):
    """Alternating least squares on a small dense table of ratings, 0 where there is none."""
    def solve(known, rows):
        out = []
        for row in rows:
            seen = row != 0
            weight = np.abs(row) if implicit else seen.astype(float)
            target = np.where(seen, 1 + np.abs(row), 0) if implicit else row
            left = known.T @ (known * (weight + implicit)[:, None]) + reg * max(seen.sum(), 1) * np.eye(rank)
            out.append(np.linalg.solve(left, known.T @ target))
        return np.array(out)

    items = start
    for _ in range(steps):
        items = solve(solve(items, ratings), ratings.T)
    return solve(items, ratings) @ items.T


def test_factorisation_matches_plain_least_squares_in_any_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    ratings = np.where(rng.random((60, 25)) < 0.4, rng.integers(1, 6, (60, 25)), 0)
    ratings[:, 0] = 3
    rows = [(u + (1 << 40), i, int(r)) for (u, i), r in np.ndenumerate(ratings) if r]
    table = spark.createDataFrame(rows, "user_id long, film_id long, rating int")
    pairs = spark.range(1 << 40, (1 << 40) + 60).withColumnRenamed("id", "user_id").crossJoin(
        spark.range(25).withColumnRenamed("id", "film_id"))
    start = np.array([r.v for r in spark.range(25).select(F.array(*[
        (F.pmod(F.xxhash64(F.col("id").cast("int"), F.lit(i), F.lit(42)), F.lit(2001)) / 1000 - 1) * (3 / 4) ** 0.5
        for i in range(1, 5)]).alias("v")).collect()])
    monkeypatch.setattr(recommend, "SOLVED_AT_ONCE", 7)
    for implicit in (False, True):
        want = _plain_factors(ratings, start, 4, 0.1, 3, implicit)
        for size, items_sent, kept in ((50, 100, 1 << 20), (1 << 20, 100, 1 << 20), (50, 100, 60), (50, 0, 1 << 20)):
            monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", size)
            monkeypatch.setattr(recommend, "ITEMS_SENT", items_sent)
            monkeypatch.setattr(recommend, "NUMBERS_KEPT", kept)
            model = recommend.fit_als(table, rank=4, max_iter=3, reg=0.1, implicit=implicit)
            found = model.predict(pairs).collect()
            assert len(found) == want.size
            assert np.allclose([r.prediction for r in found], [want[r.user_id - (1 << 40), r.film_id] for r in found], atol=5e-3)


def test_sums_sent_do_not_grow_with_users_times_blocks():
    squares = recommend._LeastSquares(10, 0.1, False, 1.0, False)
    factors = np.random.default_rng(1).normal(size=(5000, 10))
    few, many = (squares.packed(factors[:n], np.ones(n), np.ones(n)) for n in (2, 5000))
    assert len(few) == 24 and len(many) == 66
    assert np.allclose(squares.unpacked(few), squares.sums(factors[:2], np.ones(2), np.ones(2)))


def test_a_task_adds_up_what_it_sends(monkeypatch):
    monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 40)
    squares = recommend._LeastSquares(3, 0.1, False, 1.0, False)
    known = np.random.default_rng(4).normal(size=(20, 3)).astype(np.float32)
    rows = pa.record_batch({"id": pa.array(range(30), pa.int64()), "places": pa.array([list(range(20))] * 30, pa.list_(pa.int32())),
                            "v": pa.array([[3.0] * 20] * 30, pa.list_(pa.float32()))})
    sent = pa.Table.from_batches(recommend._half_step(squares, 20, False, known)(rows.slice(at, 2) for at in range(0, 30, 2)))
    assert sorted(sent["id"].to_pylist()) == list(range(20))
    assert {squares.unpacked(part)[-1] for part in map(np.array, sent["v"].to_pylist())} == {30}


def test_non_negative_factors_solve_their_equations():
    squares = recommend._LeastSquares(3, 0.1, False, 1.0, True)
    factors, target = np.abs(np.random.default_rng(2).normal(size=(20, 3))), np.linspace(-1, 2, 20)
    found = squares.solve(squares.sums(factors, np.ones(20), target)[None])[0]
    slope = (factors.T @ factors + 2 * np.eye(3)) @ found - factors.T @ target
    assert (found >= 0).all() and (slope > -1e-4).all() and np.allclose(slope * found, 0, atol=1e-4)
