"""Implicit ALS: exact half steps against numpy, sweeps, trained-model invariants, rank selection."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal, localcontext

import numpy as np
import pytest

from offerkit.config import OfferConfig
from offerkit.operators import als
from offerkit.operators.als import (
    EmptyRatings,
    alternating_sweeps,
    implicit_objective,
    model_factors,
    solve_half_step,
    train_als,
)
from offerkit.operators.ranking import top_k_by_user
from offerkit.operators.selection import evaluate_ranks, fit_best_model, select_rank
from offerkit.operators.split import split_ratings


def planted_ratings(spark):
    """Two disjoint clusters: customer u buys seven of its cluster's ten items once each."""
    rows = []
    for u in range(40):
        for j in range(7):
            rows.append((u, (u // 20) * 10 + (u + j) % 10, 1.0 / 7))
    return spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE"), rows


def normal_equation_solution(rows, fixed, solve_for, rank, reg=0.01, alpha=1.0):
    ids = sorted({r[0] if solve_for == "user" else r[1] for r in rows})
    gram = sum(np.outer(v, v) for v in fixed.values())
    out = {}
    for key in ids:
        mine = [(r[1] if solve_for == "user" else r[0], r[2]) for r in rows if (r[0] if solve_for == "user" else r[1]) == key]
        a = gram + reg * len(mine) * np.eye(rank)
        b = np.zeros(rank)
        for other, rating in mine:
            y = fixed[other]
            a = a + alpha * rating * np.outer(y, y)
            b = b + (1 + alpha * rating) * y
        out[key] = np.linalg.solve(a, b)
    return out


def precise_sweeps(rows, items, rank, sweeps, reg=0.01):
    """Alternating sweeps in 60-digit arithmetic: (user vectors, item vectors)."""
    rated = [(u, i, Decimal(r)) for u, i, r in rows]
    by_user, by_item = defaultdict(list), defaultdict(list)
    for u, i, r in rated:
        by_user[u].append((i, r))
        by_item[i].append((u, r))

    def half(mine_of, fixed):
        span = range(rank)
        gram = [[sum(v[a] * v[b] for v in fixed.values()) for b in span] for a in span]
        out = {}
        for key, mine in mine_of.items():
            m = [
                [gram[a][b] + sum(r * fixed[o][a] * fixed[o][b] for o, r in mine) for b in span]
                + [sum((1 + r) * fixed[o][a] for o, r in mine)]
                for a in span
            ]
            for a in span:
                m[a][a] += Decimal(reg) * len(mine)
            for a in span:
                m[a] = [x / m[a][a] for x in m[a]]
                for b in span:
                    if b != a:
                        m[b] = [x - m[b][a] * y for x, y in zip(m[b], m[a])]
            out[key] = [row[-1] for row in m]
        return out

    with localcontext(prec=60):
        items = {i: [Decimal(x) for x in v] for i, v in items.items()}
        for _ in range(sweeps):
            users = half(by_user, items)
            items = half(by_item, users)
    return tuple({k: [float(x) for x in v] for k, v in side.items()} for side in (users, items))


def test_sweeps_from_a_start_that_spans_too_little_match_precise_arithmetic(spark):
    ratings, rows = planted_ratings(spark)
    # The third and fourth component follow from the first two.
    start = {i: [a / 16, b / 16, (a + b) / 16, (a - b) / 16] for i in range(20) for a, b in [(i % 7 - 3, i % 5 + 1)]}
    items = spark.createDataFrame(list(start.items()), "id INT, features ARRAY<DOUBLE>")
    got = alternating_sweeps(ratings, items, 4, sweeps=10)
    for found, want in zip(got, precise_sweeps(rows, start, 4, 10)):
        found = {r.id: r.features for r in found.collect()}
        assert found.keys() == want.keys()
        for key in want:
            np.testing.assert_allclose(found[key], want[key], rtol=1e-9, atol=1e-9)


def test_half_step_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(u), int(i), float(rng.integers(1, 5)) / 4) for u in range(30) for i in range(12) if rng.random() < 0.4]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    items = {i: rng.normal(size=4) / 2 for i in sorted({r[1] for r in rows})}
    item_df = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id INT, features ARRAY<DOUBLE>")
    got = {r.id: np.array(r.features) for r in solve_half_step(ratings, item_df, "user", 4).collect()}
    want = normal_equation_solution(rows, items, "user", 4)
    assert got.keys() == want.keys()
    for key in want:
        np.testing.assert_allclose(got[key], want[key], rtol=1e-9, atol=1e-12)
    users = {u: rng.normal(size=4) / 2 for u in sorted({r[0] for r in rows})}
    user_df = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "id INT, features ARRAY<DOUBLE>")
    got = {r.id: np.array(r.features) for r in solve_half_step(ratings, user_df, "item", 4).collect()}
    want = normal_equation_solution(rows, users, "item", 4)
    for key in want:
        np.testing.assert_allclose(got[key], want[key], rtol=1e-9, atol=1e-12)


def test_sweeps_never_raise_the_objective(spark):
    ratings, rows = planted_ratings(spark)
    start = spark.createDataFrame(
        [(i, [((i * (j + 5) + 2 * j) % 19 - 9) / 16 for j in range(3)]) for i in sorted({r[1] for r in rows})],
        "id INT, features ARRAY<DOUBLE>",
    )
    users, items, history = alternating_sweeps(ratings, start, 3, sweeps=4)
    assert len(history) == 4
    for before, after in zip(history, history[1:]):
        assert after <= before + 1e-9
    assert users.count() == 40 and items.count() == 20
    again = implicit_objective(ratings, users, items, 3)
    assert again == pytest.approx(history[-1], rel=1e-9)


def test_trained_factors_solve_their_normal_equations(spark):
    ratings, rows = planted_ratings(spark)
    config = OfferConfig(num_user_blocks=2, num_item_blocks=2)
    users, items = model_factors(train_als(ratings, 2, config))
    user_vec = {r.id: np.array(r.features, dtype=float) for r in users.collect()}
    item_vec = {r.id: np.array(r.features, dtype=float) for r in items.collect()}
    assert len(user_vec) == 40 and len(item_vec) == 20
    want = normal_equation_solution(rows, item_vec, "user", 2)
    for key, x in want.items():
        assert np.linalg.norm(user_vec[key] - x) <= 1e-4 * max(1.0, np.linalg.norm(x))


def test_planted_clusters_rank_their_own_items_first(spark):
    ratings, _ = planted_ratings(spark)
    config = OfferConfig(num_user_blocks=4, num_item_blocks=4)
    users, items = model_factors(train_als(ratings, 2, config))
    top = top_k_by_user(users, items, None, None, k=10).collect()
    for r in top:
        cluster = r.user_id // 20
        if r.position <= 3:
            # Unbought in-cluster items still beat every item of the other cluster.
            assert r.item_id // 10 == cluster


def test_training_refuses_empty_ratings(spark):
    empty = spark.createDataFrame([], "user_id INT, item_id INT, rating DOUBLE")
    with pytest.raises(EmptyRatings):
        train_als(empty, 2)


def test_select_rank_rules(spark):
    def chosen(rows):
        df = spark.createDataFrame(rows, "trial INT, rank INT, n BIGINT, mse DOUBLE")
        return [r.trial for r in select_rank(df).where("chosen").collect()]

    assert chosen([(1, 8, 5, 0.2), (2, 10, 5, 0.1), (3, 12, 5, 0.3)]) == [2]
    assert chosen([(1, 8, 5, 0.1), (2, 10, 5, 0.1), (3, 12, 5, 0.3)]) == [1]
    assert chosen([(1, 8, 0, None), (2, 10, 0, None), (3, 12, 0, None)]) == [1]
    assert chosen([(1, 8, 0, None), (2, 10, 5, 0.4), (3, 12, 5, 0.4)]) == [2]


def test_nothing_scorable_falls_back_to_the_first_rank(spark):
    ratings, _ = planted_ratings(spark)
    # Every hold-out row belongs to a user seen only in hold-out.
    split = ratings.selectExpr("*", "user_id = 39 AS is_validation")
    trials = select_rank(evaluate_ranks(split, OfferConfig(ranks=(2, 3), num_user_blocks=2, num_item_blocks=2)))
    rows = trials.orderBy("trial").collect()
    assert [(r.n, r.mse) for r in rows] == [(0, None), (0, None)]
    assert [r.chosen for r in rows] == [True, False]


def test_fit_best_model_reports_every_trial_and_covers_all_ids(spark):
    ratings, _ = planted_ratings(spark)
    config = OfferConfig(ranks=(2, 3, 4), num_user_blocks=2, num_item_blocks=2, split_weights=(7.0, 3.0))
    fitted = fit_best_model(ratings, config)
    trials = fitted.trials.orderBy("trial").collect()
    assert [r.rank for r in trials] == [2, 3, 4]
    assert sum(r.chosen for r in trials) == 1
    split = split_ratings(ratings, config.split_weights, config.seed, config.split_method)
    train = split.where("NOT is_validation")
    hold = split.where("is_validation")
    scorable = hold.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi"
    )
    assert {r.n for r in trials} == {scorable.count()}
    assert fitted.user_factors.count() == 40 and fitted.item_factors.count() == 20
    chosen = [r for r in trials if r.chosen][0]
    assert fitted.rank == chosen.rank


def test_a_single_rating_that_is_held_out_still_gives_a_model(spark):
    # Made up so that nothing is left to train the trials on.
    ratings = spark.createDataFrame([(1, 1, 1.0)], "user_id INT, item_id INT, rating DOUBLE")
    config = OfferConfig(ranks=(2, 3), num_user_blocks=1, num_item_blocks=1, split_weights=(1e-12, 1.0))
    fitted = fit_best_model(ratings, config)
    trials = [tuple(r) for r in fitted.trials.orderBy("trial").collect()]
    assert trials == [(1, 2, 0, None, True), (2, 3, 0, None, False)]
    assert fitted.user_factors.count() == 1


def test_factors_of_a_short_catalog_depend_on_neither_blocks_nor_partitions(spark):
    ratings, _ = planted_ratings(spark)
    found = []
    for blocks in (1, 3):
        config = OfferConfig(num_user_blocks=blocks, num_item_blocks=blocks)
        sides = model_factors(train_als(ratings.repartition(blocks), 2, config))
        found.append([{r.id: r.features for r in side.collect()} for side in sides])
    for one, other in zip(*found):
        assert one.keys() == other.keys()
        for key in one:
            np.testing.assert_allclose(one[key], other[key], rtol=1e-4, atol=1e-5)


def test_sweeps_of_short_and_long_catalogs_agree(spark, monkeypatch):
    ratings, _ = planted_ratings(spark)
    vectors = np.random.default_rng(5).normal(size=(20, 2))
    start = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id INT, features ARRAY<DOUBLE>")
    found = []
    for most in (20, 19):
        monkeypatch.setattr(als, "SHORT_CATALOG", most)
        users, items, history = alternating_sweeps(ratings, start, 2, sweeps=2)
        found.append(([{r.id: r.features for r in side.collect()} for side in (users, items)], history))
    (short, objectives), (long, expected) = found
    np.testing.assert_allclose(objectives, expected, rtol=1e-9)
    for one, other in zip(short, long):
        assert one.keys() == other.keys()
        for key in one:
            np.testing.assert_allclose(one[key], other[key], rtol=1e-9, atol=1e-9)


def test_users_are_solved_where_their_ratings_are(spark):
    rows = [(1, 1, 0.5), (1, 2, 1.0), (2, 3, 1.0), (None, 2, 1.0)]  # item 3 has no vector
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    items = {1: np.array([1.0, 0.5]), 2: np.array([-0.5, 2.0])}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id INT, features ARRAY<DOUBLE>")
    solved = solve_half_step(ratings, frame, "user", 2)
    assert "Join" not in solved._jdf.queryExecution().optimizedPlan().toString()
    found = {r.id: r.features for r in solved.collect()}
    assert found.keys() == {1, None}
    want = normal_equation_solution(rows[:2], items, "user", 2)
    np.testing.assert_allclose(found[1], want[1], rtol=1e-9)
