"""Scoring, ranking, top-k and labels with fixed factors; the blockwise scorer against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerkit.operators import preferences as prefs
from offerkit.operators.ranking import (
    as_offer_rows,
    candidate_pairs,
    label_recommendations,
    rank_scores,
    top_k,
    top_k_by_user,
    top_k_scored_pairs,
)
from offerkit.operators.recommend import recommend
from offerkit.operators.scoring import distinct_scores, match_predictions, mean_squared_error, score_pairs
from offerkit.sources.catalog import catalog_from_table
from offerkit.sources.transactions import COMPACT, parse_transaction_lines
from tests.fixtures import CATALOG, COMPACT_LINES, ITEM_FACTORS, USER_FACTORS, factor_table, line_table


@pytest.fixture(scope="module")
def model(spark):
    return factor_table(spark, USER_FACTORS), factor_table(spark, ITEM_FACTORS)


@pytest.fixture(scope="module")
def ratings(spark):
    txns = parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT)
    return prefs.to_ratings(prefs.build_preferences(txns))


@pytest.fixture(scope="module")
def requested(spark):
    return spark.createDataFrame([(1,), (2,), (99,), (2,)], "user_id INT")


@pytest.fixture(scope="module")
def catalog(spark):
    return catalog_from_table(spark.createDataFrame(CATALOG, "item_id BIGINT, label STRING"))


def lists(top):
    out = {}
    for r in top.orderBy("user_id", "position").collect():
        out.setdefault(r.user_id, []).append((r.item_id, r.score))
    return out


def test_top_k_through_pairs(model, ratings, requested):
    users, items = model
    top = top_k_scored_pairs(requested, prefs.candidate_items(ratings), users, items, k=3)
    assert lists(top) == {1: [(1, 1.0), (2, 0.5), (4, 0.5)], 2: [(3, 1.0), (2, 0.5), (4, 0.25)]}


def test_blockwise_top_k_gives_the_same_rows(model, ratings, requested):
    users, items = model
    top = top_k_by_user(users, items, prefs.candidate_items(ratings), requested, k=3)
    assert lists(top) == {1: [(1, 1.0), (2, 0.5), (4, 0.5)], 2: [(3, 1.0), (2, 0.5), (4, 0.25)]}


def test_top_k_without_purchased_items(model, ratings, requested):
    users, items = model
    top = top_k_scored_pairs(
        requested, prefs.candidate_items(ratings), users, items, k=3, bought=prefs.user_item_pairs(ratings)
    )
    assert lists(top) == {1: [(4, 0.5), (3, 0.0)], 2: [(2, 0.5), (4, 0.25), (1, 0.0)]}


def test_labels_join_after_the_cut(model, ratings, requested, catalog):
    users, items = model
    labelled = recommend(users, items, ratings, requested, catalog, exclude_purchased=False).where(
        F.col("position") <= 3
    )
    top3 = label_recommendations(
        top_k_by_user(users, items, prefs.candidate_items(ratings), requested, k=3), catalog
    )
    rows = sorted((r.user_id, r.mcc, r.rating) for r in as_offer_rows(top3).collect())
    assert rows == [(1, "BOOKS", 1.0), (1, "CAFES", 0.5), (2, "CAFES", 0.5)]
    assert labelled.where("label IS NULL").count() == 0


def test_repeated_catalog_id_repeats_the_row(spark, model, ratings, requested):
    users, items = model
    catalog = catalog_from_table(
        spark.createDataFrame(CATALOG + [(1, "BOOK SHOPS")], "item_id BIGINT, label STRING")
    )
    top = top_k_by_user(users, items, prefs.candidate_items(ratings), requested, k=3)
    labels = sorted(r.label for r in label_recommendations(top, catalog).where("user_id = 1 AND item_id = 1").collect())
    assert labels == ["BOOK SHOPS", "BOOKS"]


def test_holdout_error(spark, model):
    users, items = model
    hold = spark.createDataFrame(
        [(1, 2, 0.5), (2, 3, 2.0), (3, 4, 0.5), (99, 1, 1.0)], "user_id INT, item_id INT, rating DOUBLE"
    )
    row = mean_squared_error(match_predictions(hold, users, items)).first()
    assert row.n == 3
    assert row.mse == pytest.approx(1.015625 / 3, abs=1e-12)
    empty = mean_squared_error(match_predictions(hold.where("user_id = 99"), users, items)).first()
    assert empty.n == 0 and empty.mse is None


def test_unknown_pairs_give_no_score(spark, model):
    users, items = model
    pairs = spark.createDataFrame([(1, 1), (1, 9), (99, 1)], "user_id INT, item_id INT")
    assert [(r.user_id, r.item_id, r.score) for r in score_pairs(pairs, users, items).collect()] == [(1, 1, 1.0)]


def test_repeated_candidates_collapse(spark, model):
    users, items = model
    pairs = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "user_id INT, item_id INT")
    assert distinct_scores(score_pairs(pairs, users, items)).count() == 2


def test_candidate_pairs_check_the_item_side(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id INT")
    items = spark.createDataFrame([(i,) for i in range(5)], "item_id INT")
    small = candidate_pairs(users, items)
    large = candidate_pairs(users, items, max_items=4)
    assert sorted(small.collect()) == sorted(large.collect())
    assert len(small.collect()) == 10


def test_scoring_above_the_broadcast_bound_gives_the_same_rows(model, ratings, requested):
    users, items = model
    cands = prefs.candidate_items(ratings)
    small = lists(top_k_by_user(users, items, cands, requested, k=3))
    large = lists(top_k_by_user(users, items, cands, requested, k=3, max_items=2))
    assert small == large


def test_blockwise_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    n_users, n_items, rank, k = 300, 57, 4, 10
    # Coarse values make many exact ties, so the item-id tie-break is exercised.
    uf = rng.integers(-2, 3, size=(n_users, rank)).astype(float) / 4
    itf = rng.integers(-2, 3, size=(n_items, rank)).astype(float) / 4
    item_ids = rng.permutation(np.arange(1000, 1000 + n_items))
    users = spark.createDataFrame([(int(u), uf[u].tolist()) for u in range(n_users)], "id INT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame(
        [(int(item_ids[i]), itf[i].tolist()) for i in range(n_items)], "id INT, features ARRAY<DOUBLE>"
    )
    got = lists(top_k_by_user(users.repartition(5), items, None, None, k=k))
    via_window = lists(
        top_k(score_pairs(candidate_pairs(users.select(F.col("id").alias("user_id")), items.select(F.col("id").alias("item_id"))), users, items), k)
    )
    scores = uf @ itf.T
    for u in range(n_users):
        order = sorted(range(n_items), key=lambda i: (-scores[u, i], item_ids[i]))[:k]
        expected = [(int(item_ids[i]), float(scores[u, i])) for i in order]
        assert got[u] == expected
        assert via_window[u] == expected


def test_rank_scores_number_every_candidate(model, ratings, requested):
    users, items = model
    ranked = rank_scores(
        score_pairs(candidate_pairs(requested, prefs.candidate_items(ratings)), users, items)
    ).collect()
    positions = {}
    for r in ranked:
        positions.setdefault(r.user_id, []).append(r.position)
    assert {u: sorted(p) for u, p in positions.items()} == {1: [1, 2, 3, 4], 2: [1, 2, 3, 4]}


def test_many_items_take_the_preselection_path(spark):
    rng = np.random.default_rng(11)
    n_users, n_items, rank, k = 40, 3000, 3, 10
    uf = rng.integers(-2, 3, size=(n_users, rank)).astype(float) / 2
    itf = rng.integers(-2, 3, size=(n_items, rank)).astype(float) / 2
    users = spark.createDataFrame([(u, uf[u].tolist()) for u in range(n_users)], "id INT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame([(i, itf[i].tolist()) for i in range(n_items)], "id INT, features ARRAY<DOUBLE>")
    got = lists(top_k_by_user(users, items, None, None, k=k))
    scores = uf @ itf.T
    for u in range(n_users):
        order = sorted(range(n_items), key=lambda i: (-scores[u, i], i))[:k]
        assert got[u] == [(i, float(scores[u, i])) for i in order]


def test_blockwise_exclusion_equals_the_pair_path(spark, model, ratings, requested):
    users, items = model
    cands = prefs.candidate_items(ratings)
    bought = prefs.user_item_pairs(ratings)
    via_pairs = lists(top_k_scored_pairs(requested, cands, users, items, k=3, bought=bought))
    blockwise = lists(top_k_by_user(users, items, cands, requested, k=3, bought=bought))
    above_bound = lists(top_k_by_user(users, items, cands, requested, k=3, max_items=2, bought=bought))
    assert blockwise == via_pairs == above_bound == {1: [(4, 0.5), (3, 0.0)], 2: [(2, 0.5), (4, 0.25), (1, 0.0)]}


def test_exclusion_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n_users, n_items, k = 60, 25, 10
    uf = rng.integers(-2, 3, size=(n_users, 3)).astype(float) / 2
    itf = rng.integers(-2, 3, size=(n_items, 3)).astype(float) / 2
    owned = {(u, i) for u in range(n_users) for i in range(n_items) if rng.random() < (0.9 if u % 7 == 0 else 0.3)}
    users = spark.createDataFrame([(u, uf[u].tolist()) for u in range(n_users)], "id INT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame([(i, itf[i].tolist()) for i in range(n_items)], "id INT, features ARRAY<DOUBLE>")
    bought = spark.createDataFrame(sorted(owned), "user_id INT, item_id INT")
    got = lists(top_k_by_user(users, items, None, None, k=k, bought=bought))
    scores = uf @ itf.T
    for u in range(n_users):
        free = [i for i in range(n_items) if (u, i) not in owned]
        order = sorted(free, key=lambda i: (-scores[u, i], i))[:k]
        assert got.get(u, []) == [(i, float(scores[u, i])) for i in order]


def test_hit_rate_counts_hits_in_the_lists(spark):
    from offerkit.operators.scoring import hit_rate_at_k

    top = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 11), (2, 1, 12), (3, 1, 13)], "user_id INT, position INT, item_id INT"
    )
    # User 1 held out 11 and 99; user 2 held out 12 twice; user 4 has no list.
    hold = spark.createDataFrame([(1, 11), (1, 99), (2, 12), (2, 12), (4, 10)], "user_id INT, item_id INT")
    row = hit_rate_at_k(top, hold, k=2).first()
    assert (row.users, row.holdout_pairs, row.hits) == (2, 3, 2)
    assert row.precision_at_k == pytest.approx(2 / 4) and row.recall_at_k == pytest.approx(2 / 3)
    empty = hit_rate_at_k(top, hold.where("user_id = 4"), k=2).first()
    assert (empty.users, empty.hits, empty.precision_at_k, empty.recall_at_k) == (0, 0, None, None)


def test_chunked_scoring_matches_brute_force(spark):
    from offerkit.operators.ranking import prepare_candidates, top_k_for

    rng = np.random.default_rng(23)
    n_users, n_items, k = 120, 57, 10
    uf = rng.integers(-2, 3, size=(n_users, 3)).astype(float) / 2
    itf = rng.integers(-2, 3, size=(n_items, 3)).astype(float) / 2
    item_ids = rng.permutation(np.arange(500, 500 + n_items))
    owned = {(u, int(item_ids[i])) for u in range(n_users) for i in range(n_items) if rng.random() < 0.2}
    users = spark.createDataFrame([(u, uf[u].tolist()) for u in range(n_users)], "id INT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame(
        [(int(item_ids[i]), itf[i].tolist()) for i in range(n_items)], "id INT, features ARRAY<DOUBLE>"
    )
    bought = spark.createDataFrame(sorted(owned), "user_id INT, item_id INT")
    # Ten candidates per chunk and about 37 users per group: six chunks, four groups.
    prepared = prepare_candidates(items, None, max_items=10)
    assert prepared.shared is None
    plain = lists(top_k_for(users, prepared, k, users_per_group=37))
    excluded = lists(top_k_for(users, prepared, k, bought=bought, users_per_group=37))
    scores = uf @ itf.T
    for u in range(n_users):
        order = sorted(range(n_items), key=lambda i: (-scores[u, i], item_ids[i]))
        assert plain[u] == [(int(item_ids[i]), float(scores[u, i])) for i in order[:k]]
        free = [i for i in order if (u, int(item_ids[i])) not in owned][:k]
        assert excluded.get(u, []) == [(int(item_ids[i]), float(scores[u, i])) for i in free]
