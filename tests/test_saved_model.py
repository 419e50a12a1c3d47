"""Work with a fitted model between two fits, against plain Python and numpy on purchases made up here."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pytest

from offerkit.config import OfferConfig
from offerkit.operators import audiences
from offerkit.operators.als import save_factors, solve_half_step, stored_factors
from offerkit.operators.audiences import top_users_by_item
from offerkit.operators.deliveries import latest_purchases
from offerkit.operators.explain import explain_offers
from offerkit.operators.preferences import build_preferences, to_ratings
from offerkit.operators.ranking import top_k_by_user
from offerkit.plans import preference_jobs
from offerkit.plans.backtest import backtest
from offerkit.plans.daily import refresh_changed_customers
from offerkit.plans.refresh import refresh_from_files, refresh_offers_run
from offerkit.sinks.offers import OffersStore
from tests.fixtures import factor_table

RANK = 3


def vectors(ids, seed: int) -> dict[int, list[float]]:
    pick = np.random.default_rng(seed)
    return {i: pick.normal(size=RANK).round(3).tolist() for i in ids}


def purchases(customers: int, items: int, seed: int = 1) -> list[tuple[int, int]]:
    pick = random.Random(seed)
    return [(u, pick.randrange(items)) for u in range(customers) for _ in range(pick.randint(1, 12))]


def solved(rows, items) -> dict[int, np.ndarray]:
    """Each customer's vector from dense normal equations; items without a vector don't count."""
    counts, found = defaultdict(Counter), {}
    for user, item in rows:
        counts[user][item] += 1
    gram = sum(np.outer(v, v) for v in items.values())
    for user, bought in counts.items():
        known = [i for i in bought if i in items]
        if known:
            y = np.array([items[i] for i in known])
            r = np.array([bought[i] / len(bought) for i in known])
            system = gram + y.T @ np.diag(r) @ y + 0.01 * len(known) * np.eye(RANK)
            found[user] = np.linalg.solve(system, y.T @ (1 + r))
    return found


def test_the_last_delivery_of_a_transaction_counts(spark):
    rows = [(1, 10, 5, 1), (2, 10, 5, 2), (3, 11, 5, 2), (4, None, 5, 2), (5, None, 5, 2), (6, 11, 6, 2)]
    deliveries = spark.createDataFrame(rows, "delivery_id long, txn_id long, user_id long, item_id long").repartition(3)
    found = Counter(tuple(r) for r in latest_purchases(deliveries).collect())
    assert found == Counter({(5, 2): 3, (6, 2): 1})
    again = deliveries.union(spark.createDataFrame([(7, 11, 6, 2)], deliveries.schema))
    assert Counter(tuple(r) for r in latest_purchases(again).collect()) == found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preferences_of_the_keyed_feed_equal_sql(spark, folder):
    tables = Path(os.environ["TEST_DATA_DIR"]) / folder
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_deliveries AS SELECT * FROM '{tables}/txn_deliveries.parquet'")
    expected = con.execute(preference_jobs.PREFERENCES_FROM_KEYED_FEED_SQL).fetchall()
    found = [tuple(r) for r in preference_jobs.preferences_from_keyed_feed(spark, str(tables)).collect()]
    assert sorted(found) == sorted(expected)


def test_best_customers_equal_sorting_all(spark, monkeypatch):
    items, users = vectors(range(7), 1), vectors(range(200), 2)
    users |= {u: users[u - 100] for u in range(150, 170)}  # ties
    frames = [factor_table(spark, list(side.items())) for side in (users, items)]
    monkeypatch.setattr(audiences, "HELD", 60)  # three items at a time
    found = top_users_by_item(frames[0].repartition(5), frames[1], frames[1].selectExpr("id AS item_id").where("id < 5"), k=20)
    expected = []
    for item in range(5):
        scores = {u: float(np.dot(v, items[item])) for u, v in users.items()}
        best = sorted(scores, key=lambda u: (-round(scores[u], 9), u))[:20]
        expected += [(item, place, user) for place, user in enumerate(best, 1)]
    assert sorted((r["item_id"], r["position"], r["user_id"]) for r in found.collect()) == expected
    assert top_users_by_item(frames[0].limit(4), frames[1], k=20).count() == 28
    assert top_users_by_item(frames[0].limit(0), frames[1], k=20).count() == 0


def test_parts_add_up_to_the_score(spark):
    items, rows = vectors(range(12), 3), purchases(30, 14)
    frame = factor_table(spark, list(items.items()))
    ratings = to_ratings(build_preferences(spark.createDataFrame(rows, "user_id long, item_id long")))
    offers = top_k_by_user(solve_half_step(ratings, frame, "user", RANK), frame, k=4)
    expected = {(r["user_id"], r["position"]): (r["item_id"], r["score"]) for r in offers.collect()}
    parts, bought = defaultdict(float), defaultdict(set)
    for r in explain_offers(offers, ratings, frame, RANK).collect():
        key = (r["user_id"], r["position"])
        assert (r["item_id"], pytest.approx(r["score"], abs=1e-9)) == expected[key]
        parts[key] += r["contribution"]
        bought[key].add(r["bought_item_id"])
    assert parts.keys() == expected.keys()
    for (user, position), total in parts.items():
        assert total == pytest.approx(expected[user, position][1], abs=1e-9)
        assert bought[user, position] == {i for u, i in rows if u == user and i in items}


def test_only_changed_customers_get_new_vectors_and_offers(spark, scratch):
    items, rows = vectors(range(12), 5), purchases(30, 14, seed=7)
    rows += [(900, 13)] * 2  # a new customer with nothing that the model knows
    changed = [0, 5, 29, 900, 901]
    old = vectors(range(25), 6)
    model, store = f"{scratch}/model", OffersStore(spark, f"{scratch}/offers")
    save_factors(factor_table(spark, list(old.items())), factor_table(spark, list(items.items())), model)
    stored = [(1, "KEPT", 0.5), (1, "KEPT", 0.5), (5, "OLD", 0.1), (900, "OLD", 0.1)]
    store.ensure_initialized(spark.createDataFrame(stored, "user_id long, mcc string, rating double"))
    txns = spark.createDataFrame(rows, "user_id long, item_id long")
    catalog = spark.createDataFrame([(i, f"C{i}") for i in range(14)], "item_id int, label string")
    requests = spark.createDataFrame([(u,) for u in changed * 2], "user_id long")

    def refresh():
        return refresh_changed_customers(txns, requests, catalog, store, model, OfferConfig(k=4), run_id="monday")

    found = sorted(tuple(r) for r in refresh().collect())
    right = {u: v for u, v in solved(rows, items).items() if u in changed}
    users, fixed = ({r["id"]: r["features"] for r in side.collect()} for side in stored_factors(spark, model))
    assert fixed == items
    assert {u: v for u, v in users.items() if u not in changed} == {u: v for u, v in old.items() if u not in changed}
    assert {u for u in users if u in changed} == right.keys() == {0, 5, 29}
    candidates = {i for u, i in rows if u != 0 and i in items}
    expected = [(1, "KEPT", 0.5)] * 2
    for user, x in right.items():
        assert users[user] == pytest.approx(x.tolist(), abs=1e-9)
        scores = {i: float(np.dot(x, items[i])) for i in candidates}
        expected += [(user, f"C{i}", pytest.approx(scores[i], abs=1e-9)) for i in sorted(scores, key=lambda i: -scores[i])[:4]]
    assert found == sorted(expected, key=lambda r: (r[0], r[1]))
    assert sorted(tuple(r) for r in refresh().collect()) == found and store.snapshots.latest() == 2


def test_a_backtest_sees_only_what_was_known(spark, scratch):
    pick = random.Random(3)
    rows = []
    for user, item in purchases(60, 9, seed=3) * 3:
        day = date(2024, pick.randint(1, 9), pick.randint(1, 28))
        rows.append((user, item, day, datetime(2024, day.month, day.day, 23)))
    schema = "user_id long, item_id long, txn_date date, loaded_at timestamp_ntz"
    txns = spark.createDataFrame(rows, schema)
    config = OfferConfig(k=3, ranks=(2,), num_user_blocks=2, num_item_blocks=2)
    cuts = [date(2023, 1, 1), date(2024, 6, 1)]
    empty, row = sorted(tuple(r) for r in backtest(txns, cuts, f"{scratch}/one", config=config).collect())
    assert empty == (cuts[0], 0, 0, 0, 0)
    known = [r for r in rows if r[3] < datetime(2024, 6, 1)]
    users = {r[0] for r in known}
    later = {r[:2] for r in rows if date(2024, 6, 1) <= r[2] < date(2024, 9, 1) and r[0] in users}
    buyers = Counter(item for _, item in {r[:2] for r in known if r[0] != 0})
    popular = sorted(buyers, key=lambda i: (-buyers[i], i))[:3]
    assert row[:3] == (cuts[1], len({u for u, _ in later}), len(later))
    assert row[4] == sum(i in popular for _, i in later) and 0 < row[3] <= len(later)
    # Late rows about earlier days change no offer and no list.
    late = spark.createDataFrame([(u, 8, date(2024, 1, 5), datetime(2024, 6, 1)) for u in range(60)] * 5, schema)
    assert tuple(backtest(txns.union(late), cuts[1:], f"{scratch}/two", config=config).first()) == row


def test_a_wide_requested_or_catalog_id_leaves_no_file(spark, scratch):
    txns = spark.createDataFrame(purchases(9, 5), "user_id long, item_id long")
    txns.limit(3).selectExpr("'made up'").write.text(f"{scratch}/lines")
    for wide in ("customer", "category"):
        catalog = spark.createDataFrame([(2**31 if wide == "category" else 1, "A")], "item_id long, label string")
        requests = spark.createDataFrame([(2**31 if wide == "customer" else 1,)], "user_id long")
        rest = (catalog, requests, OffersStore(spark, f"{scratch}/offers"), f"{scratch}/run")
        with pytest.raises(ValueError, match="2147483648"):
            refresh_offers_run(txns, *rest)
        with pytest.raises(ValueError, match="2147483648"):
            refresh_from_files(spark, f"{scratch}/lines", "wide", *rest)
    assert not Path(f"{scratch}/run").exists() and not Path(f"{scratch}/offers").exists()
