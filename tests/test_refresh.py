"""The whole refresh on invented data: checks before writing, replacement laws, restarts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from offerkit.config import OfferConfig
from offerkit.operators.als import EmptyRatings
from offerkit.plans.refresh import checked_ratings, refresh_offers_run
from offerkit.sinks.offers import OffersStore

CONFIG = OfferConfig(ranks=(2, 3), num_user_blocks=2, num_item_blocks=2, split_weights=(8.0, 2.0))


def planted_txns(spark):
    """Invented purchases: two clusters of 20 customers; customer 0 alone buys item 99."""
    rows = []
    for u in range(40):
        for j in range(7):
            item = (u // 20) * 10 + (u + j) % 10
            rows += [(u, item)] * (1 + (u + j) % 3)
    rows.append((0, 99))
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT")


@pytest.fixture()
def inputs(spark):
    catalog = spark.createDataFrame(
        [(i, f"CATEGORY {i}") for i in range(20) if i != 4] + [(7, "CATEGORY 7 AGAIN"), (5, " ")],
        "item_id INT, label STRING",
    ).selectExpr("item_id", "CASE WHEN trim(label) = '' THEN NULL ELSE label END AS label")
    stored = spark.createDataFrame(
        [(1, "OLD", 0.5), (2, "KEEP", 0.4), (2, "KEEP", 0.4), (500, "STALE", None), (3, "OLD", 0.1)],
        "user_id BIGINT, mcc STRING, rating DOUBLE",
    )
    requests = spark.createDataFrame([(1,), (3,), (500,), (3,), (0,)], "user_id BIGINT")
    return planted_txns(spark), catalog, stored, requests


def test_checks_fail_before_any_write(spark, scratch):
    bad = spark.createDataFrame([(2147483648, 1)], "user_id BIGINT, item_id BIGINT")
    with pytest.raises(ValueError, match="2147483648"):
        checked_ratings(bad, f"{scratch}/run")
    with pytest.raises(EmptyRatings):
        checked_ratings(bad.where("false"), f"{scratch}/run")
    assert not Path(f"{scratch}/run").exists()


def test_refresh_replaces_only_requested_customers(spark, scratch, inputs):
    txns, catalog, stored, requests = inputs
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(stored)
    result = [tuple(r) for r in refresh_offers_run(txns, catalog, requests, store, f"{scratch}/run", CONFIG).collect()]
    kept = Counter(r for r in result if r[0] not in {1, 3, 500, 0})
    assert kept == Counter({(2, "KEEP", 0.4): 2})
    new = [r for r in result if r[0] in {1, 3, 500, 0}]
    per_user = Counter(r[0] for r in new)
    # 500 has no purchases: old offers gone, none new. Item 7 has two labels.
    assert 500 not in per_user
    assert set(per_user) == {0, 1, 3}
    assert all(9 <= n <= 11 for n in per_user.values())
    assert not any(r[1] in ("OLD", "STALE") for r in new)
    assert all(r[1] is not None and "99" not in r[1] for r in new)
    # The evidence of the run is kept.
    for part in ("ratings", "model/split", "model/trials", "model/model/user_factors", "model/model/item_factors", "new_offers"):
        assert Path(f"{scratch}/run/{part}").exists()


def test_restart_with_the_same_run_id_changes_nothing(spark, scratch, inputs):
    txns, catalog, stored, requests = inputs
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(stored)
    first = Counter(tuple(r) for r in refresh_offers_run(txns, catalog, requests, store, f"{scratch}/a", CONFIG, "run-7").collect())
    again = Counter(tuple(r) for r in refresh_offers_run(txns, catalog, requests, store, f"{scratch}/b", CONFIG, "run-7").collect())
    assert first == again
    assert store.snapshots.committed() == [1, 2]
    # The second call found the publication and did no work.
    assert not Path(f"{scratch}/b").exists()


def test_refresh_over_the_tables_keeps_unrequested_offers(spark, data_root):
    import duckdb

    from offerkit.plans.refresh import refresh_offers

    tables = data_root / "sf0.001"
    result = Counter(tuple(r) for r in refresh_offers(spark, str(tables)).collect())
    con = duckdb.connect()
    requested = {r[0] for r in con.execute(f"SELECT DISTINCT user_id FROM '{tables}/offer_requests.parquet'").fetchall()}
    stored = Counter(tuple(r) for r in con.execute(f"SELECT user_id, mcc, rating FROM '{tables}/offers.parquet'").fetchall())
    assert Counter({k: v for k, v in result.items() if k[0] not in requested}) == Counter(
        {k: v for k, v in stored.items() if k[0] not in requested}
    )
    new = {k for k in result if k[0] in requested}
    assert new and not any(k in stored for k in new)


def test_command_line_refresh(spark, data_root, scratch, capsys):
    import json

    from offerkit.__main__ import main

    tables = data_root / "sf0.001"
    args = [
        "refresh",
        "--transactions", f"{tables}/card_txns.parquet",
        "--catalog", f"{tables}/merchant_categories.parquet",
        "--requests", f"{tables}/offer_requests.parquet",
        "--offers-store", f"{scratch}/offers",
        "--seed-offers", f"{tables}/offers.parquet",
        "--run-id", "cli-1",
    ]
    main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(args)
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["snapshot"] == second["snapshot"] == 2
    assert first["offers_rows"] == second["offers_rows"] > 0


@pytest.mark.parametrize("stage", ["evaluate_ranks", "save_factors"])
def test_a_stopped_run_goes_on_in_its_folder(spark, scratch, inputs, monkeypatch, stage):
    from offerkit.operators import selection

    txns, catalog, stored, requests = inputs

    def refresh(name):
        store = OffersStore(spark, f"{scratch}/{name}-offers")
        return refresh_offers_run(txns, catalog, requests, store, f"{scratch}/{name}", CONFIG, "run", stored)

    def stop(*_):
        raise RuntimeError("stopped")

    clean = Counter(tuple(r)[:2] for r in refresh("clean").collect())
    with monkeypatch.context() as patched:
        patched.setattr(selection, stage, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh("again")
    assert Counter(tuple(r)[:2] for r in refresh("again").collect()) == clean


def test_a_bad_id_leaves_no_file(spark, scratch, inputs):
    _, catalog, stored, requests = inputs
    bad = spark.createDataFrame([(2147483648, 1)], "user_id BIGINT, item_id BIGINT")
    store = OffersStore(spark, f"{scratch}/offers")
    with pytest.raises(ValueError, match="2147483648"):
        refresh_offers_run(bad, catalog, requests, store, f"{scratch}/run", CONFIG, seed_offers=stored)
    assert not Path(f"{scratch}/run").exists() and not Path(f"{scratch}/offers").exists()


def test_command_line_takes_customers_and_text_files(spark, scratch, capsys):
    import json

    from offerkit.__main__ import main
    from tests.fixtures import CATALOG, COMPACT_LINES

    # Made-up feed and catalog files.
    spark.createDataFrame([(line,) for line in COMPACT_LINES], "value STRING").write.text(f"{scratch}/feed")
    spark.createDataFrame([(f"{i},{label or ''}",) for i, label in CATALOG], "value STRING").write.text(f"{scratch}/catalog")
    spark.createDataFrame([(1, "OLD", 0.5), (77, "KEEP", 0.5)], "user_id BIGINT, mcc STRING, rating DOUBLE").write.parquet(
        f"{scratch}/seed"
    )
    main([
        "refresh", "--transactions", f"{scratch}/feed", "--layout", "compact",
        "--catalog", f"{scratch}/catalog", "--catalog-layout", "text", "--customers", "1", "2",
        "--offers-store", f"{scratch}/offers", "--seed-offers", f"{scratch}/seed",
    ])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["snapshot"] == 2
    offers = {tuple(r)[:2] for r in OffersStore(spark, f"{scratch}/offers").current().collect()}
    assert (77, "KEEP") in offers and (1, "OLD") not in offers
    assert {user for user, _ in offers} == {1, 2, 77}
