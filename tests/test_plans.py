"""Physical plans: pruned scans, no needless shuffles, no user x item product for top-k."""

from __future__ import annotations

import contextlib
import io

from offerkit.operators import preferences as prefs
from offerkit.operators.ranking import top_k_by_user
from offerkit.operators.split import split_ratings
from offerkit.plans import preference_jobs
from offerkit.plans.tables import Tables
from tests.fixtures import ITEM_FACTORS, USER_FACTORS, factor_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_preferences_read_only_the_two_id_columns(spark, data_root):
    text = plan(preference_jobs.build_preferences(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in text
    # Partial aggregation before the first shuffle.
    assert text.count("HashAggregate") >= 2


def test_candidates_need_no_window(spark, data_root):
    text = plan(preference_jobs.candidate_items(spark, str(data_root / "sf0.001")))
    assert "Window" not in text
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in text


def test_split_is_a_narrow_projection(spark):
    ratings = spark.createDataFrame([(1, 2, 0.5)], "user_id INT, item_id INT, rating DOUBLE")
    text = plan(split_ratings(ratings, seed=0, method="hash"))
    assert "Exchange" not in text


def test_top_k_never_builds_user_item_pairs(spark):
    users = factor_table(spark, USER_FACTORS)
    items = factor_table(spark, ITEM_FACTORS)
    text = plan(top_k_by_user(users, items, None, None, k=3))
    assert "MapInPandas" in text
    for product in ("CartesianProduct", "BroadcastNestedLoopJoin", "Exchange"):
        assert product not in text


def test_transactions_scan_prunes_to_the_ids(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.001"))
    text = plan(prefs.candidate_items(prefs.to_ratings(prefs.build_preferences(tables.purchases()))))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in text


def test_scoring_above_the_bound_cogroups_instead_of_pairing(spark):
    from offerkit.operators.ranking import prepare_candidates, top_k_for

    users = factor_table(spark, USER_FACTORS)
    items = factor_table(spark, ITEM_FACTORS)
    text = plan(top_k_for(users, prepare_candidates(items, None, max_items=2), k=3))
    assert "FlatMapCoGroupsInPandas" in text
    for product in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert product not in text
