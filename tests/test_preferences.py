"""Preferences, ratings, candidates and splits: the hand-worked fixture and SQL over the tables."""

from __future__ import annotations

import hashlib

import duckdb
import pandas as pd
import pytest

from offerkit.operators import preferences as prefs
from offerkit.operators.split import scorable_holdout, split_ratings
from offerkit.plans import feed_jobs, preference_jobs
from offerkit.sources.transactions import COMPACT, parse_transaction_lines
from tests.fixtures import COMPACT_LINES, line_table

TABLES = ["card_txns", "merchant_categories", "offers", "offer_requests", "txn_lines_wide", "txn_lines_compact"]


@pytest.fixture(scope="module")
def fixture_txns(spark):
    return parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT)


def test_fixture_preferences(fixture_txns):
    got = sorted(tuple(r) for r in prefs.build_preferences(fixture_txns).collect())
    assert got == [(0, 5, 1.0), (1, 1, 1.0), (1, 2, 0.5), (2, 3, 2.0), (3, 2, 0.5), (3, 4, 0.5)]


def test_counts_and_breadth(fixture_txns):
    rows = {(r.user_id, r.item_id): (r.purchases, r.breadth) for r in prefs.with_user_breadth(prefs.purchase_counts(fixture_txns)).collect()}
    assert rows[(1, 1)] == (2, 2)
    assert rows[(2, 3)] == (2, 1)
    assert sum(p for p, _ in rows.values()) == len(COMPACT_LINES)


def test_candidates_skip_items_only_customer_zero_bought(fixture_txns):
    ratings = prefs.to_ratings(prefs.build_preferences(fixture_txns))
    assert sorted(r.item_id for r in prefs.candidate_items(ratings).collect()) == [1, 2, 3, 4]


def test_narrowing_fails_on_an_id_past_32_bits(spark):
    big = spark.createDataFrame([(2147483648, 1, 1.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    with pytest.raises(Exception, match="2147483648"):
        prefs.to_ratings(big).collect()
    ok = spark.createDataFrame([(2147483647, -2147483648, 1.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    assert prefs.to_ratings(ok).first()[:2] == (2147483647, -2147483648)


def test_narrowing_fails_even_if_no_id_is_read(spark):
    wide = spark.createDataFrame([(2**40, 1, 0.5)], "user_id long, item_id long, rating double")
    with pytest.raises(Exception, match="does not fit in 32 bits"):
        prefs.to_ratings(wide).count()
    with pytest.raises(Exception, match="does not fit in 32 bits"):
        prefs.to_ratings(wide).select("item_id").collect()


def test_a_new_category_lowers_all_of_a_customers_ratings(spark, fixture_txns):
    extra = parse_transaction_lines(
        line_table(spark, ["1,Alpha,A,GENERAL,1,SHOP,01/05/2020,9,NEW"]), COMPACT
    )
    before = {(r.user_id, r.item_id): r.rating for r in prefs.build_preferences(fixture_txns).collect()}
    after = {(r.user_id, r.item_id): r.rating for r in prefs.build_preferences(fixture_txns.unionByName(extra)).collect()}
    for key, rating in before.items():
        if key[0] == 1:
            assert after[key] < rating
        else:
            assert after[key] == rating


def test_hashed_split_follows_the_md5_rule(spark):
    rows = [(u, i, 1.0) for u in range(0, 60) for i in range(0, 25)]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    got = {(r.user_id, r.item_id): r.is_validation for r in split_ratings(ratings, seed=0, method="hash").collect()}
    for (u, i), flag in got.items():
        bucket = int(hashlib.md5(f"0:{u}:{i}".encode()).hexdigest()[:8], 16) % 10000
        assert flag == (bucket >= 9500)


def test_random_split_is_repeatable_and_near_five_percent(spark):
    rows = [(u, i, float(u % 3)) for u in range(0, 200) for i in range(0, 100)]
    ratings = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE")
    a = split_ratings(ratings, seed=0).where("is_validation").select("user_id", "item_id")
    b = split_ratings(ratings.repartition(7), seed=0).where("is_validation").select("user_id", "item_id")
    assert sorted(a.collect()) == sorted(b.collect())
    n, v = len(rows), a.count()
    assert abs(v - 0.05 * n) <= 4 * (0.0475 * n) ** 0.5 + 1
    other = split_ratings(ratings, seed=1).where("is_validation").select("user_id", "item_id")
    assert sorted(other.collect()) != sorted(a.collect())


def test_scorable_holdout_needs_user_and_item_in_training(spark):
    rows = [(1, 1, 1.0, False), (1, 2, 1.0, True), (2, 2, 1.0, False), (3, 1, 1.0, True), (2, 9, 1.0, True)]
    split = spark.createDataFrame(rows, "user_id INT, item_id INT, rating DOUBLE, is_validation BOOLEAN")
    assert sorted(tuple(r) for r in scorable_holdout(split).collect()) == [(1, 2, 1.0)]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    cols = list(got.columns)
    a = got.astype(object).where(got.notna(), None)
    b = want[cols].astype(object).where(want.notna(), None)
    key = lambda col: col.map(lambda v: (v is None, str(v)))
    a = a.sort_values(cols, key=key).reset_index(drop=True)
    b = b.sort_values(cols, key=key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


SQL_CHECKED = [
    (preference_jobs.purchase_counts, preference_jobs.PURCHASE_COUNTS_SQL),
    (preference_jobs.customer_breadth, preference_jobs.CUSTOMER_BREADTH_SQL),
    (preference_jobs.build_preferences, preference_jobs.BUILD_PREFERENCES_SQL),
    (preference_jobs.narrow_rating_ids, preference_jobs.NARROW_RATING_IDS_SQL),
    (preference_jobs.user_item_pairs, preference_jobs.USER_ITEM_PAIRS_SQL),
    (preference_jobs.candidate_items, preference_jobs.CANDIDATE_ITEMS_SQL),
    (preference_jobs.holdout_split_hashed, preference_jobs.HOLDOUT_SPLIT_HASHED_SQL),
    (preference_jobs.holdout_scorable_rows, preference_jobs.HOLDOUT_SCORABLE_ROWS_SQL),
    (preference_jobs.load_category_catalog, preference_jobs.LOAD_CATEGORY_CATALOG_SQL),
    (preference_jobs.candidate_pairs, preference_jobs.CANDIDATE_PAIRS_SQL),
    (preference_jobs.drop_purchased, preference_jobs.DROP_PURCHASED_SQL),
    (preference_jobs.write_preferences_csv, preference_jobs.BUILD_PREFERENCES_SQL),
    (preference_jobs.read_preferences_csv, preference_jobs.NARROW_RATING_IDS_SQL),
    (feed_jobs.parse_wide_txn_lines, feed_jobs.PARSE_WIDE_TXN_LINES_SQL),
    (feed_jobs.parse_compact_txn_lines, feed_jobs.PARSE_COMPACT_TXN_LINES_SQL),
    (feed_jobs.lenient_txn_dates, feed_jobs.LENIENT_TXN_DATES_SQL),
    (feed_jobs.feed_quality_by_file, feed_jobs.FEED_QUALITY_BY_FILE_SQL),
    (feed_jobs.preferences_from_wide_lines, feed_jobs.PREFERENCES_FROM_WIDE_LINES_SQL),
    (feed_jobs.preferences_from_compact_lines, feed_jobs.PREFERENCES_FROM_COMPACT_LINES_SQL),
    (feed_jobs.preferences_from_all_feeds, feed_jobs.PREFERENCES_FROM_ALL_FEEDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_jobs_match_their_sql(spark, data_root, sf, job, sql):
    data_dir = data_root / sf
    if not (data_dir / "card_txns.parquet").exists():
        pytest.skip(f"no tables in {data_dir}")
    got = job(spark, str(data_dir)).toPandas()
    want = _duck(data_dir, sql)
    for c in got.columns:
        if c == "txn_date":
            got[c] = pd.to_datetime(got[c]).dt.strftime("%Y-%m-%d")
            want[c] = pd.to_datetime(want[c]).dt.strftime("%Y-%m-%d")
    _same(got, want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rejects_match_the_sql(spark, data_root, sf):
    data_dir = data_root / sf
    if not (data_dir / "txn_lines_wide.parquet").exists():
        pytest.skip(f"no tables in {data_dir}")
    _same(feed_jobs.reject_wide_txn_lines(spark, str(data_dir)).toPandas(), _duck(data_dir, feed_jobs.REJECT_WIDE_TXN_LINES_SQL))
    _same(
        feed_jobs.reject_compact_txn_lines(spark, str(data_dir)).toPandas(),
        _duck(data_dir, feed_jobs.REJECT_COMPACT_TXN_LINES_SQL),
    )


def test_preferences_from_either_layout_agree(spark):
    compact = parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT)
    wide_lines = [
        "{0},o,c,p,{1},{2},{3},{4},{5},{6},city,{8},{7}".format(*line.split(",")) for line in COMPACT_LINES
    ]
    from offerkit.sources.transactions import WIDE

    wide = parse_transaction_lines(line_table(spark, wide_lines), WIDE)
    a = sorted(tuple(r) for r in prefs.build_preferences(compact).collect())
    b = sorted(tuple(r) for r in prefs.build_preferences(wide).collect())
    assert a == b


def test_narrowing_fails_even_without_ansi_mode(spark):
    big = spark.createDataFrame([(1, 4294967297, 1.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="4294967297"):
            prefs.to_ratings(big).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
