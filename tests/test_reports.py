"""Report jobs: SQL over the tables, and brute force on invented copies."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from offerkit.operators.reports import offer_changes, resent_copies_by_load_day
from offerkit.plans import report_jobs
from tests.test_preferences import _duck, _same

TXN_SCHEMA = (
    "user_id BIGINT, last_name STRING, initial STRING, description STRING, amount DOUBLE, vendor STRING, "
    "txn_date DATE, item_id BIGINT, category STRING, loaded_at TIMESTAMP"
)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (report_jobs.category_reach, report_jobs.CATEGORY_REACH_SQL),
        (report_jobs.resent_copies_by_load_day, report_jobs.RESENT_COPIES_BY_LOAD_DAY_SQL),
    ],
    ids=["category_reach", "resent_copies_by_load_day"],
)
def test_reports_match_their_sql(spark, data_root, sf, job, sql):
    data_dir = data_root / sf
    if not (data_dir / "card_txns.parquet").exists():
        pytest.skip(f"no tables in {data_dir}")
    got = job(spark, str(data_dir)).toPandas()
    want = _duck(data_dir, sql)
    if "load_day" in got.columns:
        got["load_day"] = got["load_day"].astype(str)
        want["load_day"] = want["load_day"].astype(str).str[:10]
    _same(got, want)


def test_copies_of_one_hot_transaction(spark):
    # Invented feed: one transaction sent many times over three days, plus a NULL-field row.
    day = datetime.datetime(2024, 5, 1, 8)
    base = (77, "Fleet", "F", None, 12.5, "DEPOT", datetime.date(2024, 5, 1), 3, "FUEL")
    times = [day] * 50 + [day + datetime.timedelta(days=1)] * 30 + [day + datetime.timedelta(days=2, hours=1)] * 20
    rows = [base + (t,) for t in times] + [(5, None, None, None, None, None, datetime.date(2024, 5, 2), 4, None, day)] * 2
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r.load_day: (r.rows, r.exact_repeats, r.resent_copies) for r in resent_copies_by_load_day(df).collect()}
    assert got == {
        datetime.date(2024, 5, 1): (52, 50, 0),
        datetime.date(2024, 5, 2): (30, 29, 1),
        datetime.date(2024, 5, 3): (20, 19, 1),
    }


def test_offer_changes(spark):
    schema = "user_id BIGINT, mcc STRING, rating DOUBLE"
    old = spark.createDataFrame([(1, "A", 0.1), (1, "B", 0.2), (1, "B", 0.2), (2, "C", None), (3, "D", 0.5)], schema)
    new = spark.createDataFrame([(1, "B", 0.9), (1, "E", 0.8), (4, "F", 0.7)], schema)
    requested = spark.createDataFrame([(1,), (2,), (4,), (9,), (1,)], "user_id BIGINT")
    result = offer_changes(old, new, requested).collect()
    # One row per distinct requested customer.
    assert Counter(r.user_id for r in result) == Counter({1: 1, 2: 1, 4: 1, 9: 1})
    got = {r.user_id: tuple(r)[1:] for r in result}
    assert got == {1: (3, 2, 1, 1, 1), 2: (1, 0, 0, 1, 0), 4: (0, 1, 0, 0, 1), 9: (0, 0, 0, 0, 0)}
