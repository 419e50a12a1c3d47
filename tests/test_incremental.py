"""Incremental counts and preferences, batch and streaming, against a full recount."""

from __future__ import annotations

import random

import pytest

from offerkit.operators import preferences as prefs
from offerkit.operators.incremental import merge_counts, preference_state, upsert_preferences
from offerkit.sinks.snapshots import SnapshotTable
from offerkit.streaming import jobs

TXN_SCHEMA = (
    "user_id BIGINT, last_name STRING, initial STRING, description STRING, amount DOUBLE, vendor STRING, "
    "txn_date DATE, item_id BIGINT, category STRING, loaded_at TIMESTAMP"
)


def invented_txns(n: int, seed: int):
    """Invented card rows: a hot customer, exact repeats and a late row."""
    rng = random.Random(seed)
    out = []
    for k in range(n):
        user = 77 if rng.random() < 0.3 else rng.randint(1, 40)
        item = rng.choice([1, 2, 3, 5, 8, 13, 9001]) if rng.random() < 0.8 else rng.randint(1, 60)
        out.append((user, "Name", "N", None, None if k % 17 == 0 else 1.5, "V", None, item, None, None))
        if k % 11 == 0:
            out.append(out[-1])
    return out


def as_df(spark, rows):
    import datetime

    stamped = [r[:6] + (datetime.date(2024, 1, 1), r[7], r[8], datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(stamped, TXN_SCHEMA)


def table(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_merging_loads_in_any_order_equals_a_recount(spark, seed):
    rows = invented_txns(400, seed)
    rng = random.Random(seed)
    cut = sorted(rng.sample(range(len(rows)), 3))
    parts = [rows[: cut[0]], rows[cut[0] : cut[1]], rows[cut[1] : cut[2]], rows[cut[2] :]]
    rng.shuffle(parts)
    stored = spark.createDataFrame([], "user_id BIGINT, item_id BIGINT, purchases BIGINT")
    for part in parts:
        stored = merge_counts(stored, as_df(spark, part))
    want = prefs.purchase_counts(as_df(spark, rows))
    assert table(stored, ["user_id", "item_id", "purchases"]) == table(want, ["user_id", "item_id", "purchases"])


def test_upsert_re_rates_only_touched_customers(spark):
    rows = invented_txns(300, 5)
    history, load = rows[:200], rows[200:]
    load = [r for r in load if r[0] != 3] + [(3, "N", "N", None, 1.0, "V", None, 999, None, None)]
    stored = preference_state(as_df(spark, history))
    upserted = upsert_preferences(stored, as_df(spark, load))
    full = prefs.build_preferences(as_df(spark, history + load))
    assert table(upserted, ["user_id", "item_id", "rating"]) == table(full, ["user_id", "item_id", "rating"])
    touched = {r[0] for r in load}
    before = {(r.user_id, r.item_id): tuple(r) for r in stored.collect()}
    for r in upserted.collect():
        if r.user_id not in touched:
            assert before[(r.user_id, r.item_id)] == tuple(r)


def test_streamed_preferences_survive_a_restart(spark, scratch):
    rows = invented_txns(600, 9)
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/prefs", f"{scratch}/ckpt"
    chunks = [rows[i : i + 150] for i in range(0, len(rows), 150)]
    for chunk in chunks[:2]:
        as_df(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_preferences(spark, landing, target, ckpt).awaitTermination()
    snapshots = SnapshotTable(spark, target)
    done = snapshots.committed()
    assert len(done) == 2
    # A stop inside the next batch: its rows written, its commit marker not.
    snapshots.read().write.parquet(f"{target}/v={done[-1] + 1:08d}/data")
    for chunk in chunks[2:]:
        as_df(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_preferences(spark, landing, target, ckpt).awaitTermination()
    want = prefs.build_preferences(as_df(spark, rows))
    assert table(snapshots.read(), ["user_id", "item_id", "rating"]) == table(want, ["user_id", "item_id", "rating"])
    counts = table(snapshots.read(), ["user_id", "item_id", "purchases"])
    assert counts == table(prefs.purchase_counts(as_df(spark, rows)), ["user_id", "item_id", "purchases"])


def test_streamed_counts_equal_a_recount(spark, scratch):
    rows = invented_txns(500, 11)
    landing = f"{scratch}/landing"
    for i in range(0, len(rows), 100):
        as_df(spark, rows[i : i + 100]).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_purchase_counts(spark, landing, f"{scratch}/counts", f"{scratch}/ckpt", files_per_trigger=2).awaitTermination()
    got = SnapshotTable(spark, f"{scratch}/counts").read()
    want = prefs.purchase_counts(as_df(spark, rows))
    assert table(got, ["user_id", "item_id", "purchases"]) == table(want, ["user_id", "item_id", "purchases"])
