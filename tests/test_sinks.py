"""The offers store (delete, append, replace, restart) and the text exports."""

from __future__ import annotations

from pathlib import Path

import pytest

from offerkit.operators import preferences as prefs
from offerkit.sinks.files import (
    read_preferences_csv,
    read_recommendations_file,
    write_preferences_csv,
    write_recommendations_file,
)
from offerkit.sinks.offers import OffersStore, append_offers, delete_offers, replace_offers
from offerkit.sinks.snapshots import SnapshotTable
from offerkit.sources.transactions import COMPACT, parse_transaction_lines
from tests.fixtures import COMPACT_LINES, line_table

OFFER_SCHEMA = "user_id BIGINT, mcc STRING, rating DOUBLE"
STORED = [(1, "OLD", 0.9), (3, "KEEP", 0.8), (99, "STALE", 0.7), (3, "KEEP", 0.8), (4, "NULL RATING", None)]
NEW = [(1, "BOOKS", 1.0), (1, "CAFES", 0.5), (2, "CAFES", 0.5)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def frames(spark):
    stored = spark.createDataFrame(STORED, OFFER_SCHEMA)
    new = spark.createDataFrame(NEW, OFFER_SCHEMA)
    requested = spark.createDataFrame([(1,), (2,), (99,), (2,)], "user_id BIGINT")
    return stored, new, requested


def test_delete_keeps_other_customers_untouched(frames):
    stored, _, requested = frames
    once = delete_offers(stored, requested)
    assert rows(once) == rows(stored.where("user_id NOT IN (1, 2, 99)"))
    assert rows(delete_offers(once, requested)) == rows(once)


def test_append_adds_every_row(frames):
    stored, new, _ = frames
    assert len(rows(append_offers(append_offers(stored, new), new))) == len(STORED) + 2 * len(NEW)


def test_replace_deletes_by_requested_ids(frames):
    stored, new, requested = frames
    got = rows(replace_offers(stored, requested, new))
    # 99 was requested but got no new rows: it ends with none.
    assert got == sorted(
        [(3, "KEEP", 0.8), (3, "KEEP", 0.8), (4, "NULL RATING", None)] + NEW, key=str
    )
    assert rows(replace_offers(replace_offers(stored, requested, new), requested, new)) == got


def test_store_publishes_whole_snapshots(spark, frames, scratch):
    stored, new, requested = frames
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(stored)
    store.ensure_initialized(new)
    assert rows(store.current()) == rows(stored)
    result = store.replace(requested, new, run_id="run-1")
    assert rows(result) == rows(replace_offers(stored, requested, new))
    # The same run again finds its publication and changes nothing.
    again = store.replace(requested, new, run_id="run-1")
    assert rows(again) == rows(result)
    assert store.snapshots.committed() == [1, 2]


def test_unfinished_snapshot_is_never_read(spark, frames, scratch):
    stored, new, requested = frames
    root = f"{scratch}/offers"
    store = OffersStore(spark, root)
    store.ensure_initialized(stored)
    # A stop after writing rows but before the commit marker.
    new.write.parquet(f"{root}/v=00000002/data")
    assert rows(store.current()) == rows(stored)
    result = store.replace(requested, new, run_id="run-2")
    assert store.snapshots.committed() == [1, 3]
    assert rows(result) == rows(replace_offers(stored, requested, new))


def test_snapshot_table_tags(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    assert table.latest() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    v = table.publish(spark.createDataFrame([(1,)], "x INT"), "a")
    assert (v, table.find_tag("a"), table.find_tag("b")) == (1, 1, None)


def test_preference_export_round_trips_and_replaces(spark, scratch):
    txns = parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT)
    preferences = prefs.build_preferences(txns)
    path = f"{scratch}/export"
    write_preferences_csv(preferences.where("user_id = 1"), path)
    write_preferences_csv(preferences, path)
    back = read_preferences_csv(spark, path, wide_ids=True)
    assert rows(back) == rows(preferences)
    narrow = read_preferences_csv(spark, path)
    assert narrow.schema.simpleString() == "struct<user_id:int,item_id:int,rating:double>"


def test_awkward_ratings_round_trip_exactly(spark, scratch):
    values = [(1, 1, 1 / 3), (1, 2, 2 / 7), (2, 3, 1e-300), (3, 4, 123456789.123456789)]
    df = spark.createDataFrame(values, "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    write_preferences_csv(df, f"{scratch}/export")
    assert rows(read_preferences_csv(spark, f"{scratch}/export", wide_ids=True)) == rows(df)


@pytest.mark.parametrize("bad", ["1,2", "1,2,3,4", "1,x,0.5", "1,2,abc", "2147483648,1,0.5"])
def test_malformed_export_lines_fail(spark, scratch, bad):
    folder = Path(scratch) / "bad"
    folder.mkdir()
    # Invented export lines: one good, one malformed.
    (folder / "part-0.csv").write_text("1,1,0.5\n" + bad + "\n")
    with pytest.raises(Exception):
        read_preferences_csv(spark, str(folder)).collect()


def test_recommendations_file_keeps_each_list_together_and_in_order(spark, scratch):
    top = spark.createDataFrame(
        [(u, p, 100 + p, 1.0 - p / 10) for u in range(1, 40) for p in range(1, 11)],
        "user_id INT, position INT, item_id INT, score DOUBLE",
    )
    path = f"{scratch}/reco"
    write_recommendations_file(top.repartition(7), path, partitions=3)
    back = read_recommendations_file(spark, path)
    assert rows(back.select("user_id", "position", "item_id", "score")) == rows(top)
    for f in Path(path).glob("part-*"):
        seen = [tuple(line.split(",")[:2]) for line in f.read_text().splitlines()]
        users = [int(u) for u, _ in seen]
        # Each user's lines are consecutive: the user id never comes back after a change.
        changes = [users[0]] + [b for a, b in zip(users, users[1:]) if a != b] if users else []
        assert len(changes) == len(set(changes))


def test_a_later_delete_of_the_same_customers_still_runs(spark, frames, scratch):
    stored, new, requested = frames
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(stored)
    store.delete(requested)
    store.append(new, run_id="append-1")
    assert rows(store.delete(requested)) == rows(delete_offers(stored, requested))
    # A restart of the same delete, named by its run id, takes effect once.
    store.append(new, run_id="append-2")
    once = store.delete(requested, run_id="delete-3")
    again = store.delete(requested, run_id="delete-3")
    assert rows(once) == rows(again) == rows(delete_offers(stored, requested))
