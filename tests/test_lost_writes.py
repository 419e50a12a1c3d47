"""Two writers, two streams and stopped runs lose no rows of a stored table."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from offerkit.sinks.files import read_preferences_csv, write_preferences_csv
from offerkit.sinks.offers import OffersStore
from offerkit.sinks.snapshots import SnapshotTable
from offerkit.streaming import jobs

OFFER_SCHEMA = "user_id BIGINT, mcc STRING, rating DOUBLE"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_change_is_computed_again_if_another_writer_was_faster(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.publish(spark.range(1), "first")
    other = SnapshotTable(spark, f"{scratch}/t")

    def change(stored):
        # Between reading the table and publishing, the other writer adds a row, once.
        other.update("other", lambda latest: latest.union(spark.range(10, 11)))
        return stored.union(spark.range(20, 21))

    assert rows(table.update("own", change)) == [(0,), (10,), (20,)]


def test_a_claimed_snapshot_without_its_marker_is_finished(spark, scratch):
    class Stopped(SnapshotTable):
        def _mark(self, claim):
            raise RuntimeError("stopped")

    SnapshotTable(spark, f"{scratch}/t").publish(spark.range(1), "first")
    with pytest.raises(RuntimeError):
        Stopped(spark, f"{scratch}/t").publish(spark.range(2), "second")
    table = SnapshotTable(spark, f"{scratch}/t")
    assert table.latest() == 2
    assert table.find_tag("second") == 2
    assert table.read().count() == 2


def test_a_marker_or_number_that_another_run_just_took_is_no_error(spark, scratch):
    table, other = (SnapshotTable(spark, f"{scratch}/t") for _ in range(2))
    version = table.publish(spark.range(1), "first")
    # A reader that saw the claim before its marker writes the marker as well.
    other._mark({"version": version, "tag": "first", "base": 0})
    assert table.committed() == [version]
    # Both runs listed the versions at the same moment.
    with patch.object(SnapshotTable, "_all_versions", return_value=[version]):
        assert [table._new_version(), other._new_version()] == [version + 1, version + 2]


def test_offers_appended_during_a_replacement_stay(spark, scratch):
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(spark.createDataFrame([(1, "OLD", 0.5)], OFFER_SCHEMA))
    base = store.snapshots.latest()
    store.append(spark.createDataFrame([(2, "NEW", 0.5)], OFFER_SCHEMA), "append")
    with pytest.raises(RuntimeError):
        store.snapshots.publish(spark.createDataFrame([(1, "LATE", 0.5)], OFFER_SCHEMA), "late", base)
    assert rows(store.current()) == [(1, "OLD", 0.5), (2, "NEW", 0.5)]


def test_a_second_source_adds_its_purchases(spark, scratch):
    counts = f"{scratch}/counts"

    def land(source, n):
        # Made-up purchases of one customer in one category.
        spark.createDataFrame([(1, 7)] * n, "user_id BIGINT, item_id BIGINT").write.parquet(f"{scratch}/{source}")

    land("a", 3)
    land("b", 4)
    jobs.stream_purchase_counts(spark, f"{scratch}/a", counts, f"{scratch}/ckpt-a").awaitTermination()
    with pytest.raises(ValueError, match="new_source"):
        jobs.stream_purchase_counts(spark, f"{scratch}/b", counts, f"{scratch}/ckpt-b", 10)
    jobs.stream_purchase_counts(
        spark, f"{scratch}/b", counts, f"{scratch}/ckpt-b", 10, new_source=True
    ).awaitTermination()
    assert rows(SnapshotTable(spark, counts).read()) == [(1, 7, 7)]


def test_a_plain_reader_sees_only_the_newest_export(spark, scratch):
    schema = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    write_preferences_csv(spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.5)], schema), f"{scratch}/export")
    write_preferences_csv(spark.createDataFrame([(3, 1, 0.25)], schema), f"{scratch}/export")
    assert rows(spark.read.csv(f"{scratch}/export")) == [("3", "1", "0.25")]


@pytest.mark.parametrize("bad", ["1,2", "2147483648,1,0.5"])
def test_counting_malformed_exports_fails(spark, scratch, bad):
    # Made-up export: one malformed line.
    spark.createDataFrame([(bad,)], "value STRING").write.text(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_preferences_csv(spark, f"{scratch}/bad").count()
