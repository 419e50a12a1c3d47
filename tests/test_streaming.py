"""Streaming feed parsing and offer requests, against the batch jobs."""

from __future__ import annotations

from pathlib import Path

from offerkit.operators import preferences as prefs
from offerkit.sinks.offers import OffersStore, replace_offers
from offerkit.operators.ranking import as_offer_rows, label_recommendations, top_k_by_user
from offerkit.sources.catalog import catalog_from_table
from offerkit.sources.transactions import (
    COMPACT,
    parse_transaction_lines,
    read_sorted_lines,
    rejected_transaction_lines,
)
from offerkit.streaming import jobs
from tests.fixtures import CATALOG, COMPACT_LINES, ITEM_FACTORS, USER_FACTORS, factor_table, line_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feed_lines_stream_equals_the_batch_parse(spark, scratch):
    lines = COMPACT_LINES + ["", "user,last\r", "5,E,E,X,abc,V,01/01/2020,1,C"] + [line + "\r" for line in COMPACT_LINES]
    table = line_table(spark, lines)
    landing = f"{scratch}/landing"
    # Three invented feed files arrive one after another.
    for lo, hi in ((0, 6), (6, 12), (12, len(lines))):
        table.where(f"line_id > {lo} AND line_id <= {hi}").coalesce(1).write.mode("append").parquet(landing)
    out, ckpt = f"{scratch}/lines", f"{scratch}/ckpt"
    jobs.stream_feed_lines(spark, landing, "compact", out, ckpt).awaitTermination()
    # Running again from the same checkpoint finds nothing new and writes nothing twice.
    again = jobs.stream_feed_lines(spark, landing, "compact", out, ckpt)
    again.awaitTermination()
    assert not any(progress.numInputRows for progress in again.recentProgress)
    accepted, quarantine = read_sorted_lines(spark, out)
    assert rows(accepted) == rows(parse_transaction_lines(table, COMPACT))
    assert rows(quarantine) == rows(rejected_transaction_lines(table, COMPACT, with_text=True))


def test_a_retried_batch_of_feed_lines_is_seen_once(spark, scratch):
    table = line_table(spark, COMPACT_LINES + ["header,row"])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/lines", f"{scratch}/ckpt"
    table.coalesce(1).write.parquet(landing)
    jobs.stream_feed_lines(spark, landing, "compact", out, ckpt).awaitTermination()
    # A stop before the batch was recorded as done: the next start runs it again.
    for commit in Path(f"{ckpt}/commits").iterdir():
        commit.unlink()
    jobs.stream_feed_lines(spark, landing, "compact", out, ckpt).awaitTermination()
    accepted, quarantine = read_sorted_lines(spark, out)
    assert rows(accepted) == rows(parse_transaction_lines(table, COMPACT))
    assert rows(quarantine) == rows(rejected_transaction_lines(table, COMPACT, with_text=True))


def test_offer_request_stream_equals_one_replacement(spark, scratch):
    users = factor_table(spark, USER_FACTORS)
    items = factor_table(spark, ITEM_FACTORS)
    catalog = catalog_from_table(spark.createDataFrame(CATALOG, "item_id BIGINT, label STRING"))
    txns = parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT)
    candidates = prefs.candidate_items(prefs.to_ratings(prefs.build_preferences(txns)))
    stored = spark.createDataFrame(
        [(1, "OLD", 0.9), (3, "KEEP", 0.8), (99, "STALE", 0.7), (2, "OLD", None)], "user_id BIGINT, mcc STRING, rating DOUBLE"
    )
    store = OffersStore(spark, f"{scratch}/offers")
    store.ensure_initialized(stored)
    requests = [(1,), (99,), (2,), (1,)]
    landing = f"{scratch}/landing"
    for r in requests:
        spark.createDataFrame([r], "user_id BIGINT").selectExpr(
            "user_id", "current_timestamp() AS requested_at"
        ).coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_offer_requests(
        spark, landing, store, users, items, candidates, catalog, f"{scratch}/ckpt", files_per_trigger=1
    ).awaitTermination()
    all_requests = spark.createDataFrame(requests, "user_id BIGINT")
    wanted = all_requests.selectExpr("CAST(user_id AS INT) AS user_id")
    new = as_offer_rows(label_recommendations(top_k_by_user(users, items, candidates, wanted, 10), catalog))
    assert rows(store.current()) == rows(replace_offers(stored, all_requests, new))
    assert len(store.snapshots.committed()) == 1 + len(requests)
