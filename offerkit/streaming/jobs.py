"""Structured Streaming jobs over arriving files.

All jobs read a folder that files land in (``maxFilesPerTrigger`` bounds a
micro-batch) and keep their output exactly-once:

* Feed lines: appended with Spark's file sink, whose metadata log lists only
  the files of committed batches, so a retried batch is never seen twice.
* Counts, preferences and offers: ``foreachBatch`` publishes a new snapshot
  of the stored table tagged with the ids of the stream and the batch (see
  ``offerkit.sinks.snapshots``). A batch replayed after a stop finds its tag
  committed and does nothing, and a snapshot left half-written by the stop
  is never read.

No watermark is set: late rows are counted like any other, because the
tables are totals over all time, not windows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.incremental import merge_counts, preference_state, upsert_preferences
from offerkit.operators.preferences import purchase_counts
from offerkit.operators.ranking import as_offer_rows, label_recommendations, prepare_candidates, top_k_for
from offerkit.sinks.offers import OffersStore
from offerkit.sinks.snapshots import SnapshotTable
from offerkit.sources.transactions import LINE_SCHEMA, sort_lines

CARD_TXN_SCHEMA = (
    "user_id BIGINT, last_name STRING, initial STRING, description STRING, amount DOUBLE, vendor STRING, "
    "txn_date DATE, item_id BIGINT, category STRING, loaded_at TIMESTAMP"
)
REQUEST_SCHEMA = "user_id BIGINT, requested_at TIMESTAMP"


def _file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_feed_lines(
    spark: SparkSession,
    source_dir: str,
    layout: str,
    lines_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Validates and types feed lines as files arrive.

    Each file is read and parsed once. Accepted transactions and rejected
    lines, with reason and raw text, go to ``lines_dir`` in one write,
    partitioned by status; ``read_sorted_lines`` reads them apart. Spark's file
    sink lists the files of finished batches only, so neither side sees a batch
    twice, or without the other side, even if it is retried after a failure.
    """
    lines = _file_stream(spark, source_dir, LINE_SCHEMA, files_per_trigger)
    writer = sort_lines(lines, layout).writeStream.format("parquet").partitionBy("status").option("path", lines_dir)
    return _run(writer, checkpoint, available_now)


def _each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Runs ``handle`` with every batch and a tag that no batch of another stream has.

    The stream's id is kept in its checkpoint, so a replayed batch has the same tag.
    """
    stream_id: Future[str] = Future()

    def tagged(batch: DataFrame, batch_id: int) -> None:
        handle(batch, f"stream-{stream_id.result()}-batch-{batch_id}")

    try:
        query = _run(stream.writeStream.foreachBatch(tagged), checkpoint, available_now)
    except BaseException as failure:
        stream_id.set_exception(failure)
        raise
    stream_id.set_result(query.id)
    return query


def _refuse_repeated_source(table: SnapshotTable, checkpoint: str, new_source: bool) -> None:
    if not new_source and table.latest() is not None and not table.exists(checkpoint):
        raise ValueError(
            f"{table.root} holds data, but {checkpoint} is new and would add every file of the source again; "
            "pass new_source=True if the table has none of them"
        )


def stream_purchase_counts(
    spark: SparkSession,
    source_dir: str,
    counts_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    new_source: bool = False,
) -> StreamingQuery:
    """Keeps a stored (user_id, item_id, purchases) table current, one snapshot per batch.

    A new checkpoint on a table with data is refused unless ``new_source`` says
    that the table has none of the source's files yet.
    """
    table = SnapshotTable(spark, counts_dir)
    _refuse_repeated_source(table, checkpoint, new_source)

    def handle(batch: DataFrame, tag: str) -> None:
        ids = batch.select("user_id", "item_id")
        table.update(tag, lambda counts: purchase_counts(ids) if counts is None else merge_counts(counts, ids))

    stream = _file_stream(spark, source_dir, CARD_TXN_SCHEMA, files_per_trigger)
    return _each_batch(stream, handle, checkpoint, available_now)


def stream_preferences(
    spark: SparkSession,
    source_dir: str,
    preferences_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    new_source: bool = False,
) -> StreamingQuery:
    """Keeps a stored preference table current; each batch re-rates the customers it touches.

    ``new_source`` is as for ``stream_purchase_counts``.
    """
    table = SnapshotTable(spark, preferences_dir)
    _refuse_repeated_source(table, checkpoint, new_source)

    def handle(batch: DataFrame, tag: str) -> None:
        ids = batch.select("user_id", "item_id")
        table.update(tag, lambda stored: preference_state(ids) if stored is None else upsert_preferences(stored, ids))

    stream = _file_stream(spark, source_dir, CARD_TXN_SCHEMA, files_per_trigger)
    return _each_batch(stream, handle, checkpoint, available_now)


def stream_offer_requests(
    spark: SparkSession,
    source_dir: str,
    store: OffersStore,
    user_factors: DataFrame,
    item_factors: DataFrame,
    candidates: DataFrame,
    catalog: DataFrame,
    checkpoint: str,
    config: OfferConfig = DEFAULT_CONFIG,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Serves offer requests as they arrive with a fixed model.

    Each batch's distinct requested customers get their stored offers
    replaced by their labelled top k, published as one snapshot per batch.
    """
    # The model is fixed, so its candidate vectors are checked and broadcast once.
    prepared = prepare_candidates(item_factors, candidates, config.max_broadcast_items)
    vectors = user_factors.select("id", "features")

    def handle(batch: DataFrame, tag: str) -> None:
        if store.snapshots.find_tag(tag) is not None:
            return
        users = batch.select("user_id").distinct().persist()
        try:
            wanted = users.where("user_id BETWEEN -2147483648 AND 2147483647").selectExpr("CAST(user_id AS INT) AS id")
            top = top_k_for(vectors.join(wanted, "id", "left_semi"), prepared, config.k)
            new = as_offer_rows(label_recommendations(top, catalog))
            store.replace(users, new, run_id=tag)
        finally:
            users.unpersist()

    stream = _file_stream(spark, source_dir, REQUEST_SCHEMA, files_per_trigger)
    return _each_batch(stream, handle, checkpoint, available_now)
