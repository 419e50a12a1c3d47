"""Keeping counts and preferences current as new transactions are loaded.

Counts are additive, so a new load is merged by summing its per-pair counts
into the stored ones: no history is re-read. Ratings are not additive: a new
category for a customer changes the divisor of all that customer's ratings.
So a load re-rates exactly the customers it touches and leaves every other
customer's stored rows as they were.

The stored preference table keeps ``purchases`` and ``breadth`` beside the
rating, which is all a later load needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.operators.preferences import purchase_counts, rate, with_user_breadth

PREFERENCE_STATE_COLUMNS = ["user_id", "item_id", "purchases", "breadth", "rating"]


def merge_counts(stored: DataFrame, batch_txns: DataFrame) -> DataFrame:
    """Stored (user_id, item_id, purchases) plus the load's per-pair counts.

    The load is aggregated first (map-side combined), then unioned with the
    stored counts and summed per pair, so an existing pair adds the load's
    count, a new pair is inserted and untouched pairs keep theirs.
    """
    batch = purchase_counts(batch_txns.select("user_id", "item_id"))
    return (
        stored.select("user_id", "item_id", "purchases")
        .unionByName(batch)
        .groupBy("user_id", "item_id")
        .agg(F.sum("purchases").cast("bigint").alias("purchases"))
    )


def preference_state(txns: DataFrame) -> DataFrame:
    """The stored preference table built from scratch: counts, breadth and rating per pair."""
    counted = with_user_breadth(purchase_counts(txns.select("user_id", "item_id")))
    return counted.select("user_id", "item_id", "purchases", "breadth", rate(counted))


def upsert_preferences(stored: DataFrame, batch_txns: DataFrame) -> DataFrame:
    """The stored preference table after a load.

    Customers without rows in the load keep their stored rows unchanged.
    For customers in the load, their stored counts and the load's counts are
    summed per pair, then breadth and every rating are recomputed.
    """
    batch = purchase_counts(batch_txns.select("user_id", "item_id"))
    touched = batch.select("user_id").distinct()
    kept = stored.join(touched, "user_id", "left_anti").select(*PREFERENCE_STATE_COLUMNS)
    merged = (
        stored.join(touched, "user_id", "left_semi")
        .select("user_id", "item_id", "purchases")
        .unionByName(batch)
        .groupBy("user_id", "item_id")
        .agg(F.sum("purchases").cast("bigint").alias("purchases"))
    )
    rerated = with_user_breadth(merged)
    rerated = rerated.select("user_id", "item_id", "purchases", "breadth", rate(rerated))
    return kept.unionByName(rerated)
