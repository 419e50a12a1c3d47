"""Purchases from a feed that delivers transactions with an id, some of them again or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_purchases(deliveries: DataFrame) -> DataFrame:
    """user_id and item_id of each transaction, in the version delivered last.

    The deliveries of one ``txn_id`` are versions of one transaction; the highest
    ``delivery_id`` wins. The aggregate keeps one version per task before the
    shuffle, so a transaction sent very often costs no more than others. A row
    without a ``txn_id`` is a transaction of its own and isn't grouped at all.
    """
    keyed = deliveries.where(F.col("txn_id").isNotNull())
    latest = keyed.groupBy("txn_id").agg(*(F.max_by(c, "delivery_id").alias(c) for c in ("user_id", "item_id")))
    alone = deliveries.where(F.col("txn_id").isNull())
    return latest.select("user_id", "item_id").unionByName(alone.select("user_id", "item_id"))
