"""The stored offers table: delete, append and replace a customer's offers.

An offer row is (user_id, mcc, rating), where ``mcc`` is the category label.
The table has no key; repeated rows and NULL ratings are kept as they are.

Replacing is "every row of an unrequested customer, plus the new rows". It is
computed in full before anything changes and published as one snapshot, so a
reader never sees a customer with both old and new offers. Deletion goes by
the *requested* ids, not by the ids that got new rows: a requested customer
without new offers ends with none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.sinks.snapshots import SnapshotTable

OFFER_COLUMNS = ["user_id", "mcc", "rating"]


def offer_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("mcc").cast("string").alias("mcc"),
        F.col("rating").cast("double").alias("rating"),
    )


def delete_offers(offers: DataFrame, users: DataFrame) -> DataFrame:
    """Offers of customers not in ``users`` (anti-join on the distinct requested ids)."""
    requested = users.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    return offer_rows(offers).join(requested, "user_id", "left_anti").select(*OFFER_COLUMNS)


def append_offers(offers: DataFrame, new: DataFrame) -> DataFrame:
    """Existing offers untouched plus every new row; nothing is updated or de-duplicated."""
    return offer_rows(offers).unionByName(offer_rows(new))


def replace_offers(offers: DataFrame, users: DataFrame, new: DataFrame) -> DataFrame:
    """Offers with each requested customer's rows replaced by their new rows."""
    return delete_offers(offers, users).unionByName(offer_rows(new))


def request_tag(users: DataFrame, label: str = "replace") -> str:
    """An order-insensitive fingerprint of a request set, used as the run tag.

    Two runs over the same distinct requested ids get the same tag, so a
    restarted run recognises its own finished publication.
    """
    row = (
        users.select(F.col("user_id").cast("bigint").alias("u"))
        .distinct()
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("u").cast("decimal(38,0)")).alias("h"),
        )
        .first()
    )
    return f"{label}:{row['n']}:{row['h']}"


class OffersStore:
    """An offers table kept as committed snapshots under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.snapshots = SnapshotTable(spark, root)

    def current(self) -> DataFrame:
        return self.snapshots.read()

    def ensure_initialized(self, seed_rows: DataFrame) -> None:
        """Publishes ``seed_rows`` as the first snapshot if the store is empty."""
        if self.snapshots.latest() is None:
            self.snapshots.publish(offer_rows(seed_rows), tag="initial")

    def replace(self, users: DataFrame, new: DataFrame, run_id: str | None = None) -> DataFrame:
        """Replaces the requested customers' offers in one published step.

        ``run_id`` names the run: a restart with the same id that finds its
        snapshot committed returns it instead of applying the change again.
        Without one, the tag is the request fingerprint plus the snapshot the
        change is based on.
        """
        tag = run_id or f"{request_tag(users)}:base={self.snapshots.latest()}"
        return self.snapshots.update(tag, lambda offers: replace_offers(offers, users, new))

    def delete(self, users: DataFrame, run_id: str | None = None) -> DataFrame:
        """Removes the requested customers' offers in one published step.

        Without ``run_id`` the tag is the request fingerprint plus the base
        snapshot, so a later delete of the same customers still runs.
        """
        tag = run_id or f"{request_tag(users, 'delete')}:base={self.snapshots.latest()}"
        return self.snapshots.update(tag, lambda offers: delete_offers(offers, users))

    def append(self, new: DataFrame, run_id: str) -> DataFrame:
        """Adds rows in one published step; ``run_id`` makes a restarted append take effect once."""
        return self.snapshots.update(run_id, lambda offers: append_offers(offers, new))
