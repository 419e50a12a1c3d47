"""From transactions to implicit preferences and training ratings.

A customer's preference for a merchant category is the number of times they
bought in it divided by the number of distinct categories they bought in.
It is not a share: it exceeds 1 when one category was bought more often than
the customer has categories. Every transaction row counts, repeats and
refunds included, because the feed has no transaction key.

The plan is one partial/final hash aggregate on (customer, category) followed
by a window on customer over the already-aggregated pairs. The aggregate is
combined map-side, so a customer holding a large share of all rows (a fleet
card) only reaches the window as one row per category it bought, which is
bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def purchase_counts(txns: DataFrame) -> DataFrame:
    """Rows per (user_id, item_id): user_id, item_id, purchases."""
    return txns.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("purchases"))


def with_user_breadth(counts: DataFrame) -> DataFrame:
    """Adds ``breadth``, the number of distinct items of each user."""
    by_user = Window.partitionBy("user_id")
    return counts.withColumn("breadth", F.count(F.lit(1)).over(by_user))


def rate(counts_with_breadth: DataFrame) -> Column:
    return (F.col("purchases").cast("double") / F.col("breadth").cast("double")).alias("rating")


def build_preferences(txns: DataFrame, keep_counts: bool = False) -> DataFrame:
    """user_id, item_id, rating = purchases / breadth (plus the counts if asked)."""
    counted = with_user_breadth(purchase_counts(txns))
    cols = ["user_id", "item_id"]
    if keep_counts:
        cols += ["purchases", "breadth"]
    return counted.select(*cols, rate(counted))


def narrow_id(col: str) -> Column:
    """The id as a 32-bit integer; fails the job, naming the value, if it does not fit.

    The check does not rely on ANSI mode: an out-of-range id raises whatever
    the session's cast settings are.
    """
    c = F.col(col)
    return (
        F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{col} does not fit in 32 bits: "), c.cast("string")))
        )
        .cast("int")
        .alias(col)
    )


def check_narrow_ids(rows: DataFrame, *cols: str) -> int:
    """Counts the rows; raises ValueError, naming the id, if one of them does not fit in 32 bits.

    One global aggregate over the id columns, without a shuffle. Use it before a
    job writes anything.
    """
    ends = [end(c).alias(f"{name}_{c}") for c in cols for name, end in (("least", F.min), ("most", F.max))]
    found = rows.agg(F.count(F.lit(1)).alias("n"), *ends).first()
    for c in cols:
        for value in (found[f"least_{c}"], found[f"most_{c}"]):
            if value is not None and not INT_MIN <= value <= INT_MAX:
                raise ValueError(f"{c} does not fit in 32 bits: {value}")
    return found["n"]


def require_narrow_ids(rows: DataFrame, *cols: str) -> DataFrame:
    """The same rows; fails the job if an id does not fit in 32 bits.

    The check is a filter, so it also runs when the ids themselves are not read.
    """
    for col in cols:
        rows = rows.where(narrow_id(col).isNotNull() | F.col(col).isNull())
    return rows


def to_ratings(preferences: DataFrame) -> DataFrame:
    """Training ratings: user_id INT, item_id INT, rating DOUBLE."""
    checked = require_narrow_ids(preferences, "user_id", "item_id")
    return checked.select(narrow_id("user_id"), narrow_id("item_id"), "rating")


def user_item_pairs(ratings: DataFrame) -> DataFrame:
    """The (user, item) pairs of the ratings."""
    return ratings.select("user_id", "item_id")


def candidate_items(ratings: DataFrame, ignore_user: int = 0) -> DataFrame:
    """Items bought by some user other than ``ignore_user``, once each.

    Items nobody else bought never qualify; the ignored user still trains the
    model and can receive offers.
    """
    return ratings.where(F.col("user_id") != ignore_user).select("item_id").distinct()


def drop_purchased(pairs: DataFrame, bought: DataFrame) -> DataFrame:
    """Pairs whose user never bought the item (anti-join on user and item)."""
    return pairs.join(bought.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
