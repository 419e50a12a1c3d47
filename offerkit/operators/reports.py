"""Reports a team running the offer refresh looks at: category reach, feed copies, offer changes.

All are grouped aggregates and joins; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_reach(txns: DataFrame, catalog: DataFrame, ignore_user: int = 0) -> DataFrame:
    """Per category id seen in the transactions or the catalog: reach and candidacy.

    item_id, in_catalog, buyers (distinct customers), purchases (rows),
    is_candidate (bought by someone other than ``ignore_user``). Purchases are
    combined map-side per (category, customer) before the distinct count, so a
    very active customer adds one row per category.
    """
    per_buyer = txns.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    bought = per_buyer.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("n").alias("purchases"),
        F.max(F.col("user_id") != ignore_user).alias("is_candidate"),
    )
    listed = catalog.select(F.col("item_id").cast("bigint").alias("item_id")).distinct().withColumn("in_catalog", F.lit(True))
    joined = bought.join(listed, "item_id", "full_outer")
    return joined.select(
        "item_id",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.col("is_candidate"), F.lit(False)).alias("is_candidate"),
    )


TXN_FIELDS = ["user_id", "last_name", "initial", "description", "amount", "vendor", "txn_date", "item_id", "category"]


def resent_copies_by_load_day(txns: DataFrame) -> DataFrame:
    """Per load day: rows, exact repeats, and re-sent copies with a later load time.

    Rows equal in every field but ``loaded_at`` are copies of one
    transaction (NULLs compare equal). In load order, the first row of such a
    group is the original, a row at a load time already seen is an exact
    repeat, and the first row at each later load time is a re-sent copy. Every
    row still counts as a purchase elsewhere; this only measures the feed.

    No window or join runs per group, so one transaction copied a huge
    number of times cannot pile into one task. Per load day:
    exact repeats = rows - distinct (group, load time) pairs, and
    re-sent copies = distinct (group, load time) pairs - groups first loaded that day.
    Both are map-side-combined aggregates of one shuffle, in which a 128-bit hash
    stands for a transaction's fields.
    """
    day = F.to_date("loaded_at")
    # Hashes skip NULLs, so which fields are NULL is hashed too.
    fields = [*TXN_FIELDS, *(F.col(c).isNull() for c in TXN_FIELDS)]
    hashed = txns.select(
        F.xxhash64(*fields).alias("hash"), F.xxhash64(F.lit(1), *fields).alias("second_hash"), "loaded_at"
    )
    per_time = hashed.groupBy("hash", "second_hash", "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    times = per_time.groupBy(day.alias("load_day")).agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_times")
    )
    # Every c is positive, but a plan that reads it shares the shuffle with the one above.
    first = F.min(F.when(F.col("c") > 0, F.col("loaded_at")))
    firsts = (
        per_time.groupBy("hash", "second_hash")
        .agg(first.alias("loaded_at"))
        .groupBy(day.alias("load_day"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    joined = times.join(firsts, "load_day", "left")
    return joined.select(
        "load_day",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_times")).cast("bigint").alias("exact_repeats"),
        (F.col("distinct_times") - F.coalesce(F.col("firsts"), F.lit(0))).cast("bigint").alias("resent_copies"),
    )


def offer_changes(old_offers: DataFrame, new_offers: DataFrame, requested: DataFrame) -> DataFrame:
    """Per distinct requested customer: how a refresh changes their offers.

    user_id, old_rows, new_rows, and the distinct labels kept (in both),
    dropped (old only) and added (new only). Customers with no old or no new
    offers appear with zeros.
    """
    users = requested.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    old = old_offers.select(F.col("user_id").cast("bigint").alias("user_id"), "mcc").join(users, "user_id", "left_semi")
    new = new_offers.select(F.col("user_id").cast("bigint").alias("user_id"), "mcc")
    counts_old = old.groupBy("user_id").agg(F.count(F.lit(1)).alias("old_rows"))
    counts_new = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("new_rows"))
    labels = (
        old.where(F.col("mcc").isNotNull()).select("user_id", "mcc", F.lit(1).alias("o"), F.lit(0).alias("n"))
        .unionByName(new.where(F.col("mcc").isNotNull()).select("user_id", "mcc", F.lit(0).alias("o"), F.lit(1).alias("n")))
        .groupBy("user_id", "mcc")
        .agg(F.max("o").alias("o"), F.max("n").alias("n"))
        .groupBy("user_id")
        .agg(
            F.count(F.when((F.col("o") == 1) & (F.col("n") == 1), 1)).alias("kept_labels"),
            F.count(F.when((F.col("o") == 1) & (F.col("n") == 0), 1)).alias("dropped_labels"),
            F.count(F.when((F.col("o") == 0) & (F.col("n") == 1), 1)).alias("added_labels"),
        )
    )
    out = users.join(counts_old, "user_id", "left").join(counts_new, "user_id", "left").join(labels, "user_id", "left")
    return out.select(
        "user_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("old_rows", "new_rows", "kept_labels", "dropped_labels", "added_labels")
        ],
    )
