"""Scoring (customer, category) pairs with a factor model, and hold-out error.

A factor model is two tables, ``user_factors`` and ``item_factors``, each
``id INT, features ARRAY<FLOAT|DOUBLE>`` as written by Spark's ALS. A score is
the dot product of the two vectors, computed in double. A pair whose user or
item has no vector gives no row (the table form of ``coldStartStrategy="drop"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    products = F.zip_with(a.cast("array<double>"), b.cast("array<double>"), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def _factor_side(factors: DataFrame, key: str, name: str) -> DataFrame:
    return factors.select(F.col("id").cast("int").alias(key), F.col("features").alias(name))


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """user_id, item_id, score (plus any other columns of ``pairs``) for pairs the model knows.

    Two inner equi-joins; the item side is the smaller one and AQE broadcasts
    it when its measured size allows.
    """
    users = _factor_side(user_factors, "user_id", "_uf")
    items = _factor_side(item_factors, "item_id", "_if")
    extra = [c for c in pairs.columns if c not in ("user_id", "item_id")]
    return (
        pairs.join(users, "user_id")
        .join(items, "item_id")
        .select("user_id", "item_id", *extra, dot(F.col("_uf"), F.col("_if")).alias("score"))
    )


def match_predictions(holdout: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Hold-out ratings beside the model's score; rows it cannot score drop out."""
    return score_pairs(holdout.select("user_id", "item_id", "rating"), user_factors, item_factors).select(
        "user_id", "item_id", "rating", "score"
    )


def mean_squared_error(matched: DataFrame) -> DataFrame:
    """One row: n = matched rows, mse = mean of (score - rating)^2, NULL if n = 0 or not finite."""
    err = (F.col("score") - F.col("rating")) * (F.col("score") - F.col("rating"))
    agg = matched.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("_mse"))
    finite = F.col("_mse").isNotNull() & ~F.isnan("_mse") & (F.abs("_mse") != float("inf"))
    return agg.select(F.col("n").cast("bigint"), F.when(finite, F.col("_mse")).alias("mse"))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Removes repeated (user, item, score) rows, as produced by repeated candidates."""
    return scores.select("user_id", "item_id", "score").distinct()


def hit_rate_at_k(top: DataFrame, holdout: DataFrame, k: int = 10) -> DataFrame:
    """Ranking quality of top-k lists against held-out purchases: one row.

    ``top``: user_id, position, item_id of the evaluated users' lists (built
    from training only); ``holdout``: user_id, item_id of held-out pairs.
    Users are those with a list and at least one held-out pair. hits = held-out
    pairs found in the user's top k; precision = hits / (users * k); recall =
    hits / held-out pairs of those users. NULL ratios when there is no user.
    """
    lists = top.where(F.col("position") <= k).select("user_id", "item_id")
    held = holdout.select("user_id", "item_id").distinct()
    # Every evaluated user has at least one held-out pair, so counting the users
    # of the marked held-out pairs counts the evaluated users.
    held = held.join(lists.select("user_id").distinct(), "user_id", "left_semi")
    marked = held.join(lists.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
    counts = marked.agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("holdout_pairs"),
        F.count("hit").alias("hits"),
    )
    return counts.select(
        "users",
        "holdout_pairs",
        "hits",
        F.when(F.col("users") > 0, F.col("hits") / (F.col("users") * F.lit(k))).alias("precision_at_k"),
        F.when(F.col("holdout_pairs") > 0, F.col("hits") / F.col("holdout_pairs")).alias("recall_at_k"),
    )
