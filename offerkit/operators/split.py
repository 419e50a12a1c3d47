"""Training / hold-out splits of the ratings for choosing the model rank.

Both methods decide each (user, item) row on its own, from a hash of the seed
and the pair, so the split is the same whatever the partitioning or row order
and needs no shuffle. ``random`` uses a 64-bit hash as a uniform draw;
``hash`` is a fixed, documented rule anyone can reproduce in SQL:

    hold-out  <=>  int(first 8 hex digits of md5('seed:user:item'), 16) % 10000 >= 9500
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holdout_bound(weights: tuple[float, float]) -> float:
    train, hold = weights
    if train < 0 or hold < 0 or train + hold <= 0:
        raise ValueError(f"split weights must be non-negative with a positive sum, got {weights}")
    return train / (train + hold)


def hashed_holdout_flag(seed: int, weights: tuple[float, float] = (9.5, 0.5)) -> Column:
    """The md5 rule: hold-out when the 8-hex-digit bucket mod 10000 is past the training share."""
    cut = round(_holdout_bound(weights) * 10_000)
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    )
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10_000
    return bucket >= cut


def random_holdout_flag(seed: int, weights: tuple[float, float] = (9.5, 0.5)) -> Column:
    """A seeded uniform draw per pair, independent of partitioning."""
    bound = _holdout_bound(weights)
    # 53 random bits from a 64-bit hash give a uniform double in [0, 1).
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id", "item_id"), 11)
    u = bits.cast("double") / float(2**53)
    return u >= bound


def split_ratings(
    ratings: DataFrame,
    weights: tuple[float, float] = (9.5, 0.5),
    seed: int = 0,
    method: str = "random",
) -> DataFrame:
    """The ratings with ``is_validation``; each row lands on exactly one side."""
    if method == "hash":
        flag = hashed_holdout_flag(seed, weights)
    elif method == "random":
        flag = random_holdout_flag(seed, weights)
    else:
        raise ValueError(f"unknown split method {method!r}; expected 'random' or 'hash'")
    return ratings.withColumn("is_validation", flag)


def scorable_holdout(split: DataFrame) -> DataFrame:
    """Hold-out rows whose user and item both occur in training rows.

    This is the row set every trained model can score; its size is the ``n`` of
    each rank trial on that split. Two semi-joins against the distinct training
    users and items.
    """
    train = split.where(~F.col("is_validation"))
    hold = split.where(F.col("is_validation"))
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return (
        hold.join(users, "user_id", "left_semi")
        .join(items, "item_id", "left_semi")
        .select("user_id", "item_id", "rating")
    )
