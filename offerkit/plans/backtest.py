"""Would the offers of a past date have met what customers bought afterwards?"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.als import EmptyRatings
from offerkit.operators.recommend import recommend_top_k
from offerkit.operators.selection import fit_best_model
from offerkit.plans.refresh import checked_ratings
from offerkit.plans.tables import Tables
from offerkit.session import new_work_dir

CUTS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1))


def popular_items(ratings: DataFrame, k: int = 10, ignore_user: int = 0) -> DataFrame:
    """The k items that most customers bought, whatever the customer; ties go to the lower id."""
    buyers = ratings.where(F.col("user_id") != ignore_user).groupBy("item_id").agg(F.count("*").alias("buyers"))
    return buyers.orderBy(F.col("buyers").desc(), "item_id").limit(k).select("item_id")


def backtest(
    txns: DataFrame, cuts: Sequence[date], run_dir: str, months: int = 3, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per cut: later purchases, and how many of them the model's offers and the most popular items meet.

    ``txns`` has user_id, item_id, txn_date and loaded_at. A model sees what was
    loaded before the cut. The purchases of the months after it are counted once for
    each customer and item, whenever they were loaded, for customers known at the
    cut. Each cut's split, rank trials with hold-out errors, and factors are kept
    under ``run_dir/<cut>``.
    """
    counted = None
    for cut in cuts:
        known = txns.where(F.col("loaded_at") < F.lit(cut)).select("user_id", "item_id")
        try:
            ratings = checked_ratings(known, f"{run_dir}/{cut}")
        except EmptyRatings:
            ratings = None
        hits = F.lit(0).cast("bigint")
        if ratings is None:
            row = txns.sparkSession.range(1).select(*(hits.alias(c) for c in ("customers", "purchases", "model_hits", "popular_hits")))
        else:
            fitted = fit_best_model(ratings, config, save_to=f"{run_dir}/{cut}/model")
            offers = recommend_top_k(fitted.user_factors, fitted.item_factors, ratings, None, config)
            until = F.add_months(F.lit(cut), months)
            later = txns.where((F.col("txn_date") >= F.lit(cut)) & (F.col("txn_date") < until))
            later = later.select("user_id", "item_id").distinct()
            later = later.join(ratings.select("user_id").distinct(), "user_id", "left_semi")
            popular = F.broadcast(popular_items(ratings, config.k, config.ignore_user))  # k rows
            row = (
                later.join(offers.select("user_id", "item_id", F.lit(1).alias("offered")), ["user_id", "item_id"], "left")
                .join(popular.withColumn("popular", F.lit(1)), "item_id", "left")
                .agg(
                    F.count_distinct("user_id").alias("customers"),
                    F.count("*").alias("purchases"),
                    F.count("offered").alias("model_hits"),
                    F.count("popular").alias("popular_hits"),
                )
            )
        row = row.select(F.lit(cut).alias("cut"), "*")
        counted = row if counted is None else counted.unionByName(row)
    return counted


def backtest_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers of three past dates against the purchases of the three months after each."""
    txns = Tables(spark, tables_dir).card_txns().select("user_id", "item_id", "txn_date", "loaded_at")
    return backtest(txns, CUTS, new_work_dir(spark, "backtest"))
