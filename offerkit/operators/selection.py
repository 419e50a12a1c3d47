"""Choosing the factorisation rank on a hold-out split, and the refit.

Each candidate rank is trained on the same training rows and measured by the
mean squared error of its scores against the hold-out ratings it can score.
The lowest error wins; the comparison is strict, so the earliest trial wins a
tie, and when no trial has an error the first rank is used. The chosen rank
is then refitted on all ratings.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.als import model_factors, save_factors, stored_factors, train_als
from offerkit.operators.scoring import match_predictions, mean_squared_error
from offerkit.operators.split import split_ratings
from offerkit.sinks.snapshots import SnapshotTable

TRIALS_SCHEMA = StructType(
    [
        StructField("trial", IntegerType(), False),
        StructField("rank", IntegerType(), False),
        StructField("n", LongType(), False),
        StructField("mse", DoubleType(), True),
    ]
)


def select_rank(trials: DataFrame) -> DataFrame:
    """Adds ``chosen``: the lowest mse strictly below every earlier trial; trial 1 if none has one.

    Trials are a handful of metric rows, so the window over all of them is one
    small partition.
    """
    everything = Window.partitionBy(F.lit(1))
    best = F.min("mse").over(everything)
    first_best = F.min(F.when(F.col("mse") == best, F.col("trial"))).over(everything)
    first_trial = F.min("trial").over(everything)
    chosen = F.when(best.isNull(), F.col("trial") == first_trial).otherwise(F.col("trial") == first_best)
    return trials.withColumn("chosen", chosen.cast(BooleanType()))


def evaluate_ranks(
    split: DataFrame, config: OfferConfig = DEFAULT_CONFIG, ranks: tuple[int, ...] | None = None
) -> DataFrame:
    """One metric row per rank trial: trial, rank, n, mse (n = 0 and NULL when nothing is scorable,
    as when every rating is held out).

    ``split`` carries ``is_validation``. All trials use the same training rows,
    which are persisted across the fits. Trials are independent, so up to
    ``config.trial_parallelism`` of them run as concurrent Spark jobs, as
    Spark ML's model-selection tools do; each keeps its own seed, so the
    result does not depend on the concurrency. Only metric rows reach the
    driver.
    """
    spark = split.sparkSession
    ranks = tuple(ranks or config.ranks)
    train = split.where(~F.col("is_validation")).select("user_id", "item_id", "rating").persist()
    hold = split.where(F.col("is_validation")).select("user_id", "item_id", "rating")

    def trial(numbered: tuple[int, int]) -> tuple[int, int, int, float | None]:
        number, rank = numbered
        if not trainable:
            return number, rank, 0, None
        users, items = model_factors(train_als(train, rank, config))
        metric = mean_squared_error(match_predictions(hold, users, items)).first()
        return number, rank, int(metric["n"]), metric["mse"]

    try:
        trainable = train.count() > 0
        workers = max(1, min(config.trial_parallelism, len(ranks)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            rows = list(pool.map(trial, enumerate(ranks, start=1)))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


@dataclass
class FittedModel:
    """The refitted model with the evidence behind its rank."""

    rank: int
    user_factors: DataFrame
    item_factors: DataFrame
    trials: DataFrame
    split: DataFrame


def fit_best_model(
    ratings: DataFrame,
    config: OfferConfig = DEFAULT_CONFIG,
    save_to: str | None = None,
) -> FittedModel:
    """Splits, selects the rank, and refits it on all ratings.

    With ``save_to``, the split, the trials and the final factors are written
    there and returned read back, so later steps read stored tables rather
    than recomputing training lineage. Repeating a stopped call with the same
    ``save_to`` reuses what it had finished.
    """
    spark: SparkSession = ratings.sparkSession

    def stage(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return SnapshotTable(spark, f"{save_to}/{name}").once(make) if save_to else make()

    ratings = ratings.select("user_id", "item_id", "rating").persist()
    try:
        split = stage("split", lambda: split_ratings(ratings, config.split_weights, config.seed, config.split_method))
        trials = stage("trials", lambda: select_rank(evaluate_ranks(split, config)).coalesce(1))
        rank = trials.where("chosen").first()["rank"]
        factors = stored_factors(spark, f"{save_to}/model") if save_to else None
        if factors is None:
            factors = model_factors(train_als(ratings, rank, config))
            if save_to:
                factors = save_factors(*factors, f"{save_to}/model")
        return FittedModel(rank, *factors, trials, split)
    finally:
        ratings.unpersist()
