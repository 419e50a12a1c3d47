"""The whole offer refresh, and the model jobs it is built from.

Refresh: transactions -> preferences -> 32-bit ratings (checked before any
write) -> rank selection on a hold-out split -> refit on all ratings ->
labelled top k for the requested customers -> one published replacement of
their stored offers.

Every stage that later stages depend on is written under the run folder in
the shared checkpoint location (ratings, split, trials, factors, new offers)
and read back, so a lost executor recomputes at most one stage, and the
evidence behind the chosen rank is kept. The offers target only changes in
the final publish, which is atomic and tagged with the run id: a restarted
run that finds its publication committed returns it instead of applying the
change twice, and an unfinished publication is never read. A run that stopped
earlier goes on if it is called again with the same run folder: finished stages
are read, the others are made anew. So each run needs a folder of its own.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.als import EmptyRatings, factors_long, model_factors, save_factors, train_als
from offerkit.operators.preferences import build_preferences, check_narrow_ids, narrow_id, to_ratings
from offerkit.operators.ranking import as_offer_rows, top_k_by_user
from offerkit.operators.recommend import recommend, recommend_top_k
from offerkit.operators.scoring import hit_rate_at_k
from offerkit.operators.selection import evaluate_ranks as run_trials
from offerkit.operators.selection import fit_best_model as fit_and_select
from offerkit.operators.split import split_ratings
from offerkit.plans.feed_jobs import PURCHASE_IDS, accepted_with_quarantine, stage_lines
from offerkit.plans.tables import Tables
from offerkit.session import new_work_dir
from offerkit.sinks.offers import OffersStore, request_tag
from offerkit.sinks.snapshots import SnapshotTable
from offerkit.sources.transactions import layout_of, read_text_lines

# Equivalent SQL of the delete step: every stored offer of a customer who was not requested.
DELETE_OFFERS_SQL = """
SELECT user_id, mcc, rating FROM offers
WHERE user_id NOT IN (SELECT DISTINCT user_id FROM offer_requests)
"""


def checked_ratings(txns: DataFrame, run_dir: str) -> DataFrame:
    """Preferences as 32-bit ratings, validated and then written under the run folder.

    Fails before anything is written when there is no transaction (so no
    preference) or an id does not fit in 32 bits; the error names the
    smallest or largest id. The check is one global min/max/count over the
    two id columns, without a shuffle. Ratings that an earlier call has finished
    in the same run folder are returned as they are.
    """
    table = SnapshotTable(txns.sparkSession, f"{run_dir}/ratings")
    if table.latest() is not None:
        return table.read()
    if not check_narrow_ids(txns, "user_id", "item_id"):
        raise EmptyRatings("no preference rows: the transactions are empty")
    return table.once(lambda: to_ratings(build_preferences(txns.select("user_id", "item_id"))))


def _int_users(requests: DataFrame) -> DataFrame:
    return requests.select(narrow_id("user_id")).distinct()


def refresh_offers_run(
    txns: DataFrame,
    catalog: DataFrame,
    requests: DataFrame,
    store: OffersStore,
    run_dir: str,
    config: OfferConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
    seed_offers: DataFrame | None = None,
) -> DataFrame:
    """Runs the refresh and returns the published offers table.

    ``requests`` holds ``user_id`` (repeats allowed); ``catalog`` is
    ``item_id, label``; ``store`` the offers target. With ``run_id``, a
    restart of the same run after its publication returns that publication.
    An empty store starts with ``seed_offers``, written after all input is checked:
    an id outside 32 bits, in whichever input, fails the run before it writes anything.
    """
    if run_id is not None:
        done = store.snapshots.find_tag(run_id)
        if done is not None:
            return store.snapshots.read(done)
    check_narrow_ids(catalog, "item_id")
    check_narrow_ids(requests, "user_id")
    ratings = checked_ratings(txns, run_dir)
    if seed_offers is not None:
        store.ensure_initialized(seed_offers)
    fitted = fit_and_select(ratings, config, save_to=f"{run_dir}/model")

    def new_offers() -> DataFrame:
        users = _int_users(requests)
        return as_offer_rows(recommend(fitted.user_factors, fitted.item_factors, ratings, users, catalog, config))

    new = SnapshotTable(txns.sparkSession, f"{run_dir}/new_offers").once(new_offers)
    return store.replace(requests.select("user_id"), new, run_id)


def refresh_from_files(
    spark: SparkSession,
    transactions: str,
    layout: str,
    catalog: DataFrame,
    requests: DataFrame,
    store: OffersStore,
    run_dir: str,
    config: OfferConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
    seed_offers: DataFrame | None = None,
) -> DataFrame:
    """The refresh from raw feed files, as the command line starts it; returns the offers table.

    The requested and the catalog ids are checked before the feed is read. Rejected
    lines are kept under ``run_dir/staged_lines`` with file, line number and reason.
    Without any requested customer, the offers stay as they are.
    """
    check_narrow_ids(catalog, "item_id")
    if not check_narrow_ids(requests, "user_id"):
        if seed_offers is not None:
            store.ensure_initialized(seed_offers)
        return store.current()
    lines = read_text_lines(spark, transactions)
    txns, _ = stage_lines(lines, layout_of(layout), f"{run_dir}/staged_lines/{uuid.uuid4().hex}", PURCHASE_IDS)
    return refresh_offers_run(txns, catalog, requests, store, run_dir, config, run_id, seed_offers)


def _refresh_tables(spark: SparkSession, tables: Tables, txns: DataFrame, config: OfferConfig) -> DataFrame:
    """The refresh in a new folder, which holds the offers store and what the run leaves behind."""
    folder = new_work_dir(spark, "refresh")
    logging.getLogger(__name__).info("refreshing offers in %s", folder)
    store = OffersStore(spark, f"{folder}/offers")
    return refresh_offers_run(
        txns, tables.catalog(), tables.requested_users(), store, f"{folder}/run", config, seed_offers=tables.offers()
    )


def refresh_offers(spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole job on a folder of tables, publishing into a new offers store seeded from ``offers``."""
    tables = Tables(spark, tables_dir)
    return _refresh_tables(spark, tables, tables.purchases(), config)


def refresh_offers_from_lines(
    spark: SparkSession, tables_dir: str, layout: str, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The refresh fed by raw feed lines of one layout; rejected lines are quarantined."""
    tables = Tables(spark, tables_dir)
    lay = layout_of(layout)
    lines = tables.wide_lines() if lay.name == "wide" else tables.compact_lines()
    return _refresh_tables(spark, tables, accepted_with_quarantine(lines, lay, spark, PURCHASE_IDS), config)


def refresh_offers_from_wide_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh fed by the wide card-feed lines."""
    return refresh_offers_from_lines(spark, tables_dir, "wide")


def refresh_offers_from_compact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh fed by the compact legacy-extract lines (LF or CRLF)."""
    return refresh_offers_from_lines(spark, tables_dir, "compact")


def train_implicit_als(spark: SparkSession, tables_dir: str, rank: int = 10) -> DataFrame:
    """Implicit ALS at one rank on all ratings; the factors are saved and returned as side, id, features."""
    run_dir = new_work_dir(spark, "train")
    ratings = checked_ratings(Tables(spark, tables_dir).purchases(), run_dir)
    users, items = save_factors(*model_factors(train_als(ratings, rank)), f"{run_dir}/model")
    return factors_long(users, items)


def evaluate_ranks(spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG) -> DataFrame:
    """One hold-out error per candidate rank, all on one split; the split sizes are saved with it."""
    run_dir = new_work_dir(spark, "evaluate")
    ratings = checked_ratings(Tables(spark, tables_dir).purchases(), run_dir)
    split_ratings(ratings, config.split_weights, config.seed, config.split_method).write.parquet(
        f"{run_dir}/split"
    )
    split = spark.read.parquet(f"{run_dir}/split")
    split.groupBy("is_validation").count().write.parquet(f"{run_dir}/split_sizes")
    trials = run_trials(split, config)
    trials.write.parquet(f"{run_dir}/trials")
    return spark.read.parquet(f"{run_dir}/trials")


def fit_best_model(spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rank trials with the chosen one marked; the split, trials and refitted factors are saved."""
    run_dir = new_work_dir(spark, "fit")
    ratings = checked_ratings(Tables(spark, tables_dir).purchases(), run_dir)
    return fit_and_select(ratings, config, save_to=f"{run_dir}/model").trials


def recommend_with_trained_model(
    spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Labelled top ten per requested customer from a rank-10 model on all ratings, without selection."""
    tables = Tables(spark, tables_dir)
    run_dir = new_work_dir(spark, "recommend")
    ratings = checked_ratings(tables.purchases(), run_dir)
    users, items = save_factors(*model_factors(train_als(ratings, 10, config)), f"{run_dir}/model")
    return recommend(users, items, ratings, _int_users(tables.requested_users()), tables.catalog(), config)


def recommend_new_categories_trained(
    spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Labelled top ten of categories each requested customer has not bought yet, from the refitted model."""
    tables = Tables(spark, tables_dir)
    run_dir = new_work_dir(spark, "recommend-new")
    ratings = checked_ratings(tables.purchases(), run_dir)
    fitted = fit_and_select(ratings, config, save_to=f"{run_dir}/model")
    return recommend(
        fitted.user_factors,
        fitted.item_factors,
        ratings,
        _int_users(tables.requested_users()),
        tables.catalog(),
        config,
        exclude_purchased=True,
    )


def recommend_for_all_customers_trained(
    spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Top ten candidates for every customer from the selected and refitted model, written as a table."""
    run_dir = new_work_dir(spark, "recommend-all")
    ratings = checked_ratings(Tables(spark, tables_dir).purchases(), run_dir)
    fitted = fit_and_select(ratings, config, save_to=f"{run_dir}/model")
    top = recommend_top_k(fitted.user_factors, fitted.item_factors, ratings, None, config)
    top.write.parquet(f"{run_dir}/top")
    return spark.read.parquet(f"{run_dir}/top")


def holdout_hit_rate_trained(
    spark: SparkSession, tables_dir: str, config: OfferConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Precision and recall at k of the selected rank on its own hold-out split.

    The rank chosen by the trials is refitted on the training rows only. Each
    hold-out customer known to training gets a top k among the items seen in
    training, without the categories they bought in training, and the lists
    are scored against their held-out purchases.
    """
    run_dir = new_work_dir(spark, "hit-rate")
    ratings = checked_ratings(Tables(spark, tables_dir).purchases(), run_dir)
    fitted = fit_and_select(ratings, config, save_to=f"{run_dir}/model")
    train = fitted.split.where(~F.col("is_validation")).select("user_id", "item_id", "rating")
    hold = fitted.split.where(F.col("is_validation")).select("user_id", "item_id")
    users, items = model_factors(train_als(train, fitted.rank, config))
    top = top_k_by_user(
        users,
        items,
        train.select("item_id").distinct(),
        hold.select("user_id").distinct(),
        config.k,
        config.max_broadcast_items,
        bought=train.select("user_id", "item_id"),
    )
    return hit_rate_at_k(top, hold, config.k)


def delete_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes every stored offer of the requested customers, published as one snapshot."""
    tables = Tables(spark, tables_dir)
    store = OffersStore(spark, new_work_dir(spark, "offers"))
    store.ensure_initialized(tables.offers())
    requests = tables.requested_users()
    return store.delete(requests, request_tag(requests, "delete"))

