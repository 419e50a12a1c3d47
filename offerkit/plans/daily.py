"""New offers between two fits, for the customers who bought something since.

The category vectors of the last fit stay as they are. A customer with new
purchases gets the vector that fits all their purchases best, as in a half step of
the training, whether or not they were known before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.als import solve_half_step, stored_factors, update_user_factors
from offerkit.operators.preferences import build_preferences, candidate_items, check_narrow_ids, to_ratings
from offerkit.operators.ranking import as_offer_rows, label_recommendations, top_k_by_user
from offerkit.sinks.offers import OffersStore


def refresh_changed_customers(
    txns: DataFrame,
    changed: DataFrame,
    catalog: DataFrame,
    store: OffersStore,
    model_path: str,
    config: OfferConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
) -> DataFrame:
    """Updates the vectors and replaces the offers of the customers in ``changed``; returns the offers table.

    ``txns`` holds all purchases (user_id, item_id), ``model_path`` what
    ``save_factors`` wrote. Categories without a saved vector neither count as
    purchases nor are offered before the next fit. A changed customer who bought
    nothing else ends without a vector and without offers. Both tables change in one
    step each, once per ``run_id``.
    """
    spark = txns.sparkSession
    factors = stored_factors(spark, model_path)
    if factors is None:
        raise FileNotFoundError(f"no saved model under {model_path}")
    check_narrow_ids(txns, "user_id", "item_id")
    run_id = run_id or uuid.uuid4().hex
    _, items = factors
    first = items.select(F.size("features").alias("rank")).first()
    rank = first["rank"] if first else 1
    changed = changed.select("user_id").distinct()
    # Only the changed customers' purchases are counted and shuffled.
    own = txns.select("user_id", "item_id").join(changed, "user_id", "left_semi")
    ratings = to_ratings(build_preferences(own))
    solved = solve_half_step(ratings, items, "user", rank, config.reg_param, config.alpha)
    vectors = update_user_factors(spark, model_path, changed, solved, run_id)
    top = top_k_by_user(
        vectors, items, candidate_items(txns, config.ignore_user), changed, config.k, config.max_broadcast_items
    )
    return store.replace(changed, as_offer_rows(label_recommendations(top, catalog)), run_id)
