"""Labelled top-k recommendations for a table of customers.

Candidates are the items some customer other than the ignored one (0) bought.
Already-bought items stay in unless ``exclude_purchased`` is set. Each known
requested customer gets their k best candidates by score (ties by lower item
id), then catalog labels are joined: an item without a label drops out and is
not replaced, an id with two labels gives two rows. Unknown or repeated
requests add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.preferences import candidate_items, user_item_pairs
from offerkit.operators.ranking import label_recommendations, top_k_by_user


def recommend_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    ratings: DataFrame,
    users: DataFrame | None = None,
    config: OfferConfig = DEFAULT_CONFIG,
    exclude_purchased: bool | None = None,
) -> DataFrame:
    """user_id, position, item_id, score for the requested users (all users when None)."""
    exclude = config.exclude_purchased if exclude_purchased is None else exclude_purchased
    candidates = candidate_items(ratings, config.ignore_user)
    bought = user_item_pairs(ratings) if exclude else None
    return top_k_by_user(
        user_factors, item_factors, candidates, users, config.k, config.max_broadcast_items, bought
    )


def recommend(
    user_factors: DataFrame,
    item_factors: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    catalog: DataFrame,
    config: OfferConfig = DEFAULT_CONFIG,
    exclude_purchased: bool | None = None,
) -> DataFrame:
    """user_id, position, item_id, label, score: the labelled top k of each requested user."""
    top = recommend_top_k(user_factors, item_factors, ratings, users, config, exclude_purchased)
    return label_recommendations(top, catalog)
