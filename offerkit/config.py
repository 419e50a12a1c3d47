"""Defaults of the offer job, in one frozen place.

The recommender fits implicit-feedback ALS with fixed settings. Spark's own
defaults differ (``regParam=0.1`` in ``pyspark.ml``), so every setting is
spelled out here and passed explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class OfferConfig:
    # Ranks tried, in trial order; the earliest wins a tie.
    ranks: tuple[int, ...] = (8, 10, 12)
    max_iter: int = 10
    reg_param: float = 0.01
    alpha: float = 1.0
    seed: int = 0
    # Training / hold-out weights of the rank-selection split.
    split_weights: tuple[float, float] = (9.5, 0.5)
    # "hash" is the repeatable md5 rule; "random" a seeded uniform draw.
    split_method: str = "random"
    # Offers per customer.
    k: int = 10
    # Items bought only by this customer are never candidates.
    ignore_user: int = 0
    exclude_purchased: bool = False
    # ALS block counts, for catalogs of more than 5,000 items. The fitted factors depend on
    # them, so they never follow the data; set them for the cluster, a few million ratings a block.
    num_user_blocks: int = 8
    num_item_blocks: int = 8
    checkpoint_interval: int = 5
    # Rank trials fitted at the same time (independent Spark jobs).
    trial_parallelism: int = 3
    # Largest item-factor table (items x rank) shipped to every task for
    # blockwise scoring; a larger one is scored in chunks.
    max_broadcast_items: int = 500_000


DEFAULT_CONFIG = OfferConfig()
