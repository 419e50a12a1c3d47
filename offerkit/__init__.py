"""offerkit: card transactions to personalised merchant-category offers, on Spark.

Transactions become implicit customer-by-category preferences; an implicit
ALS model is chosen on a hold-out split and refitted; each requested
customer's stored offers are replaced by their best-scoring categories.

The names most users need are importable from here; the modules hold the rest.
"""

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.preferences import build_preferences, purchase_counts, to_ratings
from offerkit.operators.recommend import recommend, recommend_top_k
from offerkit.operators.selection import fit_best_model
from offerkit.plans.refresh import refresh_offers, refresh_offers_run
from offerkit.sinks.offers import OffersStore
from offerkit.sources.transactions import read_transactions

__version__ = "0.1.0"

__all__ = [
    "DEFAULT_CONFIG",
    "OfferConfig",
    "OffersStore",
    "build_preferences",
    "fit_best_model",
    "purchase_counts",
    "read_transactions",
    "recommend",
    "recommend_top_k",
    "refresh_offers",
    "refresh_offers_run",
    "to_ratings",
]
