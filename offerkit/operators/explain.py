"""Why a customer gets an offer: what each category they bought adds to its score.

Given the category vectors, a customer's vector is a sum over the categories they
bought, each multiplied by the inverse of one matrix (Hu, Koren and Volinsky, 2008,
section 5). So a score splits into one part for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.operators.als import gram_matrix

SCHEMA = "user_id INT, position INT, item_id INT, bought_item_id INT, contribution DOUBLE, score DOUBLE"


def _parts(gram: np.ndarray, reg: float, alpha: float):
    """mapInPandas body: each customer's offers and purchases, split up."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors, offered = (np.stack([e["features"] for e in side]) for side in (row.bought, row.offers))
                ratings = alpha * np.array([e["rating"] for e in row.bought])
                system = gram + vectors.T @ (ratings[:, None] * vectors) + reg * len(vectors) * np.eye(len(gram))
                # One factorisation serves all offers of the customer.
                weights = np.linalg.solve(system, (vectors * (1 + ratings)[:, None]).T)
                parts = offered @ weights
                yield pd.DataFrame(
                    {
                        "user_id": row.user_id,
                        "position": np.repeat([e["position"] for e in row.offers], len(vectors)),
                        "item_id": np.repeat([e["item_id"] for e in row.offers], len(vectors)),
                        "bought_item_id": np.tile([e["item_id"] for e in row.bought], len(offered)),
                        "contribution": parts.reshape(-1),
                        "score": np.repeat(parts.sum(axis=1), len(vectors)),
                    }
                )

    return run


def explain_offers(
    offers: DataFrame, ratings: DataFrame, item_factors: DataFrame, rank: int, reg: float = 0.01, alpha: float = 1.0
) -> DataFrame:
    """A row for each offer and each category its customer bought, with what that adds to the score.

    ``offers`` has user_id, position and item_id; the scores are those of vectors
    solved against ``item_factors`` (see solve_half_step). Purchases of categories
    without a vector explain nothing and are left out. A customer's purchases are
    gathered in one row, which the catalog bounds.
    """
    vectors = item_factors.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("features"))
    offered = offers.join(vectors, "item_id").groupBy("user_id")
    offered = offered.agg(F.sort_array(F.collect_list(F.struct("position", "item_id", "features"))).alias("offers"))
    bought = ratings.join(offers.select("user_id").distinct(), "user_id", "left_semi").join(vectors, "item_id")
    bought = bought.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "rating", "features")).alias("bought"))
    return offered.join(bought, "user_id").mapInPandas(_parts(gram_matrix(item_factors, rank), reg, alpha), SCHEMA)
