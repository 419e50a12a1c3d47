"""The best customers for each category, the other way round than offers.

Every customer competes for every category, so a category's group is as large as
the customer base. Each task therefore keeps only its own k best for each category
while it reads its customers, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.operators.ranking import prepare_candidates

#: Customers that a task holds at most, over all categories; more categories take several passes.
HELD = 5_000_000


def _best_of_task(shared: Broadcast, first: int, last: int, k: int, digits: int):
    """mapInPandas body: the k best customers of the task for each of the items from first to last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrix = (part[first:last] for part in shared.value)
        best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))] * len(ids)
        for batch in batches:
            users = batch["id"].to_numpy(np.int64)
            vectors = np.stack([np.asarray(v, np.float64) for v in batch["features"]]) if len(batch) else matrix[:0]
            for item in range(len(ids)):
                scores = vectors @ matrix[item]
                order = np.round(scores, digits)
                held = best[item]
                near = order >= held[1][-1] if len(held[0]) == k else slice(None)
                found = [np.concatenate(pair) for pair in zip(held, (users[near], order[near], scores[near]), strict=True)]
                kept = np.lexsort((found[0], -found[1]))[:k]
                best[item] = tuple(part[kept] for part in found)
        for item, (users, order, scores) in zip(ids, best, strict=True):
            yield pd.DataFrame({"item_id": np.full(len(users), item), "user_id": users, "rounded": order, "score": scores})

    return run


def top_users_by_item(
    user_factors: DataFrame,
    item_factors: DataFrame,
    candidates: DataFrame | None = None,
    k: int = 100,
    digits: int = 9,
    max_items: int = 500_000,
) -> DataFrame:
    """item_id, position, user_id, score: the k customers with the highest score for each candidate item.

    Scores are compared rounded to ``digits`` decimals, and equal ones are in the
    order of the customer ids. Fewer customers than k all get a position.
    """
    prepared = prepare_candidates(item_factors, candidates, max_items)
    if prepared.shared is None:
        raise ValueError(f"{prepared.count} items are more than max_items={max_items}")
    users = user_factors.select(F.col("id").cast("int").alias("id"), "features")
    schema = "item_id INT, user_id INT, rounded DOUBLE, score DOUBLE"
    at_once = max(1, HELD // k)
    found = None
    for first in range(0, max(prepared.count, 1), at_once):
        part = users.mapInPandas(_best_of_task(prepared.shared, first, first + at_once, k, digits), schema)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.col("rounded").desc(), "user_id")
    ranked = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("item_id", "position", "user_id", "score")
