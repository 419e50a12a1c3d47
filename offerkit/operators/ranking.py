"""Candidate pairs, ranking, top-k and labelling of recommendations.

Two ways to get each customer's best k candidates:

* ``rank_scores`` / ``top_k`` rank an explicit table of scored pairs with a
  window (Spark plans a ``WindowGroupLimit`` that cuts each partition to k
  rows per user before the shuffle).
* ``top_k_by_user`` never builds the user x item table. The candidate item
  vectors, whose number is bounded by the catalog and checked, are broadcast
  once; each task multiplies a batch of user vectors by that matrix and keeps
  k rows per user. Above the size bound the candidates are split into chunks
  scored in cogrouped tasks, and a window merges the per-chunk lists.
  Ties break by ascending item id in every way, so all give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.operators.scoring import score_pairs

TOP_K_SCHEMA = "user_id INT, position INT, item_id INT, score DOUBLE"


def fits_broadcast(df: DataFrame, limit: int) -> bool:
    """Whether a side about to be broadcast has at most ``limit`` rows (one count)."""
    return df.count() <= limit


def candidate_pairs(users: DataFrame, items: DataFrame, max_items: int = 500_000) -> DataFrame:
    """Every distinct requested user with every candidate item.

    The result is the product by definition. The item side is the category
    catalog: when its size is within ``max_items`` it is broadcast and the
    users stay where they are; above that it is joined without a broadcast.
    """
    users = users.select("user_id").distinct()
    items = items.select("item_id").distinct()
    if fits_broadcast(items, max_items):
        return users.crossJoin(F.broadcast(items))
    return users.crossJoin(items)


def rank_scores(scores: DataFrame) -> DataFrame:
    """Numbers each user's scored items from 1, best first, ties by ascending item id."""
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return scores.select(
        "user_id", F.row_number().over(order).cast("int").alias("position"), "item_id", "score"
    )


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best scored items (all if fewer); no score threshold."""
    return rank_scores(scores).where(F.col("position") <= k)


def label_recommendations(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attaches catalog labels after the cut to k.

    An item with no catalog row or a missing label drops out and is not
    replaced; an id with two labels gives two rows. The catalog is a small
    dimension table; Spark broadcasts it when its measured size is under the
    session's broadcast threshold, and shuffles otherwise.
    """
    labels = catalog.where(F.col("label").isNotNull()).select("item_id", "label")
    return top.join(labels, "item_id").select(
        "user_id", "position", "item_id", "label", "score"
    )


def as_offer_rows(labelled: DataFrame) -> DataFrame:
    """Labelled recommendations in the stored offers layout (user_id, mcc, rating)."""
    return labelled.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("label").alias("mcc"),
        F.col("score").cast("double").alias("rating"),
    )


def _kernel(k: int, block_entries: int = 4_000_000):
    """Scores one batch of users against a sorted item matrix and keeps k each.

    Users are scored in sub-batches of at most ``block_entries`` scores, so
    memory stays bounded whatever the number of items. Items are sorted by
    id, so among equal scores the lower id comes first: a stable sort on
    -score for small item counts; for large ones, every item scoring above
    the k-th best score plus the lowest-id items tied with it. A user row may
    carry ``exclude`` (item ids) to skip for that user. The returned function
    captures nothing from this module, so it ships to Python workers as is.
    """

    def top_rows(scores, kk):
        n = scores.shape[1]
        if n <= 2048:
            return np.argsort(-scores, axis=1, kind="stable")[:, :kk]
        kth = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
        out = np.empty((len(scores), kk), dtype=np.int64)
        for row in range(len(scores)):
            s = scores[row]
            above = np.flatnonzero(s > kth[row])
            tied = np.flatnonzero(s == kth[row])[: kk - len(above)]
            chosen = np.concatenate([above, tied])
            out[row] = chosen[np.argsort(-s[chosen], kind="stable")]
        return out

    def score(pdf: pd.DataFrame, ids: np.ndarray, mat: np.ndarray) -> Iterator[pd.DataFrame]:
        kk = min(k, len(ids))
        if pdf.empty or kk == 0:
            return
        step = max(1, block_entries // max(1, len(ids)))
        for lo in range(0, len(pdf), step):
            part = pdf.iloc[lo : lo + step]
            users = np.stack([np.asarray(v, dtype=np.float64) for v in part["features"].to_numpy()])
            scores = users @ mat.T
            keep = None
            if "exclude" in part.columns:
                keep = np.ones(scores.shape, dtype=bool)
                lists = [() if bought is None else bought for bought in part["exclude"]]
                sizes = [len(bought) for bought in lists]
                if any(sizes):
                    bought = np.concatenate([np.asarray(some, dtype=np.int64) for some in lists])
                    at = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
                    found = ids[at] == bought
                    keep[np.repeat(np.arange(len(part)), sizes)[found], at[found]] = False
                scores = np.where(keep, scores, -np.inf)
            order = top_rows(scores, kk)
            top_scores = np.take_along_axis(scores, order, axis=1)
            user_ids = np.repeat(part["id"].to_numpy(dtype=np.int32), kk)
            positions = np.tile(np.arange(1, kk + 1, dtype=np.int32), len(part))
            items = ids[order].reshape(-1).astype(np.int32)
            flat = top_scores.reshape(-1)
            if keep is not None:
                # Users with fewer than k items left get only those.
                valid = np.isfinite(flat)
                user_ids, positions, items, flat = user_ids[valid], positions[valid], items[valid], flat[valid]
            yield pd.DataFrame({"user_id": user_ids, "position": positions, "item_id": items, "score": flat})

    return score


def _top_k_batches(shared, k: int):
    """mapInPandas body: every Arrow batch of users against the broadcast candidates."""
    score = _kernel(k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, mat = shared.value
        for pdf in batches:
            yield from score(pdf, ids, mat)

    return run


def _top_k_per_chunk(k: int):
    """cogroup body: one group's users against one chunk of candidate items."""
    score = _kernel(k)

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "position": [], "item_id": [], "score": []})
        items = items.sort_values("item_id")
        ids = items["item_id"].to_numpy(dtype=np.int64)
        mat = np.stack([np.asarray(v, dtype=np.float64) for v in items["features"].to_numpy()])
        parts = list(score(users, ids, mat))
        if not parts:
            return pd.DataFrame({"user_id": [], "position": [], "item_id": [], "score": []})
        return pd.concat(parts, ignore_index=True)

    return run


@dataclass
class CandidateVectors:
    """Candidate item vectors ready for scoring: broadcast when within the bound, else a table.

    ``count`` is the number of candidates and ``limit`` the broadcast bound
    they were checked against.
    """

    shared: Broadcast | None
    items: DataFrame
    count: int
    limit: int


def candidate_factors(item_factors: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """item_id and features of the candidates, or of all items."""
    items = item_factors.select(F.col("id").cast("int").alias("item_id"), "features")
    if candidates is None:
        return items
    return items.join(candidates.select(F.col("item_id").cast("int")).distinct(), "item_id", "left_semi")


def prepare_candidates(
    item_factors: DataFrame, candidates: DataFrame | None = None, max_items: int = 500_000
) -> CandidateVectors:
    """Checks the candidate vectors' size once and broadcasts them (ids sorted) when it allows.

    The candidate set is small but may take a full scan to find, so it is
    kept for the size check and the collect.
    """
    items = candidate_factors(item_factors, candidates).persist()
    try:
        n = items.count()
        if n > max_items:
            return CandidateVectors(None, items, n, max_items)
        rows = items.orderBy("item_id").collect()
    finally:
        items.unpersist()
    ids = np.array([r["item_id"] for r in rows], dtype=np.int64)
    matrix = np.array([np.asarray(r["features"], dtype=np.float64) for r in rows]) if rows else np.zeros((0, 0))
    shared = item_factors.sparkSession.sparkContext.broadcast((ids, matrix))
    return CandidateVectors(shared, items, n, max_items)


def _top_k_chunked(
    vectors: DataFrame, items: DataFrame, n_items: int, k: int, chunk_items: int, users_per_group: int
) -> DataFrame:
    """Exact top k when the candidates are too many to broadcast.

    Candidates are hashed into chunks of about ``chunk_items``; users are
    salted into groups of about ``users_per_group``. Each (chunk, group) pair
    is one cogroup: the group's users scored against that chunk in bounded
    numpy blocks, k kept per user. Each item chunk is shipped once per user
    group and each user once per chunk; no user x item table is built. A
    window then keeps each user's best k among their chunks' lists: an item
    in the global top k is also in its own chunk's top k under the same
    tie-break, so the result is exact.
    """
    chunks = max(1, -(-n_items // chunk_items))
    n_users = vectors.count()
    groups = max(1, -(-n_users // users_per_group))
    chunk_of = F.pmod(F.xxhash64(F.col("item_id")), F.lit(chunks))
    item_side = items.select(
        chunk_of.alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("grp"), "item_id", "features"
    )
    cols = [c for c in vectors.columns]
    user_side = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
        F.pmod(F.xxhash64(F.col("id")), F.lit(groups)).alias("grp"),
        *cols,
    )
    per_chunk = (
        user_side.groupBy("chunk", "grp")
        .cogroup(item_side.groupBy("chunk", "grp"))
        .applyInPandas(_top_k_per_chunk(k), TOP_K_SCHEMA)
    )
    return top_k(per_chunk.select("user_id", "item_id", "score"), k)


def top_k_for(
    vectors: DataFrame,
    prepared: CandidateVectors,
    k: int = 10,
    bought: DataFrame | None = None,
    users_per_group: int = 200_000,
) -> DataFrame:
    """Each user's k best items among prepared candidates; ``vectors`` is ``id, features``.

    ``bought`` (``user_id, item_id``) removes each user's already-bought items
    before the cut. It is gathered per user into a list, which is bounded by
    the number of candidate items, and joined to the user's vector.
    """
    vectors = vectors.select(F.col("id").cast("int").alias("id"), "features")
    if bought is not None:
        lists = (
            bought.select(F.col("user_id").cast("int").alias("id"), F.col("item_id").cast("int"))
            .distinct()
            .groupBy("id")
            .agg(F.collect_list("item_id").alias("exclude"))
        )
        vectors = vectors.join(lists, "id", "left")
    if prepared.shared is None:
        return _top_k_chunked(vectors, prepared.items, prepared.count, k, prepared.limit, users_per_group)
    return vectors.mapInPandas(_top_k_batches(prepared.shared, k), TOP_K_SCHEMA)


def top_k_by_user(
    user_factors: DataFrame,
    item_factors: DataFrame,
    candidates: DataFrame | None = None,
    users: DataFrame | None = None,
    k: int = 10,
    max_items: int = 500_000,
    bought: DataFrame | None = None,
) -> DataFrame:
    """Each user's k best candidate items by blockwise scoring.

    ``user_factors`` / ``item_factors``: ``id, features``. ``candidates``
    (``item_id``) restricts the items, ``users`` (``user_id``) the users; a
    requested user without a vector gets no rows. When the candidate vectors
    number at most ``max_items`` they are collected once and broadcast, and
    the users are scored where they lie, in Arrow batches. Above the bound the
    candidates are scored chunk by chunk in cogrouped tasks instead, which
    gives the same rows. ``bought`` removes each user's already-bought items.
    Returns user_id, position, item_id, score.
    """
    vectors = user_factors.select(F.col("id").cast("int").alias("id"), "features")
    if users is not None:
        wanted = users.select(F.col("user_id").cast("int").alias("id")).distinct()
        vectors = vectors.join(wanted, "id", "left_semi")
        if bought is not None:
            # Only the requested customers' purchases are gathered.
            bought = bought.join(wanted, F.col("user_id") == F.col("id"), "left_semi")
    return top_k_for(vectors, prepare_candidates(item_factors, candidates, max_items), k, bought)


def top_k_scored_pairs(
    users: DataFrame,
    candidates: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    bought: DataFrame | None = None,
    max_items: int = 500_000,
) -> DataFrame:
    """Top k through explicit pairs: candidate pairs, optional purchase exclusion, score, rank.

    Used when a per-user exclusion applies; ``top_k_by_user`` is the path
    without one.
    """
    pairs = candidate_pairs(users, candidates, max_items)
    if bought is not None:
        pairs = pairs.join(bought.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return top_k(score_pairs(pairs, user_factors, item_factors), k)
