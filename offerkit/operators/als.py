"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, ICDM 2008).

A rated pair has target 1 and confidence ``1 + alpha * rating``; every other
pair has target 0 and confidence 1. The penalty on each vector is
``reg * (number of ratings of that id)``, as in Spark's ALS.

Customers are many and categories few. So the ratings are gathered once by
customer and stay where they are, and every sweep sends the category vectors to
them: each task solves its customers and returns one row of sums for each
category. No customer's vector is shuffled while a model is trained. A catalog of more than
SHORT_CATALOG items is trained by Spark ML's ALS, with every setting pinned
(Spark's defaults differ), and its half steps are built from Spark aggregates:
each solved id's normal equations are a grouped sum of fixed-size columns, and
only the final small solves run in a vectorised pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from offerkit.config import DEFAULT_CONFIG, OfferConfig
from offerkit.operators.scoring import dot
from offerkit.session import shared_dir
from offerkit.sinks.snapshots import SnapshotTable


#: Most item vectors that are sent to every task; each task returns as many rows of sums.
SHORT_CATALOG = 5_000
#: Ratings that a task works on at a time.
RATINGS_AT_ONCE = 1 << 14


class EmptyRatings(ValueError):
    """Training was asked for on an empty ratings table."""


def als_estimator(
    rank: int, config: OfferConfig = DEFAULT_CONFIG, user_blocks: int = 8, item_blocks: int = 8
) -> ALS:
    """Spark ML ALS with the job's settings: implicit, alpha 1, reg 0.01, 10 iterations."""
    return ALS(
        rank=rank,
        maxIter=config.max_iter,
        regParam=config.reg_param,
        alpha=config.alpha,
        implicitPrefs=True,
        nonnegative=False,
        seed=config.seed,
        numUserBlocks=user_blocks,
        numItemBlocks=item_blocks,
        checkpointInterval=config.checkpoint_interval,
        coldStartStrategy="drop",
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
    ).setPredictionCol("score")


@dataclass
class TrainedFactors:
    """The vectors of a trained model, named as in Spark's ALSModel."""

    userFactors: DataFrame
    itemFactors: DataFrame


def train_als(ratings: DataFrame, rank: int, config: OfferConfig = DEFAULT_CONFIG) -> TrainedFactors | ALSModel:
    """Fits implicit ALS at ``rank``; fails clearly on empty ratings.

    The start is random, from ``config.seed`` and the item ids, so the factors don't
    follow the partitioning. The last step solves the users against the returned
    item vectors. Block counts matter only above SHORT_CATALOG items; they are settings and
    don't follow the data either. ``ratings`` should be persisted or written by
    the caller when it is fitted more than once.
    """
    shared_dir(ratings.sparkSession)
    ratings = ratings.select("user_id", "item_id", "rating")
    ids = _short_ids(ratings)
    if ids is None:
        return als_estimator(rank, config, config.num_user_blocks, config.num_item_blocks).fit(ratings)
    if not len(ids):
        raise EmptyRatings("no preference ratings to train on")
    vectors = np.random.default_rng(config.seed).normal(size=(len(ids), rank))
    items = ItemVectors(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    rated = rated_by_user(ratings).persist()
    try:
        for _ in range(config.max_iter):
            items, _ = _sweep(rated, items, config.reg_param, config.alpha)
        items = ItemVectors(items.ids, items.vectors.astype(np.float32).astype(np.float64))
        users = _solve_users(rated, items, config.reg_param, config.alpha)
        users = users.select("id", F.col("features").cast("array<float>").alias("features")).checkpoint()
    finally:
        rated.unpersist()
    return TrainedFactors(users, items.table(ratings.sparkSession, "float"))


def model_factors(model: TrainedFactors | ALSModel) -> tuple[DataFrame, DataFrame]:
    """The fitted (user_factors, item_factors) tables: id INT, features ARRAY<FLOAT>."""
    return model.userFactors, model.itemFactors


def factors_long(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Both sides in one table: side ('user' or 'item'), id, features."""
    return user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors.select(F.lit("item").alias("side"), "id", "features")
    )


def save_factors(user_factors: DataFrame, item_factors: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes both factor tables under ``path`` and returns them read back."""
    users, items = _factor_tables(user_factors.sparkSession, path)
    users.publish(user_factors, "factors")
    items.publish(item_factors, "factors")
    return users.read(), items.read()


def stored_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    """What ``save_factors`` wrote under ``path``, if it finished; the item factors come last."""
    users, items = _factor_tables(spark, path)
    return None if items.latest() is None else (users.read(), items.read())


def update_user_factors(spark: SparkSession, path: str, users: DataFrame, solved: DataFrame, tag: str) -> DataFrame:
    """Replaces the stored vectors of ``users`` by those in ``solved``, once per tag; returns all user vectors.

    The others' vectors and the item vectors stay as they are.
    """
    table, _ = _factor_tables(spark, path)
    ids = users.select(F.col("user_id").cast("int").alias("id")).distinct()

    def change(stored: DataFrame) -> DataFrame:
        kept = stored.join(ids, "id", "left_anti").select("id", F.col("features").cast("array<double>").alias("features"))
        return kept.unionByName(solved.select("id", "features"))

    return table.update(tag, change)


def _factor_tables(spark: SparkSession, path: str) -> tuple[SnapshotTable, SnapshotTable]:
    return SnapshotTable(spark, f"{path}/user_factors"), SnapshotTable(spark, f"{path}/item_factors")


@dataclass
class ItemVectors:
    """The vectors of a short catalog: ascending ids, and a row for each."""

    ids: np.ndarray
    vectors: np.ndarray

    def table(self, spark: SparkSession, kind: str = "double") -> DataFrame:
        rows = list(zip(self.ids.tolist(), self.vectors.tolist(), strict=True))
        return spark.createDataFrame(rows, f"id INT, features ARRAY<{kind}>")


def _short_ids(ratings: DataFrame) -> np.ndarray | None:
    """The ids of the rated items in ascending order; None if there are more than SHORT_CATALOG."""
    rows = ratings.select("item_id").where("item_id IS NOT NULL").distinct().limit(SHORT_CATALOG + 1).collect()
    return None if len(rows) > SHORT_CATALOG else np.array(sorted(r["item_id"] for r in rows), np.int64)


def _short_vectors(factors: DataFrame) -> ItemVectors | None:
    """The vectors, if there are at most SHORT_CATALOG and no id has two."""
    rows = factors.select(F.col("id").cast("int"), F.col("features").cast("array<double>")).limit(SHORT_CATALOG + 1).collect()
    vectors = {r["id"]: r["features"] for r in rows if r["id"] is not None}
    if not rows or len(vectors) < len(rows) or len(rows) > SHORT_CATALOG:
        return None
    ids = sorted(vectors)
    return ItemVectors(np.array(ids, np.int64), np.array([vectors[i] for i in ids], np.float64))


def rated_by_user(ratings: DataFrame) -> DataFrame:
    """One row per user: user_id, and the items and ratings as two lists, which the catalog bounds."""
    pairs = F.collect_list(F.struct("item_id", F.col("rating").cast("double").alias("rating"))).alias("rated")
    lists = ratings.where("item_id IS NOT NULL").groupBy("user_id").agg(pairs)
    return lists.select(
        F.col("user_id").cast("int").alias("id"),
        F.col("rated.item_id").cast("array<int>").alias("items"),
        F.col("rated.rating").alias("ratings"),
    )


def _user_solver(items: ItemVectors, reg: float, alpha: float, most: int = RATINGS_AT_ONCE) -> Callable:
    """A function that solves a batch of users, as of rated_by_user, against the item vectors.

    It yields a few users at a time: which rows of the batch these are, how many items with a vector each
    has (without any, a user's vector is zero), their vectors, and for each of their ratings the row, item and alpha * rating.
    """
    ids, vectors = items.ids, items.vectors
    rank = vectors.shape[1]
    rows, cols = np.triu_indices(rank)
    products, gram, eye = vectors[:, rows] * vectors[:, cols], vectors.T @ vectors, np.eye(rank)

    def solve(batch: pa.RecordBatch) -> Iterator[tuple]:
        sizes = pc.list_value_length(batch["items"]).to_numpy(zero_copy_only=False)
        bought = batch["items"].flatten().to_numpy(zero_copy_only=False)
        weights = alpha * batch["ratings"].flatten().to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes), 0
        while first < len(sizes):
            begin = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + most, "right")))
            part, starts = slice(begin, ends[last - 1]), ends[first:last] - sizes[first:last] - begin
            weight, wanted = weights[part], bought[part]
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            known = (ids[at] == wanted).astype(np.float64)
            n = np.add.reduceat(known, starts)
            upper = np.add.reduceat(products[at] * (known * weight)[:, None], starts)
            right = np.add.reduceat(vectors[at] * (known * (1 + weight))[:, None], starts)
            left = np.empty((last - first, rank, rank))
            left[:, rows, cols] = left[:, cols, rows] = upper
            left += gram + (reg * np.maximum(n, 1))[:, None, None] * eye
            found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
            yield slice(first, last), n, found, np.repeat(np.arange(last - first), sizes[first:last]), wanted, weight
            first = last

    return solve


def _solve_users(rated: DataFrame, items: ItemVectors, reg: float, alpha: float, turn: np.ndarray | None = None) -> DataFrame:
    """id and features of all users with a known item, multiplied by the matrix ``turn`` if there is one."""
    solve = _user_solver(items, reg, alpha)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, n, users, *_ in solve(batch):
                users = users[n > 0] if turn is None else users[n > 0] @ turn
                ids = batch["id"][part].filter(pa.array(n > 0))
                ends = pa.array(np.arange(len(users) + 1) * users.shape[1], pa.int32())
                features = pa.ListArray.from_arrays(ends, pa.array(users.ravel()))
                yield pa.RecordBatch.from_arrays([ids, features], names=["id", "features"])

    return rated.mapInArrow(run, "id INT, features ARRAY<DOUBLE>")


def _sweep(rated: DataFrame, items: ItemVectors, reg: float, alpha: float) -> tuple[ItemVectors, float]:
    """Solves all users, then all items they rated; returns the item vectors and the objective (see implicit_objective).

    A task adds up, for each item, what the normal equations need of its users, and
    in a row without an item the users' Gram matrix and penalty.
    """
    rank = items.vectors.shape[1]
    rows, cols = np.triu_indices(rank)
    solve, size = _user_solver(items, reg, alpha), len(rows)
    names = [f"s{k}" for k in range(size + rank + 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = np.zeros(0, np.int64), np.zeros((0, len(names)))
        overall = np.zeros((1, len(names)))
        for batch in batches:
            for _, n, users, who, wanted, weight in solve(batch):
                users[n == 0] = 0
                squares = users[:, rows] * users[:, cols]
                overall[0, :size] += squares.sum(axis=0)
                overall[0, -1] += reg * (n * (users**2).sum(axis=1)).sum()
                order = np.argsort(wanted, kind="stable")
                order = order[n[who[order]] > 0]
                if not len(order):
                    continue
                who, wanted, weight = who[order], wanted[order], weight[order, None]
                starts = np.flatnonzero(np.append(True, wanted[1:] != wanted[:-1]))
                parts = squares[who] * weight, users[who] * (1 + weight), np.ones_like(weight), 1 + weight
                added = np.concatenate([np.add.reduceat(p, starts) for p in parts], axis=1)
                new = np.setdiff1d(wanted[starts], ids)
                if len(new):
                    both = np.concatenate([ids, new])
                    order = np.argsort(both)
                    ids, sums = both[order], np.concatenate([sums, np.zeros((len(new), len(names)))])[order]
                sums[np.searchsorted(ids, wanted[starts])] += added
        item = pa.array([*ids.tolist(), None], pa.int32())
        yield pa.RecordBatch.from_arrays([item, *map(pa.array, np.concatenate([sums, overall]).T.copy())], names=["item", *names])

    parts = rated.mapInArrow(run, ", ".join(["item INT", *(f"{name} DOUBLE" for name in names)]))
    found = parts.groupBy("item").sum(*names).collect()
    overall = np.array([r[1:] for r in found if r["item"] is None]).reshape(-1, len(names)).sum(axis=0)
    found = sorted((r for r in found if r["item"] is not None), key=lambda r: r["item"])
    sums = np.array([r[1:] for r in found], np.float64).reshape(-1, len(names))
    right, n = sums[:, size : size + rank], sums[:, -2]
    left = _symmetric(sums[:, :size] + overall[:size], rank) + (reg * n)[:, None, None] * np.eye(rank)
    vectors = np.linalg.solve(left, right[:, :, None])[:, :, 0]
    fit = sums[:, -1] - 2 * (vectors * right).sum(axis=1) + np.einsum("ni,nij,nj->n", vectors, left, vectors)
    return ItemVectors(np.array([r["item"] for r in found], np.int64), vectors), float(fit.sum() + overall[-1])


def _upper(rank: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(rank) for b in range(a, rank)]


def _sum(expr: str, name: str) -> Column:
    return F.sum(F.expr(expr)).alias(name)


def _symmetric(values: np.ndarray, rank: int) -> np.ndarray:
    """Rebuilds full symmetric matrices from upper-triangle columns (batched)."""
    out = np.zeros(values.shape[:-1] + (rank, rank))
    for k, (a, b) in enumerate(_upper(rank)):
        out[..., a, b] = values[..., k]
        out[..., b, a] = values[..., k]
    return out


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Sum of ``f f'`` over all vectors of one side: one global aggregate, rank x rank."""
    pairs = _upper(rank)
    row = (
        factors.select(F.col("features").cast("array<double>").alias("f"))
        .agg(*[_sum(f"f[{a}] * f[{b}]", f"g{k}") for k, (a, b) in enumerate(pairs)])
        .first()
    )
    values = np.array([0.0 if row[f"g{k}"] is None else row[f"g{k}"] for k in range(len(pairs))])
    return _symmetric(values, rank)


def _solver(gram: np.ndarray, rank: int, reg: float):
    """A pandas UDF solving each id's system; it captures only numpy arrays, not this module."""
    upper = np.array(_upper(rank))
    rows, cols = upper[:, 0], upper[:, 1]
    n_upper = len(upper)
    eye = np.eye(rank)

    def solve(stats: pd.Series, n: pd.Series) -> pd.Series:
        if len(stats) == 0:
            return pd.Series([], dtype=object)
        s = np.stack([np.asarray(v, dtype=np.float64) for v in stats.to_numpy()])
        a = np.zeros((len(s), rank, rank))
        a[:, rows, cols] = s[:, :n_upper]
        a[:, cols, rows] = s[:, :n_upper]
        a += gram[None, :, :] + (reg * n.to_numpy(dtype=np.float64))[:, None, None] * eye[None, :, :]
        x = np.linalg.solve(a, s[:, n_upper:, None])[:, :, 0]
        return pd.Series(list(x))

    return F.pandas_udf(solve, ArrayType(DoubleType()))


def solve_half_step(
    ratings: DataFrame,
    fixed: DataFrame,
    solve_for: str,
    rank: int,
    reg: float = 0.01,
    alpha: float = 1.0,
) -> DataFrame:
    """Vectors of one side that solve the implicit normal equations given the other side.

    For every id ``u`` of ``solve_for`` ('user' or 'item'), x solves
    ``(F'F + Fu' diag(alpha r) Fu + reg n I) x = Fu' (1 + alpha r)`` where F holds all
    fixed vectors, Fu those of the ``n`` ids u rated and r the ratings.
    A short catalog's vectors are sent to the users' ratings. Otherwise the per-id sums
    are one grouped aggregate over fixed-size columns, combined map-side, so a very
    active id costs one partial row per task.
    Returns ``id INT, features ARRAY<DOUBLE>``.
    """
    if solve_for == "user":
        key, other = "user_id", "item_id"
    elif solve_for == "item":
        key, other = "item_id", "user_id"
    else:
        raise ValueError("solve_for must be 'user' or 'item'")
    short = _short_vectors(fixed) if solve_for == "user" else None
    if short is not None:
        return _solve_users(rated_by_user(ratings), short, reg, alpha)
    gram = gram_matrix(fixed, rank)
    vec = fixed.select(F.col("id").cast("int").alias(other), F.col("features").cast("array<double>").alias("f"))
    pairs = _upper(rank)
    sums = [_sum(f"{alpha}D * rating * f[{a}] * f[{b}]", f"a{k}") for k, (a, b) in enumerate(pairs)]
    sums += [_sum(f"(1D + {alpha}D * rating) * f[{j}]", f"b{j}") for j in range(rank)]
    names = [f"a{k}" for k in range(len(pairs))] + [f"b{j}" for j in range(rank)]
    per_id = (
        ratings.select(key, other, "rating")
        .join(vec, other)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), *sums)
    )
    solve = _solver(gram, rank, reg)
    stats = F.array(*[F.col(c) for c in names])
    return per_id.select(F.col(key).cast("int").alias("id"), solve(stats, F.col("n")).alias("features"))


def implicit_objective(
    ratings: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    rank: int,
    reg: float = 0.01,
    alpha: float = 1.0,
) -> float:
    """The implicit least-squares objective over all user x item pairs, without enumerating them.

    ``sum_u x_u' (Y'Y) x_u`` covers every pair as if unrated (target 0,
    confidence 1); each rated pair then adds ``(1 + alpha r)(1 - s)^2 - s^2``.
    The penalty is ``reg`` times each id's rating count times its squared norm.
    """
    gram = gram_matrix(item_factors, rank)
    g = ",".join(repr(float(v)) for v in gram.reshape(-1))
    quad = F.expr(
        f"aggregate(sequence(0, {rank * rank - 1}), 0D, (acc, t) -> acc + f[t div {rank}] * f[t % {rank}] * array({g})[t])"
    )
    all_pairs = (
        user_factors.select(F.col("features").cast("array<double>").alias("f")).agg(F.sum(quad).alias("v")).first()["v"]
        or 0.0
    )
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("if"))
    s = dot(F.col("uf"), F.col("if"))
    rated = ratings.join(users, "user_id").join(items, "item_id")
    row = rated.agg(
        F.sum((1 + alpha * F.col("rating")) * (1 - s) * (1 - s) - s * s).alias("fit"),
    ).first()
    fit = row["fit"] or 0.0

    def penalty(factors: DataFrame, key: str) -> float:
        counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        sq = F.aggregate(F.col("features").cast("array<double>"), F.lit(0.0), lambda acc, v: acc + v * v)
        out = (
            factors.select(F.col("id").alias(key), sq.alias("sq"))
            .join(counts, key)
            .agg(F.sum(F.col("n") * F.col("sq")).alias("p"))
            .first()["p"]
        )
        return out or 0.0

    return float(all_pairs + fit + reg * (penalty(user_factors, "user_id") + penalty(item_factors, "item_id")))


def _span(gram: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span the vectors with this Gram matrix, one column at least."""
    sizes, directions = np.linalg.eigh(gram)
    return directions[:, (sizes > 1e-12 * sizes[-1]) | (np.arange(len(sizes)) == len(sizes) - 1)]


def _times(factors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every vector multiplied by a small matrix."""
    columns = [F.array(*map(F.lit, column)) for column in matrix.T.tolist()]
    vector = F.col("features").cast("array<double>")
    return factors.select(F.col("id").cast("int").alias("id"), F.array(*[dot(vector, c) for c in columns]).alias("features"))


def _short_sweeps(
    ratings: DataFrame, start: ItemVectors, sweeps: int, reg: float, alpha: float
) -> tuple[DataFrame, DataFrame, list[float]]:
    """alternating_sweeps for a short catalog."""
    basis = _span(start.vectors.T @ start.vectors)
    items, history = ItemVectors(start.ids, start.vectors @ basis), []
    rated = rated_by_user(ratings).persist()
    try:
        for _ in range(sweeps):
            before = items
            items, objective = _sweep(rated, before, reg, alpha)
            history.append(objective)
        users = _solve_users(rated, before, reg, alpha, basis.T).checkpoint()
    finally:
        rated.unpersist()
    return users, ItemVectors(items.ids, items.vectors @ basis.T).table(ratings.sparkSession), history


def alternating_sweeps(
    ratings: DataFrame,
    start_item_factors: DataFrame,
    rank: int,
    sweeps: int = 10,
    reg: float = 0.01,
    alpha: float = 1.0,
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Full alternating sweeps from fixed item vectors: users, then items, each sweep.

    All exact solutions stay in the span of the starting vectors. If these span
    fewer than ``rank`` dimensions, rounding would lead out of the span, and each
    sweep would multiply that error. So the sweeps run in coordinates of the span.

    Of a long catalog, each sweep's factors are checkpointed to the shared folder, so lineage
    stays one sweep long and a lost executor recomputes at most one sweep.
    Returns (user_factors, item_factors, objective after each sweep).
    """
    shared_dir(ratings.sparkSession)
    start = _short_vectors(start_item_factors) if sweeps else None
    if start is not None and _short_ids(ratings) is not None:
        return _short_sweeps(ratings, start, sweeps, reg, alpha)
    basis = _span(gram_matrix(start_item_factors, rank))
    size = basis.shape[1]
    items = _times(start_item_factors, basis)
    users = None
    history: list[float] = []
    for _ in range(sweeps):
        users = solve_half_step(ratings, items, "user", size, reg, alpha).checkpoint()
        items = solve_half_step(ratings, users, "item", size, reg, alpha).checkpoint()
        history.append(implicit_objective(ratings, users, items, size, reg, alpha))
    if users is None:
        users = solve_half_step(ratings, items, "user", size, reg, alpha)
    return _times(users, basis.T), _times(items, basis.T), history
