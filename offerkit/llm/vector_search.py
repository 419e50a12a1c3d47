"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Each unit vector is rotated at random and only the signs of its components are
kept. From the signs and one correction number, the cosine with a query is
estimated, and the error of the estimate has a known bound. Only vectors whose
bound reaches the best ones found so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the error bound; a larger one misses fewer neighbours and compares more vectors.
BOUND = 2.5
ROWS_PER_CHUNK = 16_384
QUERIES_PER_BLOCK = 2_048
#: Queries whose estimates are held at once in a task.
QUERIES_AT_ONCE = 128


@lru_cache(maxsize=8)
def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id, vector and size of the vectors that have a direction: not null, all components finite, not all zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
        .filter(finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Add to each vector its code, one bit a component, and the correction: the code's cosine with the vector."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes, corrections = [None] * len(rows), np.zeros(len(rows))
            sizes = rows["size"].to_numpy()
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                unit = _unit(np.stack(rows["vector"].to_numpy()[of]))
                turned = unit @ rotation(int(size)).T
                corrections[of] = np.abs(turned).sum(axis=1) / np.sqrt(size)
                for k, bits in zip(of, np.packbits(turned > 0, axis=1), strict=True):
                    codes[k] = bits.tobytes()
            yield rows.assign(code=codes, correction=corrections)

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(encode, f"id {kind}, vector array<double>, size int, code binary, correction double")


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest_in_chunk(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of the chunk for each query, without the query's own row."""
    size = int(rows["size"].iloc[0])
    rows = rows.sort_values("id", ignore_index=True)  # ties go to the smaller id
    ids = rows["id"].to_numpy()
    vectors = _unit(np.stack(rows["vector"].to_numpy()))
    bits = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in rows["code"]]), axis=1, count=size)
    signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    correction = rows["correction"].to_numpy()
    error = BOUND * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(max(size - 1, 1))
    found: list[pd.DataFrame] = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries.iloc[start : start + QUERIES_AT_ONCE]
        asked = _unit(np.stack(some["vector"].to_numpy()))
        turned = (asked @ rotation(size).T).astype(np.float32)
        estimates = (turned @ signs.T) / correction
        for own, query, estimate in zip(some["id"], asked, estimates, strict=True):
            others = np.flatnonzero(ids != own)
            if not len(others):
                continue
            estimate = estimate[others]
            first = others[np.argpartition(-estimate, min(8 * k, len(others)) - 1)[: 8 * k]]
            worst = np.sort((vectors[first] * query).sum(axis=1))[-k:][0]
            chosen = others[estimate + error[others] >= worst] if len(others) > 8 * k else others
            chosen = np.union1d(chosen, first)
            # Sums along rows are the same for equal vectors, wherever they stand.
            scores = (vectors[chosen] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[chosen[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": []})


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k rows nearest to each query by cosine, best first, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision. Rows with the query's id are no candidates for it. Vectors
    that are null, zero or hold a null or non-finite component take no part, and
    vectors are compared only with those of their own length. Other columns are
    not read. Without queries or candidates there are no rows.

    All rows meet all queries in blocks: a task gets one chunk of rows and one
    block of queries, both of bounded size, and returns k rows for each query.
    """
    rows = valid_vectors(vectors, id_col, vector_col)
    asked = valid_vectors(queries, id_col, vector_col)
    chunks = max(1, -(-rows.count() // ROWS_PER_CHUNK))
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return frame.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    index = dealt(encode_vectors(rows), "chunk", chunks, "block", blocks)
    asked = dealt(asked, "block", blocks, "chunk", chunks)
    kind = rows.schema["id"].dataType.simpleString()

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": queries["id"][:0], "vec_id": rows["id"][:0], "score": []})
        return nearest_in_chunk(rows, queries, k)

    keys = ["size", "chunk", "block"]
    found = (
        index.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
