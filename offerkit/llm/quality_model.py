"""A quality classifier that learns from labels of whole documents.

A document is a bag of passages. Every passage is encoded, gated attention
weighs the passages, and the weighted sum of their encodings gives the score
(attention-based multiple-instance learning). A short stretch of junk in a
long text can so decide the label, though no label says where it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 512
BUCKETS = 256
COUNTS = BUCKETS + 1
#: Bytes of usual text that each passage is mixed with, so that short ones aren't judged by chance.
USUAL_BYTES = 128
HIDDEN = 32
#: Bytes of text that are turned into features at a time.
SLICE_BYTES = 1 << 21
#: Passages, and columns of features, that are worked on at a time before training.
PASSAGES_AT_ONCE, COLUMNS_AT_ONCE = 2048, 32


def count_passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of counts for each passage of the texts, and the number of passages of each text.

    Passages are equal parts of about PASSAGE_BYTES; an empty text has one. What
    is counted are hashed byte triples and, last, the bytes that are neither
    letters nor white space.
    """
    spelled = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(s) for s in spelled], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    firsts = np.cumsum(passages) - passages
    data = np.frombuffer(b"".join(spelled) + b"\0\0", np.uint8)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(firsts, sizes) + place * np.repeat(passages, sizes) // np.repeat(np.maximum(sizes, 1), sizes)
    wide = data.astype(np.uint32)
    triple = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    bucket = ((triple ^ triple >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(24)).astype(np.int64)
    total = int(passages.sum())
    counts = np.bincount(passage * BUCKETS + bucket, minlength=total * BUCKETS).reshape(total, BUCKETS)
    letter = (data >= 128) | (data >= 65) & (data <= 90) | (data >= 97) & (data <= 122) | (data <= 32)
    other = np.bincount(passage, weights=~letter[: len(passage)], minlength=total)
    return np.concatenate([counts, other[:, None]], axis=1).astype(np.float32), passages


def passage_features(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Root frequencies of the counts, and how much the byte triples repeat.

    ``usual`` holds the frequencies of the whole training sample.
    """
    length = counts[:, :BUCKETS].sum(axis=1, keepdims=True)
    share = (counts + USUAL_BYTES * usual) / (length + USUAL_BYTES)
    pairs = (counts[:, :BUCKETS] * np.maximum(counts[:, :BUCKETS] - 1, 0)).sum(axis=1, keepdims=True)
    repeat = (pairs + USUAL_BYTES**2 * (usual[:BUCKETS] ** 2).sum()) / (length**2 + USUAL_BYTES**2)
    return np.sqrt(np.concatenate([share, repeat], axis=1)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Usual frequencies, and weights of the encoder, the gated attention and the output."""

    usual: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(passages) - passages
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        signal, gate = np.tanh(hidden @ w["signal"]), _sigmoid(hidden @ w["gate"])
        worth = (signal * gate) @ w["attend"]
        worth = np.exp(worth - np.repeat(np.maximum.reduceat(worth, starts), passages))
        share = worth / np.repeat(np.add.reduceat(worth, starts), passages)
        pooled = np.add.reduceat(share[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["output"] + w["bias"])
        return {"hidden": hidden, "signal": signal, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, counts: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each document is good."""
        features = passage_features(counts, self.usual)
        return self._forward((features - self.mean) / self.scale, passages)["score"]

    def gradients(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, s, starts = self.weights, self._forward(x, passages), np.cumsum(passages) - passages
        miss = (s["score"] - labels) / len(labels)
        pooled = np.repeat(miss[:, None] * w["output"], passages, axis=0)
        by_share = (pooled * s["hidden"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(s["share"] * by_share, starts), passages)
        worth = (s["share"] * (by_share - mean))[:, None]
        signal = worth * w["attend"] * s["gate"] * (1 - s["signal"] ** 2)
        gate = worth * w["attend"] * s["signal"] * s["gate"] * (1 - s["gate"])
        hidden = s["share"][:, None] * pooled + signal @ w["signal"].T + gate @ w["gate"].T
        hidden *= 1 - s["hidden"] ** 2
        return {
            "encode": x.T @ hidden,
            "shift": hidden.sum(axis=0),
            "signal": s["hidden"].T @ signal,
            "gate": s["hidden"].T @ gate,
            "attend": (worth * s["signal"] * s["gate"]).sum(axis=0),
            "output": s["pooled"].T @ miss,
            "bias": miss.sum(keepdims=True),
        }


def fit_attention_model(
    counts: np.ndarray, passages: np.ndarray, labels: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 3e-3
) -> AttentionModel:
    """Fit by stochastic gradients (Adam) from a fixed seed.

    Besides the counts, memory holds their features once.
    """
    random = np.random.default_rng(0)
    usual = counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    usual /= np.float32(max(usual[:BUCKETS].sum(dtype=np.float64), 1))
    x = np.empty((len(counts), COUNTS + 1), np.float32)
    for k in range(0, len(x), PASSAGES_AT_ONCE):
        x[k : k + PASSAGES_AT_ONCE] = passage_features(counts[k : k + PASSAGES_AT_ONCE].astype(np.float32), usual)
    mean = x.mean(axis=0)
    spread = [x[:, k : k + COLUMNS_AT_ONCE].std(axis=0) for k in range(0, x.shape[1], COLUMNS_AT_ONCE)]
    scale = np.concatenate(spread) + 1e-3
    x -= mean
    x /= scale
    shapes = {"encode": (x.shape[1], HIDDEN), "signal": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
    weights = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    weights |= {"shift": np.zeros(HIDDEN), "attend": random.normal(0, 0.1, HIDDEN)}
    weights |= {"output": random.normal(0, 0.1, HIDDEN), "bias": np.zeros(1)}
    model = AttentionModel(usual, mean, scale, {k: v.astype(np.float32) for k, v in weights.items()})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    starts, step = np.cumsum(passages) - passages, 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for begin in range(0, len(order), batch):
            docs, step = order[begin : begin + batch], step + 1
            n = passages[docs]
            rows = np.repeat(starts[docs] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            for name, gradient in model.gradients(x[rows], n, labels[docs]).items():
                gradient = gradient + 1e-4 * model.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - rate * move).astype(np.float32)
    return model


def is_held_out(id_col: str, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 6_000,
    most_passages: int = 384_000,
    folds: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AttentionModel | None:
    """Fit the classifier on a bounded sample of the labelled documents outside the held-out fold.

    The sample is ``most_documents`` rows picked by a hash of the id, or fewer if
    these have more than ``most_passages`` passages in total; both bound what the
    driver receives. Each document is learned whole. Labels other than 0 and 1 are left out. Without labelled
    documents there is no model.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & ~is_held_out(id_col, folds))
    sample = (
        usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_documents)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    passages = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / PASSAGE_BYTES))
    sizes = rows.join(F.broadcast(sample), "id").groupBy("id").agg(F.sum(passages).alias("n"))
    taken, total = [], 0
    for row in sizes.orderBy(F.xxhash64("id"), "id").collect():  # at most most_documents narrow rows
        if total + row["n"] <= most_passages:
            taken.append(row["id"])
            total += row["n"]
    chosen = rows.join(F.broadcast(sample.filter(F.col("id").isin(taken))), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                # A passage has at most PASSAGE_BYTES bytes.
                small = count_passages([batch["text"][k].as_py()])[0].astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(k, 1), pa.array([small.tobytes()]), pa.array([str(batch["id"][k])])],
                    names=["label", "counts", "id"],
                )

    measured = chosen.mapInArrow(measure, "label int, counts binary, id string").toPandas()
    if measured.empty:
        return None
    measured = measured.sort_values(["id", "label", "counts"])
    labels = measured["label"].to_numpy(np.float32)
    passages = measured["counts"].str.len().to_numpy() // (2 * COUNTS)
    counts = np.frombuffer(b"".join(measured["counts"]), np.uint16).reshape(-1, COUNTS)
    del measured
    return fit_attention_model(counts, passages, labels)


def _scores(model: AttentionModel | None, texts: pa.Array) -> np.ndarray:
    """The scores of texts, a few megabytes at a time; 0.5 without a model."""
    if model is None:
        return np.full(len(texts), 0.5)
    scores, waiting, size = [np.zeros(0)], [], 0
    for text in texts:
        waiting.append(text.as_py() or "")
        size += len(waiting[-1])
        if size >= SLICE_BYTES:
            scores.append(model.score(*count_passages(waiting)))
            waiting, size = [], 0
    if waiting:
        scores.append(model.score(*count_passages(waiting)))
    return np.concatenate(scores).astype(np.float64)


def score_quality(
    docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``score``: how likely the whole text is good, from 0 to 1.

    Only the text counts. A null text is scored like an empty one, repeated rows
    are scored alike, and other columns are not read. Without a model every
    score is 0.5.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(_scores(model, batch["text"]))], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: AttentionModel | None, least: float, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least so much."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch[text_col]) >= least))

    return docs.mapInArrow(keep, docs.schema)
