"""A language model over characters: a probabilistic suffix tree.

A text is a sequence of words, each followed by a space, and an end. The chance
of the next byte depends on the bytes before it, on as many as pay off: a
context is split into longer ones only where these predict the training texts
better than it does by more than their own description costs. Texts are scored
from the longest context that the tree has. Contexts of up to ORDER bytes are
counted at once. Longer ones are counted level by level, only where the tree has
the context that they extend, until a level adds none.

Neither the tree nor the vocabulary has to fit one machine. Both are tables,
keyed by the last ORDER + 1 bytes or by a hash of the word or the context. Texts are dealt to
blocks of bounded size, and each block receives just the entries that it uses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.session import shared_dir, short_lived_shuffles

#: Bytes in the longest context of those that are counted at once.
ORDER = 5
BLOCK_BYTES = 24 << 20
#: Bytes of text that are counted, and scored, at a time.
COUNTED_BYTES = 4 << 20
SCORED_BYTES = 1 << 20
#: Kinds of table entries.
WORD, GRAM = 0, 1
END = b"\n"
#: A context's hash is the sum of MIXED[byte] * BASE**-distance, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXED = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)


def split_text(text: str) -> list[bytes]:
    """The words, with A-Z in lower case, and the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def grams(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the documents, it and the ORDER bytes before it as a number, and the bytes of each document.

    The byte itself comes lowest and the one before it next. Before a text
    stand ends.
    """
    spelled = [END * ORDER + b" ".join(tokens) for tokens in documents]
    sizes = np.array([len(s) for s in spelled])
    data = np.frombuffer(b"".join(spelled), np.uint8)
    codes = data.astype(np.int64)
    for k in range(1, ORDER + 1):
        codes[k:] |= data[:-k].astype(np.int64) << 8 * k
    keep = np.ones(len(data), bool)
    keep[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return codes[keep], sizes - ORDER


class Contexts:
    """Hashes of the contexts, of any length, of the documents' bytes. They start with the ends before a text."""

    def __init__(self, documents: list[list[bytes]]) -> None:
        spelled = [END * ORDER + b" ".join(tokens) for tokens in documents]
        sizes = np.array([len(s) for s in spelled])
        self.data = np.frombuffer(b"".join(spelled), np.uint8)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.before = np.arange(len(self.data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        powers = np.full((2, len(self.data)), [[BASE], [INVERSE]], np.uint64)
        powers[:, 0] = 1
        powers, self.scale = np.cumprod(powers, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(MIXED[self.data] * powers, dtype=np.uint64)])

    def of(self, places: np.ndarray, order: int) -> np.ndarray:
        """The hashes of the ``order`` bytes before each place."""
        return (self.sums[places] - self.sums[places - order]) * self.scale[places]


def gram_keys(contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One number for a context and the byte that follows it."""
    return contexts + MIXED[following]


def hash_grams(codes: np.ndarray) -> np.ndarray:
    """The keys, as of gram_keys, of numbers as of grams."""
    contexts = np.zeros(len(codes), np.uint64)
    for k in range(1, ORDER + 1):
        contexts += MIXED[codes >> 8 * k & 255] * np.uint64(pow(INVERSE, k, 1 << 64))
    return gram_keys(contexts, codes & 255)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return pd.util.hash_array(np.array(words, object), categorize=False).astype(np.int64)


def _slices(texts: Iterator[str], most: int) -> Iterator[list[list[bytes]]]:
    """Split texts, about so many bytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append(split_text(text))
        size += len(text)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _entries(documents: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kind, keys and counts of what the documents use."""
    words = Counter(word for tokens in documents for word in tokens)
    yield WORD, word_keys(list(words)), np.fromiter(words.values(), np.int64, len(words))
    at, keys = pd.factorize(grams(documents)[0])
    yield GRAM, keys, np.bincount(at)


def count_entries(texts: DataFrame) -> DataFrame:
    """Kind, key and training count n of every word and gram of the texts, which have columns text and training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[str]] = {True: [], False: []}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for training, some in waiting.items():
                for documents in _slices(iter(some), COUNTED_BYTES):
                    for kind, keys, n in _entries(documents):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n * training)],
                            names=["kind", "key", "n"],
                        )
                some.clear()

        for batch in batches:
            for text, training in zip(batch["text"], batch["training"], strict=True):
                waiting[training.as_py()].append(text.as_py())
                size += len(text.as_py())
                if size >= COUNTED_BYTES:
                    yield from counted()
                    size = 0
        yield from counted()

    found = texts.select("text", "training").mapInArrow(count, "kind int, key long, n long")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def next_byte_chances(counts: DataFrame) -> DataFrame:
    """For each gram, the chance of its last byte after the longest context that the tree has of the others.

    ``grown`` says whether that context is all of them, so that longer ones may follow.

    ``counts`` has columns key and n and also holds grams that only occur outside
    the training texts, with n = 0. The tree grows from the empty context. A
    longer one is added if it diverges from its parent: if the log likelihood of
    what follows it gains more than half for each different byte, as much as chance
    alone gives. Its chances are smoothed with the parent's (Witten and Bell, 1991).
    """
    chances: DataFrame | None = None
    for order in range(ORDER + 1):
        level = counts.groupBy(F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
        if chances is None:
            level = level.withColumns({"shorter": F.lit(1 / 256), "grown": F.lit(True)})
        else:
            parent = chances.select(F.col("key").alias("parent"), F.col("chance").alias("shorter"), "grown")
            level = level.withColumn("parent", F.col("key").bitwiseAND((1 << 8 * order) - 1)).join(parent, "parent")
        # At most 256 bytes follow a context, so its rows are few.
        context = Window.partitionBy(F.shiftright("key", 8))
        n = F.col("n")
        gain = F.sum(F.when(n > 0, n * (F.log(n) - F.log("shorter"))).otherwise(0.0)).over(context)
        level = level.withColumns(
            {"total": F.sum("n").over(context), "kinds": F.count_if(n > 0).over(context), "gain": gain}
        )
        total = F.greatest("total", F.lit(1))
        pays = F.col("gain") - total * F.log(total) > F.col("kinds") / 2
        smoothed = (n + F.col("kinds") * F.col("shorter")) / F.greatest(F.col("total") + F.col("kinds"), F.lit(1))
        level = level.withColumn("grown", F.col("grown") & pays & (F.col("total") > 0))
        chances = level.select("key", F.when(F.col("grown"), smoothed).otherwise(F.col("shorter")).alias("chance"), "grown")
    return chances.select("key", "chance", "grown")


def _longer_chances(counted: DataFrame) -> DataFrame:
    """The grams of one level whose contexts the tree gets, by the same rule as in next_byte_chances.

    ``counted`` has, for each block, context and following byte, the training count n and the chance after the
    shorter context. Rows of texts, where ``following`` is -1, stay as they are.
    """
    # A context has at most 256 rows from each block.
    gram, context = Window.partitionBy("context", "following"), Window.partitionBy("context")
    n, seen = F.col("n"), F.col("seen")
    # Dealt by context, the rows suit both windows and are sent once.
    level = counted.repartition("context").withColumns({"seen": F.sum("n").over(gram), "copies": F.count("*").over(gram)}).withColumns(
        {
            "total": F.sum("n").over(context),
            "kinds": F.round(F.sum(F.when(seen > 0, 1 / F.col("copies")).otherwise(0.0)).over(context)),
            "gain": F.sum(F.when(n > 0, n * (F.log(seen) - F.log("chance"))).otherwise(0.0)).over(context),
        }
    )
    total, kinds, text = F.col("total"), F.col("kinds"), F.col("following") < 0
    pays = (total > 0) & (F.col("gain") - total * F.log(F.greatest(total, F.lit(1))) > kinds / 2)
    chance = (seen + kinds * F.col("chance")) / F.greatest(total + kinds, F.lit(1))
    return level.filter(text | pays).select(
        "block",
        "context",
        "following",
        F.when(text, F.col("chance")).otherwise(chance).alias("chance"),
        F.when(text, F.col("gained")).otherwise(F.log10(chance / F.col("chance"))).alias("gained"),
    )


def _extension(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block's texts by contexts of ``order`` bytes in the tree, and count those that are one byte longer."""

    def extend(texts: pa.Table, entries: pa.Table) -> pa.Table:
        context, following, chance, gained = (
            entries[c].to_numpy() for c in ("context", "following", "chance", "gained")
        )
        text = following < 0
        so_far = dict(zip(context[text].tolist(), gained[text].tolist(), strict=True))
        context, following, chance, gained = (c[~text] for c in (context, following, chance, gained))
        keys = hash_grams(context) if order == ORDER else gram_keys(context.view(np.uint64), following)
        known = pd.Index(keys)
        rows, training = texts["row"].to_pylist(), texts["training"].to_numpy()
        sums: dict[int, float] = {}
        found, first = [], 0
        for documents in _slices((t.as_py() for t in texts["text"]), SCORED_BYTES):
            contexts = Contexts(documents)
            places = np.flatnonzero(contexts.before >= order)
            at = known.get_indexer(gram_keys(contexts.of(places, order), contexts.data[places]))
            places, at = places[at >= 0], at[at >= 0]
            added = np.bincount(contexts.document[places], gained[at], len(documents))
            for k, more in enumerate(added.tolist(), first):
                sums[rows[k]] = so_far.get(rows[k], 0.0) + more
            longer = contexts.before[places] > order
            places, at = places[longer], at[longer]
            ahead, byte = contexts.of(places, order + 1), contexts.data[places]
            which, distinct = pd.factorize(gram_keys(ahead, byte))
            one = np.empty(len(distinct), np.int64)
            one[which] = np.arange(len(which))
            n = np.bincount(which, training[first + contexts.document[places]], len(distinct))
            found.append((distinct, ahead[one], byte[one], n, chance[at[one]]))
            first += len(documents)
        distinct, ahead, byte, n, chance = (np.concatenate(c) for c in zip(*found, strict=True))
        which, distinct = pd.factorize(distinct)
        one = np.empty(len(distinct), np.int64)
        one[which] = np.arange(len(which))
        size = len(distinct) + len(sums)
        return pa.table(
            {
                "block": np.full(size, texts["block"][0].as_py(), np.int32),
                "context": np.concatenate([ahead[one].view(np.int64), np.array(list(sums), np.int64)]),
                "following": np.concatenate([byte[one].astype(np.int32), np.full(len(sums), -1, np.int32)]),
                "n": np.concatenate([np.bincount(which, n, len(distinct)), np.zeros(len(sums))]).astype(np.int64),
                "chance": np.concatenate([chance[one], np.ones(len(sums))]),
                "gained": np.concatenate([np.zeros(len(distinct)), np.array(list(sums.values()), float)]),
            }
        )

    return extend


def _gains_of_longer_contexts(dealt: DataFrame, grown: DataFrame) -> DataFrame:
    """What contexts of more than ORDER bytes add to the score of each text: columns row and gained.

    ``dealt`` has columns block, row, text and training. ``grown`` has, for each block, the keys of its grams whose
    contexts of ORDER bytes are in the tree, and the log10 chances.
    """
    level = grown.select(
        "block",
        F.col("key").alias("context"),
        F.lit(0).alias("following"),
        F.pow(F.lit(10.0), "value").alias("chance"),
        F.lit(0.0).alias("gained"),
    )
    schema = "block int, context long, following int, n long, chance double, gained double"
    order = ORDER
    while True:
        counted = dealt.groupBy("block").cogroup(level.groupBy("block")).applyInArrow(_extension(order), schema)
        level = _longer_chances(counted).checkpoint()
        order += 1
        if level.filter("following >= 0").isEmpty():
            return level.select(F.col("context").alias("row"), "gained")


def _scored(rows: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The rows' counts and scores by words and contexts of up to ORDER bytes, what longer ones add, and all training tokens."""
    counts = count_entries(rows).checkpoint()
    words = counts.filter(F.col("kind") == WORD)
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    train_tokens, vocabulary = known
    missing = train_tokens + 0.1 * (vocabulary + 1)
    tree = next_byte_chances(counts.filter(F.col("kind") == GRAM))
    # Single precision is plenty for a logarithm and halves what is sent of it.
    values = words.select("kind", "key", F.col("n").cast("double").alias("value")).unionByName(
        tree.select(F.lit(GRAM).alias("kind"), "key", F.log10("chance").cast("float").cast("double").alias("value"), "grown"),
        allowMissingColumns=True,
    )

    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    # The texts are dealt once and stay in place while the levels are counted.
    dealt = rows.withColumn("row", F.xxhash64("id", "text"))
    dealt = dealt.withColumn("block", F.pmod("row", F.lit(blocks)).cast("int")).repartition(blocks, "block").persist()

    def used(texts: pa.Table) -> pa.Table:
        found: dict[int, list[np.ndarray]] = {WORD: [], GRAM: []}
        for documents in _slices((t.as_py() for t in texts["text"]), SCORED_BYTES):
            found[WORD].append(word_keys(list(set().union(*documents))))
            found[GRAM].append(pd.unique(grams(documents)[0]))
        keys = [pd.unique(np.concatenate(k)) for k in found.values()]
        kinds = np.repeat(np.array(list(found), np.int32), [len(k) for k in keys])
        block = np.full(len(kinds), texts["block"][0].as_py(), np.int32)
        return pa.table({"block": block, "kind": kinds, "key": np.concatenate(keys)})

    def score(texts: pa.Table, entries: pa.Table) -> pa.Table:
        kinds, keys, known = (entries[c].to_numpy() for c in ("kind", "key", "value"))
        tables = {}
        for kind in (WORD, GRAM):
            order = np.flatnonzero(kinds == kind)
            order = order[np.argsort(keys[order])]
            tables[kind] = keys[order], known[order]
        columns: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for documents in _slices((t.as_py() for t in texts["text"]), SCORED_BYTES):
            words = list(set().union(*documents))
            own, values = tables[WORD]
            count = values[np.searchsorted(own, word_keys(words))]
            chance = dict(zip(words, np.log10((count + 0.1) / missing).tolist(), strict=True))
            seen = dict(zip(words, (count > 0).tolist(), strict=True))
            own, values = tables[GRAM]
            codes, sizes = grams(documents)
            at, codes = pd.factorize(codes)
            chances = values[np.searchsorted(own, codes)][at]
            columns["score"] += np.add.reduceat(chances, np.cumsum(sizes) - sizes).tolist()
            for tokens in documents:
                columns["n_tokens"].append(len(tokens))
                columns["n_known"].append(sum(map(seen.__getitem__, tokens)))
                columns["base_score"].append(sum(map(chance.__getitem__, tokens)))
        return pa.table({"id": texts["id"], "row": texts["row"], "training": texts["training"], **columns})

    asked = dealt.groupBy("block").applyInArrow(used, "block int, kind int, key long")
    answers = asked.join(values, ["kind", "key"]).select("block", "kind", "key", "value", "grown").checkpoint()
    longer = _gains_of_longer_contexts(dealt.drop("id"), answers.filter("grown"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"id {kind}, row long, training boolean, n_tokens long, n_known long, base_score double, score double")
    )
    scored = scored.checkpoint()
    dealt.unpersist()
    return scored, longer, train_tokens


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a suffix tree and, for comparison, with single words.

    The model learns from the rows for which ``training`` holds. Returns the id
    column, ``training``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that the training texts have), ``train_tokens`` (all tokens of the training
    texts), ``base_score`` (the log10 chance of the tokens by their smoothed
    frequencies) and ``score`` (the log10 chance of the text by the tree). A null
    text counts as empty and is just an end. Repeated rows are scored alike; other
    columns are read only by ``training``, where null means no. Without training
    texts every byte has the same chance.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    with short_lived_shuffles(spark):
        scored, longer, train_tokens = _scored(rows)
    return scored.join(longer, "row", "left").select(
        F.col("id").alias(id_col),
        "training",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"),
    )
