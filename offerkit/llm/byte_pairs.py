"""Byte-pair encoding and decoding with a published vocabulary.

Every pair of neighbouring symbols in a word is a leaf of a segment tree that
holds the pair's merge rank. The root is then the leftmost pair of lowest rank.
Merging it changes three leaves, so a merge costs the tree's height instead of
another pass over the word. Many words are merged at once, one tree per row of
an array.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_MERGE = np.int64(1) << 62
#: Elements of one array of trees; bounds the memory of a batch of words.
TREE_ELEMENTS = 1 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 500_000
#: Characters that are split into words at a time.
SLICE_CHARS = 1 << 20


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in printable)}
    return [chr(others.get(b, b)) for b in range(256)]


class PairRanks:
    """Merge rank and merged symbol of each pair of symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        keys = left * self.size + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pair's rank, or NO_MERGE; a symbol of -1 pairs with nothing."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.order[at], NO_MERGE)


def merge_words(symbols: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Apply all merges to each row of symbols.

    Rows are as wide as a power of two and padded with -1, which also takes the
    place of symbols that were merged into the one before.
    """
    words, width = symbols.shape
    shift = width.bit_length() - 1
    places = np.arange(width, dtype=np.int64)

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        rank = pairs.rank(left, right)
        return np.where(rank < NO_MERGE, rank << shift | place, NO_MERGE)

    # One more column stands for the outside of the word, on both sides.
    symbols = np.concatenate([symbols, np.full((words, 1), -1, np.int64)], axis=1)
    following = np.broadcast_to(np.append(places + 1, width), (words, width + 1)).copy()
    preceding = np.broadcast_to(np.append(places - 1, width), (words, width + 1)).copy()
    preceding[:, 0] = width
    tree = np.full((words, 2 * width), NO_MERGE, np.int64)
    tree[:, width:] = leaf(symbols[:, :-1], symbols[:, 1:], places)
    level = width
    while level > 1:
        np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
        level //= 2

    live = np.flatnonzero(tree[:, 1] < NO_MERGE)
    while len(live):
        root = tree[live, 1]
        at, merged = root & (width - 1), pairs.merged[root >> shift]
        gone, before = following[live, at], preceding[live, at]
        after = following[live, gone]
        symbols[live, at] = merged
        symbols[live, gone] = -1
        following[live, at] = after
        preceding[live, after] = at
        rows = np.concatenate([live, live, live])
        # The last leaf has no right neighbour and stays NO_MERGE, so it can stand for the outside.
        nodes = np.concatenate([gone, at, np.minimum(before, width - 1)]) + width
        tree[rows, nodes] = np.concatenate(
            [
                np.full(len(live), NO_MERGE),
                leaf(merged, symbols[live, after], at),
                leaf(symbols[live, before], merged, before),
            ]
        )
        for _ in range(shift):
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        live = live[tree[live, 1] < NO_MERGE]
    return symbols[:, :-1]


class BytePairTokenizer:
    """Encodes and decodes as the tokenizer file prescribes.

    The file holds a byte-level BPE model with word-end symbols, whose texts are
    composed (NFC), lower-cased and split by a pattern that drops white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self.pairs = PairRanks(vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        end = model["end_of_word_suffix"] or ""
        inner = _byte_symbols()
        self.inner = np.array([vocabulary[s] for s in inner], np.int64)
        self.last = np.array([vocabulary[s + end] for s in inner], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        # Lower-casing single characters, as the tokenizer does, knows no final sigma.
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _pieces(self, text: str) -> list[str | int]:
        """The words of the text, with the ids of special tokens among them."""
        if self.find_special is None or not self.find_special.search(text):
            return self._words(text)
        pieces: list[str | int] = []
        for k, part in enumerate(self.find_special.split(text)):
            pieces += [self.special[part]] if k % 2 else self._words(part)
        return pieces

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        spelled = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(s) for s in spelled])
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            step = max(1, TREE_ELEMENTS // int(width))
            for start in range(0, len(group), step):
                part = group[start : start + step]
                size = lengths[part]
                symbols = np.full((len(part), int(width)), -1, np.int64)
                filled = np.arange(width) < size[:, None]
                symbols[filled] = self.inner[np.frombuffer(b"".join(spelled[i] for i in part), np.uint8)]
                ends = np.frombuffer(bytes(spelled[i][-1] for i in part), np.uint8)
                symbols[np.arange(len(part)), size - 1] = self.last[ends]
                merged = merge_words(symbols, self.pairs)
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                stops = np.cumsum(kept.sum(axis=1)) * 4
                begin = 0
                for i, stop in zip(part.tolist(), stops.tolist(), strict=True):
                    self.known[words[i]] = ids[begin:stop]
                    begin = stop

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        waiting: list[list[str | int]] = []
        chars = 0
        for text in texts:
            waiting.append(self._pieces(text))
            chars += len(text)
            if chars >= SLICE_CHARS:
                yield from self._encode_pieces(waiting)
                waiting, chars = [], 0
        yield from self._encode_pieces(waiting)

    def _encode_pieces(self, documents: list[list[str | int]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        if not self.known:
            self.known |= {i: np.uint32(i).tobytes() for i in self.special.values()}
        fresh = set().union(*documents).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        for pieces in documents:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones too, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> BytePairTokenizer:
    """The tokenizer of a file, kept for later tasks of the same Python worker."""
    return BytePairTokenizer(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns the id column, ``token_ids`` (binary: unsigned 32-bit integers, little
    endian) and ``decoded``. A null text counts as empty and gives no ids and an
    empty ``decoded``. Rows are handled one by one, so repeated rows, null ids and
    other columns of any name do no harm; those columns are not returned.
    ``tokenizer_file`` must exist on every machine.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            # A few documents at a time: ids and decoded text are larger than the text.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = list(tokenizer.encode(text.as_py() for text in part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                    names=["id", "token_ids", "decoded"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_col)
