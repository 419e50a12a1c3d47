"""Packing of tokenized documents into training sequences by minimum bin slack.

A document's ids are cut at every full sequence; only what is left over has to
share one. The left-overs are counted by length, which gives a table of at most
``sequence_length - 1`` rows however many documents there are. From it, the
planner fills one sequence after another: a bitset of reachable sums finds the
set of lengths that comes closest to the free space, and that pattern is used
as often as the counts allow. The pieces are then dealt to the patterns by
their rank within their length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.session import shared_dir

#: How byte-level BPE vocabularies of this family split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So much white space in a row is more than the split pattern can take.
LONG_WHITE = regex.compile(r"\p{White_Space}{100000,}+")
#: Rows of one length that are numbered by one task.
ROWS_PER_NUMBERING = 100_000


@lru_cache(maxsize=4)
def load_encoding(ranks_file: str, end_token: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a file of ranks; the end token follows the last rank."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={end_token: max(ranks.values()) + 1}
    )


def encode_text(encoding: tiktoken.Encoding, text: str, end_token: str) -> np.ndarray:
    """The ids of a text, in which the end token may occur."""
    parts, done = [], 0
    for run in LONG_WHITE.finditer(text):
        # As in the split pattern, the last of the white space belongs to the word that follows.
        ends = run.end() == len(text) or text.startswith(end_token, run.end())
        stop = run.end() if ends else run.end() - 1
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : stop]), np.uint32))
        done = stop
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def tokenized_pieces(
    docs: DataFrame, ranks_file: str, sequence_length: int, separator: int, end_token: str, id_col: str, text_col: str
) -> DataFrame:
    """Each document's pieces: id, start, length, ids_crc32, doc_tokens."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file, end_token)
        last = np.array([separator], "<u4")
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for k, text in enumerate(batch["text"]):
                ids = np.append(encode_text(encoding, text.as_py(), end_token), last).astype("<u4")
                for begin in range(0, len(ids), sequence_length):
                    piece = ids[begin : begin + sequence_length]
                    row.append(k)
                    start.append(begin)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def closest_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length fill the space as far as possible.

    Bit s of a bitset says that some of the lengths seen so far add up to s.
    Lengths enter largest first, each in groups of 1, 2, 4, ... pieces, and the
    way back through the bitsets tells which groups make up the best sum.
    """
    full = (1 << space + 1) - 1
    reachable = 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((x for x in counts if x <= space), reverse=True):
        left, group = min(counts[length], space // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reachable))
            reachable |= reachable << length * group & full
            left -= group
            group *= 2
        if reachable >> space & 1:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            used[length] = used.get(length, 0) + group
    return used


def plan_patterns(counts: dict[int, int], sequence_length: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths, and how many sequences each one fills.

    The longest piece that is left opens a sequence. If the rest can't be filled
    exactly, a smaller power of two that can be is taken instead, since such a
    sequence needs no padding either.
    """
    left = {length: n for length, n in counts.items() if n}
    patterns: list[tuple[int, dict[int, int]]] = []
    while left:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        best: dict[int, int] = {}
        size = sequence_length
        while size >= longest:
            used = closest_fill(others, size - longest)
            exact = longest + sum(x * n for x, n in used.items()) == size
            if exact or size == sequence_length:
                best = used
            if exact:
                break
            size = (1 << (size - 1).bit_length()) // 2
        best = {**best, longest: best.get(longest, 0) + 1}
        times = min(left[x] // n for x, n in best.items())
        patterns.append((times, best))
        left = {x: n - times * best.get(x, 0) for x, n in left.items() if n > times * best.get(x, 0)}
    return patterns


def _places(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length: first rank, pieces a sequence, first sequence and offset, of each pattern that has it."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranked: dict[int, int] = {}
    sequence = 0
    for times, used in patterns:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places.setdefault(length, []).append((ranked.get(length, 0), n, sequence, offset))
            ranked[length] = ranked.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in places.items()}


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    sequence_length: int = 1024,
    separator: int = 0,
    end_token: str = "<|endoftext|>",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents, each followed by the separator id, into sequences.

    Returns a row for each piece of a document: the id column, ``start`` (ids of
    the document before the piece), ``length``, ``ids_crc32``, ``doc_tokens``
    (with the separator), ``sequence_id`` and ``offset`` (the piece's place in
    its sequence, without gaps). A null or empty text is a single separator.
    Repeated rows and null ids are packed like any other; other columns, of any
    name, are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    pieces = tokenized_pieces(docs, ranks_file, sequence_length, separator, end_token, id_col, text_col)
    # Tokenizing is the costly step: its narrow result is kept where a lost executor can't take it.
    pieces = pieces.checkpoint()

    # Pieces of a length are numbered in groups, so that a common length takes many tasks.
    counted = pieces.groupBy("length").count().collect()  # at most a row for each length
    counts = {r["length"]: r["count"] for r in counted}
    groups = max(1, -(-max(counts.values(), default=1) // ROWS_PER_NUMBERING))
    order = F.xxhash64("id", "start", "ids_crc32")
    pieces = pieces.withColumn("group", F.pmod(order, F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "group").count()
    firsts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "group").orderBy(order, "id", "start", "doc_tokens")
    ranked = (
        pieces.withColumn("row", F.row_number().over(within) - 1)
        .join(firsts, ["length", "group"])
        .select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("row")).alias("rank"))
    )

    shared = {length: n for length, n in counts.items() if length < sequence_length}
    places = _places(plan_patterns(shared, sequence_length))
    full = counts.get(sequence_length, 0)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = rows["rank"].to_numpy().copy(), np.zeros(len(rows), np.int64)
            lengths = rows["length"].to_numpy()
            for length in np.unique(lengths[lengths < sequence_length]):
                of = np.flatnonzero(lengths == length)
                first, n, at, begin = places[int(length)]
                rank = sequence[of]
                k = np.searchsorted(first, rank, "right") - 1
                window, slot = np.divmod(rank - first[k], n[k])
                sequence[of] = full + at[k] + window
                offset[of] = begin[k] + slot * length
            yield rows.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    kind = ranked.schema["id"].dataType.simpleString()
    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInPandas(place, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
