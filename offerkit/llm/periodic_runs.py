"""Stretches of a text that repeat themselves at once, such as a looping generator's output.

The words of a text are read once, in order. An earlier occurrence of the same
word, so many words ago, is a match at that lag. Each lag that is being matched has
a count, which every further match raises. Where it breaks off, the stretch is
reported if it is long enough.

To start a count for every earlier occurrence would take the square of a text's
length. So a lag is only taken up where, by their hashes, as many words recur as a
run of that lag must repeat. Of places that recur again and again at short
distances, the first alone takes up longer lags. No run is lost by this: if every
place in the second copy of a period recurred at a short distance, the period would
itself be made up of shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and two periods. At any lag it repeats half of them.
LEAST_WORDS = 12
SLICE_BYTES = 2 << 20


def _followed(first: np.ndarray, then: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of the words in ``first`` together with those in ``then``, which stand so many places later."""
    then = then[distance:]
    mixed = first[: len(then)] * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) + then


def _long_lags(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a gram of ``size`` words already stood so many words before, or up to twice as many; the lags."""
    places = np.flatnonzero(pd.Series(grams).duplicated(keep=False))
    places = places[np.lexsort((places, grams[places]))]
    another = np.append(False, grams[places][1:] != grams[places][:-1])[: len(places)]
    # Numbers that grow by gram and place, further apart between grams than any lag.
    line = places + np.cumsum(another) * (len(grams) + 2 * size)
    alone = np.append(True, np.diff(line) > size // 2)[: len(line)]
    place, here = places[alone], line[alone]
    start = np.searchsorted(line, here - 2 * size + 1)
    count = np.searchsorted(line, here - size, "right") - start
    before = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
    return np.repeat(place, count), np.repeat(here, count) - line[before]


class _Stretches:
    """Hashes of any stretch of words: the sum of word * BASE**place, modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, self.BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.powers[:-1], dtype=np.uint64))

    def matched(self, place: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """How many words in a row, around each place, equal those that stand ``lag`` words before them."""
        start, stop, step = place.copy(), place.copy(), 1 << (len(self.sums) - 1).bit_length()
        while step := step >> 1:
            for low, high, moved in ((start - step, start, start), (stop, stop + step, stop)):
                fits = np.flatnonzero((low >= lag) & (high < len(self.sums)))
                a, b, q = low[fits], high[fits], lag[fits]
                same = (self.sums[b - q] - self.sums[a - q]) * self.powers[q] == self.sums[b] - self.sums[a]
                moved[fits[same]] += step if moved is stop else -step
        return stop - start


def lags_to_follow(texts: Sequence[list[bytes]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """The texts that may have runs: their number, and the places where a lag is to be taken up, in order."""
    sizes = np.array([len(words) for words in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    words = np.array([*(w for words in texts for w in words), b""], object)
    # With the text's number in it, a word is not the same in another text.
    one = pd.util.hash_array(words, categorize=False)[:-1] ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    two = _followed(one, one, 1)
    grams = _followed(_followed(two, two, 2), two, 4)
    found = []
    for lag in range(1, min(LEAST_WORDS, len(grams))):
        same = grams[lag:] == grams[:-lag]
        place = lag + np.flatnonzero(same & ~np.append(False, same[:-1]))
        found.append((place, np.full(len(place), lag)))
    size, stretches = LEAST_WORDS, None
    grams = _followed(grams, grams, size // 2)
    while len(grams) and pd.Series(grams).duplicated().any():
        place, lag = _long_lags(grams, size)
        if len(place):
            stretches = stretches or _Stretches(one)
            enough = stretches.matched(place, lag) >= lag
            found.append((place[enough], lag[enough]))
        grams, size = _followed(grams, grams, size), 2 * size
    if found:
        place, lag = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(place, kind="stable")
        place, lag = place[order], lag[order]
        own = text[place]
        place = place - (np.cumsum(sizes) - sizes)[own]
        for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            if len(part):
                yield int(own[part[0]]), list(zip(place[part].tolist(), lag[part].tolist(), strict=True))


def _is_shortest(words: list[bytes], start: int, period: int) -> bool:
    """Whether the words of one period are not themselves a shorter sequence several times over."""
    once, left, factor = words[start : start + period], period, 2
    while left > 1:
        factor = left if factor * factor > left else factor
        if left % factor == 0:
            turn = period // factor
            if once[turn:] + once[:turn] == once:
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


def find_runs(words: list[bytes], openings: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by start and then period.

    ``openings`` lists places and lags to take up there, in order of place.
    """
    runs, active, place = [], {}, 0
    waiting = iter(openings)
    opening = next(waiting, None)
    while active or opening:
        if not active:
            place = opening[0]
        while opening and opening[0] == place:
            lag = opening[1]
            if lag not in active:
                since = place
                while since > lag and words[since - 1] == words[since - 1 - lag]:
                    since -= 1
                active[lag] = place - since
            opening = next(waiting, None)
        word = words[place] if place < len(words) else None
        for lag in list(active):
            if words[place - lag] == word:
                active[lag] += 1
            else:
                length = active.pop(lag) + lag
                if length >= max(LEAST_WORDS, 2 * lag) and _is_shortest(words, place - length, lag):
                    runs.append((place - length, length, lag))
        place += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, end = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[end:start]
        end = max(end, stop)
    return kept + words[end:]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs in every whole text, and keep one period of each.

    Returns the id column, ``runs`` (start, length and period of each run in words,
    by start and then period) and ``collapsed``, the other words joined by single
    spaces. Words are split at ASCII white space and compared as they are. A run
    has 12 words or more, two whole periods or more, and no shorter period; it
    reaches as far as the period holds, so runs can overlap. A null, empty or blank
    text has no runs and collapses to an empty one. Repeated rows are returned as
    often, other columns are not read, and an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < SLICE_BYTES:
                    text = batch["text"][start + len(texts)].as_py()
                    texts.append(text.split())
                    size += len(text)
                runs: list[list] = [[] for _ in texts]
                for number, openings in lags_to_follow(texts):
                    runs[number] = find_runs(texts[number], openings)
                collapsed = [b" ".join(_without_repeats(*pair)) for pair in zip(texts, runs, strict=True)]
                named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
                spans = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                columns = [batch["id"].slice(start, len(texts)), pa.array(named, spans), pa.array(collapsed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])
                start += len(texts)

    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = rows.mapInArrow(search, schema)
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
