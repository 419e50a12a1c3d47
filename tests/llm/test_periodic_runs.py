"""Periodic runs against trying every period at every place, on texts made up here."""

from __future__ import annotations

import random
import time

from offerkit.llm.periodic_runs import collapse_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        place = period
        while place < len(words):
            first = place
            while place < len(words) and words[place] == words[place - period]:
                place += 1
            start, length = first - period, place - first + period
            run = words[start : start + length]
            if length >= max(12, 2 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            place += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[list[str]]:
    pick = random.Random(5)
    texts = []
    for _ in range(400):
        kinds, words = pick.choice([1, 2, 3, 8]), []
        for _ in range(pick.randint(0, 6)):
            period = [f"w{pick.randrange(kinds)}" for _ in range(pick.choice([1, 2, 3, 5, 7, 12, 13, 20, 30]))]
            words += (period * pick.randint(1, 5))[: pick.randint(1, 90)]
            if pick.random() < 0.3:
                words += words[-pick.randint(1, len(words)) :]
        texts.append(words[:250])
    return texts


def test_runs_equal_trying_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, "\t".join(t), 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    total = 0
    for row in rows:
        words = texts[row["doc_id"]]
        runs = runs_of(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(runs)
    assert total > 300


def test_odd_texts(spark):
    texts = [None, "", " \n", "a " * 11, "a " * 12, "Ünö\x0bzwei " * 6, "a b " * 12]
    docs = spark.createDataFrame([(None, t) for t in texts] * 2, "doc_id long, text string")
    kept = sorted(r["collapsed"] for r in collapse_runs(docs).collect())
    assert kept == sorted(["", "", "", "a " * 10 + "a", "a", "Ünö zwei", "a b"] * 2)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_long_texts_of_few_words_take_no_square_of_time(spark):
    texts = ["0 " * 300_000, ("0 " * 100_000 + "1 ") * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    rows = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in collapse_runs(docs).collect()}
    assert time.monotonic() - started < 60
    assert rows[0] == [(0, 300_000, 1)]
    assert rows[1] == [(0, 100_000, 1), (0, 300_003, 100_001), (100_001, 100_000, 1), (200_002, 100_000, 1)]
