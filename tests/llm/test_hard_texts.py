"""Texts and labels that once broke an operator or its guarantee, made up here."""

from __future__ import annotations

import math
import random
import time
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerkit.llm import language_model, near_duplicates, packing, quality_rules
from offerkit.llm.queries import tokenizer_file


@pytest.mark.parametrize("white", [" ", "\n", "\t", " \n"])
def test_very_long_white_space_is_encoded_as_by_the_tokenizers_library(white):
    known = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoding = packing.load_encoding(tokenizer_file("byte_bpe_50k.tiktoken"), "<|endoftext|>")
    run = white * (1_200_000 // len(white))
    for text in (run, f"a{run}b", f"{run} stone{run}", f"x{run}<|endoftext|>{run}7"):
        ids = packing.encode_text(encoding, text, "<|endoftext|>").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids


def labelled_documents(spark):
    """Good documents with few symbols and bad ones with many; a few good ones have some."""
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(1_500):
        good = i % 3 > 0
        symbols = pick.choice([0, 0, 0, 1]) if good else pick.randint(4, 9)
        words = [f"w{pick.randrange(10**6)}" for _ in range(30)] + ["#####"] * symbols
        pick.shuffle(words)
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


def binomial_tail(rejected: int, total: int, share: float) -> float:
    return math.fsum(math.comb(total, k) * share**k * (1 - share) ** (total - k) for k in range(rejected + 1))


def test_a_cutoff_is_chosen_only_if_exact_sums_prove_it(spark):
    docs, labels = labelled_documents(spark)
    measured = quality_rules.measure_documents(docs, "doc_id", "text", "lang")
    good = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    cutoffs = quality_rules.choose_cutoffs(measured.join(good, "id"), 0.05, 0.05).first()
    shares = defaultdict(list)
    for r in measured.join(good, "id").filter("not base_failed").collect():
        shares[r["good"]].append(r["n_symbols"] / r["word_chars"])
    rules = len(quality_rules.RULES)
    proven, total = [], len(shares[True])
    for cutoff in quality_rules.CUTOFFS["symbol_share"]:
        over = sum(s > cutoff for s in shares[True])
        if binomial_tail(over, total, 0.05 / rules) > 0.05 / rules:
            break
        gain = sum(s > cutoff for s in shares[False]) / len(shares[False]) - over / total
        proven.append((gain, cutoff))
    assert cutoffs["symbol_share"] == max(proven)[1] and max(proven)[0] > 0.5


def test_repeated_labels_and_documents_prove_nothing_more(spark):
    docs, labels = labelled_documents(spark)
    few = docs.filter("doc_id < 60")
    once = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(few, labels).collect()}
    ten = F.explode(F.sequence(F.lit(1), F.lit(10))).alias("copy")
    assert all(once.values())
    repeated = quality_rules.apply_quality_rules(few, labels.select("*", ten)).collect()
    assert {r["doc_id"]: r["kept"] for r in repeated} == once
    copies = few.select("*", ten).withColumn("doc_id", F.col("doc_id") + 10_000 * F.col("copy"))
    copied = labels.select("*", ten).withColumn("doc_id", F.col("doc_id") + 10_000 * F.col("copy"))
    assert all(r["kept"] for r in quality_rules.apply_quality_rules(copies, copied).collect())


def test_pairs_are_found_in_whatever_blocks_they_lie(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_TOGETHER", 3)
    monkeypatch.setattr(near_duplicates, "MOST_PAIRS", 2)
    pick = random.Random(6)
    # Of one sketch: a large component, a smaller one and single documents.
    component = {i: 0 if i < 9 else 9 if i < 13 else i for i in range(20)}
    parity = {i: bytes(pick.choice([0, 0, 0, 255]) if i % 4 == k % 4 else 0 for k in range(256)) for i in range(20)}
    placed = spark.createDataFrame([(s, i, 700, c) for s in (5, 6) for i, c in component.items()], "sketch long, id long, n long, component long")
    lone = spark.createDataFrame([(7, i, 700, 0) for i in range(9)], placed.schema)
    parities = spark.createDataFrame([(i, bytearray(p)) for i, p in parity.items()], "id long, parity binary")
    found = {(r["a"], r["b"]) for r in near_duplicates._possible_pairs(placed.union(lone), parities).collect()}
    expected = set()
    for a in range(20):
        for b in range(a):
            apart = sum((x ^ y).bit_count() for x, y in zip(parity[a], parity[b], strict=True))
            if component[a] != component[b] and 175 * apart <= 25 * 1_400:
                expected.add((a, b))
    assert found == expected and expected


def test_closest_pairs_connect_a_group_without_listing_all_its_pairs(spark):
    pick = random.Random(7)
    # Of one sketch: two sets of 40 documents, made up here, all similar within a set; a few belong together already.
    base = [bytes(pick.randrange(256) for _ in range(256)) for _ in range(2)]
    parity = {i: bytearray(b ^ (pick.random() < 0.1) for b in base[i % 2]) for i in range(80)}
    component = {i: i % 2 if i < 10 else i for i in range(80)}
    placed = spark.createDataFrame([(5, i, c) for i, c in component.items()], "sketch long, id long, component long")
    parities = spark.createDataFrame([(i, 700, p) for i, p in parity.items()], "id long, n long, parity binary")
    pairs = near_duplicates._possible_pairs(placed, parities, closest=True).collect()
    assert len(pairs) <= 2 * 80
    known = spark.createDataFrame([(i, c) for i, c in component.items() if i != c], "a long, b long")
    links = known.union(spark.createDataFrame(pairs, "a long, b long"))
    groups = {r["id"]: r["component"] for r in near_duplicates.connected_components(links).collect()}
    assert groups == {i: i % 2 for i in range(2, 80)}


def test_contexts_of_a_level_are_sent_once(spark, capsys):
    schema = "block int, context long, following int, n long, chance double, gained double"
    counted = spark.createDataFrame([(0, 1, 97, 2, 0.5, 0.0), (1, 1, 98, 1, 0.25, 0.0)], schema)
    language_model._longer_chances(counted).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_long_jobs_leave_no_shuffle_files(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(f"w{k * (1 + i // 4)}" for k in range(40 + i % 4))) for i in range(24)], "doc_id long, text string"
    )

    def shuffled() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        names = [Path(f).name for f in disk.getAllFiles().mkString("\n").split("\n")]
        return {name.split("_")[1] for name in names if name.startswith("shuffle_")}

    for run in (
        lambda: near_duplicates.find_near_duplicates(docs),
        lambda: language_model.score_texts(docs, training=F.col("doc_id") % 5 > 0),
    ):
        before = shuffled()
        found = run()
        until = time.monotonic() + 20
        # Spark deletes them in the background. What a step turned out not to need may still be written after its end.
        while len(left := shuffled() - before) > 3 and time.monotonic() < until:
            time.sleep(0.2)
        assert len(left) <= 3
        assert found.count() == 24
