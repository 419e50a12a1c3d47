"""The hash trees against ones built in plain Python, on rows made up here."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from offerkit.llm.manifest import prove_rows, recompute_root, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def test_roots_and_proofs(spark):
    sizes = {None: 3, "": 1, "b": 16, "a": 17, "z": 700, "é": 257}
    rows = [(i, s, f"t{i}") for s, n in sizes.items() for i in range(n)]
    rows += [(0, f"s{i:03}", None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").repartition(7)
    leaves = docs.select("doc_id", "source", "text", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    proven = prove_rows(leaves.withColumn("root", F.lit(1))).withColumn("again", recompute_root(F.col("leaf"), F.col("proof")))
    found = proven.collect()
    assert len(found) == len(rows)

    trees: dict = {}
    for i, source, text in sorted(rows, key=lambda r: r[0]):
        parts = (f"{len(v)}:{v}" if v is not None else "-" for v in (str(i), text))
        trees.setdefault(source, []).append(digest(*parts))
    roots = {source: root_of(nodes) for source, nodes in trees.items()}
    order = sorted(roots, key=lambda s: (s is not None, (s or "").encode()))
    whole = root_of([roots[s] for s in order])
    for row in found:
        assert row["leaf"] == trees[row["source"]][row["doc_id"]]
        assert (row["subroot"], row["root"], row["again"]) == (roots[row["source"]], whole, whole)


def test_a_changed_row_does_not_fit(spark):
    leaves = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), row_digest(F.col("id")).alias("leaf"))
    forged = recompute_root(row_digest(F.col("doc_id") + 1), F.col("proof"))
    assert prove_rows(leaves).filter(forged == F.col("root")).count() == 0


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "s", "a"), (None, "s", "a"), (1, None, None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", row_digest(F.col("text")))
    proven = prove_rows(leaves).filter(recompute_root(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert proven.count() == 3
    assert prove_rows(leaves.limit(0)).count() == 0
    alone = prove_rows(leaves.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []
