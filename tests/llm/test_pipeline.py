"""Stages of the corpus pipeline on rows made up here, with ids that are null or repeat."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_one_row_of_each_group_stays(spark):
    text, other = (" ".join(f"{w}{k}" for k in range(60)) for w in ("stone", "river"))
    rows = [(i, text, "en", "s", len(text)) for i in (7, 3, 3, None, None)]
    rows += [(i, other, "en", "s", len(other)) for i in (None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(3, text), (None, other)} and len(kept) == 2


def test_rules_judge_each_row(spark, tmp_path):
    good = " ".join(f"stone{k}" for k in range(60))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i in (1, None) for t in (good, "short")], SCHEMA)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.apply_rules(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "None"] and {r["text"] for r in kept} == {good}
