"""Queries that apply the operators to the corpus tables with production settings.

Each takes (spark, tables_dir) and returns one row for each document or
vector, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm import (
    byte_pairs,
    language_model,
    license_scan,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    vector_search,
)
from offerkit.session import table_path


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the text they decode to, of every document."""
    encoded = byte_pairs.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows nearest to every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in secret_scan.BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels of four fifths of the ids."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model.learn_quality(docs, _table(spark, tables_dir, "labels"), folds=5)
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        quality_model.is_held_out("doc_id", folds=5).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 chance of every document under a model of nine tenths of them."""
    held_out = quality_model.is_held_out("doc_id", folds=10)
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), training=~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 40 with equal counts and the same mixture of sources, and the slot of every document."""
    placed = sharding.interleave_by_source(_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or cites, and how surely."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    named = F.array_distinct(F.col("places.label"))
    starts = F.col("places.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(named), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, F.col("notices.label"))), ",").alias("labels"),
        # A phrase is found as a whole.
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("notices.contained")), F.lit(0.0)))
        .alias("score"),
    )
