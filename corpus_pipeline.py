"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm import near_duplicates, packing, quality_model, quality_rules, secret_scan
from offerkit.llm.queries import tokenizer_file
from offerkit.session import new_work_dir, table_path

#: Documents that are less likely to be good are dropped.
LEAST_QUALITY = 0.3


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    model = quality_model.learn_quality(docs, _labels(spark, tables_dir))
    return quality_model.keep_good(docs, model, LEAST_QUALITY)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of the whole row: ids may be null or repeat, and only equal rows share a key."""
    return docs.withColumn("row_key", F.xxhash64(*(part for c in docs.columns for part in (F.col(c), F.isnull(c)))))


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    keyed = _keyed(docs)
    labels = _labels(spark, tables_dir).join(keyed.select("doc_id", "row_key").distinct(), "doc_id")
    judged = quality_rules.apply_quality_rules(keyed, labels, id_col="row_key")
    return keyed.join(judged.filter(~F.col("kept")).select("row_key"), "row_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, if any has one."""
    keyed = _keyed(docs)
    grouped = near_duplicates.find_near_duplicates(keyed, id_col="row_key").select("row_key", "component_id").distinct()
    members = keyed.select("doc_id", "row_key").distinct().join(grouped, "row_key")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in the texts."""
    return secret_scan.redact_secrets(docs, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
