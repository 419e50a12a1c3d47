"""Sharding by proportional stratified interleaving.

Rows of each source are shuffled by a seeded hash and ranked. A row's rank as a
share of its source says where in the corpus it goes, so every stretch of the
resulting order, and with it every shard, has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers.
ROWS_PER_NUMBERING = 50_000


def _numbered(rows: DataFrame, strata: list[str], place: Column, parts: int, order: list[str]) -> DataFrame:
    """Add ``number``, from 0 within each of the strata, in the order of place and then of the columns.

    place lies between 0 and 1. Each of its parts is numbered by itself and moved
    up by the rows of the parts before, so no stratum has to fit a task.
    """
    rows = rows.withColumn("place", place).withColumn("part", F.floor(F.col("place") * parts))
    ahead = Window.partitionBy(*strata).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*strata, "part").agg(F.count("*").alias("in_part"))
    sizes = sizes.withColumn("ahead", F.coalesce(F.sum("in_part").over(ahead), F.lit(0))).drop("in_part")
    within = Window.partitionBy(*strata, "part").orderBy("place", *order)
    return (
        rows.withColumn("row", F.row_number().over(within))
        .join(sizes, [*strata, "part"])
        .withColumn("number", F.col("ahead") + F.col("row") - 1)
        .drop("place", "part", "row", "ahead")
    )


def interleave_by_source(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Deal all rows to shards of equal counts that all have the mixture of sources.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus 16 for its record), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps). Counts
    differ by one at most. Rows without a source are a source of their own, a null
    text counts as empty, and repeated rows each get a slot. Other columns are not
    read. The order depends on the rows and the seed alone, not on partitions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    totals = rows.groupBy("source").agg(F.count("*").alias("in_source"))
    total = totals.agg(F.sum("in_source")).first()[0] or 0
    parts = max(1, -(-total // ROWS_PER_NUMBERING))
    ties = ["id", "text_crc32", "size"]
    shuffled = (F.xxhash64(F.lit(seed), "id", "text_crc32") / 2.0**64 + 0.5).cast("double")
    # The largest hashes round up to 1, which would be a part of its own.
    below_one = F.lit(1 - 2.0**-53)
    ranked = _numbered(rows, ["source"], F.least(shuffled, below_one), parts, ties)
    # Each source starts at an offset of its own, so that many small ones don't meet at one place.
    offset = F.xxhash64(F.lit(seed), "source") / 2.0**64 + 0.5
    share = F.least((F.col("number") + offset) / F.col("in_source"), below_one)
    mixed = ranked.join(totals, "source").withColumn("share", share).drop("number")
    placed = _numbered(mixed.withColumn("all", F.lit(0)), ["all"], F.col("share"), parts, ["source", *ties])
    shard = F.expr(f"number * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("number") - first)
        .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(
    docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id", file_bytes: int = 512 << 20
) -> None:
    """Write the documents to a folder for each shard, in the order of their slots.

    A shard is split by ranges of slots into files of about ``file_bytes`` of text, whose names
    are in the same order. Ids must be unique. The path must not exist yet.
    """
    rows = docs.join(placed.select(id_col, "shard", "slot"), id_col)
    files = max(1, -(-(placed.agg(F.sum("size")).first()[0] or 0) // file_bytes))
    ranges = rows.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ranges.write.partitionBy("shard").parquet(path)
