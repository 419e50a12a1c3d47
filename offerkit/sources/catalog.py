"""The merchant-category catalog: (item_id, label) pairs used to label offers.

Labels are kept verbatim (no trimming or case change) except that an empty or
all-white-space label becomes NULL, which later drops that item from a
customer's offers. Repeated ids are kept: an id with two labels labels an
offer twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.functions.parsing import blank_to_null, split_fields
from offerkit.operators.preferences import narrow_id


def catalog_from_table(table: DataFrame) -> DataFrame:
    """item_id INT (fails if it does not fit), label STRING or NULL when blank."""
    return table.select(narrow_id("item_id"), blank_to_null(F.col("label")).alias("label"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from a Parquet table."""
    return catalog_from_table(spark.read.parquet(path))


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from headerless ``id,label`` text lines; only the first two fields count."""
    f = split_fields(F.col("value"))
    rows = spark.read.text(path).where(F.col("value") != "").select(
        F.trim(F.get(f, 0)).cast("bigint").alias("item_id"), F.get(f, 1).alias("label")
    )
    return catalog_from_table(rows)
