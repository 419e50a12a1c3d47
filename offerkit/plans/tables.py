"""Access to the input tables of a folder, each ``<name>.parquet``.

Readers select only the columns a job uses, so the Parquet scan reads no
other column and filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.session import table_path
from offerkit.sources.catalog import catalog_from_table
from offerkit.sources.transactions import read_card_txns, read_line_table


class Tables:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, name))

    def card_txns(self) -> DataFrame:
        return read_card_txns(self.spark, table_path(self.dir, "card_txns"))

    def purchases(self) -> DataFrame:
        """Only the ids of the transactions: all the preference jobs need."""
        return self.card_txns().select("user_id", "item_id")

    def catalog(self) -> DataFrame:
        return catalog_from_table(self.read("merchant_categories"))

    def offers(self) -> DataFrame:
        return self.read("offers").select("user_id", "mcc", "rating")

    def requested_users(self) -> DataFrame:
        """Distinct requested customer ids; a repeated request counts once."""
        return self.read("offer_requests").select("user_id").distinct()

    def wide_lines(self) -> DataFrame:
        return read_line_table(self.spark, table_path(self.dir, "txn_lines_wide"))

    def compact_lines(self) -> DataFrame:
        return read_line_table(self.spark, table_path(self.dir, "txn_lines_compact"))

    def requested_users_int(self) -> DataFrame:
        """Requested ids that can have a model vector (ids of ratings fit in 32 bits)."""
        u = F.col("user_id")
        return (
            self.requested_users()
            .where(u.between(-(2**31), 2**31 - 1))
            .select(u.cast("int").alias("user_id"))
        )
