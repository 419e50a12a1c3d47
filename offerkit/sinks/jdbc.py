"""Publishing refreshed offers to a relational offers table in one transaction.

The table has columns ``UserID``, ``MCC`` (the category label) and ``Rating``.
Spark's JDBC writer first stages the requested ids and the new rows in two
work tables, in parallel from the executors. Then one transaction on the
driver deletes every row of a requested id and inserts the staged rows, and
commits; any error rolls it back and is raised, so the table is either the
old one or the new one. Connection details are always arguments.

This needs a classic (non-Connect) session, because the transaction runs
through the driver's JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def replace_offers_in_database(
    spark: SparkSession,
    requested: DataFrame,
    new_offers: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    quote: str = '"',
) -> None:
    """Deletes the requested customers' rows and inserts the new ones in one transaction.

    ``requested`` has ``user_id``; ``new_offers`` has ``user_id, mcc, rating``.
    ``table`` must exist with columns UserID, MCC and Rating. ``quote`` is the
    identifier quote of the database (a double quote for most, a backtick
    for MySQL).
    """
    tag = uuid.uuid4().hex[:12]
    ids_table, rows_table = f"offer_ids_{tag}", f"offer_rows_{tag}"
    q = lambda name: f"{quote}{name}{quote}"
    requested.select(F.col("user_id").cast("bigint").alias("user_id")).distinct().write.jdbc(
        url, ids_table, mode="errorifexists", properties=properties
    )
    new_offers.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("mcc").cast("string").alias("mcc"),
        F.col("rating").cast("double").alias("rating"),
    ).write.jdbc(url, rows_table, mode="errorifexists", properties=properties)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(
                f"DELETE FROM {table} WHERE {q('UserID')} IN (SELECT {q('user_id')} FROM {ids_table})"
            )
            stmt.executeUpdate(
                f"INSERT INTO {table} ({q('UserID')}, {q('MCC')}, {q('Rating')}) "
                f"SELECT {q('user_id')}, {q('mcc')}, {q('rating')} FROM {rows_table}"
            )
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        conn.setAutoCommit(True)
        cleanup = conn.createStatement()
        try:
            cleanup.executeUpdate(f"DROP TABLE {ids_table}")
            cleanup.executeUpdate(f"DROP TABLE {rows_table}")
        finally:
            cleanup.close()
    finally:
        conn.close()


def read_offers_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The offers table read back as (user_id, mcc, rating)."""
    return spark.read.jdbc(url, table, properties=properties).select(
        F.col("UserID").cast("bigint").alias("user_id"),
        F.col("MCC").cast("string").alias("mcc"),
        F.col("Rating").cast("double").alias("rating"),
    )


def append_offers_to_database(new_offers: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Inserts offer rows into the table (columns UserID, MCC, Rating); existing rows are untouched."""
    new_offers.select(
        F.col("user_id").cast("bigint").alias("UserID"),
        F.col("mcc").cast("string").alias("MCC"),
        F.col("rating").cast("double").alias("Rating"),
    ).write.jdbc(url, table, mode="append", properties=properties)


def delete_offers_in_database(
    spark: SparkSession,
    requested: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    quote: str = '"',
) -> None:
    """Deletes every row of the requested ids in one transaction (ids staged by Spark first)."""
    empty = requested.sparkSession.createDataFrame([], "user_id BIGINT, mcc STRING, rating DOUBLE")
    replace_offers_in_database(spark, requested, empty, url, table, properties, quote)
