"""Text exports: the preference export and the recommendations file.

Both are headerless comma-separated files written by Spark's CSV writer,
which prints doubles with the shortest text that reads back to the same value.

A new preference export replaces the earlier one without deleting it: the files
of the earlier one move to a subfolder whose name starts with an underscore,
which Spark's readers skip. The job never removes files it did not write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, split_fields
from offerkit.operators.preferences import narrow_id, require_narrow_ids
from offerkit.sources.transactions import read_text_lines


def write_preferences_csv(preferences: DataFrame, path: str) -> None:
    """Writes ``user_id,item_id,rating`` lines, in no order, as the only visible export in ``path``.

    All lines are written before the earlier export moves out of sight. A run that
    stops while files move can leave a part; the next export puts that right.
    """
    spark, run = preferences.sparkSession, uuid.uuid4().hex
    new, earlier = f"{path}/_new-{run}", f"{path}/_earlier-{run}"
    preferences.select("user_id", "item_id", "rating").write.option("header", "false").csv(new)
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    store = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def move_visible(source: str, target: str) -> None:
        store.mkdirs(to_path(target))
        for status in store.listStatus(to_path(source)):
            name = status.getPath().getName()
            if name[0] not in "_." and not store.rename(status.getPath(), to_path(f"{target}/{name}")):
                raise OSError(f"cannot move {name} from {source} to {target}")

    move_visible(path, earlier)
    move_visible(new, path)


def read_preferences_csv(spark: SparkSession, path: str, wide_ids: bool = False) -> DataFrame:
    """Loads ``user,item,rating`` lines; any malformed line fails, also if no column is read.

    A line with another field count, a non-numeric field or (unless
    ``wide_ids``) an id outside 32 bits raises an error naming the line.
    """
    fields = split_fields(F.col("value"))
    bad = (
        (F.size("f") != 3)
        | ~F.get("f", 0).rlike(INTEGER_PATTERN)
        | ~F.get("f", 1).rlike(INTEGER_PATTERN)
        | ~F.get("f", 2).rlike(DECIMAL_PATTERN)
        | F.trim(F.get("f", 0)).try_cast("bigint").isNull()
        | F.trim(F.get("f", 1)).try_cast("bigint").isNull()
    )
    checked = (
        spark.read.text(path)
        .select(fields.alias("f"), F.col("value"))
        .where(
            F.when(
                bad, F.raise_error(F.concat(F.lit("malformed preference line: "), F.col("value"))).cast("boolean")
            ).otherwise(True)
        )
        .select(
            F.trim(F.get("f", 0)).cast("bigint").alias("user_id"),
            F.trim(F.get("f", 1)).cast("bigint").alias("item_id"),
            F.trim(F.get("f", 2)).cast("double").alias("rating"),
        )
    )
    if wide_ids:
        return checked
    narrow = require_narrow_ids(checked, "user_id", "item_id")
    return narrow.select(narrow_id("user_id"), narrow_id("item_id"), "rating")


def write_recommendations_file(top: DataFrame, path: str, partitions: int | None = None) -> None:
    """Writes ``user_id,item_id,score`` lines; each user's rows consecutive, best first.

    Rows are hash-partitioned by user and sorted within each part file by
    (user, position), so one user's list is never split across files.
    """
    parts = partitions or top.sparkSession.sparkContext.defaultParallelism
    (
        top.repartition(parts, "user_id")
        .sortWithinPartitions("user_id", "position")
        .select("user_id", "item_id", "score")
        .write.mode("errorifexists")
        .option("header", "false")
        .csv(path)
    )


def read_recommendations_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads the file back, numbering each user's lines in file order as ``position``."""
    lines = read_text_lines(spark, path).where(F.col("line") != "")
    f = split_fields(F.col("line"))
    rows = lines.select(
        "file_name",
        "line_no",
        F.get(f, 0).cast("int").alias("user_id"),
        F.get(f, 1).cast("int").alias("item_id"),
        F.get(f, 2).cast("double").alias("score"),
    )
    order = Window.partitionBy("user_id").orderBy("file_name", "line_no")
    return rows.select(
        "user_id", "item_id", "score", F.row_number().over(order).cast("int").alias("position")
    )
