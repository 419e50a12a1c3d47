"""Card-transaction sources: typed tables and raw comma-separated feed lines.

Two line layouts exist. The *wide* card feed has 13 or more fields; the
*compact* legacy extract has 9. Both become the same nine typed columns.
Lines are split on every comma (quotes mean nothing), so a quoted comma
shifts later fields and the line is rejected by the field checks.

A line is accepted when it has enough fields, integer customer and category
ids, a decimal amount and a ``M/D/Y`` date before the first space of the
date field. Every other line goes to quarantine with the first failed check
as its reason; none is dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.functions.parsing import (
    date_token,
    field,
    lenient_mdy_date,
    split_fields,
    to_double,
    to_long,
)


@dataclass(frozen=True)
class LineLayout:
    """Zero-based field positions of one feed layout."""

    name: str
    min_fields: int
    user_id: int
    last_name: int
    initial: int
    description: int
    amount: int
    vendor: int
    txn_date: int
    category: int
    item_id: int


# Card feed: 0 customer, 1 organisation, 2 masked card, 3 posting date, 4 last name,
# 5 initial, 6 description, 7 amount, 8 vendor, 9 date and time, 10 city,
# 11 category text, 12 category id.
WIDE = LineLayout("wide", 13, 0, 4, 5, 6, 7, 8, 9, 11, 12)
# Legacy extract: 0 customer, 1 last name, 2 initial, 3 description, 4 amount,
# 5 vendor, 6 date and time, 7 category id, 8 category text.
COMPACT = LineLayout("compact", 9, 0, 1, 2, 3, 4, 5, 6, 8, 7)

LAYOUTS = {"wide": WIDE, "compact": COMPACT}

TRANSACTION_COLUMNS = [
    "user_id",
    "last_name",
    "initial",
    "description",
    "amount",
    "vendor",
    "txn_date",
    "item_id",
    "category",
]

LINE_TABLE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason", "line"]
ACCEPTED_COLUMNS = ["line_id", *TRANSACTION_COLUMNS]


def layout_of(layout: str | LineLayout) -> LineLayout:
    if isinstance(layout, LineLayout):
        return layout
    try:
        return LAYOUTS[layout]
    except KeyError:
        raise ValueError(f"unknown line layout {layout!r}; expected one of {sorted(LAYOUTS)}") from None


def read_card_txns(spark: SparkSession, path: str) -> DataFrame:
    """The typed transactions table (Parquet)."""
    return spark.read.parquet(path)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A staged table of raw feed lines: line_id, file_name, line_no, line."""
    return spark.read.parquet(path).select(*LINE_TABLE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files read as text, one row per line, with file and line number.

    Line numbers are exact without sending a whole file to one task: each
    file block's lines are counted, the counts of the blocks before it in the
    same file are summed, and that offset is added to the row's position
    inside its block. ``line_id`` is a 64-bit hash of (file, line number).
    CR, LF and CRLF line ends are all accepted by the text reader.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_seq"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count("*").alias("block_lines"), F.min("row_seq").alias("first_seq")
    )
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per file block; Spark broadcasts it back to the lines when its
    # measured size allows and shuffles otherwise.
    offsets = blocks.select(
        "file_name",
        "block_start",
        "first_seq",
        F.coalesce(F.sum("block_lines").over(before), F.lit(0)).alias("lines_before"),
    )
    numbered = raw.join(offsets, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_seq") - F.col("first_seq") + 1).cast("int").alias("line_no"),
        "line",
    )
    return numbered.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line"
    )


def validate_lines(lines: DataFrame, layout: str | LineLayout) -> DataFrame:
    """Type every line and give the reason it is rejected (NULL when accepted).

    Keeps ``line_id``, ``file_name``, ``line_no`` and ``line`` next to the nine
    transaction columns. A typed value is NULL exactly when its field fails
    its check, so the reason is read off the typed columns: the first failed
    check in field order (field count, customer id, category id, amount,
    date). The typed values are only meaningful on accepted rows.
    """
    lay = layout_of(layout)
    f = F.col("_fields")
    typed = lines.withColumn("_fields", split_fields(F.col("line"))).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        to_long(field(f, lay.user_id)).alias("user_id"),
        field(f, lay.last_name).alias("last_name"),
        field(f, lay.initial).alias("initial"),
        field(f, lay.description).alias("description"),
        to_double(field(f, lay.amount)).alias("amount"),
        field(f, lay.vendor).alias("vendor"),
        lenient_mdy_date(date_token(field(f, lay.txn_date))).alias("txn_date"),
        to_long(field(f, lay.item_id)).alias("item_id"),
        field(f, lay.category).alias("category"),
        F.size(f).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") < lay.min_fields, F.lit(f"fewer than {lay.min_fields} fields"))
        .when(F.col("user_id").isNull(), F.lit(f"customer id (field {lay.user_id}) is not an integer"))
        .when(F.col("item_id").isNull(), F.lit(f"category id (field {lay.item_id}) is not an integer"))
        .when(F.col("amount").isNull(), F.lit(f"amount (field {lay.amount}) is not a number"))
        .when(F.col("txn_date").isNull(), F.lit(f"date (field {lay.txn_date}) is not month/day/year"))
    )
    return typed.withColumn("reason", reason).drop("_n")


def _settled(validated: DataFrame) -> DataFrame:
    """The validated rows behind a one-row ``inline``.

    A filter on ``reason`` would otherwise be pushed below the projection and
    re-expand the whole split-and-parse expression once per field reference;
    above the generator it is evaluated on the finished row.
    """
    return validated.select(F.inline(F.array(F.struct(*[F.col(c) for c in validated.columns]))))


def parse_transaction_lines(lines: DataFrame, layout: str | LineLayout) -> DataFrame:
    """Accepted lines as typed transactions, keyed by ``line_id``.

    The filter sits on the validity of every checked field, so column pruning
    never skips the amount and date checks even when later steps only use ids.
    """
    return _settled(validate_lines(lines, layout)).where(F.col("reason").isNull()).select(
        "line_id", *TRANSACTION_COLUMNS
    )


def rejected_transaction_lines(
    lines: DataFrame, layout: str | LineLayout, with_text: bool = False
) -> DataFrame:
    """Lines that fail validation, with file, line number and the first failed check."""
    cols = ["line_id", "file_name", "line_no", "reason"] + (["line"] if with_text else [])
    return _settled(validate_lines(lines, layout)).where(F.col("reason").isNotNull()).select(*cols)


def sort_lines(lines: DataFrame, layout: str | LineLayout, keep: list[str] = ACCEPTED_COLUMNS) -> DataFrame:
    """Every line, typed once, with a ``status`` of accepted or rejected to partition a table by.

    Accepted lines have the columns ``keep``. Rejected ones have their raw text, file, line number and
    reason. ``read_sorted_lines`` reads the two apart. Works on batches and on streams.
    """
    rejected = F.col("reason").isNotNull()
    only_rejected = [c for c in QUARANTINE_COLUMNS if c not in keep]
    return validate_lines(lines, layout).select(
        *keep,
        *(F.when(rejected, F.col(c)).alias(c) for c in only_rejected),
        F.when(rejected, "rejected").otherwise("accepted").alias("status"),
    )


def read_sorted_lines(
    spark: SparkSession, path: str, keep: list[str] = ACCEPTED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """The accepted lines and the quarantine of a table that was written from ``sort_lines``."""
    schema = sort_lines(spark.createDataFrame([], LINE_SCHEMA), WIDE, keep).schema
    stored = spark.read.schema(schema).parquet(path)
    return (
        stored.where(F.col("status") == "accepted").select(*keep),
        stored.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS),
    )


def parse_or_fail(lines: DataFrame, layout: str | LineLayout) -> DataFrame:
    """Typed transactions that raise on the first malformed line, as a strict loader.

    The error names the file, the line number and the reason.
    """
    validated = _settled(validate_lines(lines, layout))
    checked = validated.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("malformed transaction line "),
                    F.col("file_name"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(": "),
                    F.col("reason"),
                )
            ),
        ),
    )
    return checked.where(F.col("reason").isNull()).select(
        "line_id", *TRANSACTION_COLUMNS
    )


def lenient_dates(lines: DataFrame, layout: str | LineLayout = WIDE) -> DataFrame:
    """The date text and lenient date of every line long enough to have a date field."""
    lay = layout_of(layout)
    fields = split_fields(F.col("line"))
    token = date_token(field(F.col("_fields"), lay.txn_date))
    return (
        lines.withColumn("_fields", fields)
        .where(F.size("_fields") > lay.txn_date)
        .select("line_id", token.alias("date_text"), lenient_mdy_date(token).alias("txn_date"))
    )


def feed_quality(validated: DataFrame) -> DataFrame:
    """Lines read, accepted and rejected per source file of validated lines."""
    return validated.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def parse_transactions(lines: DataFrame, layout: str | LineLayout = WIDE, on_error: str = "fail") -> DataFrame:
    """Typed transactions from raw lines, with a choice of what a bad line does.

    ``on_error="fail"`` raises on the first malformed line (the strict
    loader); ``"flag"`` keeps every line with its ``reason`` (NULL when
    accepted) for a caller that routes rejects itself; ``"drop"`` keeps only
    accepted lines, for callers that quarantine rejects separately with
    ``rejected_transaction_lines``.
    """
    if on_error == "fail":
        return parse_or_fail(lines, layout)
    if on_error == "flag":
        return validate_lines(lines, layout)
    if on_error == "drop":
        return parse_transaction_lines(lines, layout)
    raise ValueError(f"on_error must be 'fail', 'flag' or 'drop', not {on_error!r}")


def read_transactions(
    spark: SparkSession, path: str, layout: str | LineLayout = "wide", on_error: str = "fail"
) -> DataFrame:
    """Headerless comma-separated transaction files in either layout, typed.

    Lines are numbered per file so errors and quarantine rows point at the
    exact line. See ``parse_transactions`` for ``on_error``.
    """
    return parse_transactions(read_text_lines(spark, path), layout_of(layout), on_error)
