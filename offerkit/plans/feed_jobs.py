"""Jobs over the raw feed lines: typing, quarantine, dates, per-file quality, preferences.

Every job that types lines also keeps the rejected lines, with their raw
text, file, line number and reason, in a quarantine under the session's
shared folder, so no line disappears without a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.operators import preferences as prefs
from offerkit.plans.tables import Tables
from offerkit.session import new_work_dir
from offerkit.sources.transactions import (
    ACCEPTED_COLUMNS,
    COMPACT,
    WIDE,
    LineLayout,
    feed_quality,
    lenient_dates,
    read_sorted_lines,
    sort_lines,
    validate_lines,
)

#: All that preferences need of an accepted line.
PURCHASE_IDS = ["user_id", "item_id"]


def _accepted_lines_sql(table: str, lay: LineLayout) -> str:
    """Equivalent SQL of the line rules for one layout (DuckDB, 1-based lists)."""
    p = {k: getattr(lay, k) + 1 for k in ("user_id", "last_name", "initial", "description", "amount",
                                          "vendor", "txn_date", "category", "item_id")}
    return rf"""
WITH l AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM {table}
), c AS (
  SELECT *, split_part(f[{p['txn_date']}], ' ', 1) AS dt FROM l
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '[0-9]+/[0-9]+/[0-9]+')
      THEN CAST(make_date(CAST(split_part(dt, '/', 3) AS INTEGER), 1, 1)
           + to_months(CAST(split_part(dt, '/', 1) AS INTEGER) - 1)
           + to_days(CAST(split_part(dt, '/', 2) AS INTEGER) - 1) AS DATE) END AS txn_date
  FROM c
), j AS (
  SELECT *,
    len(f) >= {lay.min_fields}
    AND regexp_full_match(f[{p['user_id']}], '\s*[+-]?[0-9]+\s*')
    AND TRY_CAST(trim(f[{p['user_id']}]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[{p['item_id']}], '\s*[+-]?[0-9]+\s*')
    AND TRY_CAST(trim(f[{p['item_id']}]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[{p['amount']}], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND txn_date IS NOT NULL AS accepted
  FROM d
)
"""


def _parsed_sql(table: str, lay: LineLayout) -> str:
    p = {k: getattr(lay, k) + 1 for k in ("user_id", "last_name", "initial", "description", "amount",
                                          "vendor", "category", "item_id")}
    return _accepted_lines_sql(table, lay) + f"""
SELECT line_id,
  CAST(trim(f[{p['user_id']}]) AS BIGINT) AS user_id,
  f[{p['last_name']}] AS last_name, f[{p['initial']}] AS initial, f[{p['description']}] AS description,
  CAST(trim(f[{p['amount']}]) AS DOUBLE) AS amount, f[{p['vendor']}] AS vendor, txn_date,
  CAST(trim(f[{p['item_id']}]) AS BIGINT) AS item_id, f[{p['category']}] AS category
FROM j WHERE accepted
"""


# Equivalent SQL: typed accepted lines of each layout.
PARSE_WIDE_TXN_LINES_SQL = _parsed_sql("txn_lines_wide", WIDE)
PARSE_COMPACT_TXN_LINES_SQL = _parsed_sql("txn_lines_compact", COMPACT)


def _rejected_sql(table: str, lay: LineLayout) -> str:
    """Equivalent SQL of the quarantine: rejected lines with the first failed check, in this library's wording."""
    u, i, a = lay.user_id + 1, lay.item_id + 1, lay.amount + 1
    return _accepted_lines_sql(table, lay) + rf"""
SELECT line_id, file_name, line_no,
  CASE
    WHEN len(f) < {lay.min_fields} THEN 'fewer than {lay.min_fields} fields'
    WHEN NOT coalesce(regexp_full_match(f[{u}], '\s*[+-]?[0-9]+\s*')
                      AND TRY_CAST(trim(f[{u}]) AS BIGINT) IS NOT NULL, false)
      THEN 'customer id (field {lay.user_id}) is not an integer'
    WHEN NOT coalesce(regexp_full_match(f[{i}], '\s*[+-]?[0-9]+\s*')
                      AND TRY_CAST(trim(f[{i}]) AS BIGINT) IS NOT NULL, false)
      THEN 'category id (field {lay.item_id}) is not an integer'
    WHEN NOT coalesce(regexp_full_match(f[{a}], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false)
      THEN 'amount (field {lay.amount}) is not a number'
    ELSE 'date (field {lay.txn_date}) is not month/day/year'
  END AS reason
FROM j WHERE NOT coalesce(accepted, false)
"""


REJECT_WIDE_TXN_LINES_SQL = _rejected_sql("txn_lines_wide", WIDE)
REJECT_COMPACT_TXN_LINES_SQL = _rejected_sql("txn_lines_compact", COMPACT)

FEED_QUALITY_BY_FILE_SQL = (
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted,"
    " count(*) FILTER (WHERE NOT coalesce(accepted, false)) AS rejected FROM ("
    + _accepted_lines_sql("txn_lines_wide", WIDE)
    + " SELECT file_name, accepted FROM j) w GROUP BY file_name"
    + " UNION ALL SELECT file_name, count(*), count(*) FILTER (WHERE accepted),"
    " count(*) FILTER (WHERE NOT coalesce(accepted, false)) FROM ("
    + _accepted_lines_sql("txn_lines_compact", COMPACT)
    + " SELECT file_name, accepted FROM j) c GROUP BY file_name"
)
LENIENT_TXN_DATES_SQL = r"""
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines_wide
), c AS (SELECT line_id, split_part(f[10], ' ', 1) AS date_text FROM l WHERE len(f) >= 10)
SELECT line_id, date_text,
  CASE WHEN regexp_full_match(date_text, '[0-9]+/[0-9]+/[0-9]+')
    THEN CAST(make_date(CAST(split_part(date_text, '/', 3) AS INTEGER), 1, 1)
         + to_months(CAST(split_part(date_text, '/', 1) AS INTEGER) - 1)
         + to_days(CAST(split_part(date_text, '/', 2) AS INTEGER) - 1) AS DATE) END AS txn_date
FROM c
"""


def _preferences_sql(parsed_sql: str) -> str:
    return f"""
WITH t AS ({parsed_sql}),
counts AS (SELECT user_id, item_id, count(*) AS purchases FROM t GROUP BY user_id, item_id)
SELECT user_id, item_id, purchases,
  CAST(purchases AS DOUBLE) / CAST(count(*) OVER (PARTITION BY user_id) AS DOUBLE) AS rating
FROM counts
"""


PREFERENCES_FROM_WIDE_LINES_SQL = _preferences_sql(PARSE_WIDE_TXN_LINES_SQL)
PREFERENCES_FROM_COMPACT_LINES_SQL = _preferences_sql(PARSE_COMPACT_TXN_LINES_SQL)
PREFERENCES_FROM_ALL_FEEDS_SQL = _preferences_sql(
    f"SELECT user_id, item_id FROM ({PARSE_WIDE_TXN_LINES_SQL}) UNION ALL "
    f"SELECT user_id, item_id FROM ({PARSE_COMPACT_TXN_LINES_SQL})"
)


def stage_lines(
    lines: DataFrame, layout: LineLayout, path: str, keep: list[str] = ACCEPTED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Validates every line once and writes one table partitioned by ``status``.

    Returns (accepted transactions, quarantine) read back from it. Accepted
    rows have the columns ``keep``; rejected rows keep their raw text, file,
    line number and reason. One scan and one write serve both outputs, and
    the later stages read the written table instead of re-parsing.
    """
    sort_lines(lines, layout, keep).write.mode("errorifexists").partitionBy("status").parquet(path)
    return read_sorted_lines(lines.sparkSession, path, keep)


def accepted_with_quarantine(
    lines: DataFrame, layout: LineLayout, spark: SparkSession, keep: list[str] = ACCEPTED_COLUMNS
) -> DataFrame:
    """Accepted typed lines; the rejected ones are quarantined in the same staged table."""
    accepted, _ = stage_lines(lines, layout, new_work_dir(spark, f"staged-{layout.name}"), keep)
    return accepted


def parse_wide_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions from the valid wide-layout lines; rejects are quarantined."""
    return accepted_with_quarantine(Tables(spark, tables_dir).wide_lines(), WIDE, spark)


def parse_compact_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions from the valid compact-layout lines (LF or CRLF); rejects quarantined."""
    return accepted_with_quarantine(Tables(spark, tables_dir).compact_lines(), COMPACT, spark)


def reject_wide_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of wide-layout lines: line_id, file_name, line_no, reason."""
    _, quarantine = stage_lines(Tables(spark, tables_dir).wide_lines(), WIDE, new_work_dir(spark, "staged-wide"))
    return quarantine.select("line_id", "file_name", "line_no", "reason")


def reject_compact_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of compact-layout lines: line_id, file_name, line_no, reason."""
    lines = Tables(spark, tables_dir).compact_lines()
    _, quarantine = stage_lines(lines, COMPACT, new_work_dir(spark, "staged-compact"))
    return quarantine.select("line_id", "file_name", "line_no", "reason")


def lenient_txn_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date text and lenient month/day/year date of every wide line with a date field."""
    return lenient_dates(Tables(spark, tables_dir).wide_lines(), WIDE)


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected per source file over both feeds."""
    tables = Tables(spark, tables_dir)
    validated = validate_lines(tables.wide_lines(), WIDE).select("file_name", "reason").unionByName(
        validate_lines(tables.compact_lines(), COMPACT).select("file_name", "reason")
    )
    return feed_quality(validated)


def _line_preferences(txns: DataFrame) -> DataFrame:
    counted = prefs.with_user_breadth(prefs.purchase_counts(txns.select("user_id", "item_id")))
    return counted.select("user_id", "item_id", "purchases", prefs.rate(counted))


def preferences_from_wide_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferences straight from the wide feed: validate, type, count, normalise."""
    return _line_preferences(accepted_with_quarantine(Tables(spark, tables_dir).wide_lines(), WIDE, spark, PURCHASE_IDS))


def preferences_from_compact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferences straight from the compact feed (LF or CRLF ends)."""
    return _line_preferences(
        accepted_with_quarantine(Tables(spark, tables_dir).compact_lines(), COMPACT, spark, PURCHASE_IDS)
    )


def purchases_from_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and category of the accepted lines of both feeds, each validated in its own layout."""
    tables = Tables(spark, tables_dir)
    wide = accepted_with_quarantine(tables.wide_lines(), WIDE, spark, PURCHASE_IDS)
    compact = accepted_with_quarantine(tables.compact_lines(), COMPACT, spark, PURCHASE_IDS)
    return wide.unionByName(compact)


def preferences_from_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferences over the union of both feeds' accepted lines."""
    return _line_preferences(purchases_from_all_feeds(spark, tables_dir))

