"""Report jobs over a folder of tables: category reach and feed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerkit.operators.reports import category_reach as reach
from offerkit.operators.reports import resent_copies_by_load_day as copies
from offerkit.plans.tables import Tables

# Equivalent SQL: per category id in the transactions or the catalog, buyers, purchases and candidacy.
CATEGORY_REACH_SQL = """
WITH b AS (
  SELECT item_id, count(DISTINCT user_id) AS buyers, count(*) AS purchases,
         bool_or(user_id <> 0) AS is_candidate
  FROM card_txns GROUP BY item_id
), c AS (SELECT DISTINCT item_id FROM merchant_categories)
SELECT coalesce(b.item_id, c.item_id) AS item_id, c.item_id IS NOT NULL AS in_catalog,
       coalesce(b.buyers, 0) AS buyers, coalesce(b.purchases, 0) AS purchases,
       coalesce(b.is_candidate, false) AS is_candidate
FROM b FULL OUTER JOIN c ON b.item_id = c.item_id
"""

# Equivalent SQL, by the definition: copies of one transaction in load order; a row at an
# already-seen load time is an exact repeat, the first row at a later time a re-sent copy.
RESENT_COPIES_BY_LOAD_DAY_SQL = """
WITH m AS (
  SELECT loaded_at,
         row_number() OVER g AS seq,
         lag(loaded_at) OVER g AS previous
  FROM card_txns
  WINDOW g AS (PARTITION BY user_id, last_name, initial, description, amount, vendor, txn_date, item_id, category
               ORDER BY loaded_at)
)
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE seq > 1 AND previous = loaded_at) AS exact_repeats,
       count(*) FILTER (WHERE seq > 1 AND previous < loaded_at) AS resent_copies
FROM m GROUP BY 1
"""


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, purchases and candidacy per category id of the transactions or the catalog."""
    tables = Tables(spark, tables_dir)
    return reach(tables.purchases(), tables.read("merchant_categories").select("item_id"))


def resent_copies_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, exact repeats and re-sent copies per load day of the card feed."""
    return copies(Tables(spark, tables_dir).card_txns())
