"""Jobs from the transactions table to preferences, ratings, candidates and splits.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. Jobs that must write (exports) write under a fresh folder inside
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerkit.operators import preferences as prefs
from offerkit.operators.deliveries import latest_purchases
from offerkit.operators.ranking import candidate_pairs as pairs
from offerkit.operators.split import scorable_holdout, split_ratings
from offerkit.plans.tables import Tables
from offerkit.session import new_work_dir
from offerkit.sinks import files

# Equivalent SQL of the preference rating, over a ``card_txns`` view: rows of a
# (customer, category) pair divided by the customer's number of categories.
BUILD_PREFERENCES_SQL = """
WITH counts AS (
  SELECT user_id, item_id, count(*) AS purchases FROM card_txns GROUP BY user_id, item_id
)
SELECT user_id, item_id,
       CAST(purchases AS DOUBLE) / CAST(count(*) OVER (PARTITION BY user_id) AS DOUBLE) AS rating
FROM counts
"""

PURCHASE_COUNTS_SQL = """
SELECT user_id, item_id, count(*) AS purchases FROM card_txns GROUP BY user_id, item_id
"""

# The last delivery of each transaction counts; deliveries without a transaction id all do.
PREFERENCES_FROM_KEYED_FEED_SQL = """
WITH counted AS (
  SELECT user_id, item_id FROM txn_deliveries
  QUALIFY txn_id IS NULL OR row_number() OVER (PARTITION BY txn_id ORDER BY delivery_id DESC) = 1
), counts AS (
  SELECT user_id, item_id, count(*) AS purchases FROM counted GROUP BY user_id, item_id
)
SELECT user_id, item_id, purchases,
       CAST(purchases AS DOUBLE) / CAST(count(*) OVER (PARTITION BY user_id) AS DOUBLE) AS rating
FROM counts
"""

CUSTOMER_BREADTH_SQL = """
WITH counts AS (
  SELECT user_id, item_id, count(*) AS purchases FROM card_txns GROUP BY user_id, item_id
)
SELECT user_id, item_id, purchases, count(*) OVER (PARTITION BY user_id) AS breadth FROM counts
"""

NARROW_RATING_IDS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(item_id AS INTEGER) AS item_id, rating
FROM ({BUILD_PREFERENCES_SQL})
"""

USER_ITEM_PAIRS_SQL = """
SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, CAST(item_id AS INTEGER) AS item_id FROM card_txns
"""

CANDIDATE_ITEMS_SQL = """
SELECT DISTINCT CAST(item_id AS INTEGER) AS item_id FROM card_txns WHERE user_id <> 0
"""

# The repeatable split: hold-out when the first 8 hex digits of md5('0:user:item'),
# as a number, mod 10000 reach 9500.
HOLDOUT_SPLIT_HASHED_SQL = f"""
SELECT user_id, item_id, rating,
       (('0x' || substr(md5('0:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 8))::BIGINT
        % 10000) >= 9500 AS is_validation
FROM ({NARROW_RATING_IDS_SQL})
"""

HOLDOUT_SCORABLE_ROWS_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_HASHED_SQL}),
tu AS (SELECT DISTINCT user_id FROM s WHERE NOT is_validation),
ti AS (SELECT DISTINCT item_id FROM s WHERE NOT is_validation)
SELECT user_id, item_id, rating FROM s
WHERE is_validation AND user_id IN (SELECT user_id FROM tu) AND item_id IN (SELECT item_id FROM ti)
"""

LOAD_CATEGORY_CATALOG_SQL = """
SELECT CAST(item_id AS INTEGER) AS item_id,
       CASE WHEN regexp_replace(label, '\\s', '', 'g') = '' THEN NULL ELSE label END AS label
FROM merchant_categories
"""

CANDIDATE_PAIRS_SQL = """
SELECT u.user_id::INTEGER AS user_id, i.item_id::INTEGER AS item_id
FROM (SELECT DISTINCT user_id FROM offer_requests) u
CROSS JOIN (SELECT DISTINCT item_id FROM card_txns WHERE user_id <> 0) i
"""

DROP_PURCHASED_SQL = f"""
SELECT p.user_id, p.item_id FROM ({CANDIDATE_PAIRS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.user_id = p.user_id AND t.item_id = p.item_id)
"""

def ratings_of(tables: Tables) -> DataFrame:
    return prefs.to_ratings(prefs.build_preferences(tables.purchases()))


def purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per (customer, category); every transaction row counts once."""
    return prefs.purchase_counts(Tables(spark, tables_dir).purchases())


def customer_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per pair with each customer's number of distinct categories, the rating divisor."""
    return prefs.with_user_breadth(prefs.purchase_counts(Tables(spark, tables_dir).purchases()))


def build_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit preference per (customer, category): purchases / distinct categories."""
    return prefs.build_preferences(Tables(spark, tables_dir).purchases())


def narrow_rating_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferences as training ratings with 32-bit ids; an id that does not fit fails the job."""
    return ratings_of(Tables(spark, tables_dir))


def user_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (customer, category) pairs of the ratings."""
    return prefs.user_item_pairs(ratings_of(Tables(spark, tables_dir)))


def candidate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories some customer other than customer 0 bought: the offer candidates."""
    return prefs.candidate_items(ratings_of(Tables(spark, tables_dir)))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, partition-independent ~95/5 split of the ratings (seed 0)."""
    return split_ratings(ratings_of(Tables(spark, tables_dir)), (9.5, 0.5), 0, "random")


def holdout_split_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The md5 rule split of the ratings (seed 0)."""
    return split_ratings(ratings_of(Tables(spark, tables_dir)), (9.5, 0.5), 0, "hash")


def holdout_scorable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out ratings of the md5 split whose customer and category both occur in training."""
    return scorable_holdout(split_ratings(ratings_of(Tables(spark, tables_dir)), (9.5, 0.5), 0, "hash"))


def load_category_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as (item_id INT, label) with blank labels as NULL."""
    return Tables(spark, tables_dir).catalog()


def write_preferences_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the preferences as headerless text, replacing any earlier export, and reads it back."""
    path = new_work_dir(spark, "preference-export")
    preferences = prefs.build_preferences(Tables(spark, tables_dir).purchases())
    files.write_preferences_csv(preferences, path)
    return files.read_preferences_csv(spark, path, wide_ids=True)


def read_preferences_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the preferences, then loads the export strictly as 32-bit training ratings."""
    path = new_work_dir(spark, "preference-export")
    files.write_preferences_csv(prefs.build_preferences(Tables(spark, tables_dir).purchases()), path)
    return files.read_preferences_csv(spark, path)


def _requested(tables: Tables) -> DataFrame:
    """Requested customers as 32-bit ids; another id fails the job."""
    users = prefs.require_narrow_ids(tables.requested_users(), "user_id")
    return users.select(prefs.narrow_id("user_id"))


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct requested customer with every candidate category."""
    tables = Tables(spark, tables_dir)
    return pairs(_requested(tables), prefs.candidate_items(ratings_of(tables)))


def drop_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs without the categories the customer already bought."""
    tables = Tables(spark, tables_dir)
    ratings = ratings_of(tables)
    return prefs.drop_purchased(
        pairs(_requested(tables), prefs.candidate_items(ratings)),
        prefs.user_item_pairs(ratings),
    )


def preferences_from_keyed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and rating per customer and category from the feed with transaction ids, each counted once."""
    purchases = latest_purchases(Tables(spark, tables_dir).read("txn_deliveries"))
    return prefs.build_preferences(purchases, keep_counts=True).select("user_id", "item_id", "purchases", "rating")
