"""Jobs over the listings table and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.functions import labels
from lotstream.functions.text import full_name
from lotstream.operators import changes
from lotstream.sources.tables import Marketplace

LISTING_FIELDS = ["OrderId", "SiteToken", "Price", "StatusId", "CustomerId"]


def current_listings(ad_orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """The listings table after the change log: start rows merged with the net change per id."""
    return changes.latest_state(ad_orders, order_changes, "OrderId", LISTING_FIELDS)


def active_listings(ad_orders: DataFrame) -> DataFrame:
    """Listings whose status is active; a null status is not active."""
    return ad_orders.where(F.col("StatusId") == labels.ACTIVE_STATUS)


def distinct_customer_ids(ad_orders: DataFrame) -> DataFrame:
    """The seller ids that listings use (the id pool of the seller seeding job)."""
    return ad_orders.where(F.col("CustomerId").isNotNull()).select("CustomerId").distinct()


def listing_status_labels(ad_orders: DataFrame) -> DataFrame:
    return ad_orders.select("OrderId", "StatusId", labels.status_text(F.col("StatusId")).alias("status_text"))


def seller_full_names(sellers: DataFrame) -> DataFrame:
    """Each seller's display name as search documents show it (``First_Last``, as stored)."""
    return sellers.select("CustomerId", full_name(F.col("FirstName"), F.col("LastName")).alias("full_name"))


def listing_change_summary(order_changes: DataFrame) -> DataFrame:
    """Per listing: distinct changes by kind, price moves among updates and the last commit time.

    Each change is narrowed to five small columns before replays are dropped, so the dedup
    shuffle carries no row images.
    """
    moved = (
        (F.col("op") == "u")
        & F.col("before.Price").isNotNull()
        & F.col("after.Price").isNotNull()
        & (F.col("before.Price") != F.col("after.Price"))
    )
    narrow = order_changes.select(
        changes.change_key("OrderId").alias("order_id"), "op", "seq", "ts", moved.alias("moved")
    ).where(F.col("order_id").isNotNull())
    return (
        changes.dedup_changes(narrow)
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("op") == "c").alias("creates"),
            F.count_if(F.col("op") == "u").alias("updates"),
            F.count_if(F.col("op") == "d").alias("deletes"),
            F.count_if(F.col("moved")).alias("price_moves"),
            F.max_by(F.col("ts"), F.col("seq")).alias("last_ts"),
        )
    )


# Jobs over a folder of marketplace tables.

def orders_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listings table after its change log: newest change per listing wins."""
    m = Marketplace(spark, folder)
    return current_listings(m.ad_orders, m.order_changes)


def order_changes_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listing change log with replayed deliveries removed."""
    log = Marketplace(spark, folder).order_changes
    return changes.dedup_changes(log).select("seq", "op", "before", "after", "ts")


def order_changes_unwrap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing changes as flat add and retract rows."""
    log = changes.dedup_changes(Marketplace(spark, folder).order_changes)
    return changes.unwrap_changes(log, LISTING_FIELDS)


def order_snapshot_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The start listings as initial read events of the change log."""
    return changes.snapshot_envelopes(Marketplace(spark, folder).ad_orders, "OrderId")


def order_keyed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing changes as keyed records, with a tombstone after each delete."""
    log = changes.dedup_changes(Marketplace(spark, folder).order_changes)
    return changes.keyed_records(log, "OrderId")


def listing_change_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing, its distinct changes by kind, its price moves and its last change time."""
    return listing_change_summary(Marketplace(spark, folder).order_changes)


def active_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose status is active."""
    return active_listings(Marketplace(spark, folder).ad_orders)


def distinct_customer_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct seller ids that listings use."""
    return distinct_customer_ids(Marketplace(spark, folder).ad_orders)


def listing_status_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing with the label of its status code."""
    return listing_status_labels(Marketplace(spark, folder).ad_orders)


def seller_full_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's full name as the search documents show it."""
    return seller_full_names(Marketplace(spark, folder).sellers)


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

ORDER_CHANGES_DEDUP_SQL = """
SELECT DISTINCT ON (seq) seq, op, "before", "after", ts FROM order_changes
"""

ORDERS_CURRENT_STATE_SQL = f"""
WITH ch AS MATERIALIZED ({ORDER_CHANGES_DEDUP_SQL}),
keyed AS MATERIALIZED (
  SELECT CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END AS k,
         seq, op, "after" AS r FROM ch),
win AS MATERIALIZED (
  SELECT k, arg_max({{'op': op, 'r': r}}, seq) AS w FROM keyed WHERE k IS NOT NULL GROUP BY k),
changed AS (SELECT w.r.OrderId AS OrderId, w.r.SiteToken AS SiteToken, w.r.Price AS Price,
                   w.r.StatusId AS StatusId, w.r.CustomerId AS CustomerId
            FROM win WHERE w.op <> 'd' AND w.r IS NOT NULL)
SELECT * FROM changed
UNION ALL
SELECT o.* FROM ad_orders o WHERE o.OrderId IS NOT NULL AND o.OrderId NOT IN (SELECT k FROM win)
"""

ORDER_CHANGES_UNWRAP_SQL = f"""
WITH ch AS MATERIALIZED ({ORDER_CHANGES_DEDUP_SQL})
SELECT "after".OrderId AS OrderId, "after".SiteToken AS SiteToken, "after".Price AS Price,
       "after".StatusId AS StatusId, "after".CustomerId AS CustomerId, 'add' AS kind, seq, ts
FROM ch WHERE op IN ('c', 'u')
UNION ALL
SELECT "before".OrderId, "before".SiteToken, "before".Price, "before".StatusId,
       "before".CustomerId, 'retract', seq, ts
FROM ch WHERE op = 'd' OR (op = 'u' AND "before" IS NOT NULL)
"""

ORDER_SNAPSHOT_ENVELOPES_SQL = """
SELECT OrderId, 'r' AS op,
       CAST(NULL AS STRUCT(OrderId VARCHAR, SiteToken VARCHAR, Price INTEGER, StatusId INTEGER,
                           CustomerId BIGINT)) AS "before",
       {'OrderId': OrderId, 'SiteToken': SiteToken, 'Price': Price, 'StatusId': StatusId,
        'CustomerId': CustomerId} AS "after"
FROM ad_orders
"""

ORDER_KEYED_RECORDS_SQL = f"""
WITH ch AS MATERIALIZED ({ORDER_CHANGES_DEDUP_SQL}),
keyed AS MATERIALIZED (
  SELECT CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END AS record_key,
         seq, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS value FROM ch)
SELECT record_key, seq, 0 AS n, value FROM keyed WHERE record_key IS NOT NULL
UNION ALL
SELECT record_key, seq, 1 AS n, NULL AS value FROM keyed WHERE record_key IS NOT NULL AND op = 'd'
"""

LISTING_CHANGE_SUMMARY_SQL = f"""
WITH ch AS MATERIALIZED ({ORDER_CHANGES_DEDUP_SQL})
SELECT CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END AS order_id,
       count(*) FILTER (WHERE op = 'c') AS creates,
       count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op = 'u' AND "before".Price IS NOT NULL AND "after".Price IS NOT NULL
                        AND "before".Price <> "after".Price) AS price_moves,
       arg_max(ts, seq) AS last_ts
FROM ch
WHERE (CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END) IS NOT NULL
GROUP BY 1
"""

ACTIVE_LISTINGS_SQL = "SELECT * FROM ad_orders WHERE StatusId = 1"

DISTINCT_CUSTOMER_IDS_SQL = "SELECT DISTINCT CustomerId FROM ad_orders WHERE CustomerId IS NOT NULL"

LISTING_STATUS_LABELS_SQL = """
SELECT OrderId, StatusId,
       CASE StatusId WHEN 1 THEN 'activate' WHEN 2 THEN 'waiting_for_cms_approve'
                     WHEN 3 THEN 'waiting_for_payment_approve' WHEN 4 THEN 'freeze'
                     WHEN 5 THEN 'sold' WHEN 6 THEN 'in_publish_queue' WHEN 7 THEN 'deactivate'
       END AS status_text
FROM ad_orders
"""

SELLER_FULL_NAMES_SQL = "SELECT CustomerId, FirstName || '_' || LastName AS full_name FROM sellers"
