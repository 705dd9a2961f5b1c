"""Jobs over the current marketplace: the start tables after their change logs apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.functions.labels import ACTIVE_STATUS
from lotstream.operators import changes
from lotstream.plans.ads import (
    AD_KEYS,
    FULL_AD_COLUMNS,
    FULL_ADS_SQL,
    full_ad_upserts,
    full_ads_from,
    marketplace_full_ads,
)
from lotstream.plans.images import IMAGE_FIELDS, IMAGES_CURRENT_STATE_SQL, classify_frames, parsed_changes
from lotstream.plans.listings import LISTING_FIELDS, ORDERS_CURRENT_STATE_SQL
from lotstream.sources.tables import Marketplace


def current_orders(m: Marketplace) -> DataFrame:
    return changes.latest_state(m.ad_orders, m.order_changes, "OrderId", LISTING_FIELDS)


def current_images(m: Marketplace) -> DataFrame:
    return changes.latest_state(m.ad_images, parsed_changes(classify_frames(m.image_topic)), "ImageId", IMAGE_FIELDS)


def current_full_ads(m: Marketplace) -> DataFrame:
    """Full ads over the current listings and images; the other tables as given."""
    return full_ads_from(
        current_orders(m), current_images(m), m.sellers, m.vehicles, m.market_info, m.media_types, m.improvements
    )


def full_ad_upserts_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the keyed ad topic receives when the listing and image change logs apply at once.

    Old: full ads over the start listings and images. New: full ads over the listings and
    images after their change logs (the other tables as given). One row per (listing, vehicle)
    whose ad changed, appeared or disappeared.
    """
    m = Marketplace(spark, folder)
    return full_ad_upserts(marketplace_full_ads(m), current_full_ads(m))


def seller_inventory(orders: DataFrame, images: DataFrame) -> DataFrame:
    """Per seller: listings, active listings, images over those listings and the mean price.

    One aggregate per seller with map-side partial sums, so a dealer owning a large share of
    all listings costs one partial row per input partition; images are counted per listing
    first and joined on the listing id.
    """
    per_listing = images.where(F.col("OrderId").isNotNull()).groupBy("OrderId").agg(
        F.count(F.lit(1)).alias("_images")
    )
    rows = orders.where(F.col("CustomerId").isNotNull()).join(per_listing, "OrderId", "left")
    return rows.groupBy(F.col("CustomerId").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("StatusId") == ACTIVE_STATUS).alias("active_listings"),
        F.coalesce(F.sum("_images"), F.lit(0)).cast("bigint").alias("images"),
        F.avg("Price").alias("mean_price"),
    )


def seller_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the current listings (after the change logs), active ones, images and mean price."""
    m = Marketplace(spark, folder)
    return seller_inventory(current_orders(m), current_images(m))


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.


def _values_differ_sql() -> str:
    values = [c for c in FULL_AD_COLUMNS if c not in AD_KEYS]
    return " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in values)


def _full_ad_upserts_sql() -> str:
    new_ads = FULL_ADS_SQL.replace("FROM ad_orders", "FROM cur_orders").replace("FROM ad_images", "FROM cur_images")
    values = [c for c in FULL_AD_COLUMNS if c not in AD_KEYS]
    picked = ", ".join(f"CASE WHEN n.order_id IS NULL THEN NULL ELSE n.{c} END AS {c}" for c in values)
    return f"""
WITH cur_orders AS MATERIALIZED ({ORDERS_CURRENT_STATE_SQL}),
cur_images AS MATERIALIZED ({IMAGES_CURRENT_STATE_SQL}),
o AS MATERIALIZED ({FULL_ADS_SQL}),
n AS MATERIALIZED ({new_ads})
SELECT coalesce(n.order_id, o.order_id) AS order_id, coalesce(n.vehicle_id, o.vehicle_id) AS vehicle_id,
       {picked}, n.order_id IS NULL AS is_delete
FROM o FULL OUTER JOIN n ON o.order_id = n.order_id AND o.vehicle_id = n.vehicle_id
WHERE o.order_id IS NULL OR n.order_id IS NULL OR {_values_differ_sql()}
"""


FULL_AD_UPSERTS_SQL = _full_ad_upserts_sql()


SELLER_INVENTORY_SQL = f"""
WITH o AS MATERIALIZED ({ORDERS_CURRENT_STATE_SQL}),
i AS MATERIALIZED ({IMAGES_CURRENT_STATE_SQL}),
per AS MATERIALIZED (SELECT OrderId, count(*) AS n FROM i WHERE OrderId IS NOT NULL GROUP BY OrderId)
SELECT o.CustomerId AS customer_id, count(*) AS listings,
       count(*) FILTER (WHERE o.StatusId = 1) AS active_listings,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS images,
       avg(o.Price) AS mean_price
FROM o LEFT JOIN per ON o.OrderId = per.OrderId
WHERE o.CustomerId IS NOT NULL
GROUP BY o.CustomerId
"""
