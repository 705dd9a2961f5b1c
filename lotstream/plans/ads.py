"""The enrichment chain from listings, images, sellers and vehicles to full ad records.

image_rollup -> orders_with_images -> full_orders ----+
vehicles + market info + media + improvements  -------+-> full_ads

Every step is a pure DataFrame function, used by the batch jobs below and by the streaming
maintainers. All joins are inner equi-joins; Catalyst pushes filters below them, prunes unused
columns down to the Parquet scans and, with AQE, broadcasts the dimensions whose runtime size is
under ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed partitions of the big joins
(one dealer owns a large share of all listings; a few models dominate the vehicles).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.functions import naming
from lotstream.functions.text import image_tag
from lotstream.operators.upserts import upsert_diff
from lotstream.sources.tables import Marketplace


#: Sellers up to this count (some 150 MB) are sent to all executors; more are joined by a shuffle.
MOST_SENT = 1_000_000


def sent_if_few(sellers: DataFrame) -> DataFrame:
    """``sellers``, marked for broadcast unless they are very many, so that listings are not shuffled by seller."""
    return F.broadcast(sellers) if sellers.count() <= MOST_SENT else sellers


def image_rollup(images: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per listing: the number of image tags and the tags joined by ``,``.

    ``also`` names other columns of ``images`` of which each combination in a listing gets a row of its own.

    A tag is ``<Url>_<Priority>`` and is null when either part is; null tags are not counted.
    Tags are ordered by priority, then URL, so the text does not depend on arrival order.
    The aggregate is partial (map-side) first, so a listing with very many images does not
    ship all its rows through the shuffle.
    """
    tagged = images.where(F.col("OrderId").isNotNull()).select(
        F.col("OrderId"), F.col("Priority"), F.col("Url"), image_tag(F.col("Url"), F.col("Priority")).alias("tag"), *also
    )
    return tagged.groupBy("OrderId", *also).agg(
        F.count("tag").alias("images_count"),
        F.expr("listagg(tag, ',') WITHIN GROUP (ORDER BY Priority, Url)").alias("images_urls"),
    ).select(F.col("OrderId").alias("images_order_id"), "images_count", "images_urls", *also)


def orders_with_images(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Listings joined to their image rollup; listings without images drop out."""
    joined = orders.join(rollup, orders["OrderId"] == rollup["images_order_id"], "inner")
    return joined.select(
        F.col("OrderId").alias("order_id"),
        F.col("CustomerId").alias("customer_id"),
        F.col("SiteToken").alias("site_token"),
        F.col("StatusId").alias("status_id"),
        F.col("Price").alias("price"),
        F.col("images_urls"),
        F.col("images_count"),
    )


FULL_ORDER_COLUMNS = [
    "order_id", "customer_id", "site_token", "status_id", "price", "images_urls", "images_count",
    *naming.SELLER_COLUMNS.values(),
]


def full_orders(orders_images: DataFrame, sellers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Listings with images plus the seller profile (never the password), copied unchanged.

    ``also`` names other columns of ``orders_images`` to keep.
    """
    profile = sellers.select(
        F.col("CustomerId").alias("seller_id"),
        *[F.col(src).alias(dst) for src, dst in naming.SELLER_COLUMNS.items()],
    )
    joined = orders_images.join(profile, orders_images["customer_id"] == profile["seller_id"], "inner")
    return joined.select(*FULL_ORDER_COLUMNS, *also)


FULL_VEHICLE_COLUMNS = [
    *naming.VEHICLE_COLUMNS.values(),
    *naming.MARKET_INFO_COLUMNS.values(),
    *naming.MEDIA_COLUMNS.values(),
    *naming.IMPROVEMENT_COLUMNS.values(),
]


def full_vehicles(
    vehicles: DataFrame, market_info: DataFrame, media_types: DataFrame, improvements: DataFrame
) -> DataFrame:
    """Star join of vehicles to market info, media type and improvement package.

    A vehicle missing any of the three matches drops out. The three dimensions are small and
    fixed-size catalogs; Spark broadcasts them when their measured size is under the threshold,
    which also removes the skew of popular models from the join.
    """
    v = naming.project_renamed(vehicles, naming.VEHICLE_COLUMNS)
    m = market_info.select(
        F.col("MarketInfoId").alias("mi_id"),
        *[F.col(src).alias(dst) for src, dst in naming.MARKET_INFO_COLUMNS.items()],
    )
    media = media_types.select(
        F.col("MediaTypeId").alias("mt_id"),
        *[F.col(src).alias(dst) for src, dst in naming.MEDIA_COLUMNS.items()],
    )
    imp = improvements.select(
        F.col("ImproveId").alias("imp_id"),
        *[F.col(src).alias(dst) for src, dst in naming.IMPROVEMENT_COLUMNS.items()],
    )
    joined = (
        v.join(m, v["market_info_id"] == m["mi_id"], "inner")
        .join(media, F.col("media_type_id") == media["mt_id"], "inner")
        .join(imp, F.col("improve_id") == imp["imp_id"], "inner")
    )
    return joined.select(*FULL_VEHICLE_COLUMNS)


FULL_AD_COLUMNS = FULL_ORDER_COLUMNS + [c for c in FULL_VEHICLE_COLUMNS if c != "vehicle_order_id"]


def full_ads(orders_full: DataFrame, vehicles_full: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Full listings joined to full vehicles on the listing id: 56 columns per (listing, vehicle), and ``also``."""
    joined = orders_full.join(
        vehicles_full, orders_full["order_id"] == vehicles_full["vehicle_order_id"], "inner"
    )
    return joined.select(*FULL_AD_COLUMNS, *also)


def full_ads_from(
    orders: DataFrame,
    images: DataFrame,
    sellers: DataFrame,
    vehicles: DataFrame,
    market_info: DataFrame,
    media_types: DataFrame,
    improvements: DataFrame,
) -> DataFrame:
    """The whole enrichment chain from the source tables."""
    fo = full_orders(orders_with_images(orders, image_rollup(images)), sellers)
    fv = full_vehicles(vehicles, market_info, media_types, improvements)
    return full_ads(fo, fv)


def full_ads_of(m: Marketplace, listing_ids: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Full ads of the given listings only (``listing_ids`` has one column of listing ids).

    Listings, images and vehicles are semi-joined to the ids before the image aggregate and the
    star join, which Catalyst does not do on its own; when the ids are few, the aggregate and
    the joins shrink to them. ``orders`` may pass already filtered listings.
    """
    ids = listing_ids.select(listing_ids.columns[0]).withColumnRenamed(listing_ids.columns[0], "_listing")
    orders = m.ad_orders if orders is None else orders
    images, vehicles = m.ad_images, m.vehicles

    def only(df: DataFrame) -> DataFrame:
        return df.join(ids, df["OrderId"] == ids["_listing"], "left_semi")

    return full_ads_from(
        only(orders), only(images), m.sellers, only(vehicles), m.market_info, m.media_types, m.improvements
    )


def marketplace_full_ads(m: Marketplace) -> DataFrame:
    return full_ads_from(
        m.ad_orders, m.ad_images, m.sellers, m.vehicles, m.market_info, m.media_types, m.improvements
    )


# Jobs over a folder of marketplace tables.

def image_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing, the number of image tags and the tags joined in priority and URL order."""
    return image_rollup(Marketplace(spark, folder).ad_images)


def orders_with_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings joined to their image rollup; listings without images drop out."""
    m = Marketplace(spark, folder)
    return orders_with_images(m.ad_orders, image_rollup(m.ad_images))


def full_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with images plus their seller's profile, without the password."""
    m = Marketplace(spark, folder)
    return full_orders(orders_with_images(m.ad_orders, image_rollup(m.ad_images)), m.sellers)


def full_vehicles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles joined to their market info, media type and improvement package."""
    m = Marketplace(spark, folder)
    return full_vehicles(m.vehicles, m.market_info, m.media_types, m.improvements)


def full_ads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full listings joined to full vehicles: one 56-column ad record per listing and vehicle."""
    return marketplace_full_ads(Marketplace(spark, folder))


AD_KEYS = ["order_id", "vehicle_id"]


def full_ad_upserts(old_ads: DataFrame, new_ads: DataFrame) -> DataFrame:
    """Keyed ad upserts between two versions of the full ads, with tombstones for removed ads."""
    values = [c for c in FULL_AD_COLUMNS if c not in AD_KEYS]
    return upsert_diff(old_ads, new_ads, AD_KEYS, values)


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

IMAGE_ROLLUP_SQL = """
SELECT OrderId AS images_order_id,
       count(tag) AS images_count,
       string_agg(tag, ',' ORDER BY Priority, Url) AS images_urls
FROM (SELECT OrderId, Priority, Url, Url || '_' || CAST(Priority AS VARCHAR) AS tag
      FROM ad_images WHERE OrderId IS NOT NULL)
GROUP BY OrderId
"""

ORDERS_WITH_IMAGES_SQL = f"""
WITH r AS MATERIALIZED ({IMAGE_ROLLUP_SQL}),
     o AS MATERIALIZED (SELECT * FROM ad_orders)
SELECT o.OrderId AS order_id, o.CustomerId AS customer_id, o.SiteToken AS site_token,
       o.StatusId AS status_id, o.Price AS price, r.images_urls, r.images_count
FROM o JOIN r ON o.OrderId = r.images_order_id
"""

FULL_ORDERS_SQL = f"""
WITH oi AS MATERIALIZED ({ORDERS_WITH_IMAGES_SQL}),
     s AS MATERIALIZED (SELECT * FROM sellers)
SELECT oi.*, s.FirstName AS first_name, s.LastName AS last_name, s.Email AS email,
       s.CustomerTypeId AS customer_type_id, s.CustomerTypeText AS customer_type_text,
       s.JoinDate AS join_date, s.ProfileImage AS profile_image, s.IsSuspended AS is_suspended,
       s.SuspendedReasonId AS suspended_reason_id, s.SuspendedReasonText AS suspended_reason_text,
       s.AuthTypeId AS auth_type_id
FROM oi JOIN s ON oi.customer_id = s.CustomerId
"""

FULL_VEHICLES_SQL = """
WITH v AS MATERIALIZED (SELECT * FROM vehicles),
     m AS MATERIALIZED (SELECT * FROM market_info),
     t AS MATERIALIZED (SELECT * FROM media_types),
     i AS MATERIALIZED (SELECT * FROM improvements)
SELECT v.VehicleId AS vehicle_id, v.KM AS km, v.PrevOwnerNumber AS prev_owner_number,
       v.OrderId AS vehicle_order_id, v.MarketInfoId AS market_info_id,
       v.MediaTypeId AS media_type_id, v.YearOnRoad AS year_on_road, v.TestDate AS test_date,
       v.ImproveId AS improve_id,
       m.AirBags AS air_bags, m.SunRoof AS sun_roof, m.MagnesiumWheels AS magnesium_wheels,
       m.ReversSensors AS revers_sensors, m.ABS AS abs, m.Hybrid AS hybrid, m.Doors AS doors,
       m.EnvironmentFriendlyLevel AS environment_friendly_level,
       m.SecurityTestLevel AS security_test_level, m.ManufacturerId AS manufacturer_id,
       m.ManufacturerText AS manufacturer_text, m.ModelId AS model_id, m.ModelText AS model_text,
       m.SubModelId AS submodel_id, m.SubModelText AS submodel_text,
       m.FamilyTypeId AS family_type_id, m.FamilyTypeText AS family_type_text, m.Year AS year,
       m.HorsePower AS horse_power, m.CruseControl AS cruse_control, m.PowerWheel AS power_wheel,
       m.FullyAutonomic AS fully_autonomic, m.MarketPrice AS market_price,
       t.AvailableDiskSlot AS available_disk_slot, t.UsbSlotType AS usb_slot_type,
       t.UsbSlots AS usb_slots, t.IsTouchDisplay AS is_touch_display,
       i.StageLevel AS stage_level, i.StageText AS stage_text,
       i.PartsImprovedList AS parts_improved_list
FROM v
JOIN m ON v.MarketInfoId = m.MarketInfoId
JOIN t ON v.MediaTypeId = t.MediaTypeId
JOIN i ON v.ImproveId = i.ImproveId
"""

FULL_ADS_SQL = f"""
WITH fo AS MATERIALIZED ({FULL_ORDERS_SQL}),
     fv AS MATERIALIZED ({FULL_VEHICLES_SQL})
SELECT fo.*, fv.* EXCLUDE (vehicle_order_id)
FROM fo JOIN fv ON fo.order_id = fv.vehicle_order_id
"""

