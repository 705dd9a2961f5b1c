"""Recommending ads that are close to another ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.operators.prefix import running_non_null
from lotstream.plans.ads import FULL_ADS_SQL
from lotstream.plans.documents import active_full_ads
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace

#: Ads recommended for each ad.
NEAREST = 5

#: Prices of one family that are handled together.
BLOCK_PRICES = 100_000


def similar_ads(ads: DataFrame, nearest: int = NEAREST, block_prices: int = BLOCK_PRICES) -> DataFrame:
    """For each ad, the ``nearest`` other ads of its family by price; ties go to the smaller ``order_id``, then ``vehicle_id``.

    Ads with a null price or family take no part. No ads are compared pair by pair. Each price of a family keeps the few
    ads that can be recommended from it. The nearest ads then stand at the ad's own price or at the next few prices on either
    side. A family's prices are cut into blocks, each with a margin from its neighbours, so that one family may hold most ads.
    """
    ads = ads.select("order_id", "vehicle_id", "price", F.col("family_type_text").alias("family")).dropna(subset=["price", "family"])
    level = ["family", "price"]
    # All vehicles of one listing have its price. Leaving that listing out, as many other ones are enough.
    of_level, of_listing = Window.partitionBy(*level), Window.partitionBy(*level, "order_id")
    first = ads.withColumn("_listing", F.dense_rank().over(of_level.orderBy("order_id"))).where(F.col("_listing") <= nearest + 1)
    first = first.withColumn("_car", F.row_number().over(of_listing.orderBy("vehicle_id"))).where(F.col("_car") <= nearest)
    offers = first.groupBy(*level).agg(F.collect_list(F.struct("price", "order_id", "vehicle_id")).alias("offers"))
    path = new_work_folder(ads.sparkSession, "ad-prices") + "/rows"
    offers.write.parquet(path)
    offers = ads.sparkSession.read.schema(offers.schema).parquet(path)

    block_prices = max(block_prices, nearest)
    numbered = running_non_null(offers, "family", "price", number="number")
    home, margin = F.floor(F.col("number") / block_prices), F.lit(nearest)
    blocks = F.array_distinct(F.array(home, F.floor((F.col("number") - margin) / block_prices), F.floor((F.col("number") + margin) / block_prices)))
    placed = numbered.select("*", home.alias("home"), F.explode(blocks).alias("block"))
    around = Window.partitionBy("family", "block").orderBy("price").rowsBetween(-nearest, nearest)
    near = placed.withColumn("near", F.flatten(F.collect_list("offers").over(around))).where("block = home").select(*level, "near")

    gap = lambda offer: offer["price"].cast("long") - F.col("price")
    others = F.filter("near", lambda offer: offer["order_id"] != F.col("order_id"))
    ranked = F.array_sort(F.transform(others, lambda offer: F.struct(
        F.abs(gap(offer)).alias("distance"), offer["order_id"].alias("similar_order_id"),
        offer["vehicle_id"].alias("similar_vehicle_id"), gap(offer).alias("price_gap"),
    )))
    found = ads.join(near, level).select("order_id", "vehicle_id", F.posexplode(F.slice(ranked, 1, nearest)).alias("rank", "ad"))
    return found.select(
        "order_id", "vehicle_id", (F.col("rank") + 1).alias("rank"), "ad.similar_order_id", "ad.similar_vehicle_id", "ad.price_gap"
    )


def similar_ads_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each active ad, the five other active ads of its vehicle family that are nearest in price."""
    return similar_ads(active_full_ads(Marketplace(spark, folder)))


# Reference SQL (DuckDB, over views named like the tables): every pair of ads of a family, then the nearest ones.

SIMILAR_ADS_SQL = f"""
WITH a AS MATERIALIZED (
  SELECT order_id, vehicle_id, price, family_type_text AS family FROM ({FULL_ADS_SQL})
  WHERE status_id = 1 AND price IS NOT NULL AND family_type_text IS NOT NULL),
pairs AS (
  SELECT a.order_id, a.vehicle_id, b.order_id AS similar_order_id, b.vehicle_id AS similar_vehicle_id,
         CAST(b.price AS BIGINT) - a.price AS price_gap
  FROM a JOIN a b ON a.family = b.family AND a.order_id <> b.order_id)
SELECT order_id, vehicle_id,
       CAST(row_number() OVER (PARTITION BY order_id, vehicle_id
                               ORDER BY abs(price_gap), similar_order_id, similar_vehicle_id) AS INTEGER) AS rank,
       similar_order_id, similar_vehicle_id, price_gap
FROM pairs QUALIFY rank <= {NEAREST}
"""
