"""Every version that each full ad has had, and what is built from them.

Listings and images change in two logs that share one order of log positions. A version of a listing's ads begins at
each position at which the listing itself or one of its images changes, and holds until the next one.

All versions come from one pass over timelines, not from replaying the logs:

1. Each image's changes give the stretches in which it belonged to a listing.
2. Each position at which a listing's images change gets the images whose stretches cover it. Versions between two such
   positions share one image text.
3. Per listing, the newest row and the newest image text at each position come from running values, which split
   a listing that holds a large share of all changes.

Delivery order, replays and batches don't matter, since only positions do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.operators import changes
from lotstream.operators.prefix import running_non_null
from lotstream.plans.ads import FULL_AD_COLUMNS, full_ads, full_orders, full_vehicles, image_rollup, sent_if_few
from lotstream.plans.images import IMAGE_FIELDS, classify_frames, parsed_changes
from lotstream.plans.listings import LISTING_FIELDS
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace
from lotstream.streaming.tables import BATCH, BatchTable
from lotstream.streaming.tables import START as START_BATCH

#: Positions that stand for the start tables and for the time after all changes.
START, END = -1, 2**63 - 1

VERSION_COLUMNS = ["order_id", "vehicle_id", "seq", "until_seq"]
#: What the recommendation graph takes from a version.
GRAPH_FIELDS = ["manufacturer_text", "model_text", "site_token", "price", "year", "family_type_text"]
HISTORY_COLUMNS = VERSION_COLUMNS + [c for c in FULL_AD_COLUMNS if c not in VERSION_COLUMNS]


def first_rows(start: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The rows of a start table as the first versions of their keys: ``key``, ``position`` and ``row``."""
    row = F.struct(*[f for f in fields if f != key])
    return start.select(F.col(key).alias("key"), F.lit(START).cast("bigint").alias("position"), row.alias("row")).where("key is not null")


def changed_rows(log: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The versions that a change log gives its keys; ``row`` is null where the key was removed.

    A change that was delivered again has as many equal rows here, at one ``position`` of one ``key``.
    """
    row = F.struct(*[F.col(f"after.{f}").alias(f) for f in fields if f != key])
    gone = (F.col("op") == "d") | F.col("after").isNull()
    changed = log.select(changes.change_key(key).alias("key"), F.col("seq").alias("position"), F.when(~gone, row).alias("row"))
    return changed.where("key is not null")


def image_epochs(start_images: DataFrame, image_log: DataFrame) -> DataFrame:
    """Per listing (``order_id``), the ``rollup`` of its images from each ``position`` at which they change.

    The rollup's ``images_count`` is null where the listing has no images.
    """
    logged = _stored(changed_rows(image_log, "ImageId", IMAGE_FIELDS), "image-changes")
    versions = first_rows(start_images, "ImageId", IMAGE_FIELDS).unionByName(logged)
    stretches = running_non_null(versions, "key", "position", following="until").where("row.OrderId is not null")
    stretches = stretches.select("row.*", "position", F.coalesce("until", F.lit(END)).alias("until")).where("position < until")

    # All that follows stays with the listing, so its images are shuffled once.
    edges = F.flatten(F.collect_set(F.array("position", "until")).over(Window.partitionBy("OrderId")))
    touched = F.filter(
        F.array_distinct("edges"), lambda edge: (edge >= F.col("position")) & (edge <= F.col("until")) & (edge < END)
    )
    at_edges = stretches.withColumn("edges", edges).select("OrderId", "Priority", "Url", "until", F.explode(touched).alias("epoch"))
    rollup = image_rollup(at_edges.withColumn("held", F.col("epoch") < F.col("until")), ["epoch", "held"])
    # Where an image leaves, others may be held.
    found = F.when(F.col("held"), F.struct("images_count", "images_urls"))
    newest = rollup.groupBy("images_order_id", "epoch").agg(F.max_by(found, "held").alias("found"))
    return newest.select(
        F.col("images_order_id").alias("order_id"),
        F.col("epoch").alias("position"),
        F.struct("found.images_count", "found.images_urls").alias("rollup"),
    )


def ad_versions(
    start_orders: DataFrame,
    order_log: DataFrame,
    start_images: DataFrame,
    image_log: DataFrame,
    sellers: DataFrame,
    vehicles: DataFrame,
    market_info: DataFrame,
    media_types: DataFrame,
    improvements: DataFrame,
) -> DataFrame:
    """Every version of every full ad, with the positions between which it held.

    ``seq`` is null for the start tables' versions and ``until_seq`` for those that still hold. Sellers, vehicles and catalog
    rows are taken as given.
    """
    listing = first_rows(start_orders, "OrderId", LISTING_FIELDS).unionByName(changed_rows(order_log, "OrderId", LISTING_FIELDS))
    listing = listing.select(F.col("key").alias("order_id"), "position", F.struct("row").alias("listing"))
    epochs = _stored(image_epochs(start_images, image_log), "image-epochs")
    events = listing.unionByName(epochs, allowMissingColumns=True)
    timeline = running_non_null(events, "order_id", "position", last=["listing", "rollup"], following="until_seq")
    # A listing and its images can change at one position, and changes can be delivered again: the last row has it all.
    timeline = timeline.where("until_seq is null or until_seq > position")
    present = timeline.where("last_listing.row is not null and last_rollup.images_count is not null").select(
        "order_id",
        F.col("last_listing.row.CustomerId").alias("customer_id"),
        F.col("last_listing.row.SiteToken").alias("site_token"),
        F.col("last_listing.row.StatusId").alias("status_id"),
        F.col("last_listing.row.Price").alias("price"),
        "last_rollup.images_urls",
        "last_rollup.images_count",
        F.nullif("position", F.lit(START)).alias("seq"),
        "until_seq",
    )
    span = ["seq", "until_seq"]
    cars = full_vehicles(vehicles, market_info, media_types, improvements)
    return full_ads(full_orders(present, sent_if_few(sellers), span), cars, span).select(*HISTORY_COLUMNS)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps and retries don't repeat it."""
    path = new_work_folder(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def price_history_graph(versions: DataFrame) -> DataFrame:
    """The edges from each vehicle node that some version of an ad gave to its family node, each once.

    A version with a null among the node's and the family's fields adds nothing.
    """
    return versions.select(
        F.col("manufacturer_text").alias("manufacturer"),
        F.col("model_text").alias("model"),
        F.col("site_token").alias("token"),
        "price",
        "year",
        F.col("family_type_text").alias("family"),
    ).dropna().distinct()


def erase_sellers(versions: DataFrame, closed: DataFrame) -> DataFrame:
    """``versions`` without names, e-mail addresses and pictures of the sellers in ``closed`` (``customer_id``)."""
    closed = sent_if_few(closed.select("customer_id", F.lit(True).alias("_closed")).distinct())
    marked = versions.join(closed, "customer_id", "left")
    personal = ["first_name", "last_name", "email", "profile_image"]
    return marked.select(*[F.when(F.col("_closed").isNull(), F.col(c)).alias(c) if c in personal else c for c in versions.columns])


def graph_elements(edges: DataFrame) -> DataFrame:
    """The vehicle nodes, family nodes and edges of a graph as rows of one table; ``element`` says which a row is."""
    nodes = {"vehicle": edges.drop("family"), "family": edges.select("family"), "edge": edges}
    parts = [part.distinct().withColumn("element", F.lit(name)) for name, part in nodes.items()]
    return parts[2].unionByName(parts[0], allowMissingColumns=True).unionByName(parts[1], allowMissingColumns=True)


def merge_graph(graph: BatchTable, versions: DataFrame, batch_id: int) -> None:
    """Adds to ``graph`` the nodes and edges of new ad versions that it doesn't have; merging them again adds nothing."""
    known = graph.read(batch_id).drop(BATCH)
    graph.write(graph_elements(price_history_graph(versions)).select(known.columns).subtract(known), batch_id)


# Jobs over a folder of marketplace tables.


def marketplace_ad_versions(m: Marketplace) -> DataFrame:
    return ad_versions(
        m.ad_orders, m.order_changes, m.ad_images, parsed_changes(classify_frames(m.image_topic)), m.sellers, m.vehicles,
        m.market_info, m.media_types, m.improvements,
    )


def ad_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every full ad, written to a Parquet archive, with the log positions between which it held."""
    return _stored(marketplace_ad_versions(Marketplace(spark, folder)), "ad-archive")


def archive_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """A new ad archive in which no version has personal data of sellers whose account is closed.

    A seller is closed who had an account at the start but has none after the sellers' change log.
    """
    m = Marketplace(spark, folder)
    current = changes.latest_state(m.sellers, m.table("seller_changes"), "CustomerId", m.sellers.columns)
    closed = m.sellers.join(current, "CustomerId", "left_anti").select(F.col("CustomerId").alias("customer_id"))
    return _stored(erase_sellers(marketplace_ad_versions(m), closed), "erased-ad-archive")


def full_ad_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """An archive that gets every version of every full ad appended, so without the position at which each ends."""
    return _stored(marketplace_ad_versions(Marketplace(spark, folder)).drop("until_seq"), "full-ad-archive")


def graph_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation graph of the start tables, to which the ad versions of both change logs are merged."""
    versions = marketplace_ad_versions(Marketplace(spark, folder)).select("seq", *GRAPH_FIELDS)
    versions = _stored(versions, "graph-versions")
    schema = graph_elements(price_history_graph(versions)).schema
    graph = BatchTable(spark, new_work_folder(spark, "graph") + "/elements", schema)
    merge_graph(graph, versions.where("seq is null"), START_BATCH)
    merge_graph(graph, versions.where("seq is not null"), START_BATCH + 1)
    return graph.read().withColumnRenamed(BATCH, "added_in_batch")


def price_history_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation graph over every version of every ad: a vehicle node for each price an ad has had.

    Writes the vehicle nodes, the family nodes and the edges; returns the edges.
    """
    edges = _stored(price_history_graph(marketplace_ad_versions(Marketplace(spark, folder))), "graph-edges")
    _stored(edges.drop("family").distinct(), "graph-vehicles")
    _stored(edges.select("family").distinct(), "graph-families")
    return edges
