"""Search documents of active ads, their conversion to the index mapping and bulk-load export.

A document nests the ad two levels deep: ``vehicle_specs`` (with ``peripheral_equipment``,
``improvements`` and ``media``), ``customer_details`` and ``meta_data``. The stored list texts of
parts and image tags become arrays exactly as the source splits them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from lotstream.functions import labels
from lotstream.functions.text import full_name, split_list
from lotstream.plans.ads import full_ads_of, marketplace_full_ads
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace

_FLAGS = ["fully_autonomic", "power_wheel", "cruse_control", "sun_roof", "magnesium_wheels"]


def _peripheral() -> Column:
    def flag(c: str) -> Column:
        return F.col(c).cast("boolean").alias(c)

    def num(c: str) -> Column:
        return F.col(c).cast("int").alias(c)

    return F.struct(
        *[flag(c) for c in _FLAGS],
        num("air_bags"),
        flag("revers_sensors"),
        flag("abs"),
        flag("hybrid"),
        num("doors"),
        num("environment_friendly_level"),
        num("security_test_level"),
    ).alias("peripheral_equipment")


def documents(ads: DataFrame) -> DataFrame:
    """Full ads reshaped into nested documents, whatever their status."""
    specs = F.struct(
        "manufacturer_id", "manufacturer_text", "model_id", "model_text", "submodel_id",
        "submodel_text", "family_type_id", "family_type_text", "year", "km", "horse_power",
        F.col("prev_owner_number").cast("int").alias("prev_owner_number"),
        "year_on_road", "test_date",
        _peripheral(),
        F.struct(
            "improve_id",
            split_list(F.col("parts_improved_list")).alias("parts_improved_list"),
            F.col("stage_level").cast("int").alias("stage_level"),
            "stage_text",
        ).alias("improvements"),
        F.struct("available_disk_slot", "usb_slot_type", "usb_slots", "is_touch_display").alias("media"),
    ).alias("vehicle_specs")
    return ads.select(
        "order_id",
        "site_token",
        "status_id",
        "price",
        "market_price",
        specs,
        F.struct("customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name")).alias(
            "customer_details"
        ),
        F.struct(
            "vehicle_id",
            split_list(F.col("images_urls")).alias("images_urls"),
            F.col("images_count").cast("int").alias("images_count"),
        ).alias("meta_data"),
    )


def search_documents(ads: DataFrame) -> DataFrame:
    """Active full ads reshaped into nested search documents (one per ad and vehicle)."""
    return documents(ads.where(F.col("status_id") == labels.ACTIVE_STATUS))


# The search index's declared type per document path: long, keyword or boolean. Paths that the
# index does not map pass through unchanged.
INDEX_MAPPING: dict[str, str] = {
    "order_id": "keyword",
    "site_token": "keyword",
    "status_id": "long",
    "price": "long",
    "market_price": "long",
    "customer_details.customer_id": "long",
    "customer_details.full_name": "keyword",
    "meta_data.images_count": "long",
    "meta_data.images_urls": "keyword",
    "meta_data.vehicle_id": "keyword",
    "vehicle_specs.horse_power": "long",
    "vehicle_specs.km": "long",
    "vehicle_specs.manufacturer_id": "long",
    "vehicle_specs.manufacturer_text": "keyword",
    "vehicle_specs.model_id": "long",
    "vehicle_specs.model_text": "keyword",
    "vehicle_specs.prev_owner_number": "long",
    "vehicle_specs.test_date": "long",
    "vehicle_specs.year": "long",
    "vehicle_specs.year_on_road": "long",
    "vehicle_specs.improvements.improve_id": "long",
    "vehicle_specs.improvements.parts_improved_list": "keyword",
    "vehicle_specs.improvements.stage_level": "long",
    "vehicle_specs.improvements.stage_text": "keyword",
    "vehicle_specs.media.available_disk_slot": "long",
    "vehicle_specs.media.is_touch_display": "long",
    "vehicle_specs.media.usb_slot_type": "keyword",
    "vehicle_specs.media.usb_slots": "long",
    "vehicle_specs.peripheral_equipment.abs": "boolean",
    "vehicle_specs.peripheral_equipment.air_bags": "long",
    "vehicle_specs.peripheral_equipment.cruse_control": "boolean",
    "vehicle_specs.peripheral_equipment.doors": "long",
    "vehicle_specs.peripheral_equipment.environment_friendly_level": "long",
    "vehicle_specs.peripheral_equipment.fully_autonomic": "boolean",
    "vehicle_specs.peripheral_equipment.hybrid": "boolean",
    "vehicle_specs.peripheral_equipment.magnesium_wheels": "boolean",
    "vehicle_specs.peripheral_equipment.power_wheel": "boolean",
    "vehicle_specs.peripheral_equipment.revers_sensors": "boolean",
    "vehicle_specs.peripheral_equipment.security_test_level": "long",
    "vehicle_specs.peripheral_equipment.sun_roof": "boolean",
}

KEYWORD_LIMIT = 256


def _to_index_type(value: Column, source: DataType, target: str) -> Column:
    if target == "long":
        if isinstance(source, BooleanType):
            return value.cast("int").cast("bigint")
        if source.simpleString() == "date":
            return F.unix_date(value).cast("bigint")
        return value.cast("bigint")
    if target == "boolean":
        return value.cast("boolean")
    if isinstance(source, ArrayType):
        return value
    return value.cast("string")


def _conform(value: Column, dtype: DataType, path: str, long_keywords: list[Column]) -> Column:
    if isinstance(dtype, StructType):
        fields = [
            _conform(value.getField(f.name), f.dataType, f"{path}.{f.name}", long_keywords).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    target = INDEX_MAPPING.get(path)
    if target is None:
        return value
    if target == "keyword":
        if isinstance(dtype, ArrayType):
            long_keywords.append(F.exists(value, lambda e: F.length(e) > KEYWORD_LIMIT))
        else:
            long_keywords.append(F.length(value.cast("string")) > KEYWORD_LIMIT)
    return _to_index_type(value, dtype, target)


def conform_to_mapping(docs: DataFrame) -> DataFrame:
    """Cast documents to the index types and flag keyword values over 256 characters.

    Dates become epoch days, media flags 0 or 1; nothing is truncated. ``has_long_keyword``
    tells which documents the index would store with an unindexed keyword.
    """
    long_keywords: list[Column] = []
    columns = [
        _conform(F.col(f.name), f.dataType, f.name, long_keywords).alias(f.name) for f in docs.schema.fields
    ]
    flag = F.lit(False)
    for c in long_keywords:
        flag = flag | F.coalesce(c, F.lit(False))
    return docs.select(*columns, flag.alias("has_long_keyword"))


def flatten(df: DataFrame, sep: str = "__") -> DataFrame:
    """Leaf columns of nested structs, named by path; arrays become JSON text."""
    def leaves(prefix: str, col: Column, dtype: DataType) -> list[Column]:
        if isinstance(dtype, StructType):
            out: list[Column] = []
            for f in dtype.fields:
                out += leaves(f"{prefix}{sep}{f.name}" if prefix else f.name, col.getField(f.name), f.dataType)
            return out
        if isinstance(dtype, ArrayType):
            return [F.to_json(col).alias(prefix)]
        return [col.alias(prefix)]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols += leaves(f.name, F.col(f.name), f.dataType)
    return df.select(*cols)


def bulk_actions(ads: DataFrame) -> DataFrame:
    """One bulk action per listing: index the active ad's document, delete any other.

    One pass over the ads grouped by listing. When a listing has two vehicles, the document of
    the smallest vehicle id is indexed, so the choice is repeatable.
    """
    docs = documents(ads)
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    per_listing = docs.groupBy("order_id").agg(
        F.max(F.col("status_id") == labels.ACTIVE_STATUS).alias("_active"),
        F.min_by(body, F.col("meta_data.vehicle_id")).alias("_body"),
    )
    return per_listing.select(
        F.col("order_id").alias("doc_id"),
        F.when(F.col("_active"), F.lit("index")).otherwise(F.lit("delete")).alias("action"),
        F.when(F.col("_active"), F.col("_body")).alias("body"),
    )


def bulk_lines(actions: DataFrame, index: str = "search_documents") -> DataFrame:
    """Newline-delimited bulk-load text: an action line, and a body line for each index action."""
    meta = F.to_json(
        F.create_map(F.col("action"), F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")))
    )
    return actions.select(
        F.explode(
            F.when(F.col("action") == "index", F.array(meta, F.col("body"))).otherwise(F.array(meta))
        ).alias("value")
    )


def write_bulk_files(actions: DataFrame, path: str, index: str = "search_documents") -> None:
    """Write bulk-load files (one action line per row, bodies on the following line)."""
    bulk_lines(actions, index).write.mode("overwrite").text(path)


# Jobs over a folder of marketplace tables.

def active_full_ads(m: Marketplace) -> DataFrame:
    """Full ads of active listings only, with images and vehicles narrowed to those listings.

    Only a small share of listings is active; the status filter reaches the listings scan, and
    images and vehicles are semi-joined to the active ids before the image aggregate and the
    star join.
    """
    active = m.ad_orders.where(F.col("StatusId") == labels.ACTIVE_STATUS)
    return full_ads_of(m, active.select("OrderId"), orders=active)


def search_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of active ads, flattened to leaf columns for tabular consumers."""
    return flatten(search_documents(active_full_ads(Marketplace(spark, folder))))


def conform_to_mapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents cast to the search index's field types, with long keywords flagged."""
    return flatten(conform_to_mapping(search_documents(active_full_ads(Marketplace(spark, folder)))))


def search_bulk_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk actions of all ads; also writes them as bulk-load files in a fresh work folder."""
    actions = bulk_actions(marketplace_full_ads(Marketplace(spark, folder)))
    write_bulk_files(actions, new_work_folder(spark, "search-bulk") + "/bulk")
    return actions

