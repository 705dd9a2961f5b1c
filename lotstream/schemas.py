"""Declared schemas and primary keys of the marketplace tables.

Every table is read with one of these schemas; nothing is inferred. Column names keep the
operational database's spelling (``CruseControl``, ``ReversSensors``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATALOG_RAW = _struct(
    ("year", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("body_styles", StringType()),
)

MARKET_INFO = _struct(
    ("MarketInfoId", StringType()),
    ("AirBags", IntegerType()),
    ("SunRoof", ByteType()),
    ("MagnesiumWheels", ByteType()),
    ("ReversSensors", ByteType()),
    ("ABS", ByteType()),
    ("Hybrid", ByteType()),
    ("Doors", ByteType()),
    ("EnvironmentFriendlyLevel", IntegerType()),
    ("SecurityTestLevel", IntegerType()),
    ("ManufacturerId", IntegerType()),
    ("ManufacturerText", StringType()),
    ("ModelId", IntegerType()),
    ("ModelText", StringType()),
    ("SubModelId", IntegerType()),
    ("SubModelText", StringType()),
    ("FamilyTypeId", IntegerType()),
    ("FamilyTypeText", StringType()),
    ("Year", IntegerType()),
    ("HorsePower", IntegerType()),
    ("CruseControl", ByteType()),
    ("PowerWheel", ByteType()),
    ("FullyAutonomic", ByteType()),
    ("MarketPrice", IntegerType()),
)

MEDIA_TYPES = _struct(
    ("MediaTypeId", IntegerType()),
    ("AvailableDiskSlot", BooleanType()),
    ("UsbSlotType", StringType()),
    ("UsbSlots", IntegerType()),
    ("IsTouchDisplay", BooleanType()),
)

IMPROVEMENTS = _struct(
    ("ImproveId", IntegerType()),
    ("StageLevel", ByteType()),
    ("StageText", StringType()),
    ("PartsImprovedList", StringType()),
)

SELLERS = _struct(
    ("CustomerId", LongType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("Password", StringType()),
    ("Email", StringType()),
    ("CustomerTypeId", ByteType()),
    ("CustomerTypeText", StringType()),
    ("JoinDate", DateType()),
    ("ProfileImage", StringType()),
    ("IsSuspended", ByteType()),
    ("SuspendedReasonId", ByteType()),
    ("SuspendedReasonText", StringType()),
    ("AuthTypeId", ByteType()),
)

VEHICLES = _struct(
    ("VehicleId", StringType()),
    ("KM", IntegerType()),
    ("PrevOwnerNumber", ByteType()),
    ("OrderId", StringType()),
    ("MarketInfoId", StringType()),
    ("MediaTypeId", IntegerType()),
    ("YearOnRoad", IntegerType()),
    ("TestDate", DateType()),
    ("ImproveId", IntegerType()),
)

AD_ORDERS = _struct(
    ("OrderId", StringType()),
    ("SiteToken", StringType()),
    ("Price", IntegerType()),
    ("StatusId", IntegerType()),
    ("CustomerId", LongType()),
)

AD_IMAGES = _struct(
    ("ImageId", StringType()),
    ("OrderId", StringType()),
    ("Priority", IntegerType()),
    ("Url", StringType()),
)


def change_envelope(row: StructType) -> StructType:
    """A change of a table with this row type: operation, row before and after, log position, commit time."""
    return _struct(("op", StringType()), ("before", row), ("after", row), ("seq", LongType()), ("ts", TimestampType()))


ORDER_CHANGES = change_envelope(AD_ORDERS)

#: Raw messages of the image change topic as delivered by the broker.
IMAGE_TOPIC = _struct(
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_key", StringType()),
    ("msg_value", StringType()),
    ("msg_ts", TimestampType()),
)

#: The JSON body of one image topic message.
IMAGE_MESSAGE = _struct(
    ("op", StringType()),
    ("before", AD_IMAGES),
    ("after", AD_IMAGES),
    ("ts_ms", LongType()),
    ("seq", LongType()),
)

STATUSES = _struct(("StatusId", IntegerType()), ("StatusText", StringType()))

AUTH_TYPES = _struct(
    ("AuthTypeId", IntegerType()),
    ("AuthByGoogle", ByteType()),
    ("AuthByApple", ByteType()),
    ("AuthByFacebook", ByteType()),
    ("AuthByTwitter", ByteType()),
)

#: Schema of every table by its file name.
TABLES: dict[str, StructType] = {
    "catalog_raw": CATALOG_RAW,
    "market_info": MARKET_INFO,
    "media_types": MEDIA_TYPES,
    "improvements": IMPROVEMENTS,
    "sellers": SELLERS,
    "vehicles": VEHICLES,
    "ad_orders": AD_ORDERS,
    "ad_images": AD_IMAGES,
    "order_changes": ORDER_CHANGES,
    "image_topic": IMAGE_TOPIC,
    "seller_changes": change_envelope(SELLERS),
    "vehicle_changes": change_envelope(VEHICLES),
    "market_info_changes": change_envelope(MARKET_INFO),
    "media_type_changes": change_envelope(MEDIA_TYPES),
    "improvement_changes": change_envelope(IMPROVEMENTS),
}

#: The change log of each table of an ad.
CHANGE_LOGS: dict[str, str] = {
    "ad_orders": "order_changes",
    "ad_images": "image_topic",
    "sellers": "seller_changes",
    "vehicles": "vehicle_changes",
    "market_info": "market_info_changes",
    "media_types": "media_type_changes",
    "improvements": "improvement_changes",
}

#: Primary key of each keyed table.
KEYS: dict[str, str] = {
    "market_info": "MarketInfoId",
    "media_types": "MediaTypeId",
    "improvements": "ImproveId",
    "sellers": "CustomerId",
    "vehicles": "VehicleId",
    "ad_orders": "OrderId",
    "ad_images": "ImageId",
}
