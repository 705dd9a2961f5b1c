"""Column renaming from the database's Pascal case to the snake case of derived records.

An explicit map rather than a regex, because the derived records spell some names their own way
(``SubModelId`` becomes ``submodel_id``, ``OrderId`` of a vehicle becomes ``vehicle_order_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = {
    "OrderId": "order_id",
    "CustomerId": "customer_id",
    "SiteToken": "site_token",
    "StatusId": "status_id",
    "Price": "price",
}

SELLER_COLUMNS = {
    "FirstName": "first_name",
    "LastName": "last_name",
    "Email": "email",
    "CustomerTypeId": "customer_type_id",
    "CustomerTypeText": "customer_type_text",
    "JoinDate": "join_date",
    "ProfileImage": "profile_image",
    "IsSuspended": "is_suspended",
    "SuspendedReasonId": "suspended_reason_id",
    "SuspendedReasonText": "suspended_reason_text",
    "AuthTypeId": "auth_type_id",
}

VEHICLE_COLUMNS = {
    "VehicleId": "vehicle_id",
    "KM": "km",
    "PrevOwnerNumber": "prev_owner_number",
    "OrderId": "vehicle_order_id",
    "MarketInfoId": "market_info_id",
    "MediaTypeId": "media_type_id",
    "YearOnRoad": "year_on_road",
    "TestDate": "test_date",
    "ImproveId": "improve_id",
}

MARKET_INFO_COLUMNS = {
    "AirBags": "air_bags",
    "SunRoof": "sun_roof",
    "MagnesiumWheels": "magnesium_wheels",
    "ReversSensors": "revers_sensors",
    "ABS": "abs",
    "Hybrid": "hybrid",
    "Doors": "doors",
    "EnvironmentFriendlyLevel": "environment_friendly_level",
    "SecurityTestLevel": "security_test_level",
    "ManufacturerId": "manufacturer_id",
    "ManufacturerText": "manufacturer_text",
    "ModelId": "model_id",
    "ModelText": "model_text",
    "SubModelId": "submodel_id",
    "SubModelText": "submodel_text",
    "FamilyTypeId": "family_type_id",
    "FamilyTypeText": "family_type_text",
    "Year": "year",
    "HorsePower": "horse_power",
    "CruseControl": "cruse_control",
    "PowerWheel": "power_wheel",
    "FullyAutonomic": "fully_autonomic",
    "MarketPrice": "market_price",
}

MEDIA_COLUMNS = {
    "AvailableDiskSlot": "available_disk_slot",
    "UsbSlotType": "usb_slot_type",
    "UsbSlots": "usb_slots",
    "IsTouchDisplay": "is_touch_display",
}

IMPROVEMENT_COLUMNS = {
    "StageLevel": "stage_level",
    "StageText": "stage_text",
    "PartsImprovedList": "parts_improved_list",
}


def project_renamed(df: DataFrame, mapping: dict[str, str], prefix: str | None = None) -> DataFrame:
    """Select the mapped columns in map order under their new names."""
    def ref(name: str):
        return F.col(f"{prefix}.{name}") if prefix else F.col(name)

    return df.select(*[ref(src).alias(dst) for src, dst in mapping.items()])
