"""Data quality checks and change-log routing over the marketplace tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.operators import changes
from lotstream.sources.tables import Marketplace

# Columns that must be unique and non-null (primary keys) or unique (site tokens).
KEY_CHECKS = [
    ("ad_orders", "OrderId"),
    ("ad_orders", "SiteToken"),
    ("sellers", "CustomerId"),
    ("vehicles", "VehicleId"),
    ("market_info", "MarketInfoId"),
    ("ad_images", "ImageId"),
]


def key_violations(tables: dict[str, DataFrame], checks: Sequence[tuple[str, str]] = KEY_CHECKS) -> DataFrame:
    """Null or repeated values of key columns: one row per (table, column, value) with its count.

    Each check is one partial aggregate on the column, so a value repeated millions of times
    is counted map-side; only the violating groups leave the aggregate.
    """
    parts = []
    for table, column in checks:
        counted = tables[table].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
        bad = counted.where(F.col("_v").isNull() | (F.col("n") > 1))
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("_v").cast("string").alias("value"),
                "n",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Topic names of the change capture connector are <server>.<database>.<table>; routing keeps
# the listed tables and strips the prefix.
TOPIC_PREFIX = "production.production."
ROUTE_PATTERN = r"^production\.production\.(.*)$"
ROUTE_REPLACEMENT = "$1"
ROUTE_INCLUDE = ["production.production.Orders", "production.production.Images"]


def combined_change_log(order_changes: DataFrame, image_topic: DataFrame) -> DataFrame:
    """The listing and image change topics as one log of (topic, key, value, time) messages."""
    orders = order_changes.select(
        F.lit(TOPIC_PREFIX + "Orders").alias("topic"),
        changes.change_key("OrderId").alias("msg_key"),
        F.to_json(F.struct("op", "before", "after", "seq")).alias("msg_value"),
        F.col("ts").alias("msg_ts"),
    )
    images = image_topic.select(
        F.lit(TOPIC_PREFIX + "Images").alias("topic"), "msg_key", "msg_value", "msg_ts"
    )
    return orders.unionByName(images)


def key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys and repeated site tokens, with their counts."""
    m = Marketplace(spark, folder)
    return key_violations({t: m.table(t) for t in {t for t, _ in KEY_CHECKS}})


def route_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The combined change log kept to the listed topics, renamed by a regular expression."""
    m = Marketplace(spark, folder)
    log = combined_change_log(m.order_changes, m.image_topic)
    return changes.route_change_log(log, ROUTE_INCLUDE, ROUTE_PATTERN, ROUTE_REPLACEMENT)


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
    f"FROM {t} GROUP BY {c} HAVING {c} IS NULL OR count(*) > 1"
    for t, c in KEY_CHECKS
)
