"""Streaming jobs over a folder of marketplace tables.

Each job reads the change tables of the folder in place as streams, takes all that is there (``availableNow``)
and returns the table it maintains. Run again with the same work folder, it would go on from the saved offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream import schemas
from lotstream.operators import changes
from lotstream.plans import alerts
from lotstream.plans.ads import FULL_ADS_SQL, IMAGE_ROLLUP_SQL
from lotstream.plans.images import IMAGES_CURRENT_STATE_SQL
from lotstream.plans.listings import ORDERS_CURRENT_STATE_SQL
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace
from lotstream.sources.topics import file_stream, table_stream
from lotstream.streaming.ads import AdMaintainer, marketplace_changes
from lotstream.streaming.images import ImageRollupMaintainer
from lotstream.streaming.listings import (
    CumulativeAlertMaintainer,
    PriceDropMaintainer,
    closed_steps,
    listing_versions,
    newest_changes,
    price_drop_stream,
    stored_listings,
    versions_with_vehicles,
)
from lotstream.streaming.runner import run_available
from lotstream.streaming.tables import BatchTable

#: Most files of a table in one micro-batch, so that state and output of a long log grow in steps.
FILES_PER_TRIGGER = 1000
WATERMARK_DELAY = "1 hour"


def orders_state_resumable_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings, kept in the state store and read back from it."""
    m, work = Marketplace(spark, folder), new_work_folder(spark, "orders-state")
    newest = newest_changes(table_stream(spark, folder, "order_changes", FILES_PER_TRIGGER))
    upserts = BatchTable(spark, f"{work}/listing_upserts", newest.schema)
    run_available(newest, f"{work}/checkpoint", upserts.write, output_mode="update")
    return stored_listings(m.ad_orders, f"{work}/checkpoint")


def stream_price_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing, the price trajectory and alert flag held by a streaming aggregate."""
    work = new_work_folder(spark, "price-drop")
    upserts = PriceDropMaintainer(spark, f"{work}/state")
    stream = price_drop_stream(table_stream(spark, folder, "order_changes", FILES_PER_TRIGGER))
    run_available(stream, f"{work}/checkpoint", upserts.on_batch, output_mode="update")
    return upserts.state()


def stream_image_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-listing image rollup maintained from the raw image topic."""
    work = new_work_folder(spark, "image-rollup")
    rollup = ImageRollupMaintainer(spark, Marketplace(spark, folder).ad_images, f"{work}/state")
    run_available(table_stream(spark, folder, "image_topic", FILES_PER_TRIGGER), f"{work}/checkpoint", rollup.on_batch)
    return rollup.rollup()


def _maintained_ads(spark: SparkSession, folder: str, tables: list[str], documents: bool = False) -> AdMaintainer:
    m, work = Marketplace(spark, folder), new_work_folder(spark, "full-ads")
    ads = AdMaintainer(m, f"{work}/state", tables, documents)
    run_available(marketplace_changes(m, tables, FILES_PER_TRIGGER), f"{work}/checkpoint", ads.on_batch)
    return ads


def stream_full_ads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full ads maintained from the listing and image change streams."""
    return _maintained_ads(spark, folder, ["ad_orders", "ad_images"]).full_ads()


def full_ads_all_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full ads maintained from the change streams of all seven tables that they are built from."""
    return _maintained_ads(spark, folder, list(schemas.CHANGE_LOGS)).full_ads()


def stream_search_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the search index after the streams, kept by index and delete actions."""
    ads = _maintained_ads(spark, folder, ["ad_orders", "ad_images"], documents=True)
    return ads.search_documents().select("order_id", "vehicle_id")


def order_versions_with_vehicles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing version joined with its vehicles by an append-only stream-stream join."""
    m, work = Marketplace(spark, folder), new_work_folder(spark, "order-versions")
    changes.snapshot_envelopes(m.ad_orders, "OrderId").write.parquet(f"{work}/start")
    start = file_stream(spark, f"{work}/start", schemas.ORDER_CHANGES)
    log = table_stream(spark, folder, "order_changes", FILES_PER_TRIGGER)
    vehicles = table_stream(spark, folder, "vehicles", FILES_PER_TRIGGER)
    joined = versions_with_vehicles(listing_versions(start.unionByName(log)), vehicles)
    run_available(joined, f"{work}/checkpoint", sink_path=f"{work}/versions")
    return spark.read.schema(joined.schema).parquet(f"{work}/versions")


def stream_cumulative_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Single-alert cumulative windows emitted as the watermark passes, late rows dropped."""
    work = new_work_folder(spark, "cumulative-alerts")
    revisions = alerts.alert_revisions(alerts.price_changes(Marketplace(spark, folder).order_changes))
    revisions.write.parquet(f"{work}/revisions")
    windows = CumulativeAlertMaintainer(spark, f"{work}/state", alerts.HOUR, alerts.DAY)
    stream = file_stream(spark, f"{work}/revisions", revisions.schema, FILES_PER_TRIGGER)
    steps = closed_steps(stream, WATERMARK_DELAY, alerts.HOUR, alerts.DAY)
    progress = run_available(steps, f"{work}/checkpoint", windows.on_batch).lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    return windows.windows(F.to_timestamp(F.lit(watermark)) if watermark else None)


# Reference SQL (DuckDB) for the jobs whose final state is fully determined.

STREAM_IMAGE_ROLLUP_SQL = f"""
WITH cur AS MATERIALIZED ({IMAGES_CURRENT_STATE_SQL})
{IMAGE_ROLLUP_SQL.replace('FROM ad_images', 'FROM cur')}
"""

STREAM_FULL_ADS_SQL = f"""
WITH cur_orders AS MATERIALIZED ({ORDERS_CURRENT_STATE_SQL}),
cur_images AS MATERIALIZED ({IMAGES_CURRENT_STATE_SQL}),
fa AS MATERIALIZED ({FULL_ADS_SQL.replace('FROM ad_orders', 'FROM cur_orders').replace('FROM ad_images', 'FROM cur_images')})
SELECT * FROM fa
"""



def _current_table_sql(table: str, log: str) -> str:
    """A table after its change log, for the logs that hold typed rows."""
    key = schemas.KEYS[table]
    return f"""
SELECT unnest(w.r) FROM (
  SELECT arg_max({{'op': op, 'r': r}}, seq) AS w FROM (
    SELECT DISTINCT ON (seq) seq, op, "after" AS r, CASE WHEN "after" IS NOT NULL THEN "after".{key} ELSE "before".{key} END AS k
    FROM {log}) WHERE k IS NOT NULL GROUP BY k) WHERE w.op <> 'd' AND w.r IS NOT NULL
UNION ALL
SELECT * FROM {table} WHERE {key} IS NOT NULL AND {key} NOT IN (
  SELECT k FROM (SELECT CASE WHEN "after" IS NOT NULL THEN "after".{key} ELSE "before".{key} END AS k FROM {log}) WHERE k IS NOT NULL)
"""


def _full_ads_all_sources_sql() -> str:
    current = {"ad_orders": ORDERS_CURRENT_STATE_SQL, "ad_images": IMAGES_CURRENT_STATE_SQL}
    ads = FULL_ADS_SQL
    for table, log in schemas.CHANGE_LOGS.items():
        current.setdefault(table, _current_table_sql(table, log))
        ads = ads.replace(f"FROM {table}", f"FROM now_{table}")
    return "WITH " + ", ".join(f"now_{table} AS MATERIALIZED ({sql})" for table, sql in current.items()) + ads.replace("WITH", ",", 1)


FULL_ADS_ALL_SOURCES_SQL = _full_ads_all_sources_sql()

STREAM_SEARCH_DOCUMENTS_SQL = f"""
SELECT order_id, vehicle_id FROM ({STREAM_FULL_ADS_SQL}) WHERE status_id = 1
"""

ORDERS_STATE_RESUMABLE_SQL = ORDERS_CURRENT_STATE_SQL

ORDER_VERSIONS_WITH_VEHICLES_SQL = """
WITH versions AS MATERIALIZED (
  SELECT OrderId AS order_id, CAST(NULL AS BIGINT) AS seq, Price AS price, StatusId AS status_id
  FROM ad_orders
  UNION ALL
  SELECT DISTINCT ON (seq) "after".OrderId, seq, "after".Price, "after".StatusId
  FROM order_changes WHERE op IN ('c', 'u') AND "after" IS NOT NULL),
v AS MATERIALIZED (SELECT OrderId, VehicleId FROM vehicles)
SELECT versions.order_id, versions.seq, v.VehicleId AS vehicle_id, versions.price, versions.status_id
FROM versions JOIN v ON versions.order_id = v.OrderId
"""

STREAM_PRICE_DROP_SQL = f"""
WITH t AS MATERIALIZED ({alerts.PRICE_TRAJECTORY_SQL})
SELECT order_id, first_price, last_price, prev_price,
       (CAST(first_price AS BIGINT) - last_price) * 100 // NULLIF(CAST(first_price AS BIGINT), 0)
         AS price_drop_percentage,
       coalesce(prev_price < 0.9 * first_price, false) AS is_alert
FROM t
"""
