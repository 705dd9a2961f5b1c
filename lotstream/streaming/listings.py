"""Streaming maintainers over the listings change stream.

- :func:`newest_changes` keeps each listing's newest change in the state store, from which
  :func:`stored_listings` reads the current listings.
- :func:`price_drop_stream` holds each listing's price trajectory in the state store and emits
  keyed upserts that raise, revise and withdraw alerts.
- :func:`versions_with_vehicles` is an append-only stream-stream join that keeps every version.
- :class:`CumulativeAlertMaintainer` closes hour steps as the watermark passes and emits the
  single-alert cumulative day windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lotstream.operators.cumulative import expand_runs, runs_from_steps
from lotstream.plans import alerts
from lotstream.plans.listings import LISTING_FIELDS
from lotstream.operators import changes
from lotstream.streaming.tables import BatchTable

def newest_changes(order_changes: DataFrame) -> DataFrame:
    """Per listing, its newest change, as a streaming aggregate (update mode).

    Spark's state store keeps one change per listing, so late and replayed changes can't win, and a restart
    goes on from the committed state.
    """
    change = F.struct("op", F.col("after").alias("row"), "seq")
    keyed = order_changes.select(changes.change_key("OrderId").alias("OrderId"), change.alias("change"), "seq")
    return keyed.where("OrderId is not null").groupBy("OrderId").agg(F.max_by("change", "seq").alias("change"))


def stored_listings(start: DataFrame, checkpoint: str) -> DataFrame:
    """The current listings: ``start`` and what the state store of ``newest_changes`` holds."""
    state = start.sparkSession.read.format("statestore").load(checkpoint)
    newest = f"value.{state.schema['value'].dataType.fieldNames()[0]}"
    held = state.select("key.OrderId", F.col(newest).alias("change"))
    unchanged = start.where("OrderId is not null").join(held, "OrderId", "left_anti")
    present = held.where("change.op <> 'd' and change.row is not null").select("change.row.*")
    return unchanged.select(*LISTING_FIELDS).unionByName(present)


def price_drop_stream(order_changes: DataFrame) -> DataFrame:
    """Per listing, the running price trajectory as a streaming aggregate (update mode).

    ``min_by``/``max_by`` on the log position are order-insensitive and idempotent, so late
    and replayed changes give the same state as an ordered replay. The state holds one row
    per listing.
    """
    trajectory = alerts.price_trajectory(alerts.price_updates(order_changes))
    return alerts.with_alert_values(trajectory).select(
        *alerts.ALERT_COLUMNS,
        alerts.is_alert(F.col("first_price"), F.col("prev_price")).alias("is_alert"),
    )


PRICE_STATE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("first_price", IntegerType()),
        StructField("last_price", IntegerType()),
        StructField("prev_price", IntegerType()),
        StructField("price_drop_percentage", LongType()),
        StructField("is_alert", BooleanType()),
        StructField("is_delete", BooleanType()),
    ]
)


class PriceDropMaintainer:
    """Writes each batch's keyed alert upserts; the newest upsert per listing is its state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.upserts = BatchTable(spark, f"{folder}/price_drop_upserts", PRICE_STATE)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.upserts.write(batch.withColumn("is_delete", F.lit(False)), batch_id)

    def state(self) -> DataFrame:
        return self.upserts.latest(["order_id"])

    def alerts(self) -> DataFrame:
        """The keyed alert topic as compaction would leave it: withdrawn alerts are gone."""
        return self.state().where("is_alert").drop("is_alert")


def listing_versions(order_changes: DataFrame) -> DataFrame:
    """Every version of every listing: the after image of each insert and update."""
    return order_changes.where(F.col("op").isin("c", "u", "r") & F.col("after").isNotNull()).select(
        F.col("after.OrderId").alias("order_id"),
        "seq",
        F.col("after.Price").alias("price"),
        F.col("after.StatusId").alias("status_id"),
    )


def versions_with_vehicles(versions: DataFrame, vehicles: DataFrame, salts: int = 8) -> DataFrame:
    """Inner join of listing versions with vehicles; both sides may be streams.

    As a stream-stream join in append mode, every version meets every vehicle whichever
    arrives first, and no version is ever retracted. Replayed changes count once.

    One listing can hold a large share of all versions (a listing re-saved by a bot), and the
    join keeps its state by key. Versions are therefore spread over ``salts`` sub-keys by their
    log position, and each vehicle is repeated once per sub-key, so a hot listing's state and
    work split over ``salts`` partitions while every (version, vehicle) pair still meets once.
    """
    v = versions.dropDuplicates(["order_id", "seq"]).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col("seq")), F.lit(salts)).cast("int")
    )
    cars = vehicles.select(
        F.col("OrderId").alias("vehicle_order_id"),
        F.col("VehicleId").alias("vehicle_id"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_car_salt"),
    )
    joined = v.join(
        cars, (F.col("order_id") == F.col("vehicle_order_id")) & (F.col("_salt") == F.col("_car_salt")), "inner"
    )
    return joined.select("order_id", "seq", "vehicle_id", "price", "status_id")


STEP_STATE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("_period_us", LongType()),
        StructField("_step", IntegerType()),
        StructField("step_end", TimestampType()),
        *[StructField(m, LongType()) for m in alerts.WINDOW_MEASURES],
        *[StructField(f"n_{m}", LongType()) for m in alerts.WINDOW_MEASURES],
        StructField("n_rows", LongType()),
    ]
)


def closed_steps(revisions: DataFrame, delay: str, step_seconds: int, size_seconds: int) -> DataFrame:
    """Per listing and step, the sums of alert revisions, emitted once the watermark passes.

    Rows later than the watermark delay are dropped by the stateful aggregate.
    """
    step = f"{step_seconds} seconds"
    agg = (
        revisions.withWatermark("ts", delay)
        .groupBy("order_id", F.window("ts", step).alias("w"))
        .agg(
            *[F.sum(F.col(m).cast("bigint")).alias(m) for m in alerts.WINDOW_MEASURES],
            *[F.count(m).alias(f"n_{m}") for m in alerts.WINDOW_MEASURES],
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    size_us, step_us = size_seconds * 1_000_000, step_seconds * 1_000_000
    start_us = F.unix_micros(F.col("w.start"))
    period = F.floor(start_us / F.lit(size_us)).cast("bigint") * F.lit(size_us)
    return agg.select(
        "order_id",
        period.alias("_period_us"),
        ((start_us - period) / F.lit(step_us)).cast("int").alias("_step"),
        F.col("w.end").alias("step_end"),
        *alerts.WINDOW_MEASURES,
        *[f"n_{m}" for m in alerts.WINDOW_MEASURES],
        "n_rows",
    )


class CumulativeAlertMaintainer:
    """Stores closed steps per batch and expands single-alert windows up to a cut-off."""

    def __init__(self, spark: SparkSession, folder: str, step_seconds: int, size_seconds: int):
        self.steps = BatchTable(spark, f"{folder}/closed_alert_steps", STEP_STATE)
        self.step_seconds = step_seconds
        self.size_seconds = size_seconds

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.steps.write(batch, batch_id)

    def windows(self, cutoff: Column | None = None) -> DataFrame:
        """Single-alert windows over the closed steps, ending no later than ``cutoff``.

        Windows in stretches without data close with time too, so the cut-off (the watermark)
        decides how far the last run of each day is expanded.
        """
        runs = runs_from_steps(
            self.steps.read().drop("batch", "step_end"),
            ["order_id"],
            alerts.WINDOW_MEASURES,
            self.size_seconds // self.step_seconds,
        )
        out = expand_runs(runs.where(F.col("n_last_price") == 1), ["order_id"], alerts.WINDOW_MEASURES, self.step_seconds)
        return out if cutoff is None else out.where(F.col("window_end") <= cutoff)
