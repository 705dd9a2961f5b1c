"""Keeping the per-listing image rollup current from the raw image topic.

Per micro-batch:

1. parse the frames; dead letters go to their own table, tombstone frames carry nothing;
2. store the parsed changes under the batch id;
3. find the listings that a changed image belonged to before the batch or belongs to after it;
4. recompute the rollup of just those listings from their current images, and compare it with
   the rollup that the earlier batches left, emitting upserts and tombstones.

Every write is keyed by batch id, and every read of earlier state asks for batches below the
current id, so a re-run batch reproduces its own output exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lotstream import schemas
from lotstream.operators import changes
from lotstream.operators.upserts import upsert_diff
from lotstream.plans import images as image_plans
from lotstream.plans.ads import image_rollup
from lotstream.streaming.tables import START, BatchTable

IMAGE_CHANGE = StructType([f for f in schemas.IMAGE_MESSAGE.fields if f.name != "ts_ms"])

ROLLUP = StructType(
    [
        StructField("images_order_id", StringType()),
        StructField("images_count", LongType()),
        StructField("images_urls", StringType()),
        StructField("is_delete", BooleanType()),
    ]
)


class ImageRollupMaintainer:
    """Maintains the stored image changes, dead letters and the keyed rollup upserts."""

    def __init__(self, spark: SparkSession, start_images: DataFrame, folder: str):
        self.start = start_images
        self.log = BatchTable(spark, f"{folder}/image_changes", IMAGE_CHANGE)
        self.dead = BatchTable(spark, f"{folder}/image_dead_letters", schemas.IMAGE_TOPIC)
        self.rollups = BatchTable(spark, f"{folder}/image_rollup_upserts", ROLLUP)
        self.rollups.write(image_rollup(start_images).withColumn("is_delete", F.lit(False)), START)

    def on_batch(self, frames: DataFrame, batch_id: int) -> None:
        classified = image_plans.classify_frames(frames).persist()
        try:
            self.dead.write(image_plans.dead_letters(classified), batch_id)
            self.log.write(image_plans.parsed_changes(classified), batch_id)
        finally:
            classified.unpersist()

        changed = self.log.batch_rows(batch_id).select(changes.change_key("ImageId").alias("ImageId")).distinct()
        moved = self._images(batch_id, changed).unionByName(self._images(batch_id + 1, changed))
        listings = moved.select("OrderId").dropna().distinct().persist()
        try:
            new = image_rollup(self._images(batch_id + 1).join(listings, "OrderId", "left_semi"))
            old = self.rollups.latest(["images_order_id"], batch_id, listings)
            self.rollups.write(upsert_diff(old, new, ["images_order_id"], image_plans.ROLLUP_VALUES), batch_id)
        finally:
            listings.unpersist()

    def _images(self, before: int, image_ids: DataFrame | None = None) -> DataFrame:
        """The images after all batches below ``before``, or only those with the given ids."""
        start, log = self.start, self.log.read(before)
        if image_ids is not None:
            start = start.join(image_ids, "ImageId", "left_semi")
            log = log.withColumn("_image", changes.change_key("ImageId")).join(image_ids.toDF("_image"), "_image", "left_semi")
        return changes.latest_state(start, log, "ImageId", image_plans.IMAGE_FIELDS)

    def rollup(self) -> DataFrame:
        """The rollup after all batches."""
        return self.rollups.latest(["images_order_id"])
