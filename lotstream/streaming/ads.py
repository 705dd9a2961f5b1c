"""Keeping full ads and their search documents current while the tables that they are built from change.

The change logs of any of the seven source tables arrive as one stream. Each micro-batch first stores its changes, then finds
the listings whose ads they can affect:

- a changed listing itself;
- the listings that a changed image or vehicle belonged to before the batch and belongs to after it;
- all listings of a changed seller, and those of all vehicles that use a changed catalog, media or package row.

One change of a popular row can touch very many ads. The changed keys are few, so the listings are looked up by
semi-joins that never gather one key's listings in one place, and they stay a table.

Only the affected listings are joined again, and compared with the ads that earlier batches left. What differs is
written as keyed upserts, with tombstones for ads that are gone. Earlier state always means the batches before the
current one, so a batch that runs again after a failure writes the same rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lotstream import schemas
from lotstream.operators import changes
from lotstream.operators.upserts import upsert_diff
from lotstream.plans import documents as doc_plans
from lotstream.plans.ads import AD_KEYS, FULL_AD_COLUMNS, full_ads_from, sent_if_few
from lotstream.plans.images import classify_frames, parsed_changes
from lotstream.sources.tables import Marketplace
from lotstream.sources.topics import table_stream
from lotstream.streaming.tables import START, BatchTable

VALUES = [c for c in FULL_AD_COLUMNS if c not in AD_KEYS]

#: The column of ``vehicles`` that refers to each catalog table, and of ``ad_orders`` to ``sellers``.
REFERENCES = {
    "sellers": ("ad_orders", "CustomerId"),
    "market_info": ("vehicles", "MarketInfoId"),
    "media_types": ("vehicles", "MediaTypeId"),
    "improvements": ("vehicles", "ImproveId"),
}

DOC_ACTION = StructType(
    [StructField(name, StringType()) for name in ("doc_id", "vehicle_id", "action", "body")]
    + [StructField("is_delete", BooleanType())]
)


def change_type(table: str) -> StructType:
    """A change of ``table`` without its commit time, as it is stored."""
    return StructType([f for f in schemas.change_envelope(schemas.TABLES[table]).fields if f.name != "ts"])


def tagged(table: str, log: DataFrame) -> DataFrame:
    """The changes of one table, in a column named like the table. Frames of the image topic are parsed."""
    if table == "ad_images" and "msg_value" in log.columns:
        log = parsed_changes(classify_frames(log))
    return log.select(F.struct(*change_type(table).fieldNames()).alias(table))


def combined_changes(logs: dict[str, DataFrame]) -> DataFrame:
    """The changes of several tables as rows of one stream, each in the column of its table."""
    parts = [tagged(table, log) for table, log in logs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def marketplace_changes(m: Marketplace, tables: list[str], files_per_trigger: int | None = None) -> DataFrame:
    """The change logs of ``tables`` in a folder as one stream."""
    return combined_changes(
        {table: table_stream(m.spark, m.folder, schemas.CHANGE_LOGS[table], files_per_trigger) for table in tables}
    )


class AdMaintainer:
    """Maintains full ads from start tables and a stream of their changes, and optionally the search documents."""

    def __init__(self, m: Marketplace, folder: str, tables: list[str], documents: bool = False):
        self.start = {table: m.table(table) for table in schemas.CHANGE_LOGS}
        self.tables = tables
        self.log = BatchTable(m.spark, f"{folder}/changes", StructType([StructField(t, change_type(t)) for t in tables]))
        first = self.start | {"sellers": sent_if_few(self.start["sellers"])}
        start_ads = full_ads_from(*first.values()).withColumn("is_delete", F.lit(False))
        self.ads = BatchTable(m.spark, f"{folder}/ad_upserts", start_ads.schema)
        self.documents = BatchTable(m.spark, f"{folder}/search_actions", DOC_ACTION) if documents else None
        self.bulk_path = f"{folder}/search_bulk"
        self.ads.write(start_ads, START)
        self._publish(START)

    def current(self, table: str, before: int, keys: DataFrame | None = None) -> DataFrame:
        """``table`` after all batches below ``before``; ``keys`` has one column with the keys that are wanted."""
        start, key = self.start[table], schemas.KEYS[table]
        if table not in self.tables:
            return start if keys is None else start.join(keys.toDF(key), key, "left_semi")
        log = self.log.read(before).where(F.col(table).isNotNull()).select(f"{table}.*")
        if keys is not None:
            start = start.join(keys.toDF(key), key, "left_semi")
            log = log.withColumn("_key", changes.change_key(key)).join(keys.toDF("_key"), "_key", "left_semi")
        return changes.latest_state(start, log, key, self.start[table].columns)

    def affected(self, batch_id: int) -> DataFrame:
        """``order_id`` of the listings whose ads the stored changes of a batch can affect."""
        batch, found = self.log.batch_rows(batch_id), []
        for table in self.tables:
            key = schemas.KEYS[table]
            keys = batch.where(F.col(table).isNotNull()).select(f"{table}.*").select(changes.change_key(key).alias(key))
            keys = keys.dropna().distinct()
            if table == "ad_orders":
                found.append(keys)
            elif table in REFERENCES:
                holder, column = REFERENCES[table]
                rows = self.current(holder, batch_id + 1).join(keys.toDF(column), column, "left_semi")
                found.append(rows.select("OrderId"))
            else:
                found += [self.current(table, before, keys).select("OrderId") for before in (batch_id, batch_id + 1)]
        return reduce(DataFrame.union, found).toDF("order_id").dropna().distinct()

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(rows, batch_id)
        affected = self.affected(batch_id).persist()
        try:
            now = {table: self.current(table, batch_id + 1) for table in self.start}
            for table in ("ad_orders", "ad_images", "vehicles"):
                now[table] = now[table].join(affected.toDF("OrderId"), "OrderId", "left_semi")
            now["sellers"] = sent_if_few(now["sellers"])
            old = self.ads.latest(AD_KEYS, batch_id, affected)
            self.ads.write(upsert_diff(old, full_ads_from(*now.values()), AD_KEYS, VALUES), batch_id)
        finally:
            affected.unpersist()
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        """Index the documents of changed active ads and delete those of all other changed ads."""
        if self.documents is None:
            return
        ads = self.ads.batch_rows(batch_id)
        active = ads.where("not is_delete and status_id = 1")
        docs = doc_plans.documents(active)
        indexed = docs.select(
            F.col("order_id").alias("doc_id"), F.col("meta_data.vehicle_id").alias("vehicle_id"),
            F.lit("index").alias("action"), F.to_json(F.struct("*")).alias("body"), F.lit(False).alias("is_delete"),
        )
        removed = ads.where("is_delete or status_id is distinct from 1").select(
            F.col("order_id").alias("doc_id"), "vehicle_id",
            F.lit("delete").alias("action"), F.lit(None).cast("string").alias("body"), F.lit(True).alias("is_delete"),
        )
        self.documents.write(indexed.unionByName(removed), batch_id)
        lines = doc_plans.bulk_lines(self.documents.batch_rows(batch_id)).withColumn("batch", F.lit(batch_id))
        writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").text(self.bulk_path)

    def full_ads(self) -> DataFrame:
        """The full ads after all batches."""
        return self.ads.latest(AD_KEYS).select(*FULL_AD_COLUMNS)

    def search_documents(self) -> DataFrame:
        """The documents in the index after all batches."""
        return self.documents.latest(["doc_id", "vehicle_id"]).select(F.col("doc_id").alias("order_id"), "vehicle_id", "body")
