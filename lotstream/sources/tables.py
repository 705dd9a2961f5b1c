"""Reading the marketplace tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet`` and is read with its declared schema, so column
pruning and filter pushdown reach the Parquet scan and a drifted file fails loudly instead of
being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotstream import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Marketplace:
    """Lazy accessors for all marketplace tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def catalog_raw(self) -> DataFrame:
        return self.table("catalog_raw")

    @property
    def market_info(self) -> DataFrame:
        return self.table("market_info")

    @property
    def media_types(self) -> DataFrame:
        return self.table("media_types")

    @property
    def improvements(self) -> DataFrame:
        return self.table("improvements")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def vehicles(self) -> DataFrame:
        return self.table("vehicles")

    @property
    def ad_orders(self) -> DataFrame:
        return self.table("ad_orders")

    @property
    def ad_images(self) -> DataFrame:
        return self.table("ad_images")

    @property
    def order_changes(self) -> DataFrame:
        return self.table("order_changes")

    @property
    def image_topic(self) -> DataFrame:
        return self.table("image_topic")
