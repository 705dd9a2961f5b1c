"""Change topics as streams: files landing in a folder, or a Kafka topic.

Both give the raw message shape of the image topic (partition, offset, key, value, time), so the
parsing and state code downstream does not depend on the transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotstream import schemas
from lotstream.sources.tables import table_path


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files landing in a folder, with a declared schema.

    ``files_per_trigger`` caps the files of one micro-batch; without it a batch takes all that
    has landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of a table in a folder of tables, whether the table is one file or a folder of them."""
    # With a pattern instead of a plain path, Spark also accepts a single file.
    return file_stream(spark, table_path(folder, table) + "*", schemas.TABLES[table], files_per_trigger)


def kafka_frames(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Raw frames of a Kafka topic in the message shape of the image topic.

    Needs Spark's Kafka connector on the classpath; this environment does not ship it, so this
    reader is not exercised by the tests.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )
