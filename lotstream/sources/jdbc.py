"""The operational database: reading a table once and inserting seeded tables.

Reads are split into ``num_partitions`` range queries over a numeric or date column, so a large
table is pulled by many executors in parallel instead of one connection. Writes insert in
parallel, one connection per partition, in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table once, optionally split into parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def insert_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Insert rows into an existing database table (append), in batches per connection."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})
