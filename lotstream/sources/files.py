"""File sources: the vehicle catalog CSV files, read with a declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotstream import schemas


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files or a folder of them with a declared schema.

    Header lines are read as data, as the catalog files repeat theirs; quotes inside quoted
    fields are doubled in these files, so the escape character is the quote itself.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw vehicle catalog: year, make, model and body styles, all as text."""
    return read_csv(spark, path, schemas.CATALOG_RAW)
