"""Generated inputs: bounded id ranges for the small dimension tables.

The dimension seeding jobs take the ids a table actually uses; when a dimension must exist before
any table uses it, an id range stands in, generated by Spark across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_range(spark: SparkSession, first: int, last: int, name: str) -> DataFrame:
    """One row per id from ``first`` to ``last`` inclusive, as an int column ``name``."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))
