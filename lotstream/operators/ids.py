"""Row numbering, replication and ids from a pool, without one-partition windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Buckets in which rows are numbered. Another count gives other numbers, so it is fixed here and
#: doesn't follow any session setting.
BUCKETS = 1024


def dense_index(df: DataFrame, key: str, name: str = "idx", buckets: int = BUCKETS) -> DataFrame:
    """Number rows 0..n-1 by a unique, non-null ``key``, repeatably and without a global sort.

    Rows are spread over hash buckets of the key; each bucket is numbered on its own and
    shifted by the sizes of the buckets before it (a running sum over one row per bucket).
    Because the numbering depends only on the key values, a retried task reproduces it.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
        .alias("_offset"),
    )
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key)))
    )
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_rank") - 1).alias(name)
    )


def assign_from_pool(rows: DataFrame, row_key: str, pool: DataFrame, pool_id: str) -> DataFrame:
    """Give each row one unused id from a pool; rows beyond the pool size are left out."""
    left = dense_index(rows, row_key, "_slot")
    right = dense_index(pool.select(F.col(pool_id).alias("_pool_id")), "_pool_id", "_slot")
    return left.join(right, "_slot").drop("_slot").withColumnRenamed("_pool_id", pool_id)


def replicate_rows(df: DataFrame, copies: int, name: str = "copy") -> DataFrame:
    """Each row ``copies`` times with its copy number 0..copies-1, in one scan."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(name))
