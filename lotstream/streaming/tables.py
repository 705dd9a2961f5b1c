"""Tables written by micro-batches, idempotently.

``foreachBatch`` runs at least once per batch id: after a failure Spark re-runs the last batch
with the same id and the same input. A :class:`BatchTable` therefore stores each batch's rows
in its own ``batch=<id>`` partition and replaces that partition on every write, so a re-run
overwrites instead of duplicating. Readers see all batches, or only those before a given id,
which lets a batch compare against exactly the state its predecessors left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"
#: Batch id used for the start state that exists before the first micro-batch.
START = -1


class BatchTable:
    """A Parquet table partitioned by micro-batch id, written idempotently per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of one batch (dynamic partition overwrite)."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or the rows of batches with an id below ``before`` (partition pruned)."""
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType(), True)])
        try:
            df = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:  # no batch written yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return df if before is None else df.where(F.col(BATCH) < before)

    def batch_rows(self, batch_id: int) -> DataFrame:
        """Exactly the rows one batch wrote."""
        return self.read().where(F.col(BATCH) == batch_id).drop(BATCH)

    def latest(self, keys: Sequence[str], before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The rows that keyed upserts leave: of each key the newest one, unless ``is_delete`` marks it as gone.

        ``only`` has one column with the values of the first key that are wanted.
        """
        upserts = self.read(before)
        if only is not None:
            upserts = upserts.join(only.toDF(keys[0]), keys[0], "left_semi")
        values = [name for name in self.schema.fieldNames() if name not in keys]
        newest = upserts.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
        return newest.select(*keys, "_row.*").where("not is_delete").drop("is_delete")
