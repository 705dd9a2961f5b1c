"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Rows of numbers up to this count (some 20 MB) are sent to all executors; more are joined by a shuffle.
FEW_ROWS = 1_000_000


def sent_if_small(stored: DataFrame) -> DataFrame:
    """``stored``, a narrow stored table, marked for broadcast if its counted rows are few enough."""
    return F.broadcast(stored) if stored.count() <= FEW_ROWS else stored


#: Spark's setting that removes a query's shuffle files once the query ends, instead of when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark's setting for how many rows a Python worker gets at once, and how many texts it gets here: ten thousand take much memory.
ARROW_ROWS, TEXTS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000


class Workspace:
    """Parquet tables that one run writes to the shared checkpoint folder.

    A stored table cuts the lineage: later stages, and retries after a lost executor, read the
    written files. Shuffle files are removed as soon as the table is written. ``drop`` removes a table that this workspace wrote and nothing reads any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[int, str] = {}
        self._written = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self.root}/{self._written:04d}"
        before = {name: self.spark.conf.get(name, default) for name, default in ((SHUFFLE_CLEANUP, "false"), (ARROW_ROWS, "10000"))}
        rows = int(before[ARROW_ROWS])
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        self.spark.conf.set(ARROW_ROWS, str(min(rows, TEXTS) if rows > 0 else TEXTS))
        try:
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for df in stored:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
