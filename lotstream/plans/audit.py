"""Checking that change logs are whole: every change must go on from the row that the one before it left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream import schemas
from lotstream.operators import changes
from lotstream.operators.prefix import running_non_null
from lotstream.plans.images import IMAGE_TOPIC_PARSE_SQL, classify_frames, parsed_changes
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace

#: Stands for the start table, before every log position.
_START = -(2**63)


def row_digest(side: str, table: str) -> Column:
    """A digest of all fields of a row that tells nulls from texts; null if there is no row."""
    fields = [F.col(f"{side}.{name}").cast("string") for name in schemas.TABLES[table].fieldNames()]
    marked = [F.coalesce(F.concat(F.length(field), F.lit(":"), field), F.lit("-")) for field in fields]
    return F.when(F.col(side).isNotNull(), F.sha2(F.concat(*marked), 256))


def chained_changes(table: str, start: DataFrame, log: DataFrame) -> DataFrame:
    """The start rows and distinct changes of a table with digests of what each expects (``found``) and leaves (``left``)."""
    key = schemas.KEYS[table]
    gone = F.lit("none")  # no digest, so that running values don't skip it
    record_key = lambda column: F.concat(F.lit(f"{table}:"), column.cast("string")).alias("record_key")
    rows = start.select(F.col(key), F.struct("*").alias("row")).where(F.col(key).isNotNull()).select(
        record_key(F.col(key)), F.lit(_START).alias("seq"), F.lit(None).cast("string").alias("op"),
        gone.alias("found"), row_digest("row", table).alias("left"),
    )
    left = F.when(F.col("op") == "d", gone).otherwise(F.coalesce(row_digest("after", table), gone))
    changed = changes.dedup_changes(log).select(
        record_key(changes.change_key(key)), "seq", "op", F.coalesce(row_digest("before", table), gone).alias("found"), left.alias("left")
    )
    return rows.unionByName(changed.where("record_key is not null"))


def change_log_breaks(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Every change whose row before isn't the one that the previous change of its key left, a sign of lost events.

    ``tables`` maps each table's name to its start rows and its change log. All logs are checked in one pass. A key that holds a large
    share of its log is cut into segments, and the digest of the last row is carried from one to the next.
    """
    chained = reduce(DataFrame.unionByName, (chained_changes(name, *frames) for name, frames in tables.items()))
    spark = chained.sparkSession
    path = new_work_folder(spark, "chained-changes") + "/rows"
    chained.write.parquet(path)
    chained = spark.read.schema(chained.schema).parquet(path)
    compared = running_non_null(chained, "record_key", "seq", previous=["left"]).where("op is not null")
    broken = compared.where(F.col("found") != F.coalesce("previous_left", F.lit("none")))
    return broken.select(
        F.substring_index("record_key", ":", 1).alias("table_name"),
        F.expr("substring(record_key, instr(record_key, ':') + 1)").alias("record_key"),
        "seq",
        "op",
    )


def change_log_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every change in the seven change logs that doesn't go on from the row before it."""
    m = Marketplace(spark, folder)
    log = lambda name: parsed_changes(classify_frames(m.table(name))) if name == "image_topic" else m.table(name)
    return change_log_breaks({table: (m.table(table), log(name)) for table, name in schemas.CHANGE_LOGS.items()})


# Reference SQL (DuckDB, over views named like the tables) stating what the job returns.


def _breaks_sql(table: str, log: str) -> str:
    key = schemas.KEYS[table]
    log = f"({IMAGE_TOPIC_PARSE_SQL})" if log == "image_topic" else log
    return f"""
SELECT '{table}' AS table_name, CAST(k AS VARCHAR) AS record_key, seq, op FROM (
  SELECT *, lag(left_row) OVER (PARTITION BY k ORDER BY seq NULLS FIRST) AS expected FROM (
    SELECT {key} AS k, NULL AS seq, NULL AS op, NULL AS found, t AS left_row FROM {table} t
    UNION ALL
    SELECT CASE WHEN "after" IS NOT NULL THEN "after".{key} ELSE "before".{key} END, seq, op, "before",
           CASE WHEN op <> 'd' THEN "after" END
    FROM (SELECT DISTINCT ON (seq) seq, op, "before", "after" FROM {log}))
  WHERE k IS NOT NULL)
WHERE op IS NOT NULL AND found IS DISTINCT FROM expected
"""


CHANGE_LOG_BREAKS_SQL = " UNION ALL ".join(_breaks_sql(*names) for names in schemas.CHANGE_LOGS.items())
