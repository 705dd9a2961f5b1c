"""Jobs over the image table and the raw image change topic.

The topic delivers JSON frames at least once. Frames are parsed with a declared message schema;
frames that do not parse, or parse without a usable ``op`` and ``seq``, go to a dead-letter table
with their position and raw text instead of failing the job. Null frames are the tombstones that
follow deletes and carry nothing to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream import schemas
from lotstream.operators import changes
from lotstream.operators.upserts import upsert_diff
from lotstream.plans.ads import image_rollup
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace

IMAGE_FIELDS = ["ImageId", "OrderId", "Priority", "Url"]
ROLLUP_VALUES = ["images_count", "images_urls"]

PARSED_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "op", "before", "after", "commit_ts", "seq"]
DEAD_LETTER_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts"]


def classify_frames(topic: DataFrame) -> DataFrame:
    """Every frame with its parsed message and an ``is_valid`` flag."""
    valid = F.col("msg.op").isin("c", "u", "d") & F.col("msg.seq").isNotNull()
    return changes.parse_json_frames(topic, "msg_value", schemas.IMAGE_MESSAGE, valid)


def parsed_changes(classified: DataFrame) -> DataFrame:
    """Typed change rows of the valid frames; re-deliveries stay as separate rows."""
    return classified.where("is_valid").select(
        "msg_partition",
        "msg_offset",
        "msg_key",
        F.col("msg.op").alias("op"),
        F.col("msg.before").alias("before"),
        F.col("msg.after").alias("after"),
        F.timestamp_millis(F.col("msg.ts_ms")).alias("commit_ts"),
        F.col("msg.seq").alias("seq"),
    )


def dead_letters(classified: DataFrame) -> DataFrame:
    """Frames with a value that could not be used, with their position and raw text."""
    return classified.where(F.col("msg_value").isNotNull() & ~F.col("is_valid")).select(*DEAD_LETTER_COLUMNS)


def parse_image_topic(topic: DataFrame, dead_letter_path: str | None = None) -> DataFrame:
    """Typed image changes; when a path is given, dead letters are appended there as Parquet."""
    classified = classify_frames(topic)
    if dead_letter_path is not None:
        dead_letters(classified).write.mode("append").parquet(dead_letter_path)
    return parsed_changes(classified)


def current_images(ad_images: DataFrame, parsed: DataFrame) -> DataFrame:
    """The image table after the topic: per image id the greatest ``seq`` wins; deletes remove."""
    return changes.latest_state(ad_images, parsed, "ImageId", IMAGE_FIELDS)


def rollup_upserts(old_images: DataFrame, new_images: DataFrame) -> DataFrame:
    """Rollup rows that changed between two image table versions, with tombstones."""
    return upsert_diff(image_rollup(old_images), image_rollup(new_images), ["images_order_id"], ROLLUP_VALUES)


def delivery_stats(topic: DataFrame) -> DataFrame:
    """Per topic partition: frames, tombstones, dead letters, re-deliveries and the offset span.

    A re-delivery is a frame whose key and value repeat an earlier frame of the partition.
    Every count is a partial aggregate per partition; the re-delivery count comes from one
    grouping by (partition, key, value), never from comparing frames pairwise.
    """
    classified = classify_frames(topic)
    per_partition = classified.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("msg_value").isNull()).alias("tombstones"),
        F.count_if(F.col("msg_value").isNotNull() & ~F.col("is_valid")).alias("dead_letters"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    repeats = (
        topic.where(F.col("msg_value").isNotNull())
        .groupBy("msg_partition", "msg_key", "msg_value")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("msg_partition")
        .agg(F.sum("_extra").alias("redeliveries"))
    )
    return per_partition.join(repeats, "msg_partition", "left").select(
        "msg_partition", "frames", "tombstones", "dead_letters",
        F.coalesce(F.col("redeliveries"), F.lit(0)).cast("bigint").alias("redeliveries"),
        "first_offset", "last_offset",
    )


# Jobs over a folder of marketplace tables.

def image_topic_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed changes from the raw image topic; unusable frames go to a dead-letter table."""
    topic = Marketplace(spark, folder).image_topic
    return parse_image_topic(topic, new_work_folder(spark, "image-dead-letters") + "/frames").select(
        *PARSED_COLUMNS
    )


def image_topic_dead_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Image topic frames that cannot be used as change messages."""
    return dead_letters(classify_frames(Marketplace(spark, folder).image_topic))


def image_topic_delivery_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per image topic partition: frames, tombstones, dead letters, re-deliveries, offsets."""
    return delivery_stats(Marketplace(spark, folder).image_topic)


def images_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """The image table after its change topic: newest change per image wins."""
    m = Marketplace(spark, folder)
    return current_images(m.ad_images, parsed_changes(classify_frames(m.image_topic)))


def image_rollup_upserts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup upserts and tombstones between the start image table and the current one."""
    m = Marketplace(spark, folder)
    new = current_images(m.ad_images, parsed_changes(classify_frames(m.image_topic)))
    return rollup_upserts(m.ad_images, new)


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

_VALID_FRAME = """
  msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
  AND json_extract_string(msg_value, '$.op') IN ('c', 'u', 'd')
  AND json_extract(msg_value, '$.seq') IS NOT NULL
  AND json_type(msg_value, '$.seq') <> 'NULL'
"""

_IMAGE_STRUCT = "STRUCT(ImageId VARCHAR, OrderId VARCHAR, Priority INTEGER, Url VARCHAR)"

IMAGE_TOPIC_PARSE_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT msg_partition, msg_offset, msg_key, msg_value FROM image_topic
  WHERE msg_value IS NOT NULL AND json_valid(msg_value)),
v AS MATERIALIZED (SELECT * FROM f WHERE {_VALID_FRAME})
SELECT msg_partition, msg_offset, msg_key,
       json_extract_string(msg_value, '$.op') AS op,
       CAST(json_extract(msg_value, '$.before') AS {_IMAGE_STRUCT}) AS "before",
       CAST(json_extract(msg_value, '$.after') AS {_IMAGE_STRUCT}) AS "after",
       make_timestamp(CAST(json_extract(msg_value, '$.ts_ms') AS BIGINT) * 1000) AT TIME ZONE 'UTC'
         AS commit_ts,
       CAST(json_extract(msg_value, '$.seq') AS BIGINT) AS seq
FROM v
"""

IMAGE_TOPIC_DEAD_LETTERS_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT *, json_valid(msg_value) AS ok_json FROM image_topic WHERE msg_value IS NOT NULL),
good AS MATERIALIZED (SELECT msg_partition, msg_offset FROM f WHERE ok_json AND {_VALID_FRAME})
SELECT msg_partition, msg_offset, msg_key, msg_value, msg_ts FROM f
WHERE NOT EXISTS (SELECT 1 FROM good g
                  WHERE g.msg_partition = f.msg_partition AND g.msg_offset = f.msg_offset)
"""

IMAGES_CURRENT_STATE_SQL = f"""
WITH p AS MATERIALIZED ({IMAGE_TOPIC_PARSE_SQL}),
keyed AS MATERIALIZED (
  SELECT CASE WHEN "after" IS NOT NULL THEN "after".ImageId ELSE "before".ImageId END AS k,
         seq, op, "after" AS r FROM p),
win AS MATERIALIZED (
  SELECT k, arg_max({{'op': op, 'r': r}}, seq) AS w FROM keyed WHERE k IS NOT NULL GROUP BY k)
SELECT w.r.ImageId AS ImageId, w.r.OrderId AS OrderId, w.r.Priority AS Priority, w.r.Url AS Url
FROM win WHERE w.op <> 'd' AND w.r IS NOT NULL
UNION ALL
SELECT i.* FROM ad_images i WHERE i.ImageId IS NOT NULL AND i.ImageId NOT IN (SELECT k FROM win)
"""


def _rollup_sql(source: str) -> str:
    return f"""
SELECT OrderId AS images_order_id, count(tag) AS images_count,
       string_agg(tag, ',' ORDER BY Priority, Url) AS images_urls
FROM (SELECT OrderId, Priority, Url, Url || '_' || CAST(Priority AS VARCHAR) AS tag
      FROM {source} WHERE OrderId IS NOT NULL)
GROUP BY OrderId
"""


IMAGE_ROLLUP_UPSERTS_SQL = f"""
WITH cur AS MATERIALIZED ({IMAGES_CURRENT_STATE_SQL}),
old AS MATERIALIZED ({_rollup_sql('ad_images')}),
new AS MATERIALIZED ({_rollup_sql('cur')})
SELECT coalesce(n.images_order_id, o.images_order_id) AS images_order_id,
       n.images_count, n.images_urls, n.images_order_id IS NULL AS is_delete
FROM old o FULL OUTER JOIN new n ON o.images_order_id = n.images_order_id
WHERE o.images_order_id IS NULL OR n.images_order_id IS NULL
   OR o.images_count IS DISTINCT FROM n.images_count
   OR o.images_urls IS DISTINCT FROM n.images_urls
"""


IMAGE_TOPIC_DELIVERY_STATS_SQL = f"""
WITH dead AS MATERIALIZED ({IMAGE_TOPIC_DEAD_LETTERS_SQL}),
p AS MATERIALIZED (
  SELECT msg_partition, count(*) AS frames, count(*) FILTER (WHERE msg_value IS NULL) AS tombstones,
         min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
  FROM image_topic GROUP BY msg_partition),
d AS (SELECT msg_partition, count(*) AS dead_letters FROM dead GROUP BY msg_partition),
r AS (SELECT msg_partition, sum(n - 1) AS redeliveries
      FROM (SELECT msg_partition, msg_key, msg_value, count(*) AS n FROM image_topic
            WHERE msg_value IS NOT NULL GROUP BY ALL)
      GROUP BY msg_partition)
SELECT p.msg_partition, p.frames, p.tombstones, coalesce(d.dead_letters, 0) AS dead_letters,
       CAST(coalesce(r.redeliveries, 0) AS BIGINT) AS redeliveries, p.first_offset, p.last_offset
FROM p LEFT JOIN d ON p.msg_partition = d.msg_partition LEFT JOIN r ON p.msg_partition = r.msg_partition
"""
