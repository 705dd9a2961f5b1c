"""Generic operators over change logs (change data capture envelopes).

An envelope row carries ``op`` (``c`` insert, ``u`` update, ``d`` delete, ``r`` snapshot read),
``before`` and ``after`` row images, a log position ``seq`` that is unique per change and
increases with commit time, and the commit time ``ts``. Deliveries are at-least-once and
arrive out of order, so every operator here orders by ``seq`` and never by arrival, and
treats rows with equal ``seq`` as copies of one change.

All operators are shuffles on a key followed by declarative aggregates (``max_by`` and friends),
so Spark combines map-side before the exchange: a listing that holds a third of the whole log
collapses to one partial row per input partition instead of flooding one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

#: The field of the element that follows each JSON frame while it is parsed.
_ENDING = "_ends_here"


def dedup_changes(log: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per log position; exact re-deliveries count once."""
    return log.dropDuplicates([seq])


def change_key(field: str, before: str = "before", after: str = "after") -> Column:
    """The key of a change: taken from ``after``, or from ``before`` when there is no ``after``."""
    return F.when(F.col(after).isNotNull(), F.col(f"{after}.{field}")).otherwise(F.col(f"{before}.{field}"))


def unwrap_changes(log: DataFrame, row_fields: Sequence[str]) -> DataFrame:
    """Flatten envelopes into ``add`` and ``retract`` rows.

    ``c`` and ``r`` add the after image; ``u`` retracts the before image (when present) and
    adds the after image; ``d`` retracts the before image. Other ops give nothing.
    """
    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{f}").alias(f) for f in row_fields], F.lit(kind).alias("kind"))

    add, retract = image("after", "add"), image("before", "retract")
    empty = F.array_remove(F.array(add), add)  # a typed empty array
    parts = (
        F.when(F.col("op").isin("c", "r"), F.array(add))
        .when(
            F.col("op") == "u",
            F.when(F.col("before").isNotNull(), F.array(retract, add)).otherwise(F.array(add)),
        )
        .when(F.col("op") == "d", F.array(retract))
        .otherwise(empty)
    )
    return (
        log.select(F.explode(parts).alias("r"), "seq", "ts")
        .select(*[F.col(f"r.{f}").alias(f) for f in row_fields], F.col("r.kind").alias("kind"), "seq", "ts")
    )


def snapshot_envelopes(table: DataFrame, key: str) -> DataFrame:
    """Existing rows as initial ``r`` (read) events: no before image, the row as after image."""
    return table.select(
        F.col(key).alias(key),
        F.lit("r").alias("op"),
        F.lit(None).cast(StructType(table.schema.fields)).alias("before"),
        F.struct(*[F.col(c) for c in table.columns]).alias("after"),
    )


def keyed_records(log: DataFrame, key_field: str, key_name: str = "record_key") -> DataFrame:
    """Keyed records of a log, with a null-valued tombstone after each delete.

    Every change gives ``n = 0`` with the after image (the before image for deletes); each
    delete also gives ``n = 1`` with a null value, so compaction can drop the key.
    """
    keyed = log.select(
        change_key(key_field).alias(key_name),
        F.col("seq"),
        F.col("op"),
        F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("value"),
    ).where(F.col(key_name).isNotNull())
    null_value = F.lit(None).cast(keyed.schema["value"].dataType)
    versions = F.when(
        F.col("op") == "d",
        F.array(
            F.struct(F.lit(0).alias("n"), F.col("value").alias("value")),
            F.struct(F.lit(1).alias("n"), null_value.alias("value")),
        ),
    ).otherwise(F.array(F.struct(F.lit(0).alias("n"), F.col("value").alias("value"))))
    return keyed.select(key_name, "seq", F.inline(versions))


def latest_state(
    snapshot: DataFrame | None,
    changes: DataFrame,
    key_field: str,
    row_fields: Sequence[str],
) -> DataFrame:
    """The current table after applying a change log to a start snapshot.

    Per key the change with the greatest ``seq`` wins; a winning delete, or one without an after image,
    removes the key, any other sets the row to its after image. Snapshot rows rank below every change. Replays of
    old changes, late rows and duplicates cannot change the winner, so file order never matters.
    The aggregate is ``max_by`` on the key: partial per input partition, so hot keys stay cheap.
    """
    events = changes.select(
        change_key(key_field).alias("_key"),
        F.col("seq").alias("_seq"),
        F.col("op").alias("_op"),
        F.col("after").alias("_row"),
    )
    if snapshot is not None:
        snap = snapshot.select(
            F.col(key_field).alias("_key"),
            F.lit(None).cast("bigint").alias("_seq"),
            F.lit("r").alias("_op"),
            F.struct(*[F.col(f) for f in row_fields]).alias("_row"),
        )
        events = snap.unionByName(events)
    # Snapshot rows carry no position; they rank below every logged change.
    rank = F.coalesce(F.col("_seq"), F.lit(-(2**63)))
    winners = (
        events.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max_by(F.struct(F.col("_op").alias("op"), F.col("_row").alias("row")), rank).alias("w"))
    )
    return winners.where((F.col("w.op") != "d") & F.col("w.row").isNotNull()).select(*[F.col(f"w.row.{f}").alias(f) for f in row_fields])


def route_change_log(
    log: DataFrame,
    include: Sequence[str],
    pattern: str,
    replacement: str,
    topic: str = "topic",
) -> DataFrame:
    """Keep the listed topics of a combined log and rename them by an anchored regular expression."""
    return log.where(F.col(topic).isin(list(include))).withColumn(
        topic, F.regexp_replace(F.col(topic), pattern, replacement)
    )


def parse_json_frames(
    raw: DataFrame,
    value_col: str,
    message_schema: StructType,
    valid: Column,
) -> DataFrame:
    """Parse JSON frames with a declared schema and mark which ones are usable.

    Adds ``msg`` (the parsed struct) and ``is_valid``. A frame is valid when it is one whole JSON
    object and ``valid`` holds over ``msg``; a field of another type than declared is null. Null
    frames are neither valid nor dead letters; callers decide what they mean (tombstones on a topic).

    The parser ignores text after what it has read. So the frame is parsed as the first of two elements of
    an array, and must be followed by the second one: a frame with more objects has more elements, and one that closes
    the array early hides the second.
    """
    ending = StructField(_ENDING, BooleanType())
    framed = F.concat(F.lit("["), F.col(value_col), F.lit(f', {{"{_ENDING}": true}}]'))
    elements = F.from_json(framed, ArrayType(StructType([*message_schema.fields, ending])))
    parsed = raw.withColumn("_elements", elements)
    first = F.get("_elements", F.lit(0))
    whole = (F.size("_elements") == 2) & F.get("_elements", F.lit(1))[_ENDING] & first.isNotNull()
    message = F.struct(*[first[name].alias(name) for name in message_schema.fieldNames()])
    parsed = parsed.withColumn("msg", F.when(whole, message)).drop("_elements")
    ok = F.col("msg").isNotNull() & F.coalesce(valid, F.lit(False))
    return parsed.withColumn("is_valid", ok)
