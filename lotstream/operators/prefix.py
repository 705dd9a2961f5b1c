"""Running values per key that stay balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(position)`` sends every row of a key to one task. When one listing holds a third
of a multi-terabyte change log, that task never finishes. Keys are therefore counted first, in groups. If no group is
large, no key is, and each row is shuffled once. A key with more than ``SEGMENT_ROWS`` rows is cut at quantiles of its positions into ``SEGMENTS`` segments of about the same number of rows,
whatever the session's shuffle settings. Values are computed inside each segment, and what earlier segments carry
over comes from one summary row per segment. The cuts are checkpointed, so a retried task sees the same segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotstream.session import shared_folder

#: Most rows of one key that are handled together; a key of more than ``SEGMENTS`` times as many has larger segments.
SEGMENT_ROWS = 5_000_000

#: Segments of a larger key.
SEGMENTS = 200

#: Groups in which keys are counted before any key is counted by itself.
KEY_GROUPS = 1 << 16

SEGMENT = "_segment"


def may_have_large_keys(df: DataFrame, key: str, rows: int = SEGMENT_ROWS) -> bool:
    """Whether some group of keys has more than ``rows`` rows. If not, no key has; the counts shuffled stay few."""
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    return not df.groupBy(group.alias("_group")).count().where(F.col("count") > rows).isEmpty()


def segment_rows(df: DataFrame, key: str, order: str, rows: int = SEGMENT_ROWS) -> DataFrame:
    """``df`` with a ``_segment`` number, ascending with ``order``, for keys of more than ``rows`` rows; null for all others."""
    shared_folder(df.sparkSession)  # registers the checkpoint folder when the session has none
    large = df.groupBy(F.col(key).alias("_large")).count().where(F.col("count") > rows).select("_large")
    quantiles = F.percentile_approx(order, [i / SEGMENTS for i in range(1, SEGMENTS)])
    cuts = df.join(large, df[key] == large["_large"]).groupBy("_large").agg(quantiles.alias("_cuts")).checkpoint()
    segment = F.size(F.filter("_cuts", lambda cut: cut < F.col(order)))
    placed = df.join(F.broadcast(cuts), df[key] == cuts["_large"], "left")
    return placed.withColumn(SEGMENT, F.when(F.col("_large").isNotNull(), segment)).drop("_large", "_cuts")


def running_non_null(
    df: DataFrame,
    key: str,
    order: str,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: str | None = None,
    number: str | None = None,
    rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add running first and last non-null values per key, ordered by ``order``.

    For each row and each column ``c`` in ``first``, ``first_c`` is the value of ``c`` on the
    row with the smallest ``order`` among the rows of the same key with ``order`` at most this
    row's and a non-null ``c``; ``last_c`` likewise with the largest ``order``. ``previous_c`` is the value, null or not, on
    the key's row before this one, for each ``c`` in ``previous``. ``following`` names a column for the
    next ``order`` of the key, ``number`` one for the row's number within the key, from 1. ``order`` holds whole numbers,
    each once within a key; of rows that share one, in any order, the last has the values of all, and only its ``following``
    differs from ``order``. ``df`` is read several times, so store it first if it is costly.
    """
    if not may_have_large_keys(df, key, rows):
        by_key = Window.partitionBy(key).orderBy(order)
        until_here = by_key.rowsBetween(Window.unboundedPreceding, 0)
        return df.select(
            "*",
            *[F.first(c, ignorenulls=True).over(until_here).alias(f"first_{c}") for c in first],
            *[F.last(c, ignorenulls=True).over(until_here).alias(f"last_{c}") for c in last],
            *[F.lag(c).over(by_key).alias(f"previous_{c}") for c in previous],
            *([F.lead(order).over(by_key).alias(following)] if following else []),
            *([F.row_number().over(by_key).cast("bigint").alias(number)] if number else []),
        )

    staged = segment_rows(df, key, order, rows)
    inside = Window.partitionBy(key, SEGMENT).orderBy(order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*",
        *[F.first(c, ignorenulls=True).over(so_far).alias(f"_lf_{c}") for c in first],
        *[F.last(c, ignorenulls=True).over(so_far).alias(f"_ll_{c}") for c in last],
        *[F.lag(c).over(inside).alias(f"_lp_{c}") for c in previous],
        *([F.lead(order).over(inside).alias("_next")] if following else []),
        *([F.row_number().over(inside).alias("_number")] if number or previous else []),
    )

    summary = staged.where(F.col(SEGMENT).isNotNull()).groupBy(key, SEGMENT).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(order).alias("_least"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_sf_{c}") for c in first],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_sl_{c}") for c in last],
        *[F.max_by(c, order).alias(f"_sp_{c}") for c in previous],
    )
    across = Window.partitionBy(key).orderBy(SEGMENT)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        F.col(key).alias("_key"),
        F.col(SEGMENT).alias("_of"),
        F.sum("_rows").over(before).alias("_before"),
        F.lead("_least").over(across).alias("_after"),
        *[F.first(f"_sf_{c}", ignorenulls=True).over(before).alias(f"_cf_{c}") for c in first],
        *[F.last(f"_sl_{c}", ignorenulls=True).over(before).alias(f"_cl_{c}") for c in last],
        *[F.lag(f"_sp_{c}").over(across).alias(f"_cp_{c}") for c in previous],
    )

    joined = local.join(F.broadcast(carried), (F.col(key) == F.col("_key")) & (F.col(SEGMENT) == F.col("_of")), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"_cf_{c}"), F.col(f"_lf_{c}")).alias(f"first_{c}") for c in first],
        *[F.coalesce(F.col(f"_ll_{c}"), F.col(f"_cl_{c}")).alias(f"last_{c}") for c in last],
        *[F.when(F.col("_number") == 1, F.col(f"_cp_{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"previous_{c}") for c in previous],
        *([F.coalesce("_next", "_after").alias(following)] if following else []),
        *([(F.col("_number") + F.coalesce("_before", F.lit(0))).alias(number)] if number else []),
    )
