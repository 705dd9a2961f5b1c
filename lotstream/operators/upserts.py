"""Keyed upserts: what a downstream keyed store must apply to go from one table version to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows whose value changed between two versions of a keyed table, plus tombstones.

    One row per key present on either side whose values differ (nulls compare equal) or that
    exists on one side only. ``is_delete`` marks keys that left the table; their values are null.
    This is a full outer join on the key: both sides shuffle once on the key and nothing is
    collected per key, so it scales with the table and not with its hottest key.
    """
    o = old.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"_o_{v}") for v in values],
        F.lit(True).alias("_in_old"),
    )
    n = new.select(
        *[F.col(k).alias(f"_n{i}") for i, k in enumerate(keys)],
        *[F.col(v) for v in values],
        F.lit(True).alias("_in_new"),
    )
    cond = None
    for i in range(len(keys)):
        c = o[f"_k{i}"] == n[f"_n{i}"]
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    unchanged = F.lit(True)
    for v in values:
        unchanged = unchanged & F.col(f"_o_{v}").eqNullSafe(F.col(v))
    changed = F.col("_in_old").isNull() | F.col("_in_new").isNull() | ~unchanged
    is_delete = F.col("_in_new").isNull()
    return joined.where(changed).select(
        *[F.coalesce(F.col(f"_n{i}"), F.col(f"_k{i}")).alias(k) for i, k in enumerate(keys)],
        *[F.when(~is_delete, F.col(v)).alias(v) for v in values],
        is_delete.alias("is_delete"),
    )
