"""Cumulative event-time windows: windows that share a start and grow by a fixed step.

For a window size ``size`` and step ``step``, the windows of a period starting at ``d`` (aligned
to ``size`` from the epoch, in UTC) are ``[d, d + k * step)`` for ``k = 1 .. size / step``.

Rows are never expanded before aggregating. They are first summed per (key, period, step): a
partial aggregate, so a hot key collapses map-side. Running sums then go over at most
``size / step`` rows per (key, period), and each stretch of steps without new data becomes one
*run* that stands for all windows in it. Runs are expanded to windows only at the end, and only
the runs a caller keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def cumulative_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    measures: Sequence[str],
    step_seconds: int,
    size_seconds: int,
) -> DataFrame:
    """One row per key, period and stretch of windows with the same contents.

    Columns: the keys, ``_period_us`` (period start, epoch micros), ``_k_from`` and ``_k_to``
    (the window numbers the run covers, inclusive), ``<m>`` the 64-bit sum of each measure
    (null when all are null), ``n_<m>`` the count of non-null values of each measure and
    ``n_rows``, all over the rows in the windows of the run.
    """
    if size_seconds % step_seconds:
        raise ValueError("the window size must be a whole number of steps")
    steps = size_seconds // step_seconds
    size_us, step_us = size_seconds * MICROS, step_seconds * MICROS
    us = F.unix_micros(F.col(ts))
    period = F.floor(us / F.lit(size_us)).cast("bigint") * F.lit(size_us)
    per_step = (
        df.where(F.col(ts).isNotNull())
        .select(
            *keys,
            period.alias("_period_us"),
            ((us - period) / F.lit(step_us)).cast("bigint").cast("int").alias("_step"),
            *[F.col(m).cast("bigint").alias(m) for m in measures],
        )
        .groupBy(*keys, "_period_us", "_step")
        .agg(
            *[F.sum(m).alias(m) for m in measures],
            *[F.count(m).alias(f"n_{m}") for m in measures],
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return runs_from_steps(per_step, keys, measures, steps)


def runs_from_steps(per_step: DataFrame, keys: Sequence[str], measures: Sequence[str], steps: int) -> DataFrame:
    """Runs from per-step rows (keys, ``_period_us``, ``_step``, sums and counts per step).

    The running sums go over at most ``steps`` rows per (key, period), however hot the key.
    """
    growing = Window.partitionBy(*keys, "_period_us").orderBy("_step")
    upto = growing.rowsBetween(Window.unboundedPreceding, 0)
    totals = [*measures, *[f"n_{m}" for m in measures], "n_rows"]
    return per_step.select(
        *keys,
        "_period_us",
        (F.col("_step") + 1).alias("_k_from"),
        F.coalesce(F.lead("_step").over(growing), F.lit(steps)).alias("_k_to"),
        *[F.sum(c).over(upto).alias(c) for c in totals],
    )


def expand_runs(
    runs: DataFrame, keys: Sequence[str], measures: Sequence[str], step_seconds: int
) -> DataFrame:
    """One row per window of each run, with ``window_start`` and ``window_end``."""
    step_us = step_seconds * MICROS
    k = F.explode(F.sequence(F.col("_k_from"), F.col("_k_to"))).alias("_k")
    return runs.select(*keys, *measures, "_period_us", k).select(
        *keys,
        *measures,
        F.timestamp_micros(F.col("_period_us")).alias("window_start"),
        F.timestamp_micros(F.col("_period_us") + F.col("_k").cast("bigint") * F.lit(step_us)).alias("window_end"),
    )


def cumulative_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    measures: Sequence[str],
    step_seconds: int,
    size_seconds: int,
    keep: Column | None = None,
) -> DataFrame:
    """Sums of measures per key over cumulative windows holding at least one row.

    ``keep`` filters runs before expansion and may refer to the sums, ``n_<m>`` and ``n_rows``.
    """
    runs = cumulative_runs(df, keys, ts, measures, step_seconds, size_seconds)
    if keep is not None:
        runs = runs.where(keep)
    return expand_runs(runs, keys, measures, step_seconds)
