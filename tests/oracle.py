"""DuckDB over the same Parquet files, and exact comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


class DuckOracle:
    """A DuckDB connection with one view per Parquet table of a folder."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()


def normalize(value):
    """A hashable, engine-neutral form of one cell value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, bool):
        return value
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same_rows(df, oracle: DuckOracle, sql: str, columns: list[str] | None = None):
    """Spark's rows equal DuckDB's as multisets, column by column in Spark's order."""
    s_cols, s_rows = spark_rows(df if columns is None else df.select(*columns))
    d_cols, d_rows = oracle.rows(sql)
    index = {c: i for i, c in enumerate(d_cols)}
    missing = [c for c in s_cols if c not in index]
    assert not missing, f"oracle lacks columns {missing}"
    d_rows = [tuple(normalize(r[index[c]]) for c in s_cols) for r in d_rows]
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_s = list((s_count - d_count).elements())[:5]
    only_d = list((d_count - s_count).elements())[:5]
    assert not only_s and not only_d, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} oracle rows; "
        f"only in spark: {only_s}; only in oracle: {only_d}"
    )
    return len(s_rows)
