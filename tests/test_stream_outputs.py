"""Cumulative windows that close as the watermark passes."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lotstream.plans import alerts
from lotstream.streaming.listings import CumulativeAlertMaintainer, closed_steps
from lotstream.streaming.runner import run_available

REVISION_SCHEMA = "order_id string, seq bigint, ts timestamp, first_price int, last_price int, prev_price int, price_drop_percentage bigint"


def _revision(order, seq, ts, last=90, prev=80):
    return (order, seq, ts, 100, last, prev, 10)


def test_watermark_closes_steps_and_drops_late_rows(spark):
    work = tempfile.mkdtemp(prefix="cumulative-")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    day = dt.datetime(2026, 3, 2)
    windows = CumulativeAlertMaintainer(spark, f"{work}/state", alerts.HOUR, alerts.DAY)
    waves = [
        # Alerts at 01:30 and 04:10 for listing a, 02:15 for b.
        [_revision("a", 1, day + dt.timedelta(hours=1, minutes=30)),
         _revision("a", 2, day + dt.timedelta(hours=4, minutes=10)),
         _revision("b", 3, day + dt.timedelta(hours=2, minutes=15))],
        # Time moves to 09:00; a revision for c stamped 00:20 arrives hours late.
        [_revision("c", 4, day + dt.timedelta(minutes=20)),
         _revision("d", 5, day + dt.timedelta(hours=9))],
        # A final later event moves the watermark past the whole day.
        [_revision("e", 6, day + dt.timedelta(days=1, hours=3))],
    ]
    watermark = None
    for rows in waves:
        spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(REVISION_SCHEMA).parquet(landing)
        query = run_available(closed_steps(stream, "1 hour", alerts.HOUR, alerts.DAY), checkpoint, windows.on_batch)
        watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark", watermark)
    out = windows.windows(F.to_timestamp(F.lit(watermark))).collect()
    ends = {}
    for r in out:
        ends.setdefault(r.order_id, []).append((r.window_end - day).total_seconds() / 3600)
    assert sorted(ends["a"]) == [2, 3, 4]
    assert sorted(ends["b"]) == list(range(3, 25))
    assert "c" not in ends  # later than the watermark delay when it arrived
    assert sorted(ends["d"]) == list(range(10, 25))
    assert max(r.window_end for r in out) <= dt.datetime.fromisoformat(watermark.replace("Z", "")).replace(tzinfo=None)
