"""Running a streaming query as a sequence of stop-and-resume sessions.

Each session is a query with ``trigger(availableNow=True)``: it processes everything that has
landed since the last committed offset, in micro-batches, then stops. The next session started
with the same checkpoint location resumes from the saved offsets and state, exactly as a
restarted production job would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
    sink_format: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Process what is available now, then stop; resumes from ``checkpoint`` if it exists."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
