"""Starting streaming queries and reading back what they wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BOUNDED = {"availableNow": True}


def start(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    output_mode: str = "append",
    sink: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start a named query with a checkpoint; block until done when the trigger is bounded.

    ``batch`` selects a ``foreachBatch`` function; otherwise ``sink`` and ``path`` name a
    file sink. The default trigger processes what is available now, then stops.
    """
    trigger = trigger or BOUNDED
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format(sink or "parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
