"""Running any streaming result continuously into a batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = "30 seconds",
    mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``sink(batch, batch_id)`` at a fixed cadence.

    ``every=None`` processes what is available and stops (a replay). The
    checkpoint keeps offsets and state, so a restarted query resumes where it
    stopped; ``sink`` should be idempotent per ``batch_id``, since the last
    batch may be handed over again after a failure.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()
