"""Console preview of raw messages for operators watching the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PREVIEW_ROWS = 10


def start_preview(raw_stream: DataFrame, rows: int = PREVIEW_ROWS, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` raw messages of each micro-batch to the console."""
    writer = (
        raw_stream.select("value")
        .writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .queryName("raw_preview")
    )
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def batch_preview(log_records: DataFrame, every_seconds: int = 30, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` messages of each arrival batch of ``every_seconds``, in arrival order.

    This is what the console preview shows when the log is consumed in
    batches of that length. The row limit is the feature itself. Catalyst
    applies it per map task before the shuffle (a window group limit), so a
    busy batch does not reach one task whole.
    """
    epoch = F.unix_seconds("kafka_ts")
    batched = log_records.withColumn("batch_start", F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(every_seconds))))
    order = Window.partitionBy("batch_start").orderBy("kafka_ts", "topic", "kafka_partition", "kafka_offset", "record_id")
    ranked = batched.withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= rows).select(
        "batch_start", "position", "record_id", "topic", "kafka_partition", "kafka_offset", "value"
    )
