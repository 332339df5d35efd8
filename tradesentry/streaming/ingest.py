"""The ingest stream: raw log messages in, a partitioned requests table and a quarantine out.

Each micro-batch is parsed once and split into usable requests and rejected
messages. Both outputs are written per batch into partitions that include the
batch id, with dynamic partition overwrite: a batch that is replayed after a
failure rewrites exactly its own partitions, so a restart neither loses nor
repeats a record. No message is too late: a partition that lags hours behind
the others is written like any other. Redelivered copies are identical rows;
those within a batch are dropped when it is written, those in different
batches when the table is read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesentry.operators import envelopes

REQUESTS_SCHEMA = (
    "record_id bigint, cust_id string, event_time timestamp, func_id string, client_ip string, server string, "
    "kafka_ts timestamp, system string, log_date date, batch_id bigint"
)
QUARANTINE_SCHEMA = (
    "record_id bigint, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, reason string, "
    "value string, batch_id bigint"
)
REPAIRS_SCHEMA = (
    "record_id bigint, reason string, system string, cust_id string, event_time timestamp, log_date date, func_id string, "
    "client_ip string, server string, kafka_ts timestamp"
)


def _classified(batch: DataFrame) -> DataFrame:
    """The messages of a batch with their request fields; only rejected ones keep their text."""
    classified = envelopes.classify(batch).select(
        *envelopes.REQUEST_COLUMNS, "topic", "kafka_partition", "kafka_offset", "value", "reject_code"
    )
    return classified.withColumn("value", F.when(F.col("reject_code") > 0, F.col("value")))


def _write_batch(requests_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Cached once, so both outputs share one parse of the batch.
        classified = _classified(batch).persist()
        try:
            usable = classified.filter(F.col("reject_code") == 0).select(*envelopes.REQUEST_COLUMNS).distinct()
            (
                usable.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("system", "log_date", "batch_id")
                .parquet(requests_path)
            )
            rejected = classified.filter(F.col("reject_code") > 0).select(
                "record_id",
                "topic",
                "kafka_partition",
                "kafka_offset",
                "kafka_ts",
                envelopes.reason_of(F.col("reject_code")).alias("reason"),
                "value",
            ).distinct()
            (
                rejected.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
        finally:
            classified.unpersist()

    return write


def start_ingest(
    raw_stream: DataFrame,
    requests_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest stream over a streaming raw log table.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "30 seconds"}``, or ``{"availableNow": True}`` for a
    replay).
    """
    writer = (
        raw_stream.writeStream.foreachBatch(_write_batch(requests_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
        .queryName("ingest_requests")
    )
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def write_log(log_records: DataFrame, requests_path: str, quarantine_path: str) -> None:
    """Ingest a whole log table at once, into the tables that the stream would write."""
    _write_batch(requests_path, quarantine_path)(log_records, 0)


def read_repairs(spark: SparkSession, repairs_path: str) -> DataFrame:
    """The requests that :func:`repair_quarantine` found, each once, with the reason for which they had been rejected."""
    return spark.read.schema(REPAIRS_SCHEMA).parquet(repairs_path).distinct()


def read_requests(spark: SparkSession, requests_path: str, repairs_path: str | None = None) -> DataFrame:
    """The requests table written by the ingest stream, each message once (pruned by system and log_date).

    ``repairs_path`` adds the requests repaired from quarantine.
    """
    held = spark.read.schema(REQUESTS_SCHEMA).parquet(requests_path).select(*envelopes.REQUEST_COLUMNS)
    if repairs_path:
        held = held.unionByName(read_repairs(spark, repairs_path).drop("reason"))
    return held.distinct()


def read_quarantine(spark: SparkSession, quarantine_path: str, repairs_path: str | None = None) -> DataFrame:
    """The rejected messages written by the ingest stream, each once, without those repaired if ``repairs_path`` is given."""
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop("batch_id", "kafka_ts").distinct()
    if repairs_path:
        held = held.join(read_repairs(spark, repairs_path).select("record_id"), "record_id", "left_anti")
    return held


def repair_quarantine(spark: SparkSession, quarantine_path: str, repairs_path: str) -> None:
    """Move messages whose only fault is the letter case of names from the quarantine to the requests.

    The move is one write: a message leaves the quarantine and joins the
    requests by being in the repairs, which both readers look at. So it is in
    exactly one of the two at any time, also if a run stops halfway; the next
    one moves what is left. Messages quarantined later are moved by later runs.
    """
    spark.createDataFrame([], REPAIRS_SCHEMA).write.mode("append").parquet(repairs_path)
    done = spark.read.schema(REPAIRS_SCHEMA).parquet(repairs_path).select("record_id").distinct()
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop("batch_id").distinct()
    held = held.join(done, "record_id", "left_anti")
    envelopes.repaired(held).write.mode("append").parquet(repairs_path)


def compact_requests(spark: SparkSession, requests_path: str, compacted_path: str) -> None:
    """Write the requests table anew with one folder per system and day instead of one per batch.

    The copy is laid out like the stream's output, as batch -1, so it can take
    the place of the batches it was made from and be added to.
    """
    rows = read_requests(spark, requests_path).withColumn("batch_id", F.lit(-1))
    (
        rows.hint("rebalance", "system", "log_date")
        .write.partitionBy("system", "log_date", "batch_id")
        .parquet(compacted_path)
    )
