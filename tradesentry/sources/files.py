"""Reading archived log files, and staging a log table for replay as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesentry.session import checkpoint_dir, use_wall_clock

LOG_RECORD_SCHEMA = (
    "record_id bigint, topic string, kafka_partition int, kafka_offset bigint, "
    "record_key string, value string, kafka_ts timestamp"
)

# Files in which each slice of a replay is written and read, if no number is given.
FILES_PER_SLICE = 8

# Blocks of log files (one for each 128 MB, or smaller file) whose line counts are sent to every executor.
BROADCAST_BLOCKS = 500_000


def read_logs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of log files under ``path`` as ``(file_path, line)``.

    With ``streaming`` the folder is watched and new files are read as they
    arrive. Each line is one message, parsed like a message from the topics.
    """
    use_wall_clock(spark)
    reader = (spark.readStream if streaming else spark.read).option("recursiveFileLookup", "true")
    lines = reader.text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the log files under ``path`` as ``(file_path, line_no, line)``, numbered from 1.

    Large files are read by many tasks, a block each. A first pass counts the
    lines of each block; those of the blocks before it in the file, added to a
    line's place in its own, give its number. A line ends in a newline, with
    or without a carriage return before it; what follows the last newline is
    a line unless it is empty.
    """
    use_wall_clock(spark)
    # Tasks read their lines in order, and both passes share one list of blocks and tasks.
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    checkpoint_dir(spark)
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    skipped = F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1
    blocks = blocks.select("file_path", "block", skipped.alias("skipped")).checkpoint()
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    numbered = lines.join(blocks, ["file_path", "block"])
    return numbered.select("file_path", (F.col("place") + F.col("skipped")).alias("line_no"), "line")


def stage_for_replay(
    log_records: DataFrame, folder: str, slices: int = 8, files_per_slice: int = FILES_PER_SLICE
) -> list[str]:
    """Write a log table as ``slices`` folders of consecutive arrival time, oldest first.

    A file stream over ``folder`` reading ``files_per_slice`` files per
    trigger then replays the log in arrival (``kafka_ts``) order, as the
    topics would deliver it. The slice bounds come from an approximate
    quantile summary of ``kafka_ts``. Slices are written one after another,
    since a file stream goes by the age of files; each is read from the table
    by its times, so files that hold none of them are skipped.
    """
    seconds = F.unix_micros("kafka_ts")
    probs = [i / slices for i in range(1, slices)]
    bounds = log_records.agg(F.percentile_approx(seconds, probs, 10_000).alias("b")).first()["b"] or []
    edges = [F.timestamp_micros(F.lit(e)) for e in sorted({int(b) for b in bounds})]
    written = []
    for i, (start, end) in enumerate(zip([None, *edges], [*edges, None], strict=True)):
        target = f"{folder}/part-{i:05d}"
        own = log_records
        if end is not None:
            before = F.col("kafka_ts") < end
            own = own.filter(before if start is not None else before | F.col("kafka_ts").isNull())
        if start is not None:
            own = own.filter(F.col("kafka_ts") >= start)
        # Files of equal size, since a batch takes as long as the largest of them. Rows are dealt in the
        # order in which they are read; repartition without a key would sort their texts first.
        turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(files_per_slice)).cast("int")
        dealt = own.withColumn("turn", turn).repartitionById(files_per_slice, "turn").drop("turn")
        dealt.write.option("compression", "zstd").parquet(target)
        written.append(target)
    return written


def replay_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_SLICE) -> DataFrame:
    """A streaming log table over a staged replay folder, by default one slice per trigger."""
    use_wall_clock(spark)
    return (
        spark.readStream.schema(LOG_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
