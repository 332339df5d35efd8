"""Tables the jobs read, as parquet files named ``<name>.parquet`` in one folder.

``log_records`` holds raw messages of the log topics (``record_id, topic,
kafka_partition, kafka_offset, record_key, value, kafka_ts``);
``archived_lines`` the lines of archived log files; ``store_records`` the
write log of the result store; ``consumer_offsets`` offset commits of
consumer groups; ``detector_settings`` the settings edit history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradesentry.session import use_wall_clock


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir``, with the session on the wall clock."""
    use_wall_clock(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log."""
    return read_table(spark, tables_dir, "log_records")


def archived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived log lines."""
    return read_table(spark, tables_dir, "archived_lines")


def store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result store's write log."""
    return read_table(spark, tables_dir, "store_records")


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset commits of the consumer groups."""
    return read_table(spark, tables_dir, "consumer_offsets")


def detector_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings edit history."""
    return read_table(spark, tables_dir, "detector_settings")
