"""Session conventions shared by every job.

Log times are wall-clock readings of the exchange; no offset is applied. They
are stored as ``TimestampType`` with the session time zone pinned to UTC, so
``hour()``, day windows and ``date_format`` agree with the text in the log.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WALL_CLOCK_ZONE = "UTC"


def use_wall_clock(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so timestamps read as the logged wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != WALL_CLOCK_ZONE:
        spark.conf.set("spark.sql.session.timeZone", WALL_CLOCK_ZONE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, as named by the cluster's ``spark.checkpoint.dir``.

    A job never invents one: a machine-local folder would not survive the
    loss of an executor. The folder is registered with the context so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        # A single-machine session has no executors to lose; a local folder
        # serves, made fresh for this session.
        folder = os.path.join(tempfile.mkdtemp(prefix="tradesentry-local-"), "checkpoints")
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def build_session(
    master: str = "local[*]",
    partitions: int = 8,
    app: str = "tradesentry",
    checkpoints: str | None = None,
) -> SparkSession:
    """A session for local runs and tests: UTC wall clock, AQE on, no UI.

    ``checkpoints`` names the folder for ``spark.checkpoint.dir`` when the
    session does not have one yet.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", WALL_CLOCK_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("TRADESENTRY_DRIVER_MEMORY", "8g"))
    )
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    spark = builder.getOrCreate()
    if checkpoints and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoints)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
