"""Operational jobs: archive replay and backfill, settings, offsets, the result store,
data-quality views and exports. Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.defaults import CLIENT_DBS, RATE_DBS, SERVER_DBS, STORE_DB
from tradesentry.functions.text import sent_as_text
from tradesentry.operators import envelopes, export, offsets, quality, records, settings, store
from tradesentry.plans import jobs
from tradesentry.session import checkpoint_dir
from tradesentry.sources import tables
from tradesentry.streaming import ingest

#: Session setting with the secret key of pseudonyms.
MASKING_KEY_SETTING = "tradesentry.masking.key"

# --- archive replay and backfill -------------------------------------------


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests rebuilt from archived log lines with the live parsing rules."""
    return envelopes.replay_requests(tables.archived_lines(spark, tables_dir))


def backfill_rows(live: DataFrame, archive: DataFrame, fields: tuple[str, ...] = envelopes.REQUEST_FIELDS) -> DataFrame:
    """Live and archived requests in one table keyed by ``(source, source_ref)``."""
    live_rows = live.select(
        F.lit("live").alias("source"), F.col("record_id").cast("string").alias("source_ref"), *fields
    )
    archive_rows = archive.select(
        F.lit("archive").alias("source"),
        F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")).alias("source_ref"),
        *fields,
    )
    return live_rows.unionByName(archive_rows)


def backfill(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = envelopes.REQUEST_FIELDS) -> DataFrame:
    """Live and archived requests; ``fields`` narrows the request columns kept."""
    live = envelopes.requests(tables.log_records(spark, tables_dir), columns=fields)
    archive = envelopes.replay_requests(tables.archived_lines(spark, tables_dir))
    return backfill_rows(live, archive, fields)


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed archive requests and live requests as one requests table."""
    return backfill(spark, tables_dir)


def write_backfill(rows: DataFrame, path: str) -> None:
    """Write a backfill, replacing only the ``(system, log_date)`` partitions it produces.

    Rerunning the same backfill rewrites the same partitions with the same
    rows, so the table does not grow with reruns. Rows are rebalanced by system
    and day first: small days make one file each, and a very busy one is
    split over several writers.
    """
    (
        rows.hint("rebalance", "system", "log_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("system", "log_date")
        .parquet(path)
    )


def written_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history (archive and live), parsed once for jobs that aggregate it several times.

    It is written as a requests table partitioned by system and day in a
    fresh folder under the session's checkpoint folder, so each aggregate
    reads short typed columns of the systems it needs.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/history/{uuid.uuid4().hex}"
    write_backfill(backfill(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def rebuild_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven store databases recomputed from the full history (archive and live)."""
    return jobs.store_entries(written_history(spark, tables_dir))


# --- settings and offsets --------------------------------------------------


def effective_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value each system runs each detector setting with, and where it comes from."""
    return settings.effective_settings(tables.detector_settings(spark, tables_dir))


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and topic partition: resume offset, pending messages, last offset."""
    return offsets.resume_points(
        tables.consumer_offsets(spark, tables_dir), tables.read_table(spark, tables_dir, "log_records")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group was behind the log at each of its offset commits."""
    checkpoint_dir(spark)
    return offsets.commit_lag(tables.consumer_offsets(spark, tables_dir), _raw(spark, tables_dir))


def offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken offset ranges that the log holds per topic partition, and the gaps between them."""
    return offsets.unbroken_ranges(_raw(spark, tables_dir))


# --- the result store -------------------------------------------------------


def store_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store as a reader sees it: the last write per database and key."""
    return store.store_view(tables.store_records(spark, tables_dir))


def store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the result store that are missing, extra or different from a rebuild out of the full history."""
    return store.drift(store_view(spark, tables_dir), rebuild_store(spark, tables_dir))


def _stored(spark: SparkSession, tables_dir: str, dbs: tuple[int, ...]) -> DataFrame:
    return store.store_view(tables.store_records(spark, tables_dir).filter(F.col("store_db").isin(*dbs)))


def store_upsert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's rate alerts upserted into the stored rate databases."""
    new = jobs.rate_entries(jobs._requests(spark, tables_dir, jobs.PER_WINDOW))
    return store.upsert(_stored(spark, tables_dir, RATE_DBS), new)


def store_upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest kcbp per-second counts upserted so that an older second never replaces a newer one."""
    requests = envelopes.requests(tables.log_records(spark, tables_dir))
    db = STORE_DB["kcbp_latest_count"]
    new = records.as_store(jobs.kcbp_latest_count_rows(requests), db, F.col("cust_id"), records.latest_count_fields())
    return store.upsert_if_later(_stored(spark, tables_dir, (db,)), new).select("store_key", "fields", "origin")


def store_merge_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's daily address and server sets merged into the stored sets."""
    requests = jobs._requests(spark, tables_dir, ("system", "cust_id", "log_date", "client_ip", "server"), shared=True)
    return store.merge_sets(_stored(spark, tables_dir, CLIENT_DBS + SERVER_DBS), jobs.set_entries(requests))


def store_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store entries whose key breaks the layout, or whose set fields are inconsistent."""
    return store.key_audit(store.store_view(tables.store_records(spark, tables_dir)))


# --- data quality -----------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "log_records")


def log_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, log type and arrival hour, with whether the type routes to a dialect."""
    return quality.log_type_mix(_raw(spark, tables_dir))


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and keyless messages per topic partition and arrival minute."""
    return quality.partition_throughput(_raw(spark, tables_dir))


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id with the number of delivered copies."""
    return quality.dedupe_redeliveries(_raw(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct messages with byte-identical payloads (producer retries)."""
    return quality.duplicate_payloads(_raw(spark, tables_dir))


def _with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.requests(
        tables.log_records(spark, tables_dir),
        extra={"topic": F.col("topic"), "kafka_partition": F.col("kafka_partition")},
        columns=("event_time", "kafka_ts"),
    )


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived over 5 minutes after their logged time, or claim a time over a minute ahead."""
    return quality.late_records(jobs._requests(spark, tables_dir, ("system", "cust_id", "event_time", "kafka_ts")))


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag per topic partition and arrival minute."""
    return quality.ingest_lag(_with_position(spark, tables_dir))


def _parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.log_records(spark, tables_dir).select("record_id", "value", F.to_date("kafka_ts").alias("arrival_day"))
    parsed = envelopes.parse_sections(raw)
    return parsed.withColumn("log_type", sent_as_text(F.col("value"), "logTypeName", F.col("env.logTypeName")))


def flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every parsable message as ``(record_id, section, field, value)``.

    A message that was stored repeatedly counts once. Repeats are dropped
    before parsing, so each message is shuffled whole, not field by field.
    """
    once = tables.log_records(spark, tables_dir).select("record_id", "value").dropDuplicates(["record_id"])
    return quality.flatten_fields(envelopes.parse_sections(once)).select("record_id", "section", "field", "value")


def field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field occurs per log type and arrival day."""
    return quality.field_presence(_parsed_messages(spark, tables_dir))


def day_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose logged day differs from the date of their time, per system and day pair."""
    return quality.day_label_mismatch(jobs._requests(spark, tables_dir, ("system", "cust_id", "event_time", "log_date")))


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests moved out of quarantine because their messages' only fault was the letter case of names.

    The log is ingested into a requests table and a quarantine first; these
    are the requests that the one gains and the other loses.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/quarantine/{uuid.uuid4().hex}"
    ingest.write_log(_raw(spark, tables_dir), f"{folder}/requests", f"{folder}/quarantine")
    ingest.repair_quarantine(spark, f"{folder}/quarantine", f"{folder}/repairs")
    return ingest.read_repairs(spark, f"{folder}/repairs")


# --- export -----------------------------------------------------------------


def export_envelopes(spark: SparkSession, tables_dir: str, system: str = "fuyi") -> DataFrame:
    """Requests with a time, republished as JSON messages of one dialect (fuyi by default)."""
    requests = jobs._requests(spark, tables_dir, envelopes.REQUEST_FIELDS).filter(F.col("event_time").isNotNull())
    return export.to_envelopes(requests, system)


def masked_log(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """A copy of the log without personal data, on which every detector counts the same.

    Customers, client addresses and devices have pseudonyms made with a secret
    ``key``, by default the session setting ``tradesentry.masking.key``. The
    same key gives the same pseudonyms in every run; without any, this run
    gets a random one that is kept nowhere.
    """
    if key is None:
        key = (spark.conf.get(MASKING_KEY_SETTING, None) or secrets.token_hex(32)).encode()
    extra = {name: F.col(name) for name in export.PLACE if name not in envelopes.REQUEST_COLUMNS}
    extra |= {"mac": mac_address(), "latence": latency()}
    return export.masked(envelopes.requests(tables.log_records(spark, tables_dir), extra), key)


def latency() -> Column:
    """The logged latency of a parsed message, or null if it is no integer."""
    logged = envelopes.section_field("measures", "latence")
    return F.when(logged.rlike(r"^-?[0-9]+$"), logged.try_cast("bigint"))


def mac_address() -> Column:
    """The device MAC of a parsed message, upper case, or null.

    fuyi sends ``normalFields.macAddr``, jh ``normalFields.macaddr`` and ruizhi
    the part of ``dimensions.IPMac`` after its first ``//``.
    """
    ipmac = envelopes.section_field("dimensions", "IPMac")
    after = F.when(F.instr(ipmac, "//") > 0, F.substr(ipmac, F.instr(ipmac, "//") + F.lit(2)))
    raw = (
        F.when(F.col("system") == "fuyi", envelopes.section_field("normalFields", "macAddr"))
        .when(F.col("system") == "jh", envelopes.section_field("normalFields", "macaddr"))
        .when(F.col("system") == "ruizhi", after)
    )
    return F.upper(F.nullif(raw, F.lit("")))
