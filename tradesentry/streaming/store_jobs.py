"""The eleven result-store databases kept up to date by one stream.

After every micro-batch the store holds what the batch jobs would give for all
requests so far, however late or far ahead their times are: the entries of the
customers and days in the batch are computed again from the requests seen so
far. A rate entry is named after its window's earliest request; if an earlier
one arrives late, the entry under the old name is removed.

What changes is logged, and can be sent to a live key-value store through an
injected client. A repeated batch writes the same again. The log can also keep
the store of every day: changes then hold from the day on which their requests
arrived, and a request that comes through after those of later days changes
the stores of all days since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesentry.defaults import BATCH_SECONDS, LC_FUNC, QC_FUNC, RATE_LIMIT, STORE_DB
from tradesentry.functions.times import dash_second_label, day_label, second_label
from tradesentry.operators import records
from tradesentry.operators.detectors import window_start
from tradesentry.plans import jobs
from tradesentry.sinks import store as store_sink
from tradesentry.streaming import history
from tradesentry.streaming.runner import run
from tradesentry.streaming.versions import Batch, Table, Versions

#: Databases in which a later second replaces an earlier one.
LATEST = (STORE_DB["kcbp_latest_count"], STORE_DB["kcbp_daily_latest"])
#: The day from which changes hold where no store of each day is kept.
ALWAYS = dt.date(1970, 1, 1)


def _order() -> Column:
    """What decides which of a key's entries counts.

    A customer's latest second may have been logged before the last change,
    so there the later second counts, and elsewhere the later change.
    """
    return F.struct(F.when(F.col("store_db").isin(*LATEST), F.col("fields")["time"]), "since", "batch_id")


def _last(log: DataFrame, *keys: str) -> DataFrame:
    """The entry that counts for each key: ``keys`` with ``entry``, a struct of the other columns."""
    return log.groupBy(*keys).agg(F.max_by(F.struct("fields", "batch_id"), _order()).alias("entry"))


def _merged(log: DataFrame) -> DataFrame:
    return _last(log, "store_key", "store_db", "since").select("store_key", "entry.*", "store_db", "since")


def _view(log: DataFrame) -> DataFrame:
    return _view_of_changes(log).filter(F.size("fields") > 0)


TABLES = {
    "requests": history.REQUESTS,
    "days": Table("day date"),
    "store": Table(
        "store_key string, fields map<string,string>, batch_id bigint, since date, store_db int", ("store_db",), _merged
    ),
}


def current_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store as a reader sees it: ``(store_db, store_key, fields)``; removals are logged without fields."""
    return _view(Versions(spark, folder, TABLES).read("store"))


def daily_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store of each day on which requests arrived: ``(snapshot_date, store_db, store_key, fields)``.

    All days are read as of the same batch. An entry appears under every day
    from its own on.
    """
    versions = Versions(spark, folder, TABLES)
    parts = versions.parts()
    days = F.array(*map(F.lit, _days(versions.read("days", parts)))).cast("array<date>")
    # An entry holds from its day until the next change of its key. Only then is it given once for each day,
    # of which there are as many as the stream has run.
    changes = Window.partitionBy("store_db", "store_key").orderBy("since", "batch_id")
    log = versions.read("store", parts).withColumns(
        {"fields": F.max_by("fields", _order()).over(changes), "until": F.lead("since").over(changes)}
    )
    holds = F.filter(days, lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    log = log.filter(F.size("fields") > 0)
    return log.select(F.explode(holds).alias("snapshot_date"), "store_db", "store_key", "fields")


def _days(table: DataFrame) -> list[dt.date]:
    return sorted(r["day"] for r in table.select("day").distinct().collect())


def _changes(held: DataFrame, batch: Batch, daily: bool) -> DataFrame:
    """Entries that a batch changed, and those that are no longer there.

    With ``daily`` they hold from the day on which requests arrived. A request
    also changes what was stored for its customer on later days, so those
    entries are given again. All days come from one pass over the requests.
    """
    new = batch.new(held)
    since = F.to_date("kafka_ts") if daily else F.lit(ALWAYS)
    held = held.withColumns({"since": since, "fresh": F.col("part") == batch.name})
    by_time = history.touched(held, new.select("system", "cust_id", "event_day"))
    by_day = history.touched(held, new.select("system", "cust_id", "log_day"))
    found = _timed_changes(by_time).unionByName(_set_changes(by_day))
    return found.withColumn("batch_id", F.lit(batch.number).cast("bigint"))


# The groups below all hold the customer and day by which ``touched`` brought
# requests together, so that none of them is shuffled again.


def _timed_changes(requests: DataFrame) -> DataFrame:
    """Changed entries of the kcbp and rate databases, as of the end of each day in ``since``."""
    timed = requests.filter(F.col("event_time").isNotNull())
    once = timed.groupBy(*history.TIMED, "event_day", "since").agg(F.min("fresh").alias("fresh"))
    kcbp = F.col("system") == "kcbp"
    start = F.when(kcbp, F.col("event_time")).otherwise(window_start(F.col("event_time"), BATCH_SECONDS))
    counted = {"pv": F.lit(True), "lc": F.col("func_id") == LC_FUNC, "qc": F.col("func_id") == QC_FUNC}
    found, totals = [], {}
    customer_day = ["system", "cust_id", "event_day"]
    so_far = Window.partitionBy(*customer_day, "start").orderBy("since")
    # All requests, and those from before the batch, whose entries may have to go.
    for name, own in (("", F.lit(True)), ("old_", ~F.col("fresh"))):
        found.append(F.min(F.when(own, F.col("event_time"))).alias(f"{name}first"))
        found += [F.count_if(own & which).alias(f"{name}{count}") for count, which in counted.items()]
        totals[f"{name}first"] = F.min(f"{name}first").over(so_far)
        totals |= {f"{name}{count}": F.sum(f"{name}{count}").over(so_far) for count in counted}
    groups = once.groupBy(*customer_day, start.alias("start"), "since").agg(*found, F.max("fresh").alias("fresh"))
    latest = F.max("start").over(Window.partitionBy(*customer_day).orderBy("since"))
    groups = groups.withColumns(totals | {"fresh": F.max("fresh").over(so_far), "latest": latest})

    def named(prefix: str) -> Column:
        over = F.greatest(*[F.col(f"{prefix}{count}") for count in counted]) > RATE_LIMIT
        return F.when(over & ~kcbp, F.col(f"{prefix}first"))

    groups = groups.withColumns({"named": named(""), "old_named": named("old_")})
    groups = groups.withColumn("last_named", F.lag("named").over(so_far))
    groups = groups.filter(F.col("fresh") & (F.col("named").isNotNull() | (kcbp & (F.col("start") == F.col("latest")))))
    label = F.when(kcbp, dash_second_label(F.col("first"))).otherwise(second_label(F.col("first")))
    groups = groups.withColumns({"event_time": F.col("first"), "count": F.col("pv"), "time": label})

    def entry(db: Column, key: Column, fields: Column) -> Column:
        return F.struct(db.cast("int").alias("store_db"), key.alias("store_key"), fields.alias("fields"))

    cust, none = F.col("cust_id"), F.create_map().cast("map<string,string>")
    rate_db = records.db_by_system({s: STORE_DB[f"{s}_rate"] for s in jobs.COUNTED})
    day_key = records.keyed(day_label(F.col("first")), cust)
    latest_entries = F.array(
        entry(F.lit(STORE_DB["kcbp_latest_count"]), cust, records.latest_count_fields()),
        entry(F.lit(STORE_DB["kcbp_daily_latest"]), day_key, records.daily_latest_fields()),
    )
    moved = F.filter(F.array_distinct(F.array("old_named", "last_named")), lambda name: name != F.col("named"))
    rate_entries = F.concat(
        F.array(entry(rate_db, records.keyed(F.col("time"), cust), records.rate_fields())),
        F.transform(moved, lambda name: entry(rate_db, records.keyed(second_label(name), cust), none)),
    )
    return groups.select("since", F.inline(F.when(kcbp, latest_entries).otherwise(rate_entries)))


def _set_changes(requests: DataFrame) -> DataFrame:
    """Changed entries of the databases of daily sets, as of the end of each day in ``since``."""
    customer_day = ["system", "cust_id", "log_day", "log_date"]
    counted = requests.filter(F.col("system").isin(*jobs.COUNTED) & F.col("log_date").isNotNull())
    kinds = {"clients": "client_ip", "servers": "server"}
    found = [F.collect_set(column).alias(kind) for kind, column in kinds.items()]
    groups = counted.groupBy(*customer_day, "since").agg(*found, F.max("fresh").alias("fresh"))
    so_far = Window.partitionBy(*customer_day).orderBy("since")
    sets = {kind: F.array_sort(F.array_distinct(F.flatten(F.collect_list(kind).over(so_far)))) for kind in kinds}
    groups = groups.withColumns(sets | {"fresh": F.max("fresh").over(so_far)}).filter("fresh")
    dbs = {kind: records.db_by_system({s: STORE_DB[f"{s}_{kind}"] for s in jobs.COUNTED}) for kind in kinds}
    each = [F.struct(dbs[kind].alias("store_db"), F.col(kind).alias("values")) for kind in kinds]
    spread = groups.select("since", "cust_id", "log_date", F.inline(F.array(*each))).filter(F.size("values") > 0)
    spread = spread.withColumn("count", F.size("values").cast("bigint"))
    rows = records.spread_records(spread, "values", "since", "store_db")
    return rows.select("since", "store_db", "store_key", records.spread_fields().alias("fields"))


def _send(changed: DataFrame, log: DataFrame, client_factory: Callable[[], object]) -> None:
    latest, entry = F.col("store_db").isin(*LATEST), ["store_db", "store_key", "fields"]
    counts = log.filter(latest).join(changed.select("store_db", "store_key"), ["store_db", "store_key"], "left_semi")
    changed = _view_of_changes(changed)
    present = changed.filter(~latest & (F.size("fields") > 0)).select(entry)
    store_sink.upsert_hashes(present.unionByName(_view(counts)), client_factory)
    store_sink.delete_keys(changed.filter(F.size("fields") == 0).select(entry), client_factory)


def _view_of_changes(changed: DataFrame) -> DataFrame:
    return _last(changed, "store_db", "store_key").select("store_db", "store_key", "entry.fields")


def start_store(
    raw_stream: DataFrame,
    folder: str,
    checkpoint: str,
    client_factory: Callable[[], object] | None = None,
    every: str | None = "30 seconds",
    daily: bool = False,
) -> StreamingQuery:
    """Keep all eleven databases in ``folder`` from a stream of raw log messages.

    ``every`` is the time between batches; ``None`` works off what is there
    and stops. With ``daily``, the store of each day can be read too.
    """
    versions = Versions(raw_stream.sparkSession, folder, TABLES)
    versions.begin()

    def write(rows: DataFrame, batch_id: int) -> None:
        batch = versions.batch(batch_id)
        held = batch.add("requests", history.dated(rows))
        if daily:
            batch.add("days", batch.new(held).select(F.to_date("kafka_ts").alias("day")).distinct().coalesce(1))
        log = batch.add("store", _changes(held, batch, daily))
        if client_factory is not None:
            _send(batch.new(log), log, client_factory)
        batch.publish()

    return run(raw_stream, write, checkpoint, every=every, mode="append")
