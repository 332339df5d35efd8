"""The result store as data: the view a reader sees, upserts, merges and audits.

The store's write log is a table ``(store_db, store_key, fields, written_at)``
with ``fields`` a ``map<string,string>``. A key is written many times and the
last write wins. Everything here is a grouped aggregation on
``(store_db, store_key)``; no step gathers a key's history in one place
beyond its own writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.defaults import DAY_KEY_DBS, RATE_DBS, SPREAD_DBS, STORE_DB

# Fields each database's entries carry.
LAYOUT_FIELDS: dict[int, tuple[str, ...]] = {
    STORE_DB["kcbp_latest_count"]: ("value",),
    STORE_DB["kcbp_daily_latest"]: ("time", "count"),
    **{db: ("pv", "lc", "qc", "time", "custId") for db in RATE_DBS},
    **{db: ("time", "ip", "count") for db in SPREAD_DBS},
}


def rendered(fields: Column) -> Column:
    """``name=value`` pairs sorted by name and joined with ',' (a canonical text of a map)."""
    pairs = F.transform(
        F.array_sort(F.map_entries(fields)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    return F.array_join(pairs, ",")


def store_view(writes: DataFrame) -> DataFrame:
    """One row per ``(store_db, store_key)``: the last write, and how many distinct writes there were.

    Ties on ``written_at`` go to the write whose rendered fields are greatest.
    Repeated identical writes count once.
    """
    order = F.struct(F.col("written_at"), rendered(F.col("fields")))
    return writes.groupBy("store_db", "store_key").agg(
        F.max_by("fields", order).alias("fields"),
        F.max("written_at").alias("written_at"),
        F.count_distinct(F.array_sort(F.map_entries("fields")), F.col("written_at")).alias("writes"),
    )


def upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored entries by new ones with the same key; keep the rest.

    Both sides are ``(store_db, store_key, fields)``; ``origin`` tells which
    side each result row comes from. A key appears at most once on each side.
    Replaying the same new rows gives the same result.
    """
    tagged = stored.select("store_db", "store_key", "fields", F.lit(0).alias("_new")).unionByName(
        new.select("store_db", "store_key", "fields", F.lit(1).alias("_new"))
    )
    return tagged.groupBy("store_db", "store_key").agg(
        F.max_by("fields", "_new").alias("fields"),
        F.when(F.max("_new") == 1, F.lit("new")).otherwise(F.lit("kept")).alias("origin"),
    )


def upsert_if_later(stored: DataFrame, new: DataFrame, time_field: str = "time") -> DataFrame:
    """Upsert where a stored entry whose ``time`` field is later than the new one is kept.

    ``time`` texts of one layout compare in time order as text. Stored
    entries without a time are replaced.
    """
    tagged = stored.select("store_db", "store_key", "fields", F.lit(0).alias("_new")).unionByName(
        new.select("store_db", "store_key", "fields", F.lit(1).alias("_new"))
    )
    per_key = tagged.groupBy("store_db", "store_key").agg(
        F.max_by(F.when(F.col("_new") == 0, F.col("fields")), F.when(F.col("_new") == 0, F.lit(1))).alias("old"),
        F.max_by(F.when(F.col("_new") == 1, F.col("fields")), F.when(F.col("_new") == 1, F.lit(1))).alias("new"),
    )
    old_time = F.col("old")[time_field]
    new_time = F.col("new")[time_field]
    keep_old = F.col("new").isNull() | (old_time.isNotNull() & (old_time > new_time))
    return per_key.select(
        "store_db",
        "store_key",
        F.when(keep_old, F.col("old")).otherwise(F.col("new")).alias("fields"),
        F.when(keep_old, F.lit("kept")).otherwise(F.lit("new")).alias("origin"),
    )


def ip_items(ip: Column) -> Column:
    """Non-empty items of a comma list."""
    return F.filter(F.split(F.coalesce(ip, F.lit("")), ","), lambda x: x != F.lit(""))


def merge_sets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new daily sets into stored ones so each day's list accumulates.

    For a key on both sides, ``ip`` becomes the sorted union of both lists,
    ``count`` its size and ``time`` the new time. Keys on one side only keep
    that side's fields unchanged.
    """
    tagged = stored.select("store_db", "store_key", "fields", F.lit(0).alias("_new")).unionByName(
        new.select("store_db", "store_key", "fields", F.lit(1).alias("_new"))
    )
    per_key = tagged.groupBy("store_db", "store_key").agg(
        F.max_by(F.when(F.col("_new") == 0, F.col("fields")), F.when(F.col("_new") == 0, F.lit(1))).alias("old"),
        F.max_by(F.when(F.col("_new") == 1, F.col("fields")), F.when(F.col("_new") == 1, F.lit(1))).alias("new"),
    )
    union = F.array_sort(F.array_union(ip_items(F.col("old")["ip"]), ip_items(F.col("new")["ip"])))
    merged = F.create_map(
        F.lit("time"),
        F.col("new")["time"],
        F.lit("ip"),
        F.array_join(union, ","),
        F.lit("count"),
        F.size(union).cast("string"),
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return per_key.select(
        "store_db",
        "store_key",
        F.when(both, merged).otherwise(F.coalesce(F.col("new"), F.col("old"))).alias("fields"),
    )


def _valid_key(db: Column, key: Column) -> Column:
    day_key = F.regexp_extract(key, r"^([0-9]{8})-(?s:.+)$", 1)
    time_key = F.regexp_extract(key, r"^([0-9]{14})-(?s:.+)$", 1)
    return (
        F.when(db == STORE_DB["kcbp_latest_count"], key != F.lit(""))
        .when(
            db.isin(*DAY_KEY_DBS),
            (day_key != F.lit("")) & F.try_to_date(F.nullif(day_key, F.lit("")), "yyyyMMdd").isNotNull(),
        )
        .when(
            db.isin(*RATE_DBS),
            (time_key != F.lit(""))
            & F.try_to_timestamp(F.nullif(time_key, F.lit("")), F.lit("yyyyMMddHHmmss")).isNotNull(),
        )
        .otherwise(F.lit(True))
    )


def key_audit(view: DataFrame) -> DataFrame:
    """Problems of the current store contents, one row per ``(store_db, store_key, problem)``.

    ``bad_key``: the key breaks its database's layout; ``missing_field``: a
    field of the layout is absent; ``count_mismatch`` (set databases): the
    count is not the number of distinct non-empty items; ``unsorted`` (set
    databases): the items are not in ascending code-point order.
    """
    db = F.col("store_db")
    required = F.lit(None).cast("array<string>")
    for store_db, names in LAYOUT_FIELDS.items():
        required = F.when(db == store_db, F.array(*[F.lit(n) for n in names])).otherwise(required)
    missing = F.exists(
        F.coalesce(required, F.array().cast("array<string>")),
        lambda name: ~F.array_contains(F.map_keys(F.col("fields")), name),
    )
    is_set = db.isin(*SPREAD_DBS)
    items = ip_items(F.col("fields")["ip"])
    count_ok = F.coalesce(
        F.col("fields")["count"].cast("string").rlike(r"^[0-9]+$")
        & (F.regexp_replace(F.col("fields")["count"], r"^0+(?=[0-9])", "") == F.size(F.array_distinct(items)).cast("string")),
        F.lit(False),
    )
    sorted_ok = items == F.array_sort(items)
    problems = F.array(
        F.when(~_valid_key(db, F.col("store_key")), F.lit("bad_key")),
        F.when(missing, F.lit("missing_field")),
        F.when(is_set & ~count_ok, F.lit("count_mismatch")),
        F.when(is_set & ~sorted_ok, F.lit("unsorted")),
    )
    return view.select("store_db", "store_key", F.explode(F.array_compact(problems)).alias("problem"))


def stale_keys(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys the store holds that a rebuild of the same databases no longer produces.

    Replacing a database's contents writes the rebuilt entries and deletes
    these keys; both sides are ``(store_db, store_key, ...)``.
    """
    dbs = rebuilt.select("store_db").distinct()
    held = current.select("store_db", "store_key").join(dbs, "store_db", "left_semi")
    return held.join(rebuilt.select("store_db", "store_key"), ["store_db", "store_key"], "left_anti")


def drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys in which a store deviates from what it should hold: ``(store_db, store_key, drift, stored, expected)``.

    Both sides are ``(store_db, store_key, fields)`` with each key once.
    ``drift`` is ``missing``, ``extra`` or ``different``. Only the fields of
    the database's layout are compared, exactly as text; other fields and the
    order of fields make no difference.
    """
    sides = stored.select("store_db", "store_key", F.col("fields").alias("stored")).join(
        expected.select("store_db", "store_key", F.col("fields").alias("expected")), ["store_db", "store_key"], "full"
    )
    same = F.lit(True)
    for db, names in LAYOUT_FIELDS.items():
        equal = F.lit(True)
        for name in names:
            equal = equal & F.try_element_at("stored", F.lit(name)).eqNullSafe(F.try_element_at("expected", F.lit(name)))
        same = F.when(F.col("store_db") == db, equal).otherwise(same)
    kind = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("extra"))
        .when(~same, F.lit("different"))
    )
    found = sides.withColumn("drift", kind).filter(F.col("drift").isNotNull())
    return found.select("store_db", "store_key", "drift", "stored", "expected")
