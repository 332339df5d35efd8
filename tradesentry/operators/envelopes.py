"""From raw log messages to the typed ``requests`` table.

A message is one JSON envelope::

    {"logTypeName": ..., "dimensions": {...}, "normalFields": {...},
     "measures": {...}, "timestamp": ..., "offset": ..., ...}

The dialect is chosen by the exact ``logTypeName``. Each dialect keeps the
customer, time, function and addresses in different fields (see ``DIALECTS``).

Parsing is one ``from_json`` pass that reads only the fields the jobs use
(``READ_FIELDS``) into structs; everything else in a message, such as its
free-text ``message`` of up to several kilobytes, is skipped by the parser
instead of being copied. Some producers send ``normalFields`` as a
JSON-encoded string instead of an object; only for those rows (the fast pass
flags them as corrupt) the envelope is read a second time with the sections
as text and each section is parsed again. Jobs that need every field
(inventories of field names) parse the sections into maps instead, with
:func:`parse_sections`.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesentry.defaults import LOG_TYPES
from tradesentry.functions.text import blank_to_null, one_object
from tradesentry.functions.times import compact_day, log_time

_CORRUPT = "_corrupt_record"
SECTION = T.MapType(T.StringType(), T.StringType())
SECTION_NAMES = ("dimensions", "normalFields", "measures")

# Fields the request jobs read, per section, with names exactly as sent
# (names are case-sensitive: custid and custId are different fields).
READ_FIELDS: dict[str, tuple[str, ...]] = {
    "dimensions": ("func", "logdate", "hostname", "IPMac"),
    "normalFields": (
        "custid",
        "custId",
        "AccountID",
        "beg_logtime",
        "createTime",
        "logchecktime",
        "ldate",
        "funcId",
        "FuncID",
        "walIp",
        "lanIp",
        "ip",
        "hostname",
        "macAddr",
        "macaddr",
    ),
    "measures": ("latence",),
}


def _parse_struct(section: str) -> T.StructType:
    """The fields of a section as the parser matches them (exact names)."""
    return T.StructType([T.StructField(name, T.StringType()) for name in READ_FIELDS[section]])


def _field_alias(section: str, name: str) -> str:
    # Spark resolves struct fields case-insensitively, so fields whose names
    # differ only in case get distinct column names after parsing.
    return f"f{READ_FIELDS[section].index(name)}_{name}"


def _named_struct(section: str) -> T.StructType:
    return T.StructType([T.StructField(_field_alias(section, n), T.StringType()) for n in READ_FIELDS[section]])


def _envelope_schema(sections: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField("logTypeName", T.StringType())]
        + [T.StructField(name, sections[name]) for name in SECTION_NAMES]
        + [T.StructField(_CORRUPT, T.StringType())]
    )


# Envelope with the sections as maps of every field.
ENVELOPE_SCHEMA = _envelope_schema({name: SECTION for name in SECTION_NAMES})
# Envelope with only the fields the request jobs read.
_FIELDS_SCHEMA = _envelope_schema({name: _parse_struct(name) for name in SECTION_NAMES})
# Envelope with the sections as raw text: the fallback for encoded sections.
_ENVELOPE_TEXT_SCHEMA = _envelope_schema({name: T.StringType() for name in SECTION_NAMES})
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# Columns of the requests table, in order.
REQUEST_COLUMNS = (
    "record_id",
    "system",
    "cust_id",
    "event_time",
    "log_date",
    "func_id",
    "client_ip",
    "server",
    "kafka_ts",
)
REQUEST_FIELDS = ("system", "cust_id", "event_time", "log_date", "func_id", "client_ip", "server")

REJECT_REASONS = ("bad_json", "unknown_type", "no_customer", "no_time")


def _parse(raw: DataFrame, text_col: str, schema: T.StructType, section_types: dict, rename: dict) -> DataFrame:
    text = F.col(text_col)
    staged = raw.withColumn("_fast", F.from_json(text, schema, _JSON_OPTIONS))
    fast_ok = F.col("_fast").isNotNull() & F.col(f"_fast.{_CORRUPT}").isNull()
    slow = F.from_json(text, _ENVELOPE_TEXT_SCHEMA, _JSON_OPTIONS)

    def named(section: str, value: Column) -> Column:
        return value.cast(rename[section]) if section in rename else value

    def checked(section: str, value_text: Column) -> Column:
        # Parse one section on its own; text that is not a JSON object gives null.
        kind = section_types[section]
        if section not in rename:
            return F.from_json(value_text, kind)
        with_flag = T.StructType(kind.fields + [T.StructField(_CORRUPT, T.StringType())])
        value = F.from_json(value_text, with_flag, _JSON_OPTIONS)
        flagged = value.cast(T.StructType(rename[section].fields + [T.StructField(_CORRUPT, T.StringType())]))
        return F.when(
            value.isNotNull() & value[_CORRUPT].isNull(), F.struct(*[flagged[f.name] for f in rename[section].fields])
        )

    def alone(section: str) -> Column:
        # Only this section, read as an object; null when it is anything else.
        one = T.StructType([T.StructField(section, section_types[section]), T.StructField(_CORRUPT, T.StringType())])
        value = F.from_json(text, one, _JSON_OPTIONS)
        return F.when(value[_CORRUPT].isNull(), named(section, value[section]))

    # The slow path runs only for messages the fast pass flags: normalFields
    # may be an object or JSON-encoded object text; the other sections count
    # only when they are objects.
    slow_env = F.struct(
        slow["logTypeName"].alias("logTypeName"),
        *[
            (checked(n, slow[n]) if n == "normalFields" else alone(n)).alias(n)
            for n in SECTION_NAMES
        ],
    )
    fast_env = F.struct(
        F.col("_fast.logTypeName").alias("logTypeName"),
        *[named(n, F.col(f"_fast.{n}")).alias(n) for n in SECTION_NAMES],
    )
    slow_usable = slow.isNotNull() & slow[_CORRUPT].isNull()
    env = F.when(fast_ok, fast_env).when(F.col("_fast").isNotNull() & slow_usable, slow_env)
    env = F.when(one_object(text), env)
    return staged.withColumn("env", env).drop("_fast")


def parse_envelopes(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``env``: the envelope's type and, per section, the fields in ``READ_FIELDS``.

    ``env`` is null when the text is not a JSON object. A section that is
    missing, or neither an object nor JSON-encoded object text, is null. Read
    a field with :func:`section_field`.
    """
    types = {n: _parse_struct(n) for n in SECTION_NAMES}
    return _parse(raw, text_col, _FIELDS_SCHEMA, types, {n: _named_struct(n) for n in SECTION_NAMES})


def parse_sections(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``env`` with every field of each section, as ``map<string,string>``.

    A string value is kept as is, any other value as its JSON text, a JSON
    null as null.
    """
    return _parse(raw, text_col, ENVELOPE_SCHEMA, {n: SECTION for n in SECTION_NAMES}, {})


def section_field(section: str, name: str) -> Column:
    """Value of one field (of ``READ_FIELDS``) of a parsed section, null when absent."""
    return F.col(f"env.{section}.{_field_alias(section, name)}")


# Where each dialect keeps the request fields: (section, field name) in the
# envelope, and for addresses an optional cut applied to the text. A dialect
# without the field has None. Field names are case-sensitive.
DIALECTS: dict[str, dict[str, tuple[str, str] | tuple[str, str, str] | None]] = {
    "kcbp": {
        "cust_id": ("normalFields", "custid"),
        "time_text": ("normalFields", "beg_logtime"),
        "day_text": None,
        "func_id": ("dimensions", "func"),
        "client_ip": None,
        "server": None,
    },
    "fuyi": {
        "cust_id": ("normalFields", "custId"),
        "time_text": ("normalFields", "createTime"),
        "day_text": None,
        "func_id": ("normalFields", "funcId"),
        # walIp carries a two-character prefix before the address ("FY10.1.2.3").
        "client_ip": ("normalFields", "walIp", "drop_two"),
        "server": ("normalFields", "lanIp"),
    },
    "jh": {
        "cust_id": ("normalFields", "custId"),
        "time_text": ("normalFields", "logchecktime"),
        "day_text": ("normalFields", "ldate"),
        "func_id": ("dimensions", "func"),
        "client_ip": ("normalFields", "ip"),
        "server": ("normalFields", "hostname"),
    },
    "ruizhi": {
        "cust_id": ("normalFields", "AccountID"),
        "time_text": ("normalFields", "logchecktime"),
        "day_text": ("dimensions", "logdate"),
        "func_id": ("normalFields", "FuncID"),
        # IPMac is "<ip>//<mac>".
        "client_ip": ("dimensions", "IPMac", "before_slash"),
        "server": ("dimensions", "hostname"),
    },
}


def _source(spec: tuple[str, ...]) -> Column:
    value = section_field(spec[0], spec[1])
    cut = spec[2] if len(spec) > 2 else None
    if cut == "drop_two":
        return F.substring(value, 3, 1 << 30)
    if cut == "before_slash":
        return F.substring_index(value, "/", 1)
    return value


def _by_system(field: str) -> Column:
    """One ``when`` chain over the dialects for a request field."""
    expr = None
    for system, fields in DIALECTS.items():
        spec = fields[field]
        if spec is None:
            continue
        cond = F.col("system") == F.lit(system)
        source = _source(spec)
        expr = F.when(cond, source) if expr is None else expr.when(cond, source)
    return expr if expr is not None else F.lit(None).cast("string")


def route(parsed: DataFrame) -> DataFrame:
    """Add ``system`` from the exact ``logTypeName`` (null when unknown)."""
    system = None
    for log_type, name in LOG_TYPES.items():
        cond = F.col("env.logTypeName") == F.lit(log_type)
        system = F.when(cond, F.lit(name)) if system is None else system.when(cond, F.lit(name))
    return parsed.withColumn("system", system)


def normalize(parsed: DataFrame) -> DataFrame:
    """Add the request fields and ``reject_reason`` to a parsed log table.

    ``reject_reason`` is the first of ``bad_json``, ``unknown_type``,
    ``no_customer`` and ``no_time`` that applies, or null for a usable
    request. Values are kept exactly as sent; empty text becomes null.
    """
    routed = route(parsed)
    event_time = log_time(_by_system("time_text"))
    fields = routed.select(
        "*",
        blank_to_null(_by_system("cust_id")).alias("cust_id"),
        event_time.alias("event_time"),
        blank_to_null(_by_system("func_id")).alias("func_id"),
        blank_to_null(_by_system("client_ip")).alias("client_ip"),
        blank_to_null(_by_system("server")).alias("server"),
        compact_day(_by_system("day_text")).alias("_day_field"),
    )
    day_from_field = F.col("system").isin("jh", "ruizhi")
    fields = fields.withColumn(
        "log_date",
        F.when(day_from_field, F.col("_day_field")).otherwise(F.to_date("event_time")),
    ).drop("_day_field")
    code = (
        F.when(F.col("env").isNull() | F.col("env.normalFields").isNull(), F.lit(1))
        .when(F.col("system").isNull(), F.lit(2))
        .when(F.col("cust_id").isNull(), F.lit(3))
        .when(F.col("event_time").isNull() & F.col("log_date").isNull(), F.lit(4))
        .otherwise(F.lit(0))
    )
    return fields.withColumn("reject_code", code).withColumn("reject_reason", reason_of(F.col("reject_code")))


def reason_of(code: Column) -> Column:
    """Reject reason text of a reject code (0 is a usable request)."""
    return F.when(code > 0, F.element_at(F.array(*[F.lit(r) for r in REJECT_REASONS]), code))


def classify(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse, route and normalize a raw log table in one go."""
    return normalize(parse_envelopes(raw, text_col))


def requests(
    log_records: DataFrame,
    extra: dict[str, Column] | None = None,
    columns: tuple[str, ...] | None = None,
    distinct: bool = True,
    shared: bool = False,
) -> DataFrame:
    """The ``requests`` table: every usable message once, typed.

    ``columns`` narrows the request columns to those a job reads
    (``record_id`` is always kept); ``extra`` adds further short columns
    computed on the classified table, such as ``topic`` or a field of the
    parsed envelope.

    Redelivered copies are identical rows, so a ``distinct`` over
    ``record_id`` and the kept columns leaves one row per message; its
    shuffle moves only those short columns, never the message text. A job
    whose result does not change when a row repeats (distinct sets, minima,
    maxima) passes ``distinct=False`` and skips that shuffle; its rows may
    then repeat for redelivered messages.

    ``shared`` is for jobs that feed one requests table into several
    aggregates. Filters of the branches are then kept above the dedup, so
    every branch reads the same shuffle output and the log is parsed once.
    """
    classified = classify(log_records)
    extra = extra or {}
    kept = ["record_id", *(columns or REQUEST_COLUMNS[1:])]
    narrow = classified.select(*kept, *[expr.alias(name) for name, expr in extra.items()], "reject_code")
    usable = keep_rows(narrow, F.col("reject_code") == 0).drop("reject_code")
    if not distinct:
        return usable
    once = usable.distinct()
    return keep_rows(once, F.lit(True)) if shared else once


def rejects(log_records: DataFrame) -> DataFrame:
    """Messages that cannot become requests, once per ``record_id``, with a reason."""
    classified = classify(log_records)
    narrow = classified.select("record_id", "topic", "kafka_partition", "kafka_offset", "value", "reject_code")
    # Copies are identical rows.
    bad = keep_rows(narrow, F.col("reject_code") > 0).distinct()
    return bad.select(
        "record_id",
        "topic",
        "kafka_partition",
        "kafka_offset",
        reason_of(F.col("reject_code")).alias("reason"),
        "value",
    )


def _small(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _in_any_case(section: str, name: str) -> Column:
    """The first filled value of a field in a section's map, the exact name first, then other spellings in order."""
    spelled = F.filter(
        F.map_entries(f"env.{section}"), lambda e: (_small(e["key"]) == name.lower()) & (F.length(e["value"]) > 0)
    )
    ranked = F.transform(spelled, lambda e: F.struct((e["key"] != name).alias("other"), e["key"], e["value"]))
    return F.get(F.array_sort(ranked), F.lit(0))["value"]


def repaired(log_records: DataFrame) -> DataFrame:
    """Requests in rejected messages that are usable once letter case in names is ignored, with the old ``reason``.

    That holds for the log type and for the field names of ``normalFields``
    and ``dimensions``; values are kept as sent.
    """
    classified = classify(log_records).select("record_id", "value", "kafka_ts", "reject_code")
    rejected = keep_rows(classified, F.col("reject_code") > 1).distinct()
    rejected = rejected.select("record_id", "value", "kafka_ts", reason_of(F.col("reject_code")).alias("reason"))
    log_type = F.coalesce(*[F.when(_small(F.col("env.logTypeName")) == t.lower(), F.lit(t)) for t in LOG_TYPES])
    sections = [
        F.when(
            F.col(f"env.{section}").isNotNull(),
            F.struct(*[_in_any_case(section, n).alias(_field_alias(section, n)) for n in READ_FIELDS[section]]),
        ).alias(section)
        for section in ("dimensions", "normalFields")
    ]
    renamed = parse_sections(rejected).withColumn("env", F.struct(log_type.alias("logTypeName"), *sections))
    usable = normalize(renamed).select("reason", *REQUEST_COLUMNS, "reject_code")
    return keep_rows(usable, F.col("reject_code") == 0).select("record_id", "reason", *REQUEST_COLUMNS[1:])


def keep_rows(df: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, with ``df``'s columns computed once.

    Catalyst pushes a ``filter`` on a derived column below the projection
    that derives it, substituting the expression; for columns read out of a
    parsed message, every pushed filter (this one, and any a later query
    puts on the result) would parse the message again. Emitting each row as a
    zero- or one-element array and expanding it with ``inline`` gives the
    result columns that filters cannot be pushed across, so each message is
    parsed exactly once.
    """
    packed = F.when(keep, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.inline(packed))


def archive_lines(lines: DataFrame) -> DataFrame:
    """Classify archived log lines; blank or whitespace-only lines are skipped."""
    kept = lines.filter(F.col("line").isNotNull() & (F.trim(F.col("line")) != F.lit("")))
    return classify(kept, text_col="line")


def replay_requests(lines: DataFrame) -> DataFrame:
    """Requests rebuilt from archived lines, one per usable ``(file_path, line_no)``."""
    # (file_path, line_no) identifies a line and the archive holds each line
    # once, so no deduplicating shuffle is needed. The reject code is carried
    # through a projection boundary that the filter is not pushed across.
    classified = archive_lines(lines).select("file_path", "line_no", *REQUEST_FIELDS, "reject_code")
    return keep_rows(classified, F.col("reject_code") == 0).drop("reject_code")


def replay_rejects(lines: DataFrame) -> DataFrame:
    """Archived lines that cannot become requests, with the reason."""
    classified = archive_lines(lines).select("file_path", "line_no", "line", "reject_code")
    bad = keep_rows(classified, F.col("reject_code") > 0)
    return bad.select("file_path", "line_no", reason_of(F.col("reject_code")).alias("reason"), "line")
