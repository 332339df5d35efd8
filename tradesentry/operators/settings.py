"""Detector settings: resolving the edit history into the values each system runs with.

Settings are edited per name and scope (``*`` for all systems, or a system
name). The latest edit of each ``(setting_name, scope)`` counts; its value is
trimmed and checked. A valid system-scope value wins, then a valid global
one, then the built-in default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry import defaults

# Built-in defaults, as text, in the order the settings are listed.
DEFAULT_SETTINGS: dict[str, str] = {
    "batchDuration": str(defaults.BATCH_SECONDS),
    "highHrequency": str(defaults.BURST_LIMIT),
    "cip": str(defaults.CLIENT_LIMIT),
    "sip": str(defaults.SERVER_LIMIT),
    "rps": str(defaults.RATE_LIMIT),
    "timeslot": f"{defaults.OFF_HOURS[0]}-{defaults.OFF_HOURS[1]}",
    "lc_func": defaults.LC_FUNC,
    "qc_func": defaults.QC_FUNC,
}
CODE_SETTINGS = ("lc_func", "qc_func")


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def normalized_value(name: Column, value: Column) -> Column:
    """The canonical text of a setting value, or null when it is not valid."""
    text = F.trim(value)
    digits_only = text.rlike(r"^[0-9]+$")
    slot = F.regexp_extract(text, r"^([0-9]+)\s*-\s*([0-9]+)$", 0) != F.lit("")
    lo = _strip_zeros(F.regexp_extract(text, r"^([0-9]+)\s*-\s*([0-9]+)$", 1))
    hi = _strip_zeros(F.regexp_extract(text, r"^([0-9]+)\s*-\s*([0-9]+)$", 2))
    return (
        F.when(name == F.lit("timeslot"), F.when(slot, F.concat(lo, F.lit("-"), hi)))
        .when(name.isin(*CODE_SETTINGS), F.when(digits_only, text))
        .otherwise(F.when(digits_only, _strip_zeros(text)))
    )


def effective_settings(history: DataFrame) -> DataFrame:
    """One row per system and setting name: ``setting_value`` and its ``source``.

    ``source`` is ``system`` (the system's own valid edit), ``global`` (a valid
    edit for all systems) or ``default``.
    """
    spark = history.sparkSession
    latest = (
        history.filter(F.col("setting_name").isin(*DEFAULT_SETTINGS))
        .groupBy("setting_name", "scope")
        .agg(F.max_by("setting_value", F.struct("updated_at", "setting_value")).alias("setting_value"))
        .withColumn("value", normalized_value(F.col("setting_name"), F.col("setting_value")))
        .filter(F.col("value").isNotNull())
    )
    grid = _grid(spark)
    own = latest.select("setting_name", F.col("scope").alias("system"), F.col("value").alias("own"))
    overall = latest.filter(F.col("scope") == F.lit("*")).select("setting_name", F.col("value").alias("overall"))
    joined = grid.join(own, ["system", "setting_name"], "left").join(overall, ["setting_name"], "left")
    return joined.select(
        "system",
        "setting_name",
        F.coalesce("own", "overall", "default").alias("setting_value"),
        F.when(F.col("own").isNotNull(), F.lit("system"))
        .when(F.col("overall").isNotNull(), F.lit("global"))
        .otherwise(F.lit("default"))
        .alias("source"),
    )


def _grid(spark: SparkSession) -> DataFrame:
    """Every system paired with every setting name and its default (a fixed 32-row table)."""
    rows = [(system, name, value) for system in defaults.SYSTEMS for name, value in DEFAULT_SETTINGS.items()]
    return spark.createDataFrame(rows, "system string, setting_name string, default string")


def resolve(history: DataFrame) -> dict[str, dict[str, str]]:
    """Read the effective settings once, as ``{system: {name: value}}``, to pass to the detectors.

    The result has one entry per system and setting name (32 values), so
    bringing it to the driver is bounded whatever the size of the history.
    """
    out: dict[str, dict[str, str]] = {system: {} for system in defaults.SYSTEMS}
    for row in effective_settings(history).collect():
        out[row["system"]][row["setting_name"]] = row["setting_value"]
    return out


def per_system(values: dict[str, dict[str, str]], name: str, cast=str) -> Column:
    """A column holding each row's ``system``'s value of setting ``name``."""
    expr = None
    for system, settings in values.items():
        cond = F.col("system") == F.lit(system)
        value = F.lit(cast(settings[name]))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


# For each system and setting name, since when (None: from the start) which value has been valid.
Timeline = dict[str, dict[str, list[tuple[dt.datetime | None, str]]]]


def timeline(history: DataFrame) -> Timeline:
    """The values that :func:`effective_settings` would have given at any time, latest first.

    The edit history is made by people and small; it is read once.
    """
    edits = history.filter(F.col("setting_name").isin(*DEFAULT_SETTINGS)).select(
        "setting_name", "scope", "setting_value", "updated_at", normalized_value(F.col("setting_name"), F.col("setting_value")).alias("value")
    )
    made: dict[tuple[str, str], dict[dt.datetime, str | None]] = {}
    for row in sorted(edits.collect(), key=lambda r: (r["updated_at"], r["setting_value"] is not None, r["setting_value"] or "")):
        made.setdefault((row["setting_name"], row["scope"]), {})[row["updated_at"]] = row["value"]
    found: Timeline = {system: {} for system in defaults.SYSTEMS}
    for system in defaults.SYSTEMS:
        for name, default in DEFAULT_SETTINGS.items():
            own, overall = made.get((name, system), {}), made.get((name, "*"), {})
            values, now = [(None, default)], {"own": None, "overall": None}
            for at in sorted({*own, *overall}):
                now["own"], now["overall"] = own.get(at, now["own"]), overall.get(at, now["overall"])
                value = now["own"] or now["overall"] or default
                if value != values[0][1]:
                    values.insert(0, (at, value))
            found[system][name] = values
    return found


def valid_at(values: Timeline, name: str, time: Column) -> Column:
    """The text of setting ``name`` that each row's ``system`` had at ``time``."""
    found = F.lit(None).cast("string")
    for system, names in values.items():
        value = F.lit(names[name][-1][1])
        for since, text in reversed(names[name][:-1]):
            value = F.when(time >= F.lit(since), F.lit(text)).otherwise(value)
        found = F.when(F.col("system") == system, value).otherwise(found)
    return found
