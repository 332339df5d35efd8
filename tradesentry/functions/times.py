"""Time parsing and formatting for the four log dialects.

Each dialect writes its event time differently (``20260302-093001``,
``20260302 09:30:01``, ``20260302T093001.948+08:00``,
``20260302T09:30:01.283+08:00``). All carry the wall clock in their first 14
digits, so one rule reads them all: keep the digits, take the first 14 and
read them as ``yyyyMMddHHmmss``. The offset is never applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the labels written into store keys and alert messages.
SECOND_FORMAT = "yyyyMMddHHmmss"
DASH_SECOND_FORMAT = "yyyyMMdd-HHmmss"
DAY_FORMAT = "yyyyMMdd"


def log_time(text: Column) -> Column:
    """Wall-clock timestamp from any dialect's time text; null if unreadable."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(
        F.length(digits) >= 14,
        F.try_to_timestamp(F.substring(digits, 1, 14), F.lit(SECOND_FORMAT)),
    )


def compact_day(text: Column) -> Column:
    """Date from an eight-digit ``yyyyMMdd`` day field; null otherwise."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, DAY_FORMAT))


def second_label(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` label of a timestamp."""
    return F.date_format(ts, SECOND_FORMAT)


def dash_second_label(ts: Column) -> Column:
    """``yyyyMMdd-HHmmss`` label of a timestamp."""
    return F.date_format(ts, DASH_SECOND_FORMAT)


def day_label(day: Column) -> Column:
    """``yyyyMMdd`` label of a date or timestamp."""
    return F.date_format(day, DAY_FORMAT)
