"""Column expressions shared by the operators. All run inside the JVM."""

from tradesentry.functions.text import alert_body, alert_query, blank_to_null, url_query_value
from tradesentry.functions.times import (
    log_time,
    compact_day,
    second_label,
    dash_second_label,
    day_label,
)

__all__ = [
    "blank_to_null",
    "url_query_value",
    "alert_body",
    "alert_query",
    "log_time",
    "compact_day",
    "second_label",
    "dash_second_label",
    "day_label",
]
