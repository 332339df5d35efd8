"""Text helpers: empty-to-null, URL query values and alert bodies."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Empty text becomes null; anything else, spaces included, is kept as sent."""
    return F.nullif(text, F.lit(""))


def url_query_value(text: Column) -> Column:
    """UTF-8 URL encoding of one query-string value."""
    return F.url_encode(text)


def alert_query(cust_id: Column, time_text: Column) -> Column:
    """``cusId=<id>&time=<time>``, both values URL-encoded."""
    return F.concat(F.lit("cusId="), url_query_value(cust_id), F.lit("&time="), url_query_value(time_text))


def alert_body(cust_id: Column, value_text: Column) -> Column:
    """JSON text of a one-element list holding ``{cid, value}``."""
    return F.to_json(F.array(F.struct(cust_id.alias("cid"), value_text.alias("value"))))


def one_object(text: Column) -> Column:
    """False for a JSON object with anything after it, which a JSON parser would not notice.

    In brackets, such text is no array of one element. Counting elements skips their values.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def sent_as_text(message: Column, name: str, value: Column) -> Column:
    """``value`` of a top-level field of a JSON message, or null if it was sent as something other than a string."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(message), f"$.{name}", "variant"))
    literal = value.rlike(r"^(-?[0-9].*|true|false|[\[{](?s:.*))$")
    return F.when(~literal | (kind == F.lit("STRING")), value)


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text's UTF-8 bytes in lowercase hex; null for null."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
