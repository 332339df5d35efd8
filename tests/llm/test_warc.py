"""Web archives: exact round trips, references between equal payloads, and what filters leave unread."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import uuid

import pytest

from tradesentry.llm import warc

# Made-up pages: equal ones, one below the size that is shared, non-ASCII text, a header within a payload, none.
LONG = "<p>" + "many words " * 200
PAGES = [
    (1, "http://a.example/1", LONG),
    (2, "http://a.example/2", "<p>short"),
    (3, None, LONG),
    (4, "http://b.example/\r\nX: y", "é" * 900),
    (5, "http://b.example/5", "<p>short"),
    (6, "http://b.example/6", None),
    (7, "http://b.example/7", "é" * 900),
    (8, "http://b.example/8", "x" * 999),
    (9, "http://b.example/9", "x" * 999),
    (10, "http://b.example/10", "WARC/1.1\r\n\r\n" + "y" * 20_000),
    (None, "http://b.example/none", LONG),
]


@pytest.fixture(scope="module")
def archive(spark, scratch):
    folder = f"file://{scratch}/archive-{uuid.uuid4().hex}"
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    warc.write(warc.pages_to_records(pages), folder, file_bytes=2_000)
    return folder


def test_records_come_back_as_they_were(spark, archive):
    found = {r["record_id"]: r for r in warc.read(spark, archive).collect()}
    assert len(found) == len(PAGES)
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        row = found[f"urn:page:{'' if page_id is None else page_id}"]
        assert row["target_uri"] == (" ".join(url.split()) if url else None)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        refers_to = {1: "urn:page:3", 4: "urn:page:7"}.get(page_id)
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert row["payload"] == (None if refers_to else payload)


def test_filters_on_headers_are_applied_while_reading(spark, archive, capfd):
    some = warc.read(spark, archive, ["record_id", "record_type", "target_uri"])
    some = some.filter("record_type = 'response' and target_uri like 'http://b.example/%'")
    some.explain()
    assert "Filter (" not in capfd.readouterr().out
    assert {r["record_id"] for r in some.collect()} == {f"urn:page:{i}" for i in ("", 5, 6, 7, 8, 9, 10)}
    assert warc.read(spark, archive).filter("record_id in ('urn:page:2', 'urn:page:4')").count() == 2


class Counted(io.BytesIO):
    """Counts the bytes that are read."""

    done = 0

    def readinto(self, into):
        size = super().readinto(into)
        self.done += size
        return size


@pytest.mark.parametrize("kind", ["own", "foreign", "plain"])
def test_payloads_are_left_unread_unless_asked_for(kind):
    payload = os.urandom(300_000)
    fields = {"record_id": "r", "record_type": "response", "target_uri": None, "refers_to": None, "payload_digest": None}
    record = warc.record_bytes(fields | {"payload": payload, "payload_bytes": len(payload)}, "2024-01-01T00:00:00Z")
    packed = {"own": warc.compressed, "foreign": gzip.compress, "plain": bytes}[kind](record)
    assert kind == "plain" or gzip.decompress(packed) == record
    raw = Counted(packed * 5)
    file = io.BufferedReader(raw, 1000)
    assert [r.payload_bytes() for r in warc.records(file)] == [len(payload)] * 5
    assert (raw.done < len(payload)) == (kind != "foreign")
    assert [r.payload() for r in warc.records(io.BufferedReader(io.BytesIO(packed * 5)))] == [payload] * 5


def test_a_folder_without_archives_gives_no_rows(spark, scratch):
    folder = f"{scratch}/archive-{uuid.uuid4().hex}"
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write(warc.pages_to_records(none), folder)
    assert warc.read(spark, folder).count() == 0
