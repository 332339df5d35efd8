"""Writing store entries to a key-value hash store.

Entries are ``(store_db, store_key, fields)``. Each task opens one client
from the caller's factory, groups its writes per database and sends them
through one pipeline, instead of a round trip per entry. All entries of a
database have the same fields, so a write replaces the whole entry, and
replaying a batch leaves the store unchanged.

A client is any object with ``pipeline(db)`` returning an object with
``hset(key, mapping)``, ``set(key, value)``, ``delete(key)`` and
``execute()``, plus ``close()``; a Redis client wrapped in a few lines fits. ``FileStore`` is a
client that appends the writes to files in the store's write-log shape
(``store_db, store_key, fields, written_at``), for tests and dry runs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame


class FileStore:
    """A store client that appends every write to a JSON-lines file in ``folder``."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self._path = os.path.join(folder, f"writes-{uuid.uuid4().hex}.jsonl")
        self._file = open(self._path, "a", encoding="utf-8")

    class _Pipeline:
        def __init__(self, store: FileStore, db: int):
            self._store, self._db, self._rows = store, db, []

        def hset(self, key: str, mapping: dict[str, str]) -> None:
            self._rows.append((key, dict(mapping)))

        def set(self, key: str, value: str) -> None:
            self._rows.append((key, {"value": value}))

        def delete(self, key: str) -> None:
            # A removal is logged as a write with no fields.
            self._rows.append((key, {}))

        def execute(self) -> None:
            now = dt.datetime.now(dt.timezone.utc).isoformat()
            for key, fields in self._rows:
                self._store._file.write(
                    json.dumps({"store_db": self._db, "store_key": key, "fields": fields, "written_at": now}) + "\n"
                )
            self._store._file.flush()
            self._rows = []

    def pipeline(self, db: int) -> FileStore._Pipeline:
        return FileStore._Pipeline(self, db)

    def close(self) -> None:
        self._file.close()


#: Writes that a task gathers before it sends them.
BATCH_SIZE = 1000


def _writer(client_factory: Callable[[], object], send: Callable[[object, object], None], batch_size: int):
    """A partition writer: ``send(pipeline, row)`` for every row, executed ``batch_size`` rows at a time."""

    def write(rows: Iterable) -> None:
        client, left = client_factory(), iter(rows)
        try:
            while some := list(islice(left, batch_size)):
                pipes: dict[int, object] = {}
                for row in some:
                    db = int(row["store_db"])
                    if db not in pipes:
                        pipes[db] = client.pipeline(db)
                    send(pipes[db], row)
                for pipe in pipes.values():
                    pipe.execute()
        finally:
            client.close()

    return write


def upsert_hashes(entries: DataFrame, client_factory: Callable[[], object], batch_size: int = BATCH_SIZE) -> None:
    """Write every entry as a hash (all its fields) under its key, one pipelined client per task."""

    def send(pipe, row) -> None:
        pipe.hset(row["store_key"], {k: v for k, v in (row["fields"] or {}).items() if v is not None})

    entries.select("store_db", "store_key", "fields").foreachPartition(_writer(client_factory, send, batch_size))


def upsert_values(
    entries: DataFrame, client_factory: Callable[[], object], field: str = "value", batch_size: int = BATCH_SIZE
) -> None:
    """Write one field of every entry as a plain value under its key (the per-customer count store)."""

    def send(pipe, row) -> None:
        pipe.set(row["store_key"], (row["fields"] or {}).get(field))

    entries.select("store_db", "store_key", "fields").foreachPartition(_writer(client_factory, send, batch_size))


def delete_keys(keys: DataFrame, client_factory: Callable[[], object], batch_size: int = BATCH_SIZE) -> None:
    """Remove ``(store_db, store_key)`` keys from the store, one pipelined client per task."""

    def send(pipe, row) -> None:
        pipe.delete(row["store_key"])

    keys.select("store_db", "store_key").foreachPartition(_writer(client_factory, send, batch_size))


def read_file_store(spark, folder: str) -> DataFrame:
    """The write log a ``FileStore`` folder holds, in the store write-log shape."""
    schema = "store_db int, store_key string, fields map<string,string>, written_at timestamp"
    return spark.read.schema(schema).json(folder)
