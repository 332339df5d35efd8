"""Tables that a stream writes batch by batch, and that readers see as of a whole batch.

Each batch adds a part to every table it changes. Last of all it writes a
small file, its version, which names the parts that make up the tables. So a
reader sees all that a batch changed or nothing of it, and goes on reading the
same rows while later batches are written. A batch that is repeated after a
failure begins from the version before it and writes its own parts anew.

When there are ``FAN`` parts of a level, the batch merges them into one of the
next level. However many batches ran, a table has fewer than ``FAN`` parts of
each level, and the levels grow with the logarithm of the batches. Parts and
versions that were replaced stay on disk for readers that still use them; a
retention rule of the file system may remove them once they are old.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 8
_MANIFEST = "version bigint, parts array<struct<table: string, name: string, level: int>>"


@dataclass(frozen=True)
class Table:
    """Columns of a table, those that its folders are named after, and what may be left out when parts are merged."""

    schema: str
    partitions: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct


@dataclass(frozen=True)
class Part:
    """A folder with rows of a table."""

    table: str
    name: str
    level: int


class Versions:
    """Tables in one folder, written by one stream and read by anyone."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Table]):
        self.spark, self.folder, self.tables = spark, folder, tables

    def begin(self, **rows: DataFrame) -> None:
        """Make the tables, with some rows if given, unless they are there from an earlier run."""
        self._manifest([]).write.mode("ignore").json(f"{self.folder}/versions/version=-2")
        if self.latest() == -2:
            for table, some in rows.items():
                self.write(table, some, "begin")
            self._publish(-1, [Part(table, "begin", 0) for table in rows])

    def latest(self, below: int | None = None) -> int:
        """The number of the last whole batch, or of the last one before ``below``."""
        files = self.spark.read.schema(_MANIFEST).json(f"{self.folder}/versions").inputFiles()
        found = {int(re.search(r"version=(-?\d+)", f)[1]) for f in files}
        return max(v for v in found if below is None or v < below)

    def parts(self, version: int | None = None) -> list[Part]:
        """The parts of all tables as of a batch."""
        version = self.latest() if version is None else version
        rows = self.spark.read.schema("parts " + _MANIFEST.split("parts ")[1]).json(f"{self.folder}/versions/version={version}")
        return [Part(*p) for p in rows.first()["parts"]]

    def read(self, table: str, parts: list[Part] | None = None) -> DataFrame:
        """A table as of the last whole batch, or only some parts of it; ``part`` names each row's part."""
        schema = f"{self.tables[table].schema}, part string"
        names = [p.name for p in (self.parts() if parts is None else parts) if p.table == table]
        if not names:
            return self.spark.createDataFrame([], schema)
        base = f"{self.folder}/{table}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/part={n}" for n in names])

    def write(self, table: str, rows: DataFrame, name: str) -> None:
        """Write rows as a part, which no reader sees before a version names it."""
        keys = self.tables[table].partitions
        rows = rows.hint("rebalance", *keys) if keys else rows
        rows.write.mode("overwrite").partitionBy(*keys).parquet(f"{self.folder}/{table}/part={name}")

    def batch(self, number: int) -> Batch:
        """A new batch on top of the last whole one before it."""
        return Batch(self, number, self.parts(self.latest(below=number)))

    def _manifest(self, parts: list[Part]) -> DataFrame:
        rows = [([(p.table, p.name, p.level) for p in parts],)]
        return self.spark.createDataFrame(rows, "parts " + _MANIFEST.split("parts ")[1]).coalesce(1)

    def _publish(self, number: int, parts: list[Part]) -> None:
        self._manifest(parts).write.mode("overwrite").json(f"{self.folder}/versions/version={number}")


class Batch:
    """What one batch adds to the tables; readers see it after :meth:`publish`."""

    def __init__(self, versions: Versions, number: int, before: list[Part]):
        self.versions, self.number, self.before = versions, number, before
        self.name, self.added = str(number), []

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table; returns the table with them, theirs having this batch's ``part``."""
        self.versions.write(table, rows, self.name)
        return self.include(table, self.name)

    def include(self, table: str, name: str) -> DataFrame:
        """Add a part that is written already; ``name`` may be a pattern for several folders."""
        self.added.append(Part(table, name, 0))
        return self.versions.read(table, self.before + self.added)

    def new(self, rows: DataFrame) -> DataFrame:
        """Of a table's rows, those that this batch added."""
        return rows.filter(F.col("part") == self.name)

    def publish(self) -> None:
        """Merge parts of equal level where there are many, and let readers see the batch."""
        parts = self.before + self.added
        for name, table in self.versions.tables.items():
            level = 0
            while any(p.table == name and p.level >= level for p in parts):
                some = [p for p in parts if p.table == name and p.level == level]
                level += 1
                if len(some) >= FAN:
                    merged = Part(name, f"{self.number}-merged-{level}", level)
                    self.versions.write(name, table.merge(self.versions.read(name, some).drop("part")), merged.name)
                    parts = [p for p in parts if p not in some] + [merged]
        self.versions._publish(self.number, parts)
