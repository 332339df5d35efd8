"""Helpers shared by the document operators: inputs, size-checked joins and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesentry.session import checkpoint_dir
from tradesentry.sources.tables import table_path

#: Rows of a narrow table (a few numbers each) that may be sent to every executor.
BROADCAST_ROWS = 200_000
#: Rows and bytes that Python workers get at a time.
BATCH_ROWS = 1_000
BATCH_BYTES = 4_000_000
#: Bits, as a power of two, of the bitmap that stands for the keys of a larger table.
BITMAP = 26


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, to be handed to Python in batches of a few megabytes, so that long texts don't fill the workers."""
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def id_and_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Only ``(doc_id, text)``, in small batches."""
    return small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that it is computed once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def few(table: DataFrame) -> bool:
    """Whether a table of narrow rows is small enough for every executor."""
    return table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def may_meet(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with a column ``_meets``, which is false only where no row of ``table`` has the same ``on``.

    The keys of ``table`` set bits of a bitmap, which has the same size
    however many there are and is all that is sent to the executors.
    """
    place = F.shiftrightunsigned(F.xxhash64(*on), 64 - BITMAP)
    part, bit = F.shiftright(place, 15), place.bitwiseAND((1 << 15) - 1)
    parts = table.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    meets = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", part).join(F.broadcast(parts), "_part", "left").withColumn("_meets", meets).drop("_part", "_bits")


def join_checked(left: DataFrame, small: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a materialized table of narrow rows, of which ``left`` may meet few.

    The table is broadcast if it has few rows. Otherwise a bitmap of its keys
    is, and only rows of ``left`` that may have a match are shuffled.
    """
    if few(small):
        return left.join(F.broadcast(small), on, how)
    keys = [on] if isinstance(on, str) else on
    marked = may_meet(left, small, keys)
    met = marked.filter("_meets").drop("_meets").join(small, on, how)
    if how in ("inner", "left_semi"):
        return met
    return met.unionByName(marked.filter("not _meets").drop("_meets"), allowMissingColumns=True).select(*met.columns)


def one_of_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with one row for each key in ``repeated``, and all rows with other keys."""
    if not repeated.limit(1).count():
        return rows
    once = join_checked(rows, repeated, repeated.columns, "left_semi").dropDuplicates(repeated.columns)
    return join_checked(rows, repeated, repeated.columns, "left_anti").unionByName(once)


def sample_ids(rows: DataFrame, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """At most ``per_label`` rows of each label, drawn by a seeded hash of ``doc_id``.

    The draw keeps the rows with the smallest hashes. Labels are counted
    first, and only rows with hashes small enough for their label's count are
    compared, so a label with most of the rows is no burden to any task.
    """
    rows = materialize(rows.withColumn("_draw", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000_000))))
    counts = materialize(rows.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")))
    near = F.col("_draw").cast("double") * F.col("_rows") <= 2e9 * (per_label + 10)
    drawn = Window.partitionBy(label).orderBy("_draw", "doc_id")
    rows = join_checked(rows, counts, label, "inner").filter(near).withColumn("_rank", F.row_number().over(drawn))
    return rows.filter(F.col("_rank") <= per_label).drop("_rank", "_draw", "_rows")


def id_bucket(column: str, buckets: int) -> Column:
    """The fold of an id: crc32 of its decimal text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
