"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document is the set of its runs of words. Documents with equal sets are one
class. Classes that agree in all rows of some MinHash band meet in a bucket,
each of them there with its set and an odd sketch: a bitmap in which every
MinHash sample flips one bit, so that the bits in which two sketches differ
tell precisely how similar two very similar sets are. Within a bucket,
sketches rule out most pairs, the full sets decide on the others, and pairs
that are connected already are left out. So a bucket yields fewer links than
it has members, and no link between different components is missed. Large
buckets are cut into blocks that meet pair by pair in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text, join_checked, materialize, one_of_each
from tradesentry.llm.words import WordHasher, mix, shingles, texts
from tradesentry.operators.graph import components

#: Rows of a band, and the chance at most with which a pair at the threshold meets in none.
ROWS = 5
MISSED = 1e-6
#: MinHash samples folded into an odd sketch, its bits, and how far below the threshold an estimate still counts.
SAMPLES = 512
BITS = 1024
MARGIN = 0.15
#: Members of a bucket that are compared in one task.
BLOCK = 500


def band_count(percent: int) -> int:
    """Bands needed to find pairs of the given similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash samples of each non-empty set, one row per sample."""
    begins = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    found = np.empty((count, len(sets)), np.uint32)
    for i, seed in enumerate(seeds.tolist()):
        scrambled = (values ^ np.uint32(seed >> 32)) * np.uint32(seed & 0xFFFFFFFF | 1)
        found[i] = np.minimum.reduceat(scrambled, begins)
    return found


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per set and band."""
    bands = samples.reshape(-1, ROWS, samples.shape[1]).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for row in range(ROWS):
        keys = mix(keys + bands[:, row] + np.uint64(1))
    return keys.T


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which each sample flips the bit it hashes to, as rows of 64-bit numbers."""
    numbered = samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))[:, None]
    bits = (mix(numbered) % np.uint64(BITS)).astype(np.int64) + np.arange(samples.shape[1]) * BITS
    flips = np.bincount(bits.ravel(), minlength=samples.shape[1] * BITS) & 1
    return np.packbits(flips.astype(bool).reshape(-1, BITS), axis=1).view(np.uint64)


def most_different(percent: int) -> int:
    """Differing sketch bits up to which a pair may still reach the similarity."""
    apart = 2 * SAMPLES * (1 - percent / 100 + MARGIN)
    return math.floor(BITS / 2 * (1 - math.exp(-2 * apart / BITS)))


def word_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct hashes of each text's runs of ``size`` words, some texts at a time."""
    hasher = WordHasher(lower=True)
    for some in texts(column):
        yield [np.unique(s) for s in shingles(hasher(some), some.first_word, size)]


def _signed(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in word_sets(batch.column(1), size):
                full = np.flatnonzero([len(s) for s in sets])
                keys = np.zeros((len(sets), bands), np.uint64)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    some = [sets[i] for i in full]
                    keys[full] = band_keys(min_hashes(some, ROWS * bands))
                    sums[0, full] = [s.sum() for s in some]
                    sums[1, full] = [mix(s).sum() for s in some]
                offsets = pa.array(np.arange(len(sets) + 1) * bands, pa.int32())
                columns = [
                    batch.column(0).slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_1", "sum_2", "bands"])
                at += len(sets)

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in word_sets(batch.column(1), size):
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    some = [sets[i] for i in full]
                    sketches = odd_sketches(min_hashes(some, SAMPLES))
                    columns = [
                        batch.column(0).slice(at, len(sets)).take(pa.array(full)),
                        pa.array([s.tobytes() for s in some], pa.binary()),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "hashes", "sketch"])
                at += len(sets)

    return run


def linked(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all members which similar pairs connect: ``(i, j)`` with ``i < j``."""
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
    width = -(-int((times > 1).sum()) // 64) * 8
    bits = np.zeros((len(sets), width), np.uint8)
    sizes = np.array([len(s) for s in sets])
    for i, end in enumerate(np.cumsum(sizes)):
        mine = shared[end - sizes[i] : end]
        row = np.zeros(width * 8, bool)
        row[mine[mine >= 0]] = True
        bits[i] = np.packbits(row)
    bits, group, found = bits.view(np.uint64), np.arange(len(sets)), []
    most = most_different(percent)
    for i in range(len(sets) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(1) <= most]
        if not len(others):
            continue
        common = np.bitwise_count(bits[others] & bits[i]).sum(1).astype(np.int64)
        alike = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
        for j in alike:
            if group[j] != group[i]:
                found.append((i, int(j)))
                group[group == group[j]] = group[i]
    return found


def _links(percent: int):
    def of_group(rows: pa.Table) -> pa.RecordBatch | None:
        if len(rows) < 2:
            return None
        sets = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        sketches = np.array([np.frombuffer(s, np.uint64) for s in rows["sketch"].to_pylist()])
        found = linked(sets, sketches, percent)
        if not found:
            return None
        nodes = rows["node"].combine_chunks()
        ends = [nodes.take(pa.array([pair[side] for pair in found])) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if waiting and end > begin and waiting[-1].column(0)[0].as_py() != groups[begin]:
                    if (found := of_group(pa.Table.from_batches(waiting))) is not None:
                        yield found
                    waiting = []
                if end > begin:
                    waiting.append(batch.slice(begin, end - begin))
        if waiting and (found := of_group(pa.Table.from_batches(waiting))) is not None:
            yield found

    return run


def _meetings(nodes: DataFrame) -> DataFrame:
    """Who is compared with whom: ``(meeting, node)``, from ``(node, bands)``."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("who_1"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("who_2"),
    )
    # Bands often bring the same members together; once is enough.
    buckets = buckets.filter("n > 1").groupBy("n", "who_1", "who_2").agg(F.min("key").alias("key"))
    buckets = materialize(buckets.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    members = join_checked(keys, buckets, "key", "inner")
    members = members.withColumn("own", F.pmod(F.xxhash64("key", "node"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.filter("blocks = 1 or own != other")
    return members.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "node")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The component of each document: ``(doc_id, n_shingles, component_id)``.

    Two documents are linked if their sets of ``size``-word runs, A-Z in lower
    case, have a similarity of ``percent`` or more; a document with fewer
    words is one run. ``component_id`` is the smallest id that links lead to.
    Documents without words (null texts too) have no runs and no links. Rows
    without an id take no part; rows that repeat an id are one document with
    the links of all of them.
    """
    rows = id_and_text(docs, doc_id, text).filter("doc_id is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_shingles bigint, sum_1 bigint, sum_2 bigint, bands array<bigint>"
    signed = materialize(rows.mapInArrow(_signed(size, band_count(percent)), fields))
    same = ["n_shingles", "sum_1", "sum_2"]
    classes = signed.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")
    )
    classes = materialize(classes)
    meetings = materialize(_meetings(classes.select("node", "bands")))
    met = materialize(meetings.select(F.col("node").alias("doc_id")).distinct())
    sets = join_checked(rows, met, "doc_id", "left_semi").mapInArrow(
        _sets(size), f"node {kind}, hashes binary, sketch binary"
    )
    together = meetings.join(sets, "node").select("meeting", "node", "hashes", "sketch")
    together = together.repartition("meeting").sortWithinPartitions("meeting")
    links = materialize(together.mapInArrow(_links(percent), f"a {kind}, b {kind}").distinct())
    ends = F.explode(F.array("a", "b")).alias("node")
    labels = components(links.select(ends, F.col("a").alias("hub"))).select("node", "label")
    named = classes.select(*same, "node", "copies").join(labels, "node", "left").filter("copies > 1 or label is not null")
    named = materialize(named.select(*same, F.coalesce("label", "node").alias("component_id")))
    found = join_checked(signed.drop("bands"), named, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component, one with its smallest id.

    Texts that share an id are told apart, so a text is dropped only for one
    like it, and of rows that repeat both id and text one stays. Rows without
    an id and texts without words all stay.
    """
    marked = docs.withColumn("_mark", F.xxhash64(text))
    key = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.col("_mark").alias("mark")))
    found = near_duplicates(marked.select(key.alias("key"), F.col(text).alias("text")), size, percent, "key", "text")
    found = found.filter("n_shingles > 0").groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("rows"))
    found = materialize(found)
    columns = [F.col("doc_id.id").alias(doc_id), F.col("doc_id.mark").alias("_mark")]
    dropped = found.filter("doc_id != component_id").select(columns)
    repeated = found.filter("doc_id = component_id and rows > 1").select(columns)
    kept = join_checked(marked, dropped, dropped.columns, "left_anti")
    return one_of_each(kept, repeated).select(*docs.columns)
