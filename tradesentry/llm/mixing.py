"""Mixing sources to target weights as a minimum-cost flow.

Documents are aggregated by the set of sources they belong to. Each set can
give its words once for nothing and again at a rising cost, and each source
asks for its target. A minimum-cost flow between the two, small whatever the
number of documents, says how many words every set gives. Every document of a
set is then taken as often as the whole part of that says, and the rest is
filled with documents in the order of a seeded hash.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.llm.tables import join_checked, materialize, small_batches
from tradesentry.llm.words import texts

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Times a document may be taken at most.
REPEATS = 3
#: Parts into which a set's documents fall by their hash; only one of them is ordered by row.
PARTS = 1024


def word_count(text: str) -> Column:
    """Words of column ``text``; null has none."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([n for some in texts(column) for n in some.n_words.tolist()], pa.int64())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(F.col(text))


def _ordered(sources) -> list[str | None]:
    """Sources by code point, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; what a source cannot fill is shared among the others."""
    names = _ordered(sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, found = float(sum(sizes.values())), {}
    while open_ := [s for s in names if s not in found]:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > repeats * sizes[s]]
        if not full:
            return found | share
        for s in full:
            found[s] = float(repeats * sizes[s])
            left -= found[s]
    return found


def route(supply: dict[frozenset, int], wanted: dict[str | None, int], repeats: int = REPEATS) -> dict[frozenset, int]:
    """Words that each set of sources gives, at minimum cost.

    The first use of a word costs nothing, the n-th n - 1. Words go along the
    cheapest path with capacity left, possibly taking back earlier choices,
    until every source has its target or no path is left.
    """
    capacity: dict = defaultdict(dict)
    cost: dict = {}

    def edge(a, b, words: int, price: int) -> None:
        capacity[a][b] = words
        capacity[b].setdefault(a, 0)
        cost[a, b], cost[b, a] = price, -price

    for group, words in supply.items():
        for n in range(repeats):
            edge("all", (group, n), words, n)
            edge((group, n), (group,), words, 0)
        for source in group:
            edge((group,), ("source", source), repeats * words, 0)
    for source, words in wanted.items():
        edge(("source", source), "mix", words, 0)
    while True:
        best, came, queue = {"all": 0}, {}, ["all"]
        while queue:
            a = queue.pop(0)
            for b, room in capacity[a].items():
                if room > 0 and best[a] + cost[a, b] < best.get(b, math.inf):
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if "mix" not in came:
            return {g: sum(words - capacity["all"][g, n] for n in range(repeats)) for g, words in supply.items()}
        path = ["mix"]
        while path[-1] != "all":
            path.append(came[path[-1]])
        steps = [(path[i + 1], path[i]) for i in range(len(path) - 1)]
        flow = min(capacity[a][b] for a, b in steps)
        for a, b in steps:
            capacity[a][b] -= flow
            capacity[b][a] += flow


def _part(doc_id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(PARTS))


def plan(sized: DataFrame, seed: int = 11, repeats: int = REPEATS, weights: tuple[int, ...] = WEIGHTS):
    """Plan a mix of materialized rows ``(doc_id, sources, size)``, ``sources`` being an array.

    Returns two small tables, and the sizes and targets of the sources. Per
    set of sources and part of it: ``(sources, part, copies)``. Per document
    of the part in which the filling ends: ``(doc_id, more)``.
    """
    spark = sized.sparkSession
    sized = sized.withColumn("part", _part("doc_id", seed))
    parts = materialize(sized.groupBy("sources", "part").agg(F.sum("size").alias("words")))
    supply = {frozenset(r[0]): r[1] for r in parts.groupBy("sources").agg(F.sum("words")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for group, words in supply.items():
        for source in group:
            sizes[source] += words
    goal = targets(dict(sizes), weights, repeats)
    given = route(supply, {s: round(x) for s, x in goal.items()}, repeats)
    rows = [(_ordered(g), given[g] // w if w else 1, given[g] % w if w else 0) for g, w in supply.items()]
    whole = spark.createDataFrame(rows, "sources array<string>, whole bigint, rest bigint")
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("part")) - F.col("words")
    parts = parts.withColumn("before", before).join(F.broadcast(whole), "sources")
    filled = (F.col("before") + F.col("words") <= F.col("rest")) & (F.col("rest") > 0)
    parts = parts.withColumn("copies", F.col("whole") + filled.cast("long"))
    parts = materialize(parts.withColumn("last", ~filled & (F.col("before") < F.col("rest"))))
    last = parts.filter("last").select("sources", "part", (F.col("rest") - F.col("before")).alias("missing"))
    ends = sized.join(F.broadcast(last), ["sources", "part"])
    running = Window.partitionBy("sources", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    taken = F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0))
    more = ends.filter("size > 0").withColumn("taken", taken).filter("taken - size / 2 <= missing")
    more = materialize(more.select("doc_id", F.lit(1).alias("more")).distinct())
    return parts.select("sources", "part", "copies"), more, dict(sizes), goal


def copies(rows: DataFrame, planned: tuple, seed: int = 11) -> DataFrame:
    """Add ``copies`` to rows that have ``doc_id`` and ``sources``."""
    parts, more = planned[:2]
    rows = join_checked(rows.withColumn("part", _part("doc_id", seed)), parts, ["sources", "part"], "left")
    rows = join_checked(rows, more, "doc_id", "left")
    return rows.withColumn("copies", F.coalesce("copies", F.lit(0)) + F.coalesce("more", F.lit(0))).drop("part", "more")


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Materialized ``(doc_id, sources, size)`` of documents that have one source each, null being one."""
    columns = [F.col(doc_id).alias("doc_id"), F.array(source).alias("sources"), word_count(text).alias("size")]
    return materialize(small_batches(docs).select(*columns))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix has them: a document taken twice is there twice, one not taken is gone.

    Documents without words stay in as often as their source is taken whole.
    Documents without an id are drawn like one document.
    """
    planned = plan(sized(docs, doc_id, text, source))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.array(source).alias("sources"))
    taken = copies(rows, planned).filter("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
