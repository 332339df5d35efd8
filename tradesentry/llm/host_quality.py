"""Quality rules judged by host as well as by document.

Each document is measured and held against simple rules. The failures are
counted by host, and each host's failure rate is drawn towards the rate that
hosts have in general: a beta prior fitted to all hosts counts as that many
earlier documents, so a host with few documents is not condemned by one of
them. Documents of a host whose rate stays too high are rejected too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import join_checked, materialize, small_batches
from tradesentry.llm.words import WordHasher, shingles, texts

#: Fewest words of a document, and the largest share (in percent) of its words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED = 50
#: Failure rate, after shrinking, above which a host's documents are rejected.
MAX_HOST_FAILURES = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(windows: np.ndarray) -> int:
    """Words that lie in three-word windows found more than once."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(windows) + 2, bool)
    for at in np.flatnonzero(np.isin(windows, twice)):
        covered[at : at + 3] = True
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(column: pa.Array) -> pa.Array:
    """The measures of each text."""
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    hasher, found = WordHasher(), {name: [] for name in MEASURES}
    for some in texts(column):
        found["n_words"].append(some.n_words)
        # Code points of a word: its bytes but those that continue a character.
        points = np.concatenate(([0], np.cumsum((some.data & 0xC0) != 0x80)))
        chars = np.concatenate(([0], np.cumsum(points[some.ends] - points[some.starts])))
        found["word_chars"].append(np.diff(chars[some.first_word]))
        symbols = np.concatenate(([0], np.cumsum(symbol[some.data])))
        found["n_symbols"].append(np.diff(symbols[some.bounds]))
        found["n_repeat_words"].append([_repeated(w) for w in shingles(hasher(some), some.first_word, 3)])
        whole = some.data.tobytes()
        edges = some.bounds.tolist()
        lines = [_repeated_lines(whole[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        found["n_dup_lines"].append(lines)
    arrays = [pa.array(np.concatenate(found[n]) if found[n] else [], pa.int64()) for n in MEASURES]
    return pa.StructArray.from_arrays(arrays, list(MEASURES))


def measures(text: str) -> Column:
    """A struct of the measures of column ``text``; null counts as empty."""

    def run(column: pa.Array) -> pa.Array:
        return measure(column)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<" + ", ".join(f"{n}: bigint" for n in MEASURES) + ">")(F.col(text))


def fails(m: str = "m") -> Column:
    """Whether measures ``m`` break a rule of the document itself."""
    words = F.col(f"{m}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED * words)


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rates of hosts from ``(host, failed)``: ``(host, n_docs, n_failed, rate)``, ``rate`` shrunk.

    The prior has the hosts' mean rate, and as much weight as fits the
    spread of their rates beyond what chance gives. Documents without a host
    have no part in it.
    """
    counts = judged.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    counts = materialize(counts)
    mean = F.sum("n_failed") / F.sum("n_docs")
    rates = F.col("n_failed") / F.col("n_docs")
    fit = counts.agg(mean.alias("mean"), F.var_pop(rates).alias("spread"), F.avg(1 / F.col("n_docs")).alias("chance"))
    fit = fit.first()
    m = fit["mean"] or 0.0
    between = max((fit["spread"] or 0.0) - m * (1 - m) * (fit["chance"] or 0.0), 1e-6)
    weight = max(m * (1 - m) / between - 1, 1.0)
    return counts.withColumn("rate", (F.col("n_failed") + m * weight) / (F.col("n_docs") + weight))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """A verdict on each document: ``(doc_id, host, measures, base_failed, host_rate, kept)``.

    ``base_failed`` tells whether the document breaks a rule itself; ``kept``
    is false then, and also where the host's rate is too high. A null text
    counts as empty and fails; a document without a host is judged by its own
    rules alone; repeated rows are judged alike.
    """
    own = small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measures(text).alias("m"))
    own = materialize(own.select("doc_id", "host", "m.*", fails().alias("base_failed")))
    rates = host_rates(own.select("host", F.col("base_failed").alias("failed")))
    rates = materialize(rates.select("host", F.col("rate").alias("host_rate")))
    good_host = F.coalesce(F.col("host_rate") <= MAX_HOST_FAILURES, F.lit(True))
    return join_checked(own, rates, "host", "left").withColumn("kept", ~F.col("base_failed") & good_host)


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` without the rejected documents; measures them again rather than moving texts."""
    marked = small_batches(docs).select(F.struct("*").alias("row"), F.col(host).alias("host"), measures(text).alias("m"))
    judged = marked.select("host", fails().alias("failed"))
    bad = materialize(host_rates(judged).filter(F.col("rate") > MAX_HOST_FAILURES).select("host"))
    return join_checked(marked.filter(~fails()), bad, "host", "left_anti").select("row.*")
