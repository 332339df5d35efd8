"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the beginning of a path. It fits its host and all
subdomains. Each URL is expanded into the expressions that could fit it:
every suffix of its host with every beginning of its path that is as long as
some rule's. These are joined with the rules on the first digits of a digest,
the full digests confirm the match, and the longest fitting rule decides. The
work per URL depends on the URL, not on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import few, materialize

#: Hex digits of a digest on which URLs and rules meet.
SHORT = 8


def host_of(url: str) -> Column:
    """The text between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """The text between the host and a ``?``, a ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: str, path: str, lengths: list[int]) -> Column:
    """Every host suffix joined with every path beginning of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    beginnings = F.transform(fitting, lambda n: F.substring(F.col(path), F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(beginnings, lambda b: F.concat(s, b))))


def judge(
    pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """The rule and verdict for each page: ``(page_id, host, path, rule, verdict)``.

    ``rules`` has ``rule`` (such as ``example.org/news/``) and ``verdict``.
    Where no rule fits, ``rule`` is null and the verdict is ``default``; so
    are pages without a URL or with one that has no ``://``. Of equally long
    rules the last in code-point order decides, of equal rules the last
    verdict. Every row of ``pages`` gives one row, repeated ones too.
    """
    rules = rules.filter("rule is not null").select("rule", F.col("verdict").alias("ruling"))
    rules = materialize(rules.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, SHORT)))
    path_length = F.length("rule") - F.instr("rule", "/") + 1
    lengths = sorted(r[0] for r in rules.filter(F.instr("rule", "/") > 0).select(path_length).distinct().collect())
    urls = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    asked = urls.withColumn("expression", F.explode_outer(expressions("host", "path", lengths or [0])))
    asked = asked.withColumn("asked", F.sha2("expression", 256)).drop("expression")
    # Few rules go to every task, and each page is down to its best rule before rows are exchanged.
    rules = F.broadcast(rules) if few(rules) else rules
    met = asked.join(rules, F.substring("asked", 1, SHORT) == F.col("short"), "left")
    fit = F.when(F.col("asked") == F.col("digest"), F.struct(F.length("rule").alias("n"), "rule", "ruling"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(fit).alias("best"))
    return best.select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.ruling", F.lit(default)).alias("verdict")
    )
