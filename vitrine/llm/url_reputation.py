"""URL filter: explicit rules first, then the host's reputation by empirical Bayes.

Labelled pages give a host bad and good outcomes. Few outcomes say little, so a host's rate is
shrunk towards that of its registered domain, the domain's towards its suffix and the suffix's
towards all pages. How strongly follows from how much the rates at a level really differ. A
host is blocked when even the lower bound of its bad rate is too high.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import saved, table

#: (verdict, host, path): each covers the host and its subdomains, and paths that start so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
MAX_BAD_RATE = 0.5
BOUND_DEVIATIONS = 1.645
_HOST = r"^[^/?#]*"
#: Common suffixes of several labels, in the notation of the public suffix list. Pass the rules
#: of the whole list for pages from everywhere.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.br", "org.br", "net.br", "gov.br", "com.au", "net.au", "org.au", "edu.au",
            "co.jp", "ne.jp", "or.jp", "ac.jp", "co.nz", "org.nz", "co.za", "org.za", "co.in", "org.in", "co.kr", "or.kr", "com.cn",
            "org.cn", "com.tw", "com.hk", "com.sg", "com.my", "co.id", "co.th", "com.ar", "com.mx", "com.co", "com.pe", "com.tr",
            "com.ua", "com.pl", "co.il")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host with A-Z in lower case, the path without query and fragment. Both
    are empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, _HOST, 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, _HOST + r"([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls."""
    name = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name = F.when(fits, F.lit(domain + start)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def split_host(host: str, suffixes: Collection[str]) -> tuple[str, str]:
    """(registered domain, suffix) by the rules of a public suffix list, with ``*.`` for any label
    and ``!`` for exceptions. Without a fitting rule the last label is the suffix; a host that is
    a suffix is its own domain."""
    labels, first = host.split("."), -1
    for i in range(len(labels)):
        name, rest = ".".join(labels[i:]), ".".join(labels[i + 1:])
        if "!" + name in suffixes:
            first = i + 1
            break
        if name in suffixes or "*." + rest in suffixes:
            first = i
            break
    first %= len(labels)
    return ".".join(labels[max(first - 1, 0):]), ".".join(labels[first:])


def _strength(groups: DataFrame, prior: str) -> float:
    """Pseudo-outcomes that a prior rate is worth, by the method of moments: many if the groups'
    rates differ no more than chance allows, few if they differ widely."""
    n, p = F.col("n"), F.col(prior)
    s, total, squares, count = groups.where("n > 0").agg(
        F.sum(n * (F.col("bad") / n - p) ** 2 / (p * (1 - p))), F.sum(n), F.sum(n * n), F.count("*")).first()
    if not total or total <= count:
        return 100.0
    overlap = (s - count) / max(total - count, 1e-9)
    return min(max(1 / max(overlap, 1e-4) - 1, 1.0), 10_000.0)


def host_reputation(hosts: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(host, bad_rate, low_rate) from (host, n, bad): the shrunk rate and its lower bound. A
    host without labelled pages has the rate of its domain."""
    rules = frozenset(suffixes)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_host(h, rules) for h in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([p[i] for p in parts], pa.string()) for i in (0, 1))],
                                             ["host", "n", "bad", "domain", "suffix"])
    level = saved(hosts.select("host", F.col("n").cast("long"), F.col("bad").cast("long"))
                  .mapInArrow(split, "host string, n long, bad long, domain string, suffix string"))
    bad, n = level.agg(F.sum("bad"), F.sum("n")).first()
    rates = level.select("suffix").distinct().withColumn("rate", F.lit(((bad or 0) + 1) / ((n or 0) + 2)))
    above = "suffix"
    for name in ("suffix", "domain", "host"):
        keys = list(dict.fromkeys([name, above]))
        groups = level.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(rates, above)
        worth = _strength(groups, "rate")
        rates = saved(groups.select(
            name, ((F.col("bad") + worth * F.col("rate")) / (F.col("n") + worth)).alias("rate"),
            (F.col("n") + worth).alias("weight")))
        above = name
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rates.select("host", F.col("rate").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("rate") - BOUND_DEVIATIONS * spread).alias("low_rate"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               max_bad_rate: float = MAX_BAD_RATE, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict, with the host's bad rate.

    ``outcomes`` has (page_id, bad 0 or 1); pages without one, or with a null one, still get a
    verdict. ``rules`` is a short policy list; ``suffixes`` are public suffix rules. Pages without
    a host share the empty host.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = parts.join(judged, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    rule, decision = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("low_rate") > max_bad_rate, "block").otherwise("allow")
    return parts.join(host_reputation(hosts, suffixes), "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, learned).alias("verdict"), "bad_rate")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every url of ``pages``. A page is bad if the label with its number says toxic
    or of low quality."""
    outcomes = table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"),
        ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    return judge_urls(table(spark, folder, "pages"), outcomes)
