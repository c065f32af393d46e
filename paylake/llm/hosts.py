"""Judging urls by rules first and by the reputation of their host otherwise.

Reputation comes from labelled pages.  A host with few labels borrows from its
registered domain, that from its suffix, and that from all labels: at each level
the parent's estimate is the mean of a beta prior, whose weight is itself
estimated from how much the rates of siblings really differ.  A page is allowed
when the lower bound of its host's posterior reaches a limit.

Everything is built-in column expressions.  A null url, or one without "://", has
an empty host and path, fits no rule and is judged by the prior of all labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The text after the first "://" up to "/", "?", "#" or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def levels(host: Column, shared: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host without its port.

    The suffix is the last label, or the longest of ``shared`` suffixes of several labels under
    which others register names; the domain has one label more.
    """
    name = F.regexp_replace(host, r":\d*$", "")
    suffix = F.substring_index(name, ".", -1)
    domain = F.substring_index(name, ".", -2)
    for one in sorted(shared, key=lambda s: s.count(".")):
        under = (name == one) | name.endswith("." + one)
        suffix = F.when(under, F.lit(one)).otherwise(suffix)
        domain = F.when(under, F.substring_index(name, ".", -(one.count(".") + 2))).otherwise(domain)
    return domain, suffix


def _prior_weight(children: DataFrame, parent_rate: Column, most: float = 1000.0) -> float:
    """How many labels the parent's rate is worth: small where siblings differ, large where they agree.

    The excess of the children's squared deviations over what chance alone would give measures their
    real spread (method of moments).  One row reaches the driver.
    """
    n, noise = F.col("n"), parent_rate * (1 - parent_rate)
    spread, chance, total, noises = children.select(
        F.sum(n * F.pow(F.col("good") / n - parent_rate, 2)), F.sum(noise), F.sum(n), F.sum(n * noise)).first()
    if not total or not noises:
        return most
    excess = max((spread - chance) / total, 0.0)
    mean_noise = noises / total
    return float(min(max(mean_noise / excess - 1, 1.0), most)) if excess * (most + 1) > mean_noise else most


def host_reputation(outcomes: DataFrame, shared: Sequence[str] = (), z: float = 1.64) -> DataFrame:
    """(host, bound) for every host with labelled pages, plus domain and suffix rows for hosts without.

    ``outcomes`` has the columns host and good (1 or 0; null is ignored).  Rows are named by level:
    host, domain, suffix or all, with the posterior mean, its weight and its lower bound.
    """
    domain, suffix = levels(F.col("host"), shared)
    hosts = (outcomes.where("good is not null").groupBy("host")
             .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
             .withColumns({"domain": domain, "suffix": suffix}))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    rate = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    out = None
    above = None
    for level, key in (("suffix", "suffix"), ("domain", "domain"), ("host", "host")):
        keys = list(dict.fromkeys([key, *({"suffix": [], "domain": ["suffix"], "host": ["domain"]}[level])]))
        own = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        own = (own.withColumn("parent", F.lit(rate)) if above is None
               else own.join(above, keys[-1]))
        weight = _prior_weight(own, F.col("parent"))
        a = F.col("good") + weight * F.col("parent")
        b = F.col("n") - F.col("good") + weight * (1 - F.col("parent"))
        mean = a / (a + b)
        rows = own.select(F.lit(level).alias("level"), F.col(key).alias("name"), mean.alias("mean"),
                          (mean - z * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bound"))
        above = rows.select(F.col("name").alias(key), F.col("mean").alias("parent"))
        out = rows if out is None else out.unionByName(rows)
    spread = (rate * (1 - rate) / ((total["n"] or 0) + 3)) ** 0.5
    return out.unionByName(outcomes.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit("").alias("name"), F.lit(rate).alias("mean"),
        F.lit(rate - z * spread).alias("bound")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], shared: Sequence[str] = (),
               least: float = 0.5) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url): host, path, the rule that fits and the verdict.

    The longest fitting rule decides.  Without one, a page is allowed if the bound of its host, or
    of the nearest level with labels, is ``least`` or more.
    """
    reputation = host_reputation(outcomes, shared)
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == one.host) | host.endswith("." + one.host)) & path.startswith(one.path)
        rule = F.when(fits, F.lit(one.host + one.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(one.verdict)).otherwise(verdict)
    out = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    domain, suffix = levels(host, shared)
    out = out.withColumns({"rule": rule, "decided": verdict, "domain": domain, "suffix": suffix})
    everyone = reputation.where("level = 'all'").first()["bound"]
    for level in ("host", "domain", "suffix"):
        known = reputation.where(F.col("level") == level).select(
            F.col("name").alias(level), F.col("bound").alias(f"{level}_bound"))
        out = out.join(known, level, "left")
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(everyone))
    return out.select(
        F.col("page_id").cast("long"), "host", "path", "rule",
        F.coalesce("decided", F.when(bound >= least, "allow").otherwise("block")).alias("verdict"),
        bound.alias("reputation"))
