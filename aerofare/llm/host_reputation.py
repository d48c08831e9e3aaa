"""URL filtering by host reputation, learned from labelled pages with shrinkage.

A host with three good pages is not yet a good host. Its rate of good pages is shrunk towards
that of its registered domain, the domain's towards that of its suffix, and the suffix's towards
the rate of all pages. On each level the prior is a beta distribution whose strength is
estimated from how much the units of that level differ (method of moments on beta-binomial
counts). A host passes if the lower bound of its posterior is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.llm.graph import kept

#: Second-level names under which country registries hand out domains, as in example.co.uk.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    tail = F.substr(rest, F.length(host) + 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.regexp_extract(tail, r"^[^?#]*", 0)
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit("")))


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix under which it is registered."""
    labels = F.split(host, r"\.")
    count = F.size(labels)
    second = F.when(count >= 3, F.element_at(labels, -2)).otherwise("")
    shared = second.isin(*SHARED_SECOND_LEVELS) & (F.length(F.element_at(labels, -1)) == 2)
    size = F.least(F.when(shared, 2).otherwise(1), count)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(count - n + 1, F.lit(1)), F.least(n, count)), ".")
    return tail(size + 1), tail(size)


def shrunk_rates(units: DataFrame) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` of each unit's rate.

    ``units`` has its counts n and good, and its parent's posterior mean ``above``. The prior's
    strength is one number for the level: with s2 the mean squared distance of the units' counts
    from what their parents' rates lead to expect, the correlation rho of two pages of one unit
    solves s2 = sum m (1 - m) n (1 + (n - 1) rho), and the strength is 1 / rho - 1.
    """
    m = F.col("above")
    variance = m * (1 - m)
    sums = units.agg(
        F.sum((F.col("good") - F.col("n") * m) ** 2 - variance * F.col("n")).alias("excess"),
        F.sum(variance * F.col("n") * (F.col("n") - 1)).alias("room"))
    found = F.coalesce(F.try_divide("excess", "room"), F.lit(0.5))
    rho = F.least(F.greatest(found, F.lit(0.001)), F.lit(0.9))
    strength = sums.select(1 / rho - 1).scalar()
    return units.withColumn("strength", strength).select(
        "*", (m * F.col("strength") + F.col("good")).alias("alpha"),
        ((1 - m) * F.col("strength") + F.col("n") - F.col("good")).alias("beta")).drop("strength")


def host_posteriors(pages: DataFrame) -> DataFrame:
    """Posterior of each host's rate of good pages, from ``pages`` (host, good: 0, 1 or null).

    Returns host, n (labelled pages), alpha and beta. A host without labelled pages gets its prior.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = kept(pages.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    ).withColumns({"domain": domain, "suffix": suffix}))
    count = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = count(hosts, "domain", "suffix")
    suffixes = count(domains, "suffix")
    overall = suffixes.agg((F.sum("good") + 1) / (F.sum("n") + 2)).scalar()
    mean = (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("above")
    suffixes = shrunk_rates(suffixes.withColumn("above", overall))
    domains = shrunk_rates(domains.join(suffixes.select("suffix", mean), "suffix"))
    hosts = shrunk_rates(hosts.join(domains.select("domain", mean), "domain"))
    return hosts.select("host", "n", "alpha", "beta")


def lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Posterior mean less ``z`` posterior standard deviations."""
    total = alpha + beta
    return alpha / total - z * F.sqrt(alpha * beta / (total * total * (total + 1)))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
               least_rate: float = 0.7, z: float = 1.645) -> DataFrame:
    """Allow or block each row of ``pages`` (page_id, url) by a rule or its host's reputation.

    ``outcomes`` has page_id and good (0/1) for the labelled pages; a page labelled more than once
    counts as good only if all its labels are, and null labels are ignored. ``rules`` are
    (verdict, host, path), and the longest that fits decides. Else a host is allowed if the lower
    bound of its rate of good pages reaches ``least_rate``; one without labelled pages is judged
    by what its domain and suffix lead to expect. Null URLs and those without ``://`` have an
    empty host and path, and count as one host.

    Returns one row per page: page_id, host, path, rule, verdict, and the bound as ``reputation``.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    good = outcomes.where("page_id is not null and good is not null").groupBy("page_id").agg(
        F.min("good").alias("good"))
    hosts = host_posteriors(placed.join(good, "page_id", "left")).select(
        "host", lower_bound(F.col("alpha"), F.col("beta"), z).alias("reputation"))
    return placed.join(hosts, "host").withColumn(
        "_rule", fitting_rule(F.col("host"), F.col("path"), rules)
    ).select(
        "page_id", "host", "path", F.col("_rule")["rule"].alias("rule"),
        F.coalesce(F.col("_rule")["verdict"],
                   F.when(F.col("reputation") >= least_rate, "allow").otherwise("block")).alias("verdict"),
        "reputation")
