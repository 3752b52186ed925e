"""URL filtering by rules and by the reputation of hosts.

A host's rate of bad pages is estimated by empirical Bayes: few labelled pages
say little about a host, so its rate is drawn towards that of its registered
domain, which is drawn towards that of its suffix, and that towards the overall
rate. Each step is a beta-binomial prior whose weight, in pages, comes from how
much the rates differ at that level. A host is blocked when even the lower bound
of its posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables

#: Suffixes of two labels under which names are registered.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za")

#: (verdict, host, path prefix)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty if there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host, and the suffix it is registered under."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*DOUBLE_SUFFIXES), 2).otherwise(1)
    suffix = F.when(labels == 2, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), suffix


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written like ``net/``, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for kind, name, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame) -> DataFrame:
    """Turn ``pages``, ``bad`` and the parent's rate ``prior`` into a posterior ``rate`` and its ``weight``.

    The prior's weight is fitted by moments: the more the groups' rates scatter
    around their priors beyond chance, the less a prior weighs.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / (F.col("pages") * spread)
    row = groups.where((F.col("pages") > 0) & (spread > 0)).agg(F.sum(excess).alias("x"), F.count("*").alias("k"), F.sum("pages").alias("n")).first()
    alike = ((row.x or 0) - row.k) / max(1, (row.n or 0) - row.k)
    weight = 1 / min(0.5, max(1e-4, alike)) - 1
    total = F.col("pages") + weight
    return groups.withColumn("rate", (F.col("bad") + weight * F.col("prior")) / total).withColumn("weight", total)


def host_rates(outcomes: DataFrame) -> DataFrame:
    """Posterior rates per host from outcomes ``(host, bad)``; a null outcome only makes a host known.

    Returns ``host``, ``pages`` (with an outcome), ``rate`` and ``weight``.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = tables.store(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "bad"), "hosts")
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0) + 0.5) / ((total.pages or 0) + 1)
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix")
    domains = _shrunk(domains)
    return _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain")).select("host", "pages", "rate", "weight")


def judge(pages: DataFrame, outcomes: DataFrame, rules=RULES, most_bad: float = 0.25, deviations: float = 1.64, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL.

    ``outcomes`` has the page id and ``bad`` (1 or 0). A fitting rule decides;
    else a page is blocked if its host's rate of bad pages exceeds ``most_bad``
    by ``deviations`` posterior standard deviations. Returns the id column,
    ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate``. Null
    URLs and those without ``://`` form one host without a name. Rows with a
    repeated id are each judged; columns not named are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.groupBy(F.col(id_column).alias("page_id")).agg(F.max("bad").cast("long").alias("bad"))
    rates = host_rates(pages.join(known, "page_id", "left").select("host", "bad"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    bound = F.col("rate") - deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    earned = F.when(bound > most_bad, "block").otherwise("allow")
    return pages.join(rates, "host").select(F.col("page_id").alias(id_column), "host", "path", rule.alias("rule"), F.coalesce(verdict, earned).alias("verdict"), F.col("rate").alias("bad_rate"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all ``pages``; a page is bad if the label with its id is toxic or of low quality."""
    labels = tables.read(spark, root, "labels")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    return judge(tables.read(spark, root, "pages"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
