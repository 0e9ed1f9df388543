"""URL filter: fixed rules, and the reputation of hosts for all other pages.

Pages with a known outcome (good or bad) give each host a number of bad pages. A host with few
pages says little by itself, so its rate is shrunk towards that of its registered domain, which
is shrunk towards its suffix, and that towards the rate of all pages. On each level the rates are
taken as draws from a beta distribution around the level above; how strongly they are drawn in
follows from how far they scatter beyond what chance explains (empirical Bayes). A host without
known pages has the rate of its registered domain or else of its suffix. A page is blocked if even the
lower bound of that rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import table
from starlens.session import pin

#: Host and path prefix of each rule with its verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Suffixes of more than one label under which names are registered. Pass a longer list for a crawl
#: of more countries.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
            "co.kr", "com.cn", "com.tw", "com.hk", "com.sg", "co.in", "co.id", "co.il", "co.za", "com.tr", "com.br",
            "com.ar", "com.mx", "com.pl", "com.ua")
MAX_BAD = 0.3
BOUND = 1.645  # standard deviations: one-sided, 95 %


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case;
    empty without `://` and for NULL."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty without `://` and for NULL."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does. A rule fits its host
    and all subdomains if the path starts with its prefix. Of equally long rules the one with the
    longer host wins."""
    text = verdict = F.lit(None).cast("string")
    for name, prefix, result in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        text = F.when(fits, F.lit(name + prefix)).otherwise(text)
        verdict = F.when(fits, F.lit(result)).otherwise(verdict)
    return text, verdict


def _spread(rows: DataFrame) -> Column:
    """Weight of the level above, in pages, for rows with `n`, `bad` and `mean` (the rate above):
    by the method of moments for the beta-binomial distribution, from 1 to 1000."""
    chance = F.col("mean") * (1 - F.col("mean"))
    excess = F.sum((F.col("bad") - F.col("n") * F.col("mean")) ** 2 - F.col("n") * chance)
    most = F.sum(F.col("n") * (F.col("n") - 1) * chance)
    alike = F.least(F.greatest(F.when(most > 0, excess / most).otherwise(F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
    return rows.agg(F.coalesce(1 / alike - 1, F.lit(999.0))).scalar()


def _shrunk(rows: DataFrame) -> DataFrame:
    """Add the posterior `rate` and its lower bound, `lowest`, to rows as for `_spread`."""
    weight = _spread(rows)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + 1))
    return (rows.withColumn("pages", F.col("n") + weight)
            .withColumn("rate", (F.col("bad") + weight * F.col("mean")) / F.col("pages"))
            .withColumn("lowest", F.col("rate") - BOUND * deviation))


def with_levels(hosts: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """Add the `suffix` of each `host`, which is its last label or the longest of `suffixes` that it
    ends with, and its registered `domain`, which has one label more.

    User names, ports and a final dot don't count. An IP address is a domain of its own, and all addresses
    share the suffix `*`."""
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), r"\.?(:[0-9]*)?$", "")
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    for labels in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        end = F.substring_index(name, ".", -labels)
        known = end.isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix = F.when(known, end).otherwise(suffix)
        domain = F.when(known, F.substring_index(name, ".", -labels - 1)).otherwise(domain)
    address = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    return hosts.withColumn("domain", F.when(address, name).otherwise(domain)).withColumn(
        "suffix", F.when(address, F.lit("*")).otherwise(suffix))


def host_reputation(outcomes: DataFrame, wanted: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """`host`, `rate` (expected share of bad pages) and `lowest` (its lower bound) of each different
    host of `wanted`, from `outcomes` (host, bad); rows with a NULL in either are left out. Both
    come from the nearest of host, registered domain and suffix that has outcomes, and are NULL if
    none has."""
    hosts = outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = pin(with_levels(hosts, suffixes))
    total = hosts.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).scalar()
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = pin(_shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("mean", total)).select("suffix", "rate", "lowest"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(by_suffix.select("suffix", F.col("rate").alias("mean")), "suffix")
    domains = pin(_shrunk(domains).select("domain", "rate", "lowest"))
    own = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("mean")), "domain"))
    found = with_levels(wanted.select("host").distinct(), suffixes)
    for level, known in (("host", own), ("domain", domains), ("suffix", by_suffix)):
        found = found.join(known.select(level, F.struct("rate", "lowest").alias(f"by_{level}")), level, "left")
    nearest = F.coalesce("by_host", "by_domain", "by_suffix")
    return found.select("host", nearest["rate"].alias("rate"), nearest["lowest"].alias("lowest"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, url_col: str = "url", id_col: str = "page_id",
                rules=RULES, max_bad: float = MAX_BAD, suffixes=SUFFIXES) -> DataFrame:
    """`id`, `host`, `path`, `rule`, `verdict` and `bad_rate` of every row of `pages`.

    The rule's verdict stands; without a rule the host's reputation decides. Hosts without a known
    outcome on any level, also the empty one of NULL and broken URLs, are allowed. Repeated rows are kept."""
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lowest") > max_bad, "block").otherwise("allow")
    return rows.join(host_reputation(outcomes, rows, suffixes), "host", "left").select(
        "id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), F.col("rate").alias("bad_rate"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict and bad_rate.

    The outcome of a page is the quality label of its document, whose number is the second part
    of the URL's path."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), "^/[^/]*/([0-9]{1,18})", 1)
    numbered = pages.select(url_host(F.col("url")).alias("host"), F.when(number != "", number).try_cast("long").alias("doc_id"))
    labels = table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    outcomes = numbered.join(labels, "doc_id").select("host", "bad")
    return judge_pages(pages, outcomes).withColumnRenamed("id", "page_id")
