"""Address filter for web pages: fixed rules first, then the reputation of the host.

A host's reputation is the share of its pages that turned out good. Few pages say little, so each
host borrows from its registered domain, the domain from its public suffix and the suffix from all
pages: every level is a beta-binomial group whose prior is centred on the level above, with a
strength estimated from how much the groups differ. A page is let in when even a cautious bound on
its host's posterior is good enough. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_folder, write_and_reload

#: (host, path, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Public suffixes of more than one label; any other host's suffix is its last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_columns(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits an address, as host and path, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for h, p, _ in ordered]

    def pick(values: list[str]) -> Column:
        return F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)])

    return pick([h + p for h, p, _ in ordered]), pick([v for *_, v in ordered])


def name_levels(pages: DataFrame) -> DataFrame:
    """Add the registered domain and public suffix of column host."""
    labels = F.split("host", r"\.")
    long = reduce(lambda a, s: a | (F.col("host") == s) | F.col("host").endswith(f".{s}"), LONG_SUFFIXES, F.lit(False))
    size = F.when(long, 2).otherwise(1)

    def tail(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    return pages.withColumn("suffix", tail(size)).withColumn("domain", tail(size + 1))


def host_posteriors(pages: DataFrame) -> DataFrame:
    """Posterior alpha and beta of every host; columns host, domain, suffix, outcome.

    A host without a labelled page has the posterior of its domain, or else of its suffix; both are
    null if these have none either. Pages are summed to hosts before anything moves on. The strength of each level's prior comes from
    the method of moments: the spread of group means around their priors beyond what chance gives.
    """
    hosts = pages.groupBy("suffix", "domain", "host").agg(
        F.count("outcome").alias("n"), F.coalesce(F.sum("outcome"), F.lit(0.0)).alias("good"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.5
    above = None
    for level in LEVELS:
        keys = list(LEVELS[: LEVELS.index(level) + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            groups = groups.select("*", F.lit(overall).alias("prior"), *[F.lit(None).cast("double").alias(c) for c in ("alpha", "beta")])
        else:
            groups = groups.join(above.withColumn("prior", F.col("alpha") / (F.col("alpha") + F.col("beta"))), keys[:-1])
        noise, n = F.col("prior") * (1 - F.col("prior")), F.col("n")
        spread = groups.where("n > 0").agg(F.sum(n * F.pow(F.col("good") / n - F.col("prior"), 2) - noise).alias("extra"),
                            F.sum(noise * (n - 1)).alias("room")).first()
        alike = min(max((spread.extra or 0) / spread.room if spread.room else 0.0, 1e-3), 0.99)
        strength = 1 / alike - 1
        above = groups.select(
            *keys, F.when(n > 0, F.col("prior") * strength + F.col("good")).otherwise(F.col("alpha")).alias("alpha"),
            F.when(n > 0, (1 - F.col("prior")) * strength + n - F.col("good")).otherwise(F.col("beta")).alias("beta"))
    return above


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, least: float = 0.6,
                deviations: float = 1.645, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every page's address.

    ``pages`` has a column ``outcome``: 1 for a good page, 0 for a bad one, null where unknown. The
    longest fitting rule decides; without one, a page is blocked when its host's posterior mean less
    ``deviations`` standard deviations is below ``least``. A host without a labelled page is judged
    by its registered domain, or else by its public suffix; without labels there it is allowed, as
    nothing speaks against it. Null or odd addresses have the empty host. Repeated
    rows and null ids give a row each, an empty table gives no rows, other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col("outcome").cast("double").alias("outcome"))
    rows = name_levels(write_and_reload(rows, f"{run_folder(pages.sparkSession, 'host_reputation')}/pages"))
    a, b = F.col("alpha"), F.col("beta")
    bound = a / (a + b) - deviations * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    known = host_posteriors(rows).select(F.col("host").alias("known_host"), bound.alias("bound"))
    rule, verdict = rule_columns(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bound") < least, "block").otherwise("allow")
    return rows.join(known, F.col("host") == F.col("known_host"), "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bound")


def page_outcome(html: Column) -> Column:
    """1 if a page's visible text reads as prose, 0 if it is clutter, null without text.

    Clutter is text in which marks such as ``#``, ``*`` or ``|`` make up over a hundredth of all
    characters, or in which capitals outnumber small letters.
    """
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    size = F.char_length(F.regexp_replace(text, r"\s+", ""))
    marks = F.char_length(F.regexp_replace(text, r"[^#*$%|]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^A-Z]+", ""))
    return F.when(size > 0, ((100 * marks <= size) & (2 * capitals <= size)).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages; outcomes are read off the pages' own text."""
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages.withColumn("outcome", page_outcome(F.col("html"))))
