"""URL filter: rules for hosts and paths, and learned reputations for the rest.

A host's reputation is the posterior of its share of blocked pages.  Hosts have
few labelled pages, so each starts from its registered domain, the domain from
its suffix and the suffix from all pages: every level is a beta-binomial prior
for the one below, as strong as its members are alike.  A page is blocked only
when even the lower bound of its host's blocked share is above one half.

Suffixes are those of a public suffix list given as a table; without one, a
host's suffix is its last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.joins import join_small, materialize

BLOCK_ABOVE = 0.5
BOUND_DEVIATIONS = 1.645  # one-sided 95%
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """After the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """``(rule, verdict)`` of the longest rule ``host/path`` that fits, else NULL.

    A rule fits its host, all subdomains, and paths that begin with its path.
    """
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None))


def _strength(level: DataFrame) -> float:
    """How many pages a prior counts for, from how much shares ``bad / n`` differ between members."""
    seen = level.filter("n > 0")
    n, bad, squares, members = seen.agg(F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    if not n or not 0 < bad < n or members < 2:
        return 1.0
    mean = bad / n
    spread = seen.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2))).first()[0]
    room = n - squares / n - (members - 1)
    alike = (spread / (mean * (1 - mean)) - (members - 1)) / room if room > 0 else 0.5
    alike = min(max(alike, 0.001), 0.9)
    return (1 - alike) / alike


def registered_domains(hosts: DataFrame, public_suffixes: DataFrame | None = None) -> DataFrame:
    """Add ``domain`` and ``suffix`` to distinct ``hosts``; ports do not count.

    ``public_suffixes (rule)`` holds rules as in the public suffix list: a name,
    ``*.name`` for every name below it, or ``!name`` for an exception to that.
    The longest rule that fits gives the suffix, an exception before all others.
    """
    name = F.regexp_replace("host", ":[0-9]*$", "")
    if public_suffixes is None:
        return hosts.withColumns({"domain": F.substring_index(name, ".", -2), "suffix": F.substring_index(name, ".", -1)})
    labels = F.size(F.split(name, "[.]"))
    ends = hosts.select("host", name.alias("name"), F.explode(F.sequence(F.lit(1), labels)).alias("labels"))
    end = F.expr("substring_index(name, '.', -labels)")
    above = F.expr("substring_index(name, '.', 1 - labels)")
    forms = F.array(F.struct(end.alias("rule"), F.lit(False).alias("exception"), F.col("labels")),
                    F.struct(F.concat(F.lit("*."), above).alias("rule"), F.lit(False).alias("exception"), F.col("labels")),
                    F.struct(F.concat(F.lit("!"), end).alias("rule"), F.lit(True).alias("exception"), (F.col("labels") - 1).alias("labels")))
    rules = public_suffixes.select(F.lower("rule").alias("rule")).distinct()
    found = (join_small(ends.select("host", F.inline(forms)), rules, "rule").groupBy("host")
             .agg(F.max(F.struct("exception", "labels"))["labels"].alias("labels")))
    return (hosts.join(found, "host", "left").withColumns({"name": name, "labels": F.coalesce("labels", F.lit(1))})
            .withColumns({"domain": F.expr("substring_index(name, '.', -labels - 1)"), "suffix": end}).drop("name", "labels"))


def host_reputations(pages: DataFrame, public_suffixes: DataFrame | None = None) -> DataFrame:
    """``host, blocked_share, lower_bound`` from ``pages (host, bad)``; ``bad`` is NULL where unlabelled."""
    hosts = materialize(registered_domains(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(
        F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")), public_suffixes))
    domains = materialize(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    suffixes = materialize(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior: Column = F.lit((bad + 1) / (n + 2))

    def share(level: DataFrame, above: Column, strength: float) -> Column:
        return (level["bad"] + above * strength) / (level["n"] + strength)

    suffixes = suffixes.select("suffix", share(suffixes, prior, _strength(suffixes)).alias("suffix_share"))
    strength = _strength(domains)
    domains = domains.join(suffixes, "suffix")
    domains = materialize(domains.select("domain", share(domains, F.col("suffix_share"), strength).alias("domain_share")))
    strength = _strength(hosts)
    joined = hosts.join(domains, "domain")
    mean = share(joined, F.col("domain_share"), strength)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return materialize(joined.select("host", mean.alias("blocked_share"),
                                     (mean - BOUND_DEVIATIONS * deviation).alias("lower_bound")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               bad: Column | None = None, public_suffixes: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_share`` for every row of ``pages``.

    Labelled outcomes come from ``bad`` (true, false or NULL); by default the
    pages that a rule decides are the labelled ones.  URLs that are NULL or have no
    ``://`` share the empty host.  Without any outcomes every such page is allowed.
    ``public_suffixes`` is as in ``registered_domains``.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                          (F.lit(None).cast("boolean") if bad is None else bad).alias("bad"))
    parsed = parsed.withColumn("found", first_rule(rules, F.col("host"), F.col("path")))
    if bad is None:
        parsed = parsed.withColumn("bad", F.col("found.verdict") == "block")
    parsed = materialize(parsed)
    learned = F.when(F.col("lower_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return parsed.join(host_reputations(parsed, public_suffixes), "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"), "blocked_share")
