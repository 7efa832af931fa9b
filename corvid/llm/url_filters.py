"""Allow and block lists for URLs, by host and path.

A rule such as ``example.com/en/`` covers its host, all subdomains and every
path that starts like its own. Each URL is therefore expanded into all rules
that could cover it: every suffix of its host with every prefix of its path.
These are matched with the rules by the first digits of their SHA-256 digests,
and a match counts if the whole digests agree.

Only the end of a host and the start of a path that are as long as the longest
rules' can matter. URLs are alike if they share these, so each such pair is
looked up once, however many pages a site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.operators.sizing import join_small, materialize

#: Hexadecimal digits of a digest that rules are joined by.
SHORT_DIGITS = 8
#: Rules, and pairs of host end and path start with a verdict, are broadcast up to this many rows.
BROADCAST_ROWS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)  # a host has no '/', and a path is empty or starts with one


def judge_urls(urls: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a URL.

    ``rules`` has strings ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). Of the rules that cover a URL the longest counts, and of
    equally long ones that with the longer host; if a rule is listed with
    both verdicts, it blocks. ``rule`` is its host and path. URLs that no
    rule covers have a null ``rule`` and the verdict ``default``. A null URL,
    or one without ``://``, has an empty host and path, which only a rule
    with both empty covers. Rules with a null, with a ``/`` in the host, or with a path that
    is neither empty nor starts with ``/`` cover nothing. Columns of the
    added names are replaced.
    """
    usable = rules.where(~F.contains("host", F.lit("/")) & ((F.col("path") == "") | F.startswith("path", F.lit("/"))))
    known = materialize(usable.groupBy(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
                        .agg(F.max("verdict").alias("rule_verdict")), "rules")
    own_end = F.endswith("rule_path", F.lit("/"))
    size = known.agg(
        F.max(F.size(F.split("rule_host", "[.]"))).alias("labels"), F.max(F.length("rule_path")).alias("chars"),
        F.collect_set(F.when(~own_end, F.length("rule_path"))).alias("lengths")).first()
    labels, chars = size.labels or 0, size.chars or 0

    host, path = url_host(F.col(url)), url_path(F.col(url))
    parsed = urls.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "verdict")
    parsed = parsed.withColumnsRenamed({"_host": "host", "_path": "path"})
    ends = F.split("host", "[.]")
    site = F.array_join(F.slice(ends, F.greatest(F.size(ends) - (labels - 1), F.lit(1)), max(labels, 1)), ".")
    parsed = parsed.withColumns({"_site": site, "_section": F.left("path", F.lit(chars))})

    heads = parsed.select("_site", "_section").distinct()
    label, folder = F.split("_site", "[.]"), F.split("_section", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(label)), lambda k: F.array_join(F.slice(label, k, F.size(label)), "."))
    # Prefixes that end with a slash, and those as long as the rules' that don't.
    folders = F.transform(F.filter(F.sequence(F.lit(0), F.size(folder) - 1), lambda k: k > 0),
                          lambda k: F.concat(F.array_join(F.slice(folder, 1, k), "/"), F.lit("/")))
    plain = F.transform(F.filter(F.array(*map(F.lit, sorted(size.lengths))).cast("array<int>"), lambda n: n <= F.length("_section")),
                        lambda n: F.left("_section", n))
    expanded = (heads.select("_site", "_section", F.explode(hosts).alias("_host"), F.array_union(folders, plain).alias("_paths"))
                .select("_site", "_section", "_host", F.explode("_paths").alias("_path")))
    expanded = expanded.select("_site", "_section", _digest(F.col("_host"), F.col("_path")).alias("_digest"))
    expanded = expanded.withColumn("_short", F.left("_digest", F.lit(SHORT_DIGITS)))
    digests = known.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    digests = digests.withColumn("_short", F.left("rule_digest", F.lit(SHORT_DIGITS)))
    matches = join_small(expanded, digests, "_short", "inner", BROADCAST_ROWS).where("_digest = rule_digest")
    rule = F.concat("rule_host", "rule_path")
    best = matches.groupBy("_site", "_section").agg(F.max(F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("_best"))
    judged = join_small(parsed, best, ["_site", "_section"], "left", BROADCAST_ROWS)
    return judged.select(*parsed.drop("_site", "_section").columns, F.col("_best.rule").alias("rule"),
                         F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
