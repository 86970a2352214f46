"""Allow and block rules for web addresses, carried over to redirects and canonical links.

A rule such as ``example.com/en/`` fits its host, all subdomains, and paths that begin with
its path; the longest rule that fits decides.  Addresses that no rule fits take the decision
of their aliases: the addresses joined to them by redirects and canonical links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAG = r"(?is)<{0}\b[^>]*\b{1}[^>]*>"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(url: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null where none does."""
    host, path = F.concat(F.lit("."), host_of(url)), path_of(url)
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(host.endswith("." + rule_host) & path.startswith(slash + rule_path), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Columns ``url`` and ``target``: canonical links and refresh redirects found in pages.

    Relative targets are resolved against the page's address.  Pages without such a link, and
    links that lead to no web address, give no row.
    """
    canonical = F.regexp_extract(html, _TAG.format("link", "rel\\s*=\\s*[\"']?canonical"), 0)
    refresh = F.regexp_extract(html, _TAG.format("meta", "http-equiv\\s*=\\s*[\"']?refresh"), 0)
    targets = F.array(
        F.regexp_extract(canonical, "(?i)\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)", 1),
        F.regexp_extract(refresh, "(?i)\\burl\\s*=\\s*[\"']?([^\"'\\s>]+)", 1),
    )
    found = pages.select(F.col(url).alias("url"), F.explode(targets).alias("target")).filter("target <> ''")
    return found.withColumn("target", resolve(F.col("url"), F.col("target"))).filter(F.contains("target", F.lit("://")))


def resolve(base: Column, target: Column) -> Column:
    """The address that ``target`` means in a page at ``base``."""
    scheme, origin = F.regexp_extract(base, r"^([^:/?#]+:)//", 1), F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0)
    path, tail = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    folder = F.regexp_extract(path_of(base), r"(?s)^.*/", 0)
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # A last "." or ".." names a folder, so a slash stays behind it.
    steps = F.split(F.regexp_replace(whole, r"(/\.\.?)$", "$1/"), "/")

    def step(done: Column, part: Column) -> Column:
        up = F.when(F.size(done) > 1, F.slice(done, F.lit(1), F.size(done) - 1)).otherwise(done)
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    walked = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(origin == "", F.lit(None))
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(path == "", F.concat(origin, path_of(base), F.when(tail.startswith("#"), F.regexp_extract(base, r"\?[^#]*", 0)).otherwise(""), tail))
        .otherwise(F.concat(origin, walked, tail))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, decided_by`` for every row of ``pages``.

    ``links(url, target)`` lists redirects and canonical links; its addresses need not be
    pages.  Without a rule of its own, an address is allowed if a rule allows any of its
    aliases, else blocked if a rule blocks one, else allowed.  ``decided_by`` is ``rule``,
    ``alias`` or ``default``.  A null address has no aliases and gets the default.
    """
    aliases = connected_components(links, "url", "target")
    ruled = aliases.select("component", matching_rule(F.col("node"), rules)["verdict"].alias("verdict"))
    # "allow" sorts before "block", so the least verdict gives allowing rules precedence.
    classes = ruled.filter("verdict is not null").groupBy("component").agg(F.min("verdict").alias("alias_verdict"))
    carried = aliases.join(classes, "component").select(F.col("node").alias("url"), "alias_verdict")
    own = pages.select("page_id", "url").withColumn("found", matching_rule(F.col("url"), rules))
    return own.join(carried, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "found.rule",
        F.coalesce("found.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("found").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"),
    )
