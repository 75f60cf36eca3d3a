"""URL allow and block rules that follow redirects and canonical links.

A rule names a host and a path prefix and holds for the host's subdomains too;
the longest fitting rule decides. Addresses that redirect to one another, or
name the same canonical page, are one page under several names. So links
between addresses are gathered into connected components, and an address that
no rule fits takes its component's decision: allow if a rule allows any alias,
else block if a rule blocks one, else allow.

Addresses are compared without scheme, fragment and tracking parameters. Rules
are a short configured list and become one expression over the host and path.
Null and malformed urls have an empty host and path, fit no rule and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.connected import connected_keys

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Named character references and their code points, as "name:number,...".
REFERENCES = ",".join(f"{name[:-1]}:{ord(c)}" for name, c in html5.items() if name.endswith(";") and len(c) == 1)


class UrlRule(NamedTuple):
    """``prefix`` is a host and the start of a path, such as ``example.com/en/``."""

    verdict: str
    prefix: str


RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)


def _after_scheme(url: Column) -> Column:
    return F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))


def url_host(url: Column) -> Column:
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """Host, path and query of a url, without scheme, fragment and tracking
    parameters; null if it has no host."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid)="))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(url_host(url) != "", F.concat(url_host(url), path, tail))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """Prefix of the longest rule that fits, or null. Of equal rules, allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.prefix), r.verdict))

    def fits(rule: UrlRule) -> Column:
        name, slash, start = rule.prefix.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    none = F.lit(None).cast("string")
    return reduce(lambda rest, r: F.when(fits(r), r.prefix).otherwise(rest), reversed(ordered), none)


def rule_verdict(rule: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """What the rule with this prefix says; null for no rule."""
    said = {r.prefix: r.verdict for r in sorted(rules, key=lambda r: r.verdict, reverse=True)}
    pairs = [F.lit(x) for item in said.items() for x in item]
    return F.create_map(*pairs)[rule] if pairs else F.lit(None).cast("string")


def without_references(text: Column) -> Column:
    """``text`` of an attribute with its character references decoded."""
    reference = "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
    names = F.str_to_map(F.lit(REFERENCES), F.lit(","), F.lit(":"))

    def decoded(found: Column) -> Column:
        name = F.regexp_extract(found, "^&#?[xX]?(.*);$", 1)
        code = (
            F.when(found.rlike("^&#[xX]"), F.conv(name, 16, 10))
            .when(found.startswith("&#"), name)
            .otherwise(F.try_element_at(names, F.substring(found, F.lit(2), F.length(found) - 2)))
            .cast("bigint")
        )
        valid = ((code > 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code < 0x110000))
        return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(found)

    between, found = F.split(text, reference), F.regexp_extract_all(text, F.lit(reference), F.lit(0))
    joined = F.zip_with(between, found, lambda gap, x: F.concat(gap, F.when(x.isNull(), "").otherwise(decoded(x))))
    return F.when(text.contains("&"), F.array_join(joined, "")).otherwise(text)


def _joined(base: Column, target: Column) -> Column:
    root = F.regexp_extract(base, "^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(base, "^[^/?#]*://[^/?#]*(/(?:[^?#]*/)?)", 1)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(root, target))
        .when(target.startswith("?"), F.concat(F.regexp_extract(base, "^([^?#]*)", 1), target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), target))
    )


def _straight(url: Column) -> Column:
    """``url`` without "." and ".." in its path."""

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    # A last "." or ".." names a folder.
    path = F.regexp_replace(F.regexp_extract(url, "^[^/?#]*://[^/?#]*/([^?#]*)", 1), r"(^|/)(\.\.?)$", "$1$2/")
    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    root, tail = F.regexp_extract(url, "^([^/?#]*://[^/?#]*)", 1), F.regexp_extract(url, "([?#].*)$", 1)
    dotted = url.rlike(r"^[^/?#]*://[^?#]*/\.\.?(?:[/?#]|$)")
    return F.when(dotted, F.concat(root, F.lit("/"), F.array_join(parts, "/"), tail)).otherwise(url)


def resolved(base: Column, target: Column) -> Column:
    """The url that ``target`` means on a page at ``base``."""
    # Each step is named once, as the next reads it many times.
    joined = F.transform(F.array(target), lambda t: _joined(base, t))
    return F.transform(joined, _straight)[0]


def declared_links(pages: DataFrame) -> DataFrame:
    """(source, target) urls that pages themselves declare: canonical links and
    immediate redirects in their markup. Character references in targets are decoded,
    and relative targets resolved against the page's folder or its base element."""
    html = F.col("html")
    link = F.regexp_extract(html, r"(?i)<link\b([^>]*\brel\s*=\s*[\"']?canonical\b[^>]*)>", 1)
    moved = F.regexp_extract(html, r"(?i)<meta\b([^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*)>", 1)
    targets = F.array(
        F.regexp_extract(link, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(moved, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    own_base = F.regexp_extract(html, r"(?i)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    base = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("url"), without_references(F.col("base"))))
    return (
        pages.where(F.col("url").isNotNull() & html.rlike("(?i)canonical|http-equiv"))
        .select("url", own_base.alias("base"), F.explode(targets).alias("target"))
        .where("target != ''")
        # Quotes inside an attribute can be references themselves.
        .select("url", base.alias("base"), F.btrim(without_references(F.col("target")), F.lit("'\"")).alias("target"))
        # Exploded so that it is computed once, however often later columns read it.
        .select(F.col("url").alias("source"), F.explode(F.array(resolved(F.col("base"), F.col("target")))).alias("target"))
    )


def alias_decisions(links: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """(address, alias_verdict) for addresses whose component holds a decided one."""
    pairs = links.select(url_address(F.col("source")).alias("a"), url_address(F.col("target")).alias("b"))
    named = connected_keys(pairs)
    url = F.concat(F.lit("http://"), F.col("key"))
    own = rule_verdict(fitting_rule(url_host(url), url_path(url), rules), rules)
    decided = named.groupBy("component").agg(F.min(own).alias("alias_verdict")).where("alias_verdict is not null")
    return named.join(decided, "component").select(F.col("key").alias("address"), "alias_verdict")


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule] = RULES, key: Sequence[str] = ("page_id",)
) -> DataFrame:
    """``key`` columns, host, path, rule and verdict for every row of ``pages``.

    ``links`` has (source, target) urls of redirects and canonical links.
    """
    url = F.col("url")
    judged = pages.select(
        *key, url_host(url).alias("host"), url_path(url).alias("path"), url_address(url).alias("address")
    ).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(rule_verdict(F.col("rule"), rules), F.col("alias_verdict"), F.lit("allow"))
    return judged.join(alias_decisions(links, rules), "address", "left").select(
        *key, "host", "path", "rule", verdict.alias("verdict")
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict on every page's url, with the links that the pages declare."""
    return judge_urls(pages, declared_links(pages))
