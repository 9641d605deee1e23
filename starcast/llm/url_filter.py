"""URL allowlist and blocklist filtering, propagated to page aliases. Uses only built-in functions.

Redirects and canonical links form edges between URLs of the same page. Each connected component is
a set of aliases, so a blocked page cannot bypass the filter under a different URL.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.frames import store
from starcast.operators.graph import with_component
from starcast.operators.records import union_all
from starcast.operators.skew import skew_join

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

# URL parts that sites typically strip by redirecting: credentials, mirror subdomains (www, m),
# default ports and tracking query parameters.
_HOST_CLEANUP_PATTERN = r"^(?:.*@)?(?:(?:www|m)\.(?=.*\.))?|\.?(?::(?:80|443))?\z"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"

_CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_LINK_TARGET_PATTERN = r"""(?i)[\s;](?:href|url)\s*=\s*["']?\s*([^"'\s>]+)"""


def build_rule_table(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """(host, path, verdict) rows from rules written like ``example.com/de/``."""
    rules_json = F.lit(json.dumps({ALLOW: list(allow), BLOCK: list(block)}))
    rule_lists = F.explode(F.from_json(rules_json, "map<string, array<string>>")).alias(
        "verdict", "rules"
    )
    rules = (
        spark.range(0, 1, 1, 1)
        .select(rule_lists)
        .withColumn("rule", F.explode("rules"))
    )
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return rules.select(host.alias("host"), path.alias("path"), "verdict")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first "://" up to "/", "?" or "#"); empty if absent."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to "?" or "#"); empty if absent."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def _strip_scheme_and_fragment(url: Column | str) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    url_parts = url_host(url), url_path(url), F.regexp_extract(url, _URL_PATTERN, 3)
    return F.when(url_host(url) != "", F.concat(F.lit("://"), *url_parts))


def _normalize_url(url: Column | str) -> Column:
    """Normalize a URL to the form that a site would conventionally redirect it to."""
    query = F.regexp_replace(
        F.regexp_extract(url, _URL_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    return F.concat(
        F.lit("://"),
        F.regexp_replace(url_host(url), _HOST_CLEANUP_PATTERN, ""),
        F.regexp_replace(url_path(url), r"^\z|/index\.(?:html?|php)\z", "/"),
        F.regexp_replace(query, r"[?&]\z", ""),
    )


def _resolve_url(base_url: Column | str, target: Column) -> Column:
    """Resolve ``target`` against ``base_url`` to an absolute URL. Dot segments are left as is."""
    origin = F.concat(F.lit("://"), url_host(base_url))
    directory = F.regexp_extract(url_path(base_url), r"(?s)^/?(.*/)?", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, url_path(base_url), target))
        .when(target.rlike("^[^#]"), F.concat(origin, F.lit("/"), directory, target))
    )


def _extract_declared_targets(html: Column) -> Column:
    """Extract the target URLs of a page's first canonical link and first meta refresh tag."""
    tags = (
        F.regexp_extract(html, pattern, 0)
        for pattern in (_CANONICAL_TAG_PATTERN, _REFRESH_TAG_PATTERN)
    )
    targets = (F.regexp_extract(tag, _LINK_TARGET_PATTERN, 1) for tag in tags)
    return F.array_remove(
        F.array(*(F.replace(t, F.lit("&amp;"), F.lit("&")) for t in targets)), ""
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Build (address, target) edges from declared links, redirects and URL normalization."""
    links = [pages.select("url", F.explode("targets").alias("target"))]
    if redirects is not None:
        links.append(redirects.select("url", "target"))
    resolved = union_all(links).select(
        "url", _resolve_url("url", F.col("target")).alias("target")
    )
    declared_edges = resolved.select(
        _strip_scheme_and_fragment("url").alias("address"),
        _strip_scheme_and_fragment("target").alias("target"),
    )
    addresses = declared_edges.select(F.explode(F.array("address", "target"))).union(
        pages.select("address")
    )
    normalization_edges = addresses.toDF("address").withColumn(
        "target", _normalize_url("address")
    )
    return store(
        declared_edges.union(normalization_edges.filter(url_host("target") != ""))
        .dropna()
        .distinct()
    )


def match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, and its ``verdict``.

    ``urls`` should be materialized. Each path is truncated to every prefix length used by its
    host's rules, and the prefixes are equi-joined with the rules. This scales to any number of
    rules, even for a single host.
    """
    domain = _ascii_lower("host").alias("domain")
    prefix = F.col("path").alias("prefix")
    rules = store(rules.select(domain, prefix, "verdict").dropna().distinct())
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    labels = F.split("host", r"\.")
    domain_suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, -1 - i, 1 + i), ".")
    )
    hosts = (
        urls.select("host").distinct().withColumn("domain", F.explode(domain_suffixes))
    )
    candidates = skew_join(
        urls,
        store(skew_join(hosts, prefix_lengths, ["domain"], "inner")),
        ["host"],
        "inner",
    )
    candidates = candidates.filter("length <= length(path)").withColumn(
        "prefix", F.left("path", "length")
    )
    matches = skew_join(candidates, rules, ["domain", "prefix"], "inner")
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    best_matches = store(
        best_matches.select("host", "path", "best.rule", "best.verdict")
    )
    return skew_join(urls, best_matches, ["host", "path"])


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, alias_rule) for each (page_id, url) row.

    A (host, path, verdict) rule matches its host and all subdomains by path prefix. The longest
    match determines the verdict, with ties going to allow. A page with no matching rule inherits
    the verdict of its aliases, which need not appear in ``pages``: it is blocked if any alias is
    blocked, unless another is explicitly allowed. ``alias_rule`` is the inherited rule. All other
    pages are allowed by default.

    Aliases come from canonical links and meta refresh tags in the optional ``html`` column, from
    (url, target) ``redirects``, and from URL normalization, such as stripping "www." or tracking
    parameters. A URL that is null or has no host has no aliases. Rules and redirects containing
    nulls are skipped, duplicate input rows are preserved, extra columns are ignored, and the entire
    HTML document is searched.
    """
    html = F.col("html") if "html" in pages.columns else F.lit("")
    columns = {
        "address": _strip_scheme_and_fragment("url"),
        "targets": _extract_declared_targets(html),
    }
    pages = store(
        pages.select("page_id", "url", *(c.alias(name) for name, c in columns.items()))
    )
    edges = _build_alias_edges(pages, redirects)

    def add_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
        return df.withColumns({"host": url_host(url_col), "path": url_path(url_col)})

    endpoints = edges.select(
        F.explode(F.array("address", "target")).alias("leader")
    ).distinct()
    page_nodes = add_host_and_path(pages, "url").select(
        "page_id", "host", "path", F.col("address").alias("leader")
    )
    nodes = store(
        union_all(
            [
                page_nodes.withColumn("is_page", F.lit(True)),
                add_host_and_path(endpoints, "leader"),
            ]
        )
    )
    nodes = store(
        with_component(
            store(match_longest_rule(nodes, rules)), edges, "address", "target"
        )
    )
    precedence = F.struct(
        F.col("verdict") == ALLOW, F.length("rule"), "rule", "verdict"
    )
    component_verdicts = (
        nodes.dropna(subset="rule")
        .groupBy("leader")
        .agg(F.max(precedence).alias("alias"))
    )
    return skew_join(nodes.filter("is_page"), component_verdicts, ["leader"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "alias.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.isnull("rule"), F.col("alias.rule")).alias("alias_rule"),
    )
