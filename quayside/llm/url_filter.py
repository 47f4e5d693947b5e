"""Allowlist and blocklist filtering of pages by their URL and its aliases.

Everything here runs as built-in Spark expressions.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import AliasedTable, materialize_step
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_skewed

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched too, so that tags inside them are skipped.
_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
_CANONICAL = (
    r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s>]+)"""
)
_REFRESH = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s>]+)"""


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame from a mapping such as ``{"example.org/ads/": "block"}``."""
    columns = (
        F.lit(list(items)).cast("array<string>")
        for items in (verdicts, verdicts.values())
    )
    return (
        spark.sql("SELECT 1")
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF("rule", "verdict")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` of each ``url``.

    ``rules`` has a ``rule`` (a host followed by a path prefix) and its ``verdict`` (allow or
    block). A rule matches paths with that prefix on its host and all subdomains. The longest rule
    wins, and ties resolve to allow. Rules with a null or any other verdict are ignored.

    ``links`` has the ``url`` and ``target`` of redirects and canonical links. Addresses that they
    connect, in any direction and over any number of hops, are aliases, whether crawled or not.
    A page that matches no rule is blocked if a rule blocks one of its aliases, and allowed
    otherwise. ``blocked_alias`` is the lexicographically smallest such alias. A page's own allow
    rule always takes precedence.

    Scheme and fragment are ignored when comparing addresses. A URL that is null or has no ``://``
    has an empty host and path and no aliases. Every row gets a verdict, including duplicates.
    Other columns pass through, and any of the inputs may be empty.
    """
    aliased_pages = AliasedTable(pages)
    rules = _parse_rules(rules)
    edges = links.select(
        _extract_address(F.col("url")).alias("a"),
        _extract_address(F.col("target")).alias("b"),
    )
    aliases = connected_components(edges.where("a != '' AND b != ''"), jvm_only=True)
    aliases = aliases.toDF("address", "alias_class")
    pages_df = aliased_pages.rows.withColumn(
        "address", _extract_address(aliased_pages["url"])
    )
    addresses = pages_df.select("address").union(aliases.select("address")).distinct()
    matches = materialize_step(_match_longest_rules(addresses, rules))

    blocked_classes = (
        aliases.join(matches.where(~F.col("allows")), "address")
        .groupBy("alias_class")
        .agg(F.min("address").alias("blocked_alias"))
    )
    blocked_aliases = join_skewed(aliases, blocked_classes, "alias_class", "inner")
    joined_df = join_skewed(
        pages_df, matches.join(blocked_aliases, "address", "full"), "address"
    )
    is_allowed = F.coalesce("allows", F.col("blocked_alias").isNull())
    host, path = _split_host_and_path(F.col("address"))
    return aliased_pages.restore(
        joined_df,
        host=host,
        path=path,
        rule="rule",
        verdict=F.when(is_allowed, "allow").otherwise("block"),
        blocked_alias=F.when(F.col("rule").isNull(), F.col("blocked_alias")),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html``.

    Returns each link's page ``url`` and absolute ``target``. Pages with a null ``url`` or ``html``
    produce no rows.
    """
    aliased_pages = AliasedTable(pages)
    tags = aliased_pages.rows.select(
        aliased_pages["url"].alias("url"),
        F.explode(F.regexp_extract_all(aliased_pages["html"], F.lit(_TAGS), 1)).alias(
            "tag"
        ),
    )
    raw_href = F.concat(
        *(F.regexp_extract("tag", regex, 1) for regex in (_CANONICAL, _REFRESH))
    )
    hrefs = tags.select(
        "url", F.replace(raw_href, F.lit("&amp;"), F.lit("&")).alias("to")
    )
    return hrefs.where(F.col("url").isNotNull() & F.col("to").rlike("^[^#]")).select(
        "url", _resolve_url(F.col("url"), F.col("to")).alias("target")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_address(url: Column) -> Column:
    """Normalize a URL to its lowercased host followed by its path and query."""
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return F.concat_ws("", _lower_ascii(host), path, query)


def _split_host_and_path(address: Column) -> tuple[Column, ...]:
    return tuple(
        F.regexp_extract(address, "^([^/?]*)([^?]*)", group) for group in (1, 2)
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("rule", "(?s)^([^/]*)(.*)", group) for group in (1, 2)
    )
    return rules.where(F.col("verdict").isin("allow", "block") & (host != "")).select(
        _lower_ascii(host).alias("domain"),
        path.alias("prefix"),
        "rule",
        (F.col("verdict") == "allow").alias("allows"),
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``allows`` flag for each matched ``address``."""
    host, path = _split_host_and_path(F.col("address"))
    # Look up rules by domain and by that domain's distinct prefix lengths, to avoid a Cartesian
    # product on hosts with many pages and many rules.
    domains = materialize_step(
        rules.groupBy("domain").agg(
            F.collect_set(F.length("prefix")).alias("prefix_lengths")
        )
    )
    depth = domains.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index(host, ".", ~n) for n in range(depth)))
    )
    lookups = addresses.select(
        "address", path.alias("path"), F.explode(suffixes).alias("domain")
    )
    prefixes = F.transform("prefix_lengths", lambda length: F.left("path", length))
    lookups = join_skewed(lookups, domains, "domain", "inner").select(
        "address", "domain", F.explode(prefixes).alias("prefix")
    )
    return (
        join_skewed(lookups, rules, ["domain", "prefix"], "inner")
        .groupBy("address")
        .agg(
            F.max(F.struct(F.length("rule").alias("length"), "allows", "rule")).alias(
                "best"
            )
        )
        .select("address", "best.rule", "best.allows")
    )


def _resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL against the URL of the page that contains it."""
    scheme, host, path = (
        F.regexp_extract(base_url, "^([^/]*)(//[^/?#]*)([^?#]*)", group)
        for group in (1, 2, 3)
    )
    href_path, suffix = (
        F.regexp_extract(href, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(path, "(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    resolved = F.aggregate(
        F.regexp_extract_all(href_path, F.lit("[^/]+/?"), 0),
        F.when(href_path.startswith("/"), "/").otherwise(base_dir),
        lambda acc, segment: F.when(segment.isin(".", "./"), acc)
        .when(segment.isin("..", "../"), F.regexp_replace(acc, r"/[^/]*/\z", "/"))
        .otherwise(F.concat(acc, segment)),
    )
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, href))
        .otherwise(
            F.concat(
                scheme, host, F.when(href_path == "", path).otherwise(resolved), suffix
            )
        )
    )
