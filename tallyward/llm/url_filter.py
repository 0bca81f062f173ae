"""URL blocklists and allowlists that follow redirects and canonical links, using only built-in Spark functions.

Short links and mirrors easily bypass a blocklist. This module treats each redirect and canonical link as a graph
edge and each connected component as an alias group, then propagates a rule that matches one alias to the others.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import first_per_key
from tallyward.functions.joins import skew_join_lookup
from tallyward.llm.components import connected_components, with_component
from tallyward.llm.storage import interim, store

ALLOW, BLOCK = "allow", "block"

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|mc_cid|mc_eid|msclkid)(=|$)"

# DNS names have at most 127 labels, so no rule can match a longer host suffix.
_MAX_LABELS = 127

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINK_OR_META_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    action: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a short list. Read long lists from storage instead."""
    rules = list(rules)
    if unknown_actions := {rule.action for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown_actions))}."
        )
    literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rule_structs = literals.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_structs))


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no host."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if there is no path."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_declared_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return a (`source`, `target`) edge for each canonical link and meta refresh outside comments and scripts."""
    tags = F.regexp_extract_all(
        F.col(html_column).cast("string"), F.lit(_LINK_OR_META_TAG), 1
    )
    tag = F.col("tag")
    canonical = F.when(
        _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute(tag, "href"),
    )
    refresh = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1
    )
    href = F.trim(
        canonical.when(
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh
        )
    )
    return (
        pages.select(
            F.col(url_column).cast("string").alias("source"),
            F.explode_outer(tags).alias("tag"),
        )
        .select("source", F.replace(href, F.lit("&amp;"), F.lit("&")).alias("href"))
        .filter(F.col("source").isNotNull() & (F.col("href") != ""))
        .select("source", _resolve_url(F.col("source"), F.col("href")).alias("target"))
    )


def derive_normalised_aliases(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Return a (`source`, `target`) edge from each HTTP(S) URL to the normalised form that sites usually redirect to.

    That form uses HTTPS and drops user info, default ports, `www.` or `m.`, the trailing slash, tracking parameters
    and the fragment.
    """
    url = F.col(url_column).cast("string")
    host = F.regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.(?=[^.]+\.[^.]))?|\.?(:80|:443)?$", ""
    )
    path = F.concat(F.lit("/"), F.regexp_replace(extract_path(url), r"^/|/$", ""))
    parameters = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(parameters, lambda param: ~param.rlike(TRACKING_PARAMETER)), "&"
    )
    target = F.concat_ws(
        "?", F.concat(F.lit("https://"), host, path), F.nullif(query, F.lit(""))
    )
    return urls.filter(url.rlike("(?i)^https?://[^/?#]")).select(
        url.alias("source"), target.alias("target")
    )


def classify_urls(
    df: DataFrame, rules: DataFrame, aliases: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `alias_group` and `alias_rule` columns for each URL.

    `rules` has the columns of `UrlRule` and `aliases` has `source` and `target`; both can be arbitrarily large. The
    longest matching rule determines the verdict, with allow winning ties, and aliases never override it. A URL with
    no matching rule is blocked if an alias is blocked and none is explicitly allowed; otherwise it is allowed.
    Aliases apply even if they are not in `df`. `alias_rule` is the rule inherited from an alias, and `alias_group`
    is the first URL of the connected component.

    A null URL, or one without `://`, has an empty host and path and no rule. Edges with a null endpoint and rules
    without a host or a valid action are ignored; a null rule path is treated as empty. The output has one row per
    input row, including duplicates, so empty input returns an empty DataFrame. Input columns are preserved unless
    they share a name with one of the six added columns.
    """
    url = F.col(url_column).cast("string")
    with interim(df.sparkSession) as checkpoint:
        components = connected_components(
            checkpoint(aliases.select("source", "target")), checkpoint
        )
        alias_urls = components.select(
            F.explode(F.array("node", "component")).alias("url")
        )
        urls = (
            df.select(url.alias("url"))
            .union(alias_urls)
            .filter(F.col("url").isNotNull())
            .distinct()
        )
        urls = checkpoint(with_component(urls, components, "url"))
        matches = checkpoint(_match_best_rules(urls, rules))
        # "allow" sorts before "block", which gives it precedence within a component.
        component_rules = checkpoint(
            matches.groupBy("component").agg(
                F.min(F.struct("action", "rule")).alias("inherited")
            )
        )
        url_rules = store(
            skew_join_lookup(urls, component_rules, "component").join(
                matches.drop("component"), "url", "left"
            )
        )

    new_columns = {
        "host": extract_host(F.col("url")),
        "path": extract_path(F.col("url")),
        "rule": F.col("rule"),
        "verdict": F.coalesce("action", "inherited.action", F.lit(ALLOW)),
        "alias_group": F.col("component"),
        "alias_rule": F.when(F.col("rule").isNull(), F.col("inherited.rule")),
    }
    return skew_join_lookup(
        df.select(F.struct("*").alias("row"), url.alias("url")), url_rules, "url"
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in new_columns
        ),
        *(expr.alias(name) for name, expr in new_columns.items()),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `url`, `component`, highest-priority `rule` and its `action` for each URL that matches a rule.

    Matching uses two equi-joins, so even a host with a million rules needs one probe per URL and distinct path length.
    """
    rules = (
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path")
        )
        .agg(F.min("action").alias("action"))
    )
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    parsed_urls = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    depths = F.sequence(
        F.lit(1), F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    )
    suffixes = parsed_urls.withColumn("depth", F.explode(depths))
    suffixes = suffixes.withColumn("host", F.expr("substring_index(host, '.', -depth)"))
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    probes = skew_join_lookup(suffixes, path_lengths, "host", "inner").withColumn(
        "length", F.explode(prefix_lengths)
    )
    probes = probes.select(
        "url", "component", F.concat("host", F.left("path", "length")).alias("rule")
    )
    keyed_rules = rules.select(F.concat("host", "path").alias("rule"), "action")
    priority_order = [F.length("rule").desc(), F.col("action"), F.col("rule")]
    return first_per_key(
        skew_join_lookup(probes, keyed_rules, "rule", "inner"), ["url"], priority_order
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return F.btrim(value, F.lit("\"'"))


def _resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` to an absolute URL, following RFC 3986."""
    origin = F.regexp_extract(base, "^[^/?#]*//[^/?#]*", 0)
    href_path = F.regexp_extract(href, "^[^?#]*", 0)
    base_dir = F.concat(F.regexp_replace(extract_path(base), "/[^/]*$", ""), F.lit("/"))
    path = (
        F.when(href_path == "", extract_path(base))
        .when(href_path.startswith("/"), href_path)
        .otherwise(F.concat(base_dir, href_path))
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    normalised_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base, "^[^:/?#]*:", 0), href),
        )
        .when(href.startswith("#"), base)
        .when(
            origin != "",
            F.concat(origin, normalised_path, F.regexp_extract(href, "(?s)[?#].*", 0)),
        )
    )
