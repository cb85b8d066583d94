"""Allow or block pages using URL rules that propagate to each page's aliases.

Redirects and canonical links identify two URLs as the same page. The connected components of
these links form alias classes, and a rule matching one member also applies to members that have
no matching rule of their own.
"""

import html
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    instr,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from faresift.llm.frames import broadcast_if_small, column, sanitize_text
from faresift.operators.graphs import connected_components
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Comments and scripts are matched only so that their contents are skipped.
_LINK_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _ascii_lower(regexp_extract(url, _URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; return null if no host."""
    host = nullif(regexp_replace(url_host(url), r":(?:80|443)\z", ""), lit(""))
    query = regexp_replace(regexp_extract(url, _URL_PARTS, 3), _TRACKING, "")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(host, path, regexp_replace(query, r"[?&]\z", ""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return btrim(value, lit("\"' "))


def _resolve(bases: pa.Array, hrefs: pa.Array) -> pa.Array:
    def to_absolute_url(base: str, href: str) -> str | None:
        try:
            return urljoin(base, html.unescape(href) if ";" in href else href)
        except ValueError:
            return None

    return pa.array(
        map(to_absolute_url, bases.to_pylist(), hrefs.to_pylist()), pa.string()
    )


def extract_alias_links(
    pages: DataFrame, url: str = "url", markup: str = "html"
) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh redirect."""
    tag, href = col("tag"), col("href")
    is_canonical = _extract_attribute(tag, "rel").rlike(
        r"(?i)(?:\A|\s)canonical(?:\s|\z)"
    )
    is_redirect = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    redirect_url = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?is)url\s*=\s*['"]?(.*)""", 1
    )
    target = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_redirect, redirect_url
    )
    tags = regexp_extract_all(sanitize_text(markup), lit(_LINK_TAGS))
    return (
        pages.select(sanitize_text(url).alias("url"), explode(tags).alias("tag"))
        .filter(tag.rlike("(?i)canonical|refresh"))
        .withColumn("href", target)
        .filter(href != "")
        .select("url", arrow_udf(_resolve, "string")("url", href).alias("target"))
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` per ``url``; allow wins ties."""
    url, labels = col("url"), col("labels")
    rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "action",
    )
    # Suffixes with more labels than any rule has cannot match.
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda n_labels: array_join(F.slice(labels, -n_labels, n_labels), "."),
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        urls.withColumn("labels", split(url_host(url), r"\."))
        .select(url, explode(suffixes).alias("host"))
        .join(broadcast_if_small(rules), "host")
        .filter(url_path(url).startswith(col("path")))
        .groupBy(url)
        .agg(F.max(precedence).alias("best"))
        .select(url, "best.rule", "best.action")
    )


def _build_alias_classes(
    urls: DataFrame, links: DataFrame, mirror_labels: tuple[str, ...]
) -> DataFrame:
    """Map each distinct ``url`` to its ``alias_class``: its component's smallest normalized URL."""
    node, neighbor = col("node"), col("other")
    nodes = materialize(
        urls.distinct().withColumn("node", _normalize_url(col("url"))), "addresses"
    )
    mirrors = nodes.filter(substring_index(node, ".", 1).isin(*mirror_labels)).select(
        node, substr(node, instr(node, ".") + 1).alias("other")
    )
    edges = mirrors.union(
        links.select(_normalize_url(col("url")), _normalize_url(col("target")))
    )
    components = connected_components(edges.filter(node != neighbor), [])
    return nodes.join(components, "node", "left").select(
        "url", coalesce("leader", node).alias("alias_class")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    mirror_labels: tuple[str, ...] = ("www", "m"),
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and its reason.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The
    longest match sets the ``verdict``, and allow wins ties. A page with no match inherits from its
    ``alias_class``: it is blocked if a member is blocked and none is explicitly allowed, and
    ``alias_rule`` holds the deciding rule. Members need not appear in `pages`.

    A null URL, or one without ``://``, has an empty host and path, no alias class, and is allowed.
    Each input row produces one output row, including duplicates and null ids, so empty input gives
    empty output. Rules missing a host or action, links missing an endpoint, and extra columns are
    ignored.

    Args:
        rules: ``host``, ``path`` and ``action``, which is ``allow`` or ``block``.
        links: ``url`` and ``target``, e.g. from `extract_alias_links` and a crawler's redirect log.
        mirror_labels: leading host labels that are assumed to redirect to the bare host.
    """
    page_url, action = col("url"), col("action")
    pages = pages.select(
        column(page_id).alias("page_id"), sanitize_text(url).alias("url")
    )
    links = materialize(links.select("url", "target"), "links").dropna()
    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    aliases = _build_alias_classes(urls, links, mirror_labels)
    members = materialize(
        aliases.join(_match_longest_rules(urls, rules), "url", "left"), "aliases"
    )
    precedence = struct(action != ALLOW, action, "rule")
    class_rules = materialize(
        members.dropna().groupBy("alias_class").agg(F.min(precedence).alias("shared")),
        "classes",
    )
    return pages.join(
        members.join(class_rules, "alias_class", "left"), "url", "left"
    ).select(
        "page_id",
        url_host(page_url).alias("host"),
        url_path(page_url).alias("path"),
        "rule",
        coalesce(action, "shared.action", lit(ALLOW)).alias("verdict"),
        "alias_class",
        when(action.isNull(), col("shared.rule")).alias("alias_rule"),
    )
