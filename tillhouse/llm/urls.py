"""URL allowlist and blocklist filtering, including aliases of blocked pages.

A blocklist is easy to evade because the same page is reachable through redirects and mirrors.
URLs are therefore grouped into connected components by redirects and canonical links, and a block
on one URL propagates to its whole component. An explicit allow rule takes precedence, but only for
the URLs it matches, since any page can declare a trusted URL as its canonical.
"""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import lower_ascii
from tillhouse.operators.linking import connected_components
from tillhouse.operators.skew import join_salted, join_lookup, with_group_totals
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

ALLOW = "allow"
BLOCK = "block"

# Capture groups: scheme, host, path and query.
_URL_PARTS_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched without capturing, so tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = r"(?i)(?:^|\s)canonical(?:\s|$)"
_REFRESH_TARGET_PATTERN = r"""(?i)^[\d.\s]+[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
# A hash table of this many rules takes about 100 MB.
_MAX_BROADCAST_RULES = 500_000


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``action`` (allow or block),
    ``host`` and ``path``. A rule matches URLs on its host or any subdomain by path prefix. The
    longest rule takes precedence, with ties broken by the longer host and then in favour of allow.

    A page with no matching rule is allowed unless it is an alias of a blocked URL, in which case
    that URL's rule is returned as ``inherited_rule``. Aliases come from ``extract_declared_links``
    and from ``redirects`` (``url``, ``target``), whose URLs need not appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed.
    Null html yields no links. Input rows are not deduplicated.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.select(
        _normalize_url("url").alias("address"), _normalize_url("target").alias("target")
    )
    links = materialize(links.filter("address != target").distinct(), "links")
    page_urls = pages.select(
        "page_id",
        _host("url").alias("host"),
        _path("url").alias("path"),
        _normalize_url("url").alias("address"),
    )
    linked_urls = links.select(F.explode(F.array("address", "target")))
    addresses = page_urls.select("address").union(linked_urls).dropna().distinct()
    nodes = _match_rules(addresses, rules).withColumn(
        "id", F.monotonically_increasing_id()
    )
    # Materialize the nondeterministic ids before use, so a task retry cannot change them.
    resolved_rules = _propagate_block_rules(materialize(nodes, "urls"), links)
    fallback_verdict = F.when(F.col("inherited_rule").isNull(), ALLOW).otherwise(BLOCK)
    return join_salted(page_urls, resolved_rules, "address", "page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("action", fallback_verdict).alias("verdict"),
        "inherited_rule",
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``url`` and absolute ``target``."""
    tag = F.col("tag")

    def get_attribute(name: str) -> Column:
        pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
        return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))

    @F.arrow_udf("string")
    def resolve_links(bases: pa.Array, links: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_link, bases.to_pylist(), links.to_pylist()), pa.string()
        )

    is_canonical = tag.ilike("link%") & get_attribute("rel").rlike(_CANONICAL_PATTERN)
    is_refresh = tag.ilike("meta%") & get_attribute("http-equiv").ilike("refresh")
    refresh_target = F.regexp_extract(
        get_attribute("content"), _REFRESH_TARGET_PATTERN, 1
    )
    link = F.when(is_canonical, get_attribute("href")).when(is_refresh, refresh_target)
    return (
        pages.select(
            "url",
            F.explode(F.regexp_extract_all("html", F.lit(_HEAD_TAGS_PATTERN))).alias(
                "tag"
            ),
        )
        .select(
            F.make_valid_utf8("url").alias("url"), F.make_valid_utf8(link).alias("link")
        )
        .filter("url IS NOT NULL AND link != ''")
        .select("url", resolve_links("url", "link").alias("target"))
    )


def _resolve_link(base: str, link: str) -> str | None:
    try:
        return urljoin(base, html.unescape(link).strip())
    except ValueError:
        return None


def _url_part(url_col: str, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PARTS_PATTERN, number), F.lit(""))


def _host(url_col: str) -> Column:
    return lower_ascii(_url_part(url_col, 2))


def _path(url_col: str) -> Column:
    return _url_part(url_col, 3)


def _normalize_url(url_col: str) -> Column:
    """Drop the URL fragment and lowercase the scheme and host."""
    parts = (
        lower_ascii(_url_part(url_col, 1)),
        F.lit("://"),
        _host(url_col),
        _path(url_col),
        _url_part(url_col, 4),
    )
    return F.when(F.col(url_col).contains("://"), F.concat(*parts))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` with its best matching ``rule`` and ``action``, or nulls if none.

    Each path is truncated to every rule prefix length for its domain and then equi-joined, so the
    cost does not grow with the number of rules on a domain.
    """
    action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action")).otherwise(
        F.raise_error(F.lit(f"a rule's action must be {ALLOW} or {BLOCK}"))
    )
    scope = F.struct(
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    scopes = rules.groupBy(scope.alias("scope")).agg(F.min(action).alias("action"))
    prefix_lengths = scopes.groupBy("scope.domain").agg(
        F.collect_set(F.length("scope.prefix")).alias("lengths")
    )
    max_depth = F.lit(rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1)
    candidate_domains = (
        addresses.withColumn("labels", F.split(_host("address"), r"\."))
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), max_depth))),
        )
        .selectExpr(
            "address", "array_join(slice(labels, -depth, depth), '.') AS domain"
        )
    )
    candidate_scopes = (
        join_lookup(
            candidate_domains, prefix_lengths, "domain", "address", _MAX_BROADCAST_RULES
        )
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("prefix", F.left(_path("address"), "length"))
        .select("address", F.struct("domain", "prefix").alias("scope"))
    )
    rule = F.concat("scope.domain", "scope.prefix")
    ranked_match = F.struct(
        F.length(rule), F.length("scope.domain"), rule.alias("rule"), "action"
    )
    return (
        join_lookup(candidate_scopes, scopes, "scope", "address", _MAX_BROADCAST_RULES)
        .groupBy("address")
        .agg(F.max(F.when(F.col("action").isNotNull(), ranked_match)).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def _propagate_block_rules(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each node without a rule the first block rule, in sort order, of its component."""
    ids = nodes.select("address", "id")
    edges = join_salted(links, ids.toDF("target", "to"), "target", "address").join(
        ids, "address"
    )
    roots = connected_components(edges.select("id", "to")).toDF("id", "root")
    members = nodes.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    block_rule = F.when(F.col("action") == BLOCK, F.col("rule"))
    return with_group_totals(
        members, ["root"], "id", {"blocking": (F.min, block_rule)}
    ).select(
        "address",
        "rule",
        "action",
        F.expr("if(rule IS NULL, blocking, NULL) AS inherited_rule"),
    )
