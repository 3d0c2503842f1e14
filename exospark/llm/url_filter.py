"""URL filtering with allow and block rules, propagating blocks to aliases found via redirects and canonical links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
    text,
)
from exospark.llm.components import connected_components
from exospark.llm.corpus import deduplicate_by_key
from exospark.llm.scratch import ScratchDirectory, settle, broadcast_if_small

_HOST_AND_PATH = text(r"://([^/?#]*)([^?#]*)")
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_HTTP_URL = text(r"(?is)^(https?://)([^/?#]*)([^?#]*)(.*)")
_REDUNDANT_AUTHORITY_PARTS = text(r"(?s)^.*@|\.?(?::(?:80|443)?)?\z")
# Hex codes of unreserved characters (letters, digits and "-._~"), whose meaning is unchanged by percent-encoding.
_UNRESERVED_HEX = text("(?i)^(?:2[de]|3[0-9]|[46][1-9a-f]|5[0-9af]|7[0-9ae])")

# Comments and scripts are matched only to skip the tags inside them.
_LINK_TAG = text(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
)
_BASE_TARGET = text(r"""(?is)^base.*\shref\s*=\s*["']?\s*([^"'\s]+)""")
_CANONICAL_TARGET = text(
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_REFRESH_TARGET = text(
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
)

# Query parameters used for referral tracking, and subdomains that serve the same site.
_TRACKING_PARAMS = r"utm_\w+|gclid|fbclid|msclkid"
_MIRROR_SUBDOMAINS = r"www|m"


def _lower_ascii(value: str) -> str:
    return f"translate({value}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _extract_prefix(url: str, pattern: str) -> str:
    return f"regexp_extract({url}, {text('^' + pattern)}, 0)"


def _remove_dot_segments(path: str) -> str:
    segments = f"split(regexp_replace({path}, '(/[.][.]?)$', '$1/'), '/')"
    resolved_segments = f"""aggregate({segments}, CAST(array() AS array<string>), (kept, segment) ->
        CASE segment WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, segment) END)"""
    return f"IF(contains({path}, '/.'), array_join({resolved_segments}, '/'), {path})"


def _decode_unreserved(path: str) -> str:
    decoded_part = "char(bigint(conv(left(part, 2), 16, 10))) || substring(part, 3)"
    normalized_part = f"CASE WHEN i = 0 THEN part WHEN part RLIKE {_UNRESERVED_HEX} THEN {decoded_part} ELSE '%' || part END"
    return (
        f"array_join(transform(split({path}, '%'), (part, i) -> {normalized_part}), '')"
    )


def _resolve_url(reference: str, base: str) -> str:
    origin = _extract_prefix(base, _SCHEME + "//[^/?#]*")
    return f"""CASE
        WHEN {reference} RLIKE {text("^" + _SCHEME)} THEN {reference}
        WHEN startswith({reference}, '//') THEN {_extract_prefix(base, _SCHEME)} || {reference}
        WHEN startswith({reference}, '/') THEN {origin} || {reference}
        WHEN startswith({reference}, '?') THEN {_extract_prefix(base, "[^?#]*")} || {reference}
        WHEN startswith({reference}, '#') THEN {_extract_prefix(base, "[^#]*")}
        ELSE {origin} || regexp_extract({base}, '://[^/?#]*+((?:[^?#]*(?=/))?)', 1) || '/' || {reference} END"""


def extract_declared_links(pages_df: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from each page's ``html`` as (``url``, ``target``) rows.

    Relative targets are resolved against the page's first ``<base>`` URL, falling back to the page's own URL.
    """

    def extract_targets(*patterns: str) -> str:
        target_expr = " || ".join(
            f"regexp_extract(tag, {pattern}, 1)" for pattern in patterns
        )
        return f"array_remove(transform(tags, tag -> replace({target_expr}, '&amp;', '&')), '')"

    tags_df = with_sql_columns_once(
        pages_df.select("url", "html"), tags=f"regexp_extract_all(html, {_LINK_TAG}, 1)"
    )
    tags_df = with_sql_columns_once(
        tags_df,
        base=f"get({extract_targets(_BASE_TARGET)}, 0)",
        tags=extract_targets(_CANONICAL_TARGET, _REFRESH_TARGET),
    )
    links_df = tags_df.selectExpr("url", "base", "explode(tags) AS target")
    links_df = with_sql_columns_once(
        links_df, base=f"coalesce({_resolve_url('base', 'url')}, url)"
    )
    parsed_df = with_sql_columns(
        with_sql_columns_once(links_df, target=_resolve_url("target", "base")),
        site=_extract_prefix("target", _SCHEME + "//[^/?#]*"),
        path=f"regexp_extract(target, {_HOST_AND_PATH}, 2)",
    )
    return parsed_df.where("site != ''").selectExpr(
        "url",
        f"site || {_remove_dot_segments('path')} || substring(target, length(site || path) + 1) AS target",
    )


def build_normalization_links(urls_df: DataFrame) -> DataFrame:
    """Return (``url``, ``target``) rows linking each non-normalized HTTP(S) URL to its normalized form (RFC 3986).

    Normalization removes user info, the host's trailing dot, default ports, unnecessary percent-encoding and dot
    segments, and replaces an empty path with ``/``. Rules are written against the normalized form, so these links
    prevent other variants from bypassing a block.
    """
    component_names = ("scheme", "host", "path", "rest")
    parsed_df = with_sql_columns_once(
        urls_df.select("url").where("url RLIKE '^(?i)https?://'"),
        **{
            name: f"regexp_extract(url, {_HTTP_URL}, {group})"
            for group, name in enumerate(component_names, 1)
        },
    )
    parsed_df = with_sql_columns_once(
        parsed_df,
        host=f"regexp_replace(host, {_REDUNDANT_AUTHORITY_PARTS}, '')",
        path=_decode_unreserved("path"),
    )
    normalized_df = with_sql_columns_once(
        parsed_df,
        target=f"scheme || host || IF(path = '', '/', {_remove_dot_segments('path')}) || rest",
    )
    return normalized_df.where("target != url").select("url", "target")


def infer_redirect_links(urls_df: DataFrame) -> DataFrame:
    """Return (``url``, ``target``) rows linking each HTTP(S) URL to its conventional redirect target.

    The target uses HTTPS and a lowercase host, with no mirror subdomain, default port, trailing slash, tracking
    parameters or fragment.
    """
    host = _lower_ascii(f"regexp_extract(url, {_HOST_AND_PATH}, 1)")
    host = f"regexp_replace({host}, {text(rf'^(?:{_MIRROR_SUBDOMAINS})\.(?=.*\.)|:(?:80|443)$')}, '')"
    path = f"trim(TRAILING '/' FROM regexp_extract(url, {_HOST_AND_PATH}, 2))"
    parameters = "split(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&')"
    query = f"array_join(filter({parameters}, each -> each NOT RLIKE {text(f'^(?:{_TRACKING_PARAMS})=')}), '&')"
    return urls_df.where("url RLIKE '^(?i)https?://'").selectExpr(
        "url",
        f"concat_ws('?', 'https://' || {host} || {path}, nullif({query}, '')) AS target",
    )


def with_host_and_path(urls_df: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, ASCII-lowercased) and ``path``. Both are empty if there is no ``://``."""
    return with_sql_columns(
        urls_df,
        host=_lower_ascii(f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 1)"),
        path=f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 2)",
    )


def match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``allowed`` for each matched URL. The longest rule wins, and ties favour allow."""
    rules_df = rules_df.where("action IN ('allow', 'block') AND host != ''").selectExpr(
        f"{_lower_ascii('host')} AS domain",
        "coalesce(path, '') AS prefix",
        "action = 'allow' AS allowed",
    )
    max_labels = rules_df.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    matches_df = (
        with_sql_columns(
            with_host_and_path(urls_df), domain=f"explode({host_suffixes})"
        )
        .join(broadcast_if_small(rules_df), "domain")
        .where("startswith(path, prefix)")
    )
    longest_match_df = aggregate_by(
        matches_df,
        ["url"],
        best="max((length(domain || prefix), allowed, domain || prefix AS rule))",
    )
    return longest_match_df.select("url", "best.rule", "best.allowed")


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page (``page_id``, ``url``, ``html``) against ``rules_df`` (``action``, ``host``, ``path``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. URLs are aliases if they
    are connected by any chain of links from ``redirects_df`` (``url``, ``target``), ``extract_declared_links``,
    ``build_normalization_links`` and ``infer_redirect_links``, including through URLs that were never fetched.
    A page that matches a rule takes that rule's verdict, so an explicit allow overrides any blocked alias. Any other
    page is blocked if one of its aliases is blocked, and allowed otherwise. Declared links are not verified: a blocked
    page that declares another URL as canonical also blocks that URL, unless a rule allows it.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``alias_class`` (the smallest
    alias) and, for an inherited block, the smallest ``blocked_alias``.

    A null or malformed URL has an empty host and path and matches no rule; a null ``html`` yields no links. Rules with
    an unknown action or no host are ignored, and a rule without a path matches every path. Pages with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest URL.
    """
    pages_df = deduplicate_by_key(pages_df, "url", "html", key="page_id")
    with ScratchDirectory(pages_df.sparkSession) as scratch:
        links_df = extract_declared_links(pages_df)
        if redirects_df is not None:
            links_df = links_df.unionByName(redirects_df.select("url", "target"))
        links_df = scratch.table(links_df.where("url != '' AND target != ''"))
        urls_df = pages_df.select("url").union(
            links_df.selectExpr("explode(array(url, target))")
        )
        normalization_links_df = scratch.table(build_normalization_links(urls_df))
        urls_df = scratch.table(
            urls_df.union(normalization_links_df.select("target"))
            .where("url != ''")
            .distinct()
        )
        components_df = connected_components(
            links_df.union(normalization_links_df).union(infer_redirect_links(urls_df)),
            "url",
            "target",
        )
        evaluated_df = urls_df.join(match_rules(urls_df, rules_df), "url", "left").join(
            components_df, F.expr("url = node"), "left"
        )
        evaluated_df = scratch.table(
            evaluated_df.selectExpr(
                "url", "rule", "allowed", "coalesce(component, url) AS alias_class"
            )
        )
        blocked_df = scratch.table(
            aggregate_by(
                evaluated_df.where("NOT allowed"),
                ["alias_class"],
                blocked_alias="min(url)",
            )
        )
        verdicts_df = with_host_and_path(pages_df).join(
            evaluated_df.join(blocked_df, "alias_class", "left"), "url", "left"
        )
        return settle(
            verdicts_df.selectExpr(
                "page_id",
                "host",
                "path",
                "rule",
                "IF(coalesce(allowed, blocked_alias IS NULL), 'allow', 'block') AS verdict",
                "alias_class",
                "IF(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
            )
        )
