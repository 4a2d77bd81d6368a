"""Filter pages by applying allow and block rules to their URLs and URL aliases.

Redirects and canonical links indicate that two URLs serve the same content. Each connected component of these links is
a set of aliases, and a block on any URL, crawled or not, propagates to its whole component. A direct rule match always
takes precedence: an explicitly allowed page stays allowed regardless of its aliases.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.components import connected_components
from airshed.llm.hot_keys import HotKeys
from airshed.llm.page_links import extract_alias_links
from airshed.operators.frames import aggregate, create_literal_df, with_columns
from airshed.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``action`` and ``rule`` from a short list such as ``[(BLOCK, "example.com/ads/")]``."""
    return create_literal_df(spark, list(rules), "action STRING, rule STRING")


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page row.

    ``rules`` may be of any size and has an ``action`` and a ``rule`` (a host plus a path prefix). A rule matches its
    host and all subdomains. The longest match wins, and ties go to allow rules. A page with no matching rule is blocked
    if a rule blocks one of its aliases; ``blocked_alias`` is the lexicographically smallest such alias.
    Aliases come from the pages' ``html`` and from ``redirects`` (``url``, ``target``); scheme and fragment are ignored.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or lacks ``://`` has an empty host
    and path, no rule and no alias, and is allowed. Rules with no host or an unknown action are ignored.
    """
    rules = _parse_rules(rules)
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.selectExpr("string(url)", "string(target)"))
    valid_links = links.where(
        f"{_extract_host('url')} != '' AND {_extract_host('target')} != ''"
    )
    edges = valid_links.selectExpr(_normalise_url("url"), _normalise_url("target"))
    blocked_df = _find_blocked_addresses(connected_components(edges), rules)

    normalised_df = pages.selectExpr(
        "page_id", "string(url) AS url", f"{_normalise_url('string(url)')} AS address"
    )
    joined_df = HotKeys.of(normalised_df, ["address"]).join(
        _with_matching_rule(normalised_df, rules), blocked_df, ["page_id"], "left"
    )
    verdict_expr = (
        f"coalesce(action, if(blocked_alias IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict"
    )
    blocked_alias_expr = "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias"
    return joined_df.selectExpr(
        "page_id", "url", "host", "path", "rule", verdict_expr, blocked_alias_expr
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the pages that :func:`evaluate_url_rules` allows. The join key includes the id to avoid hot-URL skew."""
    verdicts = evaluate_url_rules(pages, rules, redirects)
    blocked_df = stage(
        verdicts.where(f"verdict = '{BLOCK}'").select("page_id", "url").distinct()
    )
    return pages.join(
        blocked_df,
        [pages[name].eqNullSafe(blocked_df[name]) for name in blocked_df.columns],
        "left_anti",
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_UPPER.lower()}')"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), '{_URL_PARTS_PATTERN}', {group_index})"


def _extract_host(url: str) -> str:
    return _ascii_lower(_extract_url_part(url, 1))


def _normalise_url(url: str) -> str:
    """Build the SQL expression for a URL's node id in the alias graph. An empty path is normalised to ``/``."""
    return f"concat({_extract_host(url)}, coalesce(nullif({_extract_url_part(url, 2)}, ''), '/'), {_extract_url_part(url, 3)})"


def _parse_rules(rules: DataFrame) -> DataFrame:
    domain_expr = "substring_index(rule, '/', 1)"
    parsed_df = rules.where(f"action IN ('{ALLOW}', '{BLOCK}')").selectExpr(
        "action",
        "rule",
        f"{_ascii_lower(domain_expr)} AS domain",
        f"substring(rule, length({domain_expr}) + 1) AS prefix",
    )
    return parsed_df.where("domain != ''")


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the best-matching ``rule`` and its ``action``, if any.

    Rules are looked up once per distinct host, regardless of its page count.
    """
    parsed_df = with_columns(
        df, {"host": _extract_host("url"), "path": _extract_url_part("url", 2)}
    )
    (max_labels,) = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    host_counts = stage(aggregate(parsed_df, ["host"], {"n_urls": "count(*)"}))
    domains = host_counts.selectExpr("host", f"explode({suffixes_expr}) AS domain")
    candidate_expr = f"struct(length(rule) AS length, action = '{ALLOW}' AS allows, rule, action, prefix)"
    host_rules = stage(
        aggregate(
            domains.join(rules, "domain"),
            ["host"],
            {"candidates": f"collect_set({candidate_expr})"},
        )
    )
    best_match_expr = (
        "array_max(filter(candidates, candidate -> startswith(path, candidate.prefix)))"
    )
    hot_hosts = HotKeys.from_sizes(host_counts, ["host"], "n_urls")
    matched_df = with_columns(
        hot_hosts.join(parsed_df, host_rules, df.columns, "left"),
        {"best": best_match_expr},
    )
    return matched_df.select(*parsed_df.columns, "best.rule", "best.action")


def _find_blocked_addresses(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` whose component has a rule-blocked URL, with the smallest one as ``blocked_alias``."""
    members = components.union(components.selectExpr("root AS node", "root").distinct())
    matched_df = _with_matching_rule(
        members.selectExpr("node", "root", "concat('://', node) AS url"), rules
    )
    blocked_roots = stage(
        aggregate(
            matched_df.where(f"action = '{BLOCK}'"),
            ["root"],
            {"blocked_alias": "min(node)"},
        )
    )
    blocked_df = HotKeys.of(components, ["root"]).join(members, blocked_roots, ["node"])
    return stage(blocked_df.selectExpr("node AS address", "blocked_alias"))
