"""Tests for URL filter rules and block propagation to aliases. All URLs and pages are synthetic."""

from airshed.llm.page_links import extract_alias_links
from airshed.llm.presets import URL_RULES
from airshed.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked_pages,
    evaluate_url_rules,
    build_rule_table,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    collect_as_dicts,
    table,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def canonical(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/\n" + "y" * 100_000
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", BLOCK),
        "HTTPS://WWW.Example.NET/en/1?q=/de/#f": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://internet/x": ("internet", "/x", None, ALLOW),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?next=http://b.org/fr/": ("a.net", "", None, ALLOW),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        f"x://ÄB.example.com{long_path}": (
            "Äb.example.com",
            long_path,
            "example.com/de/",
            BLOCK,
        ),
        "http://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://tie.test/": ("tie.test", "/", "tie.test/", ALLOW),
        "file:///net/": ("", "/net/", None, ALLOW),
        "a.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    edge_case_rules = [
        (BLOCK, "tie.test/"),
        (ALLOW, "tie.test/"),
        (BLOCK, "/"),
        (BLOCK, None),
        ("warn", "com/"),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA),
        "host",
        "rule",
        "verdict",
    )
    actual = collect_as_dicts(
        evaluate_url_rules(
            pages_df, build_rule_table(spark, [*URL_RULES, *edge_case_rules] * 2)
        )
    )
    assert len(actual) == 2 * len(cases)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in actual
    } == cases


def test_extracts_alias_links_only_from_valid_tags(spark):
    cases = {
        "<LINK HREF='../up?a=1&amp;b=2' REL='alternate Canonical'>": "http://s.test/up?a=1&b=2",
        "<link rel=canonical href=//other.test/x >": "http://other.test/x",
        '<base href="http://base.test/dir/"><link rel="canonical" href="leaf"/>': "http://base.test/dir/leaf",
        """<meta content="0; URL='/moved'" http-equiv="Refresh">""": "http://s.test/moved",
        "<p>" * 100_000 + canonical("/late"): "http://s.test/late",
        '<meta http-equiv="refresh" content="30">': None,
        f"<!-- {canonical('/a')} --><script>'{canonical('/b')}'</script>": None,
        '<link rel="stylesheet" href="canonical.css">': None,
        canonical("http://[broken"): None,
        "<!--<link " * 20_000: None,
        None: None,
    }
    pages = [
        (page_id, f"http://s.test/dir/{page_id}", html)
        for page_id, html in enumerate(cases)
    ]
    links_df = extract_alias_links(
        table(spark, [*pages, (99, None, canonical("http://a.test/"))], PAGES_SCHEMA)
    )
    assert dict(links_df.collect()) == {
        url: cases[html] for _, url, html in pages if cases[html]
    }


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, small_pieces):
    rows = [
        (1, "https://mirror.test/a#top", canonical("http://spam.net/uncrawled")),
        (2, "http://short.test/0", None),
        (3, "http://site.org/fr/a", canonical("http://MIRROR.test/a")),
        (4, "http://mirror.test/a?page=2", None),
        (5, "http://fine.test/a", canonical("http://example.net/en/a")),
        (6, "http://example.com/de/a", canonical("http://home.test")),
        (7, "http://home.test/", None),
    ]
    hops = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}")
        for hop in range(12)
    ]
    hops += [("http://short.test/12", rows[0][1]), (None, rows[4][1])]
    redirects_df = table(spark, hops, "url STRING, target STRING")
    pages_df = add_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    rules_df = build_rule_table(spark, URL_RULES)
    actual = collect_as_dicts(evaluate_url_rules(pages_df, rules_df, redirects_df))
    assert {
        row["page_id"]: (row["verdict"], row["blocked_alias"]) for row in actual
    } == {
        **dict.fromkeys([1, 2], (BLOCK, "spam.net/uncrawled")),
        **dict.fromkeys([3, 4, 5], (ALLOW, None)),
        6: (BLOCK, None),
        7: (BLOCK, "example.com/de/a"),
    }
    allowed_pages = collect_as_dicts(drop_blocked_pages(pages_df, rules_df))
    assert sorted(row["page_id"] for row in allowed_pages) == [
        2,
        3,
        4,
        5,
    ] and preserves_conflicting_columns(allowed_pages)


def test_handles_empty_pages_and_rules(spark):
    assert (
        collect_as_dicts(
            evaluate_url_rules(
                table(spark, [], PAGES_SCHEMA), build_rule_table(spark, [])
            )
        )
        == []
    )
