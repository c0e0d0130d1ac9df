"""Test URL rules and block propagation to aliases. All hosts and pages are synthetic."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, table
from tillhouse.llm import urls
from tillhouse.llm.urls import extract_declared_links, apply_url_rules

RULES = [
    ("allow", "test", "/ok/"),
    ("block", "BAD.test", "/"),
    ("allow", "bad.test", "/about"),
    ("block", "tie.test", None),
    ("allow", "tie.test", ""),
    ("block", None, "/"),
]


def pages(spark, rows):
    df = table(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(0) for name in ("host", "rule", "address", "tag")}
    )


def make_rules_df(spark, rows=RULES):
    return table(spark, rows, "action string, host string, path string")


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(urls, "_MAX_BROADCAST_RULES", broadcast_limit)
    long_hostname = "a." * 20_000 + "bad.test"
    cases = {
        "http://A.Bad.TEST/Ok?u=http://x/#y": (
            "a.bad.test",
            "/Ok",
            "bad.test/",
            "block",
        ),
        "https://bad.test/ok/1": ("bad.test", "/ok/1", "bad.test/", "block"),
        "https://bad.test/about-us#x": (
            "bad.test",
            "/about-us",
            "bad.test/about",
            "allow",
        ),
        "https://notbad.test/ok/": ("notbad.test", "/ok/", "test/ok/", "allow"),
        "https://bad.test?q=/": ("bad.test", "", None, "allow"),
        "https://bad.test.É/": ("bad.test.É", "/", None, "allow"),
        "x\n://tie.test": ("tie.test", "", "tie.test", "allow"),
        f"http://{long_hostname}/": (long_hostname, "/", "bad.test/", "block"),
        "bad.test/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    actual = collect_row_counts(
        apply_url_rules(pages(spark, rows), make_rules_df(spark)).drop("inherited_rule")
    )
    assert actual == Counter((page_id, *cases[url]) for page_id, url, _ in rows)


def test_link_extraction_follows_browser_parsing_rules(spark):
    html_snippets = [
        """<LINK href='../b?x=1&amp;y=2' REL="Canonical">""",
        "<link rel=canonical href=//other.test/c>",
        """<meta content="0; URL='/moved'" http-equiv="Refresh"/>""",
        """<!-- <link rel="canonical" href="/no"> --><link rel="stylesheet" href="/no">""",
        """<script>'<link rel="canonical" href="/no">'</script>""",
        """<meta http-equiv="refresh" content="30"><link rel="canonical" href="http://[">""",
        "<!--" * 50_000,
    ]
    rows = [
        (n, "https://site.test/dir/sub/a", html) for n, html in enumerate(html_snippets)
    ]
    targets = [
        "https://site.test/dir/b?x=1&y=2",
        "https://other.test/c",
        "https://site.test/moved",
    ]
    assert collect_row_counts(
        extract_declared_links(pages(spark, rows)).dropna(), "target"
    ) == Counter(zip(targets))


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_link(url):
        return f'<link rel="canonical" href="{url}">'

    hops = [f"http://hop.test/{n}" for n in range(40)]
    redirects = [
        *pairwise([*hops, "http://bad.test/uncrawled"]),
        (None, hops[0]),
        (hops[0], None),
    ]
    redirects += [("http://loop.test/a", "http://loop.test/b")] * 2
    redirects += [("http://loop.test/b", "http://loop.test/a")]
    blocked_aliases = [
        (1, "HTTP://HOP.test/0#top", None),
        (2, "http://m.test/", make_canonical_link(hops[9])),
    ]
    blocked_aliases += [
        (3, "http://beyond.test/", make_canonical_link("http://friend.test/ok/"))
    ]
    other_pages = [
        (4, "http://friend.test/ok/", make_canonical_link(hops[3])),
        (5, "http://loop.test/a", ""),
    ]
    other_pages += [
        (6, None, make_canonical_link(hops[0])),
        (7, "http://bad.test/x", make_canonical_link("/about")),
    ]
    redirects_df = table(spark, redirects, "url string, target string")
    result_df = apply_url_rules(
        pages(spark, blocked_aliases + other_pages), make_rules_df(spark), redirects_df
    )
    assert collect_row_counts(
        result_df, "page_id", "verdict", "inherited_rule"
    ) == Counter(
        [(n, "block", "bad.test/") for n in (1, 2, 3)]
        + [
            (4, "allow", None),
            (5, "allow", None),
            (6, "allow", None),
            (7, "block", None),
        ]
    )


def test_handles_empty_input_and_rejects_unknown_actions(spark):
    assert apply_url_rules(pages(spark, []), make_rules_df(spark, [])).isEmpty()
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            pages(spark, [(1, "a://b/", "")]),
            make_rules_df(spark, [("deny", "b", "/")]),
        )
