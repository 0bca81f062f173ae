from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyward.llm.components import connected_components
from tallyward.llm.queries import URL_RULES
from tallyward.llm.storage import interim
from tallyward.llm.url_filter import (
    UrlRule,
    derive_normalised_aliases,
    extract_declared_aliases,
    classify_urls,
    create_rules_df,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, make_df, add_conflicting_columns

EDGE_SCHEMA = "source string, target string"
LONG_HOST = "a." * 5000 + "net"

# Fields: URL, host, path, matched rule, verdict, and the deciding rule inherited from an alias.
VERDICT_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block", None),
    (
        "HTTP://Www.Example.NET/en/1?q=/de/#x",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow", None),
    ("http://É.org/fr/://x", "É.org", "/fr/://x", "org/fr/", "allow", None),
    ("http://b.net?x", "b.net", "", None, "allow", None),
    ("http://tie.test/", "tie.test", "/", "tie.test", "allow", None),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/", "block", None),
    ("a.net/x", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
    ("http://short.test/1", "short.test", "/1", None, "block", "net/"),
    ("http://short.test/1", "short.test", "/1", None, "block", "net/"),
    ("http://mirror.test/", "mirror.test", "/", None, "block", "net/"),
    ("http://both.test/", "both.test", "/", None, "allow", "org/fr/"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block", None),
]
ALIASES = [
    ("http://short.test/1", "http://hop.test/"),
    ("http://hop.test/", "http://uncrawled.net/"),
    ("http://uncrawled.net/", "http://short.test/1"),
    ("http://a.net/x", "http://mirror.test/"),
    ("http://both.test/", "http://example.com/de/"),
    ("http://both.test/", "http://x.org/fr/"),
    ("http://a.net/x", None),
    (None, "http://badexample.com/de/"),
]


def test_applies_rules_and_propagates_verdicts_to_aliases(spark):
    pages_df = add_conflicting_columns(
        make_df(
            spark,
            [(case[0], "old") for case in VERDICT_CASES],
            "url string, verdict string",
        )
    )
    edge_case_rules = [
        ("block", "tie.test", ""),
        ("allow", "TIE.test", None),
        ("block", None, "/"),
        (None, "com", "/"),
    ]
    rules_df = create_rules_df(spark, URL_RULES).union(
        make_df(spark, edge_case_rules, "action string, host string, path string")
    )
    classified_df = classify_urls(
        pages_df, rules_df, make_df(spark, ALIASES, EDGE_SCHEMA)
    )
    assert_same_rows(
        classified_df.drop(*INTERNAL_COLUMN_NAMES, "alias_group"), VERDICT_CASES
    )
    assert set(INTERNAL_COLUMN_NAMES) <= set(classified_df.columns)


def test_empty_tables(spark):
    assert (
        rows(
            classify_urls(
                make_df(spark, [], "url string"),
                create_rules_df(spark, []),
                make_df(spark, [], EDGE_SCHEMA),
            )
        )
        == []
    )


def test_rejects_unknown_actions(spark):
    with pytest.raises(ValueError, match="not deny"):
        create_rules_df(spark, [UrlRule("deny", "net")])


def test_resolves_canonical_links_and_meta_refreshes(spark):
    target_by_html = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK HREF='/root' REL=Canonical>": "http://a.test/root",
        "<link rel=canonical href=//c.test/y>": "http://c.test/y",
        "<link rel=canonical href=../../../up/./z?q=../r>": "http://a.test/up/z?q=../r",
        "<link rel=canonical href=..>": "http://a.test/d/",
        "<link rel=canonical href=?p=2>": "http://a.test/d/e/f?p=2",
        "<meta http-equiv='Refresh' content=\"0; URL='next'\">": "http://a.test/d/e/next",
        "<meta http-equiv=refresh content=30><link rel=stylesheet href=s.css><link rel=canonical>": None,
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>": None,
        "<link " * 50_000: None,
        None: None,
    }
    pages_df = make_df(
        spark,
        [("http://a.test/d/e/f?p=1", html) for html in target_by_html],
        "url string, html string",
    )
    assert_same_rows(
        extract_declared_aliases(pages_df).select("target"),
        [(url,) for url in target_by_html.values() if url],
    )


def test_normalises_common_url_variants(spark):
    target_by_url = {
        "http://user@WWW.a.test:80/x/?utm_source=f&p=2#top": "https://a.test/x?p=2",
        "https://m.a.test?gclid=1": "https://a.test/",
        "https://m.test/": "https://m.test/",
    }
    urls_df = make_df(
        spark,
        [(url,) for url in [*target_by_url, "ftp://a.test/", "", None]],
        "url string",
    )
    assert_same_rows(derive_normalised_aliases(urls_df), target_by_url.items())


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (None, 1),
        (2000, 1000),
    ]
    materialised_dfs = []
    with interim(spark) as materialise:
        components_df = connected_components(
            make_df(spark, edges, "a long, b long"),
            lambda df: materialised_dfs.append(df) or materialise(df),
        )
        actual = rows(
            components_df.groupBy("component").agg(
                F.count_distinct("node"), F.count("*")
            )
        )
    assert sorted(actual) == [(0, 199, 199), (1000, 300, 300)]
    assert len(materialised_dfs) <= 25
