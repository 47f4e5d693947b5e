"""Tests for URL filter rules and aliases. All URLs and pages are synthetic."""

from urllib.parse import urljoin

from quayside.cli import jobs_in, main
from quayside.llm import jobs
from quayside.llm.url_filter import (
    extract_declared_links,
    apply_url_rules,
    build_rule_table,
)
from tests.comparison import assert_rows

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
    "a.test/bb": "block",
    "b.a.test/": "allow",
    "spam.test": "block",
    "net/": None,
}


def judge(spark, urls, links=()):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    links = spark.createDataFrame(list(links), "url string, target string")
    return apply_url_rules(pages_df, build_rule_table(spark, RULES), links)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("ftp://com/de/x://y", "com", "/de/x://y", "com/de/", "block"),
        ("http://É.net/\nx", "É.net", "/\nx", None, "allow"),
        ("http://b.a.test/bb", "b.a.test", "/bb", "b.a.test/", "allow"),
        ("http://x.spam.test#/a", "x.spam.test", "", "spam.test", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_rows(
        judge(spark, [row[0] for row in expected]).drop("blocked_alias"), expected
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    redirect_chain = [
        (f"http://hop.net/{n}", f"https://HOP.net/{n + 1}#top") for n in range(9)
    ]
    links = [
        *redirect_chain,
        ("http://hop.net/9", "http://spam.test/never-crawled"),
        ("http://hop.net/4", "http://good.org/"),
        ("http://loop.net/a", "http://loop.net/b"),
        ("http://loop.net/b", "http://loop.net/a"),
        ("no address", "http://spam.test/"),
        (None, None),
    ]
    expected = [
        ("http://hop.net/0", "block", "spam.test/never-crawled"),
        ("http://hop.net/0?other", "allow", None),
        ("http://good.org/", "allow", None),
        ("http://loop.net/a", "allow", None),
        (None, "allow", None),
    ]
    verdicts_df = judge(spark, [row[0] for row in expected], links)
    assert_rows(verdicts_df.select("url", "verdict", "blocked_alias"), expected)


def test_handles_empty_input(spark):
    assert judge(spark, []).count() == 0


def test_extracts_canonical_and_meta_refresh_links(spark):
    base_url = "http://a.net/x/y/page?q"
    hrefs = [
        "https://b.net/",
        "//c.net/p",
        "/top",
        "near",
        "../up/./z?k",
        "?k",
        "../../..",
    ]
    html_bodies = [
        *(f'<LINK href="{href}" rel=canonical>' for href in hrefs),
        """<meta content="0; URL='/moved?a&amp;b'" http-equiv="Refresh">""",
        '<!-- <link rel="canonical" href="/no"> --><link rel="stylesheet" href="/no">',
        """<script>"<link rel='canonical' href='/no'>"</script>""" + "<p " * 50_000,
        None,
    ]
    pages_df = spark.createDataFrame(
        [(base_url, html) for html in html_bodies], "url string, html string"
    )
    expected = [(base_url, urljoin(base_url, href)) for href in [*hrefs, "/moved?a&b"]]
    assert_rows(extract_declared_links(pages_df), expected)


def test_cli_follows_declared_links_and_redirect_log(spark, tmp_path):
    pages = [
        (1, "http://a.net/", '<link rel="canonical" href="/b">'),
        (2, "http://c.net/", None),
    ]
    log_path = str(tmp_path / "redirects")
    output_path = str(tmp_path / "verdicts")
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    spark.sql("SELECT 'http://a.net/b' url, 'http://spam.test/' target").write.parquet(
        log_path
    )
    options = [
        "--rules",
        '{"spam.test/": "block"}',
        "--redirects",
        log_path,
        "--output",
        output_path,
    ]
    assert main(["filter_pages", str(tmp_path), *options], jobs_in(jobs)) == 0
    assert_rows(
        spark.read.parquet(output_path)["page_id", "verdict"],
        [(1, "block"), (2, "allow")],
    )
