import re

import pytest

from streamtally.llm.plans import URL_RULES, url_verdicts
from streamtally.llm.urls import TemplateSettings, classify_urls
from tests.frames import create_df
from tests.llm.corpora import collect_dicts, with_conflicting_columns, write_dataset

RULE_SCHEMA = "host string, path string, verdict string"

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/de/",
    "://",
    "http://org",
    "http://org/",
    "http://notorg/",
    "HTTP://WWW.Example.ORG/es/x?y=http://a.com/de/",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org/en/123#/es/",
    "http://example.org/en/123#/es/",
    "http://É.com?/de/",
    "http://a.com:80/de/",
    "http://a.com/de/\n/" + "deep/" * 20_000,
]


def assert_follows_rules(rows, urls_by_page_id):
    assert sorted(row["page_id"] for row in rows) == sorted(urls_by_page_id)
    for row in rows:
        url_without_scheme = (urls_by_page_id[row["page_id"]] or "").partition("://")[2]
        host, slash, path = re.split("[?#]", url_without_scheme)[0].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        template_verdict = "block" if row["purity"] >= 0.8 else "allow"
        _, rule, verdict = max(matching_rules, default=(0, None, template_verdict))
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == (rule, verdict)


def test_edge_case_urls_follow_rules(spark, tmp_path):
    urls_by_page_id = dict(enumerate(EDGE_CASE_URLS))
    rows = [(*page, None) for page in urls_by_page_id.items()]
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    data_dir = write_dataset(tmp_path, pages=pages_df)
    assert_follows_rules(collect_dicts(url_verdicts(spark, data_dir)), urls_by_page_id)


def test_stored_pages_follow_rules(spark, corpus_dir, stored):
    urls_by_page_id = dict(stored("pages", "page_id", "url"))
    assert_follows_rules(
        collect_dicts(url_verdicts(spark, corpus_dir)), urls_by_page_id
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Return classified pages, keyed by URL without the scheme.

    Every other page is labelled. Tag pages are labelled bad on mixed.test but not on clean.test.
    """
    section_labels = {
        "en/post": 0,
        "fr/post": 0,
        "en/tag": 1,
        "fr/tag": 1,
        "ads/x": 1,
        "promo/x": 1,
    }
    pages = [
        (
            f"http://{host}/{section}/{n}.html",
            bool(is_bad and host == "mixed.test") if n % 2 else None,
        )
        for host in ("mixed.test", "clean.test")
        for section, is_bad in section_labels.items()
        for n in range(32)
    ]
    pages += [(f"http://mixed.test/es/tag/{n}.html", None) for n in range(6)]
    pages += [
        (f"http://slugs.test/{'z' * n}", True if n > 1 else None) for n in range(1, 20)
    ]
    pages += [("http://rare.test/a", True), ("http://unlabelled.test/a", None)]
    rules = [
        ("mixed.test", "/ads/x/2.", "allow"),
        ("clean.test", "/promo/x/2.", "allow"),
        ("clean.test", "/promo/x/2.", "block"),
        (None, "/", "block"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, "url string, is_bad boolean"), "host", "shape"
    )
    result_df = classify_urls(
        pages_df, pages_df.dropna(subset="is_bad"), create_df(spark, rules, RULE_SCHEMA)
    )
    return {row["url"][7:]: row for row in collect_dicts(result_df)}


def test_unlabelled_pages_inherit_host_template_verdict(judged):
    for url, row in judged.items():
        if row["rule"] is None:
            is_bad = bool(re.match("mixed.test/(../tag|ads|promo)|slugs", url))
            assert (row["verdict"], row["shape"]) == (
                "block" if is_bad else "allow",
                "mine",
            ), url


def test_variable_segments_become_wildcards_and_similar_branches_merge(judged):
    assert judged["mixed.test/es/tag/0.html"]["template"] == "/{en +2}/tag/*.html"
    assert judged["mixed.test/promo/x/0.html"]["template"] == "/{ads +1}/x/*.html"
    assert judged["slugs.test/z"]["template"] == "/*"


def test_rules_override_templates_and_ties_resolve_to_block(judged):
    assert judged["mixed.test/ads/x/2.html"]["verdict"] == "allow"
    assert judged["clean.test/promo/x/2.html"]["verdict"] == "block"


def test_single_bad_page_does_not_block_deep_path(spark):
    pages_df = create_df(
        spark, [("http://h/a/b/c/d/e", True)], "url string, is_bad boolean"
    )
    empty_rules_df = create_df(spark, [], RULE_SCHEMA)
    (row,) = collect_dicts(
        classify_urls(pages_df, pages_df, empty_rules_df, TemplateSettings(max_depth=3))
    )
    assert (row["verdict"], row["purity"]) == ("allow", pytest.approx(2 / 3))


def test_empty_input(spark):
    pages_df = create_df(spark, [], "url string, is_bad boolean")
    assert classify_urls(
        pages_df, pages_df, create_df(spark, URL_RULES, RULE_SCHEMA)
    ).isEmpty()
