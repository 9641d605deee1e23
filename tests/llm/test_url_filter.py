"""Tests for URL rule matching and verdict propagation through redirects. All URLs are fictitious."""

import random
import re

import pytest

from starcast.llm import jobs, url_filter
from tests.llm.support import collect_sorted_by_id, create_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_scalable,
    get_physical_plan,
    collect_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"
URL_RULES = dict.fromkeys(jobs.ALLOWED_URLS, "allow") | dict.fromkeys(
    jobs.BLOCKED_URLS, "block"
)


@pytest.fixture
def rules(spark):
    return url_filter.build_rule_table(spark, jobs.ALLOWED_URLS, jobs.BLOCKED_URLS)


def reference_url_match(url, rules=URL_RULES):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def make_canonical_link_html(target):
    return f"<head><LINK href='{target}' REL=canonical></head>"


def test_classifies_sample_pages_without_python_udfs(spark, sample_dir, stored_plans):
    result = jobs.url_verdicts(spark, sample_dir)
    plans = [*stored_plans, get_physical_plan(result)]
    assert not any(re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans)
    assert_scalable(*plans)
    pages = collect_rows(
        jobs.read_table(spark, sample_dir, "pages").select("page_id", "url")
    )
    matched = [(page_id, *reference_url_match(url)) for page_id, url in pages]
    expected = [(*row, URL_RULES.get(row[-1], "allow")) for row in matched]
    assert_same_rows(result.drop("alias_rule"), expected)


def test_handles_malformed_urls_and_conflicting_rules(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "://",
        "x://NET/",
        "http://É.Example.NET/en/?q#f",
        "http://planet/",
    ]
    urls += [
        "http://a.org?u=http://b.net/",
        "http://a.net",
        "http://a.org/fr/" + "x" * 100_000,
    ]
    rows = [(None, urls[4]), *enumerate(urls), *enumerate(urls)]
    rules = url_filter.build_rule_table(
        spark, jobs.ALLOWED_URLS, [*jobs.BLOCKED_URLS, "org/fr/"]
    )
    rules = rules.union(
        create_df(
            spark, [(None, "/", "block")], "host string, path string, verdict string"
        )
    )
    pages = with_conflicting_columns(create_df(spark, rows, "page_id long, url string"))
    classified = collect_rows(url_filter.classify_urls(pages, rules))
    assert_same_rows(
        [row[:4] for row in classified],
        [(n, *reference_url_match(url)) for n, url in rows],
    )
    assert all(
        verdict == URL_RULES[rule] for *_, rule, verdict, _ in classified if rule
    )


@pytest.mark.usefixtures("as_if_large")
def test_block_verdict_propagates_to_aliases_unless_one_is_allowlisted(spark, rules):
    meta_refresh = '<meta content="0; URL=/hop?a=1&amp;b=2" http-equiv="Refresh">'
    cases = [
        (
            "http://a.io/1",
            "x" * 500_000 + make_canonical_link_html("https://bad.net/x#top"),
            "block",
            "net/",
        ),
        ("https://www.a.io/1?utm_source=feed", None, "block", "net/"),
        ("http://a.io/2", make_canonical_link_html("1"), "block", "net/"),
        ("http://b.io/page", meta_refresh, "block", "example.com/de/"),
        ("http://bad.net:80", "", "block", "net/"),
        (
            "http://c.io/",
            make_canonical_link_html("//example.net/en/ok"),
            "allow",
            "example.net/en/",
        ),
        ("http://example.net/en/ok", None, "allow", None),
        (
            "http://worse.net/y",
            make_canonical_link_html("http://example.net/en/ok"),
            "block",
            None,
        ),
        ("http://d.io/", make_canonical_link_html("http://e.io/"), "allow", None),
        (
            "http://e.io/",
            make_canonical_link_html("http://d.io/") + '<a href="http://bad.net/x">',
            "allow",
            None,
        ),
        (None, make_canonical_link_html("http://bad.net/x"), "allow", None),
    ]
    cases += [
        (f"http://m{n}.io/", make_canonical_link_html("http://a.io/1"), "block", "net/")
        for n in range(200)
    ]
    hops = ["http://b.io/hop?a=1&b=2", *(f"http://hop{n}.io/" for n in range(12))]
    redirects = create_df(
        spark,
        list(zip(hops, [*hops[1:], "http://example.com/de/"])),
        "url string, target string",
    )
    pages = create_df(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGE_SCHEMA
    )
    classified = collect_sorted_by_id(url_filter.classify_urls(pages, rules, redirects))
    assert [(row["verdict"], row["alias_rule"]) for row in classified] == [
        case[2:] for case in cases
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_host_skew_in_rules_and_pages(spark, stored_plans):
    rng = random.Random(3)
    allowed = [f"video.io/{n}" for n in range(0, 3000, 7)]
    blocked = [f"video.io/{n}" for n in range(0, 3000, 2)]
    urls = [
        f"http://{rng.choice(['', 'eu.'])}video.io/{rng.randrange(9999)}"
        for _ in range(400)
    ]
    rows = list(enumerate([*urls, *["http://video.io/14"] * 200, "http://other.io/14"]))
    rules = url_filter.build_rule_table(spark, allowed, blocked)
    classified = url_filter.classify_urls(
        create_df(spark, rows, "page_id long, url string"), rules
    )
    verdicts = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    matched = [(page_id, *reference_url_match(url, verdicts)) for page_id, url in rows]
    expected = [(*row, verdicts.get(row[-1], "allow")) for row in matched]
    assert_same_rows(classified.drop("alias_rule"), expected)
    assert not any("collect_" in plan for plan in stored_plans)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        collect_rows(
            url_filter.classify_urls(
                create_df(spark, [], PAGE_SCHEMA),
                url_filter.build_rule_table(spark, [], []),
            )
        )
        == []
    )
