from dataclasses import astuple
from itertools import product

import numpy as np
import pytest

from oddhours.llm.queries import URL_RULES, url_verdicts
from oddhours.llm.tables import read_table
from oddhours.llm.urls import (
    UrlRule,
    derive_weak_labels,
    host_reputation,
    classify_urls,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    is_native,
    random_text,
    run_statement,
    table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal

# All URLs in this file are made up.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://example.org?a=/es/",
        "x://ORG/#/es/",
    ),
    *(
        "http://A.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://example.org/en/12?u=http://x.com/de/",
    ),
    *(
        "http://notexample.org/es/",
        "http://telecom/de/",
        "http://É.com/de/\nx",
        "http://a.com:80/de/",
        "a:b://c.com/fr/",
    ),
    "http://" + "a." * 5000 + "com/fr/" + "b" * 50_000,
]


def make_pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def make_outcomes(spark, counts_by_host):
    rows = [
        (f"https://{host}/{n}", n < bad_count)
        for host, (bad_count, total) in counts_by_host.items()
        for n in range(total)
    ]
    return table(spark, "url string, bad boolean", rows)


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    expected = run_statement("url_rules", pages=read_table(spark, sample_dir, "pages"))
    assert_tables_equal(verdicts.select(expected.column_names), expected)
    assert is_native(verdicts)


def test_only_rules_block_edge_case_urls_when_outcomes_are_empty(spark):
    pages = make_pages(spark, EDGE_CASE_URLS)
    empty_outcomes = make_outcomes(spark, {})
    verdicts = classify_urls(
        with_conflicting_columns(pages, "host", "rule"), empty_outcomes, URL_RULES
    )
    expected = run_statement("url_rules", pages=pages)
    assert_tables_equal(verdicts.select(expected.column_names), expected)
    assert [
        row["page_id"]
        for row in collect_sorted_by_id(verdicts, "page_id")
        if row["verdict"] == "block"
    ] == [7, 9, 12]
    assert classify_urls(pages.limit(0), empty_outcomes).count() == 0


def test_rules_dataframe_and_rules_list_give_same_verdicts(spark):
    hosts = ["test", "a.test", "b.a.test", "ba.test"]
    paths = ["", "/", "/x", "/x/", "/x/y"]
    rules = [
        UrlRule(("allow", "block")[n % 4 > 1], *host_path)
        for n, host_path in enumerate(product(hosts, paths))
        if n % 3
    ]
    rules += [*URL_RULES, UrlRule("allow", "com", "/de/"), UrlRule("block", "telecom")]
    rows = [
        *map(astuple, rules[:-1] * 2),
        ("block", "telecom", None),
        ("block", None, "/"),
        (None, "org", "/es/1"),
    ]
    rules_df = table(spark, "verdict string, host string, path string", rows)
    urls = [
        *EDGE_CASE_URLS,
        *(f"http://{host}{path}" for host, path in product(hosts, paths)),
    ]
    pages = with_conflicting_columns(make_pages(spark, urls * 2), "rule_host", "length")
    empty_outcomes = make_outcomes(spark, {})
    assert_tables_equal(
        classify_urls(pages, empty_outcomes, rules_df),
        classify_urls(pages, empty_outcomes, rules),
    )
    assert classify_urls(pages, empty_outcomes, rules_df.limit(0)).filter(
        "rule IS NULL"
    ).count() == 2 * len(urls)


def test_large_blocklist_is_joined_without_python_udfs(spark):
    host_path_exprs = (
        "IF(id % 3 = 0, 'hot.test', concat('h', id, '.test')) AS host",
        "concat('/', id, '/') AS path",
    )
    blocklist = spark.range(0, 200_000, 2).selectExpr(
        "'block' AS verdict", *host_path_exprs
    )
    pages = (
        spark.range(3000)
        .selectExpr("id", *host_path_exprs)
        .selectExpr("id", "concat('x://www.', host, path, 'a') AS url")
    )
    verdicts = classify_urls(pages, make_outcomes(spark, {}), blocklist)
    assert [row["verdict"] for row in collect_sorted_by_id(verdicts, "id")] == [
        "block",
        "allow",
    ] * 1500
    assert is_native(verdicts)


def test_hosts_with_few_observations_shrink_towards_domain_prior(spark):
    counts_by_host = {f"{name}.spam.co.uk": (29, 30) for name in "abcdef"}
    counts_by_host |= {f"{name}.fine.co.uk": (1, 30) for name in "abcdef"}
    counts_by_host |= {
        "once.fine.co.uk": (1, 1),
        "rogue.fine.co.uk": (400, 400),
        "once.spam.co.uk": (0, 1),
    }
    cases = {
        "http://me@new.spam.co.uk:8080/": "block",
        "http://once.spam.co.uk/": "allow",
        "http://once.fine.co.uk/": "allow",
        "http://rogue.fine.co.uk/": "block",
        "http://unseen.test/": "allow",
        "http://192.0.2.1/": "allow",
        "http://a.spam.co.uk/ok": "allow",
        "http://b.spam.co.uk/ok": "block",
    }
    rules = [UrlRule("allow", "spam.co.uk", "/ok"), UrlRule("block", "b.spam.co.uk")]
    pages = make_pages(spark, cases)
    rows = collect_sorted_by_id(
        classify_urls(pages.union(pages), make_outcomes(spark, counts_by_host), rules),
        "page_id",
    )
    assert rows[::2] == rows[1::2]
    # With one good page, a spam domain's host has a high estimated bad share, but its lower bound is too low to block it.
    assert rows[2]["bad_share_bound"] < 0.5 < rows[2]["bad_share"]
    assert [row["verdict"] for row in rows[::2]] == list(cases.values())


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_shares = rng.beta(3, 9, 600)
    totals = rng.integers(1, 15, 600)
    bad_counts = rng.binomial(totals, true_shares)
    counts_by_host = {
        f"h{n:03}.site.test": (int(bad_counts[n]), int(totals[n])) for n in range(600)
    }
    rows = collect_sorted_by_id(
        host_reputation(make_outcomes(spark, counts_by_host)), "host"
    )
    estimated_shares, lower_bounds = (
        np.array([row[name] for row in rows])
        for name in ("bad_share", "bad_share_bound")
    )
    assert estimated_shares == pytest.approx((bad_counts + 3) / (totals + 12), abs=0.06)
    assert (
        np.mean((estimated_shares - true_shares) ** 2)
        < np.mean((bad_counts / totals - true_shares) ** 2) / 2
    )
    assert 0.92 < np.mean(lower_bounds < true_shares) < 0.99


def test_weak_labels_use_only_visible_text(spark):
    article = " ".join(f"the {random_text(n, 5)}" for n in range(10))
    spam = "buy | " * 200
    html_pages = [
        f"<script>{spam}</script><nav>{spam}</nav><!-- {spam} --><p>{article}</p>",
        f"<p>{spam}",
        "",
        None,
    ]
    labels = derive_weak_labels(
        table(spark, "url string, html string", zip("abcd", html_pages))
    )
    assert dict(labels.collect()) == {"a": False, "b": True, "c": True}
