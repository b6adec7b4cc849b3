"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import by_key, physical_plan, read_rows, sorted_tuples, tuples
from tests.llm.corpus import with_conflicting_columns
from tests.rows import df_from_tuples
from tillstream.llm import queries
from tillstream.llm.url_filter import Rule, judge_urls

URL_RULE_CASES = {
    "http://NET/": ("net", "/", "net/", "block"),
    "https://a.b.net/x?y#z": ("a.b.net", "/x", "net/", "block"),
    "https://a.net": ("a.net", "", None, "allow"),
    "https://a.net?q=/": ("a.net", "", None, "allow"),
    "https://internet/x": ("internet", "/x", None, "allow"),
    "https://m.Example.NET/en/1": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/", "block"),
    "x://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "a.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.net/" + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", "block"),
}


def make_pages_df(spark, urls):
    return df_from_tuples(spark, zip(urls), url="string")


def make_labelled_pages_df(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled pages from per-host (total, bad) counts, plus one unlabelled page."""
    rows = [
        (f"x://{host}", n < bad)
        for host, (total, bad) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(
        [*rows, ("http://unrated.test/", None)], "url string, bad boolean"
    )


def test_applies_rules_and_handles_edge_case_rows(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]),
        "host",
        "verdict",
        "site",
        "bad",
    )
    verdicts_df = judge_urls(
        pages_df, make_labelled_pages_df(spark, {}), queries.URL_RULES
    )
    actual = tuples(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "site")
    )
    assert Counter(actual) == {
        (url, *result, "extra"): 2 for url, result in URL_RULE_CASES.items()
    }


def test_hosts_use_domain_prior_and_are_blocked_only_with_enough_evidence(
    spark, tiny_slices
):
    counts = {f"www.fine{n}.test": (40, 4) for n in range(10)}
    counts |= {f"{name}.spam.test": (40, 38) for name in "abc"}
    counts |= {
        "honest.spam.test": (300, 9),
        "once.test": (1, 1),
        "spam.co.uk": (60, 58),
    }
    counts |= {"fine.co.uk": (90, 2)}
    expected = dict.fromkeys([*counts, "new.test", "new.co.uk", "10.0.0.1"], "allow")
    expected |= dict.fromkeys(["a.spam.test", "b.spam.test", "spam.co.uk"], "block")
    expected |= dict.fromkeys(["user@a.spam.test.:8080", "new.spam.co.uk"], "block")
    pages_df = make_pages_df(
        spark, [f"http://{host}/" for host in expected] + ["http://once.test/"] * 50
    )

    verdicts_df = judge_urls(
        pages_df,
        make_labelled_pages_df(spark, counts),
        [Rule("allow", "c.spam.test", "/")],
        0.4,
    )
    assert verdicts_df.count() == len(expected) + 50
    assert by_key(verdicts_df.distinct(), "host", "verdict") == expected


def test_shrinkage_matches_posterior_mean_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(1)
    true_shares = {f"host{n}.site.test": rng.beta(2, 6) for n in range(600)}
    counts = {
        host: (10, rng.binomial(10, share)) for host, share in true_shares.items()
    }
    verdicts_df = judge_urls(
        make_pages_df(spark, [f"http://{host}" for host in true_shares]),
        make_labelled_pages_df(spark, counts),
    )
    rows = tuples(verdicts_df.select("host", "bad_share", "bad_share_bound"))
    for host, share, _ in rows:
        assert share == pytest.approx((counts[host][1] + 2) / 18, abs=0.05)
    assert 0.9 < np.mean([bound <= true_shares[host] for host, _, bound in rows]) < 0.99


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_urls(
            make_pages_df(spark, []), make_labelled_pages_df(spark, {}).limit(0)
        ).count()
        == 0
    )


def test_query_applies_rules_to_all_pages_without_python_udfs(spark, export_dir):
    expected = []
    for page in read_rows(export_dir, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    verdicts_df = queries.url_verdicts(spark, export_dir)
    assert sorted_tuples(verdicts_df.drop("bad_share", "bad_share_bound")) == sorted(
        expected
    )
    assert not re.search("Python|Arrow", physical_plan(verdicts_df))
