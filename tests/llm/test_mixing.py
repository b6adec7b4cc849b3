"""Tests for the sampling rates that rebalance domains to their target shares."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import physical_plan, read_rows, sorted_tuples, tuples
from tests.llm.corpus import make_documents_df, split, with_conflicting_columns
from tests.rows import df_from_tuples
from tillstream.llm import queries
from tillstream.llm.mixing import fit_rates, mix, plan_mix

DOMAIN_WORDS = {
    "fruit": ["apple", "pear", "plum", "fig"],
    "tools": ["saw", "drill", "file", "axe"],
}
UNIFORM_WEIGHTS = {"fruit": 1, "tools": 1}


@pytest.fixture
def labelled(spark):
    rows = [(" ".join(words), domain) for domain, words in DOMAIN_WORDS.items()] + [
        ("apple saw", None)
    ]
    return df_from_tuples(spark, rows, text="string", domain="string")


def fit_sampling_rates(spark, posteriors, token_counts, *args) -> np.ndarray:
    rows = [
        (i, 1, int(token_counts[i]), posterior.tolist())
        for i, posterior in enumerate(posteriors)
    ]
    schema = "n int, copies int, tokens long, posteriors array<double>"
    rates_df = fit_rates(spark.createDataFrame(rows, schema).coalesce(1), *args)
    return np.array(sorted_tuples(rates_df.select("n", "rate")))[:, 1]


def test_soft_assignments_meet_targets_with_bounded_rates(spark):
    rng = np.random.default_rng(1)
    weights = np.array([0.2, 0.35, 0.45])
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 400)
    token_counts = rng.integers(1, 500, 400)
    rates = fit_sampling_rates(
        spark, posteriors, token_counts, weights.tolist(), 1.5, 40_000
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        40_000 * weights, rel=0.005
    )
    assert (rates.min(), rates.max()) == (0, 1.5)


def test_infeasible_targets_get_closest_feasible_rates(spark):
    rates = fit_sampling_rates(spark, np.eye(2), [900, 100], [1, 1], 2.0, 900)
    assert rates == pytest.approx([0.5, 2.0])


def test_nearly_absent_domain_does_not_downsample_other_domains(spark):
    rates = fit_sampling_rates(spark, np.eye(3), [6000, 3000, 5], [1, 1, 1], 1.0)
    assert rates == pytest.approx([0.5, 1.0, 1.0])


def test_sampling_meets_target_shares_and_preserves_columns(spark, labelled):
    rng = random.Random(2)
    domains = rng.choices(list(DOMAIN_WORDS), [4, 1], k=3000)
    rows = [
        (i, " ".join(rng.choices(DOMAIN_WORDS[domain], k=10)))
        for i, domain in enumerate(domains)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = mix(docs, labelled, UNIFORM_WEIGHTS)
    sampled_counts = Counter(domains[doc_id] for doc_id, *_ in tuples(mixed_df))
    assert sampled_counts == pytest.approx({"fruit": 1500, "tools": 1500}, rel=0.06)
    assert mixed_df.distinct().exceptAll(docs).count() == 0
    assert not re.search("Python|Arrow", physical_plan(mixed_df))


def test_handles_edge_case_rows(spark, labelled):
    rows = [
        (1, None),
        (2, " \t"),
        (3, "apple\nsaw"),
        (3, "apple\nsaw"),
        (4, "unheard of"),
    ]
    rows += [(None, "plum " * 300_000), (5, "axe " * 100_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "posteriors", "word"
    )
    plan_df = plan_mix(docs, labelled, {**UNIFORM_WEIGHTS, "unlabelled": 5})
    actual_df = plan_df.selectExpr(
        "doc_id", "tokens", "round(posteriors.fruit, 3)", "round(rate, 2)"
    )
    assert sorted_tuples(actual_df) == [
        *[(None, 300_000, 1, 0.67), (1, 0, 0.5, 0), (2, 0, 0.5, 0)],
        *[(3, 2, 0.5, 1.33), (3, 2, 0.5, 1.33), (4, 2, 0.5, 1.33), (5, 100_000, 0, 2)],
    ]


def test_handles_empty_documents_or_labels(spark, labelled):
    assert mix(make_documents_df(spark, []), labelled, UNIFORM_WEIGHTS).count() == 0
    plan_df = plan_mix(
        make_documents_df(spark, [(1, "apple")]), labelled.limit(0), UNIFORM_WEIGHTS
    )
    assert tuples(plan_df.select("rate", "draws")) == [(1, 1)]


def test_query_meets_language_targets_against_ground_truth(spark, export_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(export_dir, "documents")}
    unlabelled_ids = set(docs_by_id) - {
        row["doc_id"] for row in read_rows(export_dir, "labels")
    }
    expected_tokens = Counter()
    correctly_classified = []
    for row in queries.mixing_rates(spark, export_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert row.tokens == len(split(doc["text"])) and abs(row.draws - row.rate) < 1
        expected_tokens[doc["lang"]] += row.rate * row.tokens
        correctly_classified += [row[f"share_{doc['lang']}"] > 0.5] * (
            row.doc_id in unlabelled_ids
        )
    shares = {
        language: tokens / expected_tokens.total()
        for language, tokens in expected_tokens.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_TARGETS, abs=0.01)
    assert np.mean(correctly_classified) > 0.95 and not docs_by_id
