"""Tests that evaluate models on a holdout week and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from tests import awkward
from tests.compare import assert_same_table, by_key, read_rows, sorted_tuples, tuples
from tests.rows import at, logged
from tillstream.analytics.sessions import FUNNEL_STAGES
from tillstream.functions.times import HOUR, WEEK
from tillstream.models.recommendations import INTERACTION_TYPES
from tillstream.models.segments import FEATURE_COLUMNS
from tillstream.plans import predictions
from tillstream.plans.catalog import public_functions
from tillstream.plans.defaults import FORECAST_FROM, LEARN_BEFORE
from tillstream.schemas import LOG_ORDER


@pytest.fixture(scope="module", params=["large_export_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def has_patterns(data_dir, awkward_dir) -> bool:
    """Whether to check accuracy. Edge-case data is random, so results need only be well-formed."""
    return data_dir != awkward_dir


@pytest.fixture(scope="module")
def log(data_dir) -> list[dict]:
    return read_sorted_log(data_dir)


def read_sorted_log(data_dir: str) -> list[dict]:
    return sorted(read_rows(data_dir, "event_log"), key=itemgetter(*LOG_ORDER))


def group_rows(rows, key: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_purchase_propensity(spark, data_dir, log, has_patterns):
    expected = {}
    for session, rows in group_rows(log, "session_id").items():
        is_purchase = [row["event_type"] == "purchase" for row in rows]
        if (
            len(rows) >= 3
            and not any(is_purchase[:3])
            and rows[0]["event_time"] >= LEARN_BEFORE
        ):
            expected[session] = any(is_purchase)
    scored = predictions.purchase_propensity(spark, data_dir).toPandas()
    assert sorted(zip(scored.session_id, scored.purchased)) == sorted(expected.items())
    assert scored.probability.between(0, 1).all()
    if has_patterns:
        assert roc_auc(scored.purchased, scored.probability) >= 0.58
        assert scored.probability.mean() == pytest.approx(
            scored.purchased.mean(), abs=0.05
        )


def test_return_prediction(spark, data_dir, log, has_patterns):
    history = group_rows(
        (row for row in log if row["event_time"] < LEARN_BEFORE), "customer_id"
    )
    holdout = (
        row for row in log if LEARN_BEFORE <= row["event_time"] < LEARN_BEFORE + WEEK
    )
    returning_customers = group_rows(holdout, "customer_id")
    scored = predictions.customer_return_prediction(spark, data_dir).toPandas()
    assert sorted(
        zip(scored.customer_id, scored.past_sessions, scored.came_back)
    ) == sorted(
        (customer, len(group_rows(rows, "session_id")), customer in returning_customers)
        for customer, rows in history.items()
    )
    assert scored.probability.between(0, 1).all()
    if has_patterns:
        assert roc_auc(scored.came_back, scored.probability) >= 0.68
        assert scored.probability.mean() == pytest.approx(
            scored.came_back.mean(), abs=0.1
        )


def test_segments_have_low_within_cluster_variance(spark, data_dir, log, has_patterns):
    def compute_features(rows: list[dict]) -> tuple:
        by_type = group_rows(rows, "event_type")
        revenue = sum(row["price"] * row["quantity"] for row in by_type["purchase"])
        session_count = len(group_rows(rows, "session_id"))
        return (
            session_count,
            len(by_type["product_view"]),
            len(by_type["purchase"]),
            revenue,
        )

    segments = predictions.customer_segments(spark, data_dir).toArrow()
    assert sorted_tuples(segments.drop_columns("segment_no")) == sorted(
        (customer, *compute_features(events))
        for customer, events in group_rows(log, "customer_id").items()
    )
    customers = segments.to_pandas()
    log_features = np.log1p(
        customers[list(FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment_no).mean() >= 0.95
    if has_patterns:
        squared_errors = squared_distances[np.arange(len(points)), customers.segment_no]
        assert squared_errors.sum() <= 0.3 * (points**2).to_numpy().sum()


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, log, has_patterns
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in log:
        if row["event_type"] in INTERACTION_TYPES:
            split = train if row["event_time"] < LEARN_BEFORE else holdout
            split[row["customer_id"]].add(row["product_id"])
    popularity = Counter(product for products in train.values() for product in products)
    most_popular = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recommendations = defaultdict(list)
    for customer, *entry in sorted_tuples(
        predictions.product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(entry)
    assert set(recommendations) == {
        customer for customer in train if len(train[customer]) < len(popularity)
    }
    hits = baseline_hits = 0
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        baseline = set(
            islice(
                (product for product in most_popular if product not in train[customer]),
                10,
            )
        )
        assert ranks == tuple(range(1, len(baseline) + 1)) and len(
            set(products)
        ) == len(baseline)
        assert all(
            product in popularity and product not in train[customer]
            for product in products
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout[customer].isdisjoint(products)
        baseline_hits += not holdout[customer].isdisjoint(baseline)
    if has_patterns:
        assert hits > baseline_hits


def test_recommendation_scores_match_brute_force_top_k(spark, export_dir):
    interactions = [
        row
        for row in read_rows(export_dir, "event_log")
        if row["event_type"] in INTERACTION_TYPES and row["event_time"] < LEARN_BEFORE
    ]
    interactions.sort(key=itemgetter("event_time", "log_id"))
    transitions = defaultdict(Counter)
    for rows in group_rows(interactions, "session_id").values():
        for source, target in pairwise(row["product_id"] for row in rows):
            transitions[source][target] += source != target
            transitions[target][source] += source != target
    by_customer = group_rows(interactions, "customer_id")
    seen_by_customer = {
        customer: {row["product_id"] for row in rows}
        for customer, rows in by_customer.items()
    }
    popularity = Counter(
        product for products in seen_by_customer.values() for product in products
    )
    totals = {product: transitions[product].total() + 10 for product in popularity}

    actual_scores = defaultdict(list)
    for customer, _, _, score in sorted_tuples(
        predictions.product_recommendations(spark, export_dir)
    ):
        actual_scores[customer].append(score)
    for customer, seen_products in seen_by_customer.items():
        scores = [
            max(transitions[seen][candidate] / totals[seen] for seen in seen_products)
            + popularity[candidate] / popularity.total()
            for candidate in set(popularity) - seen_products
        ]
        assert actual_scores[customer] == pytest.approx(
            sorted(scores, reverse=True)[:10]
        )


def test_order_forecast_beats_mean_baseline(spark, data_dir, log, has_patterns):
    def get_event_hour(row: dict) -> datetime:
        return row["event_time"].replace(minute=0, second=0, microsecond=0)

    purchases = group_rows(log, "event_type")["purchase"]
    order_counts = Counter((row["country"], get_event_hour(row)) for row in purchases)
    countries = group_rows(read_rows(data_dir, "known_values"), "field_name")["country"]
    keys = [
        (row["known_value"], FORECAST_FROM + n * HOUR)
        for row in countries
        for n in range(168)
    ]
    rows = sorted_tuples(predictions.hourly_order_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, order_counts[key]) for key in sorted(keys)
    ]
    assert all(0 <= row[3] < float("inf") for row in rows)
    if has_patterns:
        train_counts = Counter(
            country for country, hour in order_counts.elements() if hour < FORECAST_FROM
        )
        train_hours = (FORECAST_FROM - get_event_hour(log[0])) / HOUR
        baseline_error = sum(
            (actual - train_counts[country] / train_hours) ** 2
            for country, _, actual, _ in rows
        )
        assert (
            sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
            < baseline_error
        )


@pytest.mark.parametrize(
    ("plan", "cut", "outcome"),
    [
        (predictions.customer_return_prediction, LEARN_BEFORE, ["came_back"]),
        (predictions.product_recommendations, LEARN_BEFORE, []),
        (predictions.hourly_order_forecast, FORECAST_FROM, ["actual_orders"]),
    ],
    ids=["returns", "recommendations", "forecast"],
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, plan, cut, outcome
):
    train_events = [
        row for row in read_rows(awkward_dir, "event_log") if row["event_time"] < cut
    ]
    tables = {
        "event_log": train_events,
        "known_values": read_rows(awkward_dir, "known_values"),
    }
    train_dir = awkward.write_export(tmp_path, tables)
    assert_same_table(
        plan(spark, train_dir).drop(*outcome), plan(spark, awkward_dir).drop(*outcome)
    )


def test_propensity_scores_use_only_first_three_session_events(
    spark, export_dir, tmp_path
):
    visible_events = [
        row
        for rows in group_rows(read_sorted_log(export_dir), "session_id").values()
        for position, row in enumerate(rows)
        if position < 3 or row["event_time"] < LEARN_BEFORE
    ]
    truncated_dir = awkward.write_export(tmp_path, {"event_log": visible_events})
    assert_same_table(
        predictions.purchase_propensity(spark, truncated_dir).drop("purchased"),
        predictions.purchase_propensity(spark, export_dir).drop("purchased"),
    )


def test_synthetic_bots_are_detected_and_excluded_from_funnel(spark, tmp_path):
    rng, rows = random.Random(9), []

    def add_session(
        session_id: str, event_types: list[str], gap_seconds: float
    ) -> None:
        seconds = 0.0
        for event_type in event_types:
            seconds += gap_seconds * rng.lognormvariate(0, 0.8)
            overrides = {"session_id": session_id, "event_type": event_type}
            rows.append(logged(len(rows), event_time=at(seconds=seconds), **overrides))

    journey = [
        "login",
        "search",
        "product_view",
        "add_to_cart",
        "checkout",
        "payment",
        "purchase",
    ]
    for number in range(300):
        add_session(
            f"person-{number}", journey[: 1 + number % len(journey)], gap_seconds=30
        )
    add_session("patient browser", ["search", "product_view"] * 100, gap_seconds=40)
    add_session("crawler", [*["product_view"] * 900, *FUNNEL_STAGES], gap_seconds=0.5)
    add_session("card tester", ["payment"] * 25, gap_seconds=2)
    export_path = awkward.write_export(tmp_path, {"event_log": rows})

    classified_df = predictions.automated_session_detection(spark, export_path)
    automated = by_key(
        classified_df.where("verdict != 'human'"), "session_id", "verdict"
    )
    assert automated == {"crawler": "crawler", "card tester": "card_tester"}
    assert classified_df.count() == 303
    funnel = by_key(
        predictions.human_session_funnel(spark, export_path),
        "event_type",
        "session_count",
    )
    assert funnel == {
        stage: sum(
            number % len(journey) >= journey.index(stage) for number in range(300)
        )
        for stage in FUNNEL_STAGES
    }


def test_all_sessions_are_classified_and_few_are_automated(
    spark, data_dir, log, has_patterns
):
    event_counts = Counter(row["session_id"] for row in log)
    classified = predictions.automated_session_detection(spark, data_dir).toPandas()
    assert sorted(zip(classified.session_id, classified.event_count)) == sorted(
        event_counts.items()
    )
    assert np.isfinite(classified.automation_score).all()
    if has_patterns:
        assert set(classified.verdict[classified.event_count > 100]) == {"crawler"}
        assert (classified.verdict == "human").mean() > 0.98


@pytest.mark.parametrize("plan", public_functions(predictions).values())
def test_prediction_plans_handle_empty_log(spark, empty_dir, plan):
    rows = tuples(plan(spark, empty_dir))
    assert len(rows) == (
        len(FUNNEL_STAGES) if plan is predictions.human_session_funnel else 0
    )
