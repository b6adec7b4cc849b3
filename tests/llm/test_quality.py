"""Tests for the weakly supervised quality model. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import by_key, physical_plan, read_rows, sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    words,
)
from tillstream.llm import queries
from tillstream.llm.labellers import GOOD, LABELLERS, votes
from tillstream.llm.quality import LabelModel, fit_quality_model

ENGLISH_TEXT = (
    "The harbour was quiet when the ferry came in, and nobody (not even the pilot) noticed that "
    "it was 20 minutes early. Passengers waited on the deck with their bags. A gull took a "
    "sandwich; its owner, who'd paid well for it, only laughed. By noon the pier was empty again."
)


def make_low_quality_texts(rng: random.Random, num_words: int) -> list[str]:
    return [
        " ".join(word + rng.choice("#$%&*") * 3 for word in words(rng, num_words)),
        " ".join([f"{word.upper()}!!" for word in words(rng, num_words // 4)] * 4),
        " | ".join(words(rng, num_words)),
        " ".join(words(rng, 1) * num_words),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randrange(1, 300)) for _ in range(500)]
    texts += [
        text
        for _ in range(30)
        for text in make_low_quality_texts(rng, rng.randrange(30, 300))
    ]
    return fit_quality_model(
        make_documents_df(spark, enumerate([*texts, None])), training_rows=400
    )


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.6])
    y_true = np.where(rng.random(50_000) < 0.7, 1, -1)
    is_correct = rng.random((len(y_true), 6)) < accuracies
    label_matrix = (
        np.where(is_correct, 1, -1)
        * y_true[:, None]
        * (rng.random(is_correct.shape) < 0.7)
    )
    fitted = LabelModel.fit(*np.unique(label_matrix, axis=0, return_counts=True))
    assert [fitted.good_share, *fitted.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    majority_vote_accuracy = np.mean((label_matrix.sum(axis=1) >= 0) == (y_true > 0))
    assert (
        np.mean((fitted.posterior(label_matrix) > 0.5) == (y_true > 0))
        > majority_vote_accuracy + 0.02
    )


@pytest.mark.parametrize(
    "script", ["कमलनरसी", "山川日月木火水"], ids=["Devanagari", "Han"]
)
def test_labellers_do_not_reject_prose_in_caseless_scripts(script):
    rng = random.Random(6)
    text = " ".join("".join(rng.choices(script, k=9)) + "。”" for _ in range(200))
    [mask] = votes(pa.array([text]))
    assert {
        vote for bit, (vote, _) in enumerate(LABELLERS.values()) if mask >> bit & 1
    } == {GOOD}


def test_classifies_unseen_text_without_shuffle(spark, model):
    rng = random.Random(3)
    good = [
        ENGLISH_TEXT,
        *[random_prose(rng, num_words) for num_words in (1, 5, 80, 3000)],
    ]
    bad = [
        *make_low_quality_texts(rng, 100),
        random_prose(rng, 200) + " " + make_low_quality_texts(rng, 3000)[0],
    ]
    classified_df = model.classify(make_documents_df(spark, enumerate(good + bad)))
    assert by_key(classified_df, "text", "kept") == {
        text: text in good for text in good + bad
    }
    assert "Exchange" not in physical_plan(classified_df)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, ENGLISH_TEXT),
        (4, ENGLISH_TEXT),
        (4, ENGLISH_TEXT),
    ]
    rows.append((5, random_prose(random.Random(4), 400_000)))
    docs = with_conflicting_columns(make_documents_df(spark, rows), "quality", "kept")
    assert (
        sorted_tuples(model.classify(docs).where("not kept").select("quality"))
        == [(0.0,)] * 3
    )
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    expected = [(doc_id, "extra") for doc_id in (None, 4, 4, 5)]
    assert sorted_tuples(filtered_df.select("doc_id", "quality")) == expected


@pytest.mark.parametrize("size", [0, 1, 50])
def test_keeps_all_documents_in_clean_corpus(spark, size):
    rng = random.Random(5)
    docs = make_documents_df(
        spark, [(doc_id, random_prose(rng, 100)) for doc_id in range(size)]
    )
    assert fit_quality_model(docs).keep_good(docs).count() == size


def test_query_agrees_with_held_out_labels(spark, export_dir):
    is_kept = by_key(queries.document_quality(spark, export_dir), "doc_id", "kept")
    labels = read_rows(export_dir, "labels")
    assert len(is_kept) == len(read_rows(export_dir, "documents"))
    assert (
        np.mean([is_kept[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.99
    )
    assert (
        np.mean([is_kept[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.05
    )
