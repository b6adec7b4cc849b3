"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement and converts the votes into soft labels. These are used to train a
logistic regression on hashed features, which can score documents even when all labellers abstain.
Tasks fit models to random shards of a bounded sample, and the resulting weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tillstream.llm import tasks
from tillstream.llm.labellers import NUM_FEATURES, LABELLERS, TextProfile, votes
from tillstream.llm.tables import lean_scratch, sanitize_text, unique_column_name
from tillstream.llm.tasks import Batches
from tillstream.scratch import materialize

TRAINING_ROWS = 20_000

# The prior on each labeller's accuracy is equivalent to 20 votes, 80% of them correct.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_LEAST_ACCURACY, _MOST_ACCURACY = 0.55, 0.99
_MAX_EM_ITERATIONS = 500
_EXAMPLES_PER_TASK = 2500
_VALUES_PER_SHARD = 2_000_000
_TRAINING_STEPS, _STEP_LENGTH = 200, 1.5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy when it doesn't abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, vote_matrix: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to rows of votes (1 good, -1 bad, 0 abstain), weighted by `counts`."""
        model = cls(0.5, np.full(vote_matrix.shape[1], _PRIOR_ACCURACY))
        for _ in range(_MAX_EM_ITERATIONS):
            p_good = model.posterior(vote_matrix)
            correct_votes = (counts * p_good) @ (vote_matrix > 0) + (
                counts * (1 - p_good)
            ) @ (vote_matrix < 0)
            total_votes = counts @ (vote_matrix != 0)
            accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                total_votes + _PRIOR_VOTES
            )
            prev_model = model
            model = cls(
                float((counts @ p_good + 1) / (counts.sum() + 2)),
                accuracies.clip(_LEAST_ACCURACY, _MOST_ACCURACY),
            )
            deltas = [
                *(prev_model.accuracies - model.accuracies),
                prev_model.good_share - model.good_share,
            ]
            if np.abs(deltas).max() < 1e-7:
                break
        return model

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        return _sigmoid(_logit(self.good_share) + vote_matrix @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, and the label model used to train it.

    The intercept comes from the class prior, so texts with little evidence score close to the prior.
    """

    labels: LabelModel
    weights: np.ndarray

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality`, the probability that `text` is good, and `kept` (`quality >= threshold`).

        Scores the full text without a shuffle. Null, empty and blank texts score 0. Returns one row
        per input row. Existing `quality` and `kept` columns are replaced; others pass through.
        """
        scored = self._with_score(docs.drop("quality", "kept"), "quality")
        return scored.withColumn("kept", col("quality") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that `classify` marks as `kept`, with all columns unchanged."""
        score_col = unique_column_name(docs, "quality")
        return (
            self._with_score(docs, score_col)
            .where(col(score_col) >= threshold)
            .drop(score_col)
        )

    def _with_score(self, docs: DataFrame, score_col: str) -> DataFrame:
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        intercept = _logit(self.labels.good_share)

        def score(texts: pa.Array) -> np.ndarray:
            profile = TextProfile(texts)
            rows, columns, values = profile.features()
            margins = (
                np.bincount(rows, weights_bc.value[columns] * values, len(texts))
                + intercept
            )
            return np.where(profile.words.counts > 0, _sigmoid(margins), 0.0)

        return docs.withColumn(
            score_col, tasks.make_text_udf(score, "double")(sanitize_text())
        )


@lean_scratch
def fit_quality_model(
    docs: DataFrame, training_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Train a quality model on unlabelled documents, reading only the `text` column.

    The label model is fitted to the votes on all rows. The classifier is trained on at most
    `training_rows` distinct texts, selected by lowest hash, so duplicates can't dominate training.
    Null texts are treated as empty. With empty input, the model keeps every text that has a word.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    vote_udf = tasks.make_text_udf(votes, "long")
    doc_votes = materialize(texts.select("draw", vote_udf("text").alias("votes")))
    # Safe to collect: there are at most 2 ** len(LABELLERS) distinct vote patterns.
    patterns = np.array(
        sorted(doc_votes.groupBy("votes").count().collect()), np.int64
    ).reshape(-1, 2)
    label_model = LabelModel.fit(_decode_votes(patterns[:, 0]), patterns[:, 1])

    sampled_hashes = (
        doc_votes.select("draw").distinct().orderBy("draw").limit(training_rows)
    )
    max_hash, sample_size = sampled_hashes.agg(F.max("draw"), count("*")).first()
    if not sample_size:
        return QualityModel(label_model, np.zeros(NUM_FEATURES))
    sample = materialize(texts.where(col("draw") <= max_hash).dropDuplicates(["draw"]))
    train = partial(_train_shard_models, label_model)
    shards = sample.select("text").repartition(sample_size // _EXAMPLES_PER_TASK + 1)
    return QualityModel(
        label_model,
        tasks.sum_arrays(shards, train, (NUM_FEATURES,), np.float64) / sample_size,
    )


def _train_shard_models(labels: LabelModel, batches: Batches) -> Iterator[np.ndarray]:
    """Train a model per random shard and yield its weights, scaled by row count for averaging."""
    shard: list[tuple] = []
    for batch in tasks.rebatch_by_text_size(batches):
        rows, columns, values = TextProfile(batch["text"]).features()
        soft_labels = labels.posterior(_decode_votes(votes(batch["text"])))
        shard.append(
            (soft_labels, rows + sum(len(part[0]) for part in shard), columns, values)
        )
        if sum(len(part[1]) for part in shard) >= _VALUES_PER_SHARD:
            yield _fit_logistic_regression(labels, *map(np.concatenate, zip(*shard)))
            shard = []
    if shard:
        yield _fit_logistic_regression(labels, *map(np.concatenate, zip(*shard)))


def _fit_logistic_regression(
    labels: LabelModel,
    soft_labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Fit weights by accelerated gradient descent and return them scaled by the number of examples.

    Features are proportions, which bounds the curvature of the loss, so no line search is needed.
    """
    weights = prev_weights = np.zeros(NUM_FEATURES)
    for step in range(_TRAINING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        margins = np.bincount(
            rows, lookahead[columns] * values, len(soft_labels)
        ) + _logit(labels.good_share)
        errors = (_sigmoid(margins) - soft_labels) / len(soft_labels)
        gradient = np.bincount(columns, errors[rows] * values, NUM_FEATURES)
        prev_weights = weights
        weights = lookahead - _STEP_LENGTH * gradient
    return weights * len(soft_labels)


def _decode_votes(masks: np.ndarray) -> np.ndarray:
    signs = np.array([vote for vote, _ in LABELLERS.values()])
    return (masks[:, None] >> np.arange(len(signs)) & 1) * signs


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
