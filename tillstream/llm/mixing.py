"""Resample a corpus to target domain proportions using soft domain memberships.

A classifier assigns each document posterior probabilities over the domains. Projected gradient
descent then fits one sampling rate per document, minimising the squared error between each domain's
expected and target token counts. The fit uses only DataFrame operations: each iteration is a single
aggregation that returns one value per domain to the driver.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillstream.llm.domains import DomainModel
from tillstream.llm.tables import (
    wrap_with_key,
    group_by_row_key,
    explode_copies,
    lean_scratch,
)
from tillstream.scratch import materialize_with_metrics

_SCARCE_SHARE = 0.1
_MAX_ITERATIONS = 200
_CHECKPOINT_INTERVAL = 16
# Stop when no domain's expected token count changes by more than this fraction of the token budget.
_TOLERANCE = 1e-5


@lean_scratch
def plan_mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return `tokens`, per-domain `posteriors`, `rate` and `draws` for each (`doc_id`, `text`) row.

    `labelled` contains (`text`, `domain`) rows for training the classifier, and `targets` maps each
    domain to its weight. `tokens` is the word count of the full text. `rate`, between 0 and
    `max_rate`, is the expected number of times a document is sampled. `draws` rounds it up or down
    using a seeded hash, so retries and reruns are deterministic. `total_tokens` defaults to the
    corpus size, or less if the scarcest domain can't reach its target at `max_rate`.

    A labelled domain without a target gets weight 0. Targets without labels are ignored, as are
    those of domains that can't reach 10% of their target share of the corpus. Such a domain keeps
    its current token count, so it doesn't force the others to be downsampled. If no target remains,
    all rates are 1. Infeasible targets are approximated as closely as possible.

    Null and blank texts have no tokens and get rate 0 whenever rates are fitted. IDs may be null.
    Duplicate rows are all counted and get identical results. Empty input returns no rows, and other
    columns are ignored.
    """
    model = DomainModel.fit(labelled)
    with_rates = _compute_sampling_rates(model, docs, targets, max_rate, total_tokens)
    domain_names = lit(list(model.domains)).cast("array<string>")
    return explode_copies(with_rates).select(
        "key.doc_id",
        "tokens",
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        _sample_count(seed).alias("draws"),
    )


@lean_scratch
def mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged `draws` times as computed by `plan_mix`."""
    with_rates = _compute_sampling_rates(
        DomainModel.fit(labelled), docs, targets, max_rate, total_tokens
    )
    counts = with_rates.select(
        "key", "copies", _sample_count(seed).alias("draws")
    ).where("draws > 0")
    sampled = group_by_row_key(counts).join_to(wrap_with_key(docs))
    return sampled.withColumn("draw", explode(sequence(lit(1), "draws"))).select(
        "row.*"
    )


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    max_rate: float,
    total_tokens: float | None = None,
) -> DataFrame:
    """Add a sampling `rate` to (`copies`, `tokens`, `posteriors`) rows, given a weight per domain.

    Each domain's squared error is normalised by its original size, and each document's update by
    its token count. With this scaling, a step size of 1 can't overshoot and is exact for hard
    memberships. Rates start out uniform, so documents are reweighted only as much as needed.
    """
    if max_rate <= 0 or min(weights, default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative")
    row_tokens = col("copies") * col("tokens")
    posteriors = [get("posteriors", i) for i in range(len(weights))]
    memberships, _, *domain_sizes = materialize_with_metrics(
        memberships,
        count("*"),
        *[F.sum(row_tokens * posterior) for posterior in posteriors]
    )
    domain_sizes = np.array([size or 0.0 for size in domain_sizes])
    targets = _token_targets(
        domain_sizes, np.array(weights, float), max_rate, total_tokens
    )
    if targets is None:
        return memberships.withColumn("rate", lit(1.0))

    initial_rate = min(targets.sum() / domain_sizes.sum(), max_rate)
    memberships = memberships.withColumn("rates", lit([float(initial_rate)] * 2))
    expected = prev_expected = initial_rate * domain_sizes
    steps = []
    for iteration in range(_MAX_ITERATIONS):
        momentum = iteration / (iteration + 3)
        errors = expected + momentum * (expected - prev_expected) - targets
        steps.append([*(errors / np.maximum(domain_sizes, 1)).tolist(), momentum])
        with_rates = memberships.withColumn(
            "rates", _apply_gradient_steps(steps, max_rate)
        )
        agg_exprs = [
            F.sum(get("rates", 0) * row_tokens * posterior) for posterior in posteriors
        ]
        if len(steps) == _CHECKPOINT_INTERVAL:
            with_rates, *domain_totals = materialize_with_metrics(
                with_rates, *agg_exprs
            )
            memberships, steps = with_rates, []
        else:
            domain_totals = with_rates.agg(*agg_exprs).first()
        prev_expected = expected
        expected = np.array(domain_totals)
        if np.abs(expected - prev_expected).max() <= _TOLERANCE * targets.sum():
            break
    rate = when(col("tokens") > 0, get("rates", 0)).otherwise(0.0)
    return with_rates.withColumn("rate", rate).drop("rates")


def _token_targets(
    domain_sizes: np.ndarray,
    weights: np.ndarray,
    max_rate: float,
    total_tokens: float | None,
) -> np.ndarray | None:
    """Return the target token count for each domain, or None if no domain has a usable target."""
    is_scarce = (
        max_rate * domain_sizes * weights.sum()
        <= _SCARCE_SHARE * weights * domain_sizes.sum()
    )
    is_active = (weights > 0) & ~is_scarce
    if not is_active.any():
        return None
    shares = weights * is_active / weights[is_active].sum()
    if total_tokens is None:
        total_tokens = min(
            domain_sizes.sum(),
            *(max_rate * domain_sizes[is_active] / shares[is_active])
        )
    return np.where(is_scarce, domain_sizes, shares * total_tokens)


def _compute_sampling_rates(
    model: DomainModel,
    docs: DataFrame,
    targets: Mapping[str, float],
    max_rate: float,
    total_tokens: float | None,
) -> DataFrame:
    weights = [targets.get(domain, 0.0) for domain in model.domains]
    return fit_rates(model.memberships(docs), weights, max_rate, total_tokens)


def _apply_gradient_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Apply accelerated projected gradient steps to `rates`, a [current, previous] array.

    Each step lists the scaled error for every domain, followed by the momentum.
    """

    def apply_step(rates: Column, step: Column) -> Column:
        *errors, momentum = (step[i] for i in range(len(steps[0])))
        gradient = sum(get("posteriors", i) * error for i, error in enumerate(errors))
        updated = rates[0] + momentum * (rates[0] - rates[1]) - gradient
        return array(least(greatest(updated, lit(0.0)), lit(float(max_rate))), rates[0])

    return aggregate(lit(steps), "rates", apply_step)


def _sample_count(seed: int) -> Column:
    uniform = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / float(1 << 53)
    return floor(col("rate") + uniform)
