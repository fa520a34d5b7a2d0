"""Resample a corpus to match target domain shares, using soft domain assignments.

A document with `t` tokens, posterior `p` and sampling rate `r` is expected to add `r * t * p[d]` tokens to domain `d`.
Projected gradient descent fits the rates to minimize the squared error between the domain totals and their targets.
Each step updates a rate by the dot product of the document's posterior and one small vector, so rates can be
recomputed from the posterior and the step history. Rates are never stored or joined; a retried task replays the steps.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_matrix, matrix_to_list_array
from millrace.llm.domains import DomainClassifier
from millrace.llm.shards import Batches, Results, map_batches
from millrace.llm.words import apply_text_udf, word_count
from millrace.session import scratch

# Minimum fractional budget reductions, applied in sequence until the targets are met.
BUDGET_REDUCTIONS = (0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32)
MAX_STRIDE = 50


@dataclass(frozen=True)
class Rates:
    """Per-document sampling rates, initialized to `start` and clipped to [0, `ceiling`] after each gradient step."""

    start: float
    ceiling: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        return self._last_two(posteriors)[1]

    def outcome(self, token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Return a batch's expected tokens per domain, followed by the last update's token-weighted squared norm."""
        prev_rates, rates = self._last_two(posteriors)
        return np.append(
            (rates * token_counts) @ posteriors,
            (rates - prev_rates) ** 2 @ token_counts,
        )

    def _last_two(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prev_rates = rates = np.full(
            len(posteriors), float(min(self.start, self.ceiling))
        )
        for step in self.steps:
            prev_rates = rates
            rates = np.clip(rates - posteriors @ step, 0, self.ceiling)
        return prev_rates, rates


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens` (word count), `posterior` (a map keyed by domain), `rate` and `copies` to every document.

    `copies` is the rate, stochastically rounded by hashing `doc_id`, `text` and `seed`, so duplicates get equal values.
    Targets are relative weights. Domains without a target have weight 0, and targets unknown to the classifier
    are ignored. If no targets or no tokens remain, every rate is 1. Null text counts as empty and has no tokens.
    See `fit_rates` for `max_rate` and `budget`.
    """
    if min(targets.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError("weights can't be negative, and max_rate must be positive")
    token_count = word_count("text")
    posterior = classifier.posterior("text")
    weights = np.array(
        [targets.get(domain, 0.0) for domain in classifier.domains], float
    )
    with scratch(docs.sparkSession) as materialize:
        posteriors_df = materialize(
            docs.select(token_count.alias("tokens"), posterior.alias("posterior"))
        )
        rates = fit_rates(posteriors_df, weights, max_rate, budget)

    def predict_rate_and_posterior(texts: pa.Array) -> pa.Array:
        posteriors = classifier.predict(texts)
        return matrix_to_list_array(np.column_stack([rates.of(posteriors), posteriors]))

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 24) / 2.0**40
    )
    domains = F.lit(classifier.domains).cast("array<string>")
    posterior_map = F.map_from_arrays(
        domains, F.slice("rate", 2, len(classifier.domains))
    )
    return (
        docs.withColumns(
            {
                "n_tokens": token_count,
                "rate": apply_text_udf(
                    predict_rate_and_posterior, "array<double>", "text"
                ),
            }
        )
        .withColumns({"posterior": posterior_map, "rate": F.col("rate")[0]})
        .withColumn("copies", F.floor(F.col("rate") + uniform_draw).cast("int"))
    )


def sample_mix(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan `copies` times, adding the zero-based copy index as `epoch`."""
    return mix_plan.withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies")))
    )


def fit_rates(
    posteriors_df: DataFrame,
    weights: np.ndarray,
    max_rate: float,
    budget: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> Rates:
    """Fit sampling rates capped at `max_rate` to `posteriors_df` (`tokens`, `posterior`), with one full pass per step.

    `budget` is the total token count split among the targets. It defaults to the largest feasible budget up to the
    corpus size, so a corpus already on target is unchanged. If none is feasible, it falls back to the largest budget
    at which the scarcest domain can fill its share. Gradient descent stops once every total is within
    `tolerance * budget` of its target, or `max_steps` steps like the latest couldn't move any total further than that.
    """
    if not weights.any():
        return Rates(1, max_rate)
    shares = weights / weights.sum()
    gram_matrix = _sum_over_rows(
        posteriors_df, lambda tokens, posteriors: (posteriors.T * tokens) @ posteriors
    )
    if not np.any(gram_matrix):
        return Rates(1, max_rate)
    gram_matrix = gram_matrix.reshape(len(shares), len(shares))
    available_tokens = gram_matrix.sum(axis=1)
    if (
        budget is None
        and np.abs(available_tokens / available_tokens.sum() - shares).max()
        <= tolerance
    ):
        return Rates(1, max_rate)

    # Preconditioning residuals with the inverse Gram matrix makes a unit step exact unless a rate gets clipped.
    preconditioner = np.linalg.pinv(gram_matrix, rcond=1e-9, hermitian=True)

    def fit_for_budget(budget: float) -> tuple[Rates, np.ndarray]:
        """Run gradient descent for `budget` and return the rates and each domain's token shortfall."""
        rates = Rates(min(budget / available_tokens.sum(), max_rate), max_rate)
        totals = rates.start * available_tokens
        step_size = 1.0
        for _ in range(max_steps):
            rates = replace(
                rates,
                steps=(
                    *rates.steps,
                    step_size * preconditioner @ (totals - budget * shares),
                ),
            )
            *new_totals, squared_update_norm = _sum_over_rows(
                posteriors_df, rates.outcome
            )
            delta = new_totals - totals
            totals = np.array(new_totals)
            if (
                min(
                    np.abs(totals - budget * shares).max(),
                    max_steps * np.abs(delta).max(),
                )
                <= tolerance * budget
            ):
                break
            # The Barzilai-Borwein rule increases the step size to compensate for rates clipped at their bounds.
            step_size = min(
                squared_update_norm / (delta @ preconditioner @ delta), MAX_STRIDE
            )
        return rates, budget * shares - totals

    if budget is not None:
        return fit_for_budget(budget)[0]
    budget = min(
        available_tokens.sum(),
        max_rate * (available_tokens[shares > 0] / shares[shares > 0]).min(),
    )
    max_budget_rates, shortfall = fit_for_budget(budget)
    if np.abs(shortfall).max() <= tolerance * budget:
        return max_budget_rates
    for reduction in BUDGET_REDUCTIONS:
        budget = min(
            (1 - reduction) * budget,
            max_rate
            * _budget_upper_bound(posteriors_df, shares, preconditioner @ shortfall),
        )
        if budget < 1:
            break
        rates, shortfall = fit_for_budget(budget)
        if np.abs(shortfall).max() <= tolerance * budget:
            return rates
    return max_budget_rates


def _budget_upper_bound(
    posteriors_df: DataFrame, shares: np.ndarray, dual_prices: np.ndarray
) -> float:
    """Return an upper bound on the budget at which rates capped at 1 can meet `shares`.

    By weak duality, for any per-domain `dual_prices`, no mix's value exceeds the sum over positive-value documents.
    """
    max_value = _sum_over_rows(
        posteriors_df,
        lambda tokens, posteriors: tokens @ np.maximum(posteriors @ dual_prices, 0),
    )
    return (
        max_value.item() / (shares @ dual_prices)
        if shares @ dual_prices > 0
        else np.inf
    )


def _sum_over_rows(
    posteriors_df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `batch_fn(tokens, posteriors)` over all rows into a flat array. Each task returns one small partial sum."""

    def sum_partition(batches: Batches) -> Results:
        if batch_sums := [
            batch_fn(batch["tokens"].to_numpy(), to_matrix(batch["posterior"]))
            for batch in batches
        ]:
            yield [[np.sum(batch_sums, axis=0).ravel()]]

    return np.sum(
        [
            row.total
            for row in map_batches(
                posteriors_df, sum_partition, "total array<double>"
            ).collect()
        ],
        axis=0,
    )
