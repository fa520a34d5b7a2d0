"""Logistic regression over SQL feature expressions: training, persistence, scoring and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import CheckFailed
from millrace.functions.columns import quoted, total
from millrace.operators.ordered import with_preceding_aggregates
from millrace.session import checkpoint_dataframe, create_local_dataframe
from millrace.sources.commits import Commit
from millrace.sources.versioned import VersionedTable

MODEL_SCHEMA = "term_no int, term string, expression string, weight double, examples bigint, positives bigint"
MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so only rounding error remains after a step this small.
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model. `terms` maps feature names to non-null SQL expressions, and `weights` to coefficients.

    The expressions are stored with the weights, so training and scoring use the same feature definitions.
    """

    terms: Mapping[str, str]
    weights: Mapping[str, float]
    examples: int = 0
    positives: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability of a positive label. Supports batch and streaming DataFrames."""
        logit = " + ".join(
            f"{float(self.weights[name])!r}D * double({sql})"
            for name, sql in self.terms.items()
        )
        return df.withColumn("score", F.expr(f"1 / (1 + exp(-({logit})))"))

    def save(self, table: VersionedTable) -> Commit:
        """Store the model as the table's next version, one row per term."""
        counts = {"examples": self.examples, "positives": self.positives}
        rows = [
            {
                "term_no": index,
                "term": name,
                "expression": sql,
                "weight": float(self.weights[name]),
                **counts,
            }
            for index, (name, sql) in enumerate(self.terms.items())
        ]
        return table.overwrite(
            create_local_dataframe(table.spark, rows, MODEL_SCHEMA).coalesce(1),
            layout="one file",
        )

    @classmethod
    def load(cls, table: VersionedTable, version: int | None = None) -> "LogisticModel":
        """Read a stored model, by default the latest."""
        rows = sorted(table.read(version).collect())
        terms = {row.term: row.expression for row in rows}
        weights = {row.term: row.weight for row in rows}
        return cls(terms, weights, rows[0].examples, rows[0].positives)


def hashed_terms(
    column: str, num_hashes: int = 3, num_buckets: int = 8
) -> dict[str, str]:
    """Encode a column of any cardinality by feature hashing, with one binary term per hash function and bucket."""
    return {
        f"{column}#{seed}={bucket}": f"if(pmod(xxhash64({quoted(column)}, {seed}), {num_buckets}) = {bucket}, 1, 0)"
        for seed in range(num_hashes)
        for bucket in range(num_buckets)
    }


def fit(
    examples: DataFrame, terms: Mapping[str, str], label: str, l2_penalty: float = 1.0
) -> LogisticModel:
    """Minimise the summed log loss plus `l2_penalty` times half the squared weights, using Newton's method.

    Examples with identical features are pre-aggregated. Each iteration is then one aggregation, and a
    few iterations reach the exact optimum. A step that increases the loss is halved.
    """
    features = [
        F.expr(f"double({sql}) AS x{index}") for index, sql in enumerate(terms.values())
    ]
    groups = checkpoint_dataframe(
        examples.groupBy(*features).agg(
            F.count("*").alias("n"), F.count_if(label).alias("hits")
        )
    )
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _loss_and_derivatives(groups, weights)
        loss += l2_penalty * weights @ weights / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            weights += step
            continue
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(terms)), gradient + l2_penalty * weights
        )
        weights, best_loss = weights - step, loss
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            counts = groups.agg(total("n"), total("hits")).first()
            return LogisticModel(terms, dict(zip(terms, weights.tolist())), *counts)
    raise CheckFailed(f"the fit didn't converge in {MAX_NEWTON_STEPS} steps")


def _loss_and_derivatives(
    groups: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian, collecting one row per term. Zero-valued features are skipped."""
    indices = range(len(weights))
    features = ", ".join(f"x{index}" for index in indices)
    logit = " + ".join(
        f"{weight!r}D * x{index}" for index, weight in enumerate(weights.tolist())
    )
    scored = groups.selectExpr("*", f"{logit} AS z", "1 / (1 + exp(-z)) AS p")
    by_term = scored.selectExpr(
        "*", f"posexplode(array({features})) AS (term, x)"
    ).filter("term = 0 OR x <> 0")
    sum_exprs = [
        "if(term = 0, n * (greatest(z, 0) + log1p(exp(-abs(z)))) - hits * z, 0)",
        "(n * p - hits) * x",
        *[f"n * p * (1 - p) * x * x{index}" for index in indices],
    ]
    sums = np.zeros((len(weights), len(sum_exprs)))
    for term, *values in (
        by_term.groupBy("term")
        .agg(*[F.expr(f"sum({sql})") for sql in sum_exprs])
        .collect()
    ):
        sums[term] = values
    return sums[0, 0], sums[:, 1], sums[:, 2:]


def evaluate_scores(
    scored: DataFrame, keys: Sequence[str], label: str, threshold: float
) -> DataFrame:
    """Compute alert counts at `threshold`, the mean score and the exact ROC AUC per key. Ties count as half.

    The AUC uses a cumulative count over the distinct scores, avoiding pairwise comparison of examples.
    """
    by_score = scored.groupBy(*keys, "score")
    by_score = by_score.agg(
        F.count_if(label).alias("hits"), F.count_if(~F.col(label)).alias("misses")
    )
    ranked = with_preceding_aggregates(
        by_score, keys, ["score"], sums={"misses_below": "misses"}
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    is_alert = F.col("score") >= threshold
    concordant_pairs = F.sum(positives * (F.col("misses_below") + negatives / 2))
    return ranked.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("examples"),
        F.sum(positives).alias("positives"),
        F.sum(F.when(is_alert, positives + negatives).otherwise(0)).alias("alerts"),
        F.sum(F.when(is_alert, positives).otherwise(0)).alias("true_alerts"),
        (
            F.sum(F.col("score") * (positives + negatives))
            / F.sum(positives + negatives)
        ).alias("mean_score"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
