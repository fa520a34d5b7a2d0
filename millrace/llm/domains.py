"""A softmax classifier that predicts a text's domain probabilities from hashed byte bigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_matrix, matrix_to_list_array, run_ids, splitmix64
from millrace.llm.samples import sample_labelled_docs
from millrace.llm.words import apply_text_udf, to_utf8_bytes

NUM_HASH_BUCKETS = 512
STEPS, MOMENTUM, RIDGE = 400, 0.95, 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    weights: np.ndarray

    def posterior(self, text: Column | str) -> Column:
        """Return an array column with the probability of each of `domains`. Null is treated as empty text."""
        if not self.domains:
            return F.array().cast("array<double>")
        return apply_text_udf(
            lambda texts: matrix_to_list_array(self.predict(texts)),
            "array<double>",
            text,
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the domain probabilities for an Arrow batch inside a task, one row per text."""
        return _softmax(_extract_bigram_features(texts) @ self.weights)


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5_000
) -> DomainClassifier:
    """Fit a classifier on a sample of at most `max_rows` documents that appear in `labels` (`doc_id`, `domain`).

    The classes are the domains present in the sample; without labels there are no classes.
    """
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(_extract_bigram_features(texts)),
        "array<float>",
        "text",
    )
    sample = (
        sample_labelled_docs(docs, labels, "domain", max_rows)
        .select("doc_id", "label", features.alias("profile"))
        .groupBy("doc_id", "label")
        .agg(F.max("profile").alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return DomainClassifier([], np.zeros((NUM_HASH_BUCKETS, 0)))
    domains, label_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    targets = np.eye(len(domains), dtype=np.float32)[label_ids]
    return DomainClassifier(
        domains.tolist(),
        _fit_softmax_regression(to_matrix(sample["profile"].combine_chunks()), targets),
    )


def _extract_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of each text's hashed byte bigram frequencies: a unit vector, or zeros for empty text."""
    text_bytes, bounds = to_utf8_bytes(texts)
    lengths = np.diff(bounds)
    prev_bytes = np.roll(text_bytes, 1).astype(np.uint16)
    prev_bytes[bounds[:-1][lengths > 0]] = ord(" ")
    bigram_to_bucket = (
        splitmix64(np.arange(1 << 16, dtype=np.uint64)) % NUM_HASH_BUCKETS
    ).astype(np.uint16)
    hist_idx = (
        run_ids(bounds) * NUM_HASH_BUCKETS
        + bigram_to_bucket[prev_bytes << 8 | text_bytes]
    )
    counts = np.bincount(hist_idx, minlength=len(texts) * NUM_HASH_BUCKETS).reshape(
        len(texts), NUM_HASH_BUCKETS
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None], dtype=np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(X: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the cross-entropy with Nesterov momentum, preconditioned by Böhning's fixed bound on the Hessian."""
    preconditioner = np.linalg.inv(
        X.T @ X / (2 * len(X)) + RIDGE * np.eye(NUM_HASH_BUCKETS)
    ).astype(np.float32)
    weights = lookahead = np.zeros((NUM_HASH_BUCKETS, targets.shape[1]), np.float32)
    for _ in range(STEPS):
        gradient = (
            X.T @ (_softmax(X @ lookahead) - targets) / len(X) + RIDGE * lookahead
        )
        new_weights = lookahead - preconditioner @ gradient
        weights, lookahead = new_weights, new_weights + MOMENTUM * (
            new_weights - weights
        )
    return weights.astype(np.float64)
