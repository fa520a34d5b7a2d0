from collections import Counter

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.domains import fit_domain_classifier
from millrace.llm.mixing import sample_mix, fit_rates, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table_rows
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, domain string"


def members(spark, token_counts, posteriors):
    return create_df(
        spark,
        "tokens long, posterior array<double>",
        zip(token_counts.tolist(), posteriors.tolist()),
    )


def test_job_meets_domain_targets_and_classifies_unlabelled_documents(
    spark, sample_dir
):
    plan_rows = jobs.domain_mix(spark, sample_dir).collect()
    total_tokens = sum(row.rate * row.n_tokens for row in plan_rows)
    for domain, target_share in jobs.DOMAIN_TARGETS.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in plan_rows
        )
        assert domain_tokens / total_tokens == pytest.approx(target_share, abs=0.005)
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan_rows
    )
    labelled_ids = {row["doc_id"] for row in table_rows(sample_dir, "labels")}
    unlabelled_rows = [
        row
        for row in plan_rows
        if row.doc_id not in labelled_ids and row.posterior["low_quality"] < 0.5
    ]
    assert (
        len(unlabelled_rows) > 400
        and np.mean([row.posterior[row.lang] > 0.5 for row in unlabelled_rows]) > 0.95
    )


@pytest.mark.parametrize("max_rate", [1, 4])
def test_rates_stay_in_bounds_and_meet_targets_for_overlapping_domains(spark, max_rate):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 600)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 600)
    budget = 0.15 * max_rate * token_counts.sum()
    target_shares = np.array([0.2, 0.45, 0.35])
    rates = fit_rates(
        members(spark, token_counts, posteriors), 7 * target_shares, max_rate, budget
    ).of(posteriors)
    assert rates.min() == 0 and rates.max() <= max_rate
    assert np.allclose(
        (rates * token_counts) @ posteriors / budget, target_shares, atol=0.01
    )


def test_infeasible_targets_use_closest_feasible_rates(spark):
    token_counts = np.array([900, 100])
    posteriors = np.eye(2)
    rates = fit_rates(
        members(spark, token_counts, posteriors), np.ones(2), max_rate=2, budget=900
    )
    assert np.allclose(rates.of(posteriors), [0.5, 2])


@pytest.mark.parametrize(
    "tokens, weights", [([1000], [1.0]), ([7000, 3001], [0.7, 0.3])]
)
def test_corpus_matching_targets_is_not_downsampled(spark, tokens, weights):
    posteriors = np.eye(len(tokens))
    rates = fit_rates(
        members(spark, np.array(tokens), posteriors), np.array(weights), max_rate=1
    )
    assert (rates.of(posteriors) == 1).all()


@pytest.mark.parametrize(
    "posteriors, expected",
    [
        ([[1.0, 0.0], [0.0, 1.0]], [1 / 9, 1]),
        ([[0.95, 0.05], [0.0, 1.0]], [1 / 8.1, 1]),
    ],
)
def test_default_budget_is_largest_that_meets_targets(spark, posteriors, expected):
    token_counts = np.array([900, 100])
    posteriors = np.array(posteriors)
    rates = fit_rates(members(spark, token_counts, posteriors), np.ones(2), max_rate=1)
    assert rates.of(posteriors) == pytest.approx(expected, rel=0.01)


def test_mix_is_not_empty_when_no_budget_meets_targets(spark):
    token_counts = np.array([1000])
    posteriors = np.array([[0.6, 0.4]])
    assert (
        fit_rates(members(spark, token_counts, posteriors), np.ones(2), max_rate=1).of(
            posteriors
        )
        > 0.75
    )


def test_planning_and_sampling_handle_edge_case_rows(spark):
    rows = [
        (seed, generate_text(seed, 50, "abc" if seed % 4 else "xyz"))
        for seed in range(80)
    ]
    labels = [(seed, "common" if seed % 4 else "rare") for seed in range(40)] + [
        (None, "other"),
        (1, None),
    ]
    docs_df = documents(
        spark, [*rows, rows[0], (None, rows[1][1]), *enumerate(EDGE_CASE_TEXTS, 100)]
    )
    plan_df = plan_mix(
        docs_df,
        fit_domain_classifier(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
        {"common": 1, "rare": 1, "unknown": 5},
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == docs_df.count() and all(
        row.n_tokens == len((row.text or "").encode().split()) for row in plan_rows
    )
    assert all(
        row.rate == pytest.approx(2, abs=0.2)
        for row in plan_rows
        if row.doc_id in range(0, 80, 4)
    )
    sample_counts = Counter(
        map(tuple, sample_mix(plan_df).select("doc_id", "epoch", "key").collect())
    )
    assert sample_counts == Counter(
        (row.doc_id, epoch, "extra") for row in plan_rows for epoch in range(row.copies)
    )


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "a b")], []), ([(1, None), (2, "")], [(1, "any")])]
)
def test_sampling_rate_defaults_to_one_without_labels_or_tokens(spark, rows, labels):
    docs_df = documents(spark, rows)
    plan_df = plan_mix(
        docs_df,
        fit_domain_classifier(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
        {"any": 1},
    )
    assert [(row.rate, row.copies) for row in plan_df.collect()] == [(1, 1)] * len(rows)
