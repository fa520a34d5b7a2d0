import random

import numpy as np
import pyarrow as pa

from millrace.llm import jobs
from millrace.llm.boosting import fit_calibrated, fit_isotonic
from millrace.llm.toxicity import NUM_FOLDS, Lexicon, features, fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table_rows
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.zeros((0, NUM_FOLDS + 1)))


def test_classifies_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(large_dir, "labels")}
    scored = jobs.toxicity_scores(spark, large_dir).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    y_true, y_score = np.array([(labels[row.doc_id], row.score) for row in held_out]).T
    assert len(scored) == 10_000 and all(
        row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (y_score[y_true == 1] >= 0.3).mean() > 0.9 and (
        y_score[y_true == 0] >= 0.3
    ).mean() < 0.02
    assert abs(y_score.mean() - y_true.mean()) < 0.02


def test_learns_unlisted_insult_and_scores_edge_case_rows(spark):
    # "zorgle" is a made-up insult.
    texts = [
        generate_text(seed, 30 + seed) + " zorgle zorgle" * (seed % 4 == 0)
        for seed in range(200)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(160)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
        (1001, 0),
    ]
    docs_df = documents(spark, rows)
    scored = docs_df.select(
        "text",
        fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels)).score("text"),
    ).collect()
    assert len(scored) == len(rows) and dict(scored)[None] == dict(scored)[""]
    assert all(
        0 <= score <= 1 and (score >= 0.3) == ("zorgle" in (text or ""))
        for text, score in scored
    )


def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    for labels, expected in (([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)):
        model = fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        assert {
            score for (score,) in docs_df.select(model.score("text")).collect()
        } == {expected}
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_features_handle_obfuscation_and_do_not_leak_across_texts():
    # Synthetic examples of insults.
    texts = [
        "what an idiot",
        "what an 1d10t!",
        "what an I.D.I.O.T",
        "you idiot",
        "you",
        "idiot",
        "a " * 9999 + "idiot",
    ]
    feature_matrix = features(pa.array(texts), EMPTY_LEXICON)
    wordlist_hits = feature_matrix[:, 2]
    proximity = feature_matrix[:, 14]
    assert wordlist_hits.tolist() == [1, 1, 1, 1, 0, 1, 1] and proximity.tolist() == [
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert np.array_equal(
        feature_matrix,
        np.vstack([features(pa.array([text]), EMPTY_LEXICON) for text in texts]),
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = random.Random(3)
    labels = np.array([float(rng.random() < i / 40) for i in range(40)])
    expected = [
        max(
            min(labels[start : end + 1].mean() for end in range(i, 40))
            for start in range(i + 1)
        )
        for i in range(40)
    ]
    assert np.allclose(
        np.interp(np.arange(40), *fit_isotonic(np.arange(40.0), labels)), expected
    )


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((4000, 4))
    probabilities = np.where(
        (feature_matrix[:, 0] > 0.4) & (feature_matrix[:, 1] > 0.4), 0.8, 0.1
    )
    model = fit_calibrated(
        feature_matrix[:3000],
        (rng.random(3000) < probabilities[:3000]).astype(float),
        np.arange(3000) % 5,
    )
    assert (
        np.abs(model.predict(feature_matrix[3000:]) - probabilities[3000:]).mean()
        < 0.06
    )
