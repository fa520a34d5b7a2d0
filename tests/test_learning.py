from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from millrace.domain import account_features, reviews
from millrace.operators import logistic
from millrace.plans import learning, learning_sql
from millrace.plans.shared_sql import CUTOFF
from tests.support import assert_matches_sql, create_df, run_sql

LABELLED_TRADES_SQL = """(
    SELECT * FROM (SELECT DISTINCT * FROM trade_events) JOIN trade_reviews USING (event_id) WHERE flagged IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_gradient_is_zero_at_fitted_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""SELECT 1, ln(1.0::DOUBLE + greatest(quantity, 0)), (venue = 'OTC') IS TRUE, (status = 'AMEND') IS TRUE,
        (hour(event_timestamp) < 6 OR hour(event_timestamp) > 20) IS TRUE, flagged FROM {LABELLED_TRADES_SQL}"""
    examples = np.array(run_sql(data_dir, sql)[1], dtype=float).reshape(-1, 6)
    features, labels = examples[:, :5], examples[:, 5]
    rows_by_term = {
        row.term: row
        for row in learning.ml_train_review_model(spark, data_dir).collect()
    }
    weights = np.array(
        [
            rows_by_term[term].weight
            for term in ("intercept", "size", "otc", "amend", "night")
        ]
    )
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert np.abs(gradient).max() < 1e-7
    assert {(row.examples, row.positives) for row in rows_by_term.values()} == {
        (len(labels), labels.sum())
    }


def test_challenger_beats_quantity_baseline_and_is_calibrated_on_holdout(
    spark, large_dir
):
    scores = dict(learning.stream_trained_model_score(spark, large_dir).collect())
    _, expected_ids = run_sql(
        large_dir,
        f"SELECT DISTINCT event_id FROM trade_events WHERE received_at >= {CUTOFF}",
    )
    assert sorted(zip(scores)) == sorted(expected_ids)
    holdout_sql = f"SELECT event_id, coalesce(quantity, 0), flagged FROM {LABELLED_TRADES_SQL} WHERE received_at >= {CUTOFF}"
    event_ids, quantities, labels = zip(*run_sql(large_dir, holdout_sql)[1])
    holdout_scores = [scores[event_id] for event_id in event_ids]
    assert auc(holdout_scores, labels) >= auc(quantities, labels) + 0.03
    assert np.mean(holdout_scores) == pytest.approx(np.mean(labels), abs=0.03)


def test_every_saved_model_version_can_be_loaded(new_table):
    table = new_table()
    new_model = logistic.LogisticModel(
        {"z": "1", "a": "quantity"}, {"z": 1e-20, "a": -2.0}, 3, 1
    )
    reviews.DEPLOYED_MODEL.save(table)
    new_model.save(table)
    assert logistic.LogisticModel.load(table) == new_model
    assert logistic.LogisticModel.load(table, version=0) == reviews.DEPLOYED_MODEL


def test_challenger_learns_risk_of_lowest_volume_desk(spark):
    desks = [f"desk {i}" for i in range(19)] * 40 + ["it's quiet"] * 30 + [None] * 30
    train_df = create_df(spark, "desk string", zip(desks)).selectExpr(
        "*",
        "1 AS quantity",
        "'X' AS venue",
        "'NEW' AS status",
        "now() AS event_timestamp",
    )
    model = reviews.fit_challenger(
        train_df.withColumn("flagged", train_df.desk.eqNullSafe("it's quiet"))
    )
    scores = dict(model.transform(train_df).select("desk", "score").collect())
    assert scores.pop("it's quiet") > 0.7 and max(scores.values()) < 0.3


def test_high_volume_account_features_are_correct_across_tasks_and_blocks(
    spark, inputs, spread_out, monkeypatch
):
    monkeypatch.setattr(account_features, "EVENTS_PER_BLOCK", 16)
    events = [
        {
            "event_id": i,
            "account_id": 1,
            "event_timestamp": datetime(2024, 1, 20)
            + timedelta(minutes=20 * (i * 7 % 150)),
            "quantity": i % 9 or None,
            "status": "NEW" if i % 4 else "CANCEL",
            "instrument": str(i % 13),
        }
        for i in range(400)
    ]
    data_dir = inputs(trade_events=events)
    assert_matches_sql(
        learning.ml_trade_features(spark, data_dir),
        data_dir,
        learning_sql.ML_TRADE_FEATURES,
    )
