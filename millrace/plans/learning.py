"""Machine learning jobs: feature engineering, training, evaluation and streaming inference."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.domain import reviews
from millrace.domain.account_features import build_account_features
from millrace.functions.times import in_time_range
from millrace.operators import logistic
from millrace.operators.logistic import LogisticModel
from millrace.plans.schedule import (
    CUTOFF,
    create_arrivals_table,
    job,
    split_into_loads,
    create_replay,
    create_table,
    stored,
)
from millrace.sources.inputs import read_input
from millrace.streaming.scoring import scoring_sink

SCORING_COLUMNS = [*reviews.MODEL_INPUTS, "trade_id", "received_at"]


def _load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_input(spark, data_dir, "trade_events")
    trade_reviews = read_input(spark, data_dir, "trade_reviews")
    return reviews.label_events(events, trade_reviews)


@job
def ml_trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time account behaviour features for every trade event.

    Features use only the account's activity before each event, which prevents future data from leaking into
    training.
    """
    return stored(
        spark,
        "trade-features",
        build_account_features(read_input(spark, data_dir, "trade_events")),
    )


@job
def ml_train_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the review-risk logistic regression on compliance reviews, save it, and return its weights.

    Each event is labelled with its latest non-null review outcome. Returns one row per term of the
    L2-regularised model.
    """
    model_table = create_table(spark, "review-model")
    logistic.fit(
        _load_labelled_events(spark, data_dir), reviews.FEATURE_EXPRESSIONS, "flagged"
    ).save(model_table)
    return model_table.read().select("term", "weight", "examples", "positives")


@job
def ml_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model's alerts, ranking and calibration against compliance reviews.

    Returns one row per desk with reviewed events. `auc` is the probability that a flagged event scores higher
    than an unflagged one.
    """
    scored = reviews.DEPLOYED_MODEL.transform(_load_labelled_events(spark, data_dir))
    return logistic.evaluate_scores(
        scored, ["desk"], "flagged", reviews.ALERT_THRESHOLD
    )


@job
def stream_ml_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trade event stream with the deployed model and raise alerts.

    The weights are loaded from a model table. Returns one row per event, even with late or duplicate
    delivery. Alerts are also written to a separate table.
    """
    replay = create_replay(spark, "scoring")
    model_table = create_table(spark, "review-model")
    reviews.DEPLOYED_MODEL.save(model_table)
    events = replay.stream(
        read_input(spark, data_dir, "trade_events").select(*SCORING_COLUMNS)
    )
    scores = create_arrivals_table(spark, "scores")
    alerts = create_table(spark, "score-alerts")
    replay.run(scoring_sink(events, LogisticModel.load(model_table), scores, alerts))
    return scores.read().drop("received_date")


@job
def stream_trained_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger model on data available at the cutoff, then score later events as a stream.

    Later events and reviews are excluded from training. Returns one row per later event, with its predicted
    probability of being flagged.
    """
    training_load, scoring_load = split_into_loads(
        read_input(spark, data_dir, "trade_events").select(*SCORING_COLUMNS),
        cuts=[CUTOFF],
    )
    trade_reviews = read_input(spark, data_dir, "trade_reviews").filter(
        in_time_range("reviewed_at", None, CUTOFF)
    )
    model_table = create_table(spark, "challenger-model")
    scores = create_arrivals_table(spark, "scores")
    reviews.fit_challenger(
        reviews.label_events(training_load.rows, trade_reviews)
    ).save(model_table)

    replay = create_replay(
        spark, "scoring", cuts=[datetime(2024, 1, 28), datetime(2024, 1, 30)]
    )
    replay.run(
        scoring_sink(
            replay.stream(scoring_load.rows), LogisticModel.load(model_table), scores
        )
    )
    return scores.read().select("event_id", "score")
