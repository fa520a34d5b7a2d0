"""Review risk models that estimate the probability of compliance flagging a trade event."""

from pyspark.sql import DataFrame

from millrace.operators.dedup import latest_per_key
from millrace.operators.logistic import LogisticModel, fit, hashed_terms

MODEL_INPUTS = ["event_id", "desk", "quantity", "venue", "status", "event_timestamp"]
ALERT_THRESHOLD = 0.5

FEATURE_EXPRESSIONS = {
    "intercept": "1",
    "size": "ln(1D + greatest(quantity, 0))",
    "otc": "if(venue = 'OTC', 1, 0)",
    "amend": "if(status = 'AMEND', 1, 0)",
    "night": "if(hour(event_timestamp) NOT BETWEEN 6 AND 20, 1, 0)",
}
DEPLOYED_MODEL = LogisticModel(
    FEATURE_EXPRESSIONS,
    {"intercept": -6.0, "size": 0.5, "otc": 1.2, "amend": 1.0, "night": 1.5},
)


def label_events(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed event, labelled with its latest non-null `flagged` value."""
    labels_df = latest_per_key(
        reviews.dropna(subset="flagged"), ["event_id"], ["reviewed_at", "review_id"]
    )
    # Deduplicate before the join in a way that leaves the events partitioned by the join key.
    deduped_df = latest_per_key(
        events.select(*MODEL_INPUTS), ["event_id"], ["event_timestamp"]
    )
    return deduped_df.join(labels_df.select("event_id", "flagged"), "event_id")


def fit_challenger(training_df: DataFrame) -> LogisticModel:
    """Fit a challenger model that adds hashed desk features and an interaction between OTC venue and trade size."""
    features = FEATURE_EXPRESSIONS | {
        "otc_size": f"{FEATURE_EXPRESSIONS['otc']} * {FEATURE_EXPRESSIONS['size']}"
    }
    return fit(training_df, features | hashed_terms("desk"), "flagged")
