"""Market quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.dedup import latest_per_key

VALID_QUOTE_CONDITION = (
    "instrument IS NOT NULL AND event_timestamp IS NOT NULL AND bid > 0 AND bid <= ask"
)
MID_PRICE = "cast((bid + ask) * 0.5 AS decimal(15,5))"
QUOTE_ORDER = ["event_timestamp", "quote_id"]


def compute_closing_marks(quotes: DataFrame) -> DataFrame:
    """Compute `mark_price` per instrument and date as the mid price of the day's last valid quote."""
    marks = quotes.filter(VALID_QUOTE_CONDITION).select(
        "instrument",
        F.to_date("event_timestamp").alias("date"),
        F.expr(MID_PRICE).alias("mark_price"),
        *QUOTE_ORDER
    )
    return latest_per_key(marks, ["instrument", "date"], QUOTE_ORDER).drop(*QUOTE_ORDER)
