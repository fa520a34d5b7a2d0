"""Risk positions: trade valuations received from multiple risk systems."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import payloads
from millrace.functions.columns import total
from millrace.operators import expectations
from millrace.operators.expectations import Suite
from millrace.operators.merge import MergeSpec
from millrace.operators.typed_records import with_constraint
from millrace.sources.topics import LOG_ORDER

TOPIC = "risk.positions"
SUPPORTED_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CHF", "CAD"]
VALUE_LIMIT = 1e12
FRESHNESS_LIMIT = timedelta(minutes=5)
PASS_RATE_TARGET = Fraction(9997, 10000)
VALUATION_ORDER = ["event_timestamp", "position_id"]

MESSAGE_UPSERT_SPEC = MergeSpec(["trade_id"], order_by=LOG_ORDER, keep_newer=True)
MESSAGE_FIELDS = {
    "trade_id": payloads.as_string,
    "currency": payloads.as_string,
    "position_value": with_constraint(
        payloads.as_double, lambda value: value.between(-VALUE_LIMIT, VALUE_LIMIT)
    ),
}


def build_row_expectations() -> Suite:
    """Build the row-level expectations that every position must satisfy."""
    return [
        expectations.not_null("trade_id"),
        expectations.not_null("position_value"),
        expectations.in_set(
            "currency", SUPPORTED_CURRENCIES, name="currency_supported"
        ),
        expectations.between("position_value", -VALUE_LIMIT, VALUE_LIMIT),
    ]


def build_market_risk_suite(now: datetime) -> Suite:
    """Combine the row-level expectations with a freshness check on the latest position."""
    return [
        *build_row_expectations(),
        expectations.max_between(
            "event_timestamp", low=now - FRESHNESS_LIMIT, name="fresh"
        ),
    ]


def get_latest_valuations(positions: DataFrame) -> DataFrame:
    """Return each trade's latest valuation by event time, with counts of its distinct valuations and raw rows."""
    columns = ["position_id", "event_timestamp", "feed", "position_value", "currency"]
    valuations = (
        positions.dropna(subset="trade_id").groupBy("trade_id", *columns).count()
    )
    latest_df = valuations.groupBy("trade_id").agg(
        F.max_by(F.struct(*columns), F.struct(*VALUATION_ORDER)).alias("latest"),
        F.count("*").alias("valuations"),
        F.sum("count").alias("raw_rows"),
    )
    return latest_df.select("trade_id", "latest.*", "valuations", "raw_rows")


def exposure(positions: DataFrame) -> DataFrame:
    """Aggregate long, short and largest absolute position values by date, desk and currency."""
    value = F.col("position_value")
    return positions.groupBy("date", "desk", "currency").agg(
        F.count("*").alias("positions"),
        total(F.when(value > 0, value)).alias("long_value"),
        total(F.when(value < 0, value)).alias("short_value"),
        F.max(F.abs(value)).alias("largest_value"),
    )
