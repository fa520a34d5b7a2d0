"""Tumbling, sliding and session windows. Each is emitted once, when the watermark closes it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.domain import trades
from millrace.functions.columns import sum_money, safe_divide, total
from millrace.functions.times import HOUR, truncate_time
from millrace.operators.delivery_metrics import delivery_aggregates
from millrace.operators.profiling import HLL_LG_CONFIG_K
from millrace.streaming.event_time import (
    ALLOWED_DELAY,
    filter_on_time,
    restore_timestamp,
    with_event_watermark,
    window_bounds,
)

PRICED_BOOKING_FILTER = f"{trades.BOOKING_CONDITION} AND quantity > 0 AND price > 0"
BAR_INPUT_COLUMNS = [
    "event_id",
    "status",
    "instrument",
    "quantity",
    "price",
    "event_timestamp",
]


def price_bars(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Compute OHLCV bars and the volume-weighted average price (VWAP) per instrument and tumbling window."""
    bookings_df = filter_on_time(
        events,
        f"{PRICED_BOOKING_FILTER} AND instrument IS NOT NULL",
        once_per="event_id",
    )
    bars_df = bookings_df.groupBy("instrument", F.window("event_time", width)).agg(
        *_bar_aggregations()
    )
    return bars_df.select("instrument", *window_bounds(), *bars_df.columns[2:])


def compute_complete_hourly_bars(events: DataFrame) -> DataFrame:
    """Compute hourly `price_bars` from a static table, including late-arriving bookings."""
    bookings_df = (
        events.filter(PRICED_BOOKING_FILTER)
        .select(*BAR_INPUT_COLUMNS)
        .dropna(subset=["instrument", "event_timestamp"])
    )
    hour = truncate_time("hour", "event_timestamp")
    grouped = bookings_df.distinct().groupBy(
        "instrument", hour.alias("window_start"), (hour + HOUR).alias("window_end")
    )
    return grouped.agg(*_bar_aggregations())


def _bar_aggregations() -> list[Column]:
    sort_key = F.struct("event_timestamp", "event_id")
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        (F.sum(F.expr(trades.NOTIONAL)).cast("double") / F.sum("quantity")).alias(
            "vwap"
        ),
    ]


def desk_volume(
    events: DataFrame, width: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Aggregate trading volume per desk over sliding windows."""
    bookings_df = filter_on_time(events, PRICED_BOOKING_FILTER, once_per="event_id")
    volumes_df = bookings_df.groupBy("desk", F.window("event_time", width, every)).agg(
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        sum_money(F.expr(trades.NOTIONAL)).alias("notional"),
        F.max("quantity").alias("largest_quantity"),
    )
    return volumes_df.select("desk", *window_bounds(), *volumes_df.columns[2:])


def account_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessionize events by account. A session ends only after inactivity longer than `gap`."""
    activity_df = filter_on_time(events, "account_id IS NOT NULL", once_per="event_id")
    sessions_df = activity_df.groupBy(
        "account_id", F.session_window("event_time", gap)
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("status") == "CANCEL").alias("cancels"),
        total(F.greatest("quantity", F.lit(0))).alias("volume"),
    )
    return sessions_df.select(
        "account_id",
        *window_bounds("session_window", "session"),
        *sessions_df.columns[2:],
    )


def active_accounts(events: DataFrame) -> DataFrame:
    """Count events and approximate distinct accounts per desk and day, keeping one HLL sketch per group in state."""
    grouped = filter_on_time(events, "account_id IS NOT NULL").groupBy(
        "desk", F.window("event_time", "1 day")
    )
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("account_id", HLL_LG_CONFIG_K)
    )
    counts_df = grouped.agg(
        F.count("*").alias("row_count"), approx_distinct.alias("active_accounts")
    )
    return counts_df.select(
        "desk",
        F.to_date(restore_timestamp("window.start")).alias("date"),
        "row_count",
        "active_accounts",
    )


def delivery_windows(
    reports: DataFrame, width: str = "5 minutes", disorder: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Compute throughput, error rate and latency per topic and window. `disorder` is the allowed lateness."""
    watermarked_df = with_event_watermark(
        reports, "reported_at", disorder, keep=F.isnotnull("reported_at")
    )
    totals_df = watermarked_df.groupBy("topic", F.window("event_time", width)).agg(
        *delivery_aggregates()
    )
    window_start, _ = window_bounds()
    return totals_df.select(
        "topic",
        window_start,
        "messages_sent",
        "messages_failed",
        safe_divide(
            "messages_failed", F.col("messages_sent") + F.col("messages_failed")
        ).alias("error_rate"),
        "bytes_sent",
        safe_divide("total_latency_ms", "messages_sent").alias("avg_latency_ms"),
        "slow_deliveries",
    )
