"""Event-time streaming jobs replayed over stored input: windows, joins, late data and inactivity alerts.

Unless noted otherwise, jobs deduplicate their input and only process rows received within ten minutes.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.schedule import job, create_replay, create_stream_table
from millrace.sources.inputs import read_input
from millrace.streaming import joins, windows
from millrace.streaming.lateness import LateQuotes
from millrace.streaming.replay import Replay
from millrace.streaming.silence import SilenceMonitor


def _replay_with_heartbeat(
    replay: Replay, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Stream the given columns of an input table plus its event and arrival times, ending with a heartbeat."""
    df = read_input(replay.spark, data_dir, table).select(
        *columns, "event_timestamp", "received_at"
    )
    return replay.stream(df, heartbeats=True)


@job
def stream_tumbling_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLCV bars per instrument over one-hour tumbling windows.

    Returns one row per instrument and clock hour with priced bookings: open, high, low, close, volume and
    volume-weighted average price (VWAP).
    """
    replay = create_replay(spark, "bars")
    events = _replay_with_heartbeat(
        replay,
        data_dir,
        "trade_events",
        "event_id",
        "status",
        "instrument",
        "quantity",
        "price",
    )
    return replay.to_table(windows.price_bars(events))


@job
def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading volume per desk over one-hour windows that slide every 15 minutes.

    Each booking falls into four windows. Returns one row per desk and non-empty window.
    """
    replay = create_replay(spark, "volume")
    events = _replay_with_heartbeat(
        replay,
        data_dir,
        "trade_events",
        "event_id",
        "status",
        "desk",
        "quantity",
        "price",
    )
    return replay.to_table(windows.desk_volume(events))


@job
def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events using a 30-minute inactivity gap.

    Returns one row per session. An out-of-order event may merge two sessions.
    """
    replay = create_replay(spark, "sessions")
    events = _replay_with_heartbeat(
        replay, data_dir, "trade_events", "event_id", "status", "account_id", "quantity"
    )
    return replay.to_table(windows.account_sessions(events))


@job
def stream_approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active accounts per desk, with state size independent of account cardinality.

    Returns one row per desk and day. The accompanying row count is exact and includes duplicates.
    """
    replay = create_replay(spark, "active-accounts")
    events = _replay_with_heartbeat(
        replay, data_dir, "trade_events", "desk", "account_id"
    )
    return replay.to_table(windows.active_accounts(events))


@job
def stream_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live producer metrics per topic over five-minute windows.

    Returns one row per topic and `reported_at` window: throughput, error rate, mean latency and slow deliveries.
    """
    replay = create_replay(spark, "delivery-metrics")
    reports = read_input(spark, data_dir, "delivery_reports").drop(
        "report_id", "producer", "batch_id"
    )
    return replay.to_table(
        windows.delivery_windows(replay.stream(reports, "reported_at", heartbeats=True))
    )


def _join_booking_valuations(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    replay = create_replay(spark, "valuations")
    target = create_stream_table(spark, "valued-bookings")
    events = _replay_with_heartbeat(
        replay, data_dir, "trade_events", "event_id", "trade_id", "status", "desk"
    )
    positions = _replay_with_heartbeat(
        replay, data_dir, "risk_positions", "position_id", "trade_id", "position_value"
    )
    replay.run(joins.match_valuations(events, positions, target, how))
    return target.read()


@job
def stream_join_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each booking to its valuations within the next five minutes.

    Either side may arrive first. Returns one row per match with the risk system's latency.
    """
    return _join_booking_valuations(spark, data_dir, "inner").drop("desk")


@job
def stream_join_unvalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bookings to valuations, keeping bookings with no valuation within five minutes.

    An unvalued booking is unreported risk. It is emitted with a null position, but only once a matching
    valuation can no longer arrive.
    """
    return _join_booking_valuations(spark, data_dir, "left").drop(
        "delay_ms", "position_value"
    )


@job
def stream_join_traded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes followed within one minute by a booking for the same instrument and venue.

    These are the quotes that attracted trades. Each is emitted once, regardless of how many bookings match.
    """
    replay = create_replay(spark, "traded-quotes")
    quotes = _replay_with_heartbeat(
        replay,
        data_dir,
        "market_quotes",
        "quote_id",
        "instrument",
        "venue",
        "bid",
        "ask",
    )
    events = _replay_with_heartbeat(
        replay, data_dir, "trade_events", "status", "instrument", "venue"
    )
    traded_quotes = joins.traded_quotes(quotes, events)
    return replay.to_table(
        traded_quotes.select(
            "quote_id", "instrument", "venue", "event_timestamp", "bid", "ask"
        )
    )


@job
def stream_trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each booking to the prevailing quote and flag prices outside the bid-ask spread.

    The prevailing quote is the instrument's latest valid quote on any venue in the preceding minute, even if
    it arrives after the booking. Returns one row per booking.
    """
    replay = create_replay(spark, "quote-match")
    target = create_stream_table(spark, "matched-bookings")
    events = _replay_with_heartbeat(
        replay, data_dir, "trade_events", "event_id", "status", "instrument", "price"
    )
    quotes = _replay_with_heartbeat(
        replay, data_dir, "market_quotes", "quote_id", "instrument", "bid", "ask"
    )
    replay.run(joins.match_quotes(events, quotes, target))
    return target.read()


@job
def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per venue and hour with a ten-minute watermark, retaining late quotes for backfill.

    Returns one row per venue and event-time hour with on-time and late counts and the maximum lateness.
    """
    replay = create_replay(spark, "late-quotes")
    tables = LateQuotes.at(spark, replay.folder)
    replay.run(
        tables.sink(
            replay.stream(read_input(spark, data_dir, "market_quotes"), heartbeats=True)
        )
    )
    return tables.counts.read()


@job
def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a venue sends no quotes for more than five minutes, and record when it resumes.

    Returns one row per inactivity gap. Quotes from other venues advance event time, so the alert fires
    without waiting for the inactive venue; `resumed_at` is null until it resumes.
    """
    replay = create_replay(spark, "silences")
    monitor = SilenceMonitor.at(spark, replay.folder)
    replay.run(
        monitor.sink(_replay_with_heartbeat(replay, data_dir, "market_quotes", "venue"))
    )
    return monitor.alerts.read()
