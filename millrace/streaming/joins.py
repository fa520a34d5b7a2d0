"""Stream-stream joins.

Spark compares each new row with every buffered row that has the same join key, which is quadratic for a hot key.
To avoid this, rows are either buffered in state under their own IDs until a time slice is complete and then joined
as a batch, or one side is pre-aggregated to a single row per key and time bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.domain import quotes as quote_rules
from millrace.domain.trades import BOOKING_CONDITION
from millrace.functions.columns import join_condition
from millrace.functions.times import interval_text, millis_between, timedelta_to_micros
from millrace.operators.hot_keys import build_hot_key_condition
from millrace.operators.medallion import auto_compacted
from millrace.operators.ordered import with_preceding_aggregates
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable
from millrace.streaming.event_time import filter_on_time, restore_timestamp
from millrace.streaming.runner import Sink, batch_sink

VALUATION_WINDOW = timedelta(minutes=5)
QUOTE_LIFETIME = timedelta(seconds=60)
# Bookings are matched in consecutive event-time slices of this width.
MATCH_SLICE = timedelta(minutes=5)
TICKS_PER_WINDOW = 64
SLICED_TRADE = ["slice", "trade_id"]
# With up to this many rows per trade and slice, a plain join makes at most 250 comparisons per row.
BUSY_TRADE_ROWS = 1000


def _time_bucket_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the `width`-sized bucket containing `time`, in epoch microseconds."""
    return F.unix_micros(time) - F.pmod(F.unix_micros(time), timedelta_to_micros(width))


def match_valuations(
    events: DataFrame,
    positions: DataFrame,
    table: VersionedTable,
    how: str = "inner",
    within: timedelta = VALUATION_WINDOW,
) -> Sink:
    """Join each booking to its trade's valuations in the following `within` interval, and append them to `table`.

    With `how="left"`, unmatched bookings are also appended. A slice of bookings is emitted once all its valuations
    must have arrived. Until then, the rows of a hot trade are spread across all state partitions.
    """
    booking_filter = (
        BOOKING_CONDITION
        if how == "left"
        else f"{BOOKING_CONDITION} AND trade_id IS NOT NULL"
    )
    common_columns = "event_time", "event_timestamp", "trade_id"
    bookings = filter_on_time(events, booking_filter).select(
        *common_columns, "event_id", "desk"
    )
    valuations = filter_on_time(positions, "trade_id IS NOT NULL").select(
        *common_columns, "position_id", "position_value"
    )
    combined = bookings.unionByName(valuations, allowMissingColumns=True)
    window = F.window(
        "event_time", interval_text(MATCH_SLICE + within), interval_text(MATCH_SLICE)
    )
    in_slice = (
        F.col("event_timestamp") < restore_timestamp("window.start") + MATCH_SLICE
    )
    complete_slices = (
        combined.select(window, *combined.columns[1:])
        .filter(in_slice | F.isnotnull("position_id"))
        .groupBy(
            "window", "event_timestamp", "trade_id", "event_id", "desk", "position_id"
        )
        .agg(F.max("position_value").alias("position_value"))
        .withColumn("slice", F.unix_micros("window.start"))
        .drop("window")
    )

    def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
        auto_compacted(
            table, table.append(pair_valuations(batch_df, how, within), stamp)
        )

    return batch_sink(complete_slices, process_batch, cache=True)


def pair_valuations(slices: DataFrame, how: str, within: timedelta) -> DataFrame:
    """Join bookings to valuations within complete slices, at a cost proportional to the number of matches.

    Trades with few rows in a slice use a plain join. Bucketing by tick only pays off for hot keys.
    """
    is_hot_key = build_hot_key_condition(slices, SLICED_TRADE, BUSY_TRADE_ROWS)
    if is_hot_key is None:
        return _join_bookings_to_valuations(slices, how, within)
    return _join_bookings_to_valuations(
        slices.filter(~is_hot_key), how, within
    ).unionByName(
        _join_bookings_to_valuations(
            slices.filter(is_hot_key), how, within, by_tick=True
        )
    )


def _join_bookings_to_valuations(
    slices: DataFrame, how: str, within: timedelta, by_tick: bool = False
) -> DataFrame:
    """Range-join the bookings and valuations in `slices`.

    With `by_tick`, a trade's valuations are grouped into short time buckets (ticks). Each booking is checked against
    the ticks' min and max timestamps, then joined only to ticks that contain a match. A tick is shorter than the
    match window, so it contains a match if either bound falls inside the window.
    """
    join_keys = SLICED_TRADE
    bookings = slices.filter("position_id IS NULL").selectExpr(
        *join_keys, "event_id", "desk", "event_timestamp booked_at"
    )
    valuations = slices.filter("position_id IS NOT NULL").selectExpr(
        *join_keys, "position_id", "position_value", "event_timestamp AS valued_at"
    )
    window_start = F.col("booked_at")
    window_end = F.col("booked_at") + within
    if by_tick:
        tick = _time_bucket_start(
            F.col("valued_at").cast("timestamp"), within / TICKS_PER_WINDOW
        )
        valuations = valuations.withColumn("tick", tick)
        min_max_aggs = F.min("valued_at").alias("first"), F.max("valued_at").alias(
            "last"
        )
        tick_bounds = valuations.groupBy(*join_keys, "tick").agg(*min_max_aggs)
        overlaps = (
            join_condition("own", "other", join_keys)
            & (F.col("first") <= window_end)
            & (F.col("last") >= window_start)
        )
        bookings = (
            bookings.alias("own")
            .join(tick_bounds.alias("other"), overlaps, how)
            .select("own.*", "tick")
        )
        join_keys = [*join_keys, "tick"]
    match_condition = join_condition("own", "other", join_keys) & F.col(
        "valued_at"
    ).between(window_start, window_end)
    pairs = bookings.alias("own").join(valuations.alias("other"), match_condition, how)
    time_columns = (
        "booked_at",
        "valued_at",
        millis_between("booked_at", "valued_at").alias("delay_ms"),
    )
    return pairs.select(
        "event_id",
        "position_id",
        "own.trade_id",
        "desk",
        *time_columns,
        "position_value",
    )


def traded_quotes(
    quotes: DataFrame, events: DataFrame, within: timedelta = QUOTE_LIFETIME
) -> DataFrame:
    """Return quotes followed by a booking for the same instrument and venue `within` the given interval.

    A quote matches if the last booking in its time bucket is not before it, or the first booking in the next bucket
    is early enough. Bookings are pre-aggregated to these two timestamps, so each quote joins to at most one row.
    """
    keys_not_null = "instrument IS NOT NULL AND venue IS NOT NULL"
    keyed_quotes = filter_on_time(
        quotes, keys_not_null, once_per="quote_id"
    ).withColumn(
        "quote_key",
        F.struct(
            "instrument",
            "venue",
            _time_bucket_start("event_time", within).alias("slot"),
        ),
    )
    two_bucket_window = F.window(
        "event_time", interval_text(2 * within), interval_text(within)
    )
    booked_at = F.col("event_timestamp")
    in_first_bucket = booked_at < restore_timestamp("window.start") + within
    booking_activity = (
        filter_on_time(events, f"{BOOKING_CONDITION} AND {keys_not_null}")
        .select("instrument", "venue", "event_timestamp", two_bucket_window)
        .groupBy("instrument", "venue", "window")
        .agg(
            F.max(F.when(in_first_bucket, booked_at)).alias("last"),
            F.min(F.when(~in_first_bucket, booked_at)).alias("next"),
        )
        .select(
            F.struct(
                "instrument", "venue", F.unix_micros("window.start").alias("slot")
            ).alias("activity_key"),
            F.window_time("window").alias("known_at"),
            "last",
            "next",
        )
    )
    quoted_at = F.col("event_timestamp")
    match_condition = (
        (F.col("quote_key") == F.col("activity_key"))
        & F.col("known_at").between(
            F.col("event_time"), F.col("event_time") + 2 * within
        )
        & ((F.col("last") >= quoted_at) | (F.col("next") <= quoted_at + within))
    )
    return keyed_quotes.join(booking_activity, match_condition, "semi").drop(
        "quote_key", "event_time", "received_at"
    )


def match_quotes(
    events: DataFrame,
    quotes: DataFrame,
    table: VersionedTable,
    lifetime: timedelta = QUOTE_LIFETIME,
) -> Sink:
    """As-of join each booking to its instrument's latest valid quote within `lifetime`, and append it to `table`.

    Both streams are buffered in state, keyed by their own IDs, until an event-time slice is complete. The slice is
    then emitted in one batch along with the quotes just before it, and sorted to find each booking's quote.
    For a hot instrument, the sort is distributed across many tasks.
    """

    def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
        auto_compacted(
            table, table.append(join_bookings_to_quotes(batch_df, lifetime), stamp)
        )

    return batch_sink(
        build_quote_slices(events, quotes, lifetime), process_batch, cache=True
    )


def build_quote_slices(
    events: DataFrame,
    quotes: DataFrame,
    lifetime: timedelta = QUOTE_LIFETIME,
    width: timedelta = MATCH_SLICE,
    details: Sequence[str] = (),
) -> DataFrame:
    """Stream complete `width`-sized slices of deduplicated bookings, with their `details` and candidate quotes."""
    bookings = filter_on_time(events, BOOKING_CONDITION).select(
        "event_time", "instrument", "event_id", "price", *details
    )
    candidates = filter_on_time(quotes, quote_rules.VALID_QUOTE_CONDITION).select(
        "event_time", "instrument", "quote_id", "bid", "ask"
    )
    combined = bookings.unionByName(candidates, allowMissingColumns=True)
    # Start each window one `lifetime` early so that its bookings begin at a multiple of `width`.
    window = F.window(
        "event_time", *map(interval_text, (lifetime + width, width, -lifetime % width))
    )
    windowed = combined.select(
        window, F.unix_micros("event_time").alias("time"), *combined.columns[1:]
    )
    in_slice = F.col("time") >= F.unix_micros("window.start") + timedelta_to_micros(
        lifetime
    )
    complete_slices = (
        windowed.filter(in_slice | F.isnotnull("quote_id"))
        .groupBy(*windowed.columns)
        .count()
    )
    return complete_slices.select(
        F.unix_micros("window.start").alias("slice"), *windowed.columns[1:]
    )


def join_bookings_to_quotes(
    slices: DataFrame, lifetime: timedelta = QUOTE_LIFETIME, details: Sequence[str] = ()
) -> DataFrame:
    """As-of join bookings to quotes in a batch from `build_quote_slices`, and flag prices outside the spread."""
    quote = F.when(F.isnotnull("quote_id"), F.struct("time", "quote_id", "bid", "ask"))
    # Quotes have a null event_id, so they sort before bookings with the same timestamp.
    order_by = ["time", "event_id", "quote_id"]
    with_latest_quote = with_preceding_aggregates(
        slices, ["instrument", "slice"], order_by, maxima={"quote": quote}
    )
    is_fresh = F.col("time") - F.col("quote.time") <= timedelta_to_micros(lifetime)
    matched = with_latest_quote.filter("event_id IS NOT NULL").withColumn(
        "quote", F.when(is_fresh, F.col("quote"))
    )
    columns = (
        "event_id",
        "instrument",
        "price",
        *details,
        "quote.quote_id",
        "quote.bid",
        "quote.ask",
    )
    return matched.selectExpr(
        *columns, "price NOT BETWEEN quote.bid AND quote.ask AS outside_spread"
    )
