"""Trade transformations. Each event is a full snapshot of its trade, so the last to arrive is the current state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.domain.quotes import compute_closing_marks
from millrace.functions import payloads
from millrace.functions.columns import MONEY_TYPE, all_not_null, sum_money, total
from millrace.operators.cdc import with_state_as_of
from millrace.operators.dedup import latest_per_key
from millrace.operators.incremental import Rollup
from millrace.operators.lineage import trace_to_roots
from millrace.operators.merge import MergeSpec
from millrace.operators.typed_records import (
    FieldParser,
    allow_quoted_numbers,
    parse_records,
    with_constraint,
)
from millrace.session import broadcast_if_small
from millrace.sources.topics import LOG_ORDER

TOPIC = "market.trades"
TRADE_KEY = ["trade_id", "event_date"]
ARRIVAL_ORDER = ["received_at", "event_id"]
GOLD_KEY = ["desk", "instrument", "date"]

LIVE_TRADE_CONDITION = "status IN ('NEW', 'AMEND') AND side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0"
BOOKING_CONDITION = "status = 'NEW'"
SIGNED_QUANTITY = "if(side = 'SELL', -quantity, quantity)"
NOTIONAL = f"cast(quantity * price AS {MONEY_TYPE})"
SIGNED_NOTIONAL = f"cast({SIGNED_QUANTITY} * price AS {MONEY_TYPE})"

UPSERT_SPEC = MergeSpec(TRADE_KEY, order_by=ARRIVAL_ORDER)
UPSERT_MESSAGES = MergeSpec(TRADE_KEY, order_by=LOG_ORDER, keep_newer=True)

DESK_DAILY_ROLLUP = Rollup(
    ["desk", "event_date"],
    "trade_count",
    {"net_quantity": SIGNED_QUANTITY, "notional": NOTIONAL},
    where=LIVE_TRADE_CONDITION,
)
ACCOUNT_POSITION_ROLLUP = Rollup(
    ["account_id", "instrument"],
    "live_trades",
    {"net_quantity": SIGNED_QUANTITY, "net_cost": SIGNED_NOTIONAL},
    where=f"{LIVE_TRADE_CONDITION} AND account_id IS NOT NULL AND instrument IS NOT NULL",
)

MESSAGE_MEMBERS = {
    "trade_id": payloads.as_string,
    "event_date": payloads.as_date,
    "status": payloads.as_string,
    "desk": payloads.as_string,
    "instrument": payloads.as_string,
    "side": with_constraint(payloads.as_string, lambda side: side.isin("BUY", "SELL")),
    "quantity": with_constraint(payloads.as_int, lambda quantity: quantity > 0),
    "price": with_constraint(payloads.as_double, lambda price: price > 0),
}
LENIENT_MESSAGE_FIELDS = MESSAGE_MEMBERS | {
    name: allow_quoted_numbers(MESSAGE_MEMBERS[name]) for name in ("quantity", "price")
}


def drop_null_keys(events: DataFrame) -> DataFrame:
    """Drop events with a null in any trade key column."""
    return events.filter(all_not_null(TRADE_KEY))


def current(events: DataFrame) -> DataFrame:
    """Return the latest event for each trade by arrival order."""
    return latest_per_key(drop_null_keys(events), TRADE_KEY, ARRIVAL_ORDER)


def parse_messages(
    records: DataFrame, field_parsers: Mapping[str, FieldParser] = MESSAGE_MEMBERS
) -> DataFrame:
    """Parse trade messages into typed columns. Only invalid records get a `reason` and keep their raw data."""
    return parse_records(records, field_parsers)


def select_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the trade fields and log position of each valid message."""
    return parsed_df.filter("reason IS NULL").select(*MESSAGE_MEMBERS, *LOG_ORDER)


def select_invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with the rejection `reason`."""
    return parsed_df.filter("reason IS NOT NULL").drop(*MESSAGE_MEMBERS)


def with_instrument(
    trades: DataFrame, instruments: DataFrame, *attributes: str
) -> DataFrame:
    """Left join instrument attributes, given as SQL expressions. They are null for unknown instruments."""
    return trades.join(
        broadcast_if_small(instruments.selectExpr("instrument", *attributes)),
        "instrument",
        "left",
    )


def enrich(
    trades: DataFrame, instruments: DataFrame, account_changes: DataFrame
) -> DataFrame:
    """Add instrument attributes, plus account attributes as of each trade's event time."""
    with_account_df = with_state_as_of(
        trades,
        account_changes,
        "account_id",
        "event_timestamp",
        ["territory", "tier"],
        "account",
    )
    return with_instrument(
        with_account_df, instruments, "true AS listed", "asset_class", "issuer"
    ).select(
        *trades.columns,
        F.isnotnull("listed").alias("instrument_known"),
        "asset_class",
        "issuer",
        F.isnotnull("account").alias("account_known"),
        "account.*",
    )


def _group_by_gold_key(trades: DataFrame, *attributes: str):
    return trades.groupBy(
        "desk", "instrument", F.col("event_date").alias("date"), *attributes
    )


def daily_pnl(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute daily P&L per desk and instrument by marking live trades to that day's closing quote.

    P&L is net quantity times mark price minus net cost, so trades are aggregated before the join with quotes.
    """
    positions = _group_by_gold_key(trades.filter(LIVE_TRADE_CONDITION)).agg(
        F.count("*").alias("trade_count"),
        F.sum(F.expr(SIGNED_QUANTITY)).alias("net_quantity"),
        sum_money(F.expr(NOTIONAL)).alias("notional"),
        F.sum(F.expr(f"{SIGNED_QUANTITY} * price")).alias("net_cost"),
    )
    pnl = (F.col("net_quantity") * F.col("mark_price") - F.col("net_cost")).cast(
        "decimal(38,5)"
    )
    return positions.join(
        compute_closing_marks(quotes), ["instrument", "date"], "left"
    ).select(
        *GOLD_KEY,
        "trade_count",
        "net_quantity",
        "notional",
        "mark_price",
        pnl.alias("pnl"),
    )


def aggregate_daily_flows(trades: DataFrame) -> DataFrame:
    """Aggregate buy and sell totals by desk, instrument and date, excluding cancelled trades."""
    notional = F.col("quantity") * F.col("price")
    return _group_by_gold_key(trades.filter("status <> 'CANCEL'"), "asset_class").agg(
        F.count("*").alias("trade_count"),
        F.sum(F.expr(SIGNED_QUANTITY)).alias("net_quantity"),
        total(F.when(F.col("side") == "BUY", notional)).alias("bought"),
        total(F.when(F.col("side") == "SELL", notional)).alias("sold"),
    )


def find_rebooking_roots(events: DataFrame) -> DataFrame:
    """Trace each rebooked trade through its replacement chain to the original booking."""
    keyed_events = events.dropna(subset="trade_id").select(
        "trade_id", "replaces_trade_id", *ARRIVAL_ORDER
    )
    edges = (
        latest_per_key(keyed_events, ["trade_id"], ARRIVAL_ORDER)
        .drop(*ARRIVAL_ORDER)
        .toDF("node", "parent")
    )
    return trace_to_roots(edges).toDF("trade_id", "root_trade_id", "depth", "outcome")
