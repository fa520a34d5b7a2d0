"""Jobs that build Gold tables and reports from trades."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import regulatory, trades
from millrace.functions.times import in_time_range
from millrace.operators.backfill import backfill
from millrace.operators.incremental import refresh, read_pending_changes
from millrace.operators.medallion import (
    append_bronze,
    bronze_table,
    overwrite_gold,
    upsert_silver,
)
from millrace.operators.merge import append_new, merge_into
from millrace.plans.schedule import (
    CUTOFF,
    job,
    create_table,
    silver_trades,
    stored,
    trade_loads,
)
from millrace.session import cached, new_work_folder
from millrace.sources.inputs import read_input
from millrace.sources.topics import OFFSET_KEYS
from millrace.sources.versioned import VersionedTable


def rebuild_daily_pnl(
    gold: VersionedTable, events: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Overwrite the data and schema of `gold` with daily profit and loss, clustered for analytical queries."""
    pnl = trades.daily_pnl(trades.current(events), quotes)
    overwrite_gold(gold, pnl, cluster_by=trades.GOLD_KEY)
    return gold.read()


@job
def gold_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Gold table of daily profit and loss by desk, instrument and date.

    Live trades are marked to the mid price of the day's last valid quote. If there is none, the mark price
    and P&L are null. No currency conversion is applied.
    """
    events = read_input(spark, data_dir, "trade_events")
    quotes = read_input(spark, data_dir, "market_quotes")
    return rebuild_daily_pnl(create_table(spark, "daily-pnl"), events, quotes)


def run_trade_pipeline(
    folder: str, records: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Process trade messages through `<folder>/bronze`, `/silver` and `/gold`, and return the Gold table.

    Invalid records go to `<folder>/quarantine`. Silver tracks the last processed Bronze version, so each
    run parses only new records and any left unprocessed by a failed run.
    """
    spark = records.sparkSession
    bronze = bronze_table(spark, f"{folder}/bronze")
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    silver = VersionedTable(spark, f"{folder}/silver", partition_by=["event_date"])
    gold = VersionedTable(spark, f"{folder}/gold")

    append_bronze(bronze, records.filter(F.col("topic") == trades.TOPIC))
    pending_changes, commit_stamp = read_pending_changes(bronze, silver)
    with cached(
        trades.parse_messages(pending_changes.select(*bronze.resolve().schema.names))
    ) as parsed:
        # The Silver commit marks the records as processed, so it must follow the quarantine write.
        append_new(
            quarantine,
            trades.select_invalid_messages(parsed),
            OFFSET_KEYS,
            drop_copies=True,
        )
        enriched = trades.with_instrument(
            trades.select_valid_messages(parsed), instruments, "asset_class"
        )
        upsert_silver(silver, enriched, trades.UPSERT_MESSAGES, commit_stamp)
    overwrite_gold(
        gold, trades.aggregate_daily_flows(silver.read()), cluster_by=trades.GOLD_KEY
    )
    return gold.read()


@job
def medallion_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch pipeline: raw trade messages to Bronze, validated trades to Silver, daily flows to Gold.

    Returns the Gold table of buy and sell totals per desk, instrument and day. Use `run_trade_pipeline` to
    run against a persistent directory.
    """
    records = read_input(spark, data_dir, "topic_records")
    instruments = read_input(spark, data_dir, "instruments")
    return run_trade_pipeline(
        new_work_folder(spark, "trade-layers"), records, instruments
    )


@job
def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily desk totals from Silver's change feed, taking a snapshot after each refresh.

    A refresh adds post-images and subtracts pre-images, so its cost scales with the number of changes rather
    than the table size. Returns one row per Silver version, desk and day.
    """
    silver = silver_trades(spark)
    gold = create_table(spark, "desk-days")
    snapshots = []
    for load in trade_loads(spark, data_dir):
        version = merge_into(silver, load.rows, trades.UPSERT_SPEC, load.stamp).version
        refresh(gold, silver, trades.DESK_DAILY_ROLLUP, version)
        snapshots.append(gold.read().selectExpr(f"{version}L AS version", "*"))
    return reduce(DataFrame.union, snapshots)


@job
def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 19),
    last: date = date(2024, 1, 25),
) -> DataFrame:
    """Build daily desk totals from an initial load, then backfill the dates `first` to `last` from all events.

    The backfill applies late-arriving events to dates that were already processed. Returns the full table,
    where `written_by` shows that dates outside the range are unchanged.
    """
    events = read_input(spark, data_dir, "trade_events")
    table = create_table(spark, "desk-days", "event_date")

    def compute_daily_totals(source: DataFrame, written_by: str) -> DataFrame:
        totals = trades.DESK_DAILY_ROLLUP.of(trades.current(source))
        return totals.select(
            "event_date",
            "desk",
            "trade_count",
            "notional",
            F.lit(written_by).alias("written_by"),
        )

    def recompute(start: date, end: date) -> DataFrame:
        return compute_daily_totals(
            events.filter(F.col("event_date").between(start, end)), "backfill"
        )

    table.overwrite(
        compute_daily_totals(
            events.filter(in_time_range("received_at", None, datetime(2024, 1, 24))),
            "initial",
        )
    )
    backfill(table, recompute, first, last, run_id="late-arrivals")
    return table.read()


@job
def regulatory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regulatory report from Silver as of the filing cutoff, ignoring events merged later.

    Pinning the version makes the filing reproducible. Returns one row per booking date, asset class and currency.
    """
    silver = silver_trades(spark, trade_loads(spark, data_dir, cuts=[CUTOFF]))
    filed_version = silver.resolve(timestamp=CUTOFF).version
    report = regulatory.build_trade_report(
        silver, filed_version, read_input(spark, data_dir, "instruments")
    )
    return stored(spark, "regulatory-report", report).drop("silver_version")


@job
def regulatory_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades whose late bookings, amendments or cancellations require a correction to the filed report.

    Returns one row per trade booked before the cutoff that is now 'new', 'withdrawn' or 'amended', with its
    filed and current notional.
    """
    silver = silver_trades(spark, trade_loads(spark, data_dir, cuts=[CUTOFF]))
    corrections = regulatory.find_corrections(
        silver, silver.resolve(timestamp=CUTOFF).version, silver.resolve().version
    )
    reportable_corrections = corrections.filter(F.col("event_date") < CUTOFF.date())
    return stored(spark, "regulatory-corrections", reportable_corrections).drop(
        "filed_version", "current_version"
    )
