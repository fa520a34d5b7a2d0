"""Data quality jobs: expectations, quality gates, reconciliation, profiling, drift detection and SLAs."""

from functools import reduce

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import risk, trades
from millrace.operators import anomalies, expectations, gates, profiling, service_levels
from millrace.plans.schedule import (
    NOW,
    PERIOD_START,
    job,
    split_into_loads,
    create_table,
    silver_trades,
    trade_loads,
)
from millrace.session import checkpoint_dataframe
from millrace.sources.inputs import read_input

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = [
    ("trade_events", "instrument", "instruments"),
    ("market_quotes", "instrument", "instruments"),
    ("trade_events", "account_id", "account_changes"),
    ("risk_positions", "trade_id", "trade_events"),
]


@job
def dq_position_suite(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the market risk suite: completeness, supported currencies, value range and freshness.

    Returns one row per expectation with evaluated and failed counts. All expectations are evaluated even if
    one fails.
    """
    return expectations.evaluate(
        read_input(spark, data_dir, "risk_positions"), risk.build_market_risk_suite(now)
    )


@job
def dq_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split positions into a clean table and a quarantine table that lists each row's failed rules.

    Invalid rows don't block the rest of the load. Returns one row per position with its destination table.
    """
    clean = create_table(spark, "clean-positions", optimize_write=False)
    quarantine = create_table(spark, "quarantined-positions")
    gates.append_with_quarantine(
        read_input(spark, data_dir, "risk_positions").distinct(),
        risk.build_row_expectations(),
        clean,
        quarantine,
    )
    passed = clean.read().selectExpr(
        "position_id", "feed", "'clean' AS route", "string(NULL) AS failed_rules"
    )
    return passed.union(
        quarantine.read().selectExpr(
            "position_id", "feed", "'quarantine'", "failed_rules"
        )
    )


@job
def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the validation pass rate of positions per feed and day against the 99.97% target.

    The rolling seven-day rate distinguishes a one-day dip from sustained degradation.
    """
    positions = read_input(spark, data_dir, "risk_positions")
    return expectations.daily_pass_rate(
        positions,
        risk.build_row_expectations(),
        "feed",
        "received_at",
        risk.PASS_RATE_TARGET,
    )


@job
def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting rows that reference a missing instrument, account or trade.

    Returns one row per relationship in `FOREIGN_KEYS`. Null keys are counted separately, never as orphans.
    """
    checks = [
        expectations.count_orphans(
            read_input(spark, data_dir, child),
            column,
            read_input(spark, data_dir, parent),
        ).select(F.lit(f"{child}.{column}").alias("child_column"), "*")
        for child, column, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, checks)


@job
def dq_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feed's daily delivery only if every row is valid; otherwise quarantine the entire delivery.

    A partial load would silently understate risk. Returns one row per feed and day with the row count in the
    target table after the load.
    """
    positions = (
        read_input(spark, data_dir, "risk_positions")
        .distinct()
        .withColumn("date", F.to_date("received_at"))
    )
    target = create_table(spark, "admitted-positions", "date")
    quarantine = create_table(spark, "held-deliveries")
    return gates.load_valid_deliveries(
        positions, risk.build_row_expectations(), ["feed", "date"], target, quarantine
    )


@job
def dq_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, reconcile daily row counts and control totals with the source, and fail on any mismatch.

    Each source row is classified as duplicate, rejected, superseded or loaded. Loaded totals are read back
    from the target table to detect rows lost during the load.
    """
    silver = silver_trades(spark, trade_loads(spark, data_dir, cuts=[]))
    reconciliation = gates.reconcile_load(
        source=read_input(spark, data_dir, "trade_events"),
        stored=silver.read(),
        row_id="event_id",
        keys=trades.TRADE_KEY,
        order_by=trades.ARRIVAL_ORDER,
        date=F.to_date("received_at"),
        amount=F.col("quantity") * F.col("price"),
    )
    reconciliation = checkpoint_dataframe(reconciliation)
    gates.require_empty(
        reconciliation.filter("NOT balanced"),
        f"{silver.path} doesn't balance with its source",
    )
    return reconciliation


@job
def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the trade events: nulls, distinct values, ranges and lengths.

    Returns one row per column. All statistics are exact and include duplicate rows.
    """
    return profiling.profile_columns(
        read_input(spark, data_dir, "trade_events"), measures=["quantity", "price"]
    )


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally store daily sketches of each key column and use them to estimate distinct counts.

    Sketches are mergeable, so cumulative counts don't need to rescan earlier data. Returns one row per day
    and column, with a standard error below 1%.
    """
    sketches = create_table(spark, "column-sketches")
    for load in split_into_loads(read_input(spark, data_dir, "trade_events")):
        daily_sketches = profiling.build_daily_sketches(
            load.rows, "received_at", ["trade_id", "account_id", "instrument"]
        )
        sketches.append(daily_sketches, load.stamp)
    return profiling.estimate_distinct_counts(sketches.read())


@job
def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in null rate or scale by comparing each feed's daily profile with its previous one.

    Returns one row per feed and day. A day is flagged if its null rate rose by over three percentage points,
    or its median absolute value changed by more than a factor of four (e.g. after a unit change).
    """
    columns = "position_id", "feed", "received_at", "position_value"
    positions = (
        read_input(spark, data_dir, "risk_positions").select(*columns).distinct()
    )
    return profiling.detect_value_drift(
        positions, "feed", "received_at", "position_value"
    )


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload fields that are added, are removed or change type from day to day.

    Inspects the payloads directly, so it also covers producers that bypass the schema registry. Returns one
    row per topic, day and changed field.
    """
    return profiling.detect_payload_drift(read_input(spark, data_dir, "topic_records"))


@job
def sla_freshness(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Check each risk feed against the five-minute freshness SLA and report its longest gap between events.

    Returns one row per feed. `breaches` counts the event-time gaps that exceeded the SLA.
    """
    positions = read_input(spark, data_dir, "risk_positions")
    return service_levels.freshness(
        positions, "feed", "event_timestamp", now, risk.FRESHNESS_LIMIT
    )


@job
def sla_completeness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    now: datetime = NOW,
) -> DataFrame:
    """Find the hours in which a risk feed delivered no data or far less than its baseline volume.

    Returns one row per feed and hour of the period. The baseline is the median for the same hour of day and
    day type (weekday or weekend), so nights and weekends have their own baselines.
    """
    positions = read_input(spark, data_dir, "risk_positions")
    return service_levels.completeness(
        positions, "feed", "event_timestamp", "position_id", start, now
    )


@job
def feed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each risk feed and quote venue hourly against its own baseline and flag anomalies.

    Returns one row per feed and arrival hour with scores for volume, latency, value and errors. `reasons`
    lists the metrics that exceed the alert threshold, which is derived from the data.
    """
    timestamp_columns = "event_timestamp", "received_at"
    positions = read_input(spark, data_dir, "risk_positions")
    positions = positions.selectExpr(
        "'risk_positions' AS source",
        "feed",
        *timestamp_columns,
        "position_value AS value",
    )
    quotes = read_input(spark, data_dir, "market_quotes")
    mid_price_expr = "if(bid > 0 AND bid <= ask, double(bid + ask) / 2, NULL)"
    quotes = quotes.selectExpr(
        "'market_quotes'", "venue", *timestamp_columns, mid_price_expr
    )
    return anomalies.score_hours(
        anomalies.build_hourly_profile(positions.union(quotes))
    )
