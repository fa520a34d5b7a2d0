"""Streaming jobs that load and maintain tables with exactly-once semantics by replaying stored input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import retail, risk, trades
from millrace.functions.columns import total
from millrace.operators import cdc
from millrace.operators.medallion import bronze_table
from millrace.plans.schedule import (
    create_arrivals_table,
    job,
    create_replay,
    create_table,
)
from millrace.session import new_work_folder
from millrace.sources.inputs import INPUT_SCHEMAS, read_input
from millrace.sources.topics import OFFSET_KEYS, PARTITION_KEYS
from millrace.sources.versioned import VersionedTable
from millrace.streaming import latency, tables
from millrace.streaming.drill import FailureInjector
from millrace.streaming.inbox import get_batch_bytes, stream_existing_files
from millrace.streaming.runner import batch_sink


@job
def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic records into Bronze across query restarts and summarise each partition.

    The final restart has no new input and writes nothing, so the counts match the source, including
    duplicates.
    """
    replay = create_replay(spark, "bronze-stream")
    bronze = bronze_table(spark, f"{replay.folder}/bronze", auto_compact=True)
    sink = tables.bronze_sink(
        replay.stream(read_input(spark, data_dir, "topic_records"), "appended_at"),
        bronze,
    )
    replay.run(sink)
    sink.run_available(replay.checkpoint)
    return (
        bronze.read()
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("log_offset").alias("distinct_offsets"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            total(F.octet_length("msg_value")).alias("value_bytes"),
        )
    )


@job
def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streaming trade messages, dead-letter invalid ones and upsert the rest into Silver.

    Returns the Silver table: one row per trade, from its latest valid message in log order.
    `tables.ingest_trade_topic` runs the same pipeline on persistent directories.
    """
    replay = create_replay(spark, "topic-to-silver")
    source = replay.inbox(read_input(spark, data_dir, "topic_records"), "appended_at")
    replay.run(tables.build_trade_topic_ingest(spark, source, replay.folder))
    return (
        VersionedTable(spark, f"{replay.folder}/silver")
        .read()
        .select(*trades.MESSAGE_MEMBERS, "appended_at")
    )


@job
def stream_static_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trade events with instrument data using a stream-static join.

    All input rows are preserved, including those with an unknown instrument. `currency_matches` identifies
    trades booked in the wrong currency.
    """
    replay = create_replay(spark, "enriched-events")
    events = read_input(spark, data_dir, "trade_events").select(
        "event_id", "instrument", "currency", "received_at"
    )
    attributes = (
        "true AS listed",
        "asset_class",
        "issuer",
        "currency AS listed_currency",
    )
    enriched = trades.with_instrument(
        replay.stream(events), read_input(spark, data_dir, "instruments"), *attributes
    )
    return replay.to_table(
        enriched.selectExpr(
            "event_id",
            "instrument",
            "listed IS NOT NULL AS instrument_known",
            "asset_class",
            "issuer",
            "currency = listed_currency AS currency_matches",
        )
    )


@job
def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered trade events so that each is written exactly once.

    Events are deduplicated against the target table, so late events are never dropped and late duplicates
    are never inserted.
    """
    replay = create_replay(spark, "dedup")
    target_table = create_arrivals_table(spark, "unique-events")
    columns = [
        "event_id",
        "trade_id",
        "event_timestamp",
        "received_at",
        "status",
        "quantity",
        "price",
    ]
    events = replay.stream(read_input(spark, data_dir, "trade_events").select(*columns))
    events_with_date = events.withColumn("received_date", F.to_date("received_at"))
    replay.run(tables.deduplicating_sink(events_with_date, target_table, ["event_id"]))
    return target_table.read().select(*columns)


@job
def stream_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an out-of-order CDC stream to a replica of the account table.

    Returns one row per non-deleted account. A stale change that arrives late neither overwrites newer data nor
    restores a deleted account.
    """
    replay = create_replay(spark, "account-changes")
    replica = create_table(spark, "accounts")
    changes = replay.stream(read_input(spark, data_dir, "account_changes"))
    replay.run(tables.replica_sink(changes, replica, "account_id"))
    return cdc.read_current_rows(replica)


@job
def stream_position_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming positions, quarantine invalid rows and count data quality failures.

    Returns one row per feed and rule. Counts are updated after every micro-batch, so a broken feed can be
    detected before the nightly run.
    """
    replay = create_replay(spark, "position-quality")
    rule_counts = create_table(spark, "rule-counts")
    quarantine = create_table(spark, "quarantined-positions")
    positions = replay.stream(read_input(spark, data_dir, "risk_positions"))
    replay.run(
        tables.quality_sink(
            positions, risk.build_row_expectations(), ["feed"], rule_counts, quarantine
        )
    )
    return rule_counts.read()


@job
def stream_serving_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table with the latest valid quote for each instrument.

    Quotes are ordered by event time, so a late quote never overwrites a newer one. One-sided, zero and crossed
    quotes are ignored.
    """
    replay = create_replay(spark, "serving")
    serving_table = create_table(spark, "latest-quotes")
    replay.run(
        tables.create_serving_sink(
            replay.stream(read_input(spark, data_dir, "market_quotes")), serving_table
        )
    )
    return serving_table.read()


@job
def stream_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain net positions per account and instrument from streaming bookings, amendments and cancellations.

    Each trade update retracts the contribution of its previous state. Returns one row per account and
    instrument with at least one live trade.
    """
    replay = create_replay(spark, "running-positions")
    positions = create_table(spark, "positions")
    trade_states = create_table(spark, "trade-states", "event_date")
    columns = "status", "account_id", "instrument", "side", "quantity", "price"
    events = read_input(spark, data_dir, "trade_events").select(
        *trades.TRADE_KEY, *trades.ARRIVAL_ORDER, *columns
    )
    replay.run(tables.positions_sink(replay.stream(events), trade_states, positions))
    return tables.read_net_positions(positions)


@job
def stream_exactly_once_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales totals per store, injecting a failure after one batch's writes to test idempotency.

    The failed batch is retried on restart and must not be counted twice. Returns one row per store and day.
    """
    replay = create_replay(spark, "till-totals")
    ledger = create_arrivals_table(spark, "till-ledger", "date")
    totals = create_table(spark, "store-days", "date")
    records = read_input(spark, data_dir, "topic_records").select(
        *OFFSET_KEYS, "appended_at", "msg_value"
    )
    injector = FailureInjector(
        tables.make_totals_handler(
            ledger, OFFSET_KEYS, totals, retail.STORE_DAILY_ROLLUP
        ),
        batch=1,
    )
    sink = batch_sink(
        retail.parse_sales(replay.stream(records, "appended_at")), injector, cache=True
    )
    for _ in replay.deliveries():
        injector.run_available(sink, replay.checkpoint)
    return totals.read()


@job
def stream_end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote files in place and measure the latency until each quote is visible in the serving table.

    Files are processed in size-limited batches, so latency includes time queued behind earlier batches. Returns one
    row with p50, p99 and the throughput of the run. The live `latest-quotes` stream records the same timings for
    newly arriving files.
    """
    serving_table = create_table(spark, "latest-quotes")
    timings = create_table(spark, "serving-timings", optimize_write=False)
    quotes = stream_existing_files(
        spark,
        f"{data_dir}/market_quotes.parquet",
        INPUT_SCHEMAS["market_quotes"],
        get_batch_bytes(spark),
    )
    latency.timed_serving_sink(quotes, serving_table, timings).run_available(
        new_work_folder(spark, "latency-checkpoint")
    )
    return latency.latency_summary(timings.read())
