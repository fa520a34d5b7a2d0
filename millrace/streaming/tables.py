"""Idempotent streaming sinks for versioned tables. Results do not depend on batch boundaries or replays."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.domain import quotes as quote_rules
from millrace.domain import trades
from millrace.operators import cdc, expectations
from millrace.operators.dedup import latest_per_key
from millrace.operators.expectations import Suite
from millrace.operators.incremental import Rollup, merge_partial_aggregates, refresh
from millrace.operators.journal import Journal
from millrace.operators.medallion import (
    append_bronze,
    auto_compacted,
    upsert_silver,
    with_source_file,
)
from millrace.operators.merge import MergeSpec, append_new
from millrace.session import cached, run_concurrently
from millrace.sources.commits import Commit, Stamp
from millrace.sources.inputs import INPUT_SCHEMAS
from millrace.sources.topics import OFFSET_KEYS
from millrace.sources.versioned import VersionedTable
from millrace.streaming.inbox import get_batch_bytes, read_inbox
from millrace.streaming.runner import BatchHandler, Sink, batch_sink

log = logging.getLogger(__name__)


def bronze_sink(stream: DataFrame, bronze: VersionedTable) -> Sink:
    """Append every row of a stream to Bronze, with ingestion metadata."""
    return batch_sink(
        with_source_file(stream),
        lambda batch, stamp: append_bronze(bronze, batch, stamp),
    )


def append_sink(stream: DataFrame, table: VersionedTable) -> Sink:
    """Append each micro-batch to `table` exactly once. Supports stateful streams."""

    def append_batch(batch: DataFrame, stamp: Stamp) -> None:
        if table.has_applied(stamp):
            # Run the replayed batch anyway: state is committed only if every partition is processed.
            batch.write.format("noop").mode("append").save()
        else:
            auto_compacted(table, table.append(batch, stamp))

    return batch_sink(stream, append_batch)


def append_deduplicated(
    table: VersionedTable, batch: DataFrame, dedup_keys: Sequence[str], stamp: Stamp
) -> Commit:
    """Deduplicate a batch and append the rows not already in `table`. Rows sharing `dedup_keys` must be identical.

    Only the table partitions present in the batch are scanned. Unlike stateful deduplication, this needs
    no watermark, so duplicates are detected however late they arrive.
    """
    return auto_compacted(
        table,
        append_new(
            table, batch, [*dedup_keys, *table.partition_by], stamp, drop_copies=True
        ),
    )


def deduplicating_sink(
    stream: DataFrame, table: VersionedTable, dedup_keys: Sequence[str]
) -> Sink:
    """Append a stream to `table`, deduplicating on `dedup_keys`."""
    return batch_sink(
        stream,
        lambda batch, stamp: append_deduplicated(table, batch, dedup_keys, stamp),
    )


def make_totals_handler(
    ledger: VersionedTable,
    dedup_keys: Sequence[str],
    totals: VersionedTable,
    rollup: Rollup,
) -> BatchHandler:
    """Build a `batch_sink` handler that appends deduplicated rows to `ledger` and incrementally refreshes `totals`."""

    def update_totals(batch: DataFrame, stamp: Stamp) -> None:
        append_deduplicated(ledger, batch, dedup_keys, stamp)
        refresh(totals, ledger, rollup)

    return update_totals


def positions_sink(
    events: DataFrame, states: VersionedTable, positions: VersionedTable
) -> Sink:
    """Maintain journals of latest trade states and net positions. Read the positions with `read_net_positions`."""
    trade_states = Journal(
        states,
        lambda rows: latest_per_key(rows, trades.TRADE_KEY, trades.ARRIVAL_ORDER),
    )

    def update_positions(batch: DataFrame, stamp: Stamp) -> None:
        with cached(trade_states.lookup(batch, trades.TRADE_KEY)) as before_df:
            after_df = trade_states.combine(before_df.unionByName(batch))
            changes_df = before_df.withColumn("_undone", F.lit(True)).unionByName(
                after_df.withColumn("_undone", F.lit(False))
            )
            _positions_journal(positions).add(
                trades.ACCOUNT_POSITION_ROLLUP.of(changes_df, retracts="_undone"), stamp
            )
        # Write trade states last so that a retried batch starts from the same states.
        trade_states.add(batch, stamp)

    return batch_sink(trades.drop_null_keys(events), update_positions)


def read_net_positions(positions: VersionedTable) -> DataFrame:
    """Return the net position for each account and instrument with an active trade."""
    return _positions_journal(positions).read()


def _positions_journal(table: VersionedTable) -> Journal:
    return Journal(table, trades.ACCOUNT_POSITION_ROLLUP.summed)


def replica_sink(changes: DataFrame, replica: VersionedTable, key: str) -> Sink:
    """Apply a CDC stream to a replica table. Changes may arrive out of order."""
    return batch_sink(
        changes, lambda batch, stamp: cdc.apply_changes(replica, batch, key, stamp)
    )


def quality_sink(
    rows: DataFrame,
    suite: Suite,
    keys: Sequence[str],
    counts: VersionedTable,
    quarantine: VersionedTable,
) -> Sink:
    """Maintain running `counts` per key and row-level expectation, and append failing rows to `quarantine`."""

    def validate_batch(batch: DataFrame, stamp: Stamp) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: merge_partial_aggregates(
                counts,
                expectations.rule_counts(batch, suite, keys),
                [*keys, "expectation"],
                stamp,
            ),
            lambda: auto_compacted(
                quarantine,
                quarantine.append(expectations.get_failing_rows(batch, suite), stamp),
            ),
        )

    return batch_sink(rows, validate_batch)


def upsert_latest_quotes(
    serving_table: VersionedTable, quotes: DataFrame, stamp: Stamp
) -> Commit:
    """Upsert the latest valid quote for each instrument into the serving table."""
    columns = (
        "instrument",
        "quote_id",
        "venue",
        "event_timestamp",
        "bid",
        "ask",
        f"{quote_rules.MID_PRICE} AS mid",
    )
    spec = MergeSpec(["instrument"], order_by=quote_rules.QUOTE_ORDER, keep_newer=True)
    return upsert_silver(
        serving_table,
        quotes.filter(quote_rules.VALID_QUOTE_CONDITION).selectExpr(*columns),
        spec,
        stamp,
    )


def create_serving_sink(quotes: DataFrame, serving_table: VersionedTable) -> Sink:
    """Keep the serving table up to date. It remains readable while a batch is being written."""
    return batch_sink(
        quotes, lambda batch, stamp: upsert_latest_quotes(serving_table, batch, stamp)
    )


def create_trade_topic_sink(
    records: DataFrame, silver: VersionedTable, dead_letters: VersionedTable
) -> Sink:
    """Upsert valid trade messages into Silver and route invalid ones to the dead-letter table."""

    def route_batch(batch: DataFrame, stamp: Stamp) -> None:
        observation = Observation()
        with cached(
            trades.parse_messages(
                batch.observe(observation, F.count("*").alias("read"))
            )
        ) as parsed_df:
            invalid_df = trades.select_invalid_messages(parsed_df).withColumn(
                "appended_date", F.to_date("appended_at")
            )
            reject_stats, merge_stats = run_concurrently(
                batch.sparkSession,
                lambda: append_deduplicated(
                    dead_letters, invalid_df, OFFSET_KEYS, stamp
                ).stats,
                lambda: upsert_silver(
                    silver,
                    trades.select_valid_messages(parsed_df),
                    trades.UPSERT_MESSAGES,
                    stamp,
                ).stats,
            )
        counts = (
            observation.get["read"],
            merge_stats.rows_inserted + merge_stats.rows_updated,
            reject_stats.rows_inserted,
        )
        log.info("batch %d: %d read, %d merged, %d rejected", stamp.batch, *counts)

    return batch_sink(records.filter(F.col("topic") == trades.TOPIC), route_batch)


def build_trade_topic_ingest(spark: SparkSession, source: str, target: str) -> Sink:
    """Build a sink that ingests record files from `source` into `<target>/silver` and `<target>/dead_letters`."""
    records = read_inbox(
        spark, source, INPUT_SCHEMAS["topic_records"], get_batch_bytes(spark)
    )
    silver = VersionedTable(
        spark, f"{target}/silver", ["event_date"], auto_compact=True
    )
    dead_letters = VersionedTable(
        spark, f"{target}/dead_letters", ["appended_date"], auto_compact=True
    )
    return create_trade_topic_sink(records, silver, dead_letters)


def ingest_trade_topic(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> VersionedTable:
    """Ingest all available trade records, resuming from `checkpoint`, and return the Silver table."""
    build_trade_topic_ingest(spark, source, target).run_available(checkpoint)
    return VersionedTable(spark, f"{target}/silver")
