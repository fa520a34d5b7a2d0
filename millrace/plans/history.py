"""Jobs that use and maintain a table's history: time travel, change feed, rollback, vacuum and file layout."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain.trades import UPSERT_SPEC
from millrace.errors import VersionNotAvailable
from millrace.functions.columns import sum_money
from millrace.functions.times import timestamp_literal
from millrace.operators.layout import cluster, compact, estimate_lookup_cost
from millrace.operators.merge import merge_into
from millrace.operators.retention import vacuum
from millrace.plans.merges import TRADE_SUMMARY
from millrace.plans.schedule import (
    CUTOFF,
    LOAD_CUTOFFS,
    NOW,
    job,
    create_table,
    silver_trades,
    trade_loads,
)
from millrace.session import run_concurrently
from millrace.sources.inputs import read_input
from millrace.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

AUDIT_TIMES = [datetime(2024, 1, 21), datetime(2024, 1, 25, 23, 59, 59), CUTOFF]
LOOKUP_COLUMNS = ["desk", "instrument", "event_date"]
# Enough files for a filter on any single lookup column to skip most of them.
CLUSTERED_FILES = 128
SHIFT_HOURS = 8


def _read_snapshot(
    silver: VersionedTable,
    version: int | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    resolved_version = silver.resolve(version, timestamp).version
    return silver.read(resolved_version).select(
        F.lit(resolved_version).cast("bigint").alias("version"), *TRADE_SUMMARY
    )


@job
def time_travel_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver by version, by both version and timestamp (version takes precedence), and at its latest version.

    Returns one row per request and trade, with the resolved version. Audits rely on committed versions being
    immutable.
    """
    silver = silver_trades(spark, trade_loads(spark, data_dir))
    snapshots = {
        "first": _read_snapshot(silver, version=0),
        "both": _read_snapshot(silver, version=1, timestamp=datetime(2024, 1, 23)),
        "latest": _read_snapshot(silver),
    }
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("request"), "*")
            for name, df in snapshots.items()
        ],
    )


@job
def time_travel_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver as of each audit timestamp, logging and skipping any before the first commit.

    Each read uses the latest version committed at or before its timestamp. Returns one row per resolved
    timestamp and trade.
    """
    silver = silver_trades(spark, trade_loads(spark, data_dir))
    snapshots = []
    for as_of in AUDIT_TIMES:
        try:
            snapshots.append(
                _read_snapshot(silver, timestamp=as_of).select(
                    timestamp_literal(as_of).alias("as_of"), "*"
                )
            )
        except VersionNotAvailable as exc:
            log.info("no snapshot: %s", exc)
    return reduce(DataFrame.union, snapshots)


@job
def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load, deleting cancelled trades, and return the change feed for all versions.

    The feed lets consumers process Silver incrementally instead of scanning the full table. An insert or
    delete produces one row; an update produces two, the preimage and the postimage.
    """
    silver = silver_trades(spark)
    for load in trade_loads(spark, data_dir):
        merge_into(
            silver,
            load.rows,
            replace(UPSERT_SPEC, delete_when="status = 'CANCEL'"),
            load.stamp,
        )
    return silver.changes().select(
        "_commit_version", "_change_type", "_commit_timestamp", *TRADE_SUMMARY
    )


@job
def table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the second load by restoring version 0, then merge the third load.

    The rollback creates a new commit, so the bad version can still be audited. Returns the latest
    snapshot.
    """
    first_load, second_load, third_load = trade_loads(spark, data_dir)
    silver = silver_trades(spark, [first_load, second_load])
    silver.restore(0, second_load.stamp)
    merge_into(silver, third_load.rows, UPSERT_SPEC, third_load.stamp)
    return silver.read().select(*TRADE_SUMMARY)


@job
def vacuum_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum Silver with a seven-day retention period and count the rows in each retained version.

    A version is retained if it was current at any point in that period. Returns one row per commit;
    expired versions have a null row count.
    """
    silver = silver_trades(
        spark, trade_loads(spark, data_dir, cuts=[datetime(2024, 1, 19), *LOAD_CUTOFFS])
    )
    oldest_version = vacuum(silver, now=NOW).oldest_version
    row_counts = [
        silver.read(version).selectExpr(
            f"{version}L AS version", "count(*) AS row_count"
        )
        for version in range(oldest_version, silver.resolve().version + 1)
    ]
    versions = silver.history().select("version", "committed_at", "retained")
    return versions.join(reduce(DataFrame.union, row_counts), "version", "left")


def _build_clustered_events(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Build a table of deduplicated trade events, unclustered at version 0 and Z-ordered at version 1."""
    events = create_table(spark, "clustered-events", optimize_write=False)
    events.append(read_input(spark, data_dir, "trade_events").distinct())
    cluster(events, LOOKUP_COLUMNS, min_files=CLUSTERED_FILES)
    return events


@job
def zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the trade events by desk, instrument and date, and return each event with its file identifier.

    A linear sort would only help lookups on the leading column; Z-ordering lets a filter on any of the
    columns skip most files.
    """
    file_no = F.xxhash64("_metadata.file_name").alias("file_no")
    return (
        _build_clustered_events(spark, data_dir)
        .read()
        .select("event_id", *LOOKUP_COLUMNS, file_no)
    )


@job
def zorder_file_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of files scanned by a lookup on each column, before and after clustering.

    Returns one row per layout and column, showing whether each column is worth keeping as a clustering
    key.
    """
    events = _build_clustered_events(spark, data_dir)

    def measure_cost(layout: str, version: int, column: str) -> DataFrame:
        labels = F.lit(layout).alias("layout"), F.lit(column).alias("column_name")
        return estimate_lookup_cost(events.read(version), column).select(*labels, "*")

    layouts = {"unordered": 0, "clustered": 1}
    tasks = [
        partial(measure_cost, *layout, column)
        for layout in layouts.items()
        for column in LOOKUP_COLUMNS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


@job
def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch of quotes per shift, compact the resulting small files, and compare file counts.

    Every file opened adds read overhead. Returns one row per ingestion date, with control totals and the
    file counts before and after compaction.
    """
    table = create_table(spark, "quotes", "ingest_date")
    quotes = read_input(spark, data_dir, "market_quotes").withColumn(
        "ingest_date", F.to_date("received_at")
    )
    for start_hour in range(0, 24, SHIFT_HOURS):
        table.append(
            quotes.filter(
                F.hour("received_at").between(start_hour, start_hour + SHIFT_HOURS - 1)
            )
        )
    version_before = table.resolve().version
    version_after = compact(table).version

    def count_files_per_date(version: int, alias: str) -> DataFrame:
        files = (
            table.read(version).select("ingest_date", "_metadata.file_path").distinct()
        )
        return files.groupBy("ingest_date").agg(F.count("*").alias(alias))

    totals = (
        table.read(version_after)
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("quote_id").alias("quote_count"),
            sum_money("bid").alias("bid_sum"),
            sum_money("ask").alias("ask_sum"),
        )
    )
    return totals.join(
        count_files_per_date(version_before, "files_before"), "ingest_date"
    ).join(count_files_per_date(version_after, "files_after"), "ingest_date")
