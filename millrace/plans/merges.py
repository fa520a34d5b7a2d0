"""Jobs that merge trade events into Silver, one per merge strategy."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain.trades import TRADE_KEY, UPSERT_SPEC
from millrace.errors import AmbiguousSource
from millrace.functions.columns import total
from millrace.operators.medallion import upsert_silver
from millrace.operators.merge import MergeSpec, merge_into, prepared
from millrace.plans.schedule import (
    CUTOFF,
    job,
    split_into_loads,
    create_table,
    silver_trades,
    trade_loads,
)
from millrace.sources.commits import Stamp
from millrace.sources.inputs import read_input

TRADE_SUMMARY = [*TRADE_KEY, "event_id", "status", "desk", "quantity", "price"]


@job
def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Silver from the first load, upsert the rest, and replay the last load to show idempotency.

    Returns the most recently received event for each trade and booking date, including cancelled trades.
    Events with an incomplete key go to a reject table.
    """
    silver = silver_trades(spark)
    rejects = create_table(spark, "keyless-trades", "received_date")
    events = read_input(spark, data_dir, "trade_events")
    first_load, second_load, third_load = split_into_loads(
        events.withColumn("received_date", F.to_date("received_at"))
    )
    for load in (first_load, second_load, third_load, third_load):
        upsert_silver(silver, load.rows, UPSERT_SPEC, load.stamp, rejects)
    return silver.read().select(
        *TRADE_KEY,
        "event_id",
        "event_timestamp",
        "received_at",
        "status",
        "account_id",
        "desk",
        "instrument",
        "side",
        "quantity",
        "price",
        "currency",
    )


def _merge_after_cutoff(
    spark: SparkSession, data_dir: str, spec: MergeSpec
) -> DataFrame:
    """Load Silver with the trades as of the cutoff, then merge all later events using `spec`."""
    initial_load, incremental_load = trade_loads(spark, data_dir, cuts=[CUTOFF])
    silver = silver_trades(spark, [initial_load])
    merge_into(silver, incremental_load.rows, spec, incremental_load.stamp)
    return silver.read().select(*TRADE_SUMMARY)


@job
def merge_update_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update only status, quantity and price on matched trades, and insert new trades with all columns.

    This prevents a correction from moving a trade to another desk. Returns Silver after the merge.
    """
    return _merge_after_cutoff(
        spark,
        data_dir,
        replace(UPSERT_SPEC, update_columns=["status", "quantity", "price"]),
    )


@job
def merge_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing trades in Silver and ignore unmatched source rows.

    Use this for a source that may correct trades but must not create them. Returns Silver after the
    merge.
    """
    return _merge_after_cutoff(spark, data_dir, replace(UPSERT_SPEC, insert=False))


@job
def merge_delete_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete trades whose latest event is a cancellation, with no inserts or updates.

    Returns Silver after the merge. Deleted trades remain available in the previous version.
    """
    spec = replace(
        UPSERT_SPEC, delete_when="status = 'CANCEL'", update_columns=[], insert=False
    )
    return _merge_after_cutoff(spark, data_dir, spec)


@job
def merge_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge using null-safe key equality so that a replay doesn't duplicate rows with null keys.

    The incremental load is merged twice. Returns Silver with one row per key, including keys containing nulls.
    """
    silver = silver_trades(spark)
    initial_load, incremental_load = split_into_loads(
        read_input(spark, data_dir, "trade_events"), cuts=[CUTOFF]
    )
    for load in (initial_load, incremental_load, incremental_load):
        merge_into(silver, load.rows, replace(UPSERT_SPEC, null_safe=True), load.stamp)
    return silver.read().select(*TRADE_SUMMARY)


@job
def merge_write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five types of write and return their operation metrics from the commit history.

    Returns one row per version: rows inserted, updated and deleted, resulting table size, files written and
    duration. A matched key counts as updated even if no value changes.
    """
    silver = silver_trades(spark)
    first_load, second_load, third_load = trade_loads(spark, data_dir)
    merge_into(silver, first_load.rows, UPSERT_SPEC, Stamp(operation="create"))
    for load, specs_by_operation in [
        (second_load, {"upsert": UPSERT_SPEC, "replay": UPSERT_SPEC}),
        (
            third_load,
            {
                "update_only": replace(UPSERT_SPEC, insert=False),
                "delete": replace(UPSERT_SPEC, delete_matched=True),
            },
        ),
    ]:
        with prepared(silver, load.rows, UPSERT_SPEC) as source:
            for operation, spec in specs_by_operation.items():
                merge_into(silver, source, spec, Stamp(operation=operation))
    return silver.history().drop("committed_at", "retained")


@job
def merge_partition_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last day's load and report each date partition's row changes and whether it was rewritten.

    The cost of a daily load must scale with its input rather than the table size, so partitions with no source
    keys are not rewritten.
    """
    initial_load, daily_load = trade_loads(
        spark, data_dir, cuts=[datetime(2024, 1, 30)]
    )
    silver = silver_trades(spark, [initial_load])
    previous_commit = silver.resolve()
    merge_commit = merge_into(silver, daily_load.rows, UPSERT_SPEC, daily_load.stamp)

    previous_folders = {segment.folder for segment in previous_commit.segments}
    written_dates = {
        segment.values["event_date"]
        for segment in merge_commit.segments
        if segment.folder not in previous_folders
    }
    totals = (
        silver.read()
        .groupBy("event_date")
        .agg(F.count("*").alias("row_count"), total("quantity").alias("quantity_sum"))
    )
    change_counts = (
        silver.changes(merge_commit.version)
        .groupBy("event_date")
        .agg(
            F.expr("count_if(_change_type = 'insert') AS rows_inserted"),
            F.expr("count_if(_change_type = 'update_postimage') AS rows_updated"),
        )
    )
    is_rewritten = (
        F.col("event_date").cast("string").isin(written_dates).alias("rewritten")
    )
    partition_stats = totals.join(change_counts, "event_date", "left").fillna(0)
    return partition_stats.select(
        "event_date",
        "row_count",
        "rows_inserted",
        "rows_updated",
        "quantity_sum",
        is_rewritten,
    )


@job
def merge_ambiguous_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a merge with no deduplication order and return the ambiguous source keys that make it fail.

    Choosing an arbitrary row would be nondeterministic, so the table is left unchanged. Returns one row per
    ambiguous key.
    """
    initial_load, incremental_load = trade_loads(spark, data_dir, cuts=[CUTOFF])
    silver = silver_trades(spark, [initial_load])
    target_keys = silver.read().select(*TRADE_KEY, F.lit(True).alias("in_target"))
    try:
        merge_into(
            silver, incremental_load.rows, MergeSpec(TRADE_KEY), incremental_load.stamp
        )
        ambiguous_keys = target_keys.filter("false")
    except AmbiguousSource as exc:
        ambiguous_keys = exc.keys
    source_stats = incremental_load.rows.groupBy(*TRADE_KEY).agg(
        F.count_distinct("event_id").alias("source_rows"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )
    return (
        source_stats.join(ambiguous_keys, TRADE_KEY, "semi")
        .join(target_keys, TRADE_KEY, "left")
        .fillna(False)
    )
