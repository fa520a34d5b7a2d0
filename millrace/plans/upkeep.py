"""Platform maintenance jobs: data repair, monitoring, retention, delivery and migration."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import trades
from millrace.domain.recovery import reprocess
from millrace.functions.times import utc_now
from millrace.operators import producer, topic_admin
from millrace.operators.forwarding import Forwarder, with_previous_request_id
from millrace.operators.incidents import FeedMonitor
from millrace.operators.medallion import (
    append_bronze,
    bronze_table,
    overwrite_gold,
    upsert_silver,
)
from millrace.operators.repairs import correct
from millrace.operators.retention import sweep
from millrace.plans.schedule import (
    NOW,
    job,
    split_into_loads,
    create_replay,
    create_table,
    silver_trades,
    stored,
)
from millrace.session import cached, run_concurrently, new_work_folder
from millrace.sources.inputs import read_input
from millrace.sources.topics import DEFAULT_NUM_PARTITIONS, topic_log
from millrace.streaming import windows
from millrace.streaming.tables import append_sink

SWEEP_TIMES = (NOW, datetime(2024, 2, 3), datetime(2024, 4, 23))


@job
def bronze_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trade messages, quarantining those with quoted numbers, then reprocess them with lenient parsing.

    Returns one row per trade with recovered records: their count, whether they 'inserted' or 'updated' the trade or
    were 'superseded' by a newer record, and the resulting Silver values. Reprocessing does not modify Bronze.
    """
    records = read_input(spark, data_dir, "topic_records").filter(
        F.col("topic") == trades.TOPIC
    )
    bronze = bronze_table(spark, new_work_folder(spark, "bronze"))
    silver = silver_trades(spark)
    quarantine = create_table(spark, "quarantine", optimize_write=False)
    append_bronze(bronze, records)
    with cached(
        trades.parse_messages(bronze.read().select(*records.columns))
    ) as parsed:
        run_concurrently(
            spark,
            lambda: quarantine.append(
                trades.select_invalid_messages(parsed).distinct()
            ),
            lambda: upsert_silver(
                silver, trades.select_valid_messages(parsed), trades.UPSERT_MESSAGES
            ),
        )
    recovered = reprocess(quarantine, silver, trades.LENIENT_MESSAGE_FIELDS)
    return recovered.select(
        *trades.TRADE_KEY, "recovered", "outcome", "status", "quantity", "price"
    )


@job
def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly bars of on-time bookings into a table, then backfill missed bookings with a batch run.

    Returns one row per inserted or updated bar, with its values before and after. All corrections are committed as
    a single table version and rewrite only the affected date partitions.
    """
    replay = create_replay(spark, "reconciled-bars")
    bars = create_table(spark, "bars", "date")
    events = read_input(spark, data_dir, "trade_events").select(
        *windows.BAR_INPUT_COLUMNS, "received_at"
    )
    bar_date = F.to_date("window_start")
    compare_columns = ["trades", "volume", "close_price"]
    streaming_bars = windows.price_bars(replay.stream(events, heartbeats=True))
    replay.run(append_sink(streaming_bars.withColumn("date", bar_date), bars))
    batch_bars = windows.compute_complete_hourly_bars(events).withColumn(
        "date", bar_date
    )
    corrections = correct(
        bars, batch_bars, ["instrument", "window_start", "date"], compare_columns
    )
    before_exprs = [f"before.{name} AS streamed_{name}" for name in compare_columns]
    return corrections.selectExpr(
        "instrument", "window_start", *before_exprs, *compare_columns
    )


@job
def sla_monitor_incidents(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    now: datetime | None = None,
    period: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Check each risk feed's freshness and completeness once per `period` and return the incidents.

    Returns one row per feed, SLO and sequence of consecutive failed checks; `closed_at` is null for open incidents.
    The monitor runs twice, with the second run resuming any open incidents. By default, checks span all arrival times.
    """
    positions = read_input(spark, data_dir, "risk_positions")
    first_time, last_time = positions.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    now = now or (last_time + period if last_time else utc_now())
    first_time = min(start or first_time or now, now)
    monitor = FeedMonitor(
        create_table(spark, "incidents"),
        create_table(spark, "monitored-feeds"),
        period=period,
    )
    monitor.run(positions, first_time + (now - first_time) / 2, start)
    return monitor.run(positions, now, start)


@job
def scheduled_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze and Gold three times, then run retention sweeps on three later dates and report storage usage.

    Returns one row per sweep and layer. Appended files remain referenced, so only Gold overwrites leave stale files.
    Sweeps receive only table paths and therefore delete nothing: they list the paths and report them as not freed.
    """
    bronze = bronze_table(spark, new_work_folder(spark, "bronze"))
    gold = create_table(spark, "event-counts")
    for load in split_into_loads(read_input(spark, data_dir, "trade_events")):
        append_bronze(bronze, load.rows, load.stamp)
        overwrite_gold(
            gold,
            bronze.read().groupBy("desk", "instrument", "event_date").count(),
            stamp=load.stamp,
        )
    table_paths = {"bronze": bronze.path, "gold": gold.path}
    return reduce(
        DataFrame.union, [sweep(spark, table_paths, now) for now in SWEEP_TIMES]
    )


@job
def topic_forward_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three loads of requests, forwarding new messages to a sink exactly once and in order after each load.

    To simulate a failure, the second delivery stops before it is committed and is then retried. Returns one row per
    delivered message, with its contiguous sink offset and the previous request ID for the same key.
    """
    schemas = read_input(spark, data_dir, "schema_versions")
    source_log = topic_log(spark, new_work_folder(spark, "topics"))
    forwarder = Forwarder(
        source_log,
        topic_log(spark, new_work_folder(spark, "sink")),
        create_table(spark, "receipts"),
    )
    for load_index, load in enumerate(
        split_into_loads(read_input(spark, data_dir, "send_requests"), "requested_at")
    ):
        producer.publish(
            source_log, producer.route(producer.validate(load.rows, schemas))
        )
        if load_index == 1:
            forwarder.deliver()
        forwarder.run()
    return with_previous_request_id(
        forwarder.sink.read().drop("value", "headers")
    ).selectExpr(
        "request_id",
        "topic",
        "int(log_version) AS load_no",
        "string(key) AS message_key",
        "partition AS sink_partition",
        "offset AS sink_offset",
        "previous_request_id",
    )


@job
def consumer_offset_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate consumer group offsets to a topic with twice the partitions, without skipping unconsumed records.

    Returns one row per group, topic and new partition, with the resume offset and the counts of unconsumed records
    and records to be reprocessed. The result is written to a separate table; existing commits are unchanged.
    """
    plan = topic_admin.plan_partition_doubling(
        read_input(spark, data_dir, "topic_records"), DEFAULT_NUM_PARTITIONS
    )
    offsets = topic_admin.translate_offsets(
        plan, read_input(spark, data_dir, "offset_commits"), 2 * DEFAULT_NUM_PARTITIONS
    )
    return stored(spark, "translated-offsets", offsets)
