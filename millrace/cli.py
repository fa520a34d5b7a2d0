"""Command-line interface for running reports, recurring pipelines and table maintenance."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import utc_now
from millrace.operators import file_loads, layout, producer, retention
from millrace.operators.forwarding import Forwarder
from millrace.operators.incidents import FeedMonitor
from millrace.plans.catalog import discover_jobs
from millrace.plans.gold import run_trade_pipeline
from millrace.plans.nightly import RiskRun
from millrace.session import build_session
from millrace.sources.inputs import read_input
from millrace.sources.topics import to_kafka, topic_log
from millrace.sources.versioned import VersionedTable
from millrace.streaming.inbox import get_batch_bytes
from millrace.streaming.live import STREAMS, LiveFolders
from millrace.streaming.surveillance import SurveillancePipeline
from millrace.streaming.tables import ingest_trade_topic, build_trade_topic_ingest


def run_job(
    spark: SparkSession, job: str, data_dir: str, **period: datetime | None
) -> DataFrame:
    """Run a job from `list` on the input tables, using new folders in the work directory."""
    job_fn = discover_jobs()[job]
    period_args = {name: time for name, time in period.items() if time}
    if (
        unsupported_args := period_args.keys()
        - inspect.signature(job_fn).parameters.keys()
    ):
        raise SystemExit(f"{job} takes no --{min(unsupported_args)}")
    return job_fn(spark, data_dir, **period_args)


def publish(spark: SparkSession, data_dir: str, log: str, avro: bool) -> DataFrame:
    """Validate send requests and append the new ones to a topic log as messages or dead letters."""
    requests = read_input(spark, data_dir, "send_requests")
    schemas = read_input(spark, data_dir, "schema_versions")
    log_table = topic_log(spark, log)
    encoded_value = producer.avro_value() if avro else producer.json_value()
    producer.publish(
        log_table, producer.route(producer.validate(requests, schemas), encoded_value)
    )
    return producer.count_outcomes_by_topic(log_table.read())


def forward(
    spark: SparkSession,
    log: str,
    receipts: str,
    servers: str | None,
    folder: str | None,
) -> None:
    """Forward messages appended to a topic log since the last run to Kafka or a Parquet directory."""

    def write_messages(messages: DataFrame) -> None:
        (
            to_kafka(messages, servers) if servers else messages.write.format("parquet")
        ).mode("append").save(folder)

    producer.forward(
        topic_log(spark, log), VersionedTable(spark, receipts), write_messages
    )


def deliver(spark: SparkSession, log: str, sink: str, receipts: str) -> None:
    """Append a topic log's new messages to a sink table exactly once, with contiguous offsets per partition."""
    Forwarder(
        topic_log(spark, log),
        topic_log(spark, sink),
        VersionedTable(spark, receipts, auto_compact=True),
    ).run()


def copy_into(
    spark: SparkSession, stage: str, table: str, schema: str, file_format: str
) -> None:
    """Append new and modified files from a staging directory to a table."""
    file_loads.copy_into(
        VersionedTable(spark, table),
        stage,
        spark.read.format(file_format).schema(schema),
    )


def trade_layers(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Process a batch of trade messages through the Bronze, Silver and Gold layers."""
    records = read_input(spark, data_dir, "topic_records")
    instruments = read_input(spark, data_dir, "instruments")
    return run_trade_pipeline(folder, records, instruments)


def risk_run(spark: SparkSession, data_dir: str, folder: str, run_id: str) -> DataFrame:
    """Start or resume a nightly risk run."""
    run = RiskRun(folder, run_id, read_input(spark, data_dir, "risk_positions"))
    run.run()
    return run.stages.attempts().orderBy("ended_at")


def ingest(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    every_seconds: float | None,
) -> None:
    """Stream record files from a landing directory into Silver, either until caught up or continuously."""
    if every_seconds is None:
        ingest_trade_topic(spark, source, folder, checkpoint)
    else:
        build_trade_topic_ingest(spark, source, folder).start(
            checkpoint, timedelta(seconds=every_seconds)
        ).awaitTermination()


def stream(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    checkpoint: str,
    complete_until: datetime | None,
    every_seconds: float | None,
    heartbeat_seconds: int | None,
) -> None:
    """Run a windowing, join or scoring stream on landing directories, either until caught up or continuously."""
    folders = LiveFolders(spark, source, target)
    sink = STREAMS[name](folders)
    if complete_until:
        folders.declare_complete(complete_until)
    with sink.running(
        checkpoint, None if every_seconds is None else timedelta(seconds=every_seconds)
    ) as query:
        while heartbeat_seconds and not query.awaitTermination(heartbeat_seconds):
            folders.declare_complete(utc_now() - timedelta(seconds=heartbeat_seconds))
        query.awaitTermination()


def surveil(
    spark: SparkSession,
    source: str,
    model: str,
    target: str,
    checkpoint: str,
    quiet_seconds: float,
    until_quiet: bool,
) -> None:
    """Match incoming bookings to quotes, score them, and publish each desk's hourly windows as they close."""
    source_paths = (f"{source}/trade_events", f"{source}/market_quotes")
    batch_bytes = get_batch_bytes(spark, keeps_state=True)
    SurveillancePipeline(
        spark, *source_paths, model, target, checkpoint, batch_bytes
    ).run(timedelta(seconds=quiet_seconds), until_quiet)


def monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    now: datetime,
    start: datetime | None,
) -> DataFrame:
    """Run the risk feed checks due since the last run and list the open incidents."""
    tables = [
        VersionedTable(spark, f"{folder}/{name}") for name in ("incidents", "feeds")
    ]
    incidents = FeedMonitor(*tables).run(
        read_input(spark, data_dir, "risk_positions"), now, start
    )
    return incidents.filter("closed_at IS NULL")


def read(
    spark: SparkSession, table: str, version: int | None, timestamp: str | None
) -> DataFrame:
    """Read a table as of a version or timestamp, defaulting to the latest version."""
    return VersionedTable(spark, table).read(version, timestamp)


def history(spark: SparkSession, table: str) -> DataFrame:
    """List a table's commits, newest first."""
    return VersionedTable(spark, table).history().orderBy("version", ascending=False)


def restore(spark: SparkSession, table: str, version: int) -> None:
    """Restore a table to an earlier version."""
    VersionedTable(spark, table).restore(version)


def optimize(spark: SparkSession, table: str, cluster_by: list[str] | None) -> None:
    """Compact a table's small files, or rewrite it in Z-order."""
    if cluster_by:
        layout.cluster(VersionedTable(spark, table), cluster_by)
    else:
        layout.compact(VersionedTable(spark, table))


def vacuum(spark: SparkSession, table: str, retention_hours: float) -> None:
    """Expire old table versions and list the paths that no retained version references. Does not delete files."""
    versioned_table = VersionedTable(spark, table)
    for path in retention.vacuum(
        versioned_table, timedelta(hours=retention_hours)
    ).released:
        print(path)
    print(
        f"Nothing was deleted. The paths to remove are in {retention.released_paths(versioned_table).path}",
        file=sys.stderr,
    )


def sweep(spark: SparkSession, tables: list[str], now: datetime) -> DataFrame:
    """Vacuum multiple tables with the default retention, trim their history, and report the reclaimable bytes."""
    return retention.sweep(spark, {path: path for path in tables}, now)


def moment(text: str) -> datetime:
    """Parse a UTC timestamp given in ISO format or as 'now'."""
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler above. CLI arguments map to handler parameters by name."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe all jobs.").set_defaults(
        action=None
    )

    def add_command(
        name: str, action: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--work-dir",
            help="folder that all executors reach; sets spark.checkpoint.dir",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet, instead of showing its first rows",
        )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    run_parser = add_command("run", run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--start",
        type=moment,
        help="the full hour at which a monitoring job's period begins",
    )
    run_parser.add_argument(
        "--now",
        type=moment,
        help="the time that a monitoring job checks against, or 'now'",
    )
    add_command("publish", publish, "data_dir", "log").add_argument(
        "--avro", action="store_true"
    )
    destination_group = add_command(
        "forward", forward, "log", "receipts"
    ).add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--servers")
    destination_group.add_argument("--folder")
    add_command("deliver", deliver, "log", "sink", "receipts")
    add_command("copy-into", copy_into, "stage", "table", "schema").add_argument(
        "--file-format", default="parquet"
    )
    add_command("trade-layers", trade_layers, "data_dir", "folder")
    add_command("risk-run", risk_run, "data_dir", "folder", "run_id")
    add_command("ingest", ingest, "source", "folder", "checkpoint").add_argument(
        "--every-seconds", type=float
    )
    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("name", choices=STREAMS)
    for arg_name in ("source", "target", "checkpoint"):
        stream_parser.add_argument(arg_name)
    stream_parser.add_argument(
        "--complete-until",
        type=moment,
        help="all rows received before this time have landed",
    )
    stream_parser.add_argument("--every-seconds", type=float)
    stream_parser.add_argument(
        "--heartbeat-seconds",
        type=int,
        help="rows land within this time; lets quiet windows close",
    )
    surveil_parser = add_command(
        "surveil", surveil, "source", "model", "target", "checkpoint"
    )
    surveil_parser.add_argument(
        "--quiet-seconds",
        type=float,
        default=3600,
        help="so long without input closes the open hours",
    )
    surveil_parser.add_argument(
        "--until-quiet", action="store_true", help="stop once that has happened"
    )
    monitor_parser = add_command("monitor", monitor, "data_dir", "folder")
    monitor_parser.add_argument("--now", type=moment, default="now")
    monitor_parser.add_argument(
        "--start", type=moment, help="rows received before this time are ignored"
    )
    sweep_parser = add_command("sweep", sweep)
    sweep_parser.add_argument("tables", nargs="+")
    sweep_parser.add_argument("--now", type=moment, default="now")
    read_parser = add_command("read", read, "table")
    read_parser.add_argument("--version", type=int)
    read_parser.add_argument("--timestamp")
    add_command("history", history, "table")
    add_command("restore", restore, "table").add_argument("version", type=int)
    add_command("optimize", optimize, "table").add_argument(
        "--cluster-by", nargs="+", metavar="COLUMN"
    )
    default_hours = retention.DATA_RETENTION / timedelta(hours=1)
    add_command("vacuum", vacuum, "table").add_argument(
        "--retention-hours", type=float, default=default_hours
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    action = options.pop("action")
    if action is None:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    work_dir = options.pop("work_dir")
    output = options.pop("output")
    settings = {"spark.checkpoint.dir": work_dir} if work_dir else {}
    result = action(
        build_session(f"millrace {action.__name__}", settings=settings), **options
    )
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
