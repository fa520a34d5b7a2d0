"""Long-running streaming jobs for windows, joins, scoring and serving that read landing directories in place."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.domain.reviews import DEPLOYED_MODEL
from millrace.operators.logistic import LogisticModel
from millrace.sources.inputs import INPUT_SCHEMAS
from millrace.sources.versioned import VersionedTable
from millrace.streaming import joins, windows
from millrace.streaming.event_time import HEARTBEAT
from millrace.streaming.exposure import ExposurePipeline
from millrace.streaming.inbox import get_batch_bytes, read_inbox, send_heartbeat
from millrace.streaming.latency import timed_serving_sink
from millrace.streaming.runner import Sink, file_sink
from millrace.streaming.scoring import scoring_sink
from millrace.streaming.silence import SilenceMonitor


class LiveFolders:
    """Directories for a live job: inputs land in `<source>/<table name>` in arrival order, outputs go to `target`."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark = spark
        self.source = source
        self.target = target
        self._timed_inboxes: set[str] = set()

    def rows(self, name: str) -> DataFrame:
        """Read an input table as a stream, excluding heartbeats."""
        stream_df = read_inbox(
            self.spark,
            f"{self.source}/{name}",
            _schema_with_heartbeat(name),
            get_batch_bytes(self.spark),
        )
        return stream_df.filter(f"{HEARTBEAT} IS NULL")

    def timed_rows(self, name: str) -> DataFrame:
        """Read an input table as a stream, including heartbeats, for a stateful query."""
        self._timed_inboxes.add(inbox_path := f"{self.source}/{name}")
        return read_inbox(
            self.spark,
            inbox_path,
            _schema_with_heartbeat(name),
            get_batch_bytes(self.spark, keeps_state=True),
        )

    def table(self, name: str, *partition_by: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.target}/{name}", partition_by, auto_compact=True
        )

    def declare_complete(self, until: datetime) -> None:
        """Send a heartbeat to every inbox opened with `timed_rows`."""
        for inbox_path in self._timed_inboxes:
            send_heartbeat(self.spark, inbox_path, until)


def _schema_with_heartbeat(name: str) -> str:
    return f"{INPUT_SCHEMAS[name]}, {HEARTBEAT} timestamp_ntz"


def _make_file_sink_factory(
    transform: Callable[..., DataFrame], *input_names: str
) -> Callable[[LiveFolders], Sink]:
    return lambda folders: file_sink(
        transform(*map(folders.timed_rows, input_names)), folders.target
    )


def _valuations_sink(folders: LiveFolders) -> Sink:
    events = folders.timed_rows("trade_events")
    positions = folders.timed_rows("risk_positions")
    return joins.match_valuations(
        events, positions, folders.table("valuations"), how="left"
    )


def _quote_matches_sink(folders: LiveFolders) -> Sink:
    events = folders.timed_rows("trade_events")
    quotes = folders.timed_rows("market_quotes")
    return joins.match_quotes(events, quotes, folders.table("matches"))


def _scores_sink(folders: LiveFolders) -> Sink:
    model_table = folders.table("model")
    model = LogisticModel.load(model_table) if model_table.exists() else DEPLOYED_MODEL
    scores = folders.table("scores", "received_date")
    alerts = folders.table("alerts")
    return scoring_sink(folders.rows("trade_events"), model, scores, alerts)


def _latest_quotes_sink(folders: LiveFolders) -> Sink:
    return timed_serving_sink(
        folders.rows("market_quotes"), folders.table("quotes"), folders.table("timings")
    )


def _silence_monitor_sink(folders: LiveFolders) -> Sink:
    return SilenceMonitor.at(folders.spark, folders.target).sink(
        folders.timed_rows("market_quotes")
    )


def _exposure_sink(folders: LiveFolders) -> Sink:
    return ExposurePipeline(folders.spark, folders.target).sink(
        f"{folders.source}/topic_records"
    )


STREAMS: dict[str, Callable[[LiveFolders], Sink]] = {
    "price-bars": _make_file_sink_factory(windows.price_bars, "trade_events"),
    "desk-volume": _make_file_sink_factory(windows.desk_volume, "trade_events"),
    "account-sessions": _make_file_sink_factory(
        windows.account_sessions, "trade_events"
    ),
    "active-accounts": _make_file_sink_factory(windows.active_accounts, "trade_events"),
    "delivery-metrics": _make_file_sink_factory(
        windows.delivery_windows, "delivery_reports"
    ),
    "traded-quotes": _make_file_sink_factory(
        joins.traded_quotes, "market_quotes", "trade_events"
    ),
    "valuations": _valuations_sink,
    "quote-matches": _quote_matches_sink,
    "scores": _scores_sink,
    "latest-quotes": _latest_quotes_sink,
    "silences": _silence_monitor_sink,
    "exposure": _exposure_sink,
}
