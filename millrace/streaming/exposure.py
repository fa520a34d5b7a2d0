"""Compute desk exposure from a stream of topic records. Each medallion layer reads its upstream change feed.

Every commit records the upstream version it consumed, so a restart between commits neither loses nor duplicates data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import risk, trades
from millrace.functions.columns import join_condition
from millrace.operators.incremental import (
    Rollup,
    merge_partial_aggregates,
    read_pending_changes,
)
from millrace.operators.medallion import (
    append_bronze,
    bronze_table,
    upsert_silver,
    with_source_file,
)
from millrace.operators.merge import MergeSpec
from millrace.operators.reach import Reach, worth_searching
from millrace.operators.typed_records import FieldParser, parse_records
from millrace.session import cached, run_concurrently
from millrace.sources.commits import Stamp
from millrace.sources.inputs import INPUT_SCHEMAS
from millrace.sources.topics import OFFSET_KEYS, LOG_ORDER, RAW_COLUMNS
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable
from millrace.streaming.inbox import get_batch_bytes, read_inbox
from millrace.streaming.runner import Sink, batch_sink
from millrace.streaming.tables import append_deduplicated

TRADE_FEED = "trades version"
POSITION_FEED = "positions version"
UNDONE = f"{CHANGE_TYPE} IN ('update_preimage', 'delete') AS _undone"
VALUATION = ["trade_id", "currency", "position_value"]
# Sum as decimal so that retracting a very large value leaves no rounding error.
DESK_EXPOSURE = Rollup(
    ["desk", "currency"],
    "trades",
    {"gross_exposure": "cast(abs(coalesce(position_value, 0)) AS decimal(38,14))"},
    where="status <> 'CANCEL'",
)


class ExposurePipeline:
    """Maintains the tables under `folder`: `bronze`, `trades` and `positions` (each with a quarantine), and `gold`."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, *partition_by: str) -> VersionedTable:
            return VersionedTable(
                spark, f"{folder}/{name}", partition_by, auto_compact=True
            )

        self.spark = spark
        self.bronze = bronze_table(spark, f"{folder}/bronze", auto_compact=True)
        self.trades = open_table("trades", "event_date")
        self.positions = open_table("positions")
        self.gold = open_table("gold")
        self.quarantines = {
            trades.TOPIC: open_table("trades_quarantine", "appended_date"),
            risk.TOPIC: open_table("positions_quarantine", "appended_date"),
        }

    def sink(self, source: str) -> Sink:
        """Build a sink that runs each micro-batch of record files from `source` through all layers."""

        def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
            append_bronze(self.bronze, batch_df, stamp)
            self.update_silver()
            self.update_gold()

        records = read_inbox(
            self.spark,
            source,
            INPUT_SCHEMAS["topic_records"],
            get_batch_bytes(self.spark),
        )
        return batch_sink(with_source_file(records), process_batch)

    def exposure(self) -> DataFrame:
        """Return the count and gross exposure of non-cancelled trades per desk and valuation currency."""
        return self.gold.read().withColumn(
            "gross_exposure", F.col("gross_exposure").cast("double")
        )

    def update_silver(self) -> None:
        """Upsert new valid Bronze records into their topic's Silver table and quarantine the invalid ones."""
        run_concurrently(
            self.spark,
            lambda: self._refine(
                self.trades,
                trades.TOPIC,
                trades.MESSAGE_MEMBERS,
                trades.UPSERT_MESSAGES,
            ),
            lambda: self._refine(
                self.positions,
                risk.TOPIC,
                risk.MESSAGE_FIELDS,
                risk.MESSAGE_UPSERT_SPEC,
            ),
        )

    def update_gold(self) -> None:
        """Update Gold by joining each Silver table's changes to the last consumed version of the other table.

        After either commit, Gold is exactly the aggregate of the two Silver versions it has recorded.
        """
        changes, stamp = read_pending_changes(
            self.positions, self.gold, feed=POSITION_FEED
        )
        # A trade's first valuation also retracts it from the null-currency group.
        inserts_and_deletes = changes.filter(
            F.col(CHANGE_TYPE).isin("insert", "delete")
        )
        valuation_deltas = changes.selectExpr(*VALUATION, UNDONE).unionByName(
            inserts_and_deletes.selectExpr(
                "trade_id", f"{CHANGE_TYPE} = 'insert' AS _undone"
            ),
            allowMissingColumns=True,
        )
        self._add(
            self._taken_in(self.trades, TRADE_FEED, changes).join(
                valuation_deltas, "trade_id"
            ),
            stamp,
        )

        changes, stamp = read_pending_changes(self.trades, self.gold, feed=TRADE_FEED)
        valuations = self._taken_in(self.positions, POSITION_FEED, changes).select(
            *VALUATION
        )
        self._add(
            changes.selectExpr("trade_id", "desk", "status", UNDONE).join(
                valuations, "trade_id", "left"
            ),
            stamp,
        )

    def _refine(
        self,
        silver: VersionedTable,
        topic: str,
        fields: Mapping[str, FieldParser],
        spec: MergeSpec,
    ) -> None:
        changes, stamp = read_pending_changes(self.bronze, silver)
        records = changes.filter(F.col("topic") == topic).select(
            *OFFSET_KEYS, "appended_at", *RAW_COLUMNS
        )
        with cached(parse_records(records, fields)) as parsed:
            invalid = parsed.filter("reason IS NOT NULL").withColumn(
                "appended_date", F.to_date("appended_at")
            )
            # The Silver commit marks the records as consumed, so it must come last.
            append_deduplicated(
                self.quarantines[topic], invalid.drop(*fields), OFFSET_KEYS, stamp
            )
            upsert_silver(
                silver,
                parsed.filter("reason IS NULL").select(*fields, *LOG_ORDER),
                spec,
                stamp,
            )

    def _taken_in(
        self, silver: VersionedTable, feed: str, changes: DataFrame
    ) -> DataFrame:
        """Read the `silver` version Gold last consumed. If large, filter it to changed trades before any shuffle."""
        version = self.gold.last_batch(feed)
        if version is None:
            return silver.read().filter("false")
        if not worth_searching(silver.resolve(version).segments):
            return silver.read(version)
        changed_keys = Reach.of(changes, ["trade_id"], ()).key_side()
        return (
            silver.read(version)
            .alias("old")
            .join(changed_keys, join_condition("old", "new", ["trade_id"]), "semi")
        )

    def _add(self, valued_trades: DataFrame, stamp: Stamp) -> None:
        delta = DESK_EXPOSURE.of(valued_trades, retracts="_undone")
        merge_partial_aggregates(
            self.gold,
            delta,
            DESK_EXPOSURE.keys,
            stamp.labelled("refresh"),
            keep="trades > 0",
        )


def refresh_exposure(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Load files added to `source` since the checkpoint into the tables under `target`, and return the exposure."""
    pipeline = ExposurePipeline(spark, target)
    pipeline.sink(source).run_available(checkpoint)
    return pipeline.exposure()
