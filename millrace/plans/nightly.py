"""Nightly risk pipeline that loads positions through Bronze, Silver and Gold into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import risk
from millrace.operators import expectations
from millrace.operators.gates import require_matching_totals
from millrace.operators.incremental import read_pending_changes
from millrace.operators.medallion import (
    append_bronze,
    bronze_table,
    overwrite_gold,
    upsert_silver,
)
from millrace.operators.merge import MergeSpec
from millrace.operators.stages import StageLog
from millrace.plans.schedule import NOW, job
from millrace.session import run_concurrently, new_work_folder
from millrace.sources.commits import Commit, Stamp
from millrace.sources.inputs import read_input
from millrace.sources.storage import Storage
from millrace.sources.versioned import VersionedTable

DAILY_VALUATION = MergeSpec(
    ["trade_id", "date"], order_by=risk.VALUATION_ORDER, keep_newer=True
)


class RiskRun:
    """A resumable run of the nightly risk pipeline over the tables in `folder`.

    Calling `run` again with the same `run_id` resumes after the last completed stage. A stage interrupted
    after writing its output but before logging completion is safe to rerun.
    """

    def __init__(self, folder: str, run_id: str, positions: DataFrame):
        self.spark = spark = positions.sparkSession
        self.positions = positions
        self.rules = [
            *risk.build_row_expectations(),
            expectations.not_null("event_timestamp"),
        ]
        self.stamp = Stamp(writer=f"run {run_id}")
        self.stages = StageLog(spark, f"{folder}/runs/{run_id}")
        self.exports = Storage(spark, f"{folder}/exports")
        self.bronze = bronze_table(spark, f"{folder}/bronze")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.silver = VersionedTable(spark, f"{folder}/silver", partition_by=["date"])
        self.gold = VersionedTable(spark, f"{folder}/gold")
        self.warehouse = VersionedTable(spark, f"{folder}/warehouse")

    def run(self, stop_after: str | None = None) -> None:
        """Run the pending stages in order, up to and including `stop_after`."""
        stages = {
            "bronze": self._ingest,
            "silver": self._validate_and_merge,
            "gold": self._aggregate,
            "export": self._export,
            "warehouse": self._load,
            "check": self._check,
        }
        self.stages.run(stages, stop_after)

    def _ingest(self) -> dict:
        return {
            "version": append_bronze(self.bronze, self.positions, self.stamp).version
        }

    def _validate_and_merge(self) -> dict:
        quarantine_commit, silver_commit = run_concurrently(
            self.spark, self._quarantine_failing, self._merge_passing
        )
        return {
            "version": silver_commit.version,
            "quarantined": quarantine_commit.stats.rows_inserted,
        }

    def _quarantine_failing(self) -> Commit:
        changes, stamp = read_pending_changes(self.bronze, self.quarantine)
        raw_positions = changes.select(*self.bronze.resolve().schema.names)
        return self.quarantine.append(
            expectations.get_failing_rows(raw_positions, self.rules), stamp
        )

    def _merge_passing(self) -> Commit:
        changes, stamp = read_pending_changes(self.bronze, self.silver)
        valid_positions = changes.filter(expectations.passes_expectations(self.rules))
        positions_with_date = valid_positions.select(
            *self.positions.columns, F.to_date("event_timestamp").alias("date")
        )
        return upsert_silver(self.silver, positions_with_date, DAILY_VALUATION, stamp)

    def _aggregate(self) -> dict:
        return {
            "version": overwrite_gold(
                self.gold, risk.exposure(self.silver.read())
            ).version
        }

    def _export(self) -> dict:
        export_path = self.exports.url(self.exports.new_folder("gold-"))
        self.gold.read().write.parquet(export_path)
        return {"folder": export_path}

    def _load(self) -> dict:
        gold_export = self.spark.read.schema(self.gold.resolve().schema).parquet(
            self.stages.result("export")["folder"]
        )
        return {
            "version": self.warehouse.overwrite(
                gold_export, self.stamp.labelled("bulk load")
            ).version
        }

    def _check(self) -> dict:
        totals = {"rows": F.count("*")} | {
            name: F.sum(name) for name in ("positions", "long_value", "short_value")
        }
        require_matching_totals(
            self.gold.read(),
            self.warehouse.read(),
            totals,
            "the totals of Gold and the warehouse",
        )
        return {}


@job
def nightly_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline, stopping after Silver and resuming, and return exposure from the warehouse.

    Returns one row per date, desk and currency, based on each trade's latest valid valuation of the day. Use
    `RiskRun` directly to run against a persistent directory.
    """
    folder = new_work_folder(spark, "risk")
    positions = read_input(spark, data_dir, "risk_positions")
    RiskRun(folder, str(NOW.date()), positions).run(stop_after="silver")
    resumed_run = RiskRun(folder, str(NOW.date()), positions)
    resumed_run.run()
    return resumed_run.warehouse.read()
