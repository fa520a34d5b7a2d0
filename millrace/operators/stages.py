"""Track the completed stages of a batch run so that it can be resumed."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import utc_now
from millrace.sources.storage import Storage

log = logging.getLogger(__name__)


class StageLog:
    """Log of stage attempts, stored in `folder` as one small JSON file per finished or failed attempt."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)

    def run(
        self, stages: Mapping[str, Callable[[], dict]], stop_after: str | None = None
    ) -> None:
        """Run the unfinished stages in order, recording each result or exception."""
        if stop_after is not None and stop_after not in stages:
            raise ValueError(f"there is no stage {stop_after!r}")
        for name, stage in stages.items():
            if not self._storage.exists(f"{name}.json"):
                self._attempt(name, stage)
            if name == stop_after:
                return

    def _attempt(self, name: str, stage: Callable[[], dict]) -> None:
        start_time = time.monotonic()

        def record_attempt(file_name: str, outcome: str, result: dict) -> None:
            entry = {
                "stage": name,
                "outcome": outcome,
                "ended_at": utc_now().isoformat(),
            }
            entry |= {"seconds": time.monotonic() - start_time, "result": result}
            self._storage.publish_text(file_name, json.dumps(entry))
            log.info("%s: %s", self._storage.root, entry)

        try:
            result = stage()
        except Exception as error:
            record_attempt(
                f"{name}-{uuid.uuid4().hex}.json", "failed", {"error": str(error)}
            )
            raise
        record_attempt(f"{name}.json", "finished", result)

    def result(self, name: str) -> dict:
        """Return the recorded result of a finished stage."""
        return json.loads(self._storage.read_text(f"{name}.json"))["result"]

    def attempts(self) -> DataFrame:
        """Return all recorded attempts with their outcome and duration."""
        schema = "stage string, outcome string, ended_at timestamp_ntz, seconds double, result string"
        return (
            self._spark.read.schema(schema)
            .option("pathGlobFilter", "*.json")
            .json(self._storage.root)
        )
