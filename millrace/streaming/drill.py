"""Fault injection for recovery drills: fail a streaming job between its write and checkpoint, then restart it."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace.sources.commits import Stamp
from millrace.streaming.runner import BatchHandler, Sink

log = logging.getLogger(__name__)


class FailureInjector:
    """A batch handler that fails once, after `batch` is written but before Spark commits it to the checkpoint."""

    def __init__(self, handler: BatchHandler, batch: int):
        self._handle, self._batch = handler, batch
        self.failed = False

    def __call__(self, rows: DataFrame, stamp: Stamp) -> None:
        self._handle(rows, stamp)
        if stamp.batch >= self._batch and not self.failed:
            self.failed = True
            raise RuntimeError(
                f"recovery drill: failing on purpose after batch {stamp.batch}"
            )

    def run_available(self, sink: Sink, checkpoint: str) -> None:
        """Run `sink`, restarting it after the injected failure. Any other failure is re-raised."""
        already_failed = self.failed
        try:
            sink.run_available(checkpoint)
        except StreamingQueryException:
            if self.failed == already_failed:
                raise
            log.info("restarting from %s after the drill", checkpoint)
            sink.run_available(checkpoint)
