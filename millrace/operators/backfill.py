"""Recompute a range of date partitions without rewriting any other files."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from millrace.sources.commits import Commit, Stamp
from millrace.sources.versioned import VersionedTable


def backfill(
    table: VersionedTable,
    compute: Callable[[date, date], DataFrame],
    start_date: date,
    end_date: date,
    run_id: str | None = None,
    days_per_commit: int = 31,
) -> list[Commit]:
    """Overwrite the partitions from `start_date` to `end_date` of a table partitioned by one date column.

    `compute(start, end)` returns the rows for an inclusive date range; Spark processes each such batch
    in parallel and writes it in one commit. Reruns are idempotent. A rerun with the same `run_id` also
    skips batches that are already committed.
    """
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    dates = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    writer = run_id and f"backfill {run_id} from {start_date}"
    commits = []
    for offset in range(0, len(dates), days_per_commit):
        batch_dates = dates[offset : offset + days_per_commit]
        stamp = Stamp(
            writer=writer, batch=batch_dates[-1].toordinal(), operation="backfill"
        )
        if not table.has_applied(stamp):
            commits.append(
                table.replace_partitions(
                    compute(batch_dates[0], batch_dates[-1]), zip(batch_dates), stamp
                )
            )
    return commits
