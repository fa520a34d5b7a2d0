"""Shared job helpers, the default reporting period and its load schedule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import wraps
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from millrace.domain import trades
from millrace.functions.times import in_time_range
from millrace.operators.merge import merge_into
from millrace.session import configure, new_work_folder
from millrace.sources.commits import Stamp
from millrace.sources.inputs import read_input
from millrace.sources.versioned import VersionedTable
from millrace.streaming.replay import Replay

PERIOD_START = datetime(2024, 1, 17)
FIRST_LOAD = datetime(2024, 1, 22)
CUTOFF = datetime(2024, 1, 26)
NOW = datetime(2024, 1, 31)
LOAD_CUTOFFS = (FIRST_LOAD, CUTOFF)


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function taking (spark, data_dir) as a job entry point that configures the session before running."""

    @wraps(function)
    def entry_point(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        return function(configure(spark), data_dir, *args, **kwargs)

    entry_point.is_job = True
    return entry_point


@dataclass(frozen=True)
class Load:
    """An incremental load: the rows that arrived between two cutoffs, and commit metadata with the load time."""

    rows: DataFrame
    stamp: Stamp


def split_into_loads(
    df: DataFrame,
    arrival_column: str = "received_at",
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> list[Load]:
    """Split `df` into loads by arrival time. Rows at a cutoff go to the later load; the last load runs at `NOW`."""
    return [
        Load(df.filter(in_time_range(arrival_column, start, end)), Stamp(at=end or NOW))
        for start, end in pairwise([None, *cuts, None])
    ]


def trade_loads(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LOAD_CUTOFFS
) -> list[Load]:
    """Split trade events into loads, dropping rows with a null in any key column."""
    return split_into_loads(
        trades.drop_null_keys(read_input(spark, data_dir, "trade_events")), cuts=cuts
    )


def create_table(
    spark: SparkSession, name: str, *partition_by: str, **options: bool
) -> VersionedTable:
    """Create a table in a new folder of the shared work directory, passing `options` to `VersionedTable`."""
    return VersionedTable(spark, new_work_folder(spark, name), partition_by, **options)


def create_stream_table(
    spark: SparkSession, name: str, *partition_by: str
) -> VersionedTable:
    """Create a table that writes each micro-batch without a shuffle and auto-compacts small files later."""
    return create_table(
        spark, name, *partition_by, optimize_write=False, auto_compact=True
    )


def create_arrivals_table(
    spark: SparkSession, name: str, date_column: str = "received_date"
) -> VersionedTable:
    """Create a stream table partitioned by arrival date, so each micro-batch writes to few partitions."""
    return create_stream_table(spark, name, date_column)


def silver_trades(spark: SparkSession, loads: Sequence[Load] = ()) -> VersionedTable:
    """Create a Silver trade table partitioned by booking date and upsert each load as exactly one version."""
    silver = create_table(spark, "silver-trades", "event_date")
    for load in loads:
        merge_into(silver, load.rows, trades.UPSERT_SPEC, load.stamp)
    return silver


def stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write `df` to a new table without repartitioning and read it back."""
    table = create_table(spark, name, optimize_write=False)
    table.overwrite(df)
    return table.read()


def create_replay(
    spark: SparkSession, name: str, cuts: Sequence[datetime] = LOAD_CUTOFFS
) -> Replay:
    """Create a stream replay in a new folder, using the same cutoffs as the batch loads by default."""
    return Replay(spark, new_work_folder(spark, name), cuts)
