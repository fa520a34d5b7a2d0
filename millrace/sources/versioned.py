"""A versioned Parquet table. Spark writes immutable directories, and each commit record lists the active ones.

    <path>/data/write-id=w<random>/holds-what=<rows, arrived or departed>/task-group=<n>/<partition>/*.parquet
    <path>/_commits/<version>.json

Data files are written before the commit record, so writes are atomic and an interrupted write leaves the
table unchanged. Commit records list directories rather than files, which keeps them small for large tables.
A table supports only one writer at a time.
"""

import logging
import time
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.errors import (
    CommitConflict,
    NullKeys,
    IncompatibleSchema,
    VersionNotAvailable,
)
from millrace.functions.columns import all_not_null, quoted
from millrace.functions.times import utc_now
from millrace.session import create_local_dataframe
from millrace.sources.commits import (
    COMMITS_FOLDER,
    Commit,
    CommitLog,
    Segment,
    Stamp,
    WriteStats,
    folder_text,
    decode_partition_column,
    partition_value_strings,
    encode_partition_column,
)
from millrace.sources.storage import Storage
from millrace.sources.table_schema import (
    as_nullable,
    conform_to_schema,
    reconcile_schema,
)

log = logging.getLogger(__name__)

WRITE_ID = "write-id"
HOLDS = "holds-what"
# Limiting the tasks per segment bounds how much data a merge rewrites for a single changed row.
TASK_GROUP, TASKS_PER_SEGMENT = "task-group", 8
SEGMENT = "_segment"
CHANGE_TYPE = "_change_type"
# Inserts and update postimages ('arrived') are shared by the table and its change feed, so no row is written twice.
HOLDER = f"""CASE WHEN {CHANGE_TYPE} IS NULL THEN 'rows'
    WHEN {CHANGE_TYPE} IN ('insert', 'update_postimage') THEN 'arrived' ELSE 'departed' END"""
CHANGE_LABELS = f"{SEGMENT} array<string>, _all string, _commit_version bigint, _commit_timestamp timestamp_ntz"
HISTORY_SCHEMA = """version bigint, committed_at timestamp_ntz, operation string, row_count bigint, stats struct<
    rows_inserted bigint, rows_updated bigint, rows_deleted bigint, files_written bigint, write_duration_ms double>"""


class VersionedTable:
    """A versioned table at `path`, which may not exist yet.

    `partition_by` applies when the table is created or overwritten. Unless `change_feed` is disabled, merges
    also record row-level changes. With `auto_compact`, a load may trigger a compaction, which is committed
    as a separate version. All three settings are persisted with the table.

    `optimize_write` rebalances rows to produce evenly sized files. Disable it to skip the shuffle when the
    upstream tasks already hold enough rows for each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | None = None,
        change_feed: bool | None = None,
        auto_compact: bool | None = None,
        optimize_write: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.storage = Storage(spark, path)
        self.commits = CommitLog(self.storage)
        self._partition_by = None if partition_by is None else tuple(partition_by)
        options = {"change_feed": change_feed, "auto_compact": auto_compact}
        self._options = {
            name: value for name, value in options.items() if value is not None
        }
        self._optimize_write = optimize_write

    def exists(self) -> bool:
        return self.commits.latest() is not None

    @property
    def partition_by(self) -> tuple[str, ...]:
        if self._partition_by is not None:
            return self._partition_by
        latest = self.commits.latest()
        return latest.partition_by if latest else ()

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch ID that `writer` committed to this table."""
        latest = self.commits.latest()
        return latest.progress.get(writer) if latest else None

    def has_applied(self, stamp: Stamp) -> bool:
        last_batch_id = self.last_batch(stamp.writer) if stamp.writer else None
        return last_batch_id is not None and stamp.batch <= last_batch_id

    def resolve(
        self, version: int | None = None, timestamp: datetime | str | None = None
    ) -> Commit:
        """Return the commit for `version` if given, else the last one at or before `timestamp`, else the latest."""
        latest = self.commits.latest()
        if latest is None:
            raise VersionNotAvailable(f"there is no table at {self.path}")
        if version is None and not timestamp:
            return latest
        if version is None:
            version = self._version_at(timestamp)
        commit = self.commits.get(version)
        if version < self.commits.oldest_readable():
            raise VersionNotAvailable(f"version {version} of {self.path} has expired")
        return commit

    def _version_at(self, timestamp: datetime | str) -> int:
        as_of = (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        )
        if as_of.tzinfo is not None:
            as_of = as_of.replace(tzinfo=None) - as_of.utcoffset()
        versions = self.commits.versions()
        position = bisect_right(
            versions, as_of, key=lambda version: self.commits.get(version).committed_at
        )
        if position == 0:
            raise VersionNotAvailable(f"{self.path} has no commit at or before {as_of}")
        return versions[position - 1]

    def read(
        self, version: int | None = None, timestamp: datetime | str | None = None
    ) -> DataFrame:
        """Read the snapshot selected by `resolve`, using that version's schema."""
        commit = self.resolve(version, timestamp)
        return self.scan(commit.segments, commit.schema)

    def scan(self, segments: Collection[Segment], schema: StructType) -> DataFrame:
        """Read the given segments. Partition pruning applies as usual."""
        if not segments:
            return self.spark.read.schema(schema).parquet().filter("false")
        reader = self.spark.read.schema(schema).option(
            "basePath", self.storage.url("data")
        )
        df = reader.parquet(*[self.storage.url(segment.folder) for segment in segments])
        partition_cols = next(iter(segments)).values.keys() - {
            WRITE_ID,
            HOLDS,
            TASK_GROUP,
        }
        if string_cols := _filter_string_columns(partition_cols, schema):
            df = df.withColumns(
                {name: decode_partition_column(name) for name in string_cols}
            )
        return df.selectExpr(*map(quoted, schema.names))

    def scan_located(
        self, segments: Collection[Segment], schema: StructType
    ) -> DataFrame:
        """Read one or more segments, adding a `SEGMENT` column with the `address` of each row's segment."""
        path_fields = [
            StructField(name, StringType()) for name in (WRITE_ID, HOLDS, TASK_GROUP)
        ]
        address = partition_value_strings(list(next(iter(segments)).values)).alias(
            SEGMENT
        )
        return self.scan(segments, StructType([*schema, *path_fields])).select(
            *map(quoted, schema.names), address
        )

    def history(self) -> DataFrame:
        """Return one row per commit not trimmed by vacuum, with its write metrics and whether it is still readable."""
        self.resolve()
        commits_df = self.spark.read.schema(HISTORY_SCHEMA).json(
            self.storage.url(f"{COMMITS_FOLDER}/*.json")
        )
        return commits_df.filter(
            F.col("version") >= self.commits.oldest_in_history()
        ).selectExpr(
            "version",
            "committed_at",
            "operation",
            "stats.rows_inserted",
            "stats.rows_updated",
            "stats.rows_deleted",
            "row_count AS rows_after",
            "stats.files_written",
            "stats.write_duration_ms",
            f"version >= {self.commits.oldest_readable()} AS retained",
        )

    def changes(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read the change feed for versions `first` through `last` without scanning unchanged rows.

        `_change_type` is insert, update_preimage, update_postimage or delete. `_commit_version` and
        `_commit_timestamp` identify the commit. Versions with the same schema and partitioning share one scan.
        """
        end = self.resolve(last)
        if first > end.version:
            raise VersionNotAvailable(
                f"{self.path} has no versions from {first} to {end.version}"
            )
        segments = defaultdict(set)
        metadata = defaultdict(list)
        for commit in map(
            self.commits.get, range(self.resolve(first).version, end.version + 1)
        ):
            info = {
                "_commit_version": commit.version,
                "_commit_timestamp": commit.committed_at,
            }
            for src, segment, change_type in self._changed_segments(commit):
                segments[src.schema, src.partition_by].add(segment)
                metadata[src.schema, src.partition_by].append(
                    {SEGMENT: segment.address, "_all": change_type, **info}
                )

        def scan_changes(
            schema: StructType, partition_by: tuple[str, ...]
        ) -> DataFrame:
            # The commit metadata has one row per changed segment, so it is small enough to broadcast.
            lookup_df = F.broadcast(
                create_local_dataframe(
                    self.spark, metadata[schema, partition_by], CHANGE_LABELS
                )
            )
            df = self.scan_located(
                segments[schema, partition_by], with_change_type(schema)
            ).join(lookup_df, SEGMENT)
            return df.withColumn(CHANGE_TYPE, F.coalesce("_all", CHANGE_TYPE)).drop(
                SEGMENT, "_all"
            )

        if not segments:
            return self.scan(
                (),
                StructType(
                    [
                        *with_change_type(end.schema),
                        *StructType.fromDDL(CHANGE_LABELS)[2:],
                    ]
                ),
            )
        return reduce(
            lambda left, right: left.unionByName(right, True),
            [scan_changes(*key) for key in segments],
        )

    def _changed_segments(
        self, commit: Commit
    ) -> Iterator[tuple[Commit, Segment, str | None]]:
        """Yield (containing commit, segment, change type) for each changed segment.

        The change type is None if it is stored per row.
        """
        if commit.feed == "untracked":
            raise VersionNotAvailable(
                f"version {commit.version} of {self.path} kept no change feed"
            )
        if commit.feed == "recorded":
            yield from ((commit, segment, None) for segment in commit.change_segments)
            return
        previous_segments = (
            set(self.commits.get(commit.version - 1).segments)
            if commit.version
            else set()
        )
        yield from (
            (commit, segment, "insert")
            for segment in commit.segments
            if segment not in previous_segments
        )
        if removed := previous_segments.difference(commit.segments):
            previous_commit = self.resolve(commit.version - 1)
            yield from ((previous_commit, segment, "delete") for segment in removed)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to coalesce small partitions and split skewed ones, if `optimize_write` is enabled."""
        return (
            rows.hint("rebalance", *map(quoted, self.partition_by))
            if self._optimize_write
            else rows
        )

    def append(
        self,
        rows: DataFrame,
        stamp: Stamp = Stamp(),
        evolve_schema: bool = False,
        not_null: Sequence[str] = (),
    ) -> Commit:
        """Append rows without modifying existing files. New columns and wider types require `evolve_schema`.

        If any `not_null` column contains a null, the write is discarded and `NullKeys` is raised.
        """
        if self.has_applied(stamp):
            return self.resolve()
        started, base = time.monotonic(), self._base()
        schema = reconcile_schema(
            base.schema, rows.schema, evolve_schema or base.version < 0
        )
        written, count = self._write_counted(
            self.arranged(conform_to_schema(rows, schema)), not_null=not_null
        )
        stats = _build_write_stats(started, written, inserted=count)
        return self._commit(
            base,
            "append",
            stamp,
            stats,
            schema=schema,
            segments=base.segments + written,
        )

    def overwrite(
        self, rows: DataFrame, stamp: Stamp = Stamp(), layout: str = ""
    ) -> Commit:
        """Overwrite the data, schema and partitioning. If `layout` is set, rows are written without rebalancing."""
        if self.has_applied(stamp):
            return self.resolve()
        started = time.monotonic()
        base = self._base(keeps_files=False)
        written, count = self._write_counted(
            rows if layout else self.arranged(rows), layout
        )
        stats = _build_write_stats(
            started, written, inserted=count, deleted=base.row_count
        )
        content = {
            "schema": as_nullable(rows.schema),
            "partition_by": self.partition_by,
            "segments": written,
        }
        return self._commit(base, "overwrite", stamp, stats, **content)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Sequence], stamp: Stamp = Stamp()
    ) -> Commit:
        """Overwrite the listed partitions with `rows`, clearing any that receive no rows."""
        if self.has_applied(stamp):
            return self.resolve()
        started, base = time.monotonic(), self._base()
        target_partitions = {tuple(map(folder_text, values)) for values in partitions}
        schema = reconcile_schema(base.schema, rows.schema, evolve=base.version < 0)
        written, count = self._write_counted(
            self.arranged(conform_to_schema(rows, schema))
        )
        if (
            unexpected_partitions := {
                segment.partition(base.partition_by) for segment in written
            }
            - target_partitions
        ):
            raise CommitConflict(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        retained = tuple(
            s
            for s in base.segments
            if s.partition(base.partition_by) not in target_partitions
        )
        stats = _build_write_stats(
            started, written, inserted=count, deleted=self._rows_dropped(base, retained)
        )
        return self._commit(
            base, "replace", stamp, stats, schema=schema, segments=retained + written
        )

    def replace_segments(
        self, base: Commit, removed: Collection[Segment], rows: DataFrame, stamp: Stamp
    ) -> Commit:
        """Replace the `removed` segments of `base` with `rows`. `removed` may be empty."""
        started = time.monotonic()
        schema = reconcile_schema(base.schema, rows.schema, evolve=False)
        written, count = self._write_counted(
            self.arranged(conform_to_schema(rows, schema))
        )
        retained = tuple(segment for segment in base.segments if segment not in removed)
        stats = _build_write_stats(
            started, written, inserted=count, deleted=self._rows_dropped(base, retained)
        )
        return self._commit(base, "replace", stamp, stats, segments=retained + written)

    def rewrite(
        self,
        base: Commit,
        retained: Iterable[Segment],
        changes_df: DataFrame,
        operation: str,
        stamp: Stamp = Stamp(),
        layout: str = "",
    ) -> Commit:
        """Replace all segments of `base` except `retained` with `changes_df`, written without rebalancing.

        `_change_type` gives each row's change type, or null if the row is copied unchanged.
        A single Spark job writes the data and change feed and collects the metrics. If no rows change and no
        `layout` is given, the new version reuses the existing files.
        """
        started = time.monotonic()
        feed_enabled = self._options.get("change_feed", base.change_feed)
        schema = as_nullable(changes_df.drop(CHANGE_TYPE).schema)
        change_types = {
            "inserted": "insert",
            "updated": "update_postimage",
            "deleted": "delete",
        }
        metrics = [
            F.expr(f"count_if({CHANGE_TYPE} = '{value}') AS {name}")
            for name, value in change_types.items()
        ]
        observation = Observation()
        changes_df = changes_df.observe(observation, *metrics)
        if feed_enabled:
            written = self._write_files(
                changes_df.withColumn(HOLDS, F.expr(HOLDER)), layout
            )
        else:
            written = self._write_files(
                changes_df.filter(f"{HOLDER} <> 'departed'").drop(CHANGE_TYPE), layout
            )
        counts = observation.get
        if written and not layout and not any(counts.values()):
            self._discard(written)
            retained, written = base.segments, ()
        added = tuple(
            segment for segment in written if segment.values[HOLDS] != "departed"
        )
        return self._commit(
            base,
            operation,
            stamp,
            _build_write_stats(started, added, **counts),
            schema=schema,
            segments=(*retained, *added),
            feed=(
                "recorded" if feed_enabled or not any(counts.values()) else "untracked"
            ),
            change_segments=tuple(
                segment for segment in written if segment.values[HOLDS] != "rows"
            ),
        )

    def restore(self, version: int, stamp: Stamp = Stamp()) -> Commit:
        """Restore an earlier version by creating a new commit that references its files.

        Each writer's progress is also rolled back, so the reverted batches can be replayed.
        """
        if self.has_applied(stamp):
            return self.resolve()
        started = time.monotonic()
        base = self.resolve()
        target = self.resolve(version)
        deleted = self._rows_dropped(base, target.segments)
        stats = _build_write_stats(
            started,
            (),
            inserted=target.row_count - base.row_count + deleted,
            deleted=deleted,
        )
        content = {
            "schema": target.schema,
            "partition_by": target.partition_by,
            "segments": target.segments,
        }
        self._partition_by = target.partition_by
        return self._commit(
            replace(base, progress=target.progress), "restore", stamp, stats, **content
        )

    def _base(self, keeps_files: bool = True) -> Commit:
        """Return the base commit for a write, or an empty commit at version -1 if the table does not exist."""
        latest = self.commits.latest()
        if latest is None:
            return Commit(partition_by=self.partition_by)
        if keeps_files and latest.partition_by != self.partition_by:
            raise IncompatibleSchema(
                f"{self.path} is partitioned by {latest.partition_by}"
            )
        return latest

    def _rows_dropped(self, base: Commit, retained: Iterable[Segment]) -> int:
        removed = set(base.segments).difference(retained)
        if len(removed) == len(base.segments):
            return base.row_count
        return self.scan(removed, base.schema).count() if removed else 0

    def _write_counted(
        self, rows: DataFrame, layout: str = "", not_null: Sequence[str] = ()
    ) -> tuple[tuple[Segment, ...], int]:
        if not rows.columns:
            return (), 0
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        metrics = [F.expr("count(*) AS row_count")]
        if not_null:
            metrics.append(F.count_if(~all_not_null(not_null)).alias("incomplete"))
        written = self._write_files(rows.observe(observation, *metrics), layout)
        counts = observation.get
        if counts.get("incomplete"):
            self._discard(written)
            raise NullKeys(
                f"{counts['incomplete']} rows have a null in {list(not_null)}"
            )
        return written, counts["row_count"]

    def _discard(self, written: Sequence[Segment]) -> None:
        """Delete the output directory of an uncommitted write made by this instance."""
        self.storage.delete_own(f"data/{WRITE_ID}={written[0].values[WRITE_ID]}")

    def _write_files(self, rows: DataFrame, layout: str) -> tuple[Segment, ...]:
        folder = self.storage.new_folder(f"data/{WRITE_ID}=w")
        partition_cols = (TASK_GROUP, *self.partition_by)
        encoded = {
            col: encode_partition_column(col)
            for col in _filter_string_columns(self.partition_by, rows.schema)
        }
        rows = rows.withColumns(
            {
                TASK_GROUP: F.expr(f"spark_partition_id() DIV {TASKS_PER_SEGMENT}"),
                **encoded,
            }
        )
        if HOLDS in rows.columns:
            partition_cols = (HOLDS, *partition_cols)
        else:
            folder = f"{folder}/{HOLDS}=rows"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*partition_cols).parquet(self.storage.url(folder))
        folders = [folder]
        for _ in partition_cols:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self.storage.names(parent)
                if "=" in name
            ]
        return tuple(
            Segment(leaf, *self.storage.usage(leaf), layout) for leaf in folders
        )

    def _commit(
        self, base: Commit, operation: str, stamp: Stamp, stats: WriteStats, **content
    ) -> Commit:
        if stamp.at is not None and stamp.at < base.committed_at:
            raise CommitConflict(
                f"{stamp.at} lies before the last commit of {self.path}"
            )
        commit = replace(
            base,
            version=base.version + 1,
            committed_at=stamp.at or max(utc_now(), base.committed_at),
            operation=stamp.operation or operation,
            row_count=base.row_count + stats.rows_inserted - stats.rows_deleted,
            stats=stats,
            progress=base.progress
            | ({stamp.writer: stamp.batch} if stamp.writer else {}),
            **({"feed": "segments", "change_segments": ()} | self._options | content),
        )
        self.commits.add(commit)
        log.info(
            "%s version %d (%s): %s", self.path, commit.version, commit.operation, stats
        )
        return commit


def _filter_string_columns(names: Collection[str], schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.name in names and field.dataType == StringType()
    ]


def with_change_type(schema: StructType) -> StructType:
    """Return `schema` with the `_change_type` column appended."""
    return StructType([*schema, StructField(CHANGE_TYPE, StringType())])


def _build_write_stats(
    started: float, written: Iterable[Segment], inserted=0, updated=0, deleted=0
) -> WriteStats:
    file_count = sum(segment.files for segment in written)
    return WriteStats(
        inserted, updated, deleted, file_count, (time.monotonic() - started) * 1000
    )
