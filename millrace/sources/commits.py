"""The commit log of a versioned table, stored as one small JSON record per version."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import CommitConflict, VersionNotAvailable
from millrace.functions.columns import quoted
from millrace.sources.storage import Storage

COMMITS_FOLDER = "_commits"
EXPIRY_FOLDER = "_expiry"
TRIMS_FOLDER = "_trims"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark reads these partition values back as null, so they are escaped with a trailing tilde.
# Values that differ only by trailing tildes also get an extra one, which keeps the encoding reversible.
NULL_LIKE_VALUES = ("", NULL_PARTITION)


@dataclass(frozen=True)
class Stamp:
    """Caller-supplied commit metadata.

    `at` overrides the commit timestamp and `operation` overrides the default operation name. If `writer` is set,
    the write is skipped when that writer has already committed this `batch` or a later one, so retries are idempotent.
    """

    at: datetime | None = None
    writer: str | None = None
    batch: int = 0
    operation: str | None = None

    def labelled(self, operation: str) -> "Stamp":
        """Return a copy that uses `operation` if no operation name is set."""
        return replace(self, operation=self.operation or operation)


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files from one write, task group and partition. It is always replaced as a unit.

    `layout` describes the data layout, such as 'cluster by desk'. It is empty if no layout was applied.
    """

    folder: str
    files: int
    size: int
    layout: str = ""

    @property
    def values(self) -> dict[str, str]:
        """The `name=value` components of the path, with values in the `folder_text` encoding."""
        parts = [part.split("=", 1) for part in self.folder.split("/") if "=" in part]
        return {
            unquote(name): "" if value == NULL_PARTITION else unquote(value)
            for name, value in parts
        }

    @property
    def address(self) -> tuple[str, ...]:
        """The segment's unique key within the table, made up of all its `values`."""
        return tuple(self.values.values())

    def partition(self, columns: Sequence[str]) -> tuple[str, ...]:
        """Return the segment's values for the given partition columns, as strings."""
        values = self.values
        return tuple(values[column] for column in columns)


def folder_text(value: object) -> str:
    """Encode a partition value as a string. Only null maps to the empty string."""
    if value is None:
        return ""
    return f"{value}~" if str(value).rstrip("~") in NULL_LIKE_VALUES else str(value)


def encode_partition_column(name: str) -> Column:
    """Apply the `folder_text` encoding to a column, preserving nulls."""
    value_sql = f"string({quoted(name)})"
    return F.expr(
        f"if({_is_null_like_sql(value_sql)}, {value_sql} || '~', {value_sql})"
    )


def decode_partition_column(name: str) -> Column:
    """Reverse `encode_partition_column`. Filters on the result still allow partition pruning."""
    value_sql = quoted(name)
    return F.expr(
        f"if({_is_null_like_sql(value_sql)}, left({value_sql}, length({value_sql}) - 1), {value_sql})"
    )


def _is_null_like_sql(value_sql: str) -> str:
    return f"trim(TRAILING '~' FROM {value_sql}) IN {NULL_LIKE_VALUES}"


def partition_value_strings(columns: Sequence[str]) -> Column:
    """Return each row's partition values as a string array, encoded to match `Segment.partition`."""
    return F.array(
        *[F.coalesce(encode_partition_column(name), F.lit("")) for name in columns]
    ).cast("array<string>")


@dataclass(frozen=True)
class WriteStats:
    """Metrics for a single write."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    files_written: int = 0
    write_duration_ms: float = 0.0


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. The defaults describe a table before its first commit.

    `feed` identifies the source of the change feed: 'segments' if the commit only added and removed whole segments,
    'recorded' if the changes are in `change_segments`, or 'untracked' if they weren't stored. `progress` maps
    each writer to its last committed batch ID.
    """

    version: int = -1
    committed_at: datetime = datetime.min
    operation: str = ""
    schema: StructType = field(default_factory=StructType)
    partition_by: tuple[str, ...] = ()
    segments: tuple[Segment, ...] = ()
    row_count: int = 0
    stats: WriteStats = WriteStats()
    change_feed: bool = True
    auto_compact: bool = False
    feed: str = "segments"
    change_segments: tuple[Segment, ...] = ()
    progress: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        serializable = replace(
            self,
            committed_at=self.committed_at.isoformat(),
            schema=self.schema.jsonValue(),
        )
        return json.dumps(asdict(serializable))

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        record = json.loads(text)
        record.update(
            committed_at=datetime.fromisoformat(record["committed_at"]),
            schema=StructType.fromJson(record["schema"]),
            partition_by=tuple(record["partition_by"]),
            segments=tuple(Segment(**segment) for segment in record["segments"]),
            stats=WriteStats(**record["stats"]),
            change_segments=tuple(
                Segment(**segment) for segment in record["change_segments"]
            ),
        )
        return cls(**record)


class CommitLog:
    """Reads and appends commit records in `_commits`. A version is visible as soon as its record exists.

    Versions are contiguous, so the oldest and latest are found by binary search without listing the directory.
    """

    def __init__(self, storage: Storage):
        self._storage = storage
        self._latest: Commit | None = None

    @staticmethod
    def record_path(version: int) -> str:
        return f"{COMMITS_FOLDER}/{version:012d}.json"

    def _has(self, version: int) -> bool:
        return self._storage.exists(self.record_path(version))

    def versions(self) -> range:
        """Return all versions that still have a commit record, oldest first."""
        latest = self.latest()
        if latest is None:
            return range(0)
        return range(
            bisect_left(range(latest.version), True, key=self._has), latest.version + 1
        )

    def get(self, version: int) -> Commit:
        if self._latest is not None and self._latest.version == version:
            return self._latest
        if not self._has(version):
            raise VersionNotAvailable(f"{self._storage.root} has no version {version}")
        return Commit.from_json(self._storage.read_text(self.record_path(version)))

    def latest(self) -> Commit | None:
        """Return the latest commit, even if it was made by another writer."""
        # A vacuum may have removed the cached commit's record, along with some later ones.
        cache_valid = self._latest is not None and self._has(self._latest.version)
        base = self._latest.version if cache_valid else self.oldest_readable() - 1
        step = 1
        while self._has(base + step):
            step *= 2
        if offset := bisect_left(
            range(base + 1, base + step),
            True,
            key=lambda version: not self._has(version),
        ):
            self._latest = self.get(base + offset)
        return self._latest

    def add(self, commit: Commit) -> Commit:
        if not self._storage.publish_text(
            self.record_path(commit.version), commit.to_json()
        ):
            raise CommitConflict(
                f"another writer made version {commit.version} of {self._storage.root}"
            )
        self._latest = commit
        return commit

    def oldest_readable(self) -> int:
        """Return the oldest version that has not expired."""
        return self._floor(EXPIRY_FOLDER)

    def expire_before(self, version: int, timestamp: datetime) -> None:
        self._raise_floor(EXPIRY_FOLDER, version, timestamp)

    def oldest_in_history(self) -> int:
        """Return the oldest version in the history. Earlier ones are excluded even if their records still exist."""
        return self._floor(TRIMS_FOLDER)

    def trim_before(self, version: int, timestamp: datetime) -> None:
        self._raise_floor(TRIMS_FOLDER, version, timestamp)

    def _floor(self, folder: str) -> int:
        markers = [
            name for name in self._storage.names(folder) if name.endswith(".json")
        ]
        return int(markers[-1].removesuffix(".json")) if markers else 0

    def _raise_floor(self, folder: str, version: int, ts: datetime) -> None:
        if version > self._floor(folder):
            self._storage.publish_text(
                f"{folder}/{version:012d}.json",
                json.dumps({"expired_at": ts.isoformat()}),
            )
