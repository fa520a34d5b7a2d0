"""Merge-on-read tables for frequent, scattered updates: batches are appended, then combined per key at read time.

A merge rewrites every segment with a changed row, and a few hundred random keys touch them all. A journal writes
only the new batch. Occasionally a write also compacts the newest small segments, so each entry is rewritten about
once per doubling of the table size, and readers scan few segments.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from millrace.functions.columns import join_condition
from millrace.operators.reach import Reach
from millrace.sources.commits import Commit, Segment, Stamp
from millrace.sources.versioned import WRITE_ID, VersionedTable

# Minimum number of writes to a partition that makes compaction worthwhile.
WRITES_PER_FOLD = 6


@dataclass(frozen=True)
class Journal:
    """A merge-on-read table. `combine` reduces entries to one per key, and must be associative and commutative.

    The table's partition columns must be part of the key. Every batch creates exactly one version.
    """

    table: VersionedTable
    combine: Callable[[DataFrame], DataFrame]

    def read(self, version: int | None = None) -> DataFrame:
        """Return one combined row per key."""
        return self.combine(self.table.read(version))

    def lookup(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current row for each key in `entries`, scanning only the matching partitions."""
        base = self.table.commits.latest()
        if base is None:
            return entries.filter("false")
        scope = Reach.of(entries, keys, base.partition_by)
        existing = (
            self.table.scan(scope.segments(base), base.schema)
            .filter(scope.key_range)
            .alias("old")
        )
        return self.combine(
            existing.join(scope.key_side(), join_condition("old", "new", keys), "semi")
        )

    def add(self, entries: DataFrame, stamp: Stamp = Stamp()) -> Commit:
        """Write a batch of entries, once per `stamp`."""
        base = self.table.commits.latest()
        stamp = stamp.labelled("enter")
        if base is None or self.table.has_applied(stamp):
            return self.table.append(self.combine(entries), stamp)
        to_compact = set(_select_segments_to_compact(base))
        compacted = self.combine(
            self.table.scan(to_compact, base.schema).unionByName(entries)
        )
        return self.table.replace_segments(base, to_compact, compacted, stamp)


def _select_segments_to_compact(commit: Commit) -> Iterator[Segment]:
    """Yield each partition's segments starting at the oldest write no larger than all later writes combined."""
    partitions = defaultdict(list)
    for segment in commit.segments:
        partitions[segment.partition(commit.partition_by)].append(segment)
    for segments in partitions.values():
        writes = [
            list(write)
            for _, write in groupby(segments, lambda segment: segment.values[WRITE_ID])
        ]
        sizes = [sum(segment.size for segment in write) for write in writes]
        for start in range(len(writes) - WRITES_PER_FOLD + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                yield from (segment for write in writes[start:] for segment in write)
                break
