"""Partition pruning and data skipping that limit a write to the target rows its source can affect."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.functions.columns import all_not_null, quoted
from millrace.session import BROADCAST_LIMIT_BYTES
from millrace.sources.commits import Commit, Segment, partition_value_strings

# Up to this size, joining against all candidate segments is cheaper than scanning them for matches first.
UNSEARCHED_BYTES = 128 << 20
# Per-key overhead in a broadcast hash table, excluding the key itself.
KEY_OVERHEAD_BYTES = 64


def worth_searching(segments: Iterable[Segment]) -> bool:
    """Return whether the segments are large enough to justify scanning for matching keys first."""
    return sum(segment.size for segment in segments) > UNSEARCHED_BYTES


@dataclass(frozen=True)
class Reach:
    """Key statistics collected in a single pass over `source`, used to prune target scans.

    `partitions` holds the source's values for `partition_keys`, the partition columns that are part of the key.
    `key_range` is a SQL range predicate on the integer key columns, which can be checked against Parquet statistics.
    """

    source: DataFrame
    keys: Sequence[str]
    partition_keys: Sequence[str]
    partitions: frozenset[tuple[str, ...]]
    key_range: str
    key_bytes: int
    null_keys: int

    @classmethod
    def of(
        cls, source: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
    ) -> "Reach":
        """Compute key statistics for `source`, collecting one summary row per affected partition to the driver."""
        partition_keys = [name for name in partition_by if name in keys]
        int_keys = [
            quoted(key)
            for key in keys
            if isinstance(source.schema[key].dataType, IntegralType)
        ]
        summaries = (
            source.groupBy(*map(quoted, partition_keys))
            .agg(
                _estimate_key_bytes(keys),
                F.count_if(~all_not_null(keys)).alias("null_keys"),
                F.array(
                    *[
                        F.expr(f"array_compact(array(min({key}), max({key})))")
                        for key in int_keys
                    ]
                ).alias("ends"),
            )
            .select(
                partition_value_strings(partition_keys).alias("partition"),
                "key_bytes",
                "null_keys",
                "ends",
            )
            .collect()
        )
        range_predicates = [
            f"({key} IS NULL OR {key} BETWEEN {min(bounds)} AND {max(bounds)})"
            for index, key in enumerate(int_keys)
            if (
                bounds := [
                    bound for summary in summaries for bound in summary.ends[index]
                ]
            )
        ]
        return cls(
            source,
            keys,
            partition_keys,
            partitions=frozenset(
                tuple(summary.partition) for summary in summaries if summary.key_bytes
            ),
            key_range=" AND ".join(range_predicates) or "true",
            key_bytes=sum(summary.key_bytes or 0 for summary in summaries),
            null_keys=sum(summary.null_keys for summary in summaries),
        )

    @property
    def is_small(self) -> bool:
        """Whether the source keys are small enough to broadcast."""
        return self.key_bytes <= BROADCAST_LIMIT_BYTES

    def key_side(self) -> DataFrame:
        """Return the source keys aliased as `new` for a join: broadcast if small, otherwise deduplicated."""
        source_keys = self.source.selectExpr(*map(quoted, self.keys))
        return (
            F.broadcast(source_keys) if self.is_small else source_keys.distinct()
        ).alias("new")

    def segments(self, commit: Commit) -> list[Segment]:
        """Return the commit's segments whose partition values appear in the source."""
        return [
            segment
            for segment in commit.segments
            if segment.partition(self.partition_keys) in self.partitions
        ]


def _estimate_key_bytes(keys: Sequence[str]) -> Column:
    """Build an aggregate expression that estimates the broadcast size of the keys in bytes."""
    string_casts = ", ".join(f"string({quoted(key)})" for key in keys)
    return F.expr(
        f"sum(octet_length(concat_ws('', {string_casts})) + {KEY_OVERHEAD_BYTES}) AS key_bytes"
    )
